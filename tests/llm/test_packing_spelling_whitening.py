"""Packing, spelling variants and whitening against brute force and exact round trips. All texts are made up."""

import itertools
import os
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm import html_text, packing, spelling, whitening


@pytest.fixture(scope="module")
def tokenizer():
    return packing.load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


# --- packing ---------------------------------------------------------------------

TEXTS = ["One. Two!\nThree  four", "", None, "  blank  ", "é 中文。字", "it's <|endoftext|>", "long words " * 900, "x" * 9000, "A short one."] + [
    " ".join(f"word{k}." if k % 7 == 0 else f"w{k}" for k in range(n)) for n in range(5, 400, 13)]


def test_packing_keeps_every_id_in_order(spark, tokenizer):
    public = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    public.encode_special_tokens = True
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(TEXTS)], "doc_id long, text string, start string").repartition(2)
    rows = packing.pack(docs, tokenizer, window=256).collect()
    for k, text in enumerate(TEXTS):
        pieces = sorted((r.start, r) for r in rows if r.doc_id == k)
        ids = np.frombuffer(b"".join(bytes(r.ids) for _, r in pieces), "<u4").tolist()
        assert ids == public.encode(text or "", add_special_tokens=False).ids + [1]
        assert [s for s, _ in pieces] == [0, *itertools.accumulate(r.length for _, r in pieces)][:-1]
        assert {r.doc_tokens for _, r in pieces} == {len(ids)}
    order = sorted(rows, key=lambda r: (r.sequence_id, r.offset))
    sizes = []
    for _, sequence in itertools.groupby(order, key=lambda r: r.sequence_id):
        at = 0
        for r in sequence:
            assert r.offset == at
            at += r.length
        sizes.append(at)
    assert max(sizes) <= 256
    assert packing.pack(docs.limit(0), tokenizer).count() == 0


def test_texts_tokenized_in_parts(tokenizer):
    for text in ("a  b c\n d 'll it's  ", "x" * 50, " one two three " * 5):
        assert packing.text_ids(tokenizer, text, at_once=3).tolist() == tokenizer.encode_ordinary(text)


def test_cuts_cost_least():
    """All ways to cut small rows of places, against the sliding-window search."""
    random = np.random.default_rng(3)
    for _ in range(60):
        places = np.cumsum(random.integers(1, 200, 9))
        costs = random.choice([0, packing.SENTENCE_CUT, packing.WORD_CUT], 9)

        def price(cuts):
            total, start = 0, 0
            for cut in cuts:
                size = cut - start
                if size > 256:
                    return float("inf")
                free = size >= packing.SHORTEST and size & (size - 1) == 0
                total += (0 if free else 256 - size) + packing.SEQUENCE + costs[np.searchsorted(places, cut)]
                start = cut
            return total

        ways = ([*some, places[-1]] for n in range(9) for some in itertools.combinations(places[:-1], n))
        assert price(packing.best_cuts(places, costs, 256)) == min(map(price, ways))


# --- spelling variants -----------------------------------------------------------

def near(a, b):
    """One inserted, deleted or replaced letter, by trying all of them."""
    holes = lambda w: {w[:k] + "*" + w[k + 1 :] for k in range(len(w))}
    shorter = lambda w: {w[:k] + w[k + 1 :] for k in range(len(w))}
    return a != b and (b in shorter(a) or a in shorter(b) or bool(holes(a) & holes(b)))


@pytest.mark.parametrize("subtree_words", [3, 20_000])
def test_spelling_variants(spark, subtree_words):
    random = np.random.default_rng(5)
    counts = {"".join(random.choice(list("abéÉ"), random.integers(5, 8))): int(random.integers(3, 60)) for _ in range(250)}
    counts |= {"z" * 300: 9, "z" * 299: 90, "rare": 99, "seldom": 2}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    kept = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    form, expected = {}, set()
    neighbours = {w: [v for v in kept if near(w, v)] for w in kept}
    for w, others in neighbours.items():
        best = min(others, key=lambda v: (-kept[v], v), default=None)
        form[w] = best if best and kept[best] >= 2 * kept[w] else None
    for w in kept:
        root = w
        while form[root]:
            root = form[root]
        expected.add((w, form[w], root, kept[w], len(neighbours[w]), kept.get(form[w])))
    found = spelling.spelling_variants(words, subtree_words=subtree_words)
    assert {tuple(r) for r in found.collect()} == expected
    assert spelling.spelling_variants(words.limit(0)).count() == 0


def test_word_counts(spark):
    texts = ["Tree TREE trée Été", None, "", "tree-house " * 5000, "no1letter"]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, word string")
    assert {r.word: r.n for r in spelling.count_words(docs).collect()} == {
        "tree": 5002, "trée": 1, "Été": 1, "house": 5000, "no": 1, "letter": 1}
    shorter = spelling.count_words(docs, correct=lambda found, doc_id: Counter({doc_id: len(found)}))
    assert {r.word: r.n for r in shorter.collect()} == {"0": 3, "1": 0, "2": 0, "3": 2, "4": 2}


# --- whitening -------------------------------------------------------------------

def test_eigenvectors_of_clustered_values():
    """Known directions, with eigenvalues that are equal or differ in the tenth digit only."""
    random, wide = np.random.default_rng(7), np.longdouble
    values = np.array([5, 5 - 1e-9, 3, 3, 3, 1, *np.linspace(0.5, 0.1, 20), 0, 0])
    known = np.eye(len(values), dtype=wide)
    for _ in range(3):
        v = random.normal(size=len(values)).astype(wide)
        known = known - 2 * np.outer(known @ v, v) / (v @ v)
    matrix = (known * values) @ known.T
    found, x = whitening.eigenvectors(matrix)
    assert np.abs(found - values).max() < 1e-15
    assert np.abs(x.T @ x - np.eye(len(values))).max() < 1e-15
    assert np.abs(matrix @ x - x * found).max() < 2e-15
    assert np.abs(np.abs((known * x).sum(axis=0))[[0, 1, 5, 6, 10]] - 1).max() < 1e-12


def test_whitening(spark):
    random = np.random.default_rng(9)
    vectors = np.rint(random.normal(size=(200, 6)) @ random.normal(size=(6, 6)) * 50) + 1000
    vectors[:, 5] = 7  # a constant entry has no component
    odd = [(900, None), (901, [1.0, None] * 3), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (904, [])]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(0, vectors[0].tolist())] + odd
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumnRenamed("embedding", "vector").repartition(20)
    found = whitening.whitening_report(table, vector_col="vector").toPandas()
    fitted = np.vstack((vectors, vectors[:1]))
    centred = fitted - fitted.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(fitted))
    assert set(found.vec_id) == set(range(200)) and set(found.component) == {1, 2, 3, 4, 5} and set(found.n) == {201}
    one = found[found.vec_id == 5].sort_values("component")
    assert one.deviation.tolist() == [int(((201 * vectors[5] - fitted.sum(axis=0)) ** 2).sum())] * 5
    assert np.allclose(one.explained, values[::-1][:5] / values.sum())
    assert np.allclose(np.abs(one.whitened), np.abs(centred[5] @ directions[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])))
    assert found.identity_error.max() < 1e-10
    assert whitening.whitening_report(table.where("vec_id >= 900"), vector_col="vector").count() == 0


# --- articles without helpful tags -----------------------------------------------

PARAGRAPHS = [f"The {k} paragraph of this short article holds about a dozen plain words." for k in ("first", "second", "third")] + [
    "It ends on this short line here."]
ARTICLE = "".join(f"<p>{p}</p>" for p in PARAGRAPHS)
LINKS = "<div><a href=x>Home</a></div><div><a href=y>Latest news</a></div>"


@pytest.mark.parametrize("page", [
    f"<body class='has-sidebar'><main>{ARTICLE}</main>", f"<body class='custom-header'><main>{ARTICLE}</main>",
    f"<body><div class='content-sidebar-wrap'><main>{ARTICLE}</main></div>",
    f"<body>{LINKS}{ARTICLE}{LINKS}",  # only words and links of the neighbours tell here
    f"<body>{LINKS}<div>{ARTICLE}</div><div class='sidebar'>A dozen words about other matters that some readers may like to see.</div>"])
def test_articles_on_plain_pages(page):
    assert html_text.main_text(page, html_text.labelled_tree()).split("\n") == PARAGRAPHS
