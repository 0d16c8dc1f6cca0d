"""The pipeline's stages on rows with repeated and missing ids. All texts are made up."""

import numpy as np
import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "red blue green one two three sun moon star tree leaf root hill lake".split()


def rows(spark, texts):
    return spark.createDataFrame([(i, t, "en", "web", None) for i, t in texts], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def plain():
    random = np.random.default_rng(4)
    return [" ".join(random.choice(WORDS, 60)) for _ in range(12)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, plain):
    """Benchmark and labels of a source folder; rude texts are those with one made-up word."""
    path = str(tmp_path_factory.mktemp("source"))
    spark.createDataFrame([(1, plain[11])], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(k, 0, k % 2) for k in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def kept(found):
    return sorted(((r.doc_id, r.text) for r in found.collect()), key=repr)


def test_copies_go_row_by_row(spark, folder, plain):
    a, b, c = plain[:3]
    docs = rows(spark, [(1, a), (1, a), (1, b), (None, c), (None, c), (2, None), (3, "")])
    for stage in (corpus_pipeline.without_exact_copies, corpus_pipeline.without_near_copies):
        found = kept(stage(spark, docs, folder))
        assert [x for x in found if x[1]] == sorted([(1, a), (1, b), (None, c)], key=repr)
        assert len(found) == 4  # one of the two empty texts stays


def test_contaminated_rows_go(spark, folder, plain):
    held = "Before it. " + plain[11] + " After it."
    docs = rows(spark, [(1, held), (1, plain[0]), (None, held), (None, plain[1]), (2, None)])
    assert kept(corpus_pipeline.without_benchmarks(spark, docs, folder)) == sorted(
        [(1, plain[0]), (None, plain[1]), (2, None)], key=repr)


def test_toxic_rows_go(spark, folder, plain):
    random = np.random.default_rng(6)
    text = lambda rude: " ".join(random.choice(WORDS, 30)) + (" grumblefrotz you grumblefrotz" if rude else "")
    labelled = [(k, text(k % 2)) for k in range(200)]
    docs = rows(spark, labelled + [(None, text(True)), (None, text(False)), (500, None)])
    found = kept(corpus_pipeline.without_toxic(spark, docs, folder))
    assert len(found) == 102 and not [t for _, t in found if t and "grumblefrotz" in t]


def test_mix_keeps_rows_without_an_id(spark, folder, plain):
    docs = rows(spark, [(None, plain[0]), (1, plain[1]), (1, plain[2]), (2, plain[3])])
    found = corpus_pipeline.mixed(spark, docs, folder)
    assert {r.text for r in found.collect()} == set(plain[:4])


def test_no_documents(spark, folder):
    docs = rows(spark, [(1, "x")]).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
