"""Grouping of spelling variants: words one edit apart, each led to its most frequent form.

Words stand in a trie whose levels are letter groups: a word takes the branch of
how often it holds the first group, then the second, and so on, so a leaf holds
the words made of the same letters. One inserted, deleted or replaced letter
changes these counts by one surplus and one deficit at most. A search for the
words near another one goes down the trie depth first and spends this budget
where a branch's count differs from its own, the surplus first, so that each pair of
words is met from one side only; the words of the leaves it reaches are then
compared letter by letter.

One edit leaves the first two or the last two letters as they are, so there is a
trie for each such beginning and each such ending, and a word stands in two. Where
a trie is too large for a task, as many upper levels as it takes become part of its
key, and every word is sent to all subtrees that its budget reaches.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from operator import ne

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import staged
from ledgerlens.llm.words import text_runs

RUN = re.compile("[A-Za-zÀ-ÿ]+")
MIN_LETTERS = 5
MIN_COUNT = 3
#: A form has to be this many times as frequent as its variant.
LEAD = 2
SUBTREE_WORDS = 20_000
SEARCHED_AT_ONCE = 20_000
LEAF_WORDS = 16
COUNTED_AT_ONCE = 600_000

#: Plain letters each have a level, those that tell most words apart first; accented ones share some.
LETTERS = "eaoitnrslducmphgbfvykwjxzq"
SHARED = 16
LEVELS = len(LETTERS) + SHARED


def level_count(level: int, word: Column) -> Column:
    """How many letters of ``word`` belong to a level."""
    if level < len(LETTERS):
        group = LETTERS[level]
    else:
        group = "".join(chr(c) for c in range(0xC0, 0x100) if c % SHARED == level - len(LETTERS))
    return F.length(word) - F.length(F.translate(word, group, ""))


def letter_counts(words: list[str]) -> np.ndarray:
    """The counts of all levels, one row a word."""
    level = np.full(0x100, -1)
    level[[ord(c) for c in LETTERS]] = np.arange(len(LETTERS))
    level[0xC0:] = len(LETTERS) + np.arange(0xC0, 0x100) % SHARED
    codes = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
    rows = np.repeat(np.arange(len(words)), [len(w) for w in words])
    found = np.bincount(rows * LEVELS + level[codes], minlength=len(words) * LEVELS)
    return found.reshape(-1, LEVELS)


def one_edit_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns one word into the other."""
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(map(ne, a, b)) == 1
    same = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    return a[same + 1 :] == b[same:]


def letter_blocks(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Up to three letters after the second one and as many from the end, as numbers, and how many such letters count.

    The two blocks of a word never overlap, so one edit leaves one of them as it is.
    """
    blocks = "".join(w[2:5].ljust(4, "\0") + w[:-4:-1].ljust(4, "\0") for w in words)
    lengths = np.minimum([(len(w) - 2) // 2 for w in words], 3)
    return np.frombuffer(blocks.encode("latin-1"), "<u4").reshape(-1, 2), lengths


class CountTrie:
    """A trie over the letter counts of ``words`` from level ``top`` on.

    Each level is a sorted array of (parent, count) keys. Nodes with few words are leaves.
    """

    def __init__(self, words: list[str], top: int = 0):
        counts = letter_counts(words)
        self.words, self.top, self.base = words, top, int(counts.max(initial=0)) + 3
        self.blocks, self.lengths = letter_blocks(words)
        node, self.levels = np.zeros(len(words), np.int64), []
        for level in range(top, LEVELS):
            keys, node = np.unique(node * self.base + counts[:, level] + 1, return_inverse=True)
            order = np.argsort(node, kind="stable")
            starts = np.searchsorted(node[order], np.arange(len(keys) + 1))
            self.levels.append((keys, order, starts))
            if np.diff(starts).max(initial=0) <= LEAF_WORDS:
                break

    def near(self, words: list[str], surplus: np.ndarray, deficit: np.ndarray,
             at_once: int = SEARCHED_AT_ONCE) -> Iterator[tuple[int, int]]:
        """Pairs (place in ``words``, place in the trie) one edit apart, within what is left of the budgets.

        Of two words that stand in the trie and are both searched for, only one finds the other.
        Branches wait on a stack, many searches at a time; a large bundle is cut in two, so memory stays bounded.
        """
        if not words or not self.words:
            return
        counts, known, start = letter_counts(words), letter_blocks(words), np.zeros(len(words), np.int64)
        if self.top == LEVELS:  # All words have the same counts.
            self.levels = [(start[:1], np.arange(len(self.words)), np.array([0, len(self.words)]))]
            yield from self._verified(0, words, known, np.arange(len(words)), start, surplus, at_once)
            return
        waiting = [(0, np.arange(len(words)), start, surplus, deficit)]
        while waiting:
            depth, who, node, more, less = waiting.pop()
            if len(who) > at_once:
                half = len(who) // 2
                waiting += [(depth, *(x[part] for x in (who, node, more, less))) for part in (slice(half, None), slice(half))]
                continue
            (keys, _, starts), found = self.levels[depth], []
            own = node * self.base + np.minimum(counts[who, self.top + depth], self.base - 2) + 1
            for change in (0, 1, -1):
                place = np.minimum(np.searchsorted(keys, own + change), len(keys) - 1)
                left_more, left_less = more - max(change, 0), less - max(-change, 0)
                hit = (keys[place] == own + change) & (left_more >= 0) & (left_less >= 0)
                hit &= (change >= 0) | (more == 0)
                found.append((who[hit], place[hit], left_more[hit], left_less[hit]))
            who, node, more, less = (np.concatenate(x) for x in zip(*found))
            leaf = starts[node + 1] - starts[node] <= LEAF_WORDS
            if depth + 1 == len(self.levels):
                leaf[:] = True
            yield from self._verified(depth, words, known, who[leaf], node[leaf], more[leaf], at_once)
            if not leaf.all():
                waiting.append((depth + 1, *(x[~leaf] for x in (who, node, more, less))))

    def _verified(self, depth: int, words: list[str], known: tuple[np.ndarray, np.ndarray], who: np.ndarray,
                  node: np.ndarray, more: np.ndarray, at_once: int) -> Iterator[tuple[int, int]]:
        """Pairs one edit apart among searches and the words of the leaves they have reached."""
        _, order, starts = self.levels[depth]
        (blocks, lengths), sizes = known, starts[node + 1] - starts[node]
        before = np.concatenate(([0], np.cumsum(sizes)))
        for first in range(0, int(before[-1]), at_once * LEAF_WORDS):
            pair = np.arange(first, min(first + at_once * LEAF_WORDS, before[-1]))
            search = np.searchsorted(before, pair, side="right") - 1
            a, b = who[search], order[starts[node[search]] + pair - before[search]]
            counted = (np.uint32(1) << (8 * np.minimum(lengths[a], self.lengths[b])).astype(np.uint32)) - np.uint32(1)
            likely = (((blocks[a] ^ self.blocks[b]) & counted[:, None]) == 0).any(axis=1)
            for x, y, same in zip(a[likely].tolist(), b[likely].tolist(), more[search[likely]].tolist()):
                # Words whose counts have agreed so far meet from both sides.
                if (not same or words[x] < self.words[y]) and one_edit_apart(words[x], self.words[y]):
                    yield x, y


def count_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                correct: Callable[[Counter[str], str | None], Counter[str]] | None = None) -> DataFrame:
    """``word`` and ``n`` for all runs of letters; only A-Z are lower-cased, null texts have none.

    ``correct`` may change the counts of each document before they are added up;
    it takes them and the document's id as text.
    """

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for first, run in text_runs(batch.column(1)):
                for row, text in enumerate(run, first):
                    found = Counter(RUN.findall(text.lower().decode("utf-8", "replace")))
                    total.update(correct(found, ids[row]) if correct else found)
                    if len(total) > COUNTED_AT_ONCE:
                        yield _as_batch(total)
                        total.clear()
        yield _as_batch(total)

    counted = docs.select(F.col(id_col).cast("string"), text_col).mapInArrow(of_batches, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _as_batch(total: Counter[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], ["word", "n"])


def _subtree_levels(words: DataFrame, most: int) -> int:
    """How many upper levels leave no subtree of ``words`` (``word``, ``trie``) with over ``most`` words, or all of them."""
    for levels in range(LEVELS + 1):
        sizes = words.groupBy("trie", *(level_count(k, F.col("word")).alias(f"l{k}") for k in range(levels))).count()
        if (sizes.agg(F.max("count")).first()[0] or 0) <= most:
            return levels
    return LEVELS


def near_words(words: DataFrame, subtree_words: int = SUBTREE_WORDS) -> DataFrame:
    """For each of ``words`` (``word``, ``n``) with others one edit apart: ``n_near`` and the most frequent, ``best``.

    Words need four letters or more. ``best`` is a struct of ``less`` (its count,
    negative) and ``word``; ties go to the first in code-point order.
    """
    ends = F.array(F.concat(F.lit("^"), F.left("word", F.lit(2))), F.concat(F.right("word", F.lit(2)), F.lit("$")))
    placed = words.select("word", "n", F.explode(ends).alias("trie"))
    levels = _subtree_levels(placed, subtree_words)
    path = F.concat_ws(".", "trie", *(level_count(k, F.col("word")) for k in range(levels)))
    leaves = placed.select("word", "n", path.alias("trie"))
    searches = placed.select("word", "n", "trie", F.lit(1).alias("surplus"), F.lit(1).alias("deficit"))
    for level in range(levels):
        count = level_count(level, F.col("word"))
        steps = F.array(*(
            F.struct(F.concat_ws(".", "trie", count + change).alias("trie"), (count + change).alias("count"),
                     (F.col("surplus") - max(change, 0)).alias("surplus"), (F.col("deficit") - max(-change, 0)).alias("deficit"))
            for change in (0, 1, -1)))
        searches = searches.select("word", "n", F.explode(steps).alias("s")).select("word", "n", "s.*") \
            .where("surplus >= 0 AND deficit >= 0 AND count >= 0 AND (deficit = 1 OR surplus = 0)").drop("count")

    def search(searched: pa.Table, held: pa.Table) -> pa.Table:
        best: dict[str, tuple[int, str]] = {}
        times: dict[str, int] = defaultdict(int)
        if len(held) and len(searched):
            mine, theirs = searched["word"].to_pylist(), held["word"].to_pylist()
            my_n, their_n = searched["n"].to_pylist(), held["n"].to_pylist()
            budgets = (searched[c].to_numpy() for c in ("surplus", "deficit"))
            by_ending = not searched["trie"][0].as_py().startswith("^")
            for a, b in CountTrie(theirs, levels).near(mine, *budgets):
                if by_ending and mine[a][:2] == theirs[b][:2]:
                    continue  # Found by their beginning.
                for word, rank in ((mine[a], (-their_n[b], theirs[b])), (theirs[b], (-my_n[a], mine[a]))):
                    times[word] += 1
                    best[word] = min(best.get(word, rank), rank)
        return pa.table({"word": pa.array(times.keys(), pa.string()), "n_near": pa.array(times.values(), pa.int64()),
                         "less": pa.array([best[w][0] for w in times], pa.int64()),
                         "near": pa.array([best[w][1] for w in times], pa.string())})

    found = searches.groupBy("trie").cogroup(leaves.groupBy("trie")).applyInArrow(
        search, "word string, n_near long, less long, near string")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                     F.min(F.struct("less", F.col("near").alias("word"))).alias("best"))


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain, for every ``word`` with a ``form``.

    Each step doubles the distance that all words have come along their chains.
    """
    known = staged(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = known.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = staged(known.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        known = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return known


def spelling_variants(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                      lead: int = LEAD, subtree_words: int = SUBTREE_WORDS) -> DataFrame:
    """Every long and frequent enough word of ``words`` (``word``, ``n``) with the form it is a variant of.

    ``form`` is the most frequent word one edit away, if at least ``lead``
    times as frequent, else null; ``root`` follows forms to the last one;
    ``min_letters`` is four at least. ``n_near`` counts all words one edit away and ``form_n`` is the form's
    ``n``. Words consist of letters as ``count_words`` finds them. No words
    give no rows.
    """
    kept = staged(words.where((F.length("word") >= min_letters) & (F.col("n") >= min_count)).select("word", "n"), "words")
    leads = -F.col("best.less") >= lead * F.col("n")
    found = staged(kept.join(near_words(kept, subtree_words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(leads, F.col("best.word")).alias("form"),
        F.when(leads, -F.col("best.less")).alias("form_n")), "forms")
    ends = roots(found.where("form IS NOT NULL"))
    return found.join(ends, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
