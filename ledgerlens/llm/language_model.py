"""Language-model scores from a log-frequency Bloom filter.

Counts of word pairs are rounded down to steps on a logarithmic scale. The
filter stores a pair once for every step up to its own, so its count is read by
probing one step after the other until one is missing. Every pair is stored,
however rare. The filter is cut into shards by key, each with the exact counts
of its words, and their number grows with the corpus; texts send each shard the
keys that it owns and get the counts back.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import staged
from ledgerlens.llm.words import WordIds, id_runs, sums

# Words with this share of all tokens, at most a million, go to every worker; the others are looked up in their shard.
WORD_SHARE = 1e-6
SHARD_BYTES = 6_000_000
STEP = 1.3
PROBES = 4
BITS_PER_ENTRY = 12
PAIR_WEIGHT = 0.6
# The end of a text is a token; its name has a blank, so no word is like it.
END = xxhash.xxh64_intdigest(b" end")
MIX = np.uint64(0x9E3779B97F4A7C15)
TOKENS_AT_ONCE = 1_000_000


def _scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ (x >> np.uint64(29))) * MIX


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return _scramble(first + MIX) ^ second


class FrequencyFilter:
    """Bloom filter of n-gram keys with their counts in logarithmic steps from ``least`` on."""

    def __init__(self, entries: int, least: int):
        self.least = max(1, least)
        self.mask = np.uint64((1 << max(10, math.ceil(math.log2(max(1, entries) * BITS_PER_ENTRY)))) - 1)
        self.bits = np.zeros((int(self.mask) + 1) // 8, np.uint8)

    @classmethod
    def of(cls, bits: bytes) -> FrequencyFilter:
        """A filter to read, from the ``bits`` of one that counts from 1."""
        stored = cls(0, 1)
        stored.bits, stored.mask = np.frombuffer(bits, np.uint8), np.uint64(len(bits) * 8 - 1)
        return stored

    @staticmethod
    def steps(counts: np.ndarray, least: int) -> np.ndarray:
        """How many steps a count reaches; at least 1."""
        return 1 + np.floor(np.log(np.maximum(counts / max(1, least), 1)) / math.log(STEP) + 1e-9).astype(np.int64)

    def _places(self, keys: np.ndarray, step: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        a = _scramble(keys + np.array([step], np.uint64) * MIX)
        b = _scramble(a) | np.uint64(1)
        for _ in range(PROBES):
            a = a + b
            place = a & self.mask
            yield (place >> np.uint64(3)).astype(np.int64), np.uint8(1) << (place & np.uint64(7)).astype(np.uint8)

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        steps = self.steps(counts, self.least)
        for step in range(1, steps.max(initial=0) + 1):
            for place, bit in self._places(keys[steps >= step], step):
                np.bitwise_or.at(self.bits, place, bit)

    def probe(self, keys: np.ndarray) -> np.ndarray:
        """The number of steps stored for each key; 0 if it is not there."""
        reached, alive, step = np.zeros(len(keys), np.int64), np.arange(len(keys)), 1
        while len(alive):
            there = np.ones(len(alive), bool)
            for place, bit in self._places(keys[alive], step):
                there &= (self.bits[place] & bit) != 0
            alive = alive[there]
            reached[alive] = step
            step += 1
        return reached

    def at_least(self, steps: np.ndarray) -> np.ndarray:
        """The smallest count that reaches ``steps``; 0 for none."""
        return np.where(steps > 0, self.least * STEP ** (steps - 1.0), 0.0)


@dataclass
class Model:
    """``common`` holds the ids of common words in order, ``counts`` their counts; ``stored`` has a row per shard."""

    tokens: int
    types: int
    common: np.ndarray
    counts: np.ndarray
    shards: int
    stored: DataFrame | None = None


def _shifted(values: np.ndarray, starts: np.ndarray, first: object = np.uint64(END)) -> np.ndarray:
    """Each token's predecessor; the end of a text stands before its first token."""
    before = np.roll(values, 1)
    before[starts[:-1]] = first
    return before


def _by_shard(keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts ``keys`` by shard, and where each shard starts in it."""
    shard = (keys >> np.uint64(32)) % np.uint64(shards)
    order = np.argsort(shard, kind="stable")
    return order, np.searchsorted(shard[order], np.arange(shards + 1, dtype=np.uint64))


def _placed(pairs: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each pair, followed by the 32 bits that tell it apart there.

    Two pairs of a shard are taken for one far less often than the filter errs.
    """
    return ((pairs >> np.uint64(32)) % np.uint64(shards) << np.uint64(32)) | (pairs & np.uint64(0xFFFFFFFF))


def _shard_starts(placed: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard starts in sorted ``placed`` pairs."""
    return np.searchsorted(placed, np.arange(shards + 1, dtype=np.uint64) << np.uint64(32))


def _planes(values: np.ndarray) -> bytes:
    """32-bit numbers as their first bytes, then their second ones and so on, which compresses small numbers well."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_planes(stored: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(stored, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _sorted_keys(column: pa.ChunkedArray) -> list[np.ndarray]:
    """Sorted 32-bit keys from each value of a column that holds their differences."""
    return [np.cumsum(_from_planes(v), dtype=np.uint32) for v in column.to_pylist()]


def _differences(keys: np.ndarray) -> bytes:
    return _planes(np.diff(keys, prepend=np.uint32(0)))


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    types, place = np.unique(keys, return_inverse=True)
    return types, np.bincount(place, counts, len(types)).astype(np.int64)


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], f.type) for k, f in enumerate(schema)], schema=schema)


def _counted(docs: DataFrame, text_col: str, shards: int) -> DataFrame:
    """A row per shard: ``words`` and their exact ``counts``, ``tokens``, ``types``, and the ``bits`` of the filter of pairs."""
    partial = pa.schema([("shard", pa.int64()), *((c, pa.binary()) for c in ("words", "word_n", "pairs", "pair_n"))])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, words, pairs, held = WordIds(), [], [], 0

        def counted() -> pa.RecordBatch:
            w, w_n = np.unique(np.concatenate(words), return_counts=True)
            order, w_at = _by_shard(w, shards)
            w, w_n = w[order], w_n[order]
            p, p_n = np.unique(np.concatenate(pairs), return_counts=True)
            p_at, p = _shard_starts(p, shards), p.astype(np.uint32)
            return _table([
                (k, w[a:b].tobytes(), _planes(w_n[a:b]), _differences(p[c:d]), _planes(p_n[c:d]))
                for k, (a, b, c, d) in enumerate(zip(w_at, w_at[1:], p_at, p_at[1:])) if b > a or d > c], partial)

        for batch in batches:
            for _, found, starts in id_runs(batch.column(0), ids, END):
                words.append(found)
                pairs.append(_placed(pair_keys(_shifted(found, starts), found), shards))
                held += len(found)
                if held >= TOKENS_AT_ONCE:
                    yield counted()
                    words, pairs, held = [], [], 0
        if held:
            yield counted()

    full = pa.schema([("shard", pa.int64()), ("tokens", pa.int64()), ("types", pa.int64()), *((c, pa.binary()) for c in ("words", "counts", "bits"))])

    def store(group: pa.Table) -> pa.Table:
        word_n, pair_n = (np.concatenate([_from_planes(v) for v in group[c].to_pylist()]) for c in ("word_n", "pair_n"))
        words, counts = _summed(_joined(group["words"], np.uint64), word_n)
        pairs, n = _summed(np.concatenate(_sorted_keys(group["pairs"])), pair_n)
        stored = FrequencyFilter(int(FrequencyFilter.steps(n, 1).sum()), 1)
        stored.add(pairs.astype(np.uint64), n)
        return pa.Table.from_batches([_table(
            [(group["shard"][0].as_py(), int(counts.sum()), len(words), words.tobytes(), counts.tobytes(), stored.bits.tobytes())], full)])

    return docs.select(text_col).mapInArrow(count, "shard long, words binary, word_n binary, pairs binary, pair_n binary") \
        .groupBy("shard").applyInArrow(store, "shard long, tokens long, types long, words binary, counts binary, bits binary")


def train(docs: DataFrame, text_col: str = "text", word_share: float = WORD_SHARE) -> Model:
    """Count all words and pairs of ``docs``. A null text is empty; no rows give an empty model."""
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    shards = 1 + size // SHARD_BYTES
    stored = staged(_counted(docs, text_col, shards), "language_model")
    tokens, types = stored.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("types"), F.lit(0))).first()
    least = max(1, math.ceil(word_share * tokens))

    def common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, n = _joined(batch.column(0), np.int64), _joined(batch.column(1), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(keys[n >= least]), pa.array(n[n >= least])], ["key", "n"])

    # No more words than 1 / word_share can have that share.
    words = stored.select("words", "counts").mapInArrow(common, "key long, n long").toPandas()
    keys, n = words["key"].to_numpy(np.int64).view(np.uint64), words["n"].to_numpy(np.int64)
    order = np.argsort(keys)
    return Model(tokens, types, keys[order], n[order], shards, stored)


def _looked_up(keys: np.ndarray, known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The value of each key in the sorted ``known``; 0 if it is not there."""
    if not len(known):
        return np.zeros(len(keys), np.int64)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, values[at], 0)


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    ``score`` is the model's log10 probability of the text, from pairs and
    words; ``base_score`` that of a word model with one added to exact counts.
    A null text is empty and has only its end. Repeated rows are scored alike.
    Other columns are ignored; an empty table gives an empty result.
    """
    tokens, types, shards = model.tokens, model.types, model.shards
    shared = docs.sparkSession.sparkContext.broadcast((model.common, model.counts))
    block = pa.schema([("block", pa.int64()), ("n", pa.int64()), ("doc_ids", pa.list_(pa.int64())), *((c, pa.binary()) for c in ("starts", "words", "places"))])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Texts of about ``TOKENS_AT_ONCE`` in a row: their different words, and each token's place among them."""
        ids, name, doc_ids, runs, lengths, held = WordIds(), None, [], [], [], 0

        def packed() -> pa.RecordBatch:
            words, places, times = np.unique(np.concatenate(runs), return_inverse=True, return_counts=True)
            # Frequent words come first, so most places are small numbers.
            order = np.argsort(-times, kind="stable")
            rank = np.empty(len(words), np.int64)
            rank[order] = np.arange(len(words))
            words, places = words[order], rank[places]
            starts = np.concatenate(([0], np.cumsum(np.concatenate(lengths))))
            return _table([(name, held, doc_ids, starts.astype(np.int64).tobytes(), words.tobytes(), _planes(places))], block)

        for batch in batches:
            for first, found, starts in id_runs(batch.column(2), ids, END):
                name = batch.column(0)[first].as_py() if name is None else name
                doc_ids += batch.column(1).slice(first, len(starts) - 1).to_pylist()
                runs.append(found)
                lengths.append(np.diff(starts))
                held += len(found)
                if held >= TOKENS_AT_ONCE:
                    yield packed()
                    name, doc_ids, runs, lengths, held = None, [], [], [], 0
        if held:
            yield packed()

    def wanted(words: np.ndarray, places: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Counts of common words, and by shard the places of the other words and the different pairs, with each token's pair."""
        counts = _looked_up(words, *shared.value)
        rare = np.flatnonzero(counts == 0)
        order, rare_at = _by_shard(words[rare], shards)
        found = words[places]
        pairs, pair = np.unique(_placed(pair_keys(_shifted(found, starts), found), shards), return_inverse=True)
        return counts, rare[order], rare_at, pairs.astype(np.uint32), _shard_starts(pairs, shards), pair

    def read(row: dict) -> tuple[np.ndarray, ...]:
        return np.frombuffer(row["words"], np.uint64), _from_planes(row["places"]), np.frombuffer(row["starts"], np.int64)

    request = pa.schema([("block", pa.int64()), ("shard", pa.int64()), ("words", pa.binary()), ("pairs", pa.binary())])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = batch.slice(k, 1).to_pylist()[0]
                words, places, starts = read(row)
                _, rare, rare_at, pairs, pairs_at, _ = wanted(words, places, starts)
                rare = words[rare]
                yield _table([
                    (row["block"], shard, rare[a:b].tobytes(), _differences(pairs[c:d]))
                    for shard, (a, b, c, d) in enumerate(zip(rare_at, rare_at[1:], pairs_at, pairs_at[1:])) if b > a or d > c], request)

    answer = pa.schema([("block", pa.int64()), ("shard", pa.int64()), ("counts", pa.binary()), ("steps", pa.binary())])

    def reply(asked: pa.Table, stored: pa.Table) -> pa.Table:
        known, counts = _joined(stored["words"], np.uint64), _joined(stored["counts"], np.int64)
        pairs = FrequencyFilter.of(stored["bits"][0].as_py()) if len(stored) else FrequencyFilter(0, 1)
        found = _looked_up(_joined(asked["words"], np.uint64), known, counts).astype(np.int64)
        steps = pairs.probe(np.concatenate(_sorted_keys(asked["pairs"])).astype(np.uint64)).astype(np.uint8)
        rows, w, p = [], 0, 0
        for r in asked.select(["block", "shard", "words", "pairs"]).to_pylist():
            w_end, p_end = w + len(r["words"]) // 8, p + len(r["pairs"]) // 4
            rows.append((r["block"], r["shard"], found[w:w_end].tobytes(), steps[p:p_end].tobytes()))
            w, p = w_end, p_end
        return pa.Table.from_batches([_table(rows, answer)])

    result = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])

    def finish(texts: pa.Table, answers: pa.Table) -> pa.Table:
        row = texts.to_pylist()[0]
        words, places, starts = read(row)
        counts, rare, _, _, _, pair = wanted(words, places, starts)
        answers = answers.sort_by("shard")
        counts[rare] = _joined(answers["counts"], np.int64)
        steps = _joined(answers["steps"], np.uint8)[pair].astype(np.int64)
        n = counts[places]
        context = _shifted(n, starts, counts[np.flatnonzero(words == np.uint64(END))[0]])
        together = np.where(steps > 0, STEP ** (steps - 1.0), 0)
        weight = np.where(context > 0, PAIR_WEIGHT, 0)
        # A new word is as likely as one that was seen once.
        p = weight * np.minimum(together / np.maximum(context, 1), 1) + (1 - weight) * np.maximum(n, 1) / (tokens + 1)
        length = np.diff(starts)
        base = sums(np.log10(n + 1.0), starts) - length * math.log10(tokens + types + 1)
        return pa.Table.from_arrays([
            pa.array(row["doc_ids"], pa.int64()), pa.array(length), pa.array(sums(n > 0, starts).astype(np.int64)),
            pa.array(base), pa.array(sums(np.log10(p), starts))], schema=result)

    texts = staged(
        docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("doc_id"), text_col)
        .mapInArrow(blocks, "block long, n long, doc_ids array<long>, starts binary, words binary, places binary"), "tokens")
    # Where far more is scored than was learned from, copies of a shard share its requests.
    copies = 1 + (texts.agg(F.sum("n")).first()[0] or 0) // (4 * max(tokens, TOKENS_AT_ONCE))
    asked = texts.mapInArrow(ask, "block long, shard long, words binary, pairs binary") \
        .withColumn("copy", F.pmod(F.xxhash64("block"), F.lit(copies)))
    stored = model.stored.select("shard", "words", "counts", "bits", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))).alias("copy"))
    answers = asked.groupBy("shard", "copy").cogroup(stored.groupBy("shard", "copy")) \
        .applyInArrow(reply, "block long, shard long, counts binary, steps binary")
    return texts.groupBy("block").cogroup(answers.groupBy("block")) \
        .applyInArrow(finish, "doc_id long, n_tokens long, n_known long, base_score double, score double") \
        .select("doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
