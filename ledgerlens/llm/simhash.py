"""Near duplicates by SimHash fingerprints and a self-join of binary tries.

Each text gets a 64-bit fingerprint of its word shingles. Texts whose
fingerprints differ in at most a few bits are linked, and linked texts form
groups.

To find the links, fingerprints are kept in binary tries. Pairs of trie nodes
are visited together from the root down; the bits in which their paths differ
are added up, and a pair is given up as soon as they exceed the limit. Two
fingerprints that differ in at most ``d`` bits agree on at least one of ``d + 1``
blocks of bits, so each trie holds the fingerprints that agree on one block and
tries are independent of each other. A trie that would hold too many is split
again by the same rule on its remaining bits, until none does; no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import smallest_reachable
from ledgerlens.llm.storage import staged
from ledgerlens.llm.words import text_runs

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
TRIE_LEAVES = 4096
LEAVES_AT_ONCE = 100_000
BITS = 64


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The bits set in over half of the shingles' XXH64 values; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(*(words[k:] for k in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles], "<u8")
    ones = np.zeros(BITS, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        part = hashes[k : k + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``print`` (the fingerprint as a signed long) of every row."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t, shingle_words) for _, run in text_runs(batch.column(1)) for t in run]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(found, np.uint64).view(np.int64))],
                                             ["doc_id", "print"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(of_batches, "doc_id long, print long")


def linked_leaves(prints: np.ndarray, tries: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions whose fingerprints lie in the same trie and differ in at most ``max_bits`` bits.

    ``prints`` are sorted within each trie and differ there; ``tries`` holds
    the position of each trie's first leaf, and the number of leaves at its end.
    """
    lo_a, hi_a, lo_b, hi_b = tries[:-1], tries[1:], tries[:-1], tries[1:]
    differ = np.zeros(len(lo_a), np.int64)
    for bit in range(BITS - 1, -1, -1):
        ones = np.concatenate(([0], np.cumsum((prints >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)))
        mid_a, mid_b = hi_a - (ones[hi_a] - ones[lo_a]), hi_b - (ones[hi_b] - ones[lo_b])
        cross = lo_a != lo_b
        pairs = [
            np.concatenate(x) for x in (
                (lo_a, mid_a, lo_a, mid_a[cross]), (mid_a, hi_a, mid_a, hi_a[cross]),
                (lo_b, mid_b, mid_b, lo_b[cross]), (mid_b, hi_b, hi_b, mid_b[cross]),
                (differ, differ, differ + 1, differ[cross] + 1),
            )
        ]
        lo_a, hi_a, lo_b, hi_b, differ = pairs
        keep = (differ <= max_bits) & (hi_a > lo_a) & (hi_b > lo_b) & ((lo_a != lo_b) | (hi_a - lo_a > 1))
        lo_a, hi_a, lo_b, hi_b, differ = (x[keep] for x in pairs)
        if not len(lo_a):
            break
    return lo_a, lo_b


def _star_links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """For each leaf with links in its trie, a link to the smallest document it reaches there."""
    for batch in batches:
        sizes = np.diff(batch.column(0).offsets.to_numpy())
        leaves = batch.column(0).flatten()
        prints, docs = (leaves.field(k).to_numpy() for k in (0, 1))
        ends = np.cumsum(sizes)
        first = 0
        while first < len(sizes):
            start = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, start + LEAVES_AT_ONCE, side="right")))
            own, ids = prints[start : ends[last - 1]].view(np.uint64), docs[start : ends[last - 1]]
            order = np.lexsort((own, np.repeat(np.arange(last - first), sizes[first:last])))
            own, ids = own[order], ids[order]
            a, b = linked_leaves(own, np.concatenate(([0], np.cumsum(sizes[first:last]))), max_bits)
            least, before = ids.copy(), None
            while before is None or (least != before).any():
                before = least.copy()
                np.minimum.at(least, a, before[b])
                np.minimum.at(least, b, before[a])
            moved = least != ids
            yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(least[moved])], ["a", "b"])
            first = last


def _blocks(fixed: int, parts: int) -> list[int]:
    """``fixed`` (a mask of bits) with one of ``parts`` blocks of the other bits added, for each block."""
    free = [k for k in range(BITS) if not fixed >> k & 1]
    cuts = [len(free) * k // parts for k in range(parts + 1)]
    return [fixed | sum(1 << k for k in free[lo:hi]) for lo, hi in zip(cuts, cuts[1:])]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def near_links(nodes: DataFrame, max_bits: int = MAX_BITS, trie_leaves: int = TRIE_LEAVES) -> DataFrame:
    """Links ``a``, ``b`` that join all of ``nodes`` (distinct ``print``, with ``doc_id``) within ``max_bits`` bits.

    Pairs are reduced to one link per leaf and trie, so the result has at most
    as many rows as there are leaves.
    """
    split = {0: _blocks(0, max_bits + 1)}
    waiting = nodes.select("print", "doc_id", F.lit(0).cast("long").alias("mask"))
    links = None
    while True:
        parts = F.create_map(*(x for mask, subs in split.items() for x in (
            F.lit(_signed(mask)).cast("long"), F.array(*(F.lit(_signed(s)).cast("long") for s in subs)))))
        keyed = waiting.select("print", "doc_id", F.explode(parts[F.col("mask")]).alias("mask")) \
            .withColumn("shared", F.col("print").bitwiseAND(F.col("mask")))
        sizes = keyed.groupBy("mask", "shared").agg(F.count("*").alias("leaves"))
        crowded = staged(sizes.where(F.col("leaves") > trie_leaves).select("mask", "shared"), "crowded")
        last = crowded.isEmpty()
        settled = keyed if last else keyed.join(crowded, ["mask", "shared"], "left_anti")
        tries = settled.groupBy("mask", "shared").agg(F.collect_list(F.struct("print", "doc_id")).alias("leaves")) \
            .where(F.size("leaves") > 1).select("leaves")
        found = tries.mapInArrow(lambda batches: _star_links(batches, max_bits), "a long, b long")
        links = found if links is None else links.union(found)
        if last:
            return links
        waiting = staged(keyed.join(crowded, ["mask", "shared"], "left_semi").select("print", "doc_id", "mask"), "waiting")
        split = {sub: _blocks(sub, max_bits + 1) for subs in split.values() for sub in subs}


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                          trie_leaves: int = TRIE_LEAVES) -> DataFrame:
    """Every row's ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id that the row reaches over links of at
    most ``max_bits`` differing bits, its own included. Null and empty texts
    have the fingerprint zero and are linked like any other. Repeated rows come
    back as often as they came, and a null id gets a null component. Other columns of ``docs`` are ignored, and an
    empty table gives an empty result.
    """
    prints = staged(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    nodes = staged(prints.where("doc_id IS NOT NULL").groupBy("print").agg(F.min("doc_id").alias("doc_id")), "nodes")
    groups = smallest_reachable(near_links(nodes, max_bits, trie_leaves))
    labelled = nodes.join(groups, nodes["doc_id"] == groups["node"], "left") \
        .select("print", F.coalesce("component", "doc_id").alias("component_id"))
    return prints.join(labelled, "print", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of its near-duplicate group, all columns unchanged."""
    groups = near_duplicate_groups(docs, id_col, text_col, **settings)
    dropped = groups.where("component_id <> doc_id").select(F.col("doc_id").alias(id_col))
    return docs.join(dropped, id_col, "left_anti")
