"""Exact duplicates by an extendible-hash index on shared files.

Texts are keyed by a 64-bit hash. The index is cut into buckets by leading bits
of the key: a directory is doubled, one bit at a time, wherever a bucket holds
more entries than its capacity, so each bucket covers one range of keys. The
files are laid out by key range, and each range has one owner task. Texts that
share a key are chained: they are the same only if all their bytes are.

Copies collapse before they are shuffled, so a text that makes up a third of
all rows reaches its owner as one row per input task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.llm.storage import staged

BUCKET_ENTRIES = 65_536
SPARE_BITS = 2


def _key(text: Column) -> Column:
    return F.xxhash64(text)


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def directory(keys: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> tuple[DataFrame, int]:
    """Where each slot of the directory points, and the directory's depth in bits.

    A slot is a value of the key's leading bits. The result has ``slot`` and
    ``bucket`` (a struct of the bucket's own ``depth`` and ``prefix``): the
    shallowest prefix of the slot under which the entries fit into one bucket.
    """
    depth = max(1, math.ceil(math.log2(max(1, keys.count()) / bucket_entries)) + SPARE_BITS)
    slots = keys.groupBy(F.shiftrightunsigned("key", 64 - depth).alias("slot")).agg(F.count("*").alias("entries"))
    prefixes = slots.select("slot", "entries", F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("depth")) \
        .withColumn("prefix", F.expr(f"shiftright(slot, {depth} - depth)"))
    fitting = prefixes.groupBy("depth", "prefix").agg(F.sum("entries").alias("held")) \
        .where((F.col("held") <= bucket_entries) | (F.col("depth") == depth))
    pointers = prefixes.join(fitting, ["depth", "prefix"]).groupBy("slot") \
        .agg(F.min(F.struct("depth", "prefix")).alias("bucket"))
    return pointers, depth


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """One entry per different text, written to shared files by range of ``key``.

    ``bucket``, ``key``, ``link`` (position in the chain of texts with that
    key), ``digest`` (SHA-256), ``keep_id`` (largest id) and ``copies``.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    entries = staged(
        docs.select(F.col(id_col).alias("id"), text.alias("content"))
        .groupBy(_key(F.col("content")).alias("key"), "content")
        .agg(F.max("id").alias("keep_id"), F.count("*").alias("copies"))
        .select("key", _digest(F.col("content")).alias("digest"), "keep_id", "copies"),
        "entries",
    )
    pointers, depth = directory(entries, bucket_entries)
    chain = Window.partitionBy("bucket", "key").orderBy("digest")
    return staged(
        entries.withColumn("slot", F.shiftrightunsigned("key", 64 - depth)).join(pointers, "slot")
        .select("bucket", "key", F.row_number().over(chain).alias("link"), "digest", "keep_id", "copies")
        .repartitionByRange("bucket.prefix", "key"),
        "index",
    )


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """For every row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of rows with the same text the one with the largest id stays; null counts
    as the empty text. Rows that repeat an id and its text are all marked
    alike. Other columns are ignored, and an empty table gives an empty result.
    """
    repeated = build_index(docs, id_col, text_col, bucket_entries).where("copies > 1").select("key", "digest", "keep_id", "copies")
    text = F.coalesce(F.col(text_col), F.lit(""))
    looked_up = docs.select(F.col(id_col).alias("doc_id"), _key(text).alias("key"), _digest(text).alias("digest")) \
        .join(repeated, ["key", "digest"], "left")
    keep = F.coalesce("keep_id", "doc_id")
    return looked_up.select(
        "doc_id", keep.alias("keep_id"), F.coalesce("copies", F.lit(1).cast("long")).alias("group_size"),
        keep.eqNullSafe(F.col("doc_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """The rows of ``docs`` that stay, all columns unchanged."""
    dropped = exact_duplicates(docs, id_col, text_col, **settings).where("NOT kept").select(F.col("doc_id").alias(id_col))
    return docs.join(dropped, id_col, "left_anti")
