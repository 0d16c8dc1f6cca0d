"""Mixing sources to target weights by systematic sampling.

Within each source, documents stand in order of size. Each is expected in the
mix as often as the source's target size is of its size. These expected copies
are summed up in that order, starting from one random offset, and a document is
taken once for every whole number that its own share crosses. Every document's
number of copies is so the expected one, rounded up or down, and each source
comes as near to its target as a single document allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.llm.storage import staged
from ledgerlens.operators.joins import broadcast_if_small

WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2.0
SEED = 17
WORD = r"[^\x20\x09-\x0D]+"
# Documents of one source and size are numbered in this many separate lots.
LOTS = 4096
OFFSET_STEPS = 1 << 20


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
                   max_repeats: float = MAX_REPEATS) -> DataFrame:
    """``source``, ``source_no``, ``source_size`` and ``target`` of each source of ``sizes`` (``source``, ``size``).

    Sources, in order of their names with null last, get the weights in turn.
    All targets together are ``total_share`` of all sizes. A target stops at
    ``max_repeats`` times the source's size, and what it leaves goes to the
    others by weight. The windows here run over one row per source.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_ceiling = Window.orderBy("ceiling", "source_no")
    before, rest = by_ceiling.rowsBetween(Window.unboundedPreceding, -1), by_ceiling.rowsBetween(0, Window.unboundedFollowing)
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(by_name))
        .withColumn("weight", F.element_at(cycle, (F.col("source_no") - 1) % len(weights) + 1))
        .withColumn("most", F.col("source_size") * F.lit(float(max_repeats)))
        # A source is full when the common level, in words per unit of weight, reaches its ceiling.
        .withColumn("ceiling", F.col("most") / F.col("weight"))
        .withColumn("wanted", F.sum("source_size").over(everything) * F.lit(float(total_share)))
        .withColumn("level", (F.col("wanted") - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(rest))
        .withColumn("level", F.min_by(F.when(F.col("level") <= F.col("ceiling"), F.col("level")),
                                      F.when(F.col("level") <= F.col("ceiling"), F.col("ceiling"))).over(everything))
        .select("source", "source_no", "source_size",
                F.coalesce(F.least("most", F.col("level") * F.col("weight")), "most").alias("target"))
    )


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        seed: int = SEED, **shares) -> DataFrame:
    """Every row with its number of ``copies`` in the mix, and what led to it.

    Returns ``doc_id``, ``source``, ``size`` (words; null text: 0),
    ``source_size``, ``target`` (of the source), ``copies`` and ``taken``
    (words taken, repeats counted). A null source is a source of its own. Rows
    that repeat an id take part one by one. An empty table gives an empty
    result. Equal input gives equal output, however it is partitioned.
    """
    sizes = staged(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                               word_count(F.col(text_col)).alias("size")), "sizes")
    targets = staged(source_targets(sizes, **shares), "targets")
    placed = (
        sizes.alias("s").join(broadcast_if_small(targets).alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
        .select("doc_id", "s.source", "size", "source_no", "source_size", "target",
                F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(LOTS)).alias("lot"))
    )
    # A document's number within its source: those of smaller size, those of
    # earlier lots, and those before it in its own lot.
    lots = placed.groupBy("source_no", "size", "lot").agg(F.count("*").alias("held"))
    in_size = Window.partitionBy("source_no", "size").orderBy("lot").rowsBetween(Window.unboundedPreceding, -1)
    in_source = Window.partitionBy("source_no").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    smaller = lots.groupBy("source_no", "size").agg(F.sum("held").alias("held")) \
        .select("source_no", "size", F.coalesce(F.sum("held").over(in_source), F.lit(0)).alias("smaller"))
    earlier = lots.select("source_no", "size", "lot", F.coalesce(F.sum("held").over(in_size), F.lit(0)).alias("earlier")) \
        .join(smaller, ["source_no", "size"])
    in_lot = Window.partitionBy("source_no", "size", "lot").orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), "source_no"), F.lit(OFFSET_STEPS)) / F.lit(float(OFFSET_STEPS))
    number = F.col("smaller") + F.col("earlier") + F.col("place")
    return (
        placed.withColumn("place", F.row_number().over(in_lot)).join(earlier, ["source_no", "size", "lot"])
        .withColumn("copies", F.floor(number * expected + offset) - F.floor((number - 1) * expected + offset))
        .select("doc_id", "source", "size", "source_size", "target", "copies",
                (F.col("copies") * F.col("size")).alias("taken"))
    )


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", **settings) -> DataFrame:
    """The mix itself: each taken row of ``docs`` once per copy, with the copy's number in ``mix_copy``.

    Where ids repeat or are null, each of their rows is taken as often as the
    one taken most often. Columns named ``mix_copy`` and ``mix_copies`` are replaced.
    """
    copies = mix(docs, id_col, **settings).groupBy("doc_id").agg(F.max("copies").alias("mix_copies")).where("mix_copies > 0")
    kept = docs.drop("mix_copy", "mix_copies")
    taken = kept.join(copies.withColumnRenamed("doc_id", "mix_id"), F.col(id_col).eqNullSafe(F.col("mix_id")))
    return taken.withColumn("mix_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("mix_copies")))) \
        .select(*kept.columns, "mix_copy")
