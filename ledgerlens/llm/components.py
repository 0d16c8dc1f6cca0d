"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import staged


def smallest_reachable(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches.

    ``links`` has two integer columns, ``a`` and ``b``; direction and repeats
    mean nothing. Returns ``node`` and ``component`` for every node that is not
    itself the smallest of its component.

    Alternating star operations: every node first sends its larger neighbours,
    then its smaller ones, to the smallest node it knows. The table of links
    never grows, no component is ever held in one task, and the number of
    passes is about the logarithm of the longest path.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct()
    links, before = staged(links, "links"), None
    while (now := _signature(links)) != before:
        before = now
        both = links.union(links.select("low", "node"))
        nearest = both.groupBy("node").agg(F.min("low").alias("least"))
        larger = (
            both.join(nearest, "node").where("low > node")
            .select(F.col("low").alias("node"), F.least("node", "least").alias("low")).distinct()
        )
        nearest = larger.groupBy("node").agg(F.min("low").alias("least"))
        smaller = larger.join(nearest, "node").where("low > least").select(F.col("low").alias("node"), F.col("least").alias("low"))
        links = staged(smaller.union(nearest).distinct(), "links")
    return links.select("node", F.col("low").alias("component"))


def _signature(links: DataFrame) -> tuple:
    """Changes when the set of links changes: their number and two sums of hashes."""
    first, second = (F.xxhash64(F.lit(k), "node", "low").cast("decimal(20,0)") for k in (1, 2))
    return tuple(links.agg(F.count("*"), F.sum(first), F.sum(second)).first())
