"""Join helpers: a checked broadcast, and rows dealt out by a key.

A side is broadcast only after its row count is measured against a bound;
beyond the bound the join is left to the planner (sort-merge, or a
size-checked broadcast chosen by adaptive execution at run time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped whole to every executor.
BROADCAST_MAX_ROWS = 200_000

# Rows of the source tables for which one more partition is made.
ROWS_PER_PARTITION = 500_000


def broadcast_if_small(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``dim`` for broadcast when it has at most ``max_rows`` rows.

    The count runs one small job over the dimension only (for example the
    product catalogue), never over a fact table.
    """
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim


def partitions_for(*sources: DataFrame, rows: int = ROWS_PER_PARTITION) -> int:
    """Partitions in which each task gets about ``rows`` rows of the ``sources`` together.

    Counting a source table reads its file footers only.
    """
    return 1 + sum(source.count() for source in sources) // rows


def spread(df: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """``df`` shuffled on ``key``, into ``partitions`` where the session's own number is too small for them.

    A fixed number makes each task's share grow with the tables until its sorts
    no longer fit in memory and are spilled. Small tables keep the session's
    number, from which adaptive execution merges partitions.
    """
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(partitions, key) if partitions and partitions > usual else df.repartition(key)


def deal_out(df: DataFrame, key: str, *sources: DataFrame, rows: int = ROWS_PER_PARTITION) -> DataFrame:
    """``df`` partitioned by ``key``, with more partitions the more rows its ``sources`` have.

    For steps that make many rows out of each one: grouped by ``key`` and
    anything else, these need no further shuffle, and a task's share of them
    stays the same however large the sources are.
    """
    return df.repartition(partitions_for(*sources, rows=rows), key)
