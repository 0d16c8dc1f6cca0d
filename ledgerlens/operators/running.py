"""Running totals over a global order, without any task that sees all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.joins import broadcast_if_small
from ledgerlens.session import work_dir


def running_total(df: DataFrame, order: list[Column], amount: str, keys: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with ``running``: the sum of ``amount`` up to and with each row, in ``order`` within ``keys``.

    Rows are range-partitioned by keys and order and written to the
    checkpoint folder, which fixes the partition boundaries. One total per
    partition and key gives each partition's offset; a window inside the
    partition gives the rest. ``keys`` hold no NULL, and ``order`` is total
    wherever the result has to be the same on every run.
    """
    work_dir(df.sparkSession)
    placed = df.repartitionByRange(*[F.col(k) for k in keys], *order).withColumn("_part", F.spark_partition_id())
    placed = placed.checkpoint(eager=True)
    held = placed.groupBy("_part", *keys).agg(F.sum(amount).alias("_held"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = held.select("_part", *keys, F.coalesce(F.sum("_held").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("_part", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        placed.withColumn("_inside", F.sum(amount).over(inside))
        .join(broadcast_if_small(offsets), ["_part", *keys])
        .withColumn("running", F.col("_before") + F.col("_inside"))
        .select(*df.columns, "running")
    )
