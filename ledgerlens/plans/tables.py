"""Where jobs keep their tables, and how they write them.

Tables live under ``<work dir>/ledgerlens/<dataset>/<table>``, where the work
dir is the session's shared checkpoint folder and ``<dataset>`` is derived
from the source folder, so two source folders never share a table. Writes go
through Spark's commit protocol: a stopped write leaves no visible partial
files, and partitioned tables are overwritten one partition at a time.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import __version__
from ledgerlens.session import work_dir


def dataset_key(base_dir: str) -> str:
    """A short, stable folder name for a source folder."""
    tail = re.sub(r"[^A-Za-z0-9_.-]", "_", base_dir.rstrip("/").split("/")[-1])[:40]
    digest = hashlib.sha1(base_dir.rstrip("/").encode("utf-8")).hexdigest()[:10]
    return f"{tail}-{digest}"


def table_location(spark: SparkSession, base_dir: str, table: str) -> str:
    """Folder of ``table`` for the dataset read from ``base_dir``.

    The library version is part of the path, so a resumable table built by an
    older release is never picked up as finished by a newer one.
    """
    return f"{work_dir(spark)}/ledgerlens-{__version__}/{dataset_key(base_dir)}/{table}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, cluster: bool = False,
                replace_all: bool = False) -> None:
    """Write ``df`` as Parquet; partitioned tables replace only the partitions written.

    With ``cluster`` the rows are first range-partitioned on the partition
    columns plus a hash of the whole row, so each task writes a contiguous run
    of partition values (a few files per value instead of one per task and
    value), while a large value is still split over several tasks. The hash
    is deterministic, so a retried task writes the same rows.

    ``replace_all`` is for full runs: partitions that ``df`` no longer has go.
    """
    if partition_by and cluster:
        spread = F.xxhash64(*[F.col(c) for c in df.columns])
        df = df.repartitionByRange(*[F.col(c) for c in partition_by], spread)
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "static" if replace_all else "dynamic").partitionBy(*partition_by)
    writer.save(path)


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a table; with a ``schema`` also one that has no rows yet."""
    return (spark.read.schema(schema) if schema is not None else spark.read).parquet(path)
