"""The deduplicated ledger kept by month, so that reports on recent days read only those.

The table is built once for each state of the source files: its folder is named
after their paths, sizes and times, so a changed source gets a new table and no
report ever reads a stale one. Each build goes to a folder of its own and counts
once its success marker is there; a stopped or repeated build does no harm.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from ledgerlens.functions.timeframes import AsOf, in_window, parse_event_date, parse_event_ts
from ledgerlens.operators.ledger import LEDGER_COLUMNS, dedup_ledger, with_time_fields
from ledgerlens.plans.history import list_children, path_exists
from ledgerlens.plans.tables import read_table, write_table
from ledgerlens.sources.schemas import POINTS_TXN

DATED_LEDGER = StructType([*POINTS_TXN.fields, StructField("event_date", DateType()), StructField("month", DateType())])


def source_state(source: DataFrame) -> str:
    """A name that changes whenever a file of ``source`` is added, removed or rewritten; reads no column."""
    file = [F.col(f"_metadata.{c}") for c in ("file_path", "file_size", "file_modification_time")]
    files = source.select(F.xxhash64(*file).alias("file")).distinct()
    count, total = files.agg(F.count("*"), F.sum(F.col("file").cast("decimal(38,0)"))).first()
    return f"{count}-{total or 0}"


def dated_ledger(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """The deduplicated ledger with ``event_date``, partitioned by ``month``; built where it is missing.

    Within a month the rows lie in order of their date, so a filter on dates skips most of its files too.
    """
    path = f"{root}/source={source_state(raw)}"
    built = sorted(name for name in list_children(spark, path) if path_exists(spark, f"{path}/{name}/_SUCCESS"))
    if not built:
        built = [uuid.uuid4().hex]
        day = parse_event_date(F.col("created_at"))
        rows = dedup_ledger(raw).withColumn("event_date", day).withColumn("month", F.trunc("event_date", "month"))
        placed = rows.repartitionByRange("month", "event_date", "txn_id").sortWithinPartitions("month", "event_date")
        write_table(placed, f"{path}/{built[0]}", partition_by=["month"], replace_all=True)
    return read_table(spark, f"{path}/{built[0]}", DATED_LEDGER)


def recent_transactions(dated: DataFrame, as_of: str | AsOf, days: int = 28) -> DataFrame:
    """The normalized ledger's rows of the trailing window, from the months that hold them."""
    as_of = as_of if isinstance(as_of, AsOf) else AsOf.parse(as_of)
    first_month = F.lit(as_of.window_start(days).replace(day=1))
    recent = dated.where((F.col("month") >= first_month) & in_window(F.col("event_date"), as_of, days))
    timed = recent.select(*LEDGER_COLUMNS, parse_event_ts(F.col("created_at")).alias("event_ts"), "event_date")
    return with_time_fields(timed, as_of)
