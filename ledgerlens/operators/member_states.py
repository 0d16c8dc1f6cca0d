"""Each ledger transaction with the member's record as it was at that moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.ledger import ledger_sql_ctes
from ledgerlens.operators.members import MEMBER_HISTORY_SCD2_SQL
from ledgerlens.session import work_dir
from ledgerlens.sources.schemas import FLAG_COLUMNS

STATE = ("version", "is_deleted", *FLAG_COLUMNS)


def ledger_member_states(ledger: DataFrame, history: DataFrame) -> DataFrame:
    """One row per transaction with the member version in force at its time.

    ``history`` has numbered versions with ``valid_from`` (NULL for the first
    known record). Versions and transactions of one customer and day are laid in
    order of time and the last version is carried forward; what a day starts
    with comes from one row per customer and day. So no customer's whole
    history has to fit a task, and no pairs of rows and versions arise. Rows
    without customer, time or earlier version have a NULL state.
    """
    spark = ledger.sparkSession
    state = F.struct(*STATE)
    moves = ledger.select("customer_id", F.to_date("event_ts").alias("day"), F.col("event_ts").alias("at"), F.lit(1).alias("kind"),
                          "txn_id", "points", F.lit(None).cast(history.select(state.alias("s")).schema[0].dataType).alias("state"))
    start = F.lit("0001-01-01").cast("timestamp_ntz")
    changes = history.select("customer_id", F.to_date(F.coalesce("valid_from", start)).alias("day"),
                             F.coalesce("valid_from", start).alias("at"), F.lit(0).alias("kind"),
                             F.lit(None).cast("string").alias("txn_id"), F.lit(None).cast("bigint").alias("points"), state.alias("state"))
    work_dir(spark)
    both = moves.unionByName(changes).checkpoint(eager=True)
    ends = both.groupBy("customer_id", "day").agg(F.max("state").alias("last"))
    earlier = Window.partitionBy("customer_id").orderBy(F.col("day").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select(F.col("customer_id").alias("_who"), F.col("day").alias("_day"), F.max("last").over(earlier).alias("before"))
    inside = Window.partitionBy("customer_id", "day").orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, 0)
    placed = both.withColumn("now", F.max("state").over(inside)).where("kind = 1")
    joined = placed.join(ends, (placed["customer_id"] == ends["_who"]) & (placed["day"] == ends["_day"]), "left")
    found = F.coalesce("now", "before")
    return joined.select("txn_id", "customer_id", F.col("at").alias("event_ts"), "points", *[found[c].alias(c) for c in STATE])


LEDGER_MEMBER_STATES_SQL = f"""WITH {ledger_sql_ctes()}, versions AS ({MEMBER_HISTORY_SCD2_SQL})
SELECT l.txn_id, l.customer_id, l.event_ts, l.points, {", ".join(f"v.{c}" for c in STATE)}
FROM ledger_n l LEFT JOIN versions v ON v.customer_id = l.customer_id AND l.event_ts IS NOT NULL
  AND (v.valid_from IS NULL OR v.valid_from <= l.event_ts)
QUALIFY row_number() OVER (PARTITION BY l.txn_id ORDER BY v.version DESC NULLS LAST) = 1"""
