"""Time habits: activity by weekday and time of day over the last 28 days.

All of these read the trailing 28-day slice of the normalized ledger. A
customer has at most eight weekday groups (seven days and an unreadable
time) and four dayparts, so every per-customer window here is tiny.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.ranking import argmax
from ledgerlens.operators.ledger import ledger_sql_ctes, trailing_window_transactions


def weekday_activity(ledger: DataFrame, as_of, days: int = 28) -> DataFrame:
    """Rows per customer and weekday in the trailing window; NULL weekday is a group."""
    return (
        trailing_window_transactions(ledger, as_of, days)
        .groupBy("customer_id", "weekday")
        .agg(F.count(F.lit(1)).alias("txn_count"))
    )


def daypart_activity(ledger: DataFrame, as_of, days: int = 28) -> DataFrame:
    """Rows per customer and time of day in the trailing window."""
    return (
        trailing_window_transactions(ledger, as_of, days)
        .groupBy("customer_id", "daypart")
        .agg(F.count(F.lit(1)).alias("txn_count"))
    )


def _rank(activity: DataFrame, label: str) -> DataFrame:
    order = Window.partitionBy("customer_id").orderBy(F.col("txn_count").desc(), F.col(label).asc_nulls_first())
    return activity.withColumn("rank", F.row_number().over(order))


def weekday_ranks(activity: DataFrame) -> DataFrame:
    """Weekdays ranked by activity; ties go to the smallest weekday, NULL first."""
    return _rank(activity, "weekday")


def daypart_ranks(activity: DataFrame) -> DataFrame:
    """Dayparts ranked by activity; ties go by label in code-point order."""
    return _rank(activity, "daypart")


def _top(activity: DataFrame, label: str, out: str) -> DataFrame:
    best = activity.groupBy("customer_id").agg(argmax(F.col("txn_count"), F.col(label)).alias("best"))
    return best.select(
        "customer_id",
        F.col("best.k0").alias(out),
        (-F.col("best.neg_count")).alias("txn_count"),
    )


def top_weekday(activity: DataFrame) -> DataFrame:
    """Each customer's busiest weekday in the window (may be NULL for unreadable times)."""
    return _top(activity, "weekday", "top_weekday")


def top_daypart(activity: DataFrame) -> DataFrame:
    """Each customer's busiest time of day in the window."""
    return _top(activity, "daypart", "top_daypart")


def weekday_daypart_heatmap(ledger: DataFrame, as_of, days: int = 28) -> DataFrame:
    """Programme-wide rows and distinct customers by weekday and daypart."""
    return (
        trailing_window_transactions(ledger, as_of, days)
        .groupBy("weekday", "daypart")
        .agg(F.count(F.lit(1)).alias("txn_count"), F.countDistinct("customer_id").alias("customers"))
    )


# --- DuckDB statements of what the habit jobs return (used as test oracles) -----------

_TRAILING = f"{ledger_sql_ctes()}, recent AS (SELECT * FROM ledger_n WHERE age_days <= 28)"

WEEKDAY_ACTIVITY_SQL = f"""WITH {_TRAILING}
SELECT customer_id, weekday, count(*) AS txn_count FROM recent GROUP BY customer_id, weekday"""

DAYPART_ACTIVITY_SQL = f"""WITH {_TRAILING}
SELECT customer_id, daypart, count(*) AS txn_count FROM recent GROUP BY customer_id, daypart"""

WEEKDAY_RANKS_SQL = f"""WITH {_TRAILING}, a AS (
  SELECT customer_id, weekday, count(*) AS txn_count FROM recent GROUP BY customer_id, weekday)
SELECT customer_id, weekday, txn_count,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY txn_count DESC, weekday NULLS FIRST) AS INTEGER) AS rank
FROM a"""

DAYPART_RANKS_SQL = f"""WITH {_TRAILING}, a AS (
  SELECT customer_id, daypart, count(*) AS txn_count FROM recent GROUP BY customer_id, daypart)
SELECT customer_id, daypart, txn_count,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY txn_count DESC, daypart) AS INTEGER) AS rank
FROM a"""

TOP_WEEKDAY_SQL = f"""WITH r AS ({WEEKDAY_RANKS_SQL})
SELECT customer_id, weekday AS top_weekday, txn_count FROM r WHERE rank = 1"""

TOP_DAYPART_SQL = f"""WITH r AS ({DAYPART_RANKS_SQL})
SELECT customer_id, daypart AS top_daypart, txn_count FROM r WHERE rank = 1"""

WEEKDAY_DAYPART_HEATMAP_SQL = f"""WITH {_TRAILING}
SELECT weekday, daypart, count(*) AS txn_count, count(DISTINCT customer_id) AS customers
FROM recent GROUP BY weekday, daypart"""
