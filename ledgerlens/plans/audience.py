"""Audience reach: distinct customers over any span of months, from one small summary per day.

A summary holds a day's number of transactions and a sketch of its customers.
Sketches can be merged, so a span never reads the ledger again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators.ledger import ledger_sql_ctes
from ledgerlens.plans.tables import read_table, write_table

DAILY_AUDIENCE = "event_date date, txn_count bigint, customers binary, month date"
#: Binary logarithm of the sketch size; the usual error is about 1.6%.
SKETCH_SIZE = 12


def daily_audience(ledger: DataFrame) -> DataFrame:
    """One summary per event date of ``ledger``, rows without a date left out."""
    return ledger.where(F.col("event_date").isNotNull()).groupBy("event_date").agg(
        F.count("*").alias("txn_count"), F.hll_sketch_agg("customer_id", F.lit(SKETCH_SIZE)).alias("customers")
    ).withColumn("month", F.trunc("event_date", "month"))


def write_daily_audience(spark: SparkSession, ledger: DataFrame, path: str, months: list[dt.date] | None = None) -> DataFrame:
    """Write the summaries of the given months, or of all, and return the table.

    ``ledger`` is deduplicated and has ``event_date``. After late rows have come,
    give the months they belong to: only their summaries are replaced.
    """
    if months is not None:
        ledger = ledger.where(F.trunc("event_date", "month").isin(months))
    write_table(daily_audience(ledger), path, partition_by=["month"], replace_all=months is None)
    return read_table(spark, path, DAILY_AUDIENCE)


def audience_reach(daily: DataFrame) -> DataFrame:
    """Transactions and approximate distinct customers for every pair of a first and a last month.

    Works on one row per month, so the windows below see as many rows as the calendar has months.
    """
    monthly = daily.groupBy("month").agg(F.sum("txn_count").alias("txn_count"), F.hll_union_agg("customers").alias("customers"))
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    spans = monthly.withColumn("starts", F.collect_list("month").over(so_far)).withColumn("first_month", F.explode("starts"))
    span = Window.partitionBy("first_month").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return spans.select("first_month", F.col("month").alias("last_month"), F.sum("txn_count").over(span).alias("txn_count"),
                        F.hll_sketch_estimate(F.hll_union_agg("customers").over(span)).alias("approx_customers"))


#: The same with exact numbers of customers.
AUDIENCE_REACH_EXACT_SQL = f"""WITH {ledger_sql_ctes()}, dated AS (
  SELECT CAST(date_trunc('month', event_date) AS DATE) AS month, customer_id FROM ledger_n WHERE event_date IS NOT NULL),
months AS (SELECT DISTINCT month FROM dated)
SELECT a.month AS first_month, b.month AS last_month, count(*) AS txn_count, count(DISTINCT customer_id) AS customers
FROM months a JOIN months b ON a.month <= b.month JOIN dated d ON d.month BETWEEN a.month AND b.month GROUP BY ALL"""
