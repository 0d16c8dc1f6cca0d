"""Activity within short spans of time around a customer's transactions.

Totals over a span are differences of two running totals, one up to its end and
one up to its start, so the work grows with the number of rows and not with the
number of pairs in a span. Running totals restart every few hours, for which rows
near such a boundary are counted on both sides of it; a customer with a third of
all rows is therefore spread over as many tasks as there are such periods.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.ledger import ledger_sql_ctes

PERIOD_SECONDS = 4 * 3600
LEAD_UP_SECONDS = 30 * 60
BURST_SECONDS = 10 * 60


def wall_seconds(ts: Column) -> Column:
    """Seconds since 1970 on the wall clock, in any session time zone."""
    day = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint")
    return day * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts).cast("bigint")


def _span_totals(rows: DataFrame, is_start: Column, span: Column, first: int, end: int, credits: Column) -> DataFrame:
    """Rows and credits from ``first`` to before ``end`` seconds after each row that opens a span.

    ``rows`` have ``customer_id`` and ``event_ts``; ``span`` is what identifies a span and comes
    back as ``span``, with ``txn_count`` and ``credits``.
    """
    at = F.col("at")
    period = F.floor(at / PERIOD_SECONDS)
    # A span reaches back by ``first`` or ahead by ``end``: rows there count in the period of its opening row too.
    other = F.floor((at - (end if first >= 0 else first)) / PERIOD_SECONDS)
    none = F.lit(None).cast("bigint")

    def entry(where: Column, when: Column, kind: int, sign: int) -> Column:
        row = kind == 1
        return F.struct(where.alias("period"), when.alias("at"), F.lit(kind).alias("kind"), F.lit(sign).alias("sign"),
                        F.lit(1 if row else 0).cast("bigint").alias("n"), (credits if row else none).alias("amount"),
                        F.when(F.lit(not row), span).alias("span"))

    entries = F.array_compact(F.array(
        entry(period, at, 1, 0), F.when(other != period, entry(other, at, 1, 0)),
        F.when(is_start, entry(period, at + first, 0, -1)), F.when(is_start, entry(period, at + end, 0, 1))))
    placed = rows.withColumn("at", wall_seconds(F.col("event_ts"))).select("customer_id", F.explode(entries).alias("e")) \
        .select("customer_id", "e.*")
    before = Window.partitionBy("customer_id", "period").orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, 0)
    totals = placed.withColumns({"n": F.sum("n").over(before), "amount": F.coalesce(F.sum("amount").over(before), F.lit(0))})

    def between(column: str) -> Column:
        return F.max(F.when(F.col("sign") > 0, F.col(column))) - F.max(F.when(F.col("sign") < 0, F.col(column)))

    # Every span lies in one period, so this needs no further shuffle.
    return totals.where("kind = 0").groupBy("customer_id", "period", "span").agg(
        between("n").alias("txn_count"), between("amount").alias("credits"))


def redemption_lead_up(ledger: DataFrame, seconds: int = LEAD_UP_SECONDS) -> DataFrame:
    """What each customer did in the half hour before every redemption.

    One row per redemption with a customer and a readable time: the rows of that
    customer up to ``seconds`` earlier and their earned points. Rows of the same
    second do not count, and a redemption without any has zeros.
    """
    rows = ledger.where(F.col("customer_id").isNotNull() & F.col("event_ts").isNotNull())
    credits = F.when(F.col("points") > 0, F.col("points"))
    found = _span_totals(rows, F.col("points") < 0, F.struct("txn_id", "event_ts", "points"), -seconds, 0, credits)
    return found.select("span.txn_id", "customer_id", "span.event_ts", "span.points",
                        F.col("txn_count").alias("txn_count_before"), F.col("credits").alias("credits_before"))


def earning_bursts(ledger: DataFrame, seconds: int = BURST_SECONDS) -> DataFrame:
    """Each customer's densest ``seconds`` of earning points: when they began, rows and points.

    A span starts with an earning row and ends before the same second ``seconds``
    later. Ties go to the earliest span.
    """
    rows = ledger.where(F.col("customer_id").isNotNull() & F.col("event_ts").isNotNull() & (F.col("points") > 0))
    found = _span_totals(rows, F.lit(True), F.col("event_ts"), 0, seconds, F.col("points"))
    best = F.min(F.struct((-F.col("txn_count")).alias("less"), "span", "credits")).alias("best")
    return found.groupBy("customer_id").agg(best).select(
        "customer_id", F.col("best.span").alias("burst_start"), (-F.col("best.less")).alias("txn_count"),
        F.col("best.credits").alias("points_sum"))


REDEMPTION_LEAD_UP_SQL = f"""WITH {ledger_sql_ctes()}, timed AS (
  SELECT * FROM ledger_n WHERE customer_id IS NOT NULL AND event_ts IS NOT NULL)
SELECT r.txn_id, r.customer_id, r.event_ts, r.points, count(b.txn_id) AS txn_count_before,
       CAST(coalesce(sum(b.points) FILTER (b.points > 0), 0) AS BIGINT) AS credits_before
FROM timed r LEFT JOIN timed b ON b.customer_id = r.customer_id AND b.event_ts < r.event_ts
  AND b.event_ts >= r.event_ts - INTERVAL 30 MINUTE
WHERE r.points < 0 GROUP BY ALL"""

EARNING_BURSTS_SQL = f"""WITH {ledger_sql_ctes()}, earned AS (
  SELECT * FROM ledger_n WHERE customer_id IS NOT NULL AND event_ts IS NOT NULL AND points > 0),
spans AS (
  SELECT customer_id, event_ts, count(*) OVER span AS n, sum(points) OVER span AS total FROM earned
  WINDOW span AS (PARTITION BY customer_id ORDER BY event_ts RANGE BETWEEN CURRENT ROW AND INTERVAL 599 SECOND FOLLOWING))
SELECT customer_id, event_ts AS burst_start, n AS txn_count, CAST(total AS BIGINT) AS points_sum FROM spans
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, event_ts) = 1"""
