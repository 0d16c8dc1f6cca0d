"""Programme-level reports over the normalized ledger and the enriched lines.

Shares and running totals are computed over already-aggregated rows whose
number is bounded by a calendar or a category list (days, months, sources,
product groups), so a window without partition keys only ever sees that
small result. Per-customer orderings over raw rows (running balances) are
split into minute buckets first, so a customer holding a third of the
ledger is spread over many tasks. Global ranks over customers use a
range-partitioned histogram with per-partition offsets instead of one
unpartitioned window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.ledger import ledger_sql_ctes
from ledgerlens.operators.products import enriched_sql_ctes
from ledgerlens.operators.running import running_total
from ledgerlens.session import work_dir

# Product categories of redeemable items; every other category is an earning action.
ITEM_CATEGORIES = ("lâmina", "machado", "arco", "cajado", "armadura", "escudo", "anel", "poção", "montaria", "relíquia")

# Relative standard deviation of the distinct-count sketches (1%).
APPROX_RSD = 0.01

# Percentiles reported for customer balances, and the sketch accuracy.
BALANCE_FRACTIONS = (0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99)
PERCENTILE_ACCURACY = 10_000

def _all():
    return Window.partitionBy()


def _share_of_total(count: Column) -> Column:
    """``count`` over the sum of ``count`` across the (small) aggregated frame."""
    return F.try_divide(count.cast("double"), F.sum(count).over(_all()).cast("double"))


def _running(col: str, order: str) -> Column:
    return F.sum(col).over(Window.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow))


def source_share(ledger: DataFrame) -> DataFrame:
    """Rows and share per stored source value (case and spaces matter, NULL is a value)."""
    counts = ledger.groupBy("source_system").agg(F.count(F.lit(1)).alias("txn_count"))
    return counts.withColumn("share", _share_of_total(F.col("txn_count")))


def redemption_share(ledger: DataFrame) -> DataFrame:
    """Rows, redemptions (points below 0) and their share, as one row."""
    return ledger.agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.count(F.when(F.col("points") < 0, F.lit(1))).alias("redemption_count"),
    ).withColumn("share", F.try_divide(F.col("redemption_count").cast("double"), F.col("txn_count").cast("double")))


def most_frequent_products(enriched: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent (name, category) pairs among matched lines, ranked."""
    counts = enriched.where("product_matched").groupBy("product_name", "product_category").agg(
        F.count(F.lit(1)).alias("line_count")
    )
    order = Window.orderBy(
        F.col("line_count").desc(), F.col("product_name").asc_nulls_first(), F.col("product_category").asc_nulls_first()
    )
    ranked = counts.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("rank", "product_name", "product_category", "line_count")


def product_match_coverage(enriched: DataFrame) -> DataFrame:
    """Share of enriched rows that identify a catalogue product, as one row."""
    return enriched.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(F.when(F.col("product_matched"), F.lit(1))).alias("matched_rows"),
    ).withColumn("coverage", F.try_divide(F.col("matched_rows").cast("double"), F.col("total_rows").cast("double")))


def product_group_mix(enriched: DataFrame, item_categories=ITEM_CATEGORIES) -> DataFrame:
    """Rows, share, credit rows and debit rows for earning actions, items and unmatched rows."""
    group = (
        F.when(~F.col("product_matched"), F.lit("unmatched"))
        .when(F.col("product_category").isin(*item_categories), F.lit("item"))
        .otherwise(F.lit("engagement"))
    )
    counts = enriched.groupBy(group.alias("product_group")).agg(
        F.count(F.lit(1)).alias("line_rows"),
        F.count(F.when(F.col("points") > 0, F.lit(1))).alias("credit_rows"),
        F.count(F.when(F.col("points") < 0, F.lit(1))).alias("debit_rows"),
    )
    return counts.select(
        "product_group", "line_rows", _share_of_total(F.col("line_rows")).alias("share"), "credit_rows", "debit_rows"
    )


def daily_cumulative_report(ledger: DataFrame) -> DataFrame:
    """Dated rows per day with a running total (one row per calendar day that occurs)."""
    daily = ledger.where(F.col("event_date").isNotNull()).groupBy("event_date").agg(
        F.count(F.lit(1)).alias("txn_count")
    )
    return daily.withColumn("cumulative_txn", _running("txn_count", "event_date"))


def _signed(points: Column, positive: bool) -> Column:
    sign = points > 0 if positive else points < 0
    return F.sum(F.when(sign, points).otherwise(F.lit(0))).cast("bigint")


def customer_daily_rollup(ledger: DataFrame) -> DataFrame:
    """Per customer and event date: rows, credits, debits and net points."""
    p = F.col("points")
    return ledger.groupBy("customer_id", "event_date").agg(
        F.count(F.lit(1)).alias("txn_count"),
        _signed(p, True).alias("credits"),
        _signed(p, False).alias("debits"),
        F.sum(p).cast("bigint").alias("points_sum"),
    )


def daily_points_liability(ledger: DataFrame) -> DataFrame:
    """Programme-wide credits, debits, net and points outstanding at the end of each day."""
    p = F.col("points")
    daily = ledger.where(F.col("event_date").isNotNull()).groupBy("event_date").agg(
        _signed(p, True).alias("credits"), _signed(p, False).alias("debits")
    )
    daily = daily.withColumn("points_net", F.col("credits") + F.col("debits"))
    return daily.withColumn("outstanding", _running("points_net", "event_date").cast("bigint"))


def monthly_active_customers(ledger: DataFrame) -> DataFrame:
    """Rows, active customers and first-time customers per calendar month."""
    dated = ledger.where(F.col("event_date").isNotNull()).withColumn("month", F.trunc("event_date", "month"))
    per_month = dated.groupBy("month").agg(
        F.count(F.lit(1)).alias("txn_count"), F.countDistinct("customer_id").alias("active_customers")
    )
    first = (
        dated.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("month").alias("month"))
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("new_customers"))
    )
    out = per_month.join(first, "month", "left")
    return out.select(
        "month", "txn_count", "active_customers", F.coalesce(F.col("new_customers"), F.lit(0)).alias("new_customers")
    )


def item_redemptions_monthly(enriched: DataFrame) -> DataFrame:
    """Redeemed matched products per month and category: transactions, lines and units."""
    rows = enriched.where(
        (F.col("points") < 0) & F.col("product_matched") & F.col("event_date").isNotNull()
    ).withColumn("month", F.trunc("event_date", "month"))
    return rows.groupBy("month", "product_category").agg(
        F.countDistinct("txn_id").alias("redemptions"),
        F.count(F.lit(1)).alias("line_rows"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
    )


def longest_activity_streak(ledger: DataFrame) -> DataFrame:
    """Each customer's longest run of consecutive active dates (earliest run on ties).

    Rows are first reduced to distinct (customer, date) pairs, so each
    customer's window holds at most one row per calendar day.
    """
    days = (
        ledger.where(F.col("customer_id").isNotNull() & F.col("event_date").isNotNull())
        .select("customer_id", "event_date")
        .distinct()
    )
    order = Window.partitionBy("customer_id").orderBy("event_date")
    islands = days.withColumn("island", F.date_sub(F.col("event_date"), F.row_number().over(order)))
    runs = islands.groupBy("customer_id", "island").agg(
        F.count(F.lit(1)).alias("n"), F.min("event_date").alias("start"), F.max("event_date").alias("end")
    )
    best = runs.groupBy("customer_id").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("start"), F.col("end"))).alias("b"),
        F.sum("n").alias("active_days"),
    )
    return best.select(
        "customer_id",
        (-F.col("b.neg")).cast("int").alias("streak_days"),
        F.col("b.start").alias("streak_start"),
        F.col("b.end").alias("streak_end"),
        F.col("active_days").cast("bigint").alias("active_days"),
    )


def balance_overdraft_events(ledger: DataFrame) -> DataFrame:
    """Rows where a customer's running balance first drops below zero.

    The running balance is ordered by ``event_ts`` then ``txn_id``. It is
    computed in two levels so that no task holds one customer's whole
    history: per-minute sums get a per-customer prefix (one row per active
    minute), then each (customer, minute) bucket runs its own cumulative sum
    from that offset. The previous row's balance is the running balance
    minus the row's own points, so no lag across buckets is needed.
    """
    rows = ledger.where(F.col("customer_id").isNotNull() & F.col("event_ts").isNotNull()).select(
        "customer_id", "txn_id", "event_ts", "points",
        (
            F.datediff(F.to_date("event_ts"), F.lit("1970-01-01").cast("date")).cast("bigint") * 1440
            + F.hour("event_ts") * 60
            + F.minute("event_ts")
        ).alias("minute"),
        F.coalesce(F.col("points"), F.lit(0)).alias("p0"),
    )
    buckets = rows.groupBy("customer_id", "minute").agg(F.sum("p0").alias("bucket_sum"))
    before = Window.partitionBy("customer_id").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    offsets = buckets.select(
        "customer_id", "minute", F.coalesce(F.sum("bucket_sum").over(before), F.lit(0)).alias("offset")
    )
    within = Window.partitionBy("customer_id", "minute").orderBy("event_ts", "txn_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = rows.join(offsets, ["customer_id", "minute"]).withColumn(
        "running_balance", (F.col("offset") + F.sum("p0").over(within)).cast("bigint")
    )
    drops = running.where((F.col("running_balance") < 0) & ((F.col("running_balance") - F.col("p0")) >= 0))
    return drops.select("customer_id", "txn_id", "event_ts", "points", "running_balance")


def rfm_segments(summary: DataFrame) -> DataFrame:
    """Recency, frequency and monetary quintile scores per customer.

    A score is ``1 + floor(5 * b / n)`` with ``b`` the customers strictly
    worse and ``n`` all scored customers; equal values share a score. A NULL
    recency is worse than any value.

    The summary is computed once. A score only rises with its measure, so the
    least value of each score (at most five a measure) is all that has to be
    known to score every customer.
    """
    work_dir(summary.sparkSession)
    base = summary.where(F.col("customer_id").isNotNull()).select(
        "customer_id",
        (-F.col("recency_days")).alias("r"),
        F.col("txn_count_life").cast("double").alias("f"),
        F.col("credits_life").cast("double").alias("m"),
    ).checkpoint(eager=True)
    customers = base.count()
    values = base.selectExpr("stack(3, 'r', r, 'f', f, 'm', m) AS (measure, value)")
    held = values.groupBy("measure", "value").agg(F.count(F.lit(1)).alias("held"))
    ranked = running_total(held, [F.col("value").asc_nulls_first()], "held", keys=("measure",))
    worse = F.col("running") - F.col("held")
    least = (
        ranked.withColumn("score", (1 + F.floor(5 * worse / F.lit(customers))).cast("int"))
        .groupBy("measure", "score").agg(F.min("value").alias("least")).where(F.col("least").isNotNull()).collect()
    )

    def score(measure: str) -> Column:
        reached = [F.when(F.col(measure) >= row.least, F.lit(row.score)) for row in least if row.measure == measure]
        return F.greatest(F.lit(1), F.lit(1), *reached)

    scored = base.select("customer_id", *[score(m).alias(f"{m}_score") for m in "rfm"])
    return scored.withColumn("rfm", F.concat(*[F.col(f"{m}_score").cast("string") for m in "rfm"]))


def approx_daily_active_customers(ledger: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Dated rows and an approximate distinct customer count per day."""
    return ledger.where(F.col("event_date").isNotNull()).groupBy("event_date").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.approx_count_distinct("customer_id", rsd).alias("approx_customers"),
    )


def approx_balance_percentiles(balances: DataFrame, fractions=BALANCE_FRACTIONS,
                               accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate percentiles of customer balances (non-NULL customers and balances)."""
    pop = balances.where(F.col("customer_id").isNotNull() & F.col("points_balance").isNotNull())
    fr = F.array(*[F.lit(float(p)) for p in fractions])
    q = pop.agg(F.percentile_approx("points_balance", fr, accuracy).alias("q"))
    return q.select(F.arrays_zip(fr.alias("p"), F.col("q").alias("value")).alias("z")).select(
        F.explode("z").alias("r")
    ).select(F.col("r.p").cast("double").alias("p"), F.col("r.value").cast("bigint").alias("value"))


def approx_product_reach(enriched: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Matched rows and an approximate distinct customer count per product name."""
    rows = enriched.where(F.col("product_matched") & F.col("customer_id").isNotNull())
    return rows.groupBy("product_name").agg(
        F.count(F.lit(1)).alias("line_rows"),
        F.approx_count_distinct("customer_id", rsd).alias("approx_customers"),
    )


# --- DuckDB statements of what the report jobs return (used as test oracles) ----------

_L = ledger_sql_ctes()
_E = enriched_sql_ctes()

SOURCE_SHARE_SQL = f"""WITH {_L}
SELECT source_system, count(*) AS txn_count, count(*) / sum(count(*)) OVER () AS share
FROM ledger_n GROUP BY source_system"""

REDEMPTION_SHARE_SQL = f"""WITH {_L}
SELECT count(*) AS txn_count, count(CASE WHEN points < 0 THEN 1 END) AS redemption_count,
       CAST(count(CASE WHEN points < 0 THEN 1 END) AS DOUBLE) / nullif(count(*), 0) AS share
FROM ledger_n"""

DAILY_CUMULATIVE_REPORT_SQL = f"""WITH {_L}, d AS (
  SELECT event_date, count(*) AS txn_count FROM ledger_n WHERE event_date IS NOT NULL GROUP BY event_date)
SELECT event_date, txn_count, CAST(sum(txn_count) OVER (ORDER BY event_date) AS BIGINT) AS cumulative_txn FROM d"""

DAILY_POINTS_LIABILITY_SQL = f"""WITH {_L}, d AS (
  SELECT event_date, CAST(sum(CASE WHEN points > 0 THEN points ELSE 0 END) AS BIGINT) AS credits,
         CAST(sum(CASE WHEN points < 0 THEN points ELSE 0 END) AS BIGINT) AS debits
  FROM ledger_n WHERE event_date IS NOT NULL GROUP BY event_date)
SELECT event_date, credits, debits, credits + debits AS points_net,
       CAST(sum(credits + debits) OVER (ORDER BY event_date) AS BIGINT) AS outstanding FROM d"""

MONTHLY_ACTIVE_CUSTOMERS_SQL = f"""WITH {_L}, d AS (
  SELECT *, CAST(date_trunc('month', event_date) AS DATE) AS month FROM ledger_n WHERE event_date IS NOT NULL),
f AS (SELECT customer_id, min(month) AS month FROM d WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT m.month, m.txn_count, m.active_customers, coalesce(n.new_customers, 0) AS new_customers
FROM (SELECT month, count(*) AS txn_count, count(DISTINCT customer_id) AS active_customers FROM d GROUP BY month) m
LEFT JOIN (SELECT month, count(*) AS new_customers FROM f GROUP BY month) n ON m.month = n.month"""

CUSTOMER_DAILY_ROLLUP_SQL = f"""WITH {_L}
SELECT customer_id, event_date, count(*) AS txn_count,
       CAST(sum(CASE WHEN points > 0 THEN points ELSE 0 END) AS BIGINT) AS credits,
       CAST(sum(CASE WHEN points < 0 THEN points ELSE 0 END) AS BIGINT) AS debits,
       CAST(sum(points) AS BIGINT) AS points_sum
FROM ledger_n GROUP BY customer_id, event_date"""

LONGEST_ACTIVITY_STREAK_SQL = f"""WITH {_L}, d AS (
  SELECT DISTINCT customer_id, event_date FROM ledger_n WHERE customer_id IS NOT NULL AND event_date IS NOT NULL),
g AS (SELECT *, event_date - CAST(row_number() OVER (PARTITION BY customer_id ORDER BY event_date) AS INTEGER) AS grp FROM d),
r AS (SELECT customer_id, count(*) AS n, min(event_date) AS s, max(event_date) AS e FROM g GROUP BY customer_id, grp),
b AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, s) AS rk,
             sum(n) OVER (PARTITION BY customer_id) AS active_days FROM r)
SELECT customer_id, CAST(n AS INTEGER) AS streak_days, s AS streak_start, e AS streak_end,
       CAST(active_days AS BIGINT) AS active_days FROM b WHERE rk = 1"""

BALANCE_OVERDRAFT_EVENTS_SQL = f"""WITH {_L}, r AS (
  SELECT customer_id, txn_id, event_ts, points,
         sum(coalesce(points, 0)) OVER (PARTITION BY customer_id ORDER BY event_ts, txn_id
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_balance
  FROM ledger_n WHERE customer_id IS NOT NULL AND event_ts IS NOT NULL),
p AS (SELECT *, lag(running_balance) OVER (PARTITION BY customer_id ORDER BY event_ts, txn_id) AS prev FROM r)
SELECT customer_id, txn_id, event_ts, points, CAST(running_balance AS BIGINT) AS running_balance
FROM p WHERE running_balance < 0 AND (prev IS NULL OR prev >= 0)"""

RFM_SEGMENTS_SQL = f"""WITH {_L}, s AS (
  SELECT customer_id, count(*) AS f, min(age_days) AS r,
         sum(CASE WHEN points > 0 THEN points ELSE 0 END) AS m
  FROM ledger_n WHERE customer_id IS NOT NULL GROUP BY customer_id),
n AS (SELECT count(*) AS n FROM s),
sc AS (SELECT s.customer_id,
  CAST(1 + floor(5.0 * (SELECT count(*) FROM s s2 WHERE s2.r IS NULL AND s.r IS NOT NULL OR s2.r > s.r) / n.n) AS INTEGER) AS r_score,
  CAST(1 + floor(5.0 * (SELECT count(*) FROM s s2 WHERE s2.f < s.f) / n.n) AS INTEGER) AS f_score,
  CAST(1 + floor(5.0 * (SELECT count(*) FROM s s2 WHERE s2.m < s.m) / n.n) AS INTEGER) AS m_score
  FROM s, n)
SELECT customer_id, r_score, f_score, m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm FROM sc"""

MOST_FREQUENT_PRODUCTS_SQL = f"""WITH {_E}, c AS (
  SELECT product_name, product_category, count(*) AS line_count FROM enriched WHERE product_matched
  GROUP BY product_name, product_category),
r AS (SELECT *, row_number() OVER (ORDER BY line_count DESC, product_name NULLS FIRST,
                                   product_category NULLS FIRST) AS rank FROM c)
SELECT CAST(rank AS INTEGER) AS rank, product_name, product_category, line_count FROM r WHERE rank <= 5"""

PRODUCT_MATCH_COVERAGE_SQL = f"""WITH {_E}
SELECT count(*) AS total_rows, count(CASE WHEN product_matched THEN 1 END) AS matched_rows,
       CAST(count(CASE WHEN product_matched THEN 1 END) AS DOUBLE) / nullif(count(*), 0) AS coverage
FROM enriched"""

PRODUCT_GROUP_MIX_SQL = f"""WITH {_E}, g AS (
  SELECT *, CASE WHEN NOT product_matched THEN 'unmatched'
                 WHEN product_category IN ({", ".join(f"'{c}'" for c in ITEM_CATEGORIES)}) THEN 'item'
                 ELSE 'engagement' END AS product_group FROM enriched)
SELECT product_group, count(*) AS line_rows, count(*) / sum(count(*)) OVER () AS share,
       count(CASE WHEN points > 0 THEN 1 END) AS credit_rows, count(CASE WHEN points < 0 THEN 1 END) AS debit_rows
FROM g GROUP BY product_group"""

ITEM_REDEMPTIONS_MONTHLY_SQL = f"""WITH {_E}
SELECT CAST(date_trunc('month', event_date) AS DATE) AS month, product_category,
       count(DISTINCT txn_id) AS redemptions, count(*) AS line_rows,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units
FROM enriched WHERE points < 0 AND product_matched AND event_date IS NOT NULL GROUP BY 1, 2"""
