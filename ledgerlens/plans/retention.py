"""Retention: who is about to leave, and how the profile measures move from month to month.

A customer is said to have churned at a month-end snapshot when no transaction
is dated in the 28 days after it. The model learns that from past snapshots.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.timeframes import WINDOWS, AsOf
from ledgerlens.operators.ledger import count_exprs, ledger_sql_ctes
from ledgerlens.operators.running import running_total
from ledgerlens.plans.history import PROFILE_HISTORY_MONTHLY_SQL

DAYS_AHEAD = 28
# Profile measures that are never negative and spread over several magnitudes.
_VOLUMES = [f"{kind}_{name}" for kind in ("txn_count", "credits") for name, _ in WINDOWS]

MEASURES = [f"{kind}_{name}" for kind in ("txn_count", "credits", "debits") for name, _ in WINDOWS] + [
    "recency_days", "points_balance", "tenure_days", "engagement_d28"]
PERCENTS = (1, 10, 25, 50, 75, 90, 99)


def churn_risk(ledger: DataFrame, as_of: AsOf) -> DataFrame:
    """Customers whose daily rate over the last 28 days is below half of their lifetime rate.

    Ranked by the drop, ties by customer. Customers whose history is not
    longer than 28 days, or who have no dated row, are left out.
    """
    windows = (("life", None), ("d28", 28))
    rates = (
        ledger.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
        .agg(*count_exprs(as_of, windows), F.max("age_days").alias("history_days"))
        .where("history_days > 28 AND 2 * history_days * txn_count_d28 < 28 * txn_count_life")
        .withColumn("rate_life", F.col("txn_count_life") / F.col("history_days"))
        .withColumn("rate_d28", F.col("txn_count_d28") / F.lit(28.0))
        .withColumn("rate_drop", F.round(F.col("rate_life") - F.col("rate_d28"), 6))
        .withColumn("one", F.lit(1))
    )
    ranked = running_total(rates, [F.col("rate_drop").desc(), F.col("customer_id")], "one")
    return ranked.select(
        F.col("running").cast("bigint").alias("risk_rank"), "customer_id", "txn_count_life", "txn_count_d28",
        "history_days", "rate_life", "rate_d28", "rate_drop",
    )


def active_customers(snapshots: DataFrame) -> DataFrame:
    """Snapshot rows of named customers with a transaction in the last 28 days."""
    return snapshots.where("customer_id IS NOT NULL AND txn_count_d28 > 0")


def churn_labels(snapshots: DataFrame, ledger: DataFrame) -> DataFrame:
    """Month-end profiles of active customers with ``churned``: 1 without a transaction in the next 28 days.

    A day can only follow the month end before it, so each ledger row vouches
    for one snapshot at most and no range join is needed. Rows count however
    late they arrived.
    """
    stayed = (
        ledger.where(F.dayofmonth("event_date") <= DAYS_AHEAD)
        .select("customer_id", F.date_sub(F.trunc("event_date", "month"), 1).alias("snapshot_date"))
        .distinct().withColumn("_stayed", F.lit(True))
    )
    labelled = active_customers(snapshots).join(stayed, ["snapshot_date", "customer_id"], "left")
    return labelled.select(*snapshots.columns, F.when(F.col("_stayed"), 0).otherwise(1).alias("churned"))


def _features() -> list[Column]:
    """Numbers for the model; a missing one gets a value of its own and never drops the row."""
    volumes = [F.log1p(F.greatest(F.coalesce(F.col(c), F.lit(0)), F.lit(0)).cast("double")).alias(f"f_{c}") for c in _VOLUMES]
    return [
        *volumes,
        F.log1p(F.greatest(F.coalesce("recency_days", F.lit(1000.0)), F.lit(0.0))).alias("f_recency"),
        F.log1p(F.greatest(F.coalesce("tenure_days", F.lit(0.0)), F.lit(0.0))).alias("f_tenure"),
        F.col("tenure_days").isNull().cast("double").alias("f_unknown_tenure"),
        F.coalesce("engagement_d28", F.lit(0.0)).alias("f_engagement"),
        F.signum(F.coalesce("debits_life", F.lit(0)).cast("double")).alias("f_redeems"),
    ]


def fit_churn_model(labelled: DataFrame) -> PipelineModel:
    """Logistic regression of ``churned`` on profile measures, fitted on all rows."""
    rows = labelled.select(F.col("churned").cast("double").alias("label"), *_features())
    assembler = VectorAssembler(inputCols=rows.columns[1:], outputCol="features")
    regression = LogisticRegression(regParam=1e-3, maxIter=100)
    return Pipeline(stages=[assembler, regression]).fit(rows)


def churn_probabilities(model: PipelineModel, snapshots: DataFrame) -> DataFrame:
    """``snapshots`` with ``churn_probability``."""
    scored = model.transform(snapshots.select("*", *_features()))
    return scored.select(*snapshots.columns, vector_to_array("probability")[1].alias("churn_probability"))


def churn_quality(scored: DataFrame) -> DataFrame:
    """One row on labelled scores: ``customers``, ``churned_share``, ``auc`` and ``brier`` (mean squared error).

    ``auc`` is the share of pairs of a churned and a staying customer in which
    the churned one scores higher, equal scores counting half; NULL when one
    of the labels is missing.
    """
    held = scored.groupBy("churn_probability").agg(
        F.sum("churned").alias("gone"), F.sum(1 - F.col("churned")).alias("stayed"),
        F.sum((F.col("churn_probability") - F.col("churned")) ** 2).alias("error"))
    below = running_total(held, [F.col("churn_probability")], "stayed")
    won = F.sum(F.col("gone") * (F.col("running") - F.col("stayed") / 2))
    gone, stayed = F.sum("gone"), F.sum("stayed")
    return below.agg(
        (gone + stayed).alias("customers"), F.try_divide(gone, gone + stayed).alias("churned_share"),
        F.try_divide(won, gone * stayed).alias("auc"), F.try_divide(F.sum("error"), gone + stayed).alias("brier"))


def feature_drift(snapshots: DataFrame) -> DataFrame:
    """Quantiles of every numeric profile measure per monthly snapshot, and how the median moved.

    ``pQ`` is the smallest value that at least Q percent of the values do not
    exceed. Customers are first counted per value, so what is sorted are
    different values only. ``p50_change`` is NULL unless the calendar month
    before has a snapshot.
    """
    pairs = ", ".join(f"'{m}', CAST({m} AS DOUBLE)" for m in MEASURES)
    values = snapshots.where("customer_id IS NOT NULL") \
        .selectExpr("snapshot_date", f"stack({len(MEASURES)}, {pairs}) AS (measure, value)") \
        .groupBy("snapshot_date", "measure", "value").agg(F.count(F.lit(1)).alias("held"))
    keys = ("snapshot_date", "measure")
    # NULL sorts last, so it takes no part in the running count of the values before it.
    ranked = running_total(values, [F.col("value").asc_nulls_last()], "held", keys)
    known = F.col("value").isNotNull()
    totals = ranked.groupBy(*keys).agg(
        F.sum(F.when(known, F.col("held")).otherwise(0)).alias("value_count"),
        F.sum(F.when(known, 0).otherwise(F.col("held"))).alias("null_count"))
    quantiles = [F.min(F.when(100 * F.col("running") >= percent * F.col("value_count"), F.col("value"))).alias(f"p{percent:02d}")
                 for percent in PERCENTS]
    drift = ranked.join(totals, list(keys)).groupBy(*keys, "value_count", "null_count").agg(*quantiles)
    before = Window.partitionBy("measure").orderBy("snapshot_date")
    follows = F.trunc(F.lag("snapshot_date").over(before), "month") == F.add_months(F.trunc("snapshot_date", "month"), -1)
    return drift.withColumn("p50_change", F.when(follows, F.col("p50") - F.lag("p50").over(before)))


CHURN_RISK_SQL = f"""WITH {ledger_sql_ctes()}, c AS (
  SELECT customer_id, count(*) AS txn_count_life, count(CASE WHEN age_days <= 28 THEN 1 END) AS txn_count_d28,
         max(age_days) AS history_days
  FROM ledger_n WHERE customer_id IS NOT NULL GROUP BY customer_id),
r AS (
  SELECT *, txn_count_life / history_days AS rate_life, txn_count_d28 / 28.0::DOUBLE AS rate_d28,
         round(txn_count_life / history_days - txn_count_d28 / 28.0::DOUBLE, 6) AS rate_drop
  FROM c WHERE history_days > 28 AND 2 * history_days * txn_count_d28 < 28 * txn_count_life)
SELECT row_number() OVER (ORDER BY rate_drop DESC, customer_id) AS risk_rank, customer_id, txn_count_life,
       txn_count_d28, history_days, rate_life, rate_d28, rate_drop FROM r"""

CHURN_TRAINING_SET_SQL = f"""WITH {ledger_sql_ctes()}, h AS ({PROFILE_HISTORY_MONTHLY_SQL})
SELECT h.*, CAST(NOT EXISTS (
  SELECT 1 FROM ledger_n l WHERE l.customer_id = h.customer_id AND l.event_date BETWEEN h.snapshot_date + 1 AND h.snapshot_date + 28
) AS INTEGER) AS churned
FROM h WHERE snapshot_date <= DATE '2025-11-30' AND customer_id IS NOT NULL AND txn_count_d28 > 0"""

PROFILE_FEATURE_DRIFT_SQL = f"""WITH h AS MATERIALIZED (SELECT * FROM ({PROFILE_HISTORY_MONTHLY_SQL}) WHERE customer_id IS NOT NULL),
v AS ({" UNION ALL ".join(f"SELECT snapshot_date, '{m}' AS measure, CAST({m} AS DOUBLE) AS v FROM h" for m in MEASURES)}),
q AS (
  SELECT snapshot_date, measure, count(v) AS value_count, count(*) - count(v) AS null_count,
         {", ".join(f"quantile_disc(v, {p / 100}) AS p{p:02d}" for p in PERCENTS)}
  FROM v GROUP BY snapshot_date, measure)
SELECT q.*, q.p50 - b.p50 AS p50_change
FROM q LEFT JOIN q b ON b.measure = q.measure AND date_trunc('month', b.snapshot_date) = date_trunc('month', q.snapshot_date) - INTERVAL 1 MONTH"""
