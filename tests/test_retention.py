"""Running totals, the churn model and its quality figures on small made-up rows."""

import itertools

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.running import running_total
from ledgerlens.plans import retention


def test_running_total_within_keys(spark):
    rows = [(k % 3, (k * 37) % 101, k % 5) for k in range(300)]
    df = spark.createDataFrame(rows, "grp int, place int, amount int")
    held = df.groupBy("grp", "place").agg(F.sum("amount").alias("amount"))
    for row in running_total(held, [F.col("place").desc()], "amount", ("grp",)).collect():
        assert row.running == sum(a for g, p, a in rows if g == row.grp and p >= row.place)


def test_quality_counts_all_pairs(spark):
    rows = [(0.1, 0), (0.4, 1), (0.4, 0), (0.8, 1), (0.3, 1), (0.3, 0), (0.9, 0)]
    found = retention.churn_quality(spark.createDataFrame(rows, "churn_probability double, churned int")).first()
    pairs = [(a > b) + (a == b) / 2 for (a, x), (b, y) in itertools.product(rows, rows) if x and not y]
    assert found.auc == pytest.approx(sum(pairs) / len(pairs))
    assert found.brier == pytest.approx(sum((p - y) ** 2 for p, y in rows) / len(rows))
    assert (found.customers, found.churned_share) == (7, pytest.approx(3 / 7))


def test_model_ranks_quiet_customers_first_and_scores_missing_values(spark):
    def profile(k):
        quiet = k % 2
        values = {c: float(k % 11) for c in retention.MEASURES}
        values |= {c: float(1 if quiet else 1 + k % 9) for c in values if c.startswith("txn_count")}
        values |= {"recency_days": float(20 + k % 7 if quiet else 1 + k % 4), "engagement_d28": None if k % 6 == 0 else 0.5,
                   "tenure_days": None if k % 5 == 0 else 30.0 * k}
        return (*values.values(), quiet)

    columns = ", ".join(f"{c} double" for c in retention.MEASURES)
    rows = spark.createDataFrame([profile(k) for k in range(24)], f"{columns}, churned int")
    scored = retention.churn_probabilities(retention.fit_churn_model(rows), rows).collect()
    assert len(scored) == 24 and all(0 <= r.churn_probability <= 1 for r in scored)
    assert min(r.churn_probability for r in scored if r.churned) > max(r.churn_probability for r in scored if not r.churned)
