"""Laws the results must obey, approximate results against exact ones, and plan shape."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import ledger as L
from ledgerlens.operators import reports
from ledgerlens.operators.segments import FEATURES, customer_segments
from ledgerlens.plans import jobs
from ledgerlens.sources.readers import load_points_txn

AS_OF = jobs.REPORT_AS_OF


@pytest.fixture(scope="module")
def norm_ledger(spark, sf001):
    return L.normalize_transactions(load_points_txn(spark, sf001), AS_OF)


def test_window_laws(norm_ledger):
    s = L.transaction_summary(norm_ledger, AS_OF).collect()
    for r in s:
        assert r["txn_count_life"] >= r["txn_count_d56"] >= r["txn_count_d28"] >= r["txn_count_d14"] >= r["txn_count_d7"]
        assert r["credits_life"] >= r["credits_d56"] >= r["credits_d28"] >= r["credits_d14"] >= r["credits_d7"] >= 0
        assert r["debits_life"] <= r["debits_d56"] <= r["debits_d28"] <= r["debits_d14"] <= r["debits_d7"] <= 0
        if r["points_balance"] is not None:
            assert r["points_balance"] == r["credits_life"] + r["debits_life"]


def test_result_does_not_depend_on_partitioning(spark, sf001):
    a = jobs.user_profile_job(spark, sf001).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = jobs.user_profile_job(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


def test_profile_plan_has_no_python_or_cartesian_step(spark, sf001):
    plan = jobs.user_profile_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_approx_daily_customers_within_ten_percent(norm_ledger):
    approx = {r[0]: r for r in reports.approx_daily_active_customers(norm_ledger).collect()}
    exact = norm_ledger.where(F.col("event_date").isNotNull()).groupBy("event_date").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("customer_id").alias("d")).collect()
    assert len(exact) == len(approx)
    for r in exact:
        a = approx[r["event_date"]]
        assert a["txn_count"] == r["n"]
        assert abs(a["approx_customers"] - r["d"]) <= 0.1 * r["d"]
        assert (a["approx_customers"] == 0) == (r["d"] == 0)


def test_balance_percentiles_rank_bound(norm_ledger):
    bal = L.ledger_balance(norm_ledger)
    pop = sorted(r[0] for r in bal.where("customer_id IS NOT NULL AND points_balance IS NOT NULL")
                 .select("points_balance").collect())
    n = len(pop)
    for r in reports.approx_balance_percentiles(bal).collect():
        target = math.ceil(r["p"] * n)
        positions = [i + 1 for i, v in enumerate(pop) if v == r["value"]]
        assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9


def test_kmeans_is_a_fixed_point(spark, norm_ledger):
    out = customer_segments(spark, L.transaction_summary(norm_ledger, AS_OF)).toPandas()
    x = out[list(FEATURES)].to_numpy()
    seg = out["segment"].to_numpy()
    assert sorted(set(seg)) == list(range(5))
    cent = np.stack([x[seg == k].mean(axis=0) for k in range(5)])
    d = ((x[:, None, :] - cent[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(seg)), seg]
    assert np.all(own <= d.min(axis=1) + 1e-9)
    for f in FEATURES:
        assert abs(out[f].mean()) < 1e-9 and abs(out[f].std(ddof=0) - 1) < 1e-9 or out[f].std(ddof=0) == 0


def test_rfm_scores_against_brute_force(spark, norm_ledger):
    s = L.transaction_summary(norm_ledger, AS_OF).where("customer_id IS NOT NULL").collect()
    n = len(s)
    got = {r["customer_id"]: r for r in reports.rfm_segments(L.transaction_summary(norm_ledger, AS_OF)).collect()}

    def worse_recency(a, b):
        return (a is None and b is not None) or (a is not None and b is not None and a > b)

    for r in s:
        f = 1 + (5 * sum(o["txn_count_life"] < r["txn_count_life"] for o in s)) // n
        m = 1 + (5 * sum(o["credits_life"] < r["credits_life"] for o in s)) // n
        rr = 1 + (5 * sum(worse_recency(o["recency_days"], r["recency_days"]) for o in s)) // n
        g = got[r["customer_id"]]
        assert (g["r_score"], g["f_score"], g["m_score"]) == (rr, f, m)
        assert g["rfm"] == f"{rr}{f}{m}"


def test_approx_product_reach_within_ten_percent(spark, sf001):
    from ledgerlens.operators.products import enrich_with_products
    from ledgerlens.sources.readers import load_products, load_txn_lines

    tx = L.normalize_transactions(load_points_txn(spark, sf001), AS_OF)
    enriched = enrich_with_products(tx, load_txn_lines(spark, sf001), load_products(spark, sf001))
    approx = {r["product_name"]: r for r in reports.approx_product_reach(enriched).collect()}
    exact = enriched.where("product_matched AND customer_id IS NOT NULL").groupBy("product_name").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("customer_id").alias("d")).collect()
    assert len(exact) == len(approx)
    for r in exact:
        a = approx[r["product_name"]]
        assert a["line_rows"] == r["n"] and abs(a["approx_customers"] - r["d"]) <= 0.1 * r["d"]


def test_result_does_not_depend_on_session_time_zone(spark, sf001):
    before = spark.conf.get("spark.sql.session.timeZone")
    a = jobs.user_profile_job(spark, sf001).collect()
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        b = jobs.user_profile_job(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


def test_csv_sources_give_the_same_profile(spark, sf0001, tmp_path):
    from ledgerlens.plans.profile import user_profile
    from ledgerlens.sources.readers import read_source

    names = ("points_txn", "txn_lines", "members", "products")
    for name in names:
        read_source(spark, sf0001, name).write.option("header", "true").csv(str(tmp_path / f"{name}.csv"))

    def profile(folder, fmt):
        t = {n: read_source(spark, folder, n, fmt) for n in names}
        return user_profile(L.normalize_transactions(t["points_txn"], AS_OF), t["txn_lines"], t["products"],
                            t["members"], AS_OF).collect()

    parquet = profile(sf0001, "parquet")
    csv = profile(str(tmp_path), "csv")
    assert sorted(map(tuple, parquet), key=repr) == sorted(map(tuple, csv), key=repr)
