"""Large ledgers are spread over more partitions, so that a task's share of the join with their lines stays in memory."""

import datetime as dt

from ledgerlens.operators.joins import partitions_for, spread
from ledgerlens.operators.ledger import normalize_transactions
from ledgerlens.operators.products import enrich_with_products
from ledgerlens.sources.schemas import POINTS_TXN, PRODUCTS, TXN_LINES


def test_ledger_and_lines_meet_in_as_many_partitions_as_their_rows_need(spark):
    arrived = dt.datetime(2025, 3, 1, 11)
    raw = spark.createDataFrame([(f"t{i % 30}", "c1", 5, "2025-03-01 10:00:00", "twitch", arrived) for i in range(60)], POINTS_TXN)
    lines = spark.createDataFrame([(i, f"t{i}", "1", 1, 1.0) for i in range(30)], TXN_LINES)
    partitions = partitions_for(raw, lines, rows=5)
    assert partitions == 19
    ledger = normalize_transactions(raw, "2025-03-31 12:00:00", partitions)
    found = enrich_with_products(ledger, lines, spark.createDataFrame([], PRODUCTS), partitions=partitions)
    plan = found._jdf.queryExecution().executedPlan().toString()
    shuffles = {line.split("Exchange ")[1].split("#")[0] + line.split(", ")[1] for line in plan.splitlines() if "Exchange hashpartitioning(txn_id" in line}
    assert shuffles == {"hashpartitioning(txn_id19)"}
    assert found.count() == 30


def test_small_tables_keep_the_usual_partitions(spark):
    rows = spark.range(10)
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert f", {usual})" in spread(rows, "id", 1)._jdf.queryExecution().executedPlan().toString()
