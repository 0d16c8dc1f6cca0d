"""Removing already-seen transaction ids from a new batch, by broadcast and by plain anti-join."""

import pytest

from ledgerlens.operators.ledger import drop_seen


@pytest.mark.parametrize("bound", [1_000_000, 0])
def test_drop_seen(spark, bound):
    # Made-up ids; 'b' was seen before, 'x' was seen but is not in the batch, and
    # the batch holds a NULL customer and a repeated seen id.
    batch = spark.createDataFrame([("a", "c1"), ("b", "c2"), ("c", None)], "txn_id string, customer_id string")
    seen = spark.createDataFrame([("b",), ("x",), ("b",)], "txn_id string")
    got = sorted(tuple(r) for r in drop_seen(batch, seen, bound).collect())
    assert got == [("a", "c1"), ("c", None)]


def test_only_hashes_of_ids_are_broadcast(spark):
    batch = spark.createDataFrame([("a", "c1")], "txn_id string, customer_id string")
    seen = spark.createDataFrame([("b",)], "txn_id string")
    plan = drop_seen(batch, seen)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastExchange HashedRelationBroadcastMode(List(input[0, bigint" in plan
