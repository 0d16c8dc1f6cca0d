"""Removing ledger copies: one shuffle, and no sort of whole input files before it."""

import datetime as dt

from ledgerlens.operators.ledger import dedup_ledger
from ledgerlens.sources.schemas import POINTS_TXN


def test_copies_are_removed_after_the_only_shuffle(spark):
    row = ("t1", "c1", 5, "2025-03-01 10:00:00", "twitch", dt.datetime(2025, 3, 1, 11))
    found = dedup_ledger(spark.createDataFrame([row, row], POINTS_TXN))
    above, below = found._jdf.queryExecution().executedPlan().toString().split("Exchange ")
    assert "Sort" in above and "Sort" not in below
    assert found.count() == 1
