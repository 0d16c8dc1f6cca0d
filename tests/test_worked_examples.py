"""Overdrafts, streaks, cohorts and member history on small made-up rows with results worked out by hand."""

import datetime as dt

import pytest

from ledgerlens.operators import members, reports
from ledgerlens.operators.ledger import normalize_transactions
from ledgerlens.sources.schemas import MEMBER_CHANGES, MEMBERS, POINTS_TXN

DAY = dt.date
ARRIVED = dt.datetime(2025, 6, 1)


@pytest.fixture(scope="module")
def ledger(spark):
    rows = [
        # Balance 5, -3 (overdrawn), -4, 6, then two rows of one second: 0, -1 (overdrawn again).
        ("a1", "ann", 5, "2025-01-30 10:00:00"), ("a2", "ann", -8, "2025-01-31 10:00:10"), ("a3", "ann", -1, "2025-01-31 10:00:20"),
        ("a4", "ann", 10, "2025-02-01 09:00:00"), ("a5", "ann", -6, "2025-02-03 09:00:00"), ("a6", "ann", -1, "2025-02-03 09:00:00"),
        # Two runs of two days; the earlier one counts. The balance reaches zero but not less.
        ("b1", "bob", 4, "2025-02-10 10:00:00"), ("b2", "bob", -4, "2025-02-11 10:00:00"),
        ("b3", "bob", 1, "2025-04-01 10:00:00"), ("b4", "bob", 1, "2025-04-02 10:00:00"), ("b5", "bob", None, "2025-04-02 11:00:00"),
        # Left out: no readable time, no customer.
        ("c1", "cat", -5, "soon"), ("d1", None, -5, "2025-02-01 10:00:00"),
    ]
    raw = spark.createDataFrame([(*row, "twitch", ARRIVED) for row in rows], POINTS_TXN)
    return normalize_transactions(raw, "2025-05-01 12:00:00")


def found(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_overdrafts(ledger):
    assert found(reports.balance_overdraft_events(ledger), "txn_id", "points", "running_balance") == [("a2", -8, -3), ("a6", -1, -1)]


def test_streaks(ledger):
    assert found(reports.longest_activity_streak(ledger), "customer_id", "streak_days", "streak_start", "streak_end", "active_days") == [
        ("ann", 3, DAY(2025, 1, 30), DAY(2025, 2, 1), 4), ("bob", 2, DAY(2025, 2, 10), DAY(2025, 2, 11), 4)]


def test_cohorts(spark, ledger):
    people = [("ann", "2025-01-05 10:00:00"), ("cat", "2025-01-31 23:00:00"), ("bob", "2025-03-01 00:00:00"), ("eve", None)]
    table = spark.createDataFrame([(who, 0, since, None, 0, 0, 0, 0, 0) for who, since in people], MEMBERS)
    result = members.cohort_retention(table, ledger, "2025-04-01")
    january, march = DAY(2025, 1, 1), DAY(2025, 3, 1)
    assert found(result, "cohort", "k", "cohort_size", "active", "retention") == [
        (january, 0, 2, 1, 0.5), (january, 1, 2, 1, 0.5), (january, 2, 2, 0, 0.0), (january, 3, 2, 0, 0.0),
        (march, 0, 1, 0, 0.0), (march, 1, 1, 1, 1.0)]  # bob's activity before joining does not count


def test_member_history(spark):
    morning, noon, later = dt.datetime(2025, 3, 1, 8), dt.datetime(2025, 3, 1, 12), dt.datetime(2025, 3, 9)
    flags = (0, 0, 0, 0, 0)
    table = spark.createDataFrame([("ann", 1, "2025-01-05 10:00:00", None, *flags), ("bob", 7, None, None, *flags)], MEMBERS)
    changes = spark.createDataFrame([
        (13, "ann", "update", later, 4, *flags), (11, "ann", "update", noon, 2, *flags), (11, "ann", "update", noon, 2, *flags),
        (12, "ann", "delete", noon, 3, *flags), (14, "eve", "insert", morning, 9, *flags),
    ], MEMBER_CHANGES)
    columns = ("customer_id", "version", "valid_from", "valid_to", "is_current", "is_deleted", "stored_balance")
    assert found(members.member_history(table, changes), *columns) == [
        ("ann", 1, None, noon, False, False, 1), ("ann", 2, noon, noon, False, False, 2), ("ann", 3, noon, later, False, True, None),
        ("ann", 4, later, None, True, False, 4), ("bob", 1, None, None, True, False, 7), ("eve", 1, morning, None, True, False, 9)]
