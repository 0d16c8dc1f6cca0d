"""Lead-ups, bursts, sessions and member states on small made-up rows with results worked out by hand."""

import datetime as dt

import pytest

from compare import duck
from ledgerlens.operators.ledger import normalize_transactions
from ledgerlens.operators.member_states import ledger_member_states
from ledgerlens.operators.members import member_history
from ledgerlens.operators.spans import earning_bursts, redemption_lead_up
from ledgerlens.plans.audience import AUDIENCE_REACH_EXACT_SQL
from ledgerlens.plans.jobs import audience_reach_job
from ledgerlens.sources.schemas import MEMBER_CHANGES, MEMBERS, POINTS_TXN

AT = dt.datetime


@pytest.fixture(scope="module")
def ledger(spark):
    rows = [
        # Before the redemption at 00:10: exactly 30 minutes, a second more, the same second, an earlier redemption.
        ("a1", "ann", 5, "2025-03-01 23:40:00"), ("a2", "ann", 7, "2025-03-01 23:39:59"), ("a3", "ann", -9, "2025-03-02 00:10:00"),
        ("a4", "ann", 3, "2025-03-02 00:10:00"), ("a5", "ann", -1, "2025-03-02 00:00:00"),
        # Two spans of two rows: the earlier one counts. Ten minutes later is outside.
        ("b1", "bob", 1, "2025-03-01 03:55:00"), ("b2", "bob", 2, "2025-03-01 04:04:59"), ("b3", "bob", 4, "2025-03-01 04:05:00"),
        ("b4", "bob", None, "2025-03-01 03:56:00"), ("c1", "cat", -2, "2025-03-01 10:00:00"),
        ("n1", None, -5, "2025-03-01 10:00:00"), ("d1", "dan", 5, "soon"),
    ]
    raw = spark.createDataFrame([(*row, "twitch", AT(2025, 4, 1)) for row in rows], POINTS_TXN)
    return normalize_transactions(raw, "2025-05-01 12:00:00")


def found(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_lead_up(ledger):
    assert found(redemption_lead_up(ledger), "txn_id", "txn_count_before", "credits_before") == [
        ("a3", 2, 5), ("a5", 2, 12), ("c1", 0, 0)]


def test_bursts(ledger):
    assert found(earning_bursts(ledger), "customer_id", "burst_start", "txn_count", "points_sum") == [
        ("ann", AT(2025, 3, 1, 23, 39, 59), 2, 12), ("bob", AT(2025, 3, 1, 3, 55), 2, 3)]


def test_member_states(spark, ledger):
    off, on = (0,) * 5, (1,) * 5
    table = spark.createDataFrame([("ann", 1, None, None, *off)], MEMBERS)
    changes = spark.createDataFrame([
        (1, "ann", "update", AT(2025, 3, 2), 0, *on),  # made at the very moment of a5
        (2, "bob", "insert", AT(2025, 3, 1, 4, 0), 0, *on), (3, "bob", "delete", AT(2025, 3, 1, 4, 5), 0, *on),
        (4, "cat", "insert", AT(2025, 3, 1, 10, 0, 0, 1), 0, *on)], MEMBER_CHANGES)
    states = ledger_member_states(ledger, member_history(table, changes))
    assert found(states, "txn_id", "version", "is_deleted", "has_email") == [
        ("a1", 1, False, 0), ("a2", 1, False, 0), ("a3", 2, False, 1), ("a4", 2, False, 1), ("a5", 2, False, 1),
        ("b1", None, None, None), ("b2", 1, False, 1), ("b3", 2, True, None), ("b4", None, None, None),
        ("c1", None, None, None), ("d1", None, None, None), ("n1", None, None, None)]


def test_audience_reach_is_close_to_the_exact_numbers(spark, sf001):
    exact = {(a.date(), b.date()): (n, c) for a, b, n, c in duck(sf001).execute(AUDIENCE_REACH_EXACT_SQL).fetchdf().itertuples(index=False)}
    reach = {(r.first_month, r.last_month): (r.txn_count, r.approx_customers) for r in audience_reach_job(spark, sf001).collect()}
    assert reach.keys() == exact.keys()
    for span, (rows, customers) in exact.items():
        assert reach[span][0] == rows and abs(reach[span][1] - customers) <= 0.1 * customers
