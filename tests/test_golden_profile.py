"""A hand-built ledger whose profile is worked out by hand.

The rows are made up for the test. They cover window edges at a midday
clock, a zone suffix, a future date, an unknown customer, a lineless
transaction, an empty product id, one name in two categories, zero points
and a dormant customer.
"""

import pytest

from ledgerlens.functions.timeframes import AsOf
from ledgerlens.operators.ledger import normalize_transactions
from ledgerlens.plans.profile import user_profile, user_profile_all_customers
from ledgerlens.sources.schemas import MEMBERS, POINTS_TXN, PRODUCTS, TXN_LINES

AS_OF = AsOf.parse("2025-03-31 12:00:00")

PRODUCTS_ROWS = [("p1", "Chat", None, "chat"), ("p2", "Attendance", None, "present"),
                 ("p3", "Sword", None, "weapon"), ("p4", "Sword", None, "relic")]
MEMBER_ROWS = [
    ("c1", 30, "2025-01-01 08:00:00.000", None, 1, 0, 1, 0, 0),
    ("c2", 60, "2024-12-01 23:00:00", None, 1, 0, 0, 0, 0),
    ("c3", 0, "2025-03-01 10:00:00", None, 0, 0, 0, 0, 0),
    ("c4", 2, "2025-03-10 10:00:00", None, 1, 1, 0, 0, 0),
    ("c5", 4, "2025-03-15 10:00:00", None, 0, 0, 0, 0, 0),
]
TXNS = [
    ("t01", "c1", 10, "2025-03-31 07:00:00.114000", ["p1"]),
    ("t02", "c1", 5, "2025-03-25 12:59:59", ["p2"]),
    ("t03", "c1", -8, "2025-03-24 23:59:59", ["p3"]),
    ("t04", "c1", 20, "2025-03-04 13:00:00", ["p1", "p2"]),
    ("t05", "c1", 1, "2025-03-03 06:59:59", ["p2"]),
    ("t06", "c1", 2, "2025-02-03 19:00:00", ["p2"]),
    ("t07", "c1", 0, "2025-03-30 18:59:59", ["p1"]),
    ("t08", "c2", 3, "2025-01-10 10:00:00", ["p1"]),
    ("t09", "c2", 4, "2025-01-11 10:00:00", ["p1"]),
    ("t10", "c2", 50, "2025-01-12 10:00:00", ["p2"]),
    ("t11", "c4", 1, "2025-03-29T00:30:00-07:00", [""]),
    ("t12", "c4", 1, "2025-03-28 20:00:00", ["p1"]),
    ("t13", "c9", 7, "2025-04-02 15:00:00", []),
    ("t14", "c5", -5, "2025-03-20 21:00:00", ["p3", "p4"]),
    ("t15", "c5", 9, "2025-03-21 22:00:00", ["p1"]),
]


@pytest.fixture(scope="module")
def tables(spark):
    import datetime as dt

    arrived = dt.datetime(2025, 4, 5)
    ledger = spark.createDataFrame([(t, c, p, s, "twitch", arrived) for t, c, p, s, _ in TXNS], POINTS_TXN)
    # One exact copy delivered twice must not change anything.
    ledger = ledger.unionByName(ledger.where("txn_id = 't04'"))
    lines, n = [], 0
    for t, _, _, _, prods in TXNS:
        for p in prods:
            n += 1
            lines.append((n, t, p, 1, 1.0))
    return (
        normalize_transactions(ledger, AS_OF),
        spark.createDataFrame(lines, TXN_LINES),
        spark.createDataFrame(PRODUCTS_ROWS, PRODUCTS),
        spark.createDataFrame(MEMBER_ROWS, MEMBERS),
    )


def _by_id(df):
    return {r["customer_id"]: r.asDict() for r in df.collect()}


def test_default_profile(tables):
    p = _by_id(user_profile(*tables, AS_OF))
    assert set(p) == {"c1", "c2", "c4", "c5", "c9"}
    windows = ("life", "d56", "d28", "d14", "d7")
    counts = {"c1": (7, 6, 5, 4, 3), "c2": (3, 0, 0, 0, 0), "c4": (2,) * 5, "c5": (2, 2, 2, 2, 0), "c9": (1,) * 5}
    for cid, want in counts.items():
        assert tuple(p[cid][f"txn_count_{w}"] for w in windows) == want, cid
    assert {c: p[c]["recency_days"] for c in p} == {"c1": 0.5, "c2": 78.5, "c4": 2.5, "c5": 10.5, "c9": -1.5}
    assert {c: p[c]["points_balance"] for c in p} == {"c1": 30, "c2": 57, "c4": 2, "c5": 4, "c9": 7}
    assert tuple(p["c1"][f"credits_{w}"] for w in windows) == (38, 36, 35, 15, 15)
    assert tuple(p["c1"][f"debits_{w}"] for w in windows) == (-8, -8, -8, -8, 0)
    assert tuple(p["c5"][f"debits_{w}"] for w in windows) == (-5, -5, -5, -5, 0)
    assert {c: p[c]["tenure_days"] for c in p} == {"c1": 89.5, "c2": 120.5, "c4": 21.5, "c5": 16.5, "c9": None}
    assert tuple(p["c1"][f"top_product_{w}"] for w in windows) == ("Attendance", "Attendance", "Chat", "Chat", "Chat")
    assert tuple(p["c1"][f"top_category_{w}"] for w in windows) == ("present", "present", "chat", "chat", "chat")
    assert tuple(p["c2"][f"top_product_{w}"] for w in windows) == ("Chat",) + ("Attendance",) * 4
    assert all(p["c4"][f"top_product_{w}"] is None for w in windows)
    assert all(p["c5"][f"top_product_{w}"] == "Chat" for w in windows)
    assert all(p["c9"][f"top_product_{w}"] is None for w in windows)
    assert {c: p[c]["top_weekday_d28"] for c in p} == {"c1": "1", "c2": "N/A", "c4": "5", "c5": "4", "c9": "3"}
    assert {c: p[c]["top_daypart_d28"] for c in p} == {
        "c1": "Manhã", "c2": "Sem Informação", "c4": "Madrugada", "c5": "Noite", "c9": "Tarde"}
    assert p["c1"]["engagement_d28"] == pytest.approx(5 / 7)
    assert p["c2"]["engagement_d28"] == 0.0


def test_compact_profile(tables):
    p = _by_id(user_profile(*tables, AS_OF, compact=True))
    windows = ("life", "d56", "d28", "d14", "d7")
    assert tuple(p["c5"][f"top_product_{w}"] for w in windows) == ("Sword",) * 4 + ("Chat",)
    assert p["c2"]["top_weekday_d28"] == "-1"
    assert "top_category_life" not in p["c1"]


def test_midnight_clock_widens_windows(tables):
    ledger, lines, products, members = tables
    midnight = AsOf.parse("2025-03-31 00:00:00")
    from ledgerlens.operators.ledger import with_time_fields

    relabeled = with_time_fields(ledger.drop("age_days", "hour", "weekday", "daypart"), midnight)
    p = _by_id(user_profile(relabeled, lines, products, members, midnight))
    assert tuple(p["c1"][f"txn_count_{w}"] for w in ("life", "d56", "d28", "d14", "d7")) == (7, 7, 6, 4, 4)


def test_all_customers_profile(tables):
    p = _by_id(user_profile_all_customers(*tables, AS_OF))
    assert set(p) == {"c1", "c2", "c3", "c4", "c5"}
    c3 = p["c3"]
    assert c3["txn_count_life"] == 0 and c3["points_balance"] == 0 and c3["recency_days"] is None
    assert c3["top_weekday_d28"] == "N/A" and c3["top_daypart_d28"] == "Sem Informação"
    assert c3["engagement_d28"] is None and c3["top_product_life"] is None


def test_rows_without_a_customer_have_measures_but_no_favourites(spark, tables):
    import datetime as dt

    from ledgerlens.plans.history import month_end_profiles
    from ledgerlens.plans.profile import profile_version_diff

    _, _, products, members = tables
    rows = [(f"n{k}", None, 10, "2025-03-30 20:00:00", "twitch", dt.datetime(2025, 3, 30, 21)) for k in range(3)]
    raw = spark.createDataFrame(rows, POINTS_TXN)
    # Same-named products of two categories: the two profiles would pick different ones.
    lines = spark.createDataFrame([(1, "n0", "p3", 1, 1.0), (2, "n1", "p4", 1, 1.0), (3, "n2", "p1", 1, 1.0)], TXN_LINES)
    ledger = normalize_transactions(raw, AS_OF)
    default = user_profile(ledger, lines, products, members, AS_OF).first().asDict()
    compact = user_profile(ledger, lines, products, members, AS_OF, compact=True).first().asDict()
    monthly = month_end_profiles(raw, lines, products, members, [dt.date(2025, 3, 1)]).first().asDict()
    for found, weekday in ((default, "N/A"), (compact, "-1"), (monthly, "N/A")):
        assert found["customer_id"] is None and found["txn_count_d7"] == 3 and found["points_balance"] == 30
        assert {v for c, v in found.items() if c.startswith(("top_product", "top_category"))} == {None}
        assert (found["tenure_days"], found["top_weekday_d28"], found["top_daypart_d28"]) == (None, weekday, "Sem Informação")
    assert profile_version_diff(ledger, lines, products, AS_OF).isEmpty()
