"""Month-end profiles: rows are repeated for each month end only after they were shuffled."""

import datetime as dt

from ledgerlens.plans.history import month_end_profiles
from ledgerlens.sources.schemas import MEMBERS, POINTS_TXN, PRODUCTS, TXN_LINES


def ledger(spark):
    arrived = dt.datetime(2025, 3, 1, 11)
    return spark.createDataFrame([("t1", "c1", 5, "2025-03-01 10:00:00", "twitch", arrived)] * 2, POINTS_TXN)


def test_month_ends_repeat_no_row_before_a_shuffle(spark):
    tables = [spark.createDataFrame([], schema) for schema in (TXN_LINES, PRODUCTS, MEMBERS)]
    found = month_end_profiles(ledger(spark), *tables, [dt.date(2025, month, 1) for month in (2, 3, 4)])
    shuffles = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any("snapshot_date" in line for line in shuffles)
    assert sorted((str(r.snapshot_date), r.txn_count_life) for r in found.collect()) == [("2025-03-31", 1), ("2025-04-30", 1)]
