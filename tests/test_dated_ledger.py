"""The ledger kept by month: what reports read of it, and when it is built anew."""

import datetime as dt

from ledgerlens.plans.dated_ledger import dated_ledger, recent_transactions
from ledgerlens.sources.schemas import POINTS_TXN

AS_OF = "2025-12-31 12:00:00"


def test_recent_rows_come_from_recent_months_of_the_current_source(spark, tmp_path, capsys):
    """Copies of one transaction with different dates: the first arrival decides, whether its date is recent or not."""
    source, root = f"{tmp_path}/points_txn", f"{tmp_path}/dated"

    def land(*rows):
        found = [(txn, "c", 1, created, "twitch", dt.datetime(2025, 12, day)) for txn, created, day in rows]
        spark.createDataFrame(found, POINTS_TXN).write.mode("append").parquet(source)

    def recent():
        dated = dated_ledger(spark, spark.read.schema(POINTS_TXN).parquet(source), root)
        return recent_transactions(dated, AS_OF)

    land(("old", "2025-01-01", 1), ("recent", "2025-12-30 10:00:00", 1), ("was-old", "2025-01-01", 1),
         ("was-old", "2025-12-30", 2), ("was-recent", "2025-12-30", 2), ("was-recent", "2025-01-01", 3), ("undated", None, 1))
    assert sorted(r.txn_id for r in recent().collect()) == ["recent", "was-recent"]
    recent().explain("formatted")
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(month" in plan and "GreaterThanOrEqual(event_date,2025-12-04)" in plan
    land(("new", "2025-12-31", 4), ("was-recent", "2025-02-01", 1))
    assert sorted(r.txn_id for r in recent().collect()) == ["new", "recent"]
