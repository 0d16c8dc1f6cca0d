"""Tables that are rewritten, resumed or folded incrementally keep whole, single copies."""

from pyspark.sql import functions as F

from ledgerlens.plans import history, jobs
from ledgerlens.plans.tables import table_location
from ledgerlens.sources.readers import load_member_changes, load_members, load_points_txn, load_products, load_txn_lines


def test_snapshot_rerun_replaces_only_its_partition(spark, sf0001):
    out = jobs.profile_snapshot_table_job(spark, sf0001)
    counts = {r[0]: r[1] for r in out.groupBy("as_of_date").count().collect()}
    single = jobs.user_profile_job(spark, sf0001).count()
    assert len(counts) == 2 and all(v == single for v in counts.values())
    assert out.select("as_of_date", "customer_id").distinct().count() == out.count()


def test_backfill_resumes_with_missing_months_only(spark, sf0001):
    path = table_location(spark, sf0001, "resume_check")
    args = (load_points_txn(spark, sf0001), load_txn_lines(spark, sf0001), load_products(spark, sf0001),
            load_members(spark, sf0001))
    first = history.backfill_monthly_profiles(spark, *args, "2025-09-01", "2025-10-01", path)
    assert first == ["2025-09-30", "2025-10-31"]
    second = history.backfill_monthly_profiles(spark, *args, "2025-09-01", "2025-12-01", path)
    assert second == ["2025-11-30", "2025-12-31"]
    assert history.backfill_monthly_profiles(spark, *args, "2025-09-01", "2025-12-01", path) == []
    table = history.read_snapshots(spark, path, "snapshot_date")
    assert table.select("snapshot_date").distinct().count() == 4
    assert table.select("snapshot_date", "customer_id").distinct().count() == table.count()


def test_incremental_fold_equals_full_summary(spark, sf0001):
    root = table_location(spark, sf0001, "fold_check")
    raw = load_points_txn(spark, sf0001)
    assert history.fold_new_arrivals(spark, raw, root, "2025-06-01 00:00:00")
    assert history.fold_new_arrivals(spark, raw, root, jobs.REPORT_AS_OF)
    assert not history.fold_new_arrivals(spark, raw, root, jobs.REPORT_AS_OF)
    got = history.summary_from_rollup(spark, root, jobs.REPORT_AS_OF)
    from ledgerlens.operators.ledger import dedup_ledger, transaction_summary, with_event_time, with_time_fields
    from ledgerlens.functions.timeframes import AsOf

    as_of = AsOf.parse(jobs.REPORT_AS_OF)
    visible = dedup_ledger(raw).where(F.col("ingested_at") <= as_of.ts_lit())
    want = transaction_summary(with_time_fields(with_event_time(visible), as_of), as_of)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.select(*got.columns).collect()), key=repr)


def test_member_upsert_is_idempotent(spark, sf0001):
    root = table_location(spark, sf0001, "upsert_check")
    members, changes = load_members(spark, sf0001), load_member_changes(spark, sf0001)
    a = history.upsert_members(spark, members, changes, root).collect()
    b = history.upsert_members(spark, members, changes, root).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)
