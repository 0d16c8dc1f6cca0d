"""Maintained tables after empty batches, stops, changed sources and slow convergence."""

import datetime as dt

import pytest

from ledgerlens.operators.segments import customer_segments
from ledgerlens.plans import history
from ledgerlens.sources.ingest import ingest_ledger
from ledgerlens.sources.schemas import POINTS_TXN


def row(txn, customer="c1", points=5, created="2025-03-01 10:00:00", arrived=dt.datetime(2025, 3, 1, 11)):
    return (txn, customer, points, created, "twitch", arrived)


def ledger(spark, rows):
    return spark.createDataFrame(rows, POINTS_TXN)


def test_ledger_with_nothing_to_accept(spark, tmp_path):
    kept, rejected = ingest_ledger(spark, ledger(spark, [row("t1", created="N/A")]), f"{tmp_path}/clean", f"{tmp_path}/bad")
    assert (kept.count(), rejected.count()) == (0, 1)
    kept, rejected = ingest_ledger(spark, ledger(spark, []), f"{tmp_path}/none", f"{tmp_path}/none_bad")
    assert (kept.count(), rejected.count()) == (0, 0)


@pytest.mark.parametrize("restart", ["2025-04-01 00:00:00", "2025-05-01 00:00:00"])
def test_fold_counts_every_row_after_a_stop(spark, tmp_path, monkeypatch, restart):
    root = f"{tmp_path}/fold"
    raw = ledger(spark, [row("t1"), row("t2", "c2"), row("t3", "c3", arrived=dt.datetime(2025, 4, 2))])
    assert history.fold_new_arrivals(spark, raw, root, "2025-02-01 00:00:00")  # nothing has arrived yet
    write = history.write_table

    def stopped(df, path, **options):
        if path.endswith("/rollup"):
            raise KeyboardInterrupt
        write(df, path, **options)

    with monkeypatch.context() as m:
        m.setattr(history, "write_table", stopped)
        with pytest.raises(KeyboardInterrupt):
            history.fold_new_arrivals(spark, raw, root, "2025-04-01 00:00:00")
    history.fold_new_arrivals(spark, raw, root, restart)
    history.fold_new_arrivals(spark, raw, root, "2025-06-01 00:00:00")
    found = history.summary_from_rollup(spark, root, "2025-06-01 00:00:00").collect()
    assert {r.customer_id: r.txn_count_life for r in found} == {"c1": 1, "c2": 1, "c3": 1}


def test_ingest_moves_a_row_that_became_invalid(spark, tmp_path):
    clean, bad = f"{tmp_path}/clean", f"{tmp_path}/bad"
    ingest_ledger(spark, ledger(spark, [row("t1"), row("t2", created="2025-03-02 10:00:00")]), clean, bad)
    kept, rejected = ingest_ledger(spark, ledger(spark, [row("t1"), row("t2", created="N/A")]), clean, bad)
    assert [r.txn_id for r in kept.collect()] == ["t1"]
    assert [r.txn_id for r in rejected.collect()] == ["t2"]


def test_segments_that_do_not_settle_are_an_error(spark, sf0001):
    from ledgerlens.plans.jobs import transaction_summary_job

    with pytest.raises(RuntimeError):
        customer_segments(spark, transaction_summary_job(spark, sf0001), max_steps=0)
