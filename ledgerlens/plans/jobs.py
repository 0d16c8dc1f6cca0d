"""Runnable jobs: each takes a session and a source folder and returns a DataFrame.

These are the entry points a scheduler calls. Each reads the source tables
it needs from ``base_dir`` under their fixed schemas, runs one operator
chain for the report clock ``as_of``, and returns the result lazily (jobs
that maintain tables write them first and return the table read back).

``REPORT_AS_OF`` is the default report clock of the batch jobs. It is a run
parameter; pass another ``as_of`` to report at a different instant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.timeframes import AsOf
from ledgerlens.operators import breakdown, habits, ledger, member_states, members, products, quality, redemptions, reports, spans
from ledgerlens.operators.joins import partitions_for
from ledgerlens.operators.segments import customer_segments
from ledgerlens.plans import audience, dated_ledger, erasure, history, profile, retention
from ledgerlens.plans.tables import read_table, table_location, write_table
from ledgerlens.sources import ingest
from ledgerlens.sources.readers import (
    load_shop_lines,
    load_member_changes,
    load_members,
    load_points_txn,
    load_products,
    load_txn_lines,
)

REPORT_AS_OF = "2025-12-31 12:00:00"
# Last calendar month covered by month-based reports (cohorts, backfills).
REPORT_LAST_MONTH = "2025-12-01"
# Last month-end snapshot whose following 28 days the ledger covers; the churn model is tested on it.
LAST_LABELLED_SNAPSHOT = "2025-11-30"


def _ledger(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF, partitions: int | None = None) -> DataFrame:
    return ledger.normalize_transactions(load_points_txn(spark, base_dir), AsOf.parse(as_of), partitions)


def _partitions(spark: SparkSession, base_dir: str) -> int:
    """Over how many partitions the ledger and its lines are spread for their join."""
    return partitions_for(load_points_txn(spark, base_dir), load_txn_lines(spark, base_dir))


def _recent_ledger(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """The normalized ledger's rows of the last 28 days, from the table that keeps it by month."""
    dated = dated_ledger.dated_ledger(spark, load_points_txn(spark, base_dir), table_location(spark, base_dir, "dated_ledger"))
    return dated_ledger.recent_transactions(dated, as_of)


def _enriched(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF, keep: tuple[str, ...] = ()) -> DataFrame:
    partitions = _partitions(spark, base_dir)
    return products.enrich_with_products(
        _ledger(spark, base_dir, as_of, partitions), load_txn_lines(spark, base_dir), load_products(spark, base_dir),
        keep, partitions,
    )


# --- profiles -----------------------------------------------------------------

def user_profile_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """The default behavioural profile, one row per ledger customer."""
    partitions = _partitions(spark, base_dir)
    return profile.user_profile(
        _ledger(spark, base_dir, as_of, partitions), load_txn_lines(spark, base_dir), load_products(spark, base_dir),
        load_members(spark, base_dir), as_of, partitions=partitions,
    )


def user_profile_compact_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """The compact profile: products by name only, '-1' for a missing weekday."""
    partitions = _partitions(spark, base_dir)
    return profile.user_profile(
        _ledger(spark, base_dir, as_of, partitions), load_txn_lines(spark, base_dir), load_products(spark, base_dir),
        load_members(spark, base_dir), as_of, compact=True, partitions=partitions,
    )


def user_profile_all_customers_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """The profile of every member, including members who never transacted."""
    partitions = _partitions(spark, base_dir)
    return profile.user_profile_all_customers(
        _ledger(spark, base_dir, as_of, partitions), load_txn_lines(spark, base_dir), load_products(spark, base_dir),
        load_members(spark, base_dir), as_of, partitions=partitions,
    )


def profile_with_platform_flags_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """The default profile plus each customer's connected-platform flags."""
    return profile.attach_platform_flags(user_profile_job(spark, base_dir, as_of), load_members(spark, base_dir))


def profile_version_diff_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Where the compact and default profiles pick different top products."""
    partitions = _partitions(spark, base_dir)
    return profile.profile_version_diff(
        _ledger(spark, base_dir, as_of, partitions), load_txn_lines(spark, base_dir), load_products(spark, base_dir), as_of,
        partitions=partitions,
    )


# --- ledger measures ----------------------------------------------------------

def normalized_transactions_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """The deduplicated ledger with parsed time fields."""
    return _ledger(spark, base_dir, as_of)


def trailing_window_transactions_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Ledger rows of the last 28 days."""
    return ledger.trailing_window_transactions(_recent_ledger(spark, base_dir, as_of), as_of, 28)


def transaction_counts_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Ledger rows per customer over the lifetime and the last 56, 28, 14 and 7 days."""
    return ledger.transaction_counts(_ledger(spark, base_dir, as_of), as_of)


def customer_recency_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Days since each customer's latest dated row, and that date."""
    return ledger.customer_recency(_ledger(spark, base_dir, as_of))


def ledger_balance_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Points balance per customer as the signed sum of the ledger (stored balances unused)."""
    return ledger.ledger_balance(_ledger(spark, base_dir, as_of))


def points_credited_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Points earned per customer and window."""
    return ledger.points_credited(_ledger(spark, base_dir, as_of), as_of)


def points_debited_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Points spent per customer and window, kept negative."""
    return ledger.points_debited(_ledger(spark, base_dir, as_of), as_of)


def transaction_summary_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Counts, recency, balance, credits and debits per customer in one row."""
    return ledger.transaction_summary(_ledger(spark, base_dir, as_of), as_of)


def engagement_ratio_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Share of each customer's lifetime rows that fall in the last 28 days."""
    return ledger.engagement_ratio(_ledger(spark, base_dir, as_of), as_of)


def dormant_customers_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Customers with past activity but none in the last 28 days."""
    return ledger.dormant_customers(_ledger(spark, base_dir, as_of), as_of)


def recently_active_customers_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Customers with rows in the last 28 days, with how many."""
    return ledger.recently_active_customers(_recent_ledger(spark, base_dir, as_of), as_of)


# --- products -------------------------------------------------------------------

def enriched_lines_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Ledger transactions joined to their lines and products, written as a table."""
    cols = ["txn_id", "customer_id", "points", "event_date", "age_days", "line_id", "product_id",
            "product_name", "product_category"]
    path = table_location(spark, base_dir, "enriched_lines")
    write_table(_enriched(spark, base_dir, as_of).select(*cols), path)
    return read_table(spark, path)


def product_usage_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Uses per customer and product name per window; same-named products merge."""
    return products.product_usage(_enriched(spark, base_dir, as_of), as_of)


def product_category_usage_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Uses per customer, product name and category per window."""
    return products.product_category_usage(_enriched(spark, base_dir, as_of), as_of)


def product_ranks_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Each customer's products ranked per window by use, with a total tie order."""
    return products.product_ranks(products.product_category_usage(_enriched(spark, base_dir, as_of), as_of))


def top_products_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Each customer's most used product name per window (the compact profile's choice)."""
    return products.top_products(products.product_usage(_enriched(spark, base_dir, as_of), as_of))


def top_product_categories_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Each customer's most used product and its category per window (the default profile's choice)."""
    return products.top_product_categories(products.product_category_usage(_enriched(spark, base_dir, as_of), as_of))


def top_products_active_only_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """As the product winners, but a window without use has no winner."""
    usage = products.product_category_usage(_enriched(spark, base_dir, as_of), as_of)
    return products.top_product_categories(usage, require_activity=True)


def most_frequent_products_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """The five most frequent matched (product, category) pairs over all lines."""
    return reports.most_frequent_products(_enriched(spark, base_dir, as_of))


def product_match_coverage_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Share of enriched rows that identify a catalogue product."""
    return reports.product_match_coverage(_enriched(spark, base_dir, as_of))


def product_group_mix_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Rows, share, credit and debit rows for earning actions, items and unmatched rows."""
    return reports.product_group_mix(_enriched(spark, base_dir, as_of))


def item_redemptions_monthly_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Redeemed items per month and category: transactions, lines and units."""
    return reports.item_redemptions_monthly(_enriched(spark, base_dir, as_of))


def approx_product_reach_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Approximate distinct customers per product name, from a sketch."""
    return reports.approx_product_reach(_enriched(spark, base_dir, as_of))


# --- time habits ----------------------------------------------------------------

def weekday_activity_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Rows per customer and weekday over the last 28 days."""
    return habits.weekday_activity(_recent_ledger(spark, base_dir, as_of), as_of)


def daypart_activity_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Rows per customer and time of day over the last 28 days."""
    return habits.daypart_activity(_recent_ledger(spark, base_dir, as_of), as_of)


def weekday_ranks_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Each customer's weekdays of the last 28 days ranked by activity."""
    return habits.weekday_ranks(weekday_activity_job(spark, base_dir, as_of))


def daypart_ranks_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Each customer's times of day of the last 28 days ranked by activity."""
    return habits.daypart_ranks(daypart_activity_job(spark, base_dir, as_of))


def top_weekday_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Each customer's busiest weekday in the last 28 days."""
    return habits.top_weekday(weekday_activity_job(spark, base_dir, as_of))


def top_daypart_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Each customer's busiest time of day in the last 28 days."""
    return habits.top_daypart(daypart_activity_job(spark, base_dir, as_of))


def weekday_daypart_heatmap_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Programme-wide rows and customers by weekday and time of day, last 28 days."""
    return habits.weekday_daypart_heatmap(_recent_ledger(spark, base_dir, as_of), as_of)


# --- members --------------------------------------------------------------------

def customer_tenure_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Registration time and tenure in days for every member."""
    return members.customer_tenure(load_members(spark, base_dir), as_of)


def inactive_customers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Members who never made a ledger transaction."""
    return members.inactive_customers(load_members(spark, base_dir), load_points_txn(spark, base_dir))


def reconcile_balances_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Stored balance against the ledger sum for every member."""
    return members.reconcile_balances(load_members(spark, base_dir), _ledger(spark, base_dir, as_of))


def orphan_transactions_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Ledger customer ids missing from the member table, with their activity."""
    return members.orphan_transactions(_ledger(spark, base_dir, as_of), load_members(spark, base_dir))


def registered_after_first_txn_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Members registered on a date later than their first dated transaction."""
    return members.registered_after_first_txn(load_members(spark, base_dir), _ledger(spark, base_dir, as_of))


def platform_adoption_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of members connected to each platform."""
    return members.platform_adoption(load_members(spark, base_dir))


def cohort_retention_job(spark: SparkSession, base_dir: str, last_month: str = REPORT_LAST_MONTH) -> DataFrame:
    """Share of each registration-month cohort active in each later month."""
    return members.cohort_retention(load_members(spark, base_dir), _ledger(spark, base_dir), last_month)


def member_upsert_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the change feed into the member table and return the table read back."""
    path = table_location(spark, base_dir, "members_current")
    return history.upsert_members(
        spark, load_members(spark, base_dir), load_member_changes(spark, base_dir), path
    )


def member_history_scd2_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the versioned member history and return it read back."""
    path = table_location(spark, base_dir, "member_history")
    write_table(members.member_history(load_members(spark, base_dir), load_member_changes(spark, base_dir)), path)
    return read_table(spark, path)


# --- ingest and quality ---------------------------------------------------------

def ledger_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted ledger rows, written by event date; rejects go to quarantine."""
    clean, _ = ingest.ingest_ledger(
        spark, load_points_txn(spark, base_dir),
        table_location(spark, base_dir, "ledger_clean"), table_location(spark, base_dir, "ledger_quarantine"),
    )
    return clean


def quarantined_transactions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected ledger rows with the first failed check."""
    _, rejected = ingest.ingest_ledger(
        spark, load_points_txn(spark, base_dir),
        table_location(spark, base_dir, "ledger_clean"), table_location(spark, base_dir, "ledger_quarantine"),
    )
    return rejected


def lines_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load lines under a fixed schema, drop copies, flag unknown transactions and products."""
    return ingest.ingest_lines(
        spark, load_txn_lines(spark, base_dir), load_points_txn(spark, base_dir), load_products(spark, base_dir),
        table_location(spark, base_dir, "lines"),
    )


def members_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load members under a fixed schema with parsed registration and update times."""
    return ingest.ingest_members(spark, load_members(spark, base_dir), table_location(spark, base_dir, "members"))


def products_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the catalogue under a fixed schema, unchanged."""
    return ingest.ingest_products(spark, load_products(spark, base_dir), table_location(spark, base_dir, "products"))


def ledger_quality_report_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Failing rows and share for each data-quality check over the raw ledger."""
    return quality.ledger_quality_report(load_points_txn(spark, base_dir), load_members(spark, base_dir), as_of)


def duplicate_transactions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transaction ids delivered more than once, with copy counts and agreement."""
    return quality.duplicate_transactions(load_points_txn(spark, base_dir))


def orphan_lines_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines pointing to no ledger transaction, no known product, or both."""
    flagged = quality.flag_lines(
        load_txn_lines(spark, base_dir), load_points_txn(spark, base_dir), load_products(spark, base_dir)
    )
    return quality.orphan_lines(flagged)


def product_name_conflicts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue names that collide once case and surrounding spaces are ignored."""
    return quality.product_name_conflicts(load_products(spark, base_dir))


def table_row_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count of each source table as read."""
    return quality.table_row_counts({
        "points_txn": load_points_txn(spark, base_dir),
        "txn_lines": load_txn_lines(spark, base_dir),
        "members": load_members(spark, base_dir),
        "member_changes": load_member_changes(spark, base_dir),
        "products": load_products(spark, base_dir),
    })


# --- programme reports ----------------------------------------------------------

def source_share_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Rows and share per stored source-system value."""
    return reports.source_share(_ledger(spark, base_dir, as_of))


def redemption_share_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Share of ledger transactions that redeem points."""
    return reports.redemption_share(_ledger(spark, base_dir, as_of))


def daily_cumulative_report_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Dated rows per day with a running total."""
    return reports.daily_cumulative_report(_ledger(spark, base_dir, as_of))


def daily_points_liability_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Programme-wide credits, debits, net and points outstanding per day."""
    return reports.daily_points_liability(_ledger(spark, base_dir, as_of))


def monthly_active_customers_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Rows, active customers and first-time customers per month."""
    return reports.monthly_active_customers(_ledger(spark, base_dir, as_of))


def customer_daily_rollup_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Per customer and day rollup, written partitioned by event date."""
    path = table_location(spark, base_dir, "customer_daily_rollup")
    rollup = reports.customer_daily_rollup(_ledger(spark, base_dir, as_of))
    write_table(rollup, path, partition_by=["event_date"], cluster=True, replace_all=True)
    return read_table(spark, path, rollup.schema).select(
        "customer_id", "event_date", "txn_count", "credits", "debits", "points_sum"
    )


def longest_activity_streak_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Each customer's longest run of consecutive active days."""
    return reports.longest_activity_streak(_ledger(spark, base_dir, as_of))


def balance_overdraft_events_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Rows where a customer's running balance first drops below zero."""
    return reports.balance_overdraft_events(_ledger(spark, base_dir, as_of))


def rfm_segments_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Recency, frequency and monetary quintile scores per customer."""
    return reports.rfm_segments(ledger.transaction_summary(_ledger(spark, base_dir, as_of), as_of))


def approx_daily_active_customers_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Dated rows and an approximate distinct customer count per day."""
    return reports.approx_daily_active_customers(_ledger(spark, base_dir, as_of))


def approx_balance_percentiles_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Approximate percentiles of customer balances."""
    return reports.approx_balance_percentiles(ledger.ledger_balance(_ledger(spark, base_dir, as_of)))


def customer_segments_kmeans_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Five k-means segments of customers over standardised ledger features."""
    return customer_segments(spark, ledger.transaction_summary(_ledger(spark, base_dir, as_of), as_of))


# --- snapshots and incremental tables -------------------------------------------

def profile_snapshot_table_job(spark: SparkSession, base_dir: str,
                               as_ofs=("2025-12-30 12:00:00", REPORT_AS_OF, REPORT_AS_OF)) -> DataFrame:
    """Write the profile of each ``as_of`` into one table partitioned by ``as_of_date``.

    Each run replaces only its own date's partition; the table is returned
    read back after the last run.
    """
    path = table_location(spark, base_dir, "profile_snapshots")
    for as_of in as_ofs:
        history.write_profile_snapshot(
            spark, load_points_txn(spark, base_dir), load_txn_lines(spark, base_dir),
            load_products(spark, base_dir), load_members(spark, base_dir), as_of, path,
        )
    return history.read_snapshots(spark, path, "as_of_date")


def profile_history_monthly_job(spark: SparkSession, base_dir: str, first_month: str = "2024-06-01",
                                last_month: str = REPORT_LAST_MONTH) -> DataFrame:
    """Backfill month-end profile snapshots, building only months not yet finished."""
    path = table_location(spark, base_dir, "profile_history")
    history.backfill_monthly_profiles(
        spark, load_points_txn(spark, base_dir), load_txn_lines(spark, base_dir), load_products(spark, base_dir),
        load_members(spark, base_dir), first_month, last_month, path,
    )
    return history.read_snapshots(spark, path, "snapshot_date")


def profile_diff_job(spark: SparkSession, base_dir: str, month_a: str = "2025-11-01",
                     month_b: str = REPORT_LAST_MONTH) -> DataFrame:
    """Changes in 28-day activity and habits between two month-end snapshots."""
    import datetime as dt

    first_a, first_b = dt.date.fromisoformat(month_a), dt.date.fromisoformat(month_b)
    both = history.month_end_profiles(
        load_points_txn(spark, base_dir), load_txn_lines(spark, base_dir),
        load_products(spark, base_dir), load_members(spark, base_dir), [first_a, first_b],
    )
    snap_a = both.where(F.col("snapshot_date") == F.lit(history.month_end(first_a).date))
    snap_b = both.where(F.col("snapshot_date") == F.lit(history.month_end(first_b).date))
    return profile.profile_diff(snap_a, snap_b)


def incremental_profile_refresh_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Fold the ledger in by arrival, one run per month, and return the maintained summary.

    Each run reads only the rows that arrived since the previous run; the
    last run folds in everything that arrived by ``as_of``. A summary at an
    instant that later runs have already passed is kept in a table of its own.
    """
    root = table_location(spark, base_dir, "incremental_summary")
    raw = load_points_txn(spark, base_dir)
    at = AsOf.parse(str(as_of))
    runs = history.folded_cutoffs(spark, root)
    if runs and runs[-1] > history.run_id(at) and history.run_id(at) not in runs:
        root = f"{root}_{history.run_id(at)}"
    first = raw.agg({"ingested_at": "min"}).first()[0]
    months = history.month_starts(first.date().replace(day=1).isoformat(), at.date.isoformat()) if first else []
    starts = [f"{m.isoformat()} 00:00:00" for m in months]
    cutoffs = [c for c in starts if first < AsOf.parse(c).instant < at.instant] + [str(as_of)]
    for cutoff in cutoffs:
        history.fold_new_arrivals(spark, raw, root, cutoff)
    # A second run at the same cutoff finds nothing new and changes nothing.
    history.fold_new_arrivals(spark, raw, root, str(as_of))
    return history.summary_from_rollup(spark, root, as_of)


def redemption_basket_pairs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items redeemed together in one transaction, with how often."""
    return redemptions.basket_pairs(load_points_txn(spark, base_dir), load_txn_lines(spark, base_dir),
                                    load_shop_lines(spark, base_dir), load_products(spark, base_dir))


def points_ageing_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Unspent points per customer by the month they were earned."""
    return redemptions.points_ageing(_ledger(spark, base_dir, as_of))


def item_recommendations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five items for each customer who redeemed some, from what others redeemed with the same ones."""
    return redemptions.item_recommendations(load_points_txn(spark, base_dir), load_txn_lines(spark, base_dir),
                                            load_shop_lines(spark, base_dir), load_products(spark, base_dir))


# --- activity around single moments ----------------------------------------------

def ledger_member_states_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Each transaction with the member's connected channels as they were at that moment."""
    versions = members.member_history(load_members(spark, base_dir), load_member_changes(spark, base_dir))
    return member_states.ledger_member_states(_ledger(spark, base_dir, as_of), versions)


def redemption_lead_up_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """What each customer did in the half hour before redeeming points."""
    return spans.redemption_lead_up(_ledger(spark, base_dir, as_of))


def earning_bursts_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Each customer's densest ten minutes of earning points."""
    return spans.earning_bursts(_ledger(spark, base_dir, as_of))


def activity_breakdown_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Activity by source system, weekday and product category with every subtotal."""
    return breakdown.activity_breakdown(_enriched(spark, base_dir, as_of, keep=("source_system",)))


def audience_reach_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct customers in every span of months, from a table of daily summaries."""
    dated = dated_ledger.dated_ledger(spark, load_points_txn(spark, base_dir), table_location(spark, base_dir, "dated_ledger"))
    return audience.audience_reach(audience.write_daily_audience(spark, dated, table_location(spark, base_dir, "daily_audience")))


def member_erasure_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all tables without the ids of deleted members and return the cleaned ledger."""
    return erasure.erase_members(
        spark, load_points_txn(spark, base_dir), load_shop_lines(spark, base_dir), load_members(spark, base_dir),
        load_member_changes(spark, base_dir), table_location(spark, base_dir, "without_erased_members"))


# --- retention ------------------------------------------------------------------

def churn_risk_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Customers whose activity fell well below their usual rate, ranked by the drop."""
    return retention.churn_risk(_ledger(spark, base_dir, as_of), AsOf.parse(as_of))


def churn_training_set_job(spark: SparkSession, base_dir: str, last_snapshot: str = LAST_LABELLED_SNAPSHOT) -> DataFrame:
    """Monthly profiles of active customers with whether they left, written as a table for model training."""
    snapshots = profile_history_monthly_job(spark, base_dir).where(F.col("snapshot_date") <= F.lit(last_snapshot).cast("date"))
    labelled = retention.churn_labels(snapshots, _ledger(spark, base_dir))
    path = table_location(spark, base_dir, "churn_training_set")
    write_table(labelled, path, partition_by=["snapshot_date"], replace_all=True)
    return read_table(spark, path).select(*labelled.columns)


def profile_feature_drift_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quantiles of every numeric profile measure per month, to spot shifts in behaviour."""
    return retention.feature_drift(profile_history_monthly_job(spark, base_dir))


def churn_model_job(spark: SparkSession, base_dir: str, held_out: str = LAST_LABELLED_SNAPSHOT) -> DataFrame:
    """Probability to leave for the active customers of the held-out snapshot and of all later ones.

    The model learns from the labelled snapshots before ``held_out``. It is
    saved in the table folder ``churn_model`` and used again by later runs;
    its quality on the held-out snapshot goes to ``churn_model_quality``.
    """
    labelled = churn_training_set_job(spark, base_dir, held_out)
    day = F.lit(held_out).cast("date")
    path = f"{table_location(spark, base_dir, 'churn_model')}/before={held_out}"
    finished = f"{path}_finished"
    if not history.path_exists(spark, f"{finished}/_SUCCESS"):  # A stopped save leaves a folder without this marker.
        retention.fit_churn_model(labelled.where(F.col("snapshot_date") < day)).write().overwrite().save(path)
        write_table(spark.createDataFrame([(held_out,)], "held_out string"), finished)
    model = retention.PipelineModel.load(path)
    later = retention.active_customers(profile_history_monthly_job(spark, base_dir)).where(F.col("snapshot_date") > day)
    rows = labelled.where(F.col("snapshot_date") == day).unionByName(later.withColumn("churned", F.lit(None).cast("int")))
    scored = retention.churn_probabilities(model, rows).select("snapshot_date", "customer_id", "churned", "churn_probability")
    write_table(retention.churn_quality(scored.where(F.col("snapshot_date") == day)),
                table_location(spark, base_dir, "churn_model_quality"))
    return scored
