"""Tables that keep profiles and member records over time.

* Profile snapshots: one partition per report date; a rerun of a date
  replaces only that partition, staged first so a stopped run leaves no
  partial partition.
* Monthly backfill: one partition per month end, with a manifest of finished
  months; a rerun builds only months missing from the manifest.
* Incremental ledger summary: each run folds in only the rows that arrived
  since the previous run, as per (customer, event date) deltas, and keeps the
  ``txn_id`` values it has seen so later copies change nothing.
* Member table: a versioned table; each merge writes a new version from the
  previous one and the change feed, keeping delete tombstones so a late
  change can never resurrect or overwrite a newer state.

Folders whose names start with ``_`` (staging, manifests) are invisible to
Spark's partition discovery, so readers of a table never see them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.timeframes import WINDOWS, AsOf, SnapshotClock, age_days, daypart_of, parse_event_date, weekday_of
from ledgerlens.operators.joins import deal_out, partitions_for
from ledgerlens.operators.ledger import (
    dedup_ledger,
    drop_seen,
    ledger_sql_ctes,
    sql_summary_select,
    signed_sum_exprs,
    with_event_time,
    with_time_fields,
)
from ledgerlens.operators.members import RECORD_COLUMNS, MEMBER_COLUMNS, dedup_changes
from ledgerlens.operators.products import enrich_with_products
from ledgerlens.plans.profile import finish_profile, profile_columns, profile_from_enriched, profile_sql, user_profile
from ledgerlens.plans.tables import read_table, write_table


# --- file-system helpers ----------------------------------------------------------

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of ``path`` (empty when it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


# --- profile snapshots -------------------------------------------------------------

def _visible_ledger(raw: DataFrame, as_of: AsOf, arrived_by: bool, partitions: int) -> DataFrame:
    deduped = dedup_ledger(raw, partitions)
    if arrived_by:
        deduped = deduped.where(F.col("ingested_at") <= as_of.ts_lit())
    return with_time_fields(with_event_time(deduped), as_of)


def profile_at(raw: DataFrame, lines: DataFrame, products: DataFrame, members: DataFrame, as_of,
               arrived_by: bool = False) -> DataFrame:
    """The default profile at ``as_of``; with ``arrived_by`` only rows ingested by then count."""
    as_of = as_of if isinstance(as_of, AsOf) else AsOf.parse(as_of)
    partitions = partitions_for(raw, lines)
    ledger = _visible_ledger(raw, as_of, arrived_by, partitions)
    return user_profile(ledger, lines, products, members, as_of, partitions=partitions)


def month_end(month_first_day: str | dt.date) -> AsOf:
    """Midday of the last day of the month that starts on ``month_first_day``."""
    first = dt.date.fromisoformat(str(month_first_day))
    nxt = (first.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    last = nxt - dt.timedelta(days=1)
    return AsOf(dt.datetime(last.year, last.month, last.day, 12, 0, 0))


def month_end_profile(raw, lines, products, members, month_first_day) -> DataFrame:
    """Profile at the month's end over the ledger rows ingested by then (deduplicated first)."""
    return profile_at(raw, lines, products, members, month_end(month_first_day), arrived_by=True)


def write_profile_snapshot(spark: SparkSession, raw, lines, products, members, as_of, path: str) -> int:
    """Write the profile at ``as_of`` as partition ``as_of_date`` of the table at ``path``.

    The profile is staged first and counted; the partition is then replaced
    from the staged copy and read back to check its row count and columns.
    Returns the number of rows written.
    """
    as_of = as_of if isinstance(as_of, AsOf) else AsOf.parse(as_of)
    return write_profile(spark, profile_at(raw, lines, products, members, as_of), path, as_of)


def write_profile(spark: SparkSession, profile: DataFrame, path: str, as_of) -> int:
    """Write a computed profile as partition ``as_of_date`` of the table at ``path``; return its rows.

    Only that date's partition is replaced; the partition is staged first
    and read back to check its row count and columns.
    """
    as_of = as_of if isinstance(as_of, AsOf) else AsOf.parse(as_of)
    return _write_snapshot(spark, profile, path, "as_of_date", as_of.date)


def _write_snapshot(spark: SparkSession, snap: DataFrame, path: str, date_col: str, day: dt.date) -> int:
    staging = f"{path}/_staging/{date_col}={day.isoformat()}"
    write_table(snap, staging)
    staged = read_table(spark, staging)
    expected = staged.count()
    write_table(staged.withColumn(date_col, F.lit(day)), path, partition_by=[date_col])
    back = read_table(spark, f"{path}/{date_col}={day.isoformat()}")
    got = back.count()
    if got != expected or back.columns != snap.columns:
        raise RuntimeError(f"snapshot {date_col}={day} read back {got} rows, expected {expected}")
    return got


def read_snapshots(spark: SparkSession, path: str, date_col: str) -> DataFrame:
    """A snapshot table with the date column first and profile columns after it."""
    df = read_table(spark, path)
    return df.select(F.col(date_col).cast("date").alias(date_col), *profile_columns())


def month_starts(first_month: str, last_month: str) -> list[dt.date]:
    cur = dt.date.fromisoformat(first_month).replace(day=1)
    end = dt.date.fromisoformat(last_month).replace(day=1)
    out = []
    while cur <= end:
        out.append(cur)
        cur = (cur.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return out


def finished_snapshots(spark: SparkSession, path: str) -> set[str]:
    """Snapshot dates recorded in the table's manifest as fully written."""
    manifest = f"{path}/_manifest"
    if not path_exists(spark, manifest):
        return set()
    return {str(r[0]) for r in read_table(spark, manifest).select("snapshot_date").distinct().collect()}


def month_end_profiles(raw: DataFrame, lines: DataFrame, products: DataFrame, members: DataFrame,
                       months: list[dt.date]) -> DataFrame:
    """Month-end profiles of ``months`` in one pass, tagged with ``snapshot_date``.

    The ledger is deduplicated over the whole table, parsed and joined to its
    lines once. Rows that no snapshot can tell apart (same
    customer, product, day, daypart, sign of points and month of arrival) are
    then added up, and only these sums are repeated for every month end they
    had arrived by. The sums are dealt out by customer before that, so the
    repeated rows are never shuffled: the profile aggregates group them by
    (snapshot, customer) where they are, reading each snapshot's clock from its
    date. A customer has no more sums than there are such days and products,
    however many transactions it made.
    """
    clock = SnapshotClock("snapshot_date", 0.5)
    partitions = partitions_for(raw, lines)
    ledger = with_event_time(dedup_ledger(raw, partitions))
    ledger = (
        ledger.withColumn("hour", F.hour("event_ts"))
        .withColumn("weekday", weekday_of(F.col("event_ts")))
        .withColumn("daypart", daypart_of(F.col("hour")))
    )
    enriched = enrich_with_products(ledger, lines, products, partitions=partitions)
    ends = sorted((month_end(m) for m in months), key=lambda end: end.date)
    missed = sum((F.col("ingested_at") > end.ts_lit()).cast("int") for end in ends)
    daily = (
        enriched.withColumn("missed", missed)
        .where(F.col("missed") < len(ends))
        .groupBy("customer_id", "product_name", "product_category", "event_date", "weekday", "daypart", "txn_primary",
                 "missed", F.signum("points").alias("sign"))
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("points").alias("points"))
    )
    dates = F.array(*[F.lit(end.date) for end in ends])
    tagged = deal_out(daily, "customer_id", raw, lines).withColumn(
        "snapshot_date", F.explode(F.slice(dates, F.col("missed") + 1, F.lit(len(ends))))
    ).withColumn("age_days", age_days(F.col("event_date"), clock))
    core = profile_from_enriched(tagged, clock, by=("snapshot_date",), weight="rows")
    registered = members.select("customer_id", parse_event_date(F.col("created_at")).alias("_registered"))
    with_tenure = core.join(registered, "customer_id", "left").withColumn(
        "tenure_days", age_days(F.col("_registered"), clock)
    )
    return finish_profile(with_tenure, keep=("snapshot_date",))


def backfill_monthly_profiles(spark: SparkSession, raw, lines, products, members, first_month: str,
                              last_month: str, path: str) -> list[str]:
    """Build the month-end profile of every month not yet finished; return the months built.

    All missing months are computed in one pass and staged; each staged
    month is counted, its partition replaced, read back and checked, and
    only then recorded in the manifest. A rerun after a stop builds only the
    months missing from the manifest and never rewrites a finished one.
    """
    done = finished_snapshots(spark, path)
    todo = [m for m in month_starts(first_month, last_month) if month_end(m).date.isoformat() not in done]
    if not todo:
        return []
    days = [month_end(m).date for m in todo]
    staging = f"{path}/_staging/backfill={days[0].isoformat()}_{days[-1].isoformat()}"
    snaps = month_end_profiles(raw, lines, products, members, todo)
    write_table(snaps, staging, partition_by=["snapshot_date"])
    staged = read_table(spark, staging)
    expected = {str(r[0]): r[1] for r in staged.groupBy("snapshot_date").count().collect()}
    # Few files per month, whatever number of tasks computed it.
    write_table(staged.hint("rebalance", "snapshot_date"), path, partition_by=["snapshot_date"])
    back = read_table(spark, path).where(F.col("snapshot_date").isin([d.isoformat() for d in days]))
    got = {str(r[0]): r[1] for r in back.groupBy("snapshot_date").count().collect()}
    if got != expected:
        raise RuntimeError(f"backfill read back {got}, expected {expected}")
    built = [d.isoformat() for d in days]
    marks = spark.createDataFrame([(d, got.get(d.isoformat(), 0)) for d in days], "snapshot_date date, rows bigint")
    marks.write.mode("append").parquet(f"{path}/_manifest")
    return built


# --- incremental ledger summary ----------------------------------------------------

SEEN_SCHEMA = "txn_id string, run string"
ROLLUP_SCHEMA = ("customer_id string, event_date date, txn_count bigint, credits_all bigint, debits_all bigint, "
                 "points_sum bigint, run string")


def run_id(cutoff: AsOf) -> str:
    return cutoff.instant.strftime("%Y%m%dT%H%M%S")


def folded_cutoffs(spark: SparkSession, root: str) -> list[str]:
    """Cutoffs of the runs already folded in, oldest first."""
    runs = f"{root}/_runs"
    if not path_exists(spark, runs):
        return []
    return sorted(str(r[0]) for r in read_table(spark, runs).select("run_id").collect())


def rollup_exprs():
    """Per (customer, event date) deltas from which every ledger measure can be rebuilt."""
    p = F.col("points")
    return [
        F.count(F.lit(1)).alias("txn_count"),
        *[e for e in signed_sum_exprs(AsOf.parse("1970-01-01"), "credits", True, (("all", None),))],
        *[e for e in signed_sum_exprs(AsOf.parse("1970-01-01"), "debits", False, (("all", None),))],
        F.sum(p).cast("bigint").alias("points_sum"),
    ]


def fold_new_arrivals(spark: SparkSession, raw: DataFrame, root: str, cutoff) -> bool:
    """Fold ledger rows that arrived after the last run and by ``cutoff`` into the rollup.

    Reads only rows with ``ingested_at`` in (last cutoff, cutoff], a range
    pushed down to the Parquet scan. New ``txn_id`` values are deduplicated
    within the run and against every earlier run, then written as this run's
    partition of the seen-id table and of the rollup deltas; both writes
    replace only this run's partition, and only finished runs count, so a run
    at this or any later cutoff after a stop neither loses nor double-counts. Returns False when there was nothing new to fold.
    """
    cutoff = cutoff if isinstance(cutoff, AsOf) else AsOf.parse(cutoff)
    this_run = run_id(cutoff)
    runs = folded_cutoffs(spark, root)
    if runs and runs[-1] >= this_run:
        return False
    window = F.col("ingested_at") <= cutoff.ts_lit()
    if runs:
        last = AsOf(dt.datetime.strptime(runs[-1], "%Y%m%dT%H%M%S"))
        window = window & (F.col("ingested_at") > last.ts_lit())
    batch = dedup_ledger(raw.where(window))
    seen_path = f"{root}/seen"
    if path_exists(spark, seen_path):
        # A run that was stopped before its end left ids behind that it never counted.
        seen = read_table(spark, seen_path, SEEN_SCHEMA).where(F.col("run").isin(runs)).select("txn_id")
        batch = drop_seen(batch, seen)
    staged = f"{root}/_staging/run={this_run}"
    write_table(batch, staged)
    fresh = read_table(spark, staged, batch.schema)
    write_table(fresh.select("txn_id", F.lit(this_run).alias("run")), seen_path, partition_by=["run"])
    deltas = with_event_time(fresh).groupBy("customer_id", "event_date").agg(*rollup_exprs())
    write_table(deltas.withColumn("run", F.lit(this_run)), f"{root}/rollup", partition_by=["run"])
    spark.createDataFrame([(this_run,)], "run_id string").write.mode("append").parquet(f"{root}/_runs")
    return True


def summary_from_rollup(spark: SparkSession, root: str, as_of, windows=WINDOWS) -> DataFrame:
    """Rebuild the ledger summary at ``as_of`` from the folded deltas and write it as a table.

    The rollup has one row per customer, event date and run, so this
    aggregate reads a small fraction of the ledger's volume.
    """
    as_of = as_of if isinstance(as_of, AsOf) else AsOf.parse(as_of)
    from ledgerlens.functions.timeframes import age_days, in_window

    finished = [run for run in folded_cutoffs(spark, root) if run <= run_id(as_of)]
    daily = read_table(spark, f"{root}/rollup", ROLLUP_SCHEMA).where(F.col("run").isin(finished))
    aggs = []
    for name, days in windows:
        inside = in_window(F.col("event_date"), as_of, days)
        aggs.append(F.sum(F.when(inside, F.col("txn_count")).otherwise(0)).cast("bigint").alias(f"txn_count_{name}"))
    aggs.append(F.min(age_days(F.col("event_date"), as_of)).alias("recency_days"))
    aggs.append(F.sum("points_sum").cast("bigint").alias("points_balance"))
    for prefix in ("credits", "debits"):
        for name, days in windows:
            inside = in_window(F.col("event_date"), as_of, days)
            aggs.append(
                F.sum(F.when(inside, F.col(f"{prefix}_all")).otherwise(0)).cast("bigint").alias(f"{prefix}_{name}")
            )
    summary = daily.groupBy("customer_id").agg(*aggs)
    out = f"{root}/summary"
    write_table(summary, out)
    return read_table(spark, out)


# --- member table ------------------------------------------------------------------

def _current_version(spark: SparkSession, root: str) -> int | None:
    versions = [int(n.split("=", 1)[1]) for n in list_children(spark, root) if n.startswith("v=")]
    complete = [v for v in versions if path_exists(spark, f"{root}/v={v}/_SUCCESS")]
    return max(complete) if complete else None


def merge_member_changes(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge a change feed into a member state that carries tombstones.

    ``state`` has the member columns, ``last_change_id``, ``last_changed_at``
    and ``is_deleted``. For every member the applied change and the new
    changes compete on (``changed_at``, ``change_id``); the newest wins, so
    merging the same feed twice, or a late change, leaves the state as it is.
    """
    win = F.max(F.struct("changed_at", "change_id", "op", *RECORD_COLUMNS)).alias("w")
    latest = dedup_changes(changes).groupBy("customer_id").agg(win)
    applied = F.struct(
        F.col("last_changed_at").alias("changed_at"), F.col("last_change_id").alias("change_id"),
        F.when(F.col("is_deleted"), F.lit("delete")).otherwise(F.lit("update")).alias("op"),
        *[F.col(c) for c in RECORD_COLUMNS],
    )
    s = state.select(
        "customer_id", "created_at", "updated_at",
        F.when(F.col("last_change_id").isNotNull(), applied).alias("a"),
        *[F.col(c).alias(f"base_{c}") for c in RECORD_COLUMNS],
    )
    j = s.join(latest, "customer_id", "full_outer")
    newer = F.col("w").isNotNull() & (F.col("a").isNull() | (F.col("w") > F.col("a")))
    pick = F.when(newer, F.col("w")).otherwise(F.col("a"))
    out = j.select(
        "customer_id", "created_at", "updated_at", pick.alias("p"),
        *[F.col(f"base_{c}") for c in RECORD_COLUMNS],
    )
    changed = F.col("p").isNotNull()
    return out.select(
        "customer_id",
        *[F.when(changed, F.col(f"p.{c}")).otherwise(F.col(f"base_{c}")).alias(c) for c in RECORD_COLUMNS],
        "created_at", "updated_at",
        F.col("p.change_id").alias("last_change_id"),
        F.col("p.changed_at").alias("last_changed_at"),
        F.coalesce(F.col("p.op") == F.lit("delete"), F.lit(False)).alias("is_deleted"),
    )


def member_state(members: DataFrame) -> DataFrame:
    """The member table as an initial merge state with no applied change."""
    return members.select(
        *MEMBER_COLUMNS,
        F.lit(None).cast("bigint").alias("last_change_id"),
        F.lit(None).cast("timestamp_ntz").alias("last_changed_at"),
        F.lit(False).alias("is_deleted"),
    )


def visible_members(state: DataFrame) -> DataFrame:
    """Live members of a merge state, in member-table column order."""
    return state.where(~F.col("is_deleted")).select(*MEMBER_COLUMNS, "last_change_id", "last_changed_at")


def upsert_members(spark: SparkSession, members: DataFrame, changes: DataFrame, root: str) -> DataFrame:
    """Merge ``changes`` into the versioned member table at ``root``; return the live rows.

    The first run starts from ``members``; later runs start from the latest
    complete version, so the table is updated in place version by version.
    """
    version = _current_version(spark, root)
    state = member_state(members) if version is None else read_table(spark, f"{root}/v={version}")
    merged = merge_member_changes(state, changes)
    nxt = 1 if version is None else version + 1
    write_table(merged, f"{root}/v={nxt}")
    return visible_members(read_table(spark, f"{root}/v={nxt}"))


# --- DuckDB statements of what the history jobs return (used as test oracles) ---------

def _snapshot_sql(date_col: str, day: dt.date, visible: bool) -> str:
    at = f"{day.isoformat()} 12:00:00"
    body = profile_sql(visible_by=at if visible else None, as_of_date=f"DATE '{day.isoformat()}'")
    return f"SELECT DATE '{day.isoformat()}' AS {date_col}, p.* FROM ({body}) p"


PROFILE_SNAPSHOT_TABLE_SQL = " UNION ALL ".join(
    _snapshot_sql("as_of_date", dt.date(2025, 12, d), False) for d in (30, 31)
)

PROFILE_HISTORY_MONTHLY_SQL = " UNION ALL ".join(
    _snapshot_sql("snapshot_date", month_end(m).date, True) for m in month_starts("2024-06-01", "2025-12-01")
)

PROFILE_DIFF_SQL = f"""WITH a AS ({_snapshot_sql("snapshot_date", dt.date(2025, 11, 30), True)}),
b AS ({_snapshot_sql("snapshot_date", dt.date(2025, 12, 31), True)})
SELECT b.customer_id, a.snapshot_date IS NOT NULL AS in_a,
  a.txn_count_d28 AS txn_count_d28_a, b.txn_count_d28 AS txn_count_d28_b,
  a.top_product_d28 AS top_product_d28_a, b.top_product_d28 AS top_product_d28_b,
  a.top_daypart_d28 AS top_daypart_d28_a, b.top_daypart_d28 AS top_daypart_d28_b,
  a.snapshot_date IS NOT NULL AND a.top_product_d28 IS DISTINCT FROM b.top_product_d28 AS product_changed,
  a.snapshot_date IS NOT NULL AND a.top_daypart_d28 IS DISTINCT FROM b.top_daypart_d28 AS daypart_changed
FROM b LEFT JOIN a ON b.customer_id IS NOT DISTINCT FROM a.customer_id"""

INCREMENTAL_PROFILE_REFRESH_SQL = f"""WITH {ledger_sql_ctes("2025-12-31 12:00:00")}
SELECT {sql_summary_select()} FROM ledger_n GROUP BY customer_id"""
