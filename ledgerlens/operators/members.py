"""Member table operators: registration parsing, tenure, the change feed and history.

The change feed carries whole records after each change. The winning change
of a member is the one with the latest ``changed_at``, then the larger
``change_id``; a late change never overwrites a newer one, and copies with
the same ``change_id`` count once. Everything is keyed on ``customer_id`` and
computed with per-key aggregates, so it scales with the number of changes,
not with any single member's history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.timeframes import AsOf, age_days, parse_event_date, parse_event_ts
from ledgerlens.operators.ledger import ledger_sql_ctes, sql_age, sql_event_date, sql_event_ts
from ledgerlens.sources.schemas import FLAG_COLUMNS

MEMBER_COLUMNS = ("customer_id", "stored_balance", "created_at", "updated_at", *FLAG_COLUMNS)
RECORD_COLUMNS = ("stored_balance", *FLAG_COLUMNS)


def _as_of(value) -> AsOf:
    return value if isinstance(value, AsOf) else AsOf.parse(value)


def parse_members(members: DataFrame) -> DataFrame:
    """Members with parsed registration and update times; a flag other than 0/1 is NULL."""
    flags = [F.when(F.col(c).isin(0, 1), F.col(c)).alias(c) for c in FLAG_COLUMNS]
    return members.select(
        "customer_id", "stored_balance", "created_at", "updated_at",
        parse_event_ts(F.col("created_at")).alias("registered_at"),
        parse_event_date(F.col("created_at")).alias("registered_date"),
        parse_event_ts(F.col("updated_at")).alias("updated_ts"),
        *flags,
    )


def customer_tenure(members: DataFrame, as_of) -> DataFrame:
    """Registration time and fractional days since the registration date."""
    as_of = _as_of(as_of)
    registered_date = parse_event_date(F.col("created_at"))
    return members.select(
        "customer_id",
        parse_event_ts(F.col("created_at")).alias("registered_at"),
        registered_date.alias("registered_date"),
        age_days(registered_date, as_of).alias("tenure_days"),
    )


def dedup_changes(changes: DataFrame) -> DataFrame:
    """One row per ``change_id``; copies share every value."""
    return changes.dropDuplicates(["change_id"])


def winning_changes(changes: DataFrame) -> DataFrame:
    """The latest change per member: greatest ``changed_at``, then greatest ``change_id``."""
    latest = F.max(F.struct("changed_at", "change_id", "op", *RECORD_COLUMNS)).alias("w")
    return changes.groupBy("customer_id").agg(latest).select(
        "customer_id",
        F.col("w.change_id").alias("last_change_id"),
        F.col("w.changed_at").alias("last_changed_at"),
        F.col("w.op").alias("op"),
        *[F.col(f"w.{c}").alias(c) for c in RECORD_COLUMNS],
    )


def apply_changes(members: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge the change feed into the member table.

    Members without changes are copied unchanged; for the others the winning
    change decides: a delete removes the member, an insert or update sets the
    balance and flags (NULLs included) and keeps the member's own
    ``created_at`` and ``updated_at``. Inserts of unknown members add rows.
    The result does not depend on the order or repetition of the feed.
    """
    win = winning_changes(dedup_changes(changes))
    base = members.select(*MEMBER_COLUMNS)
    joined = base.join(win, "customer_id", "full_outer")
    has_change = F.col("last_change_id").isNotNull()
    return joined.where(~has_change | (F.col("op") != F.lit("delete"))).select(
        "customer_id",
        F.when(has_change, win["stored_balance"]).otherwise(base["stored_balance"]).alias("stored_balance"),
        base["created_at"],
        base["updated_at"],
        *[F.when(has_change, win[c]).otherwise(base[c]).alias(c) for c in FLAG_COLUMNS],
        "last_change_id",
        "last_changed_at",
    )


def member_history(members: DataFrame, changes: DataFrame) -> DataFrame:
    """Versioned member history (type 2): one row per member version.

    The member row is version 1 with an open start; each distinct change
    starts a new version in order of ``changed_at`` then ``change_id``.

    Versions are numbered without sorting any member's whole history in one
    task: they are bucketed by (member, day of change); a per-member window
    over the buckets (one row per active day) gives each bucket its version
    offset and the start of the next bucket, and a window inside each bucket
    numbers its versions. A member with a third of all changes is spread over
    as many tasks as it has active days.
    """
    base = members.select(
        "customer_id",
        F.lit(None).cast("timestamp_ntz").alias("valid_from"),
        F.lit(None).cast("bigint").alias("change_id"),
        F.lit(False).alias("is_deleted"),
        *RECORD_COLUMNS,
        F.lit(0).alias("seq"),
        F.lit(-1).alias("bucket"),
    )
    deleted = F.col("op") == F.lit("delete")
    chg = dedup_changes(changes).select(
        "customer_id",
        F.col("changed_at").alias("valid_from"),
        "change_id",
        deleted.alias("is_deleted"),
        *[F.when(~deleted, F.col(c)).alias(c) for c in RECORD_COLUMNS],
        F.lit(1).alias("seq"),
        F.datediff(F.to_date("changed_at"), F.lit("1970-01-01").cast("date")).alias("bucket"),
    )
    versions = base.unionByName(chg)
    buckets = versions.groupBy("customer_id", "bucket").agg(
        F.count(F.lit(1)).alias("n"), F.min("valid_from").alias("first_from")
    )
    across = Window.partitionBy("customer_id").orderBy("bucket")
    buckets = buckets.select(
        "customer_id", "bucket", "n",
        F.coalesce(F.sum("n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("offset"),
        F.lead("first_from").over(across).alias("next_from"),
        F.lead("bucket").over(across).isNull().alias("last_bucket"),
    )
    inside = Window.partitionBy("customer_id", "bucket").orderBy(
        F.col("seq"), F.col("valid_from").asc_nulls_first(), F.col("change_id").asc_nulls_first()
    )
    ranked = versions.join(buckets, ["customer_id", "bucket"]).withColumn("_rn", F.row_number().over(inside))
    at_end = F.col("_rn") == F.col("n")
    return ranked.select(
        "customer_id",
        (F.col("offset") + F.col("_rn")).cast("bigint").alias("version"),
        "valid_from",
        F.when(at_end, F.col("next_from")).otherwise(F.lead("valid_from").over(inside)).alias("valid_to"),
        (at_end & F.col("last_bucket")).alias("is_current"),
        "is_deleted",
        "change_id",
        *RECORD_COLUMNS,
    )


def platform_adoption(members: DataFrame) -> DataFrame:
    """Connected, known and share of all members for each platform flag."""
    stack = ", ".join(f"'{c[4:]}', {c}" for c in FLAG_COLUMNS)
    long = members.selectExpr(f"stack({len(FLAG_COLUMNS)}, {stack}) as (platform, flag)")
    return long.groupBy("platform").agg(
        F.count(F.when(F.col("flag") == 1, F.lit(1))).alias("connected"),
        F.count("flag").alias("known"),
        F.try_divide(F.count(F.when(F.col("flag") == 1, F.lit(1))).cast("double"), F.count(F.lit(1)).cast("double"))
        .alias("share"),
    )


def inactive_customers(members: DataFrame, raw_ledger: DataFrame) -> DataFrame:
    """Members with no ledger row at all (any date, any points)."""
    # Distinct ids first: the hot customer collapses to one row before the shuffle.
    ids = raw_ledger.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return members.join(ids, "customer_id", "left_anti").select(
        "customer_id",
        parse_event_date(F.col("created_at")).alias("registered_date"),
        "stored_balance",
    )


def reconcile_balances(members: DataFrame, ledger: DataFrame) -> DataFrame:
    """Stored balance against the ledger sum for every member."""
    sums = ledger.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.sum("points").alias("ledger_sum")
    )
    out = members.select("customer_id", "stored_balance").join(sums, "customer_id", "left")
    ledger_balance = F.coalesce(F.col("ledger_sum"), F.lit(0)).cast("bigint")
    diff = F.col("stored_balance") - ledger_balance
    return out.select(
        "customer_id", "stored_balance", ledger_balance.alias("ledger_balance"),
        diff.alias("difference"), (diff == 0).alias("matches"),
    )


def orphan_transactions(ledger: DataFrame, members: DataFrame) -> DataFrame:
    """Ledger customer ids missing from the member table, with their activity."""
    # Aggregate per customer before matching members, so the join sees one
    # row per customer instead of every ledger row of a hot customer.
    per_customer = (
        ledger.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            F.sum("points").cast("bigint").alias("points_sum"),
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
        )
    )
    return per_customer.join(members.select("customer_id"), "customer_id", "left_anti")


def registered_after_first_txn(members: DataFrame, ledger: DataFrame) -> DataFrame:
    """Members registered on a date later than their first dated ledger row."""
    first = ledger.where(F.col("event_date").isNotNull() & F.col("customer_id").isNotNull()).groupBy(
        "customer_id"
    ).agg(F.min("event_date").alias("first_txn_date"))
    reg = members.select("customer_id", parse_event_date(F.col("created_at")).alias("registered_date"))
    return (
        reg.join(first, "customer_id", "inner")
        .where(F.col("registered_date") > F.col("first_txn_date"))
        .select(
            "customer_id", "registered_date", "first_txn_date",
            F.datediff("registered_date", "first_txn_date").alias("days_late"),
        )
    )


def cohort_retention(members: DataFrame, ledger: DataFrame, last_month: str) -> DataFrame:
    """Share of each registration-month cohort active in each later month up to ``last_month``.

    Activity is reduced to distinct (customer, month) pairs before the join,
    so the join side is bounded by customers times months, not by rows.
    """
    end = F.lit(last_month).cast("date")
    reg = members.select(
        "customer_id", F.trunc(parse_event_date(F.col("created_at")), "month").alias("cohort")
    ).where(F.col("cohort").isNotNull() & (F.col("cohort") <= end))
    sizes = reg.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    offsets = sizes.select(
        "cohort", "cohort_size",
        F.explode(F.sequence(F.lit(0), F.months_between(end, F.col("cohort")).cast("int"))).alias("k"),
    )
    months = (
        ledger.where(F.col("event_date").isNotNull() & F.col("customer_id").isNotNull())
        .select("customer_id", F.trunc("event_date", "month").alias("month"))
        .distinct()
    )
    active = (
        reg.join(months, "customer_id")
        .select("cohort", F.months_between("month", "cohort").cast("int").alias("k"), "customer_id")
        .where(F.col("k") >= 0)
        .groupBy("cohort", "k")
        .agg(F.countDistinct("customer_id").alias("active"))
    )
    out = offsets.join(active, ["cohort", "k"], "left")
    return out.select(
        "cohort",
        F.col("k").cast("int").alias("k"),
        "cohort_size",
        F.coalesce(F.col("active"), F.lit(0)).cast("bigint").alias("active"),
        (F.coalesce(F.col("active"), F.lit(0)) / F.col("cohort_size")).cast("double").alias("retention"),
    )


# --- DuckDB statements of what the member jobs return (used as test oracles) ----------

_FLAGS = ", ".join(FLAG_COLUMNS)

CUSTOMER_TENURE_SQL = f"""SELECT customer_id, {sql_event_ts('created_at')} AS registered_at,
  {sql_event_date('created_at')} AS registered_date, {sql_age(sql_event_date('created_at'))} AS tenure_days
FROM members"""

MEMBERS_INGEST_SQL = f"""SELECT customer_id, stored_balance, created_at, updated_at,
  {sql_event_ts('created_at')} AS registered_at, {sql_event_date('created_at')} AS registered_date,
  {sql_event_ts('updated_at')} AS updated_ts,
  {", ".join(f"CASE WHEN {c} IN (0, 1) THEN {c} END AS {c}" for c in FLAG_COLUMNS)}
FROM members"""

INACTIVE_CUSTOMERS_SQL = f"""SELECT customer_id, {sql_event_date('created_at')} AS registered_date, stored_balance
FROM members m WHERE NOT EXISTS (SELECT 1 FROM points_txn t WHERE t.customer_id = m.customer_id)"""

RECONCILE_BALANCES_SQL = f"""WITH {ledger_sql_ctes()}, s AS (
  SELECT customer_id, sum(points) AS ls FROM ledger_n GROUP BY customer_id)
SELECT m.customer_id, m.stored_balance, CAST(coalesce(s.ls, 0) AS BIGINT) AS ledger_balance,
       CAST(m.stored_balance - coalesce(s.ls, 0) AS BIGINT) AS difference,
       m.stored_balance - coalesce(s.ls, 0) = 0 AS matches
FROM members m LEFT JOIN s ON m.customer_id = s.customer_id"""

ORPHAN_TRANSACTIONS_SQL = f"""WITH {ledger_sql_ctes()}
SELECT customer_id, count(*) AS txn_count, CAST(sum(points) AS BIGINT) AS points_sum,
       min(event_date) AS first_date, max(event_date) AS last_date
FROM ledger_n l WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM members m WHERE m.customer_id = l.customer_id)
GROUP BY customer_id"""

REGISTERED_AFTER_FIRST_TXN_SQL = f"""WITH {ledger_sql_ctes()}, f AS (
  SELECT customer_id, min(event_date) AS first_txn_date FROM ledger_n
  WHERE event_date IS NOT NULL GROUP BY customer_id),
r AS (SELECT customer_id, {sql_event_date('created_at')} AS registered_date FROM members)
SELECT r.customer_id, r.registered_date, f.first_txn_date,
       CAST(r.registered_date - f.first_txn_date AS INTEGER) AS days_late
FROM r JOIN f ON r.customer_id = f.customer_id WHERE r.registered_date > f.first_txn_date"""

PLATFORM_ADOPTION_SQL = " UNION ALL ".join(
    f"""SELECT '{c[4:]}' AS platform, count(CASE WHEN {c} = 1 THEN 1 END) AS connected, count({c}) AS known,
       CAST(count(CASE WHEN {c} = 1 THEN 1 END) AS DOUBLE) / count(*) AS share FROM members"""
    for c in FLAG_COLUMNS
)

COHORT_RETENTION_SQL = f"""WITH {ledger_sql_ctes()},
reg AS (SELECT customer_id, date_trunc('month', {sql_event_date('created_at')}) AS cohort FROM members),
c AS (SELECT CAST(cohort AS DATE) AS cohort, count(*) AS cohort_size FROM reg
      WHERE cohort IS NOT NULL AND cohort <= DATE '2025-12-01' GROUP BY cohort),
grid AS (SELECT cohort, cohort_size, CAST(k AS INTEGER) AS k FROM c,
         range(0, CAST(datediff('month', cohort, DATE '2025-12-01') AS BIGINT) + 1) t(k)),
act AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', event_date) AS DATE) AS month FROM ledger_n
        WHERE event_date IS NOT NULL AND customer_id IS NOT NULL),
hits AS (SELECT CAST(r.cohort AS DATE) AS cohort, CAST(datediff('month', r.cohort, a.month) AS INTEGER) AS k,
                count(DISTINCT r.customer_id) AS active
         FROM reg r JOIN act a ON r.customer_id = a.customer_id GROUP BY 1, 2)
SELECT g.cohort, g.k, g.cohort_size, CAST(coalesce(h.active, 0) AS BIGINT) AS active,
       CAST(coalesce(h.active, 0) AS DOUBLE) / g.cohort_size AS retention
FROM grid g LEFT JOIN hits h ON g.cohort = h.cohort AND g.k = h.k"""

_CHANGES_D = """changes_d AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY change_id ORDER BY changed_at) AS rc_ FROM member_changes) WHERE rc_ = 1)"""

MEMBER_UPSERT_SQL = f"""WITH {_CHANGES_D},
win AS (SELECT * FROM (SELECT *, row_number() OVER (
  PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) AS rw_ FROM changes_d) WHERE rw_ = 1),
ids AS (SELECT customer_id FROM members UNION SELECT customer_id FROM win)
SELECT i.customer_id,
  CASE WHEN w.change_id IS NOT NULL THEN w.stored_balance ELSE m.stored_balance END AS stored_balance,
  m.created_at, m.updated_at,
  {", ".join(f"CASE WHEN w.change_id IS NOT NULL THEN w.{c} ELSE m.{c} END AS {c}" for c in FLAG_COLUMNS)},
  w.change_id AS last_change_id, w.changed_at AS last_changed_at
FROM ids i LEFT JOIN members m ON i.customer_id = m.customer_id LEFT JOIN win w ON i.customer_id = w.customer_id
WHERE w.op IS NULL OR w.op <> 'delete'"""

MEMBER_HISTORY_SCD2_SQL = f"""WITH {_CHANGES_D},
v AS (
  SELECT customer_id, CAST(NULL AS TIMESTAMP) AS valid_from, CAST(NULL AS BIGINT) AS change_id, FALSE AS is_deleted,
         stored_balance, {_FLAGS}, 0 AS seq FROM members
  UNION ALL
  SELECT customer_id, changed_at, change_id, op = 'delete',
         CASE WHEN op <> 'delete' THEN stored_balance END,
         {", ".join(f"CASE WHEN op <> 'delete' THEN {c} END" for c in FLAG_COLUMNS)}, 1 FROM changes_d),
o AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY seq, valid_from NULLS FIRST, change_id NULLS FIRST) AS version,
             lead(valid_from) OVER (PARTITION BY customer_id ORDER BY seq, valid_from NULLS FIRST, change_id NULLS FIRST) AS valid_to,
             count(*) OVER (PARTITION BY customer_id) AS n_ FROM v)
SELECT customer_id, CAST(version AS BIGINT) AS version, valid_from, valid_to, version = n_ AS is_current, is_deleted,
       change_id, stored_balance, {_FLAGS}
FROM o"""
