"""Ledger cleaning and per-customer ledger measures.

The raw ledger holds copies: exact duplicates and later re-deliveries of the
same ``txn_id``. Every measure works on the deduplicated ledger, which keeps
for each ``txn_id`` the row with the earliest ``ingested_at``, then the
smallest ``(customer_id, points, created_at, source_system)`` with NULL first.

Per-customer measures are conditional aggregates generated from the window
list, so counts, recency, balance, credits and debits for every window come
out of one ``groupBy`` with partial (map-side) aggregation: a customer that
holds a third of the ledger is combined inside each scan task before the
shuffle and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.timeframes import (
    WINDOWS,
    AsOf,
    age_days,
    daypart_of,
    in_window,
    parse_event_date,
    parse_event_ts,
    weekday_of,
)
from ledgerlens.operators.joins import broadcast_if_small, partitions_for, spread

LEDGER_COLUMNS = ("txn_id", "customer_id", "points", "created_at", "source_system", "ingested_at")
_TIE_ORDER = ("ingested_at", "customer_id", "points", "created_at", "source_system")


def first_arrival() -> Column:
    """Aggregate: the earliest copy of a transaction as struct ``first``, ties by the row values."""
    return F.min(F.struct(*[F.col(c) for c in _TIE_ORDER])).alias("first")


def dedup_ledger(raw: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per ``txn_id``: the first arrival, ties broken by the row values.

    A single shuffle on ``txn_id`` with an ordered-struct minimum; the six
    source columns come out unchanged. Such a minimum needs sorted rows, and few
    rows are copies, so they are sorted only once, after the shuffle: there a
    task's share is small enough to stay in memory, since large ledgers get
    more partitions. Give ``partitions`` when the result is joined on ``txn_id``
    with a table that is spread over as many.
    """
    return spread(raw, "txn_id", partitions or partitions_for(raw)).groupBy("txn_id").agg(first_arrival()).select("txn_id", "first.*").select(*LEDGER_COLUMNS)


def drop_seen(batch: DataFrame, seen_ids: DataFrame, max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Rows of ``batch`` whose ``txn_id`` is not among ``seen_ids``.

    A micro-batch is small next to the history of seen ids, so hashes of its
    ids, eight bytes each, are broadcast (after a row-count check) and the
    history is only scanned against them, never shuffled. The few seen ids with
    such a hash are then compared in full with the batch. Beyond the bound the
    plain anti-join is left to the planner.
    """
    id_hash = F.xxhash64("txn_id").alias("id_hash")
    hashes = batch.select(id_hash).distinct()
    shipped = broadcast_if_small(hashes, max_broadcast_rows)
    if shipped is hashes:
        return batch.join(seen_ids.select("txn_id"), "txn_id", "left_anti")
    hits = seen_ids.select("txn_id", id_hash).join(shipped, "id_hash", "left_semi").select("txn_id").distinct()
    return batch.join(hits, "txn_id", "left_anti")


def with_event_time(df: DataFrame, text_col: str = "created_at") -> DataFrame:
    """Add ``event_ts`` and ``event_date`` parsed from a wall-clock text column."""
    text = F.col(text_col)
    return df.withColumn("event_ts", parse_event_ts(text)).withColumn("event_date", parse_event_date(text))


def with_time_fields(df: DataFrame, as_of: AsOf) -> DataFrame:
    """Add ``age_days``, ``hour``, ``weekday`` and ``daypart`` to a frame with event times."""
    return (
        df.withColumn("age_days", age_days(F.col("event_date"), as_of))
        .withColumn("hour", F.hour("event_ts"))
        .withColumn("weekday", weekday_of(F.col("event_ts")))
        .withColumn("daypart", daypart_of(F.col("hour")))
    )


def normalize_transactions(raw: DataFrame, as_of: str | AsOf, partitions: int | None = None) -> DataFrame:
    """The deduplicated ledger with parsed event time, age, hour, weekday and daypart."""
    as_of = AsOf.parse(as_of) if not isinstance(as_of, AsOf) else as_of
    return with_time_fields(with_event_time(dedup_ledger(raw, partitions)), as_of)


def _as_of(value: str | AsOf) -> AsOf:
    return value if isinstance(value, AsOf) else AsOf.parse(value)


def count_exprs(as_of: AsOf, windows=WINDOWS) -> list[Column]:
    """``txn_count_<w>``: ledger rows per window."""
    return [
        F.count(F.when(in_window(F.col("event_date"), as_of, days), F.col("txn_id"))).alias(f"txn_count_{name}")
        for name, days in windows
    ]


def signed_sum_exprs(as_of: AsOf, prefix: str, positive: bool, windows=WINDOWS) -> list[Column]:
    """``credits_<w>`` (points above 0) or ``debits_<w>`` (below 0) per window, 0 when none."""
    points = F.col("points")
    sign = points > 0 if positive else points < 0
    return [
        F.sum(F.when(sign & in_window(F.col("event_date"), as_of, days), points).otherwise(F.lit(0)))
        .cast("bigint")
        .alias(f"{prefix}_{name}")
        for name, days in windows
    ]


def recency_expr() -> Column:
    return F.min("age_days").alias("recency_days")


def balance_expr() -> Column:
    return F.sum("points").cast("bigint").alias("points_balance")


def summary_exprs(as_of: AsOf, windows=WINDOWS) -> list[Column]:
    """The measures of ``transaction_summary`` in output order."""
    return [
        *count_exprs(as_of, windows),
        recency_expr(),
        balance_expr(),
        *signed_sum_exprs(as_of, "credits", True, windows),
        *signed_sum_exprs(as_of, "debits", False, windows),
    ]


def transaction_counts(ledger: DataFrame, as_of: str | AsOf, windows=WINDOWS) -> DataFrame:
    """Ledger rows per customer for the lifetime and each trailing window."""
    return ledger.groupBy("customer_id").agg(*count_exprs(_as_of(as_of), windows))


def customer_recency(ledger: DataFrame) -> DataFrame:
    """Days since each customer's latest dated row, and that date."""
    return ledger.groupBy("customer_id").agg(recency_expr(), F.max("event_date").alias("last_event_date"))


def ledger_balance(ledger: DataFrame) -> DataFrame:
    """Signed sum of points per customer; NULL when all of its points are NULL."""
    return ledger.groupBy("customer_id").agg(balance_expr())


def points_credited(ledger: DataFrame, as_of: str | AsOf, windows=WINDOWS) -> DataFrame:
    """Points earned per customer and window."""
    return ledger.groupBy("customer_id").agg(*signed_sum_exprs(_as_of(as_of), "credits", True, windows))


def points_debited(ledger: DataFrame, as_of: str | AsOf, windows=WINDOWS) -> DataFrame:
    """Points spent per customer and window, kept negative."""
    return ledger.groupBy("customer_id").agg(*signed_sum_exprs(_as_of(as_of), "debits", False, windows))


def transaction_summary(ledger: DataFrame, as_of: str | AsOf, windows=WINDOWS) -> DataFrame:
    """Counts, recency, balance, credits and debits per customer in one aggregate."""
    return ledger.groupBy("customer_id").agg(*summary_exprs(_as_of(as_of), windows))


def engagement(d28: Column, life: Column) -> Column:
    """Share of lifetime rows that fall in the last 28 days; NULL for an empty lifetime."""
    return F.try_divide(d28.cast("double"), life.cast("double"))


def engagement_ratio(ledger: DataFrame, as_of: str | AsOf) -> DataFrame:
    """Per customer: rows in the last 28 days, lifetime rows and their ratio."""
    as_of = _as_of(as_of)
    counts = ledger.groupBy("customer_id").agg(
        *count_exprs(as_of, (("d28", 28), ("life", None)))
    )
    return counts.withColumn("engagement_d28", engagement(F.col("txn_count_d28"), F.col("txn_count_life")))


def trailing_window_transactions(ledger: DataFrame, as_of: str | AsOf, days: int = 28) -> DataFrame:
    """Ledger rows dated inside the trailing window, future dates included."""
    return ledger.where(in_window(F.col("event_date"), _as_of(as_of), days))


def recently_active_customers(ledger: DataFrame, as_of: str | AsOf, days: int = 28) -> DataFrame:
    """Customers with rows in the trailing window, with how many."""
    return (
        trailing_window_transactions(ledger, as_of, days)
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("txn_count"))
    )


def dormant_customers(ledger: DataFrame, as_of: str | AsOf, days: int = 28) -> DataFrame:
    """Customers with dated activity but none in the trailing window: a churn watch-list.

    One row per non-NULL customer whose latest dated row is older than the
    window, with that date, the days since it, lifetime rows and balance.
    """
    as_of = _as_of(as_of)
    per_customer = ledger.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max("event_date").alias("last_event_date"),
        recency_expr(),
        F.count(F.lit(1)).alias("txn_count_life"),
        F.count(F.when(in_window(F.col("event_date"), as_of, days), F.lit(1))).alias("_recent"),
        balance_expr(),
    )
    return per_customer.where((F.col("_recent") == 0) & F.col("last_event_date").isNotNull()).select(
        "customer_id", "last_event_date", "recency_days", "txn_count_life", "points_balance"
    )


# --- DuckDB statements of what the ledger jobs return (used as test oracles) ----------
# They restate the rules above in SQL over the raw ``points_txn`` view, with
# window membership written as ``age_days <= N`` and the report clock fixed
# at 2025-12-31 12:00:00.

SQL_AS_OF_DATE = "DATE '2025-12-31'"
SQL_AS_OF_FRACTION = "0.5"


def sql_event_date(col: str) -> str:
    """SQL for the strict ``YYYY-MM-DD`` date prefix of a text column."""
    head = f"substr({col}, 1, 10)"
    return (
        f"CASE WHEN regexp_matches({head}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
        f"THEN CAST(try_strptime({head}, '%Y-%m-%d') AS DATE) END"
    )


def sql_event_ts(col: str) -> str:
    """SQL for the strict wall-clock timestamp of a text column."""
    d = sql_event_date(col)
    h, m, s = (f"TRY_CAST(substr({col}, {i}, 2) AS INTEGER)" for i in (12, 15, 18))
    return (
        f"CASE WHEN length({col}) = 10 THEN CAST({d} AS TIMESTAMP) "
        f"WHEN ({d}) IS NOT NULL AND substr({col}, 11, 1) IN (' ', 'T') "
        f"AND regexp_matches(substr({col}, 12, 8), '^[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$') "
        f"AND {h} <= 23 AND {m} <= 59 AND {s} <= 59 "
        f"THEN CAST({d} AS TIMESTAMP) + to_hours({h}) + to_minutes({m}) + to_seconds({s}) END"
    )


def sql_age(date_col: str, as_of_date: str = SQL_AS_OF_DATE, fraction: str = SQL_AS_OF_FRACTION) -> str:
    return f"(CAST({as_of_date} - {date_col} AS DOUBLE) + {fraction})"


def ledger_sql_ctes(visible_by: str | None = None, as_of_date: str = SQL_AS_OF_DATE,
                    fraction: str = SQL_AS_OF_FRACTION) -> str:
    """CTEs ``ledger_n`` (the normalized ledger) over the raw ``points_txn`` view."""
    visible = f"AND ingested_at <= TIMESTAMP '{visible_by}'" if visible_by else ""
    return f"""
ledger_ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY txn_id ORDER BY ingested_at, customer_id NULLS FIRST, points NULLS FIRST,
      created_at NULLS FIRST, source_system NULLS FIRST) AS rn_
  FROM points_txn
),
ledger_p AS (
  SELECT txn_id, customer_id, points, created_at, source_system, ingested_at,
         {sql_event_ts('created_at')} AS event_ts,
         {sql_event_date('created_at')} AS event_date
  FROM ledger_ranked WHERE rn_ = 1 {visible}
),
ledger_n AS (
  SELECT *, {sql_age('event_date', as_of_date, fraction)} AS age_days,
         hour(event_ts) AS hour,
         CAST(dayofweek(event_ts) AS VARCHAR) AS weekday,
         CASE WHEN hour(event_ts) BETWEEN 7 AND 12 THEN 'Manhã'
              WHEN hour(event_ts) BETWEEN 13 AND 18 THEN 'Tarde'
              WHEN hour(event_ts) BETWEEN 19 AND 23 THEN 'Noite'
              ELSE 'Madrugada' END AS daypart
  FROM ledger_p
)"""


SQL_WINDOWS = (("life", None), ("d56", 56), ("d28", 28), ("d14", 14), ("d7", 7))


def _sql_in(days) -> str:
    return "TRUE" if days is None else f"age_days <= {days}"


def sql_summary_select() -> str:
    """Select list of the per-customer ledger measures, over ``ledger_n``."""
    counts = [f"count(CASE WHEN {_sql_in(d)} THEN 1 END) AS txn_count_{n}" for n, d in SQL_WINDOWS]
    credits = [f"CAST(sum(CASE WHEN points > 0 AND {_sql_in(d)} THEN points ELSE 0 END) AS BIGINT) AS credits_{n}"
               for n, d in SQL_WINDOWS]
    debits = [f"CAST(sum(CASE WHEN points < 0 AND {_sql_in(d)} THEN points ELSE 0 END) AS BIGINT) AS debits_{n}"
              for n, d in SQL_WINDOWS]
    return ", ".join(
        ["customer_id", *counts, "min(age_days) AS recency_days", "CAST(sum(points) AS BIGINT) AS points_balance",
         *credits, *debits]
    )


NORMALIZED_TRANSACTIONS_SQL = f"""WITH {ledger_sql_ctes()}
SELECT txn_id, customer_id, points, created_at, source_system, ingested_at, event_ts, event_date,
       age_days, hour, weekday, daypart FROM ledger_n"""

TRAILING_WINDOW_TRANSACTIONS_SQL = f"""WITH {ledger_sql_ctes()}
SELECT txn_id, customer_id, points, created_at, source_system, ingested_at, event_ts, event_date,
       age_days, hour, weekday, daypart FROM ledger_n WHERE age_days <= 28"""

TRANSACTION_COUNTS_SQL = f"""WITH {ledger_sql_ctes()}
SELECT customer_id, {", ".join(f"count(CASE WHEN {_sql_in(d)} THEN 1 END) AS txn_count_{n}" for n, d in SQL_WINDOWS)}
FROM ledger_n GROUP BY customer_id"""

CUSTOMER_RECENCY_SQL = f"""WITH {ledger_sql_ctes()}
SELECT customer_id, min(age_days) AS recency_days, max(event_date) AS last_event_date
FROM ledger_n GROUP BY customer_id"""

LEDGER_BALANCE_SQL = f"""WITH {ledger_sql_ctes()}
SELECT customer_id, CAST(sum(points) AS BIGINT) AS points_balance FROM ledger_n GROUP BY customer_id"""

POINTS_CREDITED_SQL = f"""WITH {ledger_sql_ctes()}
SELECT customer_id, {", ".join(
    f"CAST(sum(CASE WHEN points > 0 AND {_sql_in(d)} THEN points ELSE 0 END) AS BIGINT) AS credits_{n}"
    for n, d in SQL_WINDOWS)}
FROM ledger_n GROUP BY customer_id"""

POINTS_DEBITED_SQL = f"""WITH {ledger_sql_ctes()}
SELECT customer_id, {", ".join(
    f"CAST(sum(CASE WHEN points < 0 AND {_sql_in(d)} THEN points ELSE 0 END) AS BIGINT) AS debits_{n}"
    for n, d in SQL_WINDOWS)}
FROM ledger_n GROUP BY customer_id"""

TRANSACTION_SUMMARY_SQL = f"""WITH {ledger_sql_ctes()}
SELECT {sql_summary_select()} FROM ledger_n GROUP BY customer_id"""

ENGAGEMENT_RATIO_SQL = f"""WITH {ledger_sql_ctes()}
SELECT customer_id, count(CASE WHEN age_days <= 28 THEN 1 END) AS txn_count_d28, count(*) AS txn_count_life,
       CAST(count(CASE WHEN age_days <= 28 THEN 1 END) AS DOUBLE) / count(*) AS engagement_d28
FROM ledger_n GROUP BY customer_id"""

RECENTLY_ACTIVE_CUSTOMERS_SQL = f"""WITH {ledger_sql_ctes()}
SELECT customer_id, count(*) AS txn_count FROM ledger_n WHERE age_days <= 28 GROUP BY customer_id"""

DORMANT_CUSTOMERS_SQL = f"""WITH {ledger_sql_ctes()}
SELECT customer_id, max(event_date) AS last_event_date, min(age_days) AS recency_days, count(*) AS txn_count_life,
       CAST(sum(points) AS BIGINT) AS points_balance
FROM ledger_n WHERE customer_id IS NOT NULL GROUP BY customer_id
HAVING count(CASE WHEN age_days <= 28 THEN 1 END) = 0 AND max(event_date) IS NOT NULL"""
