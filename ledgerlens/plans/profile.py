"""The behavioural profile: one wide row per customer at a chosen ``as_of``.

Plan shape, per profile:

1. The raw ledger is deduplicated with one shuffle on ``txn_id``; the
   lines are shuffled once on ``txn_id`` too, and the two are joined there,
   with the catalogue broadcast. One row per transaction is marked primary.
2. One ``groupBy(customer_id, product)`` (map-side combined) computes the
   product uses per window and, from the primary rows only, partial counts,
   recency, balance, credits, debits and the 28-day weekday and daypart
   counters.
3. One ``groupBy(customer_id)`` over those small groups adds the partials up
   and picks each window's product winner as an ordered-struct minimum; the
   busiest weekday and daypart are picked per row with ``least`` over
   ordered structs. The NULL customer is one more group, whose winners are
   blanked at the end.
4. The member tenure is joined on ``customer_id``; that join sees one row
   per customer, never a hot customer's raw rows.

Two variants exist. The default ranks products by name and category and
reports the winner's category; the compact variant merges same-named
products and reports names only, with '-1' for a missing weekday.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.ranking import argmax, argmax_present
from ledgerlens.functions.timeframes import (
    DAYPART_AFTERNOON,
    DAYPART_EVENING,
    DAYPART_MORNING,
    DAYPART_NIGHT,
    WINDOWS,
    AsOf,
    SnapshotClock,
    in_window,
)
from ledgerlens.operators.ledger import SQL_AS_OF_DATE, SQL_AS_OF_FRACTION, SQL_WINDOWS, engagement, sql_age, sql_event_date, sql_summary_select
from ledgerlens.operators.members import customer_tenure
from ledgerlens.operators.products import (
    enrich_with_products,
    enriched_sql_ctes,
    rows_where,
    usage_exprs,
    sql_ranked,
    sql_tops,
    product_category_usage,
    product_usage,
    top_product_categories,
    top_products,
)
from ledgerlens.sources.schemas import FLAG_COLUMNS

# Labels used when a customer has no activity in the last 28 days.
NO_WEEKDAY_DEFAULT = "N/A"
NO_WEEKDAY_COMPACT = "-1"
NO_DAYPART = "Sem Informação"

_WEEKDAYS = (None, "0", "1", "2", "3", "4", "5", "6")
_DAYPARTS = (DAYPART_NIGHT, DAYPART_MORNING, DAYPART_EVENING, DAYPART_AFTERNOON)


def _as_of(value):
    return value if isinstance(value, (AsOf, SnapshotClock)) else AsOf.parse(value)


def _habit_counters(as_of: AsOf, primary: Column, weight: str | None) -> list[Column]:
    d28 = in_window(F.col("event_date"), as_of, 28) & F.col("event_date").isNotNull() & primary
    out = []
    for i, wd in enumerate(_WEEKDAYS):
        same = F.col("weekday").isNull() if wd is None else (F.col("weekday") == F.lit(wd))
        out.append(rows_where(d28 & same, weight).alias(f"_wd{i}"))
    for i, dp in enumerate(_DAYPARTS):
        out.append(rows_where(d28 & (F.col("daypart") == F.lit(dp)), weight).alias(f"_dp{i}"))
    return out


def _partial_measures(as_of: AsOf, windows, primary: Column, weight: str | None) -> list[Column]:
    """Per-transaction measures over primary rows, to be added up per customer."""
    p = F.col("points")
    out = [
        rows_where(primary & in_window(F.col("event_date"), as_of, days), weight).alias(f"_n_{name}")
        for name, days in windows
    ]
    out.append(F.min(F.when(primary, F.col("age_days"))).alias("_recency"))
    out.append(F.sum(F.when(primary, p)).alias("_balance"))
    for prefix, sign in (("credits", p > 0), ("debits", p < 0)):
        out += [
            F.sum(F.when(primary & sign & in_window(F.col("event_date"), as_of, days), p).otherwise(F.lit(0)))
            .alias(f"_{prefix}_{name}")
            for name, days in windows
        ]
    return out + _habit_counters(as_of, primary, weight)


def profile_core(ledger: DataFrame, lines: DataFrame, products: DataFrame, as_of,
                 compact: bool = False, windows=WINDOWS, partitions: int | None = None) -> DataFrame:
    """Measures and product winners per ledger customer, before tenure is attached.

    ``ledger`` is the normalized ledger. ``top_weekday`` and ``top_daypart``
    are NULL when the customer has no dated row in the last 28 days
    (``top_weekday`` is also NULL when the unreadable-time group wins).
    """
    as_of = _as_of(as_of)
    return profile_from_enriched(enrich_with_products(ledger, lines, products, partitions=partitions), as_of, compact, windows)


def profile_from_enriched(enriched: DataFrame, as_of, compact: bool = False, windows=WINDOWS,
                          by: tuple[str, ...] = (), weight: str | None = None) -> DataFrame:
    """The two profile aggregates over enriched rows; ``by`` adds leading group keys.

    With a :class:`SnapshotClock` and ``by=("snapshot_date",)`` one pass
    yields the profile of every snapshot date the rows are tagged with.
    ``weight`` names a column with the number of equal rows that each row
    stands for; ``points`` is then their sum.
    """
    keys = [*by, "customer_id", "product_name"] + ([] if compact else ["product_category"])
    primary = F.col("txn_primary")
    groups = enriched.groupBy(*keys).agg(
        *usage_exprs(as_of, windows, weight), *_partial_measures(as_of, windows, primary, weight)
    )
    names = [n for n, _ in windows]
    tie = [F.col("product_name")] + ([] if compact else [F.col("product_category")])
    aggs = [F.sum(f"_n_{n}").cast("bigint").alias(f"txn_count_{n}") for n in names]
    aggs += [F.min("_recency").alias("recency_days"), F.sum("_balance").cast("bigint").alias("points_balance")]
    aggs += [F.sum(f"_credits_{n}").cast("bigint").alias(f"credits_{n}") for n in names]
    aggs += [F.sum(f"_debits_{n}").cast("bigint").alias(f"debits_{n}") for n in names]
    aggs += [F.sum(f"_wd{i}").alias(f"_wd{i}") for i in range(len(_WEEKDAYS))]
    aggs += [F.sum(f"_dp{i}").alias(f"_dp{i}") for i in range(len(_DAYPARTS))]
    aggs += [argmax(F.col(f"uses_{n}"), *tie).alias(f"_best_{n}") for n in names]
    per_customer = groups.groupBy(*by, "customer_id").agg(*aggs)
    wd = [(F.col(f"_wd{i}"), F.lit(label).cast("string")) for i, label in enumerate(_WEEKDAYS)]
    dp = [(F.col(f"_dp{i}"), F.lit(label)) for i, label in enumerate(_DAYPARTS)]
    tops = []
    for n in names:
        tops.append(F.col(f"_best_{n}").getField("k0").alias(f"top_product_{n}"))
        if not compact:
            tops.append(F.col(f"_best_{n}").getField("k1").alias(f"top_category_{n}"))
    keep = [c for c in per_customer.columns if not c.startswith("_")]
    return per_customer.select(
        *keep, *tops, argmax_present(wd).alias("top_weekday"), argmax_present(dp).alias("top_daypart")
    )


def _top_columns(windows, with_category: bool) -> list[str]:
    cols = []
    for name, _ in windows:
        cols.append(f"top_product_{name}")
        if with_category:
            cols.append(f"top_category_{name}")
    return cols


def profile_columns(windows=WINDOWS, with_category: bool = True) -> list[str]:
    """Output columns of the profile, in order."""
    names = [n for n, _ in windows]
    return [
        "customer_id",
        *[f"txn_count_{n}" for n in names],
        "recency_days",
        "points_balance",
        *[f"credits_{n}" for n in names],
        *[f"debits_{n}" for n in names],
        "tenure_days",
        *_top_columns(windows, with_category),
        "top_weekday_d28",
        "top_daypart_d28",
        "engagement_d28",
    ]


def finish_profile(core: DataFrame, compact: bool = False, windows=WINDOWS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Default labels and engagement on a core profile with tenure, in output column order."""
    return _finish(core, compact, windows, keep)


def _finish(core: DataFrame, compact: bool, windows, keep: tuple[str, ...] = ()) -> DataFrame:
    no_weekday = NO_WEEKDAY_COMPACT if compact else NO_WEEKDAY_DEFAULT
    # Rows without a customer id come from many people, so their winners describe nobody.
    winners = [*_top_columns(windows, with_category=not compact), "top_weekday", "top_daypart"]
    core = core.withColumns({c: F.when(F.col("customer_id").isNotNull(), F.col(c)) for c in winners})
    out = core.withColumn("top_weekday_d28", F.coalesce(F.col("top_weekday"), F.lit(no_weekday)))
    out = out.withColumn("top_daypart_d28", F.coalesce(F.col("top_daypart"), F.lit(NO_DAYPART)))
    out = out.withColumn("engagement_d28", engagement(F.col("txn_count_d28"), F.col("txn_count_life")))
    return out.select(*keep, *profile_columns(windows, with_category=not compact))


def user_profile(ledger: DataFrame, lines: DataFrame, products: DataFrame, members: DataFrame, as_of,
                 compact: bool = False, windows=WINDOWS, partitions: int | None = None) -> DataFrame:
    """One profile row per distinct ledger customer (NULL included) at ``as_of``.

    Customers that never transacted are absent; ids missing from the member
    table stay, with NULL tenure. The NULL customer has measures but no
    favourite: NULL products and categories, default weekday and daypart. ``partitions``
    is the number over which ledger and lines are spread for their join.
    """
    as_of = _as_of(as_of)
    core = profile_core(ledger, lines, products, as_of, compact, windows, partitions)
    tenure = customer_tenure(members, as_of).select("customer_id", "tenure_days")
    return _finish(core.join(tenure, "customer_id", "left"), compact, windows)


def user_profile_all_customers(ledger: DataFrame, lines: DataFrame, products: DataFrame, members: DataFrame,
                               as_of, windows=WINDOWS, partitions: int | None = None) -> DataFrame:
    """One profile row per member, including members who never transacted.

    Members with ledger rows get exactly their profile values; the others get
    zero counts and points, NULL recency, products and engagement, and the
    default weekday and daypart labels. Ledger ids missing from members drop out.
    """
    as_of = _as_of(as_of)
    core = profile_core(ledger, lines, products, as_of, False, windows, partitions).withColumn("_active", F.lit(True))
    tenure = customer_tenure(members, as_of).select("customer_id", "tenure_days")
    joined = tenure.join(core, "customer_id", "left")
    active = F.col("_active").isNotNull()
    zero = [f"{p}_{n}" for p in ("txn_count", "credits", "debits") for n, _ in windows] + ["points_balance"]
    for c in zero:
        joined = joined.withColumn(c, F.when(active, F.col(c)).otherwise(F.lit(0).cast("bigint")))
    return _finish(joined, False, windows)


def attach_platform_flags(profile: DataFrame, members: DataFrame) -> DataFrame:
    """The profile with each member's five connected-platform flags (NULL when unknown)."""
    flags = members.select("customer_id", *FLAG_COLUMNS)
    return profile.join(flags, "customer_id", "left").select(*profile.columns, *FLAG_COLUMNS)


def profile_version_diff(ledger: DataFrame, lines: DataFrame, products: DataFrame, as_of,
                         windows=WINDOWS, partitions: int | None = None) -> DataFrame:
    """(customer, window) pairs where the compact and default profiles pick different products.

    The NULL customer has no product in either profile and so never differs.
    """
    as_of = _as_of(as_of)
    enriched = enrich_with_products(ledger.where(F.col("customer_id").isNotNull()), lines, products, partitions=partitions)
    compact = top_products(product_usage(enriched, as_of, windows), windows)
    default = top_product_categories(product_category_usage(enriched, as_of, windows), windows)
    names = [n for n, _ in windows]
    c_long = compact.selectExpr(
        "customer_id",
        f"stack({len(names)}, " + ", ".join(f"'{n}', top_product_{n}" for n in names) + ") as (window_name, compact_product)",
    )
    d_long = default.selectExpr(
        "customer_id AS _cid",
        f"stack({len(names)}, "
        + ", ".join(f"'{n}', top_product_{n}, top_category_{n}" for n in names)
        + ") as (_wn, default_product, default_category)",
    )
    joined = c_long.join(
        d_long, (c_long["customer_id"] == d_long["_cid"]) & (c_long["window_name"] == d_long["_wn"]), "inner"
    )
    return joined.where(~F.col("compact_product").eqNullSafe(F.col("default_product"))).select(
        "customer_id", "window_name", "compact_product", "default_product", "default_category"
    )


def profile_diff(snapshot_a: DataFrame, snapshot_b: DataFrame) -> DataFrame:
    """How recent activity and habits changed between two profile snapshots, per customer of B."""
    a = snapshot_a.select(
        F.col("customer_id").alias("_aid"),
        F.lit(True).alias("_in_a"),
        F.col("txn_count_d28").alias("txn_count_d28_a"),
        F.col("top_product_d28").alias("top_product_d28_a"),
        F.col("top_daypart_d28").alias("top_daypart_d28_a"),
    )
    b = snapshot_b.select(
        "customer_id",
        F.col("txn_count_d28").alias("txn_count_d28_b"),
        F.col("top_product_d28").alias("top_product_d28_b"),
        F.col("top_daypart_d28").alias("top_daypart_d28_b"),
    )
    j = b.join(a, b["customer_id"].eqNullSafe(a["_aid"]), "left")
    in_a = F.coalesce(F.col("_in_a"), F.lit(False))
    return j.select(
        "customer_id",
        in_a.alias("in_a"),
        "txn_count_d28_a", "txn_count_d28_b",
        "top_product_d28_a", "top_product_d28_b",
        "top_daypart_d28_a", "top_daypart_d28_b",
        (in_a & ~F.col("top_product_d28_a").eqNullSafe(F.col("top_product_d28_b"))).alias("product_changed"),
        (in_a & ~F.col("top_daypart_d28_a").eqNullSafe(F.col("top_daypart_d28_b"))).alias("daypart_changed"),
    )


# --- DuckDB statements of what the profile jobs return (used as test oracles) ---------

def profile_sql(compact: bool = False, visible_by: str | None = None, as_of_date: str = SQL_AS_OF_DATE,
                fraction: str = SQL_AS_OF_FRACTION) -> str:
    """SQL of the profile (by default at 2025-12-31 12:00:00), optionally over rows ingested by ``visible_by``.

    Built with ``row_number`` rankings and one join per ranked winner, as a
    check on the single-aggregate arg-max of the Spark plan.
    """
    names = [n for n, _ in SQL_WINDOWS]
    keys = "customer_id, product_name" + ("" if compact else ", product_category")
    top_cols = []
    for n in names:
        top_cols.append(f"t.top_product_{n}")
        if not compact:
            top_cols.append(f"t.top_category_{n}")
    no_weekday = NO_WEEKDAY_COMPACT if compact else NO_WEEKDAY_DEFAULT
    summary_cols = (
        [f"s.txn_count_{n}" for n in names] + ["s.recency_days", "s.points_balance"]
        + [f"s.credits_{n}" for n in names] + [f"s.debits_{n}" for n in names]
    )
    return f"""WITH {enriched_sql_ctes(visible_by, as_of_date, fraction)}, {sql_ranked(keys, not compact)},
summ AS (SELECT {sql_summary_select()} FROM ledger_n GROUP BY customer_id),
tops AS (SELECT customer_id, {sql_tops(not compact, False)} FROM ranked GROUP BY customer_id),
wd AS (SELECT customer_id, weekday, count(*) AS c FROM ledger_n WHERE age_days <= 28 GROUP BY customer_id, weekday),
wdr AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY c DESC, weekday NULLS FIRST) AS rk FROM wd),
dp AS (SELECT customer_id, daypart, count(*) AS c FROM ledger_n WHERE age_days <= 28 GROUP BY customer_id, daypart),
dpr AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY c DESC, daypart) AS rk FROM dp),
ten AS (SELECT customer_id, {sql_age(sql_event_date('created_at'), as_of_date, fraction)} AS tenure_days FROM members)
SELECT s.customer_id, {", ".join(summary_cols)}, ten.tenure_days, {", ".join(top_cols)},
       coalesce(w.weekday, '{no_weekday}') AS top_weekday_d28,
       coalesce(d.daypart, '{NO_DAYPART}') AS top_daypart_d28,
       CAST(s.txn_count_d28 AS DOUBLE) / nullif(s.txn_count_life, 0) AS engagement_d28
FROM summ s
LEFT JOIN ten ON s.customer_id = ten.customer_id
LEFT JOIN tops t ON s.customer_id = t.customer_id
LEFT JOIN wdr w ON s.customer_id = w.customer_id AND w.rk = 1
LEFT JOIN dpr d ON s.customer_id = d.customer_id AND d.rk = 1"""


USER_PROFILE_SQL = profile_sql()

USER_PROFILE_COMPACT_SQL = profile_sql(compact=True)

USER_PROFILE_ALL_CUSTOMERS_SQL = f"""WITH p AS ({USER_PROFILE_SQL})
SELECT m.customer_id,
  {", ".join(f"coalesce(p.txn_count_{n}, 0) AS txn_count_{n}" for n, _ in SQL_WINDOWS)},
  p.recency_days,
  CASE WHEN p.customer_id IS NULL THEN 0 ELSE p.points_balance END AS points_balance,
  {", ".join(f"coalesce(p.credits_{n}, 0) AS credits_{n}" for n, _ in SQL_WINDOWS)},
  {", ".join(f"coalesce(p.debits_{n}, 0) AS debits_{n}" for n, _ in SQL_WINDOWS)},
  {sql_age(sql_event_date('m.created_at'))} AS tenure_days,
  {", ".join(f"p.top_product_{n}, p.top_category_{n}" for n, _ in SQL_WINDOWS)},
  coalesce(p.top_weekday_d28, '{NO_WEEKDAY_DEFAULT}') AS top_weekday_d28,
  coalesce(p.top_daypart_d28, '{NO_DAYPART}') AS top_daypart_d28,
  p.engagement_d28
FROM members m LEFT JOIN p ON m.customer_id = p.customer_id"""

PROFILE_WITH_PLATFORM_FLAGS_SQL = f"""WITH p AS ({USER_PROFILE_SQL})
SELECT p.*, {", ".join(f"m.{c}" for c in FLAG_COLUMNS)}
FROM p LEFT JOIN members m ON p.customer_id = m.customer_id"""

PROFILE_VERSION_DIFF_SQL = f"""WITH c AS ({USER_PROFILE_COMPACT_SQL}), d AS ({USER_PROFILE_SQL}),
pairs AS ({" UNION ALL ".join(
    f"SELECT c.customer_id, '{n}' AS window_name, c.top_product_{n} AS compact_product, "
    f"d.top_product_{n} AS default_product, d.top_category_{n} AS default_category "
    f"FROM c JOIN d ON c.customer_id = d.customer_id"
    for n, _ in SQL_WINDOWS)})
SELECT * FROM pairs WHERE compact_product IS DISTINCT FROM default_product"""
