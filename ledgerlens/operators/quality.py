"""Data-quality checks over the raw sources.

These operators describe what the raw tables look like before cleaning:
copies, orphans, unreadable dates, catalogue name collisions. Each is one
or two aggregates; none pulls rows to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.timeframes import AsOf
from ledgerlens.operators.joins import broadcast_if_small
from ledgerlens.operators.ledger import ledger_sql_ctes, sql_event_date, sql_event_ts, with_event_time
from ledgerlens.operators.products import dedup_lines

# Reasons a ledger row is rejected at ingest, in the order they are checked.
REJECT_MISSING_CUSTOMER = "missing_customer"
REJECT_MISSING_POINTS = "missing_points"
REJECT_BAD_CREATED_AT = "bad_created_at"

# Source systems the programme knows, exactly as stored.
KNOWN_SOURCES = ("twitch", "cursos")


def _as_of(value) -> AsOf:
    return value if isinstance(value, AsOf) else AsOf.parse(value)


def reject_reason():
    """The first failed ingest check of a parsed ledger row, or NULL when it passes."""
    cust = F.col("customer_id")
    return (
        F.when(cust.isNull() | cust.rlike(r"^\s*$"), F.lit(REJECT_MISSING_CUSTOMER))
        .when(F.col("points").isNull(), F.lit(REJECT_MISSING_POINTS))
        .when(F.col("event_date").isNull(), F.lit(REJECT_BAD_CREATED_AT))
    )


def ledger_quality_report(raw: DataFrame, members: DataFrame, as_of) -> DataFrame:
    """Failing rows and share for each check over the raw ledger, copies included.

    Nine checks come out of one per-customer aggregate over the scan; copies
    need one more aggregate on ``txn_id``.
    """
    as_of = _as_of(as_of)
    parsed = with_event_time(raw)
    late = F.col("ingested_at") > (F.col("event_ts") + F.expr("INTERVAL 24 HOURS"))
    checks = {
        "null_customer": F.col("customer_id").isNull(),
        "null_points": F.col("points").isNull(),
        "zero_points": F.col("points") == 0,
        "bad_date": F.col("event_date").isNull(),
        "bad_time": F.col("event_ts").isNull() & F.col("event_date").isNotNull(),
        "future_date": F.col("event_date") > F.lit(as_of.date),
        "nonstandard_source": F.col("source_system").isNull() | ~F.col("source_system").isin(*KNOWN_SOURCES),
        "late_arrival": late,
    }
    # One scan: every per-row check is counted per customer id (map-side
    # combined, so a hot customer costs nothing extra); the small
    # per-customer table is then matched against the member keys and summed.
    aggs = [F.count(F.when(cond, F.lit(1))).alias(name) for name, cond in checks.items()]
    per_customer = parsed.groupBy("customer_id").agg(*aggs, F.count(F.lit(1)).alias("_rows"))
    known = members.select(F.col("customer_id").alias("_member"), F.lit(True).alias("_known")).distinct()
    matched = per_customer.join(known, per_customer["customer_id"] == known["_member"], "left")
    unknown = F.when(F.col("customer_id").isNotNull() & F.col("_known").isNull(), F.col("_rows")).otherwise(0)
    names = list(checks) + ["unknown_customer", "_rows"]
    totals = matched.agg(
        *[F.sum(n).alias(n) for n in checks], F.sum(unknown).alias("unknown_customer"), F.sum("_rows").alias("_rows")
    )
    scan = totals.selectExpr(
        f"stack({len(names)}, " + ", ".join(f"'{n}', {n}" for n in names) + ") as (check_name, failing_rows)"
    )
    # Rows beyond the first of each txn_id.
    repeated = raw.groupBy("txn_id").agg(F.count(F.lit(1)).alias("n")).agg(
        F.lit("repeated_row").alias("check_name"), F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("failing_rows")
    )
    # Eleven rows in all; the share divides by the row total among them.
    long = scan.unionByName(repeated)
    total = F.max(F.when(F.col("check_name") == "_rows", F.col("failing_rows"))).over(Window.partitionBy())
    out = long.withColumn("_total", total).where(F.col("check_name") != "_rows")
    return out.select(
        "check_name",
        F.col("failing_rows").cast("bigint").alias("failing_rows"),
        F.try_divide(F.col("failing_rows").cast("double"), F.col("_total").cast("double")).alias("share"),
    )


def duplicate_transactions(raw: DataFrame) -> DataFrame:
    """Transaction ids delivered more than once, with copy counts and agreement."""
    values = F.struct("customer_id", "points", "created_at", "source_system")
    agg = raw.groupBy("txn_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("ingested_at").alias("distinct_ingests"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        (F.min(values) == F.max(values)).alias("same_values"),
    )
    return agg.where(F.col("copies") > 1)


def flag_lines(lines: DataFrame, raw_ledger: DataFrame, products: DataFrame) -> DataFrame:
    """Deduplicated lines with ``txn_known`` and ``product_known`` flags."""
    txn_ids = raw_ledger.select(F.col("txn_id").alias("_txn")).distinct()
    pids = broadcast_if_small(products.select(F.col("product_id").alias("_pid")).distinct())
    lines = dedup_lines(lines)
    out = lines.join(txn_ids, lines["txn_id"] == txn_ids["_txn"], "left").join(
        pids, F.col("product_id") == F.col("_pid"), "left"
    )
    return out.select(
        "line_id", "txn_id", "product_id", "quantity", "unit_value",
        F.col("_txn").isNotNull().alias("txn_known"),
        F.col("_pid").isNotNull().alias("product_known"),
    )


def orphan_lines(flagged_lines: DataFrame) -> DataFrame:
    """Lines pointing to no ledger transaction, to no known product, or both."""
    reason = (
        F.when(~F.col("txn_known") & ~F.col("product_known"), F.lit("both"))
        .when(~F.col("txn_known"), F.lit("unknown_txn"))
        .when(~F.col("product_known"), F.lit("unknown_product"))
    )
    return flagged_lines.select("line_id", "txn_id", "product_id", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def product_name_conflicts(products: DataFrame) -> DataFrame:
    """Catalogue names that collide once case and surrounding spaces are ignored."""
    norm = products.where(F.col("product_name").isNotNull()).withColumn(
        "normalized_name", F.lower(F.trim(F.col("product_name")))
    )
    agg = norm.groupBy("normalized_name").agg(
        F.count(F.lit(1)).alias("product_count"),
        F.array_sort(F.collect_list("product_id")).alias("product_ids"),
        F.countDistinct("product_name").alias("distinct_names"),
        F.countDistinct("product_category").alias("distinct_categories"),
    )
    return agg.where(F.col("product_count") >= 2)


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named table as read, copies included."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


# --- DuckDB statements of what the quality jobs return (used as test oracles) ---------

_SPLIT = f"""{ledger_sql_ctes()}, split AS (
  SELECT *, CASE WHEN customer_id IS NULL OR regexp_matches(customer_id, '^\\s*$') THEN 'missing_customer'
                 WHEN points IS NULL THEN 'missing_points'
                 WHEN event_date IS NULL THEN 'bad_created_at' END AS reason
  FROM ledger_n)"""

LEDGER_INGEST_SQL = f"""WITH {_SPLIT}
SELECT txn_id, customer_id, points, created_at, source_system, ingested_at, event_ts, event_date
FROM split WHERE reason IS NULL"""

QUARANTINED_TRANSACTIONS_SQL = f"""WITH {_SPLIT}
SELECT txn_id, customer_id, points, created_at, source_system, ingested_at, reason
FROM split WHERE reason IS NOT NULL"""

LEDGER_QUALITY_REPORT_SQL = f"""WITH p AS (
  SELECT *, {sql_event_date('created_at')} AS event_date, {sql_event_ts('created_at')} AS event_ts FROM points_txn),
n AS (SELECT count(*) AS total FROM points_txn),
c AS (
  SELECT 'null_customer' AS check_name, count(CASE WHEN customer_id IS NULL THEN 1 END) AS failing_rows FROM p
  UNION ALL SELECT 'unknown_customer', count(*) FROM p
    WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM members m WHERE m.customer_id = p.customer_id)
  UNION ALL SELECT 'null_points', count(CASE WHEN points IS NULL THEN 1 END) FROM p
  UNION ALL SELECT 'zero_points', count(CASE WHEN points = 0 THEN 1 END) FROM p
  UNION ALL SELECT 'bad_date', count(CASE WHEN event_date IS NULL THEN 1 END) FROM p
  UNION ALL SELECT 'bad_time', count(CASE WHEN event_ts IS NULL AND event_date IS NOT NULL THEN 1 END) FROM p
  UNION ALL SELECT 'future_date', count(CASE WHEN event_date > DATE '2025-12-31' THEN 1 END) FROM p
  UNION ALL SELECT 'repeated_row', count(*) - count(DISTINCT txn_id) FROM p
  UNION ALL SELECT 'nonstandard_source',
    count(CASE WHEN source_system IS NULL OR source_system NOT IN ('twitch', 'cursos') THEN 1 END) FROM p
  UNION ALL SELECT 'late_arrival',
    count(CASE WHEN ingested_at > event_ts + INTERVAL 24 HOURS THEN 1 END) FROM p)
SELECT check_name, CAST(failing_rows AS BIGINT) AS failing_rows, CAST(failing_rows AS DOUBLE) / n.total AS share
FROM c, n"""

DUPLICATE_TRANSACTIONS_SQL = """SELECT txn_id, count(*) AS copies, count(DISTINCT ingested_at) AS distinct_ingests,
  min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
  count(DISTINCT row(customer_id, points, created_at, source_system)) = 1 AS same_values
FROM points_txn GROUP BY txn_id HAVING count(*) > 1"""

_LINES_FLAGGED = """lf AS (
  SELECT DISTINCT ON (line_id) line_id, txn_id, product_id, quantity, unit_value,
         EXISTS (SELECT 1 FROM points_txn t WHERE t.txn_id = l.txn_id) AS txn_known,
         EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.product_id) AS product_known
  FROM txn_lines l ORDER BY line_id)"""

LINES_INGEST_SQL = f"""WITH {_LINES_FLAGGED}
SELECT line_id, txn_id, product_id, quantity, unit_value, txn_known, product_known FROM lf"""

ORPHAN_LINES_SQL = f"""WITH {_LINES_FLAGGED}
SELECT line_id, txn_id, product_id,
  CASE WHEN NOT txn_known AND NOT product_known THEN 'both'
       WHEN NOT txn_known THEN 'unknown_txn' ELSE 'unknown_product' END AS reason
FROM lf WHERE NOT txn_known OR NOT product_known"""

PRODUCT_NAME_CONFLICTS_SQL = """SELECT lower(trim(product_name, ' ')) AS normalized_name, count(*) AS product_count,
  list(product_id ORDER BY product_id) AS product_ids, count(DISTINCT product_name) AS distinct_names,
  count(DISTINCT product_category) AS distinct_categories
FROM products WHERE product_name IS NOT NULL GROUP BY 1 HAVING count(*) >= 2"""

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
    for t in ("points_txn", "txn_lines", "members", "member_changes", "products")
)

PRODUCTS_INGEST_SQL = "SELECT product_id, product_name, product_description, product_category FROM products"
