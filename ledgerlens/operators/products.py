"""Transaction lines, the catalogue join and per-customer product preferences.

Product counts follow the 1:N join of a transaction to its lines: a
transaction with two lines counts twice, quantity is ignored, and ledger
points are never summed after this join. Transactions without lines and
lines with unknown products survive with NULL product columns, and the NULL
name forms a group of its own that can win (it sorts before any text).

The catalogue is tiny and fixed, so it is broadcast after a size check and
the join never shuffles on ``product_id``, whose most common value covers
about three quarters of all lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.ranking import argmax
from ledgerlens.functions.timeframes import WINDOWS, AsOf, SnapshotClock, in_window
from ledgerlens.operators.joins import broadcast_if_small, spread
from ledgerlens.operators.ledger import SQL_AS_OF_DATE, SQL_AS_OF_FRACTION, SQL_WINDOWS, ledger_sql_ctes


def _as_of(value):
    return value if isinstance(value, (AsOf, SnapshotClock)) else AsOf.parse(value)


def dedup_lines(lines: DataFrame) -> DataFrame:
    """One row per ``line_id``; copies of a line share every value."""
    return lines.dropDuplicates(["line_id"])


def catalogue(products: DataFrame) -> DataFrame:
    """The join-side projection of the catalogue, broadcast when small.

    ``product_matched`` marks a catalogue hit, since a matched product may
    itself have a NULL name.
    """
    return broadcast_if_small(
        products.select("product_id", "product_name", "product_category", F.lit(True).alias("product_matched"))
    )


def distinct_lines_by_txn(lines: DataFrame, partitions: int | None = None) -> DataFrame:
    """Distinct lines with ``line_rank`` 1 on the first line (smallest ``line_id``) of each transaction.

    The lines are shuffled once, on ``txn_id``, the key of the ledger join.
    Copies share every value, so they are removed by grouping on all columns;
    each transaction's first line is found by a ``min`` aggregate and marked by
    a join on ``txn_id``. All of this and the ledger join work on the lines as
    they lie then. Reports that do not use ``line_rank`` run without that join.
    """
    slim = lines.select("txn_id", "line_id", "product_id", "quantity").where(F.col("txn_id").isNotNull())
    slim = spread(slim, "txn_id", partitions).distinct()
    # min_by instead of min: for a plain minimum the optimizer drops the distinct
    # below it, and the lines would then be read a second time.
    first = slim.groupBy("txn_id").agg(F.min_by("line_id", "line_id").alias("_first_line"))
    marked = slim.join(first, "txn_id", "left")
    return marked.withColumn(
        "line_rank", F.when(F.col("line_id") == F.col("_first_line"), F.lit(1)).otherwise(F.lit(2))
    ).drop("_first_line")


def enrich_with_products(ledger: DataFrame, lines: DataFrame, products: DataFrame, keep: tuple[str, ...] = (),
                         partitions: int | None = None) -> DataFrame:
    """One row per ledger transaction line, keeping lineless transactions.

    ``ledger`` is the normalized ledger; ``lines`` the raw lines (copies are
    removed here). Lines of transactions absent from the ledger drop out.
    Product ids match exactly: '' and NULL never match. Besides the product
    columns the result carries ``quantity``, the ``product_matched`` flag and
    ``txn_primary``, true on exactly one row per transaction, so per-
    transaction measures can be taken from the line-level rows. ``keep`` names
    further ledger columns to carry along. ``partitions`` is the number over
    which the ledger was spread when its copies were removed; the lines then
    meet it without another shuffle.
    """
    extra = [c for c in ("age_days", "ingested_at") if c in ledger.columns]
    tx = ledger.select("txn_id", "customer_id", "points", "event_date", "weekday", "daypart", *extra, *keep)
    joined = tx.join(distinct_lines_by_txn(lines, partitions), "txn_id", "left")
    return joined.join(catalogue(products), "product_id", "left").select(
        "txn_id", "customer_id", "points", "event_date", *[c for c in extra if c == "age_days"],
        "line_id", "product_id", "product_name", "product_category", "quantity",
        F.coalesce(F.col("product_matched"), F.lit(False)).alias("product_matched"),
        F.coalesce(F.col("line_rank") == 1, F.lit(True)).alias("txn_primary"),
        "weekday", "daypart", *[c for c in extra if c == "ingested_at"], *keep,
    )


def rows_where(condition: Column, weight: str | None = None) -> Column:
    """How many rows meet a condition; ``weight`` names a column with the number of rows that each one stands for."""
    if weight is None:
        return F.count(F.when(condition, F.lit(1)))
    return F.sum(F.when(condition, F.col(weight)).otherwise(F.lit(0)))


def usage_exprs(as_of: AsOf, windows=WINDOWS, weight: str | None = None):
    """``uses_<w>``: enriched rows per window (lifetime counts every row)."""
    return [
        rows_where(in_window(F.col("event_date"), as_of, days), weight).alias(f"uses_{name}")
        for name, days in windows
    ]


def product_usage(enriched: DataFrame, as_of, windows=WINDOWS) -> DataFrame:
    """Uses per customer and product name; same-named products merge."""
    return enriched.groupBy("customer_id", "product_name").agg(*usage_exprs(_as_of(as_of), windows))


def product_category_usage(enriched: DataFrame, as_of, windows=WINDOWS) -> DataFrame:
    """Uses per customer, product name and category; one name in two categories splits."""
    return enriched.groupBy("customer_id", "product_name", "product_category").agg(
        *usage_exprs(_as_of(as_of), windows)
    )


def product_ranks(category_usage: DataFrame, windows=WINDOWS) -> DataFrame:
    """Position of each usage row within its customer, per window, with a total tie order.

    A customer has at most one row per catalogue product (plus the NULL
    product), so each window partition is small whatever the customer's
    ledger volume.
    """
    out = category_usage
    for name, _ in windows:
        order = Window.partitionBy("customer_id").orderBy(
            F.col(f"uses_{name}").desc(), F.col("product_name").asc_nulls_first(),
            F.col("product_category").asc_nulls_first(),
        )
        out = out.withColumn(f"rank_{name}", F.row_number().over(order))
    return out


def top_product_categories(category_usage: DataFrame, windows=WINDOWS, require_activity: bool = False) -> DataFrame:
    """Each customer's most used product and that product's category, per window.

    One aggregate computes every window's winner as an ordered-struct minimum:
    uses descending, then name, then category, NULL first. With
    ``require_activity`` a window whose winner has no use yields NULL.
    """
    aggs = [
        argmax(F.col(f"uses_{name}"), F.col("product_name"), F.col("product_category")).alias(f"best_{name}")
        for name, _ in windows
    ]
    best = category_usage.groupBy("customer_id").agg(*aggs)
    cols = ["customer_id"]
    for name, _ in windows:
        won = F.col(f"best_{name}")
        active = (won.getField("neg_count") < 0) if (require_activity and name != "life") else F.lit(True)
        cols.append(F.when(active, won.getField("k0")).alias(f"top_product_{name}"))
        cols.append(F.when(active, won.getField("k1")).alias(f"top_category_{name}"))
    return best.select(*cols)


def top_products(usage: DataFrame, windows=WINDOWS) -> DataFrame:
    """Each customer's most used product name per window (names merged across categories)."""
    aggs = [argmax(F.col(f"uses_{name}"), F.col("product_name")).alias(f"best_{name}") for name, _ in windows]
    best = usage.groupBy("customer_id").agg(*aggs)
    return best.select(
        "customer_id", *[F.col(f"best_{name}").getField("k0").alias(f"top_product_{name}") for name, _ in windows]
    )


# --- DuckDB statements of what the product jobs return (used as test oracles) ---------


def enriched_sql_ctes(visible_by: str | None = None, as_of_date: str = SQL_AS_OF_DATE,
                      fraction: str = SQL_AS_OF_FRACTION) -> str:
    """CTEs up to ``enriched``: the normalized ledger joined to distinct lines and products."""
    return ledger_sql_ctes(visible_by, as_of_date, fraction) + """,
lines_d AS (
  SELECT line_id, txn_id, product_id, quantity, unit_value FROM (
    SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY txn_id) AS rl_ FROM txn_lines) WHERE rl_ = 1
),
enriched AS (
  SELECT l.txn_id, l.customer_id, l.points, l.event_date, l.age_days, t.line_id, t.product_id,
         p.product_name, p.product_category, t.quantity, p.product_id IS NOT NULL AS product_matched
  FROM ledger_n l
  LEFT JOIN lines_d t ON l.txn_id = t.txn_id
  LEFT JOIN products p ON t.product_id = p.product_id
)"""


def _sql_uses() -> str:
    return ", ".join(
        f"count(CASE WHEN {'TRUE' if d is None else f'age_days <= {d}'} THEN 1 END) AS uses_{n}" for n, d in SQL_WINDOWS
    )


def sql_ranked(keys: str, with_category: bool) -> str:
    tie = "product_name NULLS FIRST" + (", product_category NULLS FIRST" if with_category else "")
    ranks = ", ".join(
        f"row_number() OVER (PARTITION BY customer_id ORDER BY uses_{n} DESC, {tie}) AS rank_{n}" for n, _ in SQL_WINDOWS
    )
    return f"""usage AS (SELECT {keys}, {_sql_uses()} FROM enriched GROUP BY {keys}),
ranked AS (SELECT *, {ranks} FROM usage)"""


def sql_tops(with_category: bool, active_only: bool) -> str:
    cols = []
    for n, _ in SQL_WINDOWS:
        cond = f"rank_{n} = 1" + (f" AND uses_{n} > 0" if active_only and n != "life" else "")
        cols.append(f"max(CASE WHEN {cond} THEN product_name END) AS top_product_{n}")
        if with_category:
            cols.append(f"max(CASE WHEN {cond} THEN product_category END) AS top_category_{n}")
    return ", ".join(cols)


ENRICHED_LINES_SQL = f"""WITH {enriched_sql_ctes()}
SELECT txn_id, customer_id, points, event_date, age_days, line_id, product_id, product_name, product_category
FROM enriched"""

PRODUCT_USAGE_SQL = f"""WITH {enriched_sql_ctes()}
SELECT customer_id, product_name, {_sql_uses()} FROM enriched GROUP BY customer_id, product_name"""

PRODUCT_CATEGORY_USAGE_SQL = f"""WITH {enriched_sql_ctes()}
SELECT customer_id, product_name, product_category, {_sql_uses()}
FROM enriched GROUP BY customer_id, product_name, product_category"""

PRODUCT_RANKS_SQL = f"""WITH {enriched_sql_ctes()}, {sql_ranked("customer_id, product_name, product_category", True)}
SELECT customer_id, product_name, product_category, {", ".join(f"uses_{n}" for n, _ in SQL_WINDOWS)},
       {", ".join(f"CAST(rank_{n} AS INTEGER) AS rank_{n}" for n, _ in SQL_WINDOWS)}
FROM ranked"""

TOP_PRODUCTS_SQL = f"""WITH {enriched_sql_ctes()}, {sql_ranked("customer_id, product_name", False)}
SELECT customer_id, {sql_tops(False, False)} FROM ranked GROUP BY customer_id"""

TOP_PRODUCT_CATEGORIES_SQL = f"""WITH {enriched_sql_ctes()}, {sql_ranked("customer_id, product_name, product_category", True)}
SELECT customer_id, {sql_tops(True, False)} FROM ranked GROUP BY customer_id"""

TOP_PRODUCTS_ACTIVE_ONLY_SQL = f"""WITH {enriched_sql_ctes()}, {sql_ranked("customer_id, product_name, product_category", True)}
SELECT customer_id, {sql_tops(True, True)} FROM ranked GROUP BY customer_id"""
