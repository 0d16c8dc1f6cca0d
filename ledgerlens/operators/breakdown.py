"""Ledger activity by source system, weekday and product category, with all subtotals."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.products import enriched_sql_ctes

LEVELS = {"source_system": "all_sources", "weekday": "all_weekdays", "product_category": "all_categories"}


def activity_breakdown(enriched: DataFrame) -> DataFrame:
    """Transactions, active customers and points for every combination of the three columns and every subtotal.

    ``enriched`` has one row per transaction line, with ``source_system``. A
    column that a subtotal leaves out is NULL and its flag is true. A
    transaction counts once in each combination, also where several of its lines fall into it.

    Rows are added up per customer and combination before the subtotals are
    formed, so those multiply small groups and not ledger rows, and customers
    are counted without distinct aggregates.
    """
    names = list(LEVELS)
    # One row per transaction and category; the transaction's primary line stands for it in totals over categories.
    once = enriched.groupBy("txn_id", "product_category").agg(
        *[F.first(c).alias(c) for c in ("customer_id", "source_system", "weekday", "points")],
        F.max("txn_primary").alias("primary"))
    cells = once.groupBy(*names, "customer_id").agg(
        F.count("*").alias("n"), F.sum("points").alias("amount"),
        F.count(F.when(F.col("primary"), 1)).alias("n_once"), F.sum(F.when(F.col("primary"), F.col("points"))).alias("amount_once"))
    sets = [[*kept, "customer_id"] for size in range(len(names) + 1) for kept in combinations(names, size)]
    per_customer = cells.groupingSets([[F.col(c) for c in s] for s in sets], *[F.col(c) for c in (*names, "customer_id")]).agg(
        *[(F.grouping(c) == 1).alias(flag) for c, flag in LEVELS.items()],
        *[F.sum(c).alias(c) for c in ("n", "amount", "n_once", "amount_once")])
    total = per_customer.groupBy(*LEVELS.values(), *names).agg(
        F.count("customer_id").alias("active_customers"), *[F.sum(c).alias(c) for c in ("n", "amount", "n_once", "amount_once")])
    pick = lambda whole, once: F.when(F.col("all_categories"), F.col(once)).otherwise(F.col(whole)).cast("bigint")
    return total.select(*LEVELS.values(), *names, pick("n", "n_once").alias("txn_count"), "active_customers",
                        pick("amount", "amount_once").alias("points_sum"))


ACTIVITY_BREAKDOWN_SQL = f"""WITH {enriched_sql_ctes()}, marked AS (
  SELECT DISTINCT e.txn_id, e.customer_id, e.points, l.source_system, l.weekday, e.product_category
  FROM enriched e JOIN ledger_n l ON e.txn_id = l.txn_id)
""" + " UNION ALL ".join(
    f"""SELECT {", ".join(f"{str(c not in kept).lower()} AS {flag}" for c, flag in LEVELS.items())},
  {", ".join(c if c in kept else f"CAST(NULL AS VARCHAR) AS {c}" for c in LEVELS)},
  count(*) AS txn_count, count(DISTINCT customer_id) AS active_customers, CAST(sum(points) AS BIGINT) AS points_sum
FROM (SELECT DISTINCT txn_id, customer_id, points, {", ".join([*kept, "1"])} FROM marked)
{"GROUP BY " + ", ".join(kept) if kept else "HAVING count(*) > 0"}"""
    for size in range(4) for kept in combinations(LEVELS, size))
