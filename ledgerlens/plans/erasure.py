"""Erasure of deleted members: their ids vanish from every table, totals stay as they were."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.joins import broadcast_if_small
from ledgerlens.operators.ledger import LEDGER_COLUMNS, dedup_ledger, ledger_sql_ctes
from ledgerlens.operators.members import dedup_changes, winning_changes
from ledgerlens.plans.tables import read_table, write_table


def erased_members(changes: DataFrame) -> DataFrame:
    """Ids whose latest change is a delete."""
    return winning_changes(dedup_changes(changes)).where(F.col("op") == "delete").select("customer_id")


def without_ids(table: DataFrame, erased: DataFrame) -> DataFrame:
    """``table`` with ``customer_id`` NULL where it is an erased id; every row and other value stays."""
    marked = erased.select(F.col("customer_id").alias("_erased"))
    joined = table.join(broadcast_if_small(marked), table["customer_id"] == F.col("_erased"), "left")
    return joined.withColumn("customer_id", F.when(F.col("_erased").isNull(), F.col("customer_id"))).select(*table.columns)


def erase_members(spark: SparkSession, raw: DataFrame, shop_lines: DataFrame, members: DataFrame, changes: DataFrame,
                  root: str) -> DataFrame:
    """Write all four tables without the erased ids below ``root`` and return the cleaned ledger.

    Ledger and shop lines keep all rows; the member table and the change feed
    lose those of erased members. The ledger has one row per transaction. Every
    table is replaced whole from its source, so a rerun, or a restart after a
    stop, leaves the same tables.
    """
    write_table(erased_members(changes), f"{root}/erased")
    erased = read_table(spark, f"{root}/erased", "customer_id string")
    ledger = without_ids(dedup_ledger(raw), erased)
    write_table(without_ids(shop_lines, erased), f"{root}/shop_lines")
    write_table(members.join(erased, "customer_id", "left_anti").select(*members.columns), f"{root}/members")
    write_table(changes.join(erased, "customer_id", "left_anti").select(*changes.columns), f"{root}/member_changes")
    write_table(ledger, f"{root}/points_txn")
    write_table(erased.limit(0), f"{root}/erased")  # The list of erased ids goes last.
    return read_table(spark, f"{root}/points_txn", ledger.schema).select(*LEDGER_COLUMNS)


MEMBER_ERASURE_SQL = f"""WITH {ledger_sql_ctes()}, latest AS (
  SELECT customer_id, op FROM member_changes
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT txn_id, CASE WHEN d.customer_id IS NULL THEN l.customer_id END AS customer_id, points, created_at, source_system, ingested_at
FROM ledger_n l LEFT JOIN latest d ON l.customer_id = d.customer_id AND d.op = 'delete'"""
