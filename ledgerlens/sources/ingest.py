"""Ingest jobs: load raw sources under fixed schemas and write clean tables.

* The ledger is deduplicated on ``txn_id`` and split into accepted rows,
  written partitioned by ``event_date``, and rejected rows with the first
  failed check, written as a quarantine table. Together they hold every
  ``txn_id`` exactly once.
* Lines are deduplicated on ``line_id`` and flagged for unknown
  transactions and products, never dropped for it.
* Members get parsed registration and update times; products are kept
  exactly as stored.

All writes overwrite only what the run produces, so a rerun, or a restart
after a stop, leaves the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.ledger import LEDGER_COLUMNS, dedup_ledger, with_event_time
from ledgerlens.operators.members import parse_members
from ledgerlens.operators.quality import flag_lines, reject_reason
from ledgerlens.plans.tables import read_table, write_table


def split_ledger(raw: DataFrame) -> DataFrame:
    """The deduplicated, parsed ledger with a ``reason`` column (NULL when accepted)."""
    return with_event_time(dedup_ledger(raw)).withColumn("reason", reject_reason())


def accepted_rows(split: DataFrame) -> DataFrame:
    return split.where(F.col("reason").isNull()).select(*LEDGER_COLUMNS, "event_ts", "event_date")


def rejected_rows(split: DataFrame) -> DataFrame:
    return split.where(F.col("reason").isNotNull()).select(*LEDGER_COLUMNS, "reason")


def ingest_ledger(spark: SparkSession, raw: DataFrame, clean_path: str, quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Write accepted rows by ``event_date`` and rejected rows to quarantine; return both read back.

    The parsed split is written once to the quarantine folder's sibling
    staging table, so the ledger is deduplicated once for both outputs. Both
    outputs are replaced whole, so rows that an earlier run accepted and this
    one rejects are in one of them only.
    """
    split = split_ledger(raw)
    staged_path = f"{quarantine_path}_staged"
    write_table(split, staged_path)
    staged = read_table(spark, staged_path, split.schema)
    write_table(accepted_rows(staged), clean_path, partition_by=["event_date"], cluster=True, replace_all=True)
    write_table(rejected_rows(staged), quarantine_path)
    clean = read_table(spark, clean_path, accepted_rows(split).schema).select(*LEDGER_COLUMNS, "event_ts", "event_date")
    return clean, read_table(spark, quarantine_path, rejected_rows(split).schema)


def ingest_lines(spark: SparkSession, lines: DataFrame, raw_ledger: DataFrame, products: DataFrame,
                 path: str) -> DataFrame:
    """Write deduplicated, flagged lines and return the table read back."""
    write_table(flag_lines(lines, raw_ledger, products), path)
    return read_table(spark, path)


def ingest_members(spark: SparkSession, members: DataFrame, path: str) -> DataFrame:
    """Write the parsed member table and return it read back."""
    write_table(parse_members(members), path)
    return read_table(spark, path)


def ingest_products(spark: SparkSession, products: DataFrame, path: str) -> DataFrame:
    """Write the catalogue unchanged and return it read back."""
    write_table(products.select("product_id", "product_name", "product_description", "product_category"), path)
    return read_table(spark, path)
