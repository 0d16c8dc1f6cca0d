"""Readers for the source tables.

A source folder holds one dataset per table, named after the table
(``points_txn.parquet``, ``txn_lines.parquet``, ...). Each dataset may be a
single file or a folder of part files. Readers always apply the fixed schema
from :mod:`ledgerlens.sources.schemas`, so column pruning and filter pushdown
reach the Parquet scan and no schema inference job runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources.schemas import SHOP_LINES, SOURCE_SCHEMAS

_EXTENSIONS = {"parquet": "parquet", "csv": "csv", "json": "json", "orc": "orc"}


def table_path(base_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` inside ``base_dir`` for the given format."""
    return f"{base_dir.rstrip('/')}/{name}.{_EXTENSIONS[fmt]}"


def read_source(spark: SparkSession, base_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one source table under its fixed schema."""
    schema = SOURCE_SCHEMAS[name]
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.load(table_path(base_dir, name, fmt))


def load_points_txn(spark: SparkSession, base_dir: str, fmt: str = "parquet") -> DataFrame:
    """The raw points ledger, copies and dirty values included."""
    return read_source(spark, base_dir, "points_txn", fmt)


def load_txn_lines(spark: SparkSession, base_dir: str, fmt: str = "parquet") -> DataFrame:
    """The raw transaction lines, copied lines included."""
    return read_source(spark, base_dir, "txn_lines", fmt)


def load_members(spark: SparkSession, base_dir: str, fmt: str = "parquet") -> DataFrame:
    """The member table: registrations, stored balances and platform flags."""
    return read_source(spark, base_dir, "members", fmt)


def load_member_changes(spark: SparkSession, base_dir: str, fmt: str = "parquet") -> DataFrame:
    """The change feed of member records."""
    return read_source(spark, base_dir, "member_changes", fmt)


def load_products(spark: SparkSession, base_dir: str, fmt: str = "parquet") -> DataFrame:
    """The product catalogue."""
    return read_source(spark, base_dir, "products", fmt)


def load_shop_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items redeemed at the item shop, copied lines included."""
    return spark.read.schema(SHOP_LINES).parquet(table_path(base_dir, "shop_lines"))
