"""Fixed schemas of the five source tables.

Every reader applies these schemas instead of inferring them, so a file with
an unexpected column type fails loudly at read time rather than silently
changing the meaning of a measure downstream.
"""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

FLAG_COLUMNS = ("has_twitch", "has_youtube", "has_email", "has_bluesky", "has_instagram")


def _flags():
    return [StructField(name, IntegerType(), True) for name in FLAG_COLUMNS]


POINTS_TXN = StructType(
    [
        StructField("txn_id", StringType(), True),
        StructField("customer_id", StringType(), True),
        StructField("points", LongType(), True),
        StructField("created_at", StringType(), True),
        StructField("source_system", StringType(), True),
        StructField("ingested_at", TimestampNTZType(), True),
    ]
)

TXN_LINES = StructType(
    [
        StructField("line_id", LongType(), True),
        StructField("txn_id", StringType(), True),
        StructField("product_id", StringType(), True),
        StructField("quantity", LongType(), True),
        StructField("unit_value", DoubleType(), True),
    ]
)

MEMBERS = StructType(
    [
        StructField("customer_id", StringType(), True),
        StructField("stored_balance", LongType(), True),
        StructField("created_at", StringType(), True),
        StructField("updated_at", StringType(), True),
        *_flags(),
    ]
)

MEMBER_CHANGES = StructType(
    [
        StructField("change_id", LongType(), True),
        StructField("customer_id", StringType(), True),
        StructField("op", StringType(), True),
        StructField("changed_at", TimestampNTZType(), True),
        StructField("stored_balance", LongType(), True),
        *_flags(),
    ]
)

PRODUCTS = StructType(
    [
        StructField("product_id", StringType(), True),
        StructField("product_name", StringType(), True),
        StructField("product_description", StringType(), True),
        StructField("product_category", StringType(), True),
    ]
)

SHOP_LINES = StructType(
    [
        StructField("line_id", LongType(), True),
        StructField("txn_id", StringType(), True),
        StructField("customer_id", StringType(), True),
        StructField("product_id", StringType(), True),
        StructField("quantity", LongType(), True),
    ]
)

SOURCE_SCHEMAS = {
    "points_txn": POINTS_TXN,
    "txn_lines": TXN_LINES,
    "members": MEMBERS,
    "member_changes": MEMBER_CHANGES,
    "products": PRODUCTS,
}
