"""Redeemed items and unspent points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.operators.joins import broadcast_if_small, deal_out
from ledgerlens.operators.ledger import dedup_ledger, ledger_sql_ctes


def redeemed_items(raw_ledger: DataFrame, txn_lines: DataFrame, shop_lines: DataFrame, products: DataFrame) -> DataFrame:
    """``txn_id``, ``customer_id`` and ``product_id`` of every redeemed line of a catalogue item."""
    redeemed = dedup_ledger(raw_ledger).where("points < 0").select("txn_id", "customer_id")
    lines = txn_lines.select("txn_id", "product_id").join(redeemed, "txn_id").select("txn_id", "customer_id", "product_id") \
        .union(shop_lines.select("txn_id", "customer_id", "product_id"))
    return lines.join(products.select("product_id"), "product_id", "left_semi")


def _pair_counts(items: DataFrame) -> DataFrame:
    """How many transactions hold both ``product_a`` and ``product_b``, the smaller id first.

    Each transaction is first reduced to its different items, so it holds at
    most the catalogue; pairs are counted before they are shuffled.
    """
    baskets = items.groupBy("txn_id").agg(F.sort_array(F.collect_set("product_id")).alias("items"))
    return baskets.select(F.posexplode("items").alias("place", "product_a"), "items") \
        .select("product_a", F.explode(F.expr("slice(items, place + 2, size(items))")).alias("product_b")) \
        .groupBy("product_a", "product_b").agg(F.count("*").alias("txn_count"))


def basket_pairs(raw_ledger: DataFrame, txn_lines: DataFrame, shop_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs of catalogue items and the number of transactions that redeemed both."""
    pairs = _pair_counts(redeemed_items(raw_ledger, txn_lines, shop_lines, products))
    names = products.select("product_id", "product_name")
    for side in ("a", "b"):
        pairs = pairs.join(names.toDF(f"product_{side}", f"name_{side}"), f"product_{side}")
    return pairs.select("product_a", "product_b", "name_a", "name_b", "txn_count")


def item_recommendations(raw_ledger: DataFrame, txn_lines: DataFrame, shop_lines: DataFrame, products: DataFrame,
                         per_customer: int = 5) -> DataFrame:
    """The items most often redeemed together with a customer's own that the customer does not have yet.

    An item's score is the number of transactions that hold it and one of the
    customer's items, summed over these. Ties go to the smaller id. A customer
    has at most one row per catalogue item here, however much was redeemed.
    Customers are dealt out before their items are joined to the pairs, so each
    one's scores are added up and ranked in one place.
    """
    items = redeemed_items(raw_ledger, txn_lines, shop_lines, products)
    pairs = _pair_counts(items)
    both_ways = pairs.union(pairs.select("product_b", "product_a", "txn_count")).toDF("own", "product_id", "score")
    owned = items.where("customer_id IS NOT NULL").select("customer_id", F.col("product_id").alias("own")).distinct()
    # Each item is paired with itself too: owned items take part with a mark instead of being removed by another join.
    itself = products.select("product_id", "product_id", F.lit(0), F.lit(True))
    partners = both_ways.withColumn("has", F.lit(False)).union(itself)
    scores = deal_out(owned, "customer_id", txn_lines, shop_lines).join(broadcast_if_small(partners), "own") \
        .groupBy("customer_id", "product_id").agg(F.sum("score").alias("score"), F.max("has").alias("has"))
    best = Window.partitionBy("customer_id").orderBy(F.col("score").desc(), "product_id")
    return scores.where("NOT has").withColumn("rec_rank", F.row_number().over(best)).where(F.col("rec_rank") <= per_customer) \
        .join(broadcast_if_small(products.select("product_id", "product_name")), "product_id") \
        .select("customer_id", "rec_rank", "product_id", "product_name", "score")


def points_ageing(ledger: DataFrame) -> DataFrame:
    """Unspent points per customer and month of earning, the oldest points spent first.

    Points without a date count as the oldest. The window runs over one row per
    customer and month.
    """
    months = ledger.where("customer_id IS NOT NULL").groupBy("customer_id", F.trunc("event_date", "month").alias("earned_month")).agg(
        F.sum(F.greatest("points", F.lit(0))).alias("earned"), F.sum(F.least("points", F.lit(0))).alias("spent"))
    customer = Window.partitionBy("customer_id")
    oldest = customer.orderBy(F.col("earned_month").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    left = F.least(F.col("earned"), F.sum("earned").over(oldest) + F.sum("spent").over(customer))
    return months.withColumn("points_left", left).where("points_left > 0").select("customer_id", "earned_month", "points_left")


REDEMPTION_BASKET_PAIRS_SQL = f"""WITH {ledger_sql_ctes()},
items AS (
  SELECT txn_id, product_id FROM txn_lines WHERE txn_id IN (SELECT txn_id FROM ledger_n WHERE points < 0)
  UNION SELECT txn_id, product_id FROM shop_lines)
SELECT a.product_id AS product_a, b.product_id AS product_b, p.product_name AS name_a, q.product_name AS name_b,
       count(DISTINCT a.txn_id) AS txn_count
FROM items a JOIN items b ON a.txn_id = b.txn_id AND a.product_id < b.product_id
JOIN products p ON p.product_id = a.product_id JOIN products q ON q.product_id = b.product_id
GROUP BY ALL"""

POINTS_AGEING_SQL = f"""WITH {ledger_sql_ctes()},
spent AS (SELECT customer_id, coalesce(-sum(points) FILTER (points < 0), 0) AS spent FROM ledger_n GROUP BY ALL),
earned AS (SELECT customer_id, CAST(date_trunc('month', event_date) AS DATE) AS earned_month, sum(points) AS earned
           FROM ledger_n WHERE points > 0 GROUP BY ALL),
ages AS (SELECT e.*, spent, sum(earned) OVER (PARTITION BY e.customer_id ORDER BY earned_month NULLS FIRST) AS so_far
         FROM earned e JOIN spent USING (customer_id))
SELECT customer_id, earned_month, CAST(least(earned, so_far - spent) AS BIGINT) AS points_left
FROM ages WHERE so_far > spent"""

ITEM_RECOMMENDATIONS_SQL = f"""WITH {ledger_sql_ctes()},
items AS (
  SELECT txn_id, l.customer_id, product_id FROM txn_lines JOIN ledger_n l USING (txn_id) WHERE l.points < 0
  UNION SELECT txn_id, customer_id, product_id FROM shop_lines),
known AS (SELECT i.*, product_name FROM items i JOIN products USING (product_id)),
pairs AS (SELECT a.product_id AS own, b.product_id, b.product_name, count(DISTINCT a.txn_id) AS n
          FROM known a JOIN known b ON a.txn_id = b.txn_id AND a.product_id <> b.product_id GROUP BY ALL),
owned AS (SELECT DISTINCT customer_id, product_id AS own FROM known WHERE customer_id IS NOT NULL),
scores AS (SELECT customer_id, product_id, product_name, CAST(sum(n) AS BIGINT) AS score FROM owned JOIN pairs USING (own)
           WHERE (customer_id, product_id) NOT IN (SELECT customer_id, own FROM owned) GROUP BY ALL)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS INTEGER) AS rec_rank,
       product_id, product_name, score
FROM scores QUALIFY rec_rank <= 5"""
