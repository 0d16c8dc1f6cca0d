"""Item recommendations: a task's share of the scores does not grow with the tables."""

from ledgerlens.operators.joins import deal_out
from ledgerlens.operators.redemptions import item_recommendations
from ledgerlens.sources.schemas import POINTS_TXN, PRODUCTS, SHOP_LINES, TXN_LINES


def test_more_rows_get_more_partitions(spark):
    rows = spark.range(10)
    assert deal_out(rows, "id", rows, rows, rows=5).rdd.getNumPartitions() == 5


def test_scores_are_added_up_where_the_customer_is(spark):
    # Made-up baskets: c1 and c2 redeemed items together, c3 has one of them only.
    baskets = [("c1", "t1", "ab"), ("c2", "t2", "abc"), ("c3", "t3", "a")]
    lines = [(10 * i + j, txn, who, item, 1) for i, (who, txn, items) in enumerate(baskets) for j, item in enumerate(items)]
    products = spark.createDataFrame([(p, p.upper(), None, None) for p in "abc"], PRODUCTS)
    found = item_recommendations(spark.createDataFrame([], POINTS_TXN), spark.createDataFrame([], TXN_LINES),
                                 spark.createDataFrame(lines, SHOP_LINES), products)
    assert sorted(map(tuple, found.collect())) == [("c1", 1, "c", "C", 2), ("c3", 1, "b", "B", 2), ("c3", 2, "c", "C", 1)]
    text = found._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in text.splitlines() if "Exchange hashpartitioning(customer_id" in line and ", product_id" in line]
