"""Products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.operators.reconcile import LINE_NUMBER
from storeledger.session import cut_lineage


def cross_sell_pairs(lines: DataFrame) -> DataFrame:
    """Pairs of products that share an order, with the orders of both and of each,
    and ``lift``: how many times more often they meet than by chance.

    An order's lines share their id up to the line number. A product counts once
    per order. Only products of the same order are paired, and pairs are counted
    before they are shuffled.
    """
    order = F.regexp_replace("order_id", LINE_NUMBER, "")
    sold = lines.where("product_code is not null").select(order.alias("order_no"), "product_code")
    items = cut_lineage(sold.distinct())
    orders = items.agg(F.count_distinct("order_no")).first()[0]
    pairs = (
        items.withColumnRenamed("product_code", "product_a")
        .join(items.withColumnRenamed("product_code", "product_b"), "order_no")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    )
    each = items.groupBy("product_code").agg(F.count(F.lit(1)).alias("_orders"))
    for side in ("a", "b"):
        pairs = pairs.join(each.select(F.col("product_code").alias(f"product_{side}"),
                                       F.col("_orders").alias(f"orders_{side}")), f"product_{side}")
    by_chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                        (F.col("orders_together").cast("double") * orders / by_chance).alias("lift"))
