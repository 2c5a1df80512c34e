"""Products bought together, exact without listing every pair of a huge order.

An order of n products holds n (n - 1) / 2 pairs, so a single bulk order of
100,000 products would give five billion rows, nearly all of them pairs seen once.
A pair that counts needs ``least_orders`` orders, though:

- products in fewer delivered orders can't be in such a pair and go first;
- orders of up to ``SMALL_ORDER`` products list their pairs, which is a bounded
  number of rows for each;
- pairs met there are looked up in the larger orders;
- any other pair needs ``least_orders`` large orders, so within large orders only
  products that several of them share are paired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SMALL_ORDER = 100


def _pairs(lines: DataFrame) -> DataFrame:
    """(order_id, a, b) for every two products of an order, the smaller id first."""
    return lines.withColumnRenamed("product_id", "a").join(lines.withColumnRenamed("product_id", "b"), "order_id").where("a < b")


def bought_together(lines: DataFrame, least_orders: int = 3, small_order: int = SMALL_ORDER) -> DataFrame:
    """(product_a, product_b, orders_together, orders_a, confidence) for pairs in at least ``least_orders`` orders.

    ``lines`` has (order_id, product_id). A product counts once for each order. NULL
    ids are ignored.
    """
    bought = lines.select("order_id", "product_id").where("order_id IS NOT NULL AND product_id IS NOT NULL").distinct()
    orders_of = bought.groupBy("product_id").agg(F.count("*").alias("orders_a"))
    frequent = bought.join(orders_of.where(F.col("orders_a") >= least_orders), "product_id").drop("orders_a")
    sizes = frequent.groupBy("order_id").agg(F.count("*").alias("n")).where("n > 1")
    sized = frequent.join(sizes, "order_id")
    small, large = sized.where(F.col("n") <= small_order).drop("n"), sized.where(F.col("n") > small_order).drop("n")

    met = _pairs(small).groupBy("a", "b").agg(F.count("*").alias("n"))
    large_a, large_b = large.withColumnRenamed("product_id", "a"), large.withColumnRenamed("product_id", "b")
    looked_up = met.select("a", "b").join(large_a, "a").join(large_b, ["order_id", "b"], "left_semi").groupBy("a", "b").agg(F.count("*").alias("n"))
    shared = large.groupBy("product_id").agg(F.count("*").alias("n")).where(F.col("n") >= least_orders).select("product_id")
    only_large = _pairs(large.join(shared, "product_id")).groupBy("a", "b").agg(F.count("*").alias("n")).join(met, ["a", "b"], "left_anti")

    together = met.unionByName(looked_up).unionByName(only_large).groupBy("a", "b").agg(F.sum("n").alias("orders_together"))
    return together.where(F.col("orders_together") >= least_orders).join(orders_of.withColumnRenamed("product_id", "a"), "a").select(
        F.col("a").alias("product_a"), F.col("b").alias("product_b"), "orders_together", "orders_a", (F.col("orders_together") / F.col("orders_a")).alias("confidence")
    )
