"""Jobs that rebuild published marts and report what changed for their readers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar import schemas
from bazaar.operators import changes as ch
from bazaar.operators import marts as m
from bazaar.operators import staging as stg
from bazaar.operators.versions import difference
from bazaar.plans.changes import STATE_TABLES, replay
from bazaar.plans.changes import reprice_products as repriced_values
from bazaar.plans.common import load, store
from bazaar.plans.marts import MART_KEYS, product_fact, publish_mart, publish_star_schema, source_tables
from bazaar.sources.published import current_table

# Follows from sales and lines, so it never changes alone.
FOLLOWS = ("avg_selling_price",)


def _read_marts(spark: SparkSession) -> dict[str, DataFrame]:
    """What readers find under each mart's name now."""
    return {name: current_table(spark, "marts", name) for name in MART_KEYS}


def _differences(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    parts = [difference(before[name], after[name], key, FOLLOWS).select(F.lit(name).alias("mart_name"), "*") for name, key in MART_KEYS.items()]
    return reduce(DataFrame.unionByName, parts)


def refresh_published_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish all marts, apply every change batch, publish them again, and count what changed.

    Order lines and payments have no change feed and stay as they are. A version
    that readers are using is never touched; they find the new one by name.
    """
    sources = source_tables(spark, source_dir)
    publish_star_schema(spark, sources)
    before = _read_marts(spark)
    run = replay(spark, source_dir)
    publish_star_schema(spark, sources | {t: run.state(spark, t) for t in STATE_TABLES})
    return _differences(before, _read_marts(spark))


def publish_repricing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Take the proposed repricing live in both product marts, and count what changed in all four.

    The product marts are rebuilt one by one and replace their own published
    version. The customer marts are left alone.
    """
    publish_star_schema(spark, source_tables(spark, source_dir))
    before = _read_marts(spark)
    products, orders, items = load(spark, source_dir, "shop_products", "shop_orders", "shop_order_items")
    repriced = store(spark, ch.patch_table(products, repriced_values(spark, source_dir), "product_id", ("price", "cost")), "repriced", "products")
    publish_mart(spark, "dim_products", m.dim_products(stg.stg_products(repriced)))
    publish_mart(spark, "fct_product_summary", product_fact(repriced, orders, items))
    rebuilt = F.col("mart_name").isin("dim_products", "fct_product_summary").alias("rebuilt")
    return _differences(before, _read_marts(spark)).select("mart_name", rebuilt, F.col("rows_after").alias("row_count"), "rows_changed")


class LostRevenueError(RuntimeError):
    """A summary fact does not hold the revenue that the sources give it."""


def delivered_revenue_by_fact(customers: DataFrame, products: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Lines and revenue of delivered orders, by whether their customer and their product exist.

    Whether the customer exists is settled per order, so no line is sent to its customer.
    """
    known_customers = customers.select("customer_id", F.lit(True).alias("_customer"))
    known_products = products.select("product_id", F.lit(True).alias("_product"))
    owned = stg.delivered_orders(orders).select("order_id", "customer_id").join(known_customers, "customer_id", "left")
    lines = m.counted_lines(items, orders).join(owned.select("order_id", F.col("_customer").isNotNull().alias("in_customer_fact")), "order_id")
    sold = lines.groupBy("product_id", "in_customer_fact").agg(F.count("*").alias("lines"), F.sum("total_price").alias("revenue"))
    marked = sold.join(known_products, "product_id", "left")
    return marked.groupBy("in_customer_fact", F.col("_product").isNotNull().alias("in_product_fact")).agg(
        F.sum("lines").alias("lines"), F.sum("revenue").cast(schemas.MONEY_SUM).alias("revenue")
    )


def reconcile_mart_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered revenue by whether the customer fact and the product fact contain it.

    Fails if the total of either fact differs from the revenue it should contain. The
    stored audit holds both sides; one job works them out, so that they share scans and
    distinct lines.
    """
    customers, products, orders, items, payments = source_tables(spark, source_dir).values()
    facts = {
        "in_customer_fact": m.fct_customer_summary(m.dim_customers(customers), orders, items, payments).agg(F.sum("total_amount_spent").alias("revenue")),
        "in_product_fact": product_fact(products, orders, items).agg(F.sum("sales_amount").alias("revenue")),
    }
    both = delivered_revenue_by_fact(customers, products, orders, items).withColumn("total_of", F.lit(None).cast("string"))
    for side, fact in facts.items():
        both = both.unionByName(fact.withColumn("total_of", F.lit(side)), allowMissingColumns=True)
    audit = store(spark, both, "audits", "mart_revenue")

    rows = audit.collect()
    for side in facts:
        expected = sum(r.revenue for r in rows if r.total_of is None and r[side])
        found = sum(r.revenue or 0 for r in rows if r.total_of == side)
        if expected != found:
            raise LostRevenueError(f"{side}: the fact holds {found}, the sources give it {expected}")
    return audit.where("total_of IS NULL").drop("total_of")


# Reference SQL (DuckDB) over tables registered under their landed names.
RECONCILE_MART_REVENUE_SQL = """
SELECT COALESCE(o.customer_id IN (SELECT customer_id FROM shop_customers), false) AS in_customer_fact,
  COALESCE(i.product_id IN (SELECT product_id FROM shop_products), false) AS in_product_fact,
  COUNT(*) AS lines, SUM(i.total_price) AS revenue
FROM (SELECT DISTINCT * FROM shop_order_items) i JOIN shop_orders o ON i.order_id = o.order_id
WHERE o.status = 'delivered' GROUP BY ALL
"""
