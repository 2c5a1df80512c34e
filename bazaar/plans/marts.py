"""Jobs that build the marts from the landed sources.

Each job takes the Spark session and the folder holding the landed tables
(``<source_dir>/<table>.parquet``) and returns a DataFrame. Jobs whose mart
is a stored table write it to a new version folder in the workspace, publish it
under the mart's name and return the table as written. Readers get the latest
complete version from ``current_table(spark, "marts", name)``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar import schemas
from bazaar.operators import marts as m
from bazaar.operators import staging as stg
from bazaar.plans.common import load
from bazaar.session import ensure_checkpoint_dir
from bazaar.sources.io import materialize_table, materialize_view, new_run_dir
from bazaar.sources.published import publish

# The fixed date at which customer ages are reported.
AGE_AS_OF = dt.date(2025, 2, 28)


MART_KEYS = {"dim_customers": "customer_key", "dim_products": "product_key", "fct_customer_summary": "customer_key", "fct_product_summary": "product_key"}


def publish_mart(spark: SparkSession, name: str, mart: DataFrame) -> DataFrame:
    """Store a mart as a new version and make it the one that readers find under ``name``."""
    ensure_checkpoint_dir(spark)
    path = f"{new_run_dir(spark, 'marts')}/{name}"
    written = materialize_table(mart, path)
    publish(spark, "marts", {name: [path]})
    return written


def fct_customer_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flagship fact: spend, order and payment counts per customer, stored."""
    customers, orders, items, payments = load(
        spark, source_dir, "shop_customers", "shop_orders", "shop_order_items", "shop_payments"
    )
    dim = m.dim_customers(stg.stg_customers(customers), AGE_AS_OF)
    fact = m.fct_customer_summary(dim, stg.stg_orders(orders), stg.stg_order_items(items), stg.stg_payments(payments))
    return publish_mart(spark, "fct_customer_summary", fact)


def product_fact(products: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    return m.fct_product_summary(m.dim_products(stg.stg_products(products)), stg.stg_order_items(items), stg.stg_orders(orders))


def fct_product_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product fact: delivered sales, units, orders, mean price, cost of goods, profit."""
    return publish_mart(spark, "fct_product_summary", product_fact(*load(spark, source_dir, "shop_products", "shop_orders", "shop_order_items")))


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    (customers,) = load(spark, source_dir, "shop_customers")
    return publish_mart(spark, "dim_customers", m.dim_customers(stg.stg_customers(customers), AGE_AS_OF))


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    (products,) = load(spark, source_dir, "shop_products")
    return publish_mart(spark, "dim_products", m.dim_products(stg.stg_products(products)))


def customer_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    orders, items = load(spark, source_dir, "shop_orders", "shop_order_items")
    return m.customer_spend(orders, items)


def customer_order_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    (orders,) = load(spark, source_dir, "shop_orders")
    return m.customer_order_counts(orders)


def customer_payment_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    orders, payments = load(spark, source_dir, "shop_orders", "shop_payments")
    return m.customer_payment_counts(orders, payments)


def product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    orders, items = load(spark, source_dir, "shop_orders", "shop_order_items")
    return m.product_sales(items, orders)


def product_cogs(spark: SparkSession, source_dir: str) -> DataFrame:
    orders, items, products = load(spark, source_dir, "shop_orders", "shop_order_items", "shop_products")
    return m.product_cogs(items, products, orders)


def customer_ages(spark: SparkSession, source_dir: str) -> DataFrame:
    from bazaar.functions.expressions import age_in_years

    (customers,) = load(spark, source_dir, "shop_customers")
    return customers.select("customer_id", "date_of_birth", age_in_years("date_of_birth", AGE_AS_OF).alias("age"))


def delivered_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    (orders,) = load(spark, source_dir, "shop_orders")
    return stg.delivered_orders(orders)


def open_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    (orders,) = load(spark, source_dir, "shop_orders")
    return stg.open_orders(orders)


def orders_with_items(spark: SparkSession, source_dir: str) -> DataFrame:
    orders, items = load(spark, source_dir, "shop_orders", "shop_order_items")
    return m.orders_with_items(orders, items)


def orders_with_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    orders, payments = load(spark, source_dir, "shop_orders", "shop_payments")
    return m.orders_with_payments(orders, payments)


def delivered_items(spark: SparkSession, source_dir: str) -> DataFrame:
    orders, items = load(spark, source_dir, "shop_orders", "shop_order_items")
    return m.delivered_items(items, orders)


def items_with_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    orders, items, products = load(spark, source_dir, "shop_orders", "shop_order_items", "shop_products")
    return m.items_with_cost(items, products, orders)


def source_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The five landed source tables by name."""
    return dict(zip(schemas.SOURCES, load(spark, source_dir, *schemas.SOURCES)))


def build_star_schema(spark: SparkSession, sources: dict[str, DataFrame], run_dir: str, as_of=AGE_AS_OF) -> dict[str, DataFrame]:
    """Stage every source as a view, then write both dimensions and both facts.

    The facts read the dimensions back from their written tables, the way the
    marts depend on one another. Returns the four written tables.
    """
    for view, (table, select) in stg.STAGING.items():
        if table in sources:
            materialize_view(select(sources[table]), view)
    dim_c = materialize_table(m.dim_customers(spark.table("stg__customers"), as_of), f"{run_dir}/dim_customers")
    dim_p = materialize_table(m.dim_products(spark.table("stg__products")), f"{run_dir}/dim_products")
    fct_c = materialize_table(
        m.fct_customer_summary(dim_c, spark.table("stg__orders"), spark.table("stg__order_items"), spark.table("stg__payments")),
        f"{run_dir}/fct_customer_summary",
    )
    fct_p = materialize_table(
        m.fct_product_summary(dim_p, spark.table("stg__order_items"), spark.table("stg__orders")),
        f"{run_dir}/fct_product_summary",
    )
    return {"dim_customers": dim_c, "dim_products": dim_p, "fct_customer_summary": fct_c, "fct_product_summary": fct_p}


def publish_star_schema(spark: SparkSession, sources: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Build all four marts in a new folder and publish them together once all are complete."""
    ensure_checkpoint_dir(spark)
    run = new_run_dir(spark, "marts")
    tables = build_star_schema(spark, sources, run)
    publish(spark, "marts", {name: [f"{run}/{name}"] for name in MART_KEYS})
    return tables


def build_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the star schema in full and make it the current one; rows per mart."""
    tables = publish_star_schema(spark, source_tables(spark, source_dir))
    counts = [
        tables[name].agg(F.count("*").alias("row_count")).select(F.lit(name).alias("mart_name"), "row_count")
        for name in MART_KEYS
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# Reference SQL (DuckDB) over tables registered under their landed names.
DIM_CUSTOMERS_SQL = """
SELECT customer_id AS customer_key, first_name AS customer_first_name, last_name AS customer_last_name,
  gender AS customer_gender, CAST(date_part('year', age(DATE '2025-02-28', date_of_birth)) AS INTEGER) AS customer_age,
  created_at AS customer_since_timestamp
FROM shop_customers
"""

DIM_PRODUCTS_SQL = """
SELECT product_id AS product_key, name AS product_name, category AS product_category,
  subcategory AS product_subcategory, brand AS product_brand, price AS product_list_price,
  cost AS product_cost_at_source
FROM shop_products
"""

CUSTOMER_ORDER_COUNTS_SQL = """
SELECT customer_id, COUNT(*) AS num_orders,
  COUNT(*) FILTER (WHERE status = 'shipped') AS num_orders_shipped,
  COUNT(*) FILTER (WHERE status = 'delivered') AS num_orders_delivered,
  COUNT(*) FILTER (WHERE status = 'pending') AS num_orders_pending,
  COUNT(*) FILTER (WHERE status = 'cancelled') AS num_orders_cancelled,
  COUNT(*) FILTER (WHERE status = 'returned') AS num_orders_returned
FROM shop_orders GROUP BY customer_id
"""

PRODUCT_SALES_SQL = """
WITH lines AS (
  SELECT DISTINCT i.* FROM shop_order_items i JOIN shop_orders o ON i.order_id = o.order_id
  WHERE o.status = 'delivered')
SELECT product_id, CAST(SUM(total_price) AS DECIMAL(38,2)) AS sales_amount,
  CAST(SUM(quantity) AS BIGINT) AS total_units_sold, COUNT(DISTINCT order_id) AS num_orders,
  AVG(unit_price)::DOUBLE AS avg_selling_price
FROM lines GROUP BY product_id
"""

PRODUCT_COGS_SQL = """
WITH lines AS (
  SELECT DISTINCT i.* FROM shop_order_items i JOIN shop_orders o ON i.order_id = o.order_id
  WHERE o.status = 'delivered')
SELECT l.product_id, CAST(SUM(l.quantity * p.cost) AS DECIMAL(38,2)) AS cost_of_goods_sold
FROM lines l LEFT JOIN shop_products p ON l.product_id = p.product_id GROUP BY l.product_id
"""

CUSTOMER_AGES_SQL = """
SELECT customer_id, date_of_birth,
  CAST(date_part('year', age(DATE '2025-02-28', date_of_birth)) AS INTEGER) AS age
FROM shop_customers
"""

DELIVERED_ORDERS_SQL = "SELECT * FROM shop_orders WHERE status = 'delivered'"
OPEN_ORDERS_SQL = "SELECT * FROM shop_orders WHERE status IN ('pending', 'confirmed', 'shipped')"

ORDERS_WITH_ITEMS_SQL = """
WITH items AS (SELECT DISTINCT * FROM shop_order_items WHERE order_id IS NOT NULL)
SELECT o.order_id, o.customer_id, o.order_date, i.order_item_id, i.product_id, i.quantity, i.unit_price, i.total_price
FROM shop_orders o LEFT JOIN items i ON o.order_id = i.order_id WHERE o.status = 'delivered'
"""

ORDERS_WITH_PAYMENTS_SQL = """
WITH pays AS (SELECT DISTINCT * FROM shop_payments WHERE order_id IS NOT NULL)
SELECT o.order_id, o.customer_id, o.status, p.payment_id, p.payment_method, p.amount,
  p.status AS payment_status, p.payment_date
FROM shop_orders o LEFT JOIN pays p ON o.order_id = p.order_id
"""

DELIVERED_ITEMS_SQL = """
SELECT DISTINCT i.* FROM shop_order_items i
WHERE i.order_id IN (SELECT order_id FROM shop_orders WHERE status = 'delivered')
"""

ITEMS_WITH_COST_SQL = """
WITH lines AS (
  SELECT DISTINCT i.* FROM shop_order_items i
  WHERE i.order_id IN (SELECT order_id FROM shop_orders WHERE status = 'delivered'))
SELECT l.order_item_id, l.order_id, l.product_id, l.quantity, p.cost
FROM lines l LEFT JOIN shop_products p ON l.product_id = p.product_id
"""

