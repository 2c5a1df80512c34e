"""The star schema: customer and product dimensions and their summary facts.

Both facts aggregate before they join. Lines and payments are reduced per
order, orders per customer, lines per product; each aggregate holds one row
per key, so its join onto the dimension never fans out and a customer or
product with a huge share of the rows costs no more in the join than any
other (partial aggregation absorbs it before the shuffle).

Delivered means status equal to 'delivered' exactly; case and blanks count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar import schemas
from bazaar.functions.expressions import DELIVERED, age_in_years
from bazaar.operators.dedupe import lines_per_order, payments_per_order
from bazaar.operators.orders import (
    ORDER_STATUS_BUCKETS,
    PAYMENT_METHOD_BUCKETS,
    PAYMENT_STATUS_BUCKETS,
    order_line_totals,
    order_payment_counts,
)
from bazaar.operators.staging import delivered_orders

# ------------------------------------------------------------------ dimensions


def dim_customers(customers: DataFrame, as_of=None) -> DataFrame:
    """One row per customer with renamed attributes and age at ``as_of``."""
    return customers.select(
        F.col("customer_id").alias("customer_key"),
        F.col("first_name").alias("customer_first_name"),
        F.col("last_name").alias("customer_last_name"),
        F.col("gender").alias("customer_gender"),
        age_in_years("date_of_birth", as_of).alias("customer_age"),
        F.col("created_at").alias("customer_since_timestamp"),
    )


def dim_products(products: DataFrame) -> DataFrame:
    """One row per product; list price and cost as stored, NULLs kept."""
    return products.select(
        F.col("product_id").alias("product_key"),
        F.col("name").alias("product_name"),
        F.col("category").alias("product_category"),
        F.col("subcategory").alias("product_subcategory"),
        F.col("brand").alias("product_brand"),
        F.col("price").alias("product_list_price"),
        F.col("cost").alias("product_cost_at_source"),
    )


# ----------------------------------------------------------------------- joins


def orders_with_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Delivered orders with their distinct lines; orders without lines stay."""
    lines = lines_per_order(
        items.where(F.col("order_id").isNotNull()).select(
            "order_id", "order_item_id", "product_id", "quantity", "unit_price", "total_price"
        )
    )
    return delivered_orders(orders).select("order_id", "customer_id", "order_date").join(
        lines, "order_id", "left"
    )


def orders_with_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders of every status with their distinct payments; unpaid orders stay."""
    pays = payments_per_order(
        payments.where(F.col("order_id").isNotNull()).select(
            "order_id",
            "payment_id",
            "payment_method",
            "amount",
            F.col("status").alias("payment_status"),
            "payment_date",
        )
    )
    return orders.select("order_id", "customer_id", "status").join(pays, "order_id", "left").select(
        "order_id", "customer_id", "status", "payment_id", "payment_method", "amount", "payment_status", "payment_date"
    )


def delivered_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct lines of existing delivered orders (a semi join: no order columns)."""
    return counted_lines(items, orders).select(*[f.name for f in schemas.ORDER_ITEMS.fields])


def items_with_cost(items: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Delivered lines with the current cost of their product (NULL if unknown)."""
    lines = delivered_items(items, orders).select("order_item_id", "order_id", "product_id", "quantity")
    return lines.join(products.select("product_id", "cost"), "product_id", "left").select(
        "order_item_id", "order_id", "product_id", "quantity", "cost"
    )


def attach_measures(dim: DataFrame, measures: list[DataFrame], key: str, zero_fill: list[str]) -> DataFrame:
    """Left-join per-key aggregates onto a dimension, zero-filling named columns.

    Every dimension row is kept; columns not in ``zero_fill`` keep their NULLs.
    """
    out = dim
    for m in measures:
        out = out.join(m, key, "left")
    return out.select(
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) if c in zero_fill else F.col(c) for c in out.columns]
    )


# ---------------------------------------------------------- customer measures

SPEND_COLUMNS = ["total_amount_spent", "total_items_purchased", "first_order_completed_at", "last_order_completed_at"]
ORDER_COUNT_COLUMNS = ["num_orders", *ORDER_STATUS_BUCKETS]
PAYMENT_COUNT_COLUMNS = ["num_payments", *PAYMENT_METHOD_BUCKETS, *PAYMENT_STATUS_BUCKETS]


def order_facts(orders: DataFrame, items: DataFrame | None, payments: DataFrame | None) -> DataFrame:
    """Orders with their per-order line totals and payment counts attached."""
    out = orders.select("order_id", "customer_id", "order_date", "status")
    if items is not None:
        out = out.join(order_line_totals(items.where(F.col("order_id").isNotNull())), "order_id", "left")
    if payments is not None:
        out = out.join(order_payment_counts(payments), "order_id", "left")
    return out


def _spend_aggs(revenue_status: str):
    delivered = F.col("status") == F.lit(revenue_status)
    return [
        F.sum(F.when(delivered, F.col("line_revenue"))).cast(schemas.MONEY_SUM).alias("total_amount_spent"),
        F.coalesce(F.sum(F.when(delivered, F.col("line_count"))), F.lit(0)).cast("bigint").alias("total_items_purchased"),
        F.min(F.when(delivered, F.col("order_date"))).alias("first_order_completed_at"),
        F.max(F.when(delivered, F.col("order_date"))).alias("last_order_completed_at"),
    ]


def _order_count_aggs(status_buckets):
    return [F.count("*").alias("num_orders")] + [
        F.count_if(F.col("status") == F.lit(s)).alias(c) for c, s in status_buckets.items()
    ]


def _payment_aggs(columns):
    return [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in columns]


def customer_spend(orders: DataFrame, items: DataFrame, revenue_status: str = DELIVERED) -> DataFrame:
    """Per customer_id of delivered orders: line spend, lines, first and last order date."""
    facts = order_facts(delivered_orders(orders, revenue_status), items, None)
    return facts.groupBy("customer_id").agg(*_spend_aggs(revenue_status))


def customer_order_counts(orders: DataFrame, status_buckets=None) -> DataFrame:
    """Per customer_id on orders: all orders and orders per status bucket.

    order_id is a key, so plain conditional counts equal the distinct counts.
    """
    status_buckets = ORDER_STATUS_BUCKETS if status_buckets is None else status_buckets
    return orders.groupBy("customer_id").agg(*_order_count_aggs(status_buckets))


def customer_payment_counts(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per customer_id on orders: distinct payments of their orders, by bucket."""
    facts = order_facts(orders, None, payments)
    return facts.groupBy("customer_id").agg(*_payment_aggs(PAYMENT_COUNT_COLUMNS))


def customer_measures(orders: DataFrame, items: DataFrame, payments: DataFrame, revenue_status: str = DELIVERED):
    """Spend, order counts and payment counts per customer_id, in one aggregation."""
    facts = order_facts(orders, items, payments)
    return facts.groupBy("customer_id").agg(
        *_spend_aggs(revenue_status),
        *_order_count_aggs(ORDER_STATUS_BUCKETS),
        *_payment_aggs(PAYMENT_COUNT_COLUMNS),
    )


FCT_CUSTOMER_COLUMNS = ["customer_key", *SPEND_COLUMNS, *ORDER_COUNT_COLUMNS, *PAYMENT_COUNT_COLUMNS]


def fct_customer_summary(
    dim: DataFrame, orders: DataFrame, items: DataFrame, payments: DataFrame, revenue_status: str = DELIVERED
) -> DataFrame:
    """One row per dimension customer with 15 measures, zero-filled except the dates.

    Orders of unknown or NULL customers find no dimension row and count nowhere.
    """
    measures = customer_measures(orders, items, payments, revenue_status).withColumnRenamed(
        "customer_id", "customer_key"
    )
    zero = [c for c in FCT_CUSTOMER_COLUMNS[1:] if not c.endswith("_completed_at")]
    out = attach_measures(dim.select("customer_key"), [measures], "customer_key", zero)
    return out.select(
        F.col("customer_key").cast("bigint"),
        F.col("total_amount_spent").cast(schemas.MONEY_SUM),
        *[F.col(c).cast("bigint") if c not in SPEND_COLUMNS[2:] else F.col(c) for c in FCT_CUSTOMER_COLUMNS[2:]],
    )


# ----------------------------------------------------------- product measures


def counted_lines(items: DataFrame, orders: DataFrame, revenue_status: str = DELIVERED) -> DataFrame:
    """Distinct lines whose order exists with the revenue status.

    Repeats go first, dealt out by both ids. Nothing after the join then needs the
    lines of one order together, so adaptive execution can split an order that
    holds a large share of them.
    """
    ids = delivered_orders(orders, revenue_status).select("order_id")
    return items.dropDuplicates(["order_id", "order_item_id"]).join(ids, "order_id", "left_semi")


def product_sales(items: DataFrame, orders: DataFrame, revenue_status: str = DELIVERED) -> DataFrame:
    """Per product_id of counted lines: sales, units, distinct orders, mean unit price.

    The mean is the exact decimal sum over the count of non-NULL prices, as a
    double; it is unweighted by quantity.
    """
    lines = counted_lines(items, orders, revenue_status)
    return lines.groupBy("product_id").agg(
        F.sum("total_price").cast(schemas.MONEY_SUM).alias("sales_amount"),
        F.sum("quantity").cast("bigint").alias("total_units_sold"),
        F.count_distinct("order_id").alias("num_orders"),
        (F.sum("unit_price").cast("double") / F.count("unit_price")).alias("avg_selling_price"),
    )


def product_cogs(items: DataFrame, products: DataFrame, orders: DataFrame, revenue_status: str = DELIVERED) -> DataFrame:
    """Per product_id of counted lines: quantity times current cost, summed.

    Cost is a per-product constant, so the sum equals cost times units. Units
    are aggregated per product first and the catalogue is joined to that one
    row per product, instead of joining every line to the catalogue.
    """
    units = counted_lines(items, orders, revenue_status).groupBy("product_id").agg(F.sum("quantity").alias("_units"))
    return units.join(products.select("product_id", "cost"), "product_id", "left").select(
        "product_id", (F.col("cost") * F.col("_units")).cast(schemas.MONEY_SUM).alias("cost_of_goods_sold")
    )


FCT_PRODUCT_COLUMNS = [
    "product_key",
    "sales_amount",
    "total_units_sold",
    "num_orders",
    "avg_selling_price",
    "cost_of_goods_sold",
    "profit_amount",
]


def fct_product_summary(
    dim: DataFrame, items: DataFrame, orders: DataFrame, revenue_status: str = DELIVERED
) -> DataFrame:
    """One row per dimension product: sales, units, orders, mean price, cost of goods, profit.

    Sales and cost of goods come from one pass over the counted lines; cost of
    goods uses the dimension's current cost (0 when NULL), so repricing
    restates past profit.
    """
    sales = product_sales(items, orders, revenue_status).withColumnRenamed("product_id", "product_key")
    joined = dim.select("product_key", "product_cost_at_source").join(sales, "product_key", "left")
    sales_amount = F.coalesce(F.col("sales_amount"), F.lit(0)).cast(schemas.MONEY_SUM)
    cogs = F.coalesce(F.col("product_cost_at_source") * F.col("total_units_sold"), F.lit(0)).cast(schemas.MONEY_SUM)
    return joined.select(
        F.col("product_key").cast("bigint"),
        sales_amount.alias("sales_amount"),
        F.coalesce(F.col("total_units_sold"), F.lit(0)).cast("bigint").alias("total_units_sold"),
        F.coalesce(F.col("num_orders"), F.lit(0)).cast("bigint").alias("num_orders"),
        F.col("avg_selling_price"),
        cogs.alias("cost_of_goods_sold"),
        (sales_amount - cogs).cast(schemas.MONEY_SUM).alias("profit_amount"),
    )
