"""Staging models and the order filters.

Staging only selects columns: it does not cast, clean, filter or deduplicate,
so a staged table equals its source row for row. Published as views, staged
models cost nothing until a mart reads them, and Catalyst prunes the columns
a mart does not use straight into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar import schemas
from bazaar.functions.expressions import DELIVERED, OPEN_STATUSES


def _select(df: DataFrame, schema) -> DataFrame:
    return df.select(*[f.name for f in schema.fields])


def stg_customers(customers: DataFrame) -> DataFrame:
    return _select(customers, schemas.CUSTOMERS)


def stg_products(products: DataFrame) -> DataFrame:
    return _select(products, schemas.PRODUCTS)


def stg_orders(orders: DataFrame) -> DataFrame:
    return _select(orders, schemas.ORDERS)


def stg_order_items(items: DataFrame) -> DataFrame:
    return _select(items, schemas.ORDER_ITEMS)


def stg_payments(payments: DataFrame) -> DataFrame:
    return _select(payments, schemas.PAYMENTS)


def stg_dropoff_locations(seed: DataFrame) -> DataFrame:
    return seed.select("id", "name", "latitude", "longitude")


STAGING = {
    "stg__customers": ("shop_customers", stg_customers),
    "stg__products": ("shop_products", stg_products),
    "stg__orders": ("shop_orders", stg_orders),
    "stg__order_items": ("shop_order_items", stg_order_items),
    "stg__payments": ("shop_payments", stg_payments),
    "stg__dropoff_locations": ("dropoff_locations", stg_dropoff_locations),
}


def delivered_orders(orders: DataFrame, revenue_status: str = DELIVERED) -> DataFrame:
    """Orders that count as revenue: status equal to ``revenue_status`` exactly.

    The equality is pushed into the Parquet scan as a row-group filter.
    """
    return orders.where(F.col("status") == F.lit(revenue_status))


def open_orders(orders: DataFrame, statuses=OPEN_STATUSES) -> DataFrame:
    """Orders still in progress (pending, confirmed or shipped, exactly)."""
    return orders.where(F.col("status").isin(*statuses))
