"""Declared types of the shop's source tables, seed and change feeds.

Ids are bigint, money decimal(10,2), weights decimal(5,2), coordinates
decimal(10,6) and timestamps carry no zone. Every column except the key is
nullable: foreign keys are not enforced, so operators cope with orphans.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
WEIGHT = T.DecimalType(5, 2)
COORD = T.DecimalType(10, 6)
RATE = T.DecimalType(4, 2)
# Sums of money and of quantity times cost are reported at full precision.
MONEY_SUM = T.DecimalType(38, 2)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CUSTOMERS = _schema(
    ("customer_id", T.LongType()),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
    ("email", T.StringType()),
    ("phone", T.StringType()),
    ("date_of_birth", T.DateType()),
    ("gender", T.StringType()),
    ("created_at", TS),
    ("updated_at", TS),
)

PRODUCTS = _schema(
    ("product_id", T.LongType()),
    ("name", T.StringType()),
    ("category", T.StringType()),
    ("subcategory", T.StringType()),
    ("brand", T.StringType()),
    ("price", MONEY),
    ("cost", MONEY),
    ("weight_kg", WEIGHT),
    ("created_at", TS),
)

ORDERS = _schema(
    ("order_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("order_date", TS),
    ("status", T.StringType()),
    ("total_amount", MONEY),
    ("shipping_cost", MONEY),
    ("discount_amount", MONEY),
    ("shipping_address_id", T.IntegerType()),
    ("created_at", TS),
    ("updated_at", TS),
)

ORDER_ITEMS = _schema(
    ("order_item_id", T.LongType()),
    ("order_id", T.LongType()),
    ("product_id", T.LongType()),
    ("quantity", T.IntegerType()),
    ("unit_price", MONEY),
    ("total_price", MONEY),
    ("discount_amount", MONEY),
)

PAYMENTS = _schema(
    ("payment_id", T.LongType()),
    ("order_id", T.LongType()),
    ("payment_method", T.StringType()),
    ("amount", MONEY),
    ("payment_date", TS),
    ("status", T.StringType()),
    ("transaction_id", T.StringType()),
)

# What an order cost at checkout, before shipping and order discount.
ORDER_BASE_AMOUNTS = _schema(
    ("order_id", T.LongType()),
    ("base_amount", MONEY),
)

DROPOFF_LOCATIONS = _schema(
    ("id", T.IntegerType()),
    ("name", T.StringType()),
    ("latitude", COORD),
    ("longitude", COORD),
)

CUSTOMER_PATCHES = _schema(
    ("customer_id", T.LongType()),
    ("batch_at", TS),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
    ("email", T.StringType()),
    ("phone", T.StringType()),
    ("updated_at", TS),
)

PRODUCT_PATCHES = _schema(
    ("product_id", T.LongType()),
    ("batch_at", TS),
    ("price", MONEY),
    ("cost", MONEY),
    ("category", T.StringType()),
    ("subcategory", T.StringType()),
    ("brand", T.StringType()),
)

PRODUCT_RATE_CHANGES = _schema(
    ("product_id", T.LongType()),
    ("price_rate", RATE),
    ("cost_rate", RATE),
    ("proposed_at", TS),
)

ORDER_STATUS_CHANGES = _schema(
    ("order_id", T.LongType()),
    ("batch_at", TS),
    ("status", T.StringType()),
    ("updated_at", TS),
)

CUSTOMER_SIGNUPS = _schema(
    ("signup_ref", T.LongType()),
    ("batch_at", TS),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
    ("email", T.StringType()),
    ("phone", T.StringType()),
    ("date_of_birth", T.DateType()),
    ("gender", T.StringType()),
)

PRODUCT_LISTINGS = _schema(
    ("listing_ref", T.LongType()),
    ("batch_at", TS),
    ("category", T.StringType()),
    ("subcategory", T.StringType()),
    ("brand", T.StringType()),
    ("price", MONEY),
    ("cost", MONEY),
    ("weight_kg", WEIGHT),
)

# Landed table name -> (schema, primary key).
SOURCES: dict[str, tuple[T.StructType, str]] = {
    "shop_customers": (CUSTOMERS, "customer_id"),
    "shop_products": (PRODUCTS, "product_id"),
    "shop_orders": (ORDERS, "order_id"),
    "shop_order_items": (ORDER_ITEMS, "order_item_id"),
    "shop_payments": (PAYMENTS, "payment_id"),
}

SEEDS: dict[str, tuple[T.StructType, str]] = {
    "dropoff_locations": (DROPOFF_LOCATIONS, "id"),
}

# Change feed name -> (schema, columns that identify one change).
FEEDS: dict[str, tuple[T.StructType, tuple[str, ...]]] = {
    "customer_patches": (CUSTOMER_PATCHES, ("customer_id", "batch_at")),
    "product_patches": (PRODUCT_PATCHES, ("product_id", "batch_at")),
    "product_rate_changes": (PRODUCT_RATE_CHANGES, ("product_id",)),
    "order_status_changes": (ORDER_STATUS_CHANGES, ("order_id", "batch_at")),
    "customer_signups": (CUSTOMER_SIGNUPS, ("signup_ref",)),
    "product_listings": (PRODUCT_LISTINGS, ("listing_ref",)),
}

# Short names of the five sources, as the reports call them.
SHORT_NAMES = {
    "shop_customers": "customers",
    "shop_products": "products",
    "shop_orders": "orders",
    "shop_order_items": "order_items",
    "shop_payments": "payments",
}

ALL_TABLES: dict[str, T.StructType] = {
    **{name: schema for name, (schema, _) in SOURCES.items()},
    **{name: schema for name, (schema, _) in SEEDS.items()},
    **{name: schema for name, (schema, _) in FEEDS.items()},
    "order_base_amounts": ORDER_BASE_AMOUNTS,
}
