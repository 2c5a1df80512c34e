"""The star schema: dimensions and parts against SQL, facts on rows worked out by hand."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from bazaar import schemas
from bazaar.plans import marts as jobs
from bazaar.sources.io import new_run_dir
from bazaar.sources.published import NotPublishedError, current_table
from tests.helpers import assert_same

CASES = [
    ("dim_customers", jobs.DIM_CUSTOMERS_SQL),
    ("dim_products", jobs.DIM_PRODUCTS_SQL),
    ("customer_order_counts", jobs.CUSTOMER_ORDER_COUNTS_SQL),
    ("product_sales", jobs.PRODUCT_SALES_SQL),
    ("product_cogs", jobs.PRODUCT_COGS_SQL),
    ("customer_ages", jobs.CUSTOMER_AGES_SQL),
    ("delivered_orders", jobs.DELIVERED_ORDERS_SQL),
    ("open_orders", jobs.OPEN_ORDERS_SQL),
    ("orders_with_items", jobs.ORDERS_WITH_ITEMS_SQL),
    ("orders_with_payments", jobs.ORDERS_WITH_PAYMENTS_SQL),
    ("delivered_items", jobs.DELIVERED_ITEMS_SQL),
    ("items_with_cost", jobs.ITEMS_WITH_COST_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf01, name, sql):
    assert_same(getattr(jobs, name)(spark, sf01), sql, sf01)


def test_build_marts_counts(spark, sf001):
    got = {r.mart_name: r.row_count for r in jobs.build_marts(spark, sf001).collect()}
    customers = spark.read.parquet(f"{sf001}/shop_customers.parquet").count()
    products = spark.read.parquet(f"{sf001}/shop_products.parquet").count()
    assert got == {
        "dim_customers": customers,
        "fct_customer_summary": customers,
        "dim_products": products,
        "fct_product_summary": products,
    }


def test_readers_get_the_last_finished_build(spark, sf001, odd_dir):
    jobs.build_marts(spark, odd_dir)
    jobs.build_marts(spark, sf001)
    jobs.build_star_schema(spark, jobs.source_tables(spark, odd_dir), new_run_dir(spark, "marts"))  # stopped before it was published
    customers = spark.read.parquet(f"{sf001}/shop_customers.parquet").count()
    assert current_table(spark, "marts", "dim_customers").count() == customers
    assert current_table(spark, "marts", "fct_customer_summary").count() == customers
    with pytest.raises(NotPublishedError):
        current_table(spark, "marts", "no_such_mart")


DAY = datetime(2024, 5, 1, 9)
LATER = datetime(2024, 6, 1, 9)


@pytest.fixture(scope="module")
def small_shop(spark, tmp_path_factory):
    """A made-up shop of three customers and three products with odd rows."""
    folder = str(tmp_path_factory.mktemp("small-shop"))

    def write(table, *rows):
        schema = schemas.ALL_TABLES[table]
        filled = [tuple(Decimal(str(r[f.name])) if f.dataType.typeName() == "decimal" and r.get(f.name) is not None else r.get(f.name) for f in schema) for r in rows]
        spark.createDataFrame(filled, schema).write.parquet(f"{folder}/{table}.parquet")

    stamps = {"created_at": DAY, "updated_at": DAY}
    write("shop_customers", *[{"customer_id": i, "date_of_birth": date(1990, 1, 1), **stamps} for i in (1, 2, 3)])
    write("shop_products", *[{"product_id": i, "brand": "b", "subcategory": "s", "cost": c, "created_at": DAY} for i, c in ((1, 2), (2, None), (3, 9))])
    order = {"shipping_cost": 0, "discount_amount": 0, **stamps}
    write(
        "shop_orders",
        {"order_id": 10, "customer_id": 1, "order_date": DAY, "status": "delivered", **order},
        {"order_id": 11, "customer_id": 1, "order_date": LATER, "status": "delivered", **order},
        {"order_id": 12, "customer_id": 1, "order_date": LATER, "status": "cancelled", **order},
        {"order_id": 13, "customer_id": 99, "order_date": DAY, "status": "delivered", **order},
        {"order_id": 14, "customer_id": 2, "order_date": DAY, "status": "Delivered", **order},
    )
    line = {"discount_amount": 0}
    repeated = {"order_item_id": 100, "order_id": 10, "product_id": 1, "quantity": 2, "unit_price": 5, "total_price": 10, **line}
    write(
        "shop_order_items",
        repeated,
        repeated,
        {"order_item_id": 101, "order_id": 11, "product_id": 2, "quantity": 1, "unit_price": 7, "total_price": 7, **line},
        {"order_item_id": 102, "order_id": 12, "product_id": 1, "quantity": 9, "unit_price": 5, "total_price": 45, **line},
        {"order_item_id": 103, "order_id": 13, "product_id": 1, "quantity": 1, "unit_price": 6, "total_price": 6, **line},
    )
    paid = {"payment_id": 1, "order_id": 10, "payment_method": "eSewa", "amount": 10, "status": "completed"}
    write(
        "shop_payments",
        paid,
        paid,
        {"payment_id": 2, "order_id": 12, "payment_method": "Khalti", "amount": 45, "status": "failed"},
        {"payment_id": 3, "order_id": 13, "payment_method": "Khalti", "amount": 6, "status": "completed"},
    )
    return folder


def test_customer_summary_of_a_small_shop(spark, small_shop):
    got = {r.customer_key: r for r in jobs.fct_customer_summary(spark, small_shop).collect()}
    assert set(got) == {1, 2, 3}
    one = got[1]
    assert (one.total_amount_spent, one.total_items_purchased) == (Decimal("17.00"), 2)
    assert (one.first_order_completed_at, one.last_order_completed_at) == (DAY, LATER)
    assert (one.num_orders, one.num_orders_delivered, one.num_orders_cancelled, one.num_orders_shipped) == (3, 2, 1, 0)
    assert (one.num_payments, one.num_esewa_payments, one.num_khalti_payments, one.num_failed_payments) == (2, 1, 1, 1)
    two = got[2]
    assert (two.total_amount_spent, two.num_orders, two.num_orders_delivered, two.first_order_completed_at) == (0, 1, 0, None)
    assert got[3].num_orders == got[3].num_payments == 0


def test_product_summary_of_a_small_shop(spark, small_shop):
    got = {r.product_key: r for r in jobs.fct_product_summary(spark, small_shop).collect()}
    sold = got[1]
    assert (sold.sales_amount, sold.total_units_sold, sold.num_orders, sold.avg_selling_price) == (Decimal("16.00"), 3, 2, 5.5)
    assert (sold.cost_of_goods_sold, sold.profit_amount) == (Decimal("6.00"), Decimal("10.00"))
    assert (got[2].cost_of_goods_sold, got[2].profit_amount) == (0, Decimal("7.00"))  # unknown cost counts as none
    assert (got[3].sales_amount, got[3].total_units_sold, got[3].avg_selling_price, got[3].profit_amount) == (0, 0, None, 0)


def test_customer_parts_of_a_small_shop(spark, small_shop):
    spend = {r.customer_id: (r.total_amount_spent, r.total_items_purchased) for r in jobs.customer_spend(spark, small_shop).collect()}
    assert spend == {1: (Decimal("17.00"), 2), 99: (Decimal("6.00"), 1)}
    paid = {r.customer_id: (r.num_payments, r.num_failed_payments) for r in jobs.customer_payment_counts(spark, small_shop).collect()}
    assert paid == {1: (2, 1), 2: (0, 0), 99: (1, 0)}
