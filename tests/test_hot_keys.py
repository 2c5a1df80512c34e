"""Reports on tables where one order, one customer and one product hold a third of the rows."""

import datetime as dt
import tempfile
from decimal import Decimal as D

import pytest

from bazaar import schemas
from bazaar.plans import marts, reports
from tests.helpers import assert_same, duck


@pytest.fixture(scope="module")
def hot_dir(spark):
    # Made-up shop tables shaped to be skewed: order 1 holds a third of all
    # lines, customer 1 a third of all orders, product 1 a third of all lines.
    folder = tempfile.mkdtemp(prefix="hot-", dir="/tmp")
    t0 = dt.datetime(2024, 1, 1, 9, 0)
    n_orders = 600
    customers = [(c, f"F{c}", f"L{c}", f"u{c}@x", None, dt.date(1980 + c % 30, 1 + c % 12, 1), "Female" if c % 2 else None,
                  t0, t0) for c in range(1, 41)]
    products = [(p, f"P{p}", ["Home", "Toys", None][p % 3], "Sub", ["A", "B", None][p % 3], D("10.00"), D("4.00") if p % 4 else None,
                 D("1.00"), t0) for p in range(1, 31)]
    statuses = ["delivered", "delivered", "shipped", "pending", "Delivered ", None]
    orders = [(o, 1 if o % 3 == 0 else 2 + o % 39, t0 + dt.timedelta(days=o % 90), "delivered" if o == 1 else statuses[o % 6],
               D(o % 50) + D("0.99"), D("2.00"), D("0.00"), 1 + o % 9, t0, t0) for o in range(1, n_orders + 1)]
    items = []
    line = 1
    for o in range(2, n_orders + 1):
        for k in range(2):
            items.append((line, o, 1 if line % 3 == 0 else 2 + line % 29, 1 + k, D("3.50"), D("3.50") * (1 + k), D("0.00")))
            line += 1
    for k in range(len(items) // 2):
        items.append((line, 1, 1 if k % 2 else 2 + k % 29, 1, D("1.25"), D("1.25"), D("0.00")))
        line += 1
    items += items[:50]  # repeated rows
    payments = [(o, o, ["eSewa", "Khalti", "Cash on Delivery"][o % 3], D(o % 50) + D("0.99"), t0 + dt.timedelta(days=o % 90, hours=1),
                 ["completed", "failed", "completed", "pending"][o % 4], None) for o in range(1, n_orders + 1)]
    payments += [(10_000 + k, 1, "Khalti", D("1.00"), t0 + dt.timedelta(hours=k), "failed" if k % 2 else "completed", None)
                 for k in range(200)]
    tables = {"shop_customers": customers, "shop_products": products, "shop_orders": orders,
              "shop_order_items": items, "shop_payments": payments}
    for name, data in tables.items():
        spark.createDataFrame(data, schemas.ALL_TABLES[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


CASES = [
    ("daily_delivered_revenue", reports.DAILY_DELIVERED_REVENUE_SQL),
    ("monthly_category_revenue", reports.MONTHLY_CATEGORY_REVENUE_SQL),
    ("failed_payment_retry_outcome", reports.FAILED_PAYMENT_RETRY_OUTCOME_SQL),
    ("monthly_cohort_retention", reports.MONTHLY_COHORT_RETENTION_SQL),
    ("top_products_per_category", reports.TOP_PRODUCTS_PER_CATEGORY_SQL),
    ("customer_rfm_scores", reports.CUSTOMER_RFM_SCORES_SQL),
    ("order_payment_reconciliation", reports.ORDER_PAYMENT_RECONCILIATION_SQL),
    ("unpaid_delivered_orders", reports.UNPAID_DELIVERED_ORDERS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_reports_on_hot_keys(spark, hot_dir, name, sql):
    assert_same(getattr(reports, name)(spark, hot_dir), sql, hot_dir)


def test_facts_on_hot_keys(spark, hot_dir):
    products = marts.fct_product_summary(spark, hot_dir).selectExpr("sum(sales_amount)", "sum(total_units_sold)").first()
    customers = marts.fct_customer_summary(spark, hot_dir).selectExpr("sum(total_amount_spent)", "sum(num_orders)", "sum(num_payments)").first()
    delivered = "(SELECT DISTINCT i.* FROM shop_order_items i JOIN shop_orders o USING (order_id) WHERE status = 'delivered')"
    sales, units = duck(hot_dir).execute(f"SELECT sum(total_price), sum(quantity) FROM {delivered}").fetchone()
    assert tuple(products) == (sales, units)
    orders, payments = duck(hot_dir).execute("SELECT (SELECT count(*) FROM shop_orders), (SELECT count(DISTINCT payment_id) FROM shop_payments)").fetchone()
    assert tuple(customers) == (sales, orders, payments)
