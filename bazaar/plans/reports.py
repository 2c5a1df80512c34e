"""Report jobs over the landed shop tables.

Each job takes the Spark session and the folder holding the landed tables
and returns a lazy DataFrame; nothing is collected to the driver. The SQL
constants state the same results in DuckDB over tables registered under
their landed names; tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators import analytics as a
from bazaar.operators import changes as ch
from bazaar.operators import sketches as sk
from bazaar.operators.baskets import bought_together
from bazaar.operators.payment_risk import failure_chances, payment_attempts, train_payment_risk
from bazaar.operators.staging import delivered_orders
from bazaar.plans.common import load

# Ages are reported as of this date, as in the customer dimension.
AGE_AS_OF = dt.date(2025, 2, 28)


def daily_delivered_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    orders, items = load(spark, source_dir, "shop_orders", "shop_order_items")
    return a.daily_delivered_revenue(orders, items)


def monthly_category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    orders, items, products = load(spark, source_dir, "shop_orders", "shop_order_items", "shop_products")
    return a.monthly_category_revenue(orders, items, products)


def payment_method_mix_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    (payments,) = load(spark, source_dir, "shop_payments")
    return a.payment_method_mix_monthly(payments)


def failed_payment_retry_outcome(spark: SparkSession, source_dir: str) -> DataFrame:
    (payments,) = load(spark, source_dir, "shop_payments")
    return a.failed_payment_retry_outcome(payments)


def orders_by_dropoff_location(spark: SparkSession, source_dir: str) -> DataFrame:
    orders, locations = load(spark, source_dir, "shop_orders", "dropoff_locations")
    return a.orders_by_dropoff_location(orders, locations)


def order_status_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    (orders,) = load(spark, source_dir, "shop_orders")
    return a.order_status_breakdown(orders)


def monthly_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    orders, customers = load(spark, source_dir, "shop_orders", "shop_customers")
    return a.monthly_cohort_retention(orders, customers)


def repeat_purchase_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    orders, customers = load(spark, source_dir, "shop_orders", "shop_customers")
    return a.repeat_purchase_rate(orders, customers)


def top_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    orders, items, products = load(spark, source_dir, "shop_orders", "shop_order_items", "shop_products")
    return a.top_products_per_category(items, orders, products)


def product_pairs_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products that share at least three delivered orders, with how often the second comes with the first."""
    orders, items = load(spark, source_dir, "shop_orders", "shop_order_items")
    return bought_together(items.join(delivered_orders(orders).select("order_id"), "order_id", "left_semi"), 3)


# Payment attempts before this day are learned from, later ones are scored.
LEARNED_UNTIL = dt.datetime(2024, 7, 1)


def payment_failure_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """The chance of failure of every later payment attempt, learned from earlier ones."""
    payments, orders = load(spark, source_dir, "shop_payments", "shop_orders")
    attempts = payment_attempts(payments, orders)
    earlier = F.col("payment_date") < F.lit(LEARNED_UNTIL).cast("timestamp_ntz")
    return failure_chances(train_payment_risk(attempts.where(earlier)), attempts.where(~earlier))


def category_brand_profit_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    orders, items, products = load(spark, source_dir, "shop_orders", "shop_order_items", "shop_products")
    return a.category_brand_profit_rollup(items, orders, products)


def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    customers, orders, items = load(spark, source_dir, "shop_customers", "shop_orders", "shop_order_items")
    return a.customer_rfm_scores(customers, orders, items)


def order_payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    orders, payments = load(spark, source_dir, "shop_orders", "shop_payments")
    return a.order_payment_reconciliation(orders, payments)


def customer_age_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    customers, orders, items = load(spark, source_dir, "shop_customers", "shop_orders", "shop_order_items")
    return a.customer_age_bands(customers, orders, items, AGE_AS_OF)


def average_order_value_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    (orders,) = load(spark, source_dir, "shop_orders")
    return a.average_order_value_by_month(orders)


def unpaid_delivered_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    orders, payments = load(spark, source_dir, "shop_orders", "shop_payments")
    return a.unpaid_delivered_orders(orders, payments)


def restated_profit_after_repricing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Past profit per product before and after the proposed repricing."""
    orders, items, products, rates = load(
        spark, source_dir, "shop_orders", "shop_order_items", "shop_products", "product_rate_changes"
    )
    return a.restated_profit(items, orders, products, ch.reprice_products(products, rates))


# ------------------------------------------------------------ reference SQL

DELIVERED_LINES_CTE = """
lines AS (
  SELECT DISTINCT i.* FROM shop_order_items i JOIN shop_orders o ON i.order_id = o.order_id
  WHERE o.status = 'delivered')"""

DAILY_DELIVERED_REVENUE_SQL = """
WITH items AS (SELECT DISTINCT * FROM shop_order_items)
SELECT CAST(o.order_date AS DATE) AS order_day, COUNT(DISTINCT o.order_id) AS delivered_orders,
  COUNT(DISTINCT i.order_item_id) AS lines, CAST(COALESCE(SUM(i.total_price), 0) AS DECIMAL(38,2)) AS revenue
FROM shop_orders o LEFT JOIN items i ON o.order_id = i.order_id
WHERE o.status = 'delivered'
GROUP BY 1
"""

MONTHLY_CATEGORY_REVENUE_SQL = """
WITH l AS (
  SELECT DISTINCT i.*, date_trunc('month', o.order_date)::DATE AS month
  FROM shop_order_items i JOIN shop_orders o ON i.order_id = o.order_id WHERE o.status = 'delivered')
SELECT l.month, p.category, CAST(SUM(l.total_price) AS DECIMAL(38,2)) AS revenue,
  CAST(SUM(l.quantity) AS BIGINT) AS units, COUNT(*) AS lines
FROM l LEFT JOIN shop_products p ON l.product_id = p.product_id
GROUP BY 1, 2
"""

PAYMENT_METHOD_MIX_MONTHLY_SQL = """
WITH p AS (SELECT DISTINCT * FROM shop_payments WHERE payment_date IS NOT NULL)
SELECT date_trunc('month', payment_date)::DATE AS month, payment_method, COUNT(*) AS payments,
  COUNT(*) FILTER (WHERE status = 'failed') AS failed,
  CAST(COALESCE(SUM(amount) FILTER (WHERE status = 'completed'), 0) AS DECIMAL(38,2)) AS completed_amount
FROM p GROUP BY 1, 2
"""

FAILED_PAYMENT_RETRY_OUTCOME_SQL = """
WITH p AS (SELECT DISTINCT * FROM shop_payments WHERE payment_date IS NOT NULL),
f AS (
  SELECT order_id, payment_date, payment_method,
    ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY payment_date, payment_id) AS rn,
    COUNT(*) OVER (PARTITION BY order_id) AS n
  FROM p WHERE status = 'failed')
SELECT f.order_id, f.payment_date AS first_failed_at, f.n AS failed_attempts,
  EXISTS (SELECT 1 FROM p c WHERE c.order_id = f.order_id AND c.status = 'completed'
          AND c.payment_date > f.payment_date) AS recovered,
  EXISTS (SELECT 1 FROM p c WHERE c.order_id = f.order_id AND c.status = 'completed'
          AND c.payment_date > f.payment_date AND c.payment_method IS DISTINCT FROM f.payment_method) AS switched_method
FROM f WHERE rn = 1
"""

ORDERS_BY_DROPOFF_LOCATION_SQL = """
WITH a AS (
  SELECT shipping_address_id, COUNT(*) AS orders, COUNT(*) FILTER (WHERE status = 'delivered') AS delivered_orders,
    SUM(total_amount) AS v, SUM(shipping_cost) AS s
  FROM shop_orders GROUP BY shipping_address_id)
SELECT CAST(l.id AS INTEGER) AS location_id, l.name AS location_name, COALESCE(a.orders, 0) AS orders,
  COALESCE(a.delivered_orders, 0) AS delivered_orders, CAST(COALESCE(a.v, 0) AS DECIMAL(38,2)) AS order_value,
  CAST(COALESCE(a.s, 0) AS DECIMAL(38,2)) AS shipping_revenue
FROM dropoff_locations l LEFT JOIN a ON a.shipping_address_id = l.id
UNION ALL
SELECT a.shipping_address_id, NULL, a.orders, a.delivered_orders, CAST(COALESCE(a.v, 0) AS DECIMAL(38,2)),
  CAST(COALESCE(a.s, 0) AS DECIMAL(38,2))
FROM a WHERE a.shipping_address_id IS NULL OR a.shipping_address_id NOT IN (SELECT id FROM dropoff_locations)
"""

ORDER_STATUS_BREAKDOWN_SQL = """
SELECT status, COUNT(*) AS orders, COUNT(*)::DOUBLE / (SELECT COUNT(*) FROM shop_orders) AS share
FROM shop_orders GROUP BY status
"""

COUNTED_ORDERS_CTE = """
c AS (SELECT o.* FROM shop_orders o WHERE o.status = 'delivered'
      AND o.customer_id IN (SELECT customer_id FROM shop_customers))"""

MONTHLY_COHORT_RETENTION_SQL = f"""
WITH {COUNTED_ORDERS_CTE},
m AS (SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month FROM c),
k AS (SELECT customer_id, MIN(month) AS cohort_month FROM m GROUP BY customer_id),
s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM k GROUP BY cohort_month)
SELECT k.cohort_month, CAST(datediff('month', k.cohort_month, m.month) AS INTEGER) AS month_offset,
  s.cohort_size, COUNT(*) AS active_customers
FROM m JOIN k USING (customer_id) JOIN s USING (cohort_month)
GROUP BY 1, 2, 3
"""

REPEAT_PURCHASE_RATE_SQL = f"""
WITH {COUNTED_ORDERS_CTE},
n AS (SELECT customer_id, COUNT(*) AS n FROM c GROUP BY customer_id)
SELECT COUNT(*) AS buyers, COUNT(*) FILTER (WHERE n >= 2) AS repeat_buyers,
  CASE WHEN COUNT(*) > 0 THEN (COUNT(*) FILTER (WHERE n >= 2))::DOUBLE / COUNT(*) END AS repeat_rate
FROM n
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH {DELIVERED_LINES_CTE},
r AS (SELECT product_id, SUM(total_price) AS revenue FROM lines GROUP BY product_id),
k AS (
  SELECT p.category, p.product_id, r.revenue,
    ROW_NUMBER() OVER (PARTITION BY p.category ORDER BY r.revenue DESC, p.product_id) AS rank
  FROM r JOIN shop_products p ON r.product_id = p.product_id WHERE p.category IS NOT NULL)
SELECT category, CAST(rank AS INTEGER) AS rank, product_id, CAST(revenue AS DECIMAL(38,2)) AS revenue
FROM k WHERE rank <= 5
"""

PRODUCT_PROFIT_CTE = f"""
{DELIVERED_LINES_CTE},
s AS (SELECT product_id, SUM(total_price) AS sales, SUM(quantity) AS units FROM lines GROUP BY product_id),
pp AS (
  SELECT p.product_id, p.category, p.brand, p.cost, COALESCE(s.sales, 0) AS sales_amount,
    COALESCE(p.cost * s.units, 0) AS cost_of_goods_sold, s.units
  FROM shop_products p LEFT JOIN s ON p.product_id = s.product_id)"""

CATEGORY_BRAND_PROFIT_ROLLUP_SQL = f"""
WITH {PRODUCT_PROFIT_CTE}
SELECT CASE GROUPING(category, brand) WHEN 0 THEN 'brand' WHEN 1 THEN 'category' ELSE 'total' END AS level,
  category, brand, CAST(SUM(sales_amount) AS DECIMAL(38,2)) AS sales_amount,
  CAST(SUM(cost_of_goods_sold) AS DECIMAL(38,2)) AS cost_of_goods_sold,
  CAST(SUM(sales_amount - cost_of_goods_sold) AS DECIMAL(38,2)) AS profit_amount
FROM pp GROUP BY ROLLUP (category, brand)
"""

CUSTOMER_RFM_SCORES_SQL = f"""
WITH {COUNTED_ORDERS_CTE},
items AS (SELECT DISTINCT * FROM shop_order_items),
f AS (SELECT customer_id, COUNT(*) AS frequency, MAX(order_date)::DATE AS last_day FROM c GROUP BY customer_id),
m AS (SELECT c.customer_id, SUM(i.total_price) AS monetary FROM c JOIN items i ON c.order_id = i.order_id
      GROUP BY c.customer_id),
b AS (
  SELECT f.customer_id, CAST(DATE '2025-01-01' - f.last_day AS INTEGER) AS recency_days, f.frequency,
    CAST(COALESCE(m.monetary, 0) AS DECIMAL(38,2)) AS monetary
  FROM f LEFT JOIN m USING (customer_id))
SELECT customer_id, recency_days, frequency, monetary,
  CAST(1 + floor(5 * (RANK() OVER (ORDER BY recency_days DESC) - 1) / COUNT(*) OVER ()) AS INTEGER) AS r_score,
  CAST(1 + floor(5 * (RANK() OVER (ORDER BY frequency) - 1) / COUNT(*) OVER ()) AS INTEGER) AS f_score,
  CAST(1 + floor(5 * (RANK() OVER (ORDER BY monetary) - 1) / COUNT(*) OVER ()) AS INTEGER) AS m_score
FROM b
"""

ORDER_PAYMENT_RECONCILIATION_SQL = """
WITH p AS (SELECT DISTINCT * FROM shop_payments WHERE status = 'completed'),
s AS (SELECT order_id, SUM(amount) AS paid FROM p GROUP BY order_id)
SELECT o.order_id, o.status, o.total_amount, CAST(COALESCE(s.paid, 0) AS DECIMAL(38,2)) AS paid_amount,
  CASE WHEN o.total_amount IS NULL THEN 'unknown_total' WHEN s.order_id IS NULL THEN 'unpaid'
       WHEN s.paid = o.total_amount THEN 'paid' WHEN s.paid < o.total_amount THEN 'underpaid'
       ELSE 'overpaid' END AS outcome
FROM shop_orders o LEFT JOIN s ON o.order_id = s.order_id
"""

CUSTOMER_AGE_BANDS_SQL = """
WITH items AS (SELECT DISTINCT * FROM shop_order_items),
spend AS (
  SELECT o.customer_id, SUM(i.total_price) AS spent
  FROM shop_orders o JOIN items i ON o.order_id = i.order_id WHERE o.status = 'delivered' GROUP BY o.customer_id),
a AS (
  SELECT c.customer_id, c.gender, date_part('year', age(DATE '2025-02-28', c.date_of_birth)) AS age,
    COALESCE(s.spent, 0) AS spent
  FROM shop_customers c LEFT JOIN spend s ON c.customer_id = s.customer_id)
SELECT CASE WHEN age IS NULL THEN 'unknown' WHEN age < 18 THEN 'under 18' WHEN age < 25 THEN '18-24'
            WHEN age < 35 THEN '25-34' WHEN age < 45 THEN '35-44' WHEN age < 55 THEN '45-54'
            WHEN age < 65 THEN '55-64' ELSE '65+' END AS age_band,
  gender, COUNT(*) AS customers, CAST(SUM(spent) AS DECIMAL(38,2)) AS total_spent
FROM a GROUP BY 1, 2
"""

AVERAGE_ORDER_VALUE_BY_MONTH_SQL = """
SELECT date_trunc('month', order_date)::DATE AS month, COUNT(*) AS delivered_orders,
  CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(38,2)) AS order_value,
  SUM(total_amount)::DOUBLE / COUNT(total_amount) AS avg_order_value
FROM shop_orders WHERE status = 'delivered' GROUP BY 1
"""

UNPAID_DELIVERED_ORDERS_SQL = """
SELECT o.order_id, o.customer_id, o.total_amount,
  (SELECT COUNT(DISTINCT p.payment_id) FROM shop_payments p WHERE p.order_id = o.order_id) AS attempts
FROM shop_orders o
WHERE o.status = 'delivered'
  AND NOT EXISTS (SELECT 1 FROM shop_payments p WHERE p.order_id = o.order_id AND p.status = 'completed')
"""

RESTATED_PROFIT_AFTER_REPRICING_SQL = f"""
WITH {PRODUCT_PROFIT_CTE},
r AS (SELECT DISTINCT product_id, cost_rate FROM product_rate_changes),
n AS (
  SELECT p.product_id,
    CASE WHEN p.cost IS NOT NULL AND r.cost_rate IS NOT NULL
         THEN CAST(ROUND(GREATEST(p.cost * (1 + r.cost_rate), 20), 2) AS DECIMAL(10,2)) END AS new_cost
  FROM shop_products p JOIN r ON p.product_id = r.product_id),
x AS (
  SELECT pp.product_id, CAST(pp.sales_amount - pp.cost_of_goods_sold AS DECIMAL(38,2)) AS profit_before,
    CAST(pp.sales_amount - COALESCE(COALESCE(n.new_cost, pp.cost) * pp.units, 0) AS DECIMAL(38,2)) AS profit_after
  FROM pp LEFT JOIN n ON pp.product_id = n.product_id)
SELECT product_id, profit_before, profit_after, CAST(profit_after - profit_before AS DECIMAL(38,2)) AS change FROM x
"""


# ------------------------------------------------------------ sketches


def approx_daily_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    (orders,) = load(spark, source_dir, "shop_orders")
    return sk.approx_daily_buyers(orders)


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    (orders,) = load(spark, source_dir, "shop_orders")
    return sk.approx_order_value_quantiles(orders)


def approx_top_selling_products(spark: SparkSession, source_dir: str) -> DataFrame:
    orders, items = load(spark, source_dir, "shop_orders", "shop_order_items")
    return sk.top_selling_products(items, orders)

PRODUCT_PAIRS_BOUGHT_TOGETHER_SQL = """
WITH l AS (SELECT DISTINCT i.order_id, i.product_id FROM shop_order_items i JOIN shop_orders o ON i.order_id = o.order_id
           WHERE o.status = 'delivered' AND i.product_id IS NOT NULL),
n AS (SELECT product_id, COUNT(*) AS orders_a FROM l GROUP BY product_id)
SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS orders_together, orders_a,
  COUNT(*) / orders_a::DOUBLE AS confidence
FROM l x JOIN l y ON x.order_id = y.order_id AND x.product_id < y.product_id JOIN n ON n.product_id = x.product_id
GROUP BY x.product_id, y.product_id, orders_a HAVING COUNT(*) >= 3
"""
