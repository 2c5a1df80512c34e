"""Business reports over the shop's orders, lines, payments and catalogue.

Every report reduces first and joins second: lines are deduplicated and
summed per order (or per month and product) before they meet orders or the
catalogue, payments are reduced per order before they meet orders. The
aggregates hold one row per key, so joins never fan out, and partial
(map-side) aggregation absorbs any key that carries a large share of the
rows before it is shuffled.

Delivered means status equal to 'delivered' exactly; case and blanks count.
Repeated rows of a line or a payment (copies sharing its id) count once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar import schemas
from bazaar.functions.expressions import DELIVERED, age_in_years, month_start
from bazaar.operators.marts import customer_spend, product_sales
from bazaar.operators.orders import order_line_totals
from bazaar.operators.ranking import count_strictly_below_each
from bazaar.operators.staging import delivered_orders
from bazaar.session import ensure_checkpoint_dir

COMPLETED = "completed"
FAILED = "failed"


def month_of(col: str | Column) -> Column:
    """First day of the month of a date or timestamp."""
    return month_start(F.col(col) if isinstance(col, str) else col)


def distinct_payments(payments: DataFrame) -> DataFrame:
    """One row per payment_id (copies of a payment share every column)."""
    return payments.dropDuplicates(["payment_id"])


def _money(c: Column) -> Column:
    return F.coalesce(c, F.lit(0)).cast(schemas.MONEY_SUM)


# ------------------------------------------------------------------ revenue


def daily_delivered_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per order day: delivered orders, their distinct lines and line revenue."""
    per_order = order_line_totals(items.where(F.col("order_id").isNotNull()))
    days = delivered_orders(orders).select("order_id", F.col("order_date").cast("date").alias("order_day"))
    return (
        days.join(per_order, "order_id", "left")
        .groupBy("order_day")
        .agg(
            F.count("*").alias("delivered_orders"),
            F.coalesce(F.sum("line_count"), F.lit(0)).cast("bigint").alias("lines"),
            _money(F.sum("line_revenue")).alias("revenue"),
        )
    )


def monthly_category_revenue(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Delivered line revenue, units and lines per month and current category.

    Lines are reduced to one row per (month, product) before the catalogue
    join, so the join handles products, not lines.
    """
    months = delivered_orders(orders).select("order_id", month_of("order_date").alias("month"))
    lines = items.dropDuplicates(["order_id", "order_item_id"]).select("order_id", "product_id", "quantity", "total_price")
    per_product = (
        lines.join(months, "order_id")
        .groupBy("month", "product_id")
        .agg(F.sum("total_price").alias("_rev"), F.sum("quantity").alias("_units"), F.count("*").alias("_lines"))
    )
    return (
        per_product.join(products.select("product_id", "category"), "product_id", "left")
        .groupBy("month", "category")
        .agg(
            _money(F.sum("_rev")).alias("revenue"),
            F.coalesce(F.sum("_units"), F.lit(0)).cast("bigint").alias("units"),
            F.sum("_lines").cast("bigint").alias("lines"),
        )
    )


def average_order_value_by_month(orders: DataFrame) -> DataFrame:
    """Delivered orders per month with their total and mean order value."""
    return (
        delivered_orders(orders)
        .groupBy(month_of("order_date").alias("month"))
        .agg(
            F.count("*").alias("delivered_orders"),
            _money(F.sum("total_amount")).alias("order_value"),
            (F.sum("total_amount").cast("double") / F.count("total_amount")).alias("avg_order_value"),
        )
    )


def top_products_per_category(items: DataFrame, orders: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products with the highest delivered revenue in each category.

    Ties go to the smaller product_id. The rank filter lets Spark keep only
    the top ``k`` rows per category inside each task before the shuffle
    (a window group limit), so a category holding most of the catalogue
    costs ``k`` rows per task, not its full size.
    """
    sales = product_sales(items, orders).select("product_id", F.col("sales_amount").alias("revenue"))
    ranked = sales.join(products.select("product_id", "category").where(F.col("category").isNotNull()), "product_id")
    w = Window.partitionBy("category").orderBy(F.col("revenue").desc(), F.col("product_id"))
    return (
        ranked.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("category", F.col("rank").cast("int"), "product_id", F.col("revenue").cast(schemas.MONEY_SUM))
    )


def product_profit(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per catalogue product: delivered sales, cost of goods at current cost, profit.

    The same measures as the product summary fact, with the product's
    category and brand kept for roll-ups.
    """
    sales = product_sales(items, orders).select("product_id", "sales_amount", "total_units_sold")
    joined = products.select("product_id", "category", "brand", "cost").join(sales, "product_id", "left")
    s = _money(F.col("sales_amount"))
    c = _money(F.col("cost") * F.col("total_units_sold"))
    return joined.select(
        "product_id",
        "category",
        "brand",
        s.alias("sales_amount"),
        c.alias("cost_of_goods_sold"),
        (s - c).cast(schemas.MONEY_SUM).alias("profit_amount"),
    )


def category_brand_profit_rollup(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Sales, cost of goods and profit by (category, brand), by category and in total.

    ``rollup`` computes the three levels from one aggregation; grouping_id
    tells a rolled-up NULL from a stored NULL.
    """
    profit = product_profit(items, orders, products)
    rolled = profit.rollup("category", "brand").agg(
        F.grouping_id().alias("_gid"),
        F.sum("sales_amount").alias("sales_amount"),
        F.sum("cost_of_goods_sold").alias("cost_of_goods_sold"),
        F.sum("profit_amount").alias("profit_amount"),
    )
    level = F.when(F.col("_gid") == 0, "brand").when(F.col("_gid") == 1, "category").otherwise("total")
    return rolled.select(
        level.alias("level"),
        "category",
        "brand",
        *[_money(F.col(c)).alias(c) for c in ("sales_amount", "cost_of_goods_sold", "profit_amount")],
    )


def restated_profit(items: DataFrame, orders: DataFrame, products: DataFrame, price_cost_patch: DataFrame) -> DataFrame:
    """Past delivered profit per product before and after a cost patch.

    Cost of goods uses current cost, so a new cost restates past profit.
    A NULL patched cost keeps the old one; price does not enter profit.
    """
    sales = product_sales(items, orders).select("product_id", "sales_amount", "total_units_sold")
    patch = price_cost_patch.select("product_id", F.col("cost").alias("_new_cost"))
    j = products.select("product_id", "cost").join(sales, "product_id", "left").join(patch, "product_id", "left")
    s = _money(F.col("sales_amount"))
    before = (s - _money(F.col("cost") * F.col("total_units_sold"))).cast(schemas.MONEY_SUM)
    new_cost = F.coalesce(F.col("_new_cost"), F.col("cost"))
    after = (s - _money(new_cost * F.col("total_units_sold"))).cast(schemas.MONEY_SUM)
    return j.select(
        "product_id",
        before.alias("profit_before"),
        after.alias("profit_after"),
        (after - before).cast(schemas.MONEY_SUM).alias("change"),
    )


# ----------------------------------------------------------------- payments


def payment_method_mix_monthly(payments: DataFrame) -> DataFrame:
    """Payments per month and method: attempts, failures and completed amount."""
    pays = distinct_payments(payments.where(F.col("payment_date").isNotNull()))
    return pays.groupBy(month_of("payment_date").alias("month"), "payment_method").agg(
        F.count("*").alias("payments"),
        F.count_if(F.col("status") == FAILED).alias("failed"),
        _money(F.sum(F.when(F.col("status") == COMPLETED, F.col("amount")))).alias("completed_amount"),
    )


def failed_payment_retry_outcome(payments: DataFrame) -> DataFrame:
    """Per order with a failed payment: first failure, attempts, recovery and method switch.

    A first aggregation finds each order's earliest failure (ties: smallest
    payment_id) and its method; completed payments join to that one row per
    order to tell whether a later completion exists and used another method.
    """
    pays = distinct_payments(payments.where(F.col("payment_date").isNotNull()))
    failed = F.col("status") == FAILED
    first = (
        pays.where(failed)
        .groupBy("order_id")
        .agg(
            F.count("*").alias("failed_attempts"),
            F.min(F.struct("payment_date", "payment_id", "payment_method")).alias("_first"),
        )
        .select(
            "order_id",
            F.col("_first.payment_date").alias("first_failed_at"),
            "failed_attempts",
            F.col("_first.payment_method").alias("_failed_method"),
        )
    )
    completed = pays.where(F.col("status") == COMPLETED).select(
        "order_id", F.col("payment_date").alias("_done_at"), F.col("payment_method").alias("_done_method")
    )
    later = (
        completed.join(first.select("order_id", "first_failed_at", "_failed_method"), "order_id")
        .where(F.col("_done_at") > F.col("first_failed_at"))
        .groupBy("order_id")
        .agg(F.bool_or(~F.col("_done_method").eqNullSafe(F.col("_failed_method"))).alias("_switched"))
    )
    return first.join(later, "order_id", "left").select(
        "order_id",
        "first_failed_at",
        "failed_attempts",
        F.col("_switched").isNotNull().alias("recovered"),
        F.coalesce(F.col("_switched"), F.lit(False)).alias("switched_method"),
    )


def order_payment_reconciliation(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order: completed payments against the order total, with an outcome class."""
    done = (
        distinct_payments(payments.where(F.col("status") == COMPLETED))
        .groupBy("order_id")
        .agg(F.sum("amount").alias("_paid"), F.count("*").alias("_n"))
    )
    j = orders.select("order_id", "status", "total_amount").join(done, "order_id", "left")
    paid = _money(F.col("_paid"))
    outcome = (
        F.when(F.col("total_amount").isNull(), "unknown_total")
        .when(F.col("_n").isNull(), "unpaid")
        .when(paid == F.col("total_amount"), "paid")
        .when(paid < F.col("total_amount"), "underpaid")
        .otherwise("overpaid")
    )
    return j.select("order_id", "status", "total_amount", paid.alias("paid_amount"), outcome.alias("outcome"))


def unpaid_delivered_orders(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Delivered orders without a completed payment, with their payment attempts."""
    per_order = (
        payments.select("order_id", "payment_id", "status")
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count_distinct("payment_id").alias("_attempts"), F.count_if(F.col("status") == COMPLETED).alias("_done"))
    )
    j = delivered_orders(orders).select("order_id", "customer_id", "total_amount").join(per_order, "order_id", "left")
    return j.where(F.coalesce(F.col("_done"), F.lit(0)) == 0).select(
        "order_id", "customer_id", "total_amount", F.coalesce(F.col("_attempts"), F.lit(0)).alias("attempts")
    )


# -------------------------------------------------------------------- orders


def order_status_breakdown(orders: DataFrame) -> DataFrame:
    """Orders and share of all orders per stored status value.

    The window runs over the aggregate (one row per distinct status), not
    over orders.
    """
    counts = orders.groupBy("status").agg(F.count("*").alias("orders"))
    return counts.select(
        "status", "orders", (F.col("orders") / F.sum("orders").over(Window.partitionBy())).cast("double").alias("share")
    )


def orders_by_dropoff_location(orders: DataFrame, locations: DataFrame) -> DataFrame:
    """Orders, delivered orders and value per drop-off location.

    Every location is reported, with zeros if unused, and so is every
    shipping_address_id that names no location (NULL included). Orders are
    reduced per address before the full outer join.
    """
    per_address = orders.groupBy(F.col("shipping_address_id").alias("_addr")).agg(
        F.count("*").alias("_orders"),
        F.count_if(F.col("status") == DELIVERED).alias("_delivered"),
        F.sum("total_amount").alias("_value"),
        F.sum("shipping_cost").alias("_shipping"),
    )
    locs = locations.select(F.col("id").alias("_id"), F.col("name").alias("location_name"))
    j = locs.join(per_address, F.col("_id") == F.col("_addr"), "full_outer")
    return j.select(
        F.coalesce(F.col("_id"), F.col("_addr")).cast("int").alias("location_id"),
        "location_name",
        F.coalesce(F.col("_orders"), F.lit(0)).alias("orders"),
        F.coalesce(F.col("_delivered"), F.lit(0)).alias("delivered_orders"),
        _money(F.col("_value")).alias("order_value"),
        _money(F.col("_shipping")).alias("shipping_revenue"),
    )


# ----------------------------------------------------------------- customers


def counted_customer_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered orders whose customer exists."""
    return delivered_orders(orders).join(customers.select("customer_id"), "customer_id", "left_semi")


def monthly_cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per first-purchase month and month offset: cohort size and active customers.

    Orders reduce to distinct (customer, month) pairs first; the cohort month
    is the minimum over a customer's own pairs, so the window holds one
    customer's active months, never a large group.
    """
    active = (
        counted_customer_orders(orders, customers)
        .select("customer_id", month_of("order_date").alias("month"))
        .distinct()
    )
    with_cohort = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    offset = F.months_between(F.col("month"), F.col("cohort_month")).cast("int")
    grid = with_cohort.groupBy("cohort_month", offset.alias("month_offset")).agg(
        F.count("*").alias("active_customers")
    )
    size = F.max(F.when(F.col("month_offset") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return grid.select("cohort_month", "month_offset", size.alias("cohort_size"), "active_customers")


def repeat_purchase_rate(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Buyers, repeat buyers (two or more delivered orders) and their share."""
    per_customer = counted_customer_orders(orders, customers).groupBy("customer_id").agg(F.count("*").alias("_n"))
    return per_customer.agg(
        F.count("*").alias("buyers"),
        F.count_if(F.col("_n") >= 2).alias("repeat_buyers"),
    ).select(
        "buyers",
        "repeat_buyers",
        F.when(F.col("buyers") > 0, F.col("repeat_buyers") / F.col("buyers")).cast("double").alias("repeat_rate"),
    )


RFM_AS_OF = dt.date(2025, 1, 1)


def _score(worse: str, n: Column) -> Column:
    return (F.lit(1) + F.floor(F.lit(5) * F.coalesce(F.col(worse), F.lit(0)) / n)).cast("int")


def customer_rfm_scores(
    customers: DataFrame, orders: DataFrame, items: DataFrame, as_of=RFM_AS_OF, partitions=None
) -> DataFrame:
    """Recency, frequency and monetary scores 1 to 5 for every buyer.

    A score is 1 + floor(5 * w / n), with w the buyers strictly worse on the
    measure. w comes from one distributed running count over the distinct
    values of all three measures
    (:func:`bazaar.operators.ranking.count_strictly_below_each`), so no step
    sorts all buyers in one task; n is a scalar subquery.
    """
    counted = counted_customer_orders(orders, customers)
    freq = counted.groupBy("customer_id").agg(
        F.count("*").alias("frequency"), F.max(F.col("order_date").cast("date")).alias("_last")
    )
    spend = customer_spend(counted, items).select("customer_id", _money(F.col("total_amount_spent")).alias("monetary"))
    buyers = freq.join(spend, "customer_id", "left").select(
        "customer_id",
        F.date_diff(F.lit(as_of).cast("date"), F.col("_last")).cast("int").alias("recency_days"),
        "frequency",
        _money(F.col("monetary")).alias("monetary"),
    )
    # Buyers are read three times (the count, the ranking, the scores), so
    # they are computed once and checkpointed to the shared folder.
    ensure_checkpoint_dir(buyers.sparkSession)
    buyers = buyers.checkpoint()
    n = buyers.agg(F.count("*")).scalar()
    scored = buyers.withColumn("_neg_recency", -F.col("recency_days"))
    scored = count_strictly_below_each(
        scored, {"_neg_recency": "_r_worse", "frequency": "_f_worse", "monetary": "_m_worse"}, partitions
    )
    return scored.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        _score("_r_worse", n).alias("r_score"),
        _score("_f_worse", n).alias("f_score"),
        _score("_m_worse", n).alias("m_score"),
    )


AGE_BANDS = ((18, "under 18"), (25, "18-24"), (35, "25-34"), (45, "35-44"), (55, "45-54"), (65, "55-64"))


def age_band(age: Column) -> Column:
    """'under 18', '18-24', ..., '55-64', '65+', or 'unknown' for NULL age."""
    out = F.when(age.isNull(), "unknown")
    for upper, label in AGE_BANDS:
        out = out.when(age < upper, label)
    return out.otherwise("65+")


def customer_age_bands(customers: DataFrame, orders: DataFrame, items: DataFrame, as_of) -> DataFrame:
    """Customers and their delivered spend per age band and stored gender."""
    spend = customer_spend(orders, items).select("customer_id", "total_amount_spent")
    j = customers.select("customer_id", "gender", "date_of_birth").join(spend, "customer_id", "left")
    return j.groupBy(age_band(age_in_years("date_of_birth", as_of)).alias("age_band"), "gender").agg(
        F.count("*").alias("customers"), _money(F.sum(_money(F.col("total_amount_spent")))).alias("total_spent")
    )
