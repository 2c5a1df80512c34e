"""Order-level facts that the customer and calendar reports share.

Lines and payments are first reduced to one row per order (revenue, line and
unit counts, payment counts). Those per-order rows join 1:1 onto orders, so
nothing multiplies: joining lines and payments to orders together would count
each line once per payment. The reductions are hash-partitioned by
``order_id``, which is also the join key, so the join reuses their layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.functions.expressions import transaction_id_for
from bazaar.operators.dedupe import lines_per_order, payments_per_order

# Payment-method buckets of the customer summary: output column -> method.
PAYMENT_METHOD_BUCKETS = {
    "num_esewa_payments": "eSewa",
    "num_khalti_payments": "Khalti",
    "num_cod_payments": "Cash on Delivery",
}
# Payment-status buckets: output column -> payment status.
PAYMENT_STATUS_BUCKETS = {"num_failed_payments": "failed"}
# Order-status buckets: output column -> order status ('confirmed' has none).
ORDER_STATUS_BUCKETS = {
    "num_orders_shipped": "shipped",
    "num_orders_delivered": "delivered",
    "num_orders_pending": "pending",
    "num_orders_cancelled": "cancelled",
    "num_orders_returned": "returned",
}


def order_line_totals(items: DataFrame) -> DataFrame:
    """Per order_id: line revenue, distinct lines and units over distinct lines."""
    return lines_per_order(items.select("order_id", "order_item_id", "quantity", "total_price")).groupBy(
        "order_id"
    ).agg(
        F.sum("total_price").alias("line_revenue"),
        F.count("order_item_id").alias("line_count"),
        F.sum("quantity").alias("line_units"),
    )


def order_payment_counts(payments: DataFrame, method_buckets=None, status_buckets=None) -> DataFrame:
    """Per order_id: distinct payments, by method bucket and by status bucket.

    Counting a key that is unique after deduplication needs no DISTINCT
    aggregate, so Spark plans no Expand.
    """
    method_buckets = PAYMENT_METHOD_BUCKETS if method_buckets is None else method_buckets
    status_buckets = PAYMENT_STATUS_BUCKETS if status_buckets is None else status_buckets
    cols = payments_per_order(payments.select("order_id", "payment_id", "payment_method", "status"))
    aggs = [F.count("payment_id").alias("num_payments")]
    aggs += [F.count_if(F.col("payment_method") == F.lit(m)).alias(c) for c, m in method_buckets.items()]
    aggs += [F.count_if(F.col("status") == F.lit(s)).alias(c) for c, s in status_buckets.items()]
    return cols.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(*aggs)


def status_count(status: str) -> Column:
    return F.count_if(F.col("status") == F.lit(status))


def payments_from_orders(orders: DataFrame, attempts: DataFrame) -> DataFrame:
    """One payment per order from its payment attempt.

    ``attempts`` holds order_id, payment_method, status, delay_minutes and
    number. The payment takes the order's id as payment_id and its total as
    amount, is dated delay_minutes after the order, and carries a
    transaction id built from the method and the number (NULL for cash and
    bank transfer). Orders without an attempt get no payment.
    """
    a = attempts.select("order_id", "payment_method", "status", "delay_minutes", "number")
    j = orders.select("order_id", "order_date", "total_amount").join(a, "order_id")
    return j.select(
        F.col("order_id").alias("payment_id"),
        "order_id",
        "payment_method",
        F.col("total_amount").alias("amount"),
        F.timestamp_add("MINUTE", F.col("delay_minutes"), F.col("order_date")).alias("payment_date"),
        "status",
        transaction_id_for(F.col("payment_method"), F.col("number")).alias("transaction_id"),
    )
