"""Approximate distinct counts, quantiles and heavy hitters.

Distinct counts use HyperLogLog++ and quantiles the Greenwald-Khanna
summary behind ``percentile_approx``: both are mergeable sketches, built per
task and combined after the shuffle, so a group of any size costs a fixed
amount of memory. Heavy hitters need no sketch at all: counting lines per
product is a partially aggregated group-by, exact and as cheap as a sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.operators.analytics import month_of
from bazaar.operators.staging import delivered_orders

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)
# A heavy hitter holds at least this share of the counted lines.
HEAVY_SHARE = 0.01


def approx_daily_buyers(orders: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct customers ordering on each day (any status)."""
    return (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy(F.col("order_date").cast("date").alias("order_day"))
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_buyers"))
    )


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per month: delivered orders with a value and the approximate p50, p90 and p99 of it."""
    valued = delivered_orders(orders).where(F.col("total_amount").isNotNull())
    q = F.percentile_approx("total_amount", list(QUANTILES), accuracy)
    out = valued.groupBy(month_of("order_date").alias("month")).agg(
        F.count("*").alias("orders"), q.alias("_q")
    )
    return out.select(
        "month",
        "orders",
        *[F.col("_q")[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
    )


def top_selling_products(items: DataFrame, orders: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Products holding at least ``share`` of the delivered lines, with their line counts."""
    ids = delivered_orders(orders).select("order_id")
    lines = (
        items.where(F.col("product_id").isNotNull())
        .join(ids, "order_id", "left_semi")
        .select("order_item_id", "product_id")
        .dropDuplicates(["order_item_id"])
    )
    counts = lines.groupBy("product_id").agg(F.count("*").alias("est_lines"))
    total = counts.agg(F.sum("est_lines")).scalar()
    return counts.where(F.col("est_lines") >= F.lit(share) * total)
