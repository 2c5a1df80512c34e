"""Removing exact repeated rows.

Rows that share a key in the shop's line and payment tables are copies of one
another, so keeping one row per key is exact. Lines and payments are made
distinct on (order id, line or payment id) by a partially aggregated
distinct, which removes copies inside each task and then spreads the rows by
both ids, so an order holding a large share of all lines is still split
across many tasks; the per-order sums that follow aggregate partially again
before their own, much smaller, shuffle by order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ConflictingRowsError(ValueError):
    """Rows that share a key differ, so no single row can be chosen."""


def distinct_by(df: DataFrame, *keys: str) -> DataFrame:
    """One row per key; valid when rows sharing a key are copies."""
    return df.dropDuplicates(list(keys))


def lines_per_order(items: DataFrame) -> DataFrame:
    """Order lines, each (order_id, order_item_id) once."""
    return items.dropDuplicates(["order_id", "order_item_id"])


def payments_per_order(payments: DataFrame) -> DataFrame:
    """Payments, each (order_id, payment_id) once."""
    return payments.dropDuplicates(["order_id", "payment_id"])


def strict_distinct(df: DataFrame, key: str) -> DataFrame:
    """One row per key, failing when rows that share a key are not identical.

    One aggregation does both jobs: the smallest and largest whole row per key
    agree exactly when every row of the key is the same. Partial aggregation
    collapses copies before the shuffle. The result is checkpointed so the
    check and the caller read the same materialized rows.
    """
    cols = df.columns
    row = F.struct(*[F.col(c) for c in cols])
    grouped = df.groupBy(key).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    grouped = grouped.checkpoint()
    conflicts = grouped.where(~F.col("_lo").eqNullSafe(F.col("_hi")))
    if not conflicts.isEmpty():
        sample = [r[key] for r in conflicts.select(key).limit(5).collect()]
        raise ConflictingRowsError(f"rows sharing {key} differ, e.g. {key} in {sample}")
    return grouped.select("_lo.*")
