"""Global order statistics without a single-task window.

A window with no ``partitionBy`` sorts the whole table in one task. Instead,
rows are range-partitioned on the ordering columns, so partition ``p`` only
holds rows that sort before those of partition ``p + 1``. A window over the
partition number counts the rows of each partition, and a running total of the partitions' sizes
(one row per partition, so its size is bounded by the partition count and it
is safe to broadcast) shifts the local numbers into global ones.

The range-partitioned table is checkpointed before it is used twice, so the
partition sizes and the local numbers come from the same assignment of rows
to partitions even if a task is retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.session import ensure_checkpoint_dir


def _partition_count(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def weight_before(
    df: DataFrame, order_cols: list[str], weight: str | None = None, out: str = "weight_before", partitions=None
) -> DataFrame:
    """Add ``out``: the total ``weight`` (1 per row by default) of the rows before each row.

    Rows are ordered by ``order_cols``, which should identify a row; ties are
    broken arbitrarily otherwise. The first row gets 0.
    """
    ensure_checkpoint_dir(df.sparkSession)
    n = _partition_count(df, partitions)
    w = F.lit(1).cast("bigint") if weight is None else F.col(weight).cast("bigint")
    ranged = df.withColumn("_w", w).repartitionByRange(n, *order_cols).withColumn("_part", F.spark_partition_id())
    ranged = ranged.checkpoint()
    before = Window.partitionBy("_part").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum("_w").over(before), F.lit(0)))
    sizes = ranged.groupBy("_part").agg(F.sum("_w").alias("_size"))
    # One row per partition: a window over it stays tiny.
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    out_df = local.join(F.broadcast(offsets), "_part").withColumn(out, F.col("_offset") + F.col("_local"))
    return out_df.drop("_w", "_part", "_local", "_offset")


def consecutive_numbers(df: DataFrame, order_cols: list[str], out: str = "row_number", partitions=None) -> DataFrame:
    """Number rows 1, 2, ... in the order of ``order_cols`` (which must be unique)."""
    return weight_before(df, order_cols, None, "_before", partitions).withColumn(
        out, F.col("_before") + F.lit(1)
    ).drop("_before")


def count_strictly_below(df: DataFrame, value: str, out: str, partitions=None) -> DataFrame:
    """Add ``out``: how many rows of ``df`` have a strictly smaller ``value``.

    Values are first counted (partial aggregation absorbs a value shared by
    many rows), the running totals are computed over the distinct values, and
    the result joins back on the value.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count("*").alias("_n"))
    below = weight_before(counts, [value], "_n", out, partitions).select(value, out)
    return df.join(below, value, "left")


def count_strictly_below_each(df: DataFrame, outputs: dict[str, str], partitions=None) -> DataFrame:
    """:func:`count_strictly_below` for several columns in one ranking pass.

    ``outputs`` maps each value column to its output column. The distinct
    values of all columns are stacked as (column, value) rows, cast to one
    exact decimal type, and ranked once; each column's count starts at the
    running total of the columns stacked before it, which is subtracted.
    """
    key_type = "decimal(38,2)"
    stacked = None
    for value in outputs:
        part = df.where(F.col(value).isNotNull()).select(
            F.lit(value).alias("_col"), F.col(value).cast(key_type).alias("_x")
        )
        stacked = part if stacked is None else stacked.unionByName(part)
    counts = stacked.groupBy("_col", "_x").agg(F.count("*").alias("_n"))
    ranked = weight_before(counts, ["_col", "_x"], "_n", "_before", partitions)
    starts = ranked.groupBy("_col").agg(F.min("_before").alias("_start"))
    below = ranked.join(F.broadcast(starts), "_col").select(
        "_col", "_x", (F.col("_before") - F.col("_start")).alias("_below")
    )
    out = df
    for value, name in outputs.items():
        one = below.where(F.col("_col") == value).select(F.col("_x").alias("_x"), F.col("_below").alias(name))
        out = out.join(one, out[value].cast(key_type) == one["_x"], "left").drop("_x")
    return out
