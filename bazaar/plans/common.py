"""Helpers shared by the jobs: reading the sources and storing results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar.session import ensure_checkpoint_dir
from bazaar.sources.io import materialize_table, new_run_dir, source_scan


def load(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    """The named landed tables, read with their declared schemas."""
    return [source_scan(spark, source_dir, n) for n in names]


def store(spark: SparkSession, df: DataFrame, area: str, name: str) -> DataFrame:
    """Write ``df`` as a new table version below the workspace and return it."""
    ensure_checkpoint_dir(spark)
    return materialize_table(df, f"{new_run_dir(spark, area)}/{name}")
