"""Reading the text and vector tables and keeping intermediate results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.sources.io import materialize_table, new_run_dir, table_path


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """The landed table ``name`` below ``location``."""
    return spark.read.parquet(table_path(location, name))


def stored(df: DataFrame, area: str) -> DataFrame:
    """Write ``df`` to the shared workspace and read it back.

    Later steps then start from files that every executor can reach, so a lost
    executor costs no more than the tasks it was running.
    """
    return materialize_table(df, new_run_dir(df.sparkSession, f"llm/{area}"))


def id_fold(id_col: str, folds: int) -> Column:
    """A row's fold: the CRC-32 of its id, written as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(folds))
