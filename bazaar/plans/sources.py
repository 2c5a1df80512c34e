"""Jobs that land, load and export the shop's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from bazaar import schemas
from bazaar.operators.sampling import sample_by_key
from bazaar.plans.common import load
from bazaar.sources.io import csv_export, new_run_dir, seed_load

SOURCE_NAMES = tuple(schemas.SOURCES)

# Customers drawn for each change batch, and the seed that makes the draw repeatable.
SAMPLE_SIZE = 1000
SAMPLE_SEED = 7


def export_csv(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each table as a CSV folder named after it; one row per table with rows written.

    The rows are counted while they are written (an observed metric of the
    write itself), so the export reads each table once.
    """
    counts = []
    for name, df in tables.items():
        seen = Observation(f"export_{name}")
        csv_export(df.observe(seen, F.count(F.lit(1)).alias("rows")), f"{out_dir.rstrip('/')}/{name}")
        counts.append((name, int(seen.get["rows"])))
    return spark.createDataFrame(counts, "table_name string, rows_written bigint")


def export_sources_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the five source tables, repeats included, to a new folder in the workspace."""
    tables = dict(zip(SOURCE_NAMES, load(spark, source_dir, *SOURCE_NAMES)))
    return export_csv(spark, tables, new_run_dir(spark, "csv_export"))


def load_dropoff_seed(spark: SparkSession, csv_path: str) -> DataFrame:
    """The drop-off location seed from a CSV file with a header, in its declared types."""
    schema, _ = schemas.SEEDS["dropoff_locations"]
    return seed_load(spark, csv_path, schema)


def sample_customers(spark: SparkSession, source_dir: str, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    """A repeatable sample of ``n`` distinct customers, unchanged rows."""
    (customers,) = load(spark, source_dir, "shop_customers")
    return sample_by_key(customers, "customer_id", n, seed)
