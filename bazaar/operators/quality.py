"""Data-quality checks: uniqueness, completeness and referential integrity.

Each check returns a DataFrame of violations; an empty result means the check
passes. The report runs every declared check as one Spark job: NULL checks of
a table share one aggregation pass, each uniqueness check is one grouped
count, and the relationship check is an anti join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class KeyViolationError(ValueError):
    """A key that must be unique and non-NULL is NULL or repeated."""


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values stored in more than one row, with their row counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where the column is NULL."""
    return df.where(F.col(column).isNull())


def check_relationship(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row."""
    parents = parent.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return child.where(F.col(column).isNotNull()).join(
        parents, F.col(column) == F.col("_parent_key"), "left_anti"
    )


def enforce_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Return ``df`` unchanged if ``key`` is never NULL or repeated, else raise.

    One grouped count answers both questions (a NULL key forms its own group),
    and the check stops at the first offending group.
    """
    bad = (
        df.groupBy(key)
        .agg(F.count("*").alias("_n"))
        .where(F.col(key).isNull() | (F.col("_n") > 1))
    )
    if not bad.isEmpty():
        sample = [r[key] for r in bad.limit(5).collect()]
        raise KeyViolationError(f"{key} is NULL or repeated, e.g. {sample}")
    return df


@dataclass(frozen=True)
class DataTest:
    table: str
    column: str
    check: str  # unique, not_null or relationships
    parent: str | None = None
    parent_field: str | None = None


def declared_tests() -> list[DataTest]:
    """The 38 data tests declared on the staged sources, the seed and the dimension."""
    not_null = {
        "stg__customers": ["customer_id", "first_name", "last_name"],
        "stg__dropoff_locations": ["id", "name", "latitude", "longitude"],
        "stg__orders": ["order_id", "customer_id", "order_date", "total_amount"],
        "stg__order_items": ["order_item_id", "order_id", "product_id", "quantity", "unit_price"],
        "stg__payments": ["payment_id", "order_id", "payment_method", "amount", "payment_date"],
        "stg__products": ["product_id", "name", "price"],
        "dim_customers": ["customer_key"],
        "dropoff_locations": ["id", "name", "latitude", "longitude"],
    }
    unique = {
        "stg__customers": "customer_id",
        "stg__dropoff_locations": "id",
        "stg__orders": "order_id",
        "stg__order_items": "order_item_id",
        "stg__payments": "payment_id",
        "stg__products": "product_id",
        "dim_customers": "customer_key",
        "dropoff_locations": "id",
    }
    tests = [DataTest(t, c, "unique") for t, c in unique.items()]
    tests += [DataTest(t, c, "not_null") for t, cols in not_null.items() for c in cols]
    tests.append(DataTest("dim_customers", "customer_key", "relationships", "stg__customers", "customer_id"))
    return tests


def _row(table: str, column: str, check: str, failures) -> DataFrame:
    return failures.select(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.lit(check).alias("check_name"),
        F.col("failures").cast("bigint").alias("failures"),
    )


def quality_report(tables: dict[str, DataFrame], tests: list[DataTest] | None = None) -> DataFrame:
    """One (table_name, column_name, check_name, failures, passed) row per test.

    failures: for unique, distinct non-NULL values stored more than once; for
    not_null, NULL rows; for relationships, non-NULL child rows without parent.
    """
    tests = declared_tests() if tests is None else tests
    parts: list[DataFrame] = []
    by_table: dict[str, list[str]] = {}
    for t in tests:
        if t.check == "not_null":
            by_table.setdefault(t.table, []).append(t.column)
    for table, cols in by_table.items():
        counts = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stack = counts.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("failures")) for c in cols])
            ).alias("r")
        )
        parts.append(
            stack.select(
                F.lit(table).alias("table_name"),
                F.col("r.column_name").alias("column_name"),
                F.lit("not_null").alias("check_name"),
                F.col("r.failures").cast("bigint").alias("failures"),
            )
        )
    for t in tests:
        if t.check == "unique":
            failures = check_unique(tables[t.table], t.column).agg(F.count("*").alias("failures"))
            parts.append(_row(t.table, t.column, "unique", failures))
        elif t.check == "relationships":
            orphans = check_relationship(tables[t.table], t.column, tables[t.parent], t.parent_field)
            parts.append(_row(t.table, t.column, "relationships", orphans.agg(F.count("*").alias("failures"))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)


# ------------------------------------------------------------ load with keys


def split_by_key(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Collapse exact repeats and separate rows whose key cannot be trusted.

    Returns (per_key, stats source): ``per_key`` has one row per key value
    (NULL key included) with the number of distinct row versions, the number
    of stored copies and the row itself when there is a single version. A key
    is loadable when it is not NULL and has exactly one version.
    """
    cols = df.columns
    versions = df.groupBy(*cols).agg(F.count("*").alias("_copies"))
    per_key = versions.groupBy(key).agg(
        F.count("*").alias("_versions"),
        F.sum("_copies").alias("_copies"),
        F.first(F.struct(*[F.col(c) for c in cols])).alias("_row"),
    )
    loadable = F.col(key).isNotNull() & (F.col("_versions") == 1)
    return per_key.withColumn("_loadable", loadable), per_key


def load_stats(per_key: DataFrame, table_name: str) -> DataFrame:
    """rows_read, rows_loaded, rows_rejected and exact_repeats_dropped of one table.

    Repeats of a loaded row count as dropped; every stored row of a rejected
    key (NULL or with differing versions) counts as rejected.
    """
    return per_key.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("rows_read"),
        F.count_if(F.col("_loadable")).cast("bigint").alias("rows_loaded"),
        F.coalesce(F.sum(F.when(~F.col("_loadable"), F.col("_copies"))), F.lit(0)).cast("bigint").alias("rows_rejected"),
        F.coalesce(F.sum(F.when(F.col("_loadable"), F.col("_copies") - 1)), F.lit(0)).cast("bigint").alias(
            "exact_repeats_dropped"
        ),
    ).select(F.lit(table_name).alias("table_name"), "*")
