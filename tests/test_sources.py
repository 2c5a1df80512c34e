"""CSV export round trips and the repeatable customer sample."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar import schemas
from bazaar.plans import sources as src
from bazaar.sources import io
from bazaar.sources.io import csv_read, new_run_dir, source_scan
from tests.helpers import rows


def _multiset(df):
    return rows([tuple(r) for r in df.collect()])


def test_export_sources_round_trip(spark, odd_dir):
    out = new_run_dir(spark, "test_export")
    tables = {n: source_scan(spark, odd_dir, n) for n in src.SOURCE_NAMES}
    counts = {r.table_name: r.rows_written for r in src.export_csv(spark, tables, out).collect()}
    for name, df in tables.items():
        assert counts[name] == df.count()
        back = csv_read(spark, f"{out}/{name}", schemas.ALL_TABLES[name])
        assert _multiset(back) == _multiset(df)
        header = spark.read.text(f"{out}/{name}").first().value
        assert header == ",".join(f.name for f in schemas.ALL_TABLES[name].fields)


def test_export_keeps_awkward_text(spark):
    # Made-up customer rows with text that CSV must quote or escape.
    awkward = [
        (1, "a,b", 'say "hi"', "", None, dt.date(1990, 1, 1), "line\nbreak", dt.datetime(2024, 1, 1, 1, 2, 3, 456789), None),
        (2, "राम", "  spaced  ", None, "+977-1", None, "", dt.datetime(2024, 2, 29), dt.datetime(2024, 3, 1)),
        (2, "राम", "  spaced  ", None, "+977-1", None, "", dt.datetime(2024, 2, 29), dt.datetime(2024, 3, 1)),
    ]
    df = spark.createDataFrame(awkward, schemas.CUSTOMERS)
    out = new_run_dir(spark, "test_awkward")
    counts = src.export_csv(spark, {"shop_customers": df}, out).collect()
    assert counts[0].rows_written == 3
    back = csv_read(spark, f"{out}/shop_customers", schemas.CUSTOMERS)
    assert _multiset(back) == _multiset(df)


def test_export_sources_counts(spark, sf001):
    got = {r.table_name: r.rows_written for r in src.export_sources_csv(spark, sf001).collect()}
    assert got == {n: source_scan(spark, sf001, n).count() for n in src.SOURCE_NAMES}


def test_sample_is_exact_distinct_and_repeatable(spark, sf01):
    customers = source_scan(spark, sf01, "shop_customers")
    a = src.sample_customers(spark, sf01)
    ids = [r.customer_id for r in a.collect()]
    assert len(ids) == min(1000, customers.count()) == len(set(ids))
    from bazaar.operators.sampling import sample_by_key

    again = sorted(r.customer_id for r in sample_by_key(customers.repartition(11), "customer_id", 1000, 7).collect())
    assert again == sorted(ids)
    other = sorted(r.customer_id for r in sample_by_key(customers, "customer_id", 1000, 8).collect())
    assert other != sorted(ids)
    # Rows are unchanged customer rows.
    assert set(_multiset(a)) <= set(_multiset(customers))


def test_sample_smaller_table_returns_all(spark):
    from bazaar.operators.sampling import sample_by_key

    df = spark.range(0, 37).select(F.col("id").alias("customer_id"))
    assert sorted(r.customer_id for r in sample_by_key(df, "customer_id", 1000, 7).collect()) == list(range(37))


def test_every_key_can_be_drawn(spark):
    from bazaar.operators.sampling import sample_by_key

    df = spark.range(0, 20).select(F.col("id").alias("k"))
    seen = set()
    for seed in range(60):
        seen |= {r.k for r in sample_by_key(df, "k", 3, seed).collect()}
    assert seen == set(range(20))


def test_seed_with_a_row_that_does_not_parse_fails_to_load(spark, tmp_path):
    (tmp_path / "seed.csv").write_text("id,latitude\n1,27.5\n2,north\n")
    with pytest.raises(Exception, match="(?i)malformed|FAILFAST"):
        io.seed_load(spark, str(tmp_path / "seed.csv"), T.StructType.fromDDL("id int, latitude decimal(10,6)"))


def test_marker_appears_whole_and_is_never_replaced(spark, tmp_path):
    path = f"{tmp_path}/step.committed"
    io.write_marker(spark, path, "first")
    with pytest.raises(FileExistsError):
        io.write_marker(spark, path, "second")
    assert io.read_marker(spark, path) == "first"
