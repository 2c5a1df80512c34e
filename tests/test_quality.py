"""Loading, guarding and checking the landed tables."""

import pytest
from pyspark.sql import functions as F

from bazaar.operators import quality as q
from bazaar.plans import quality as jobs
from tests.helpers import assert_same, duck

CASES = [
    ("table_row_counts", jobs.TABLE_ROW_COUNTS_SQL),
    ("modified_customer_count", jobs.MODIFIED_CUSTOMER_COUNT_SQL),
    ("max_keys", jobs.MAX_KEYS_SQL),
    ("check_unique_keys", jobs.CHECK_UNIQUE_KEYS_SQL),
    ("check_not_null_columns", jobs.CHECK_NOT_NULL_COLUMNS_SQL),
    ("orphan_order_items", jobs.ORPHAN_ORDER_ITEMS_SQL),
    ("orders_of_unknown_customers", jobs.ORDERS_OF_UNKNOWN_CUSTOMERS_SQL),
    ("enforce_order_key", jobs.ENFORCE_ORDER_KEY_SQL),
    ("dedupe_payments", jobs.DEDUPE_PAYMENTS_SQL),
    ("quarantine_order_items", jobs.QUARANTINE_ORDER_ITEMS_SQL),
    ("payment_rule_violations", jobs.PAYMENT_RULE_VIOLATIONS_SQL),
    ("line_totals_recomputed", jobs.LINE_TOTALS_RECOMPUTED_SQL),
    ("product_name_refresh", jobs.PRODUCT_NAME_REFRESH_SQL),
    ("run_data_tests", jobs.RUN_DATA_TESTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf01, name, sql):
    assert_same(getattr(jobs, name)(spark, sf01), sql, sf01)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, sql):
    assert_same(getattr(jobs, name)(spark, odd_dir), sql, odd_dir)


def test_declared_tests_count():
    tests = q.declared_tests()
    assert len(tests) == 38
    assert sum(t.check == "unique" for t in tests) == 8
    assert sum(t.check == "not_null" for t in tests) == 29


def test_primary_key_guard_raises_on_repeated_key(spark, sf01):
    items = spark.read.parquet(f"{sf01}/shop_order_items.parquet")
    with pytest.raises(q.KeyViolationError):
        q.enforce_primary_key(items, "order_item_id")


def test_primary_key_guard_raises_on_null_key(spark):
    df = spark.createDataFrame([(1, "a"), (None, "b")], "k bigint, v string")
    with pytest.raises(q.KeyViolationError):
        q.enforce_primary_key(df, "k")


def test_strict_distinct_rejects_differing_copies(spark):
    from bazaar.operators.dedupe import ConflictingRowsError, strict_distinct

    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (2, "c")], "k bigint, v string")
    with pytest.raises(ConflictingRowsError):
        strict_distinct(df, "k")


def test_load_shop_sources_accounts_for_every_row(spark, odd_dir):
    got = {r.table_name: r for r in jobs.load_shop_sources(spark, odd_dir).collect()}
    con = duck(odd_dir)
    for name, key in [("shop_order_items", "order_item_id"), ("shop_payments", "payment_id"), ("shop_customers", "customer_id")]:
        r = got[name]
        read = con.execute(f"SELECT COUNT(*) FROM {name}").fetchone()[0]
        loaded = con.execute(
            f"SELECT COUNT(*) FROM (SELECT {key} FROM (SELECT DISTINCT * FROM {name}) WHERE {key} IS NOT NULL "
            f"GROUP BY {key} HAVING COUNT(*) = 1)"
        ).fetchone()[0]
        assert r.rows_read == read
        assert r.rows_loaded == loaded
        assert r.rows_read == r.rows_loaded + r.rows_rejected + r.exact_repeats_dropped


def test_every_rejected_row_is_quarantined(spark, tmp_path):
    rows = [(1, "a"), (1, "a"), (2, "b"), (2, "c"), (2, "c"), (None, "d"), (None, "d"), (3, None)]
    df = spark.createDataFrame(rows, "k bigint, v string")
    counts = jobs.load_keyed(df, "k", str(tmp_path), "t").first()
    assert (counts.rows_read, counts.rows_loaded, counts.rows_rejected, counts.exact_repeats_dropped) == (8, 2, 5, 1)
    kept = sorted(tuple(r) for r in spark.read.parquet(f"{tmp_path}/t").collect())
    aside = sorted(spark.read.parquet(f"{tmp_path}/t_quarantine").collect(), key=str)
    assert kept == [(1, "a"), (3, None)]
    assert [tuple(r) for r in aside] == [(2, "b"), (2, "c"), (2, "c"), (None, "d"), (None, "d")]


def test_quality_report_catches_dirty_input(spark):
    customers = spark.createDataFrame(
        [(1, "a", "x"), (1, "a", "x"), (2, None, "y"), (None, "c", "z")],
        "customer_id bigint, first_name string, last_name string",
    )
    tables = {"c": customers, "d": customers.select(F.col("customer_id").alias("customer_key"))}
    tests = [
        q.DataTest("c", "customer_id", "unique"),
        q.DataTest("c", "first_name", "not_null"),
        q.DataTest("c", "customer_id", "not_null"),
        q.DataTest("d", "customer_key", "relationships", "c", "customer_id"),
    ]
    got = {(r.column_name, r.check_name): r.failures for r in q.quality_report(tables, tests).collect()}
    assert got == {
        ("customer_id", "unique"): 1,
        ("first_name", "not_null"): 1,
        ("customer_id", "not_null"): 1,
        ("customer_key", "relationships"): 0,
    }


def test_payments_from_orders(spark):
    import datetime as dt
    from decimal import Decimal as D

    from bazaar.functions.expressions import transaction_id_ok
    from bazaar.operators.orders import payments_from_orders

    t = dt.datetime(2024, 5, 1, 10, 0)
    orders = spark.createDataFrame(
        [(1, t, D("100.00")), (2, t, None), (3, t, D("5.50")), (4, t, D("1.00")), (5, t, D("9.99"))],
        "order_id bigint, order_date timestamp_ntz, total_amount decimal(10,2)")
    # Made-up payment attempts, one per order, with each kind of method.
    attempts = spark.createDataFrame(
        [(1, "eSewa", "completed", 5, 42), (2, "Cash on Delivery", "pending", 0, 7),
         (3, "Credit Card", "failed", 1440, 123456), (4, None, "completed", 3, 1), (6, "Khalti", "completed", 1, 2)],
        "order_id bigint, payment_method string, status string, delay_minutes int, number int")
    got = payments_from_orders(orders, attempts)
    rows_ = sorted(tuple(r) for r in got.collect())
    assert rows_ == [
        (1, 1, "eSewa", D("100.00"), t + dt.timedelta(minutes=5), "completed", "ESE000042"),
        (2, 2, "Cash on Delivery", None, t, "pending", None),
        (3, 3, "Credit Card", D("5.50"), t + dt.timedelta(days=1), "failed", "CRE123456"),
        (4, 4, None, D("1.00"), t + dt.timedelta(minutes=3), "completed", None),
    ]
    assert got.where(~transaction_id_ok(got.payment_method, got.transaction_id)).count() == 0
