"""Change batches, the replay and the type-2 history."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from bazaar.operators import changes as ch
from bazaar.operators import history as hist
from bazaar.plans import changes as jobs
from bazaar.sources.published import current_table
from tests.helpers import assert_same, duck, rows

CASES = [
    ("patch_customers", jobs.PATCH_CUSTOMERS_SQL),
    ("patch_products", jobs.PATCH_PRODUCTS_SQL),
    ("advance_order_status", jobs.ADVANCE_ORDER_STATUS_SQL),
    ("reprice_products", jobs.REPRICE_PRODUCTS_SQL),
    ("append_new_customers", jobs.APPEND_NEW_CUSTOMERS_SQL),
    ("append_new_products", jobs.APPEND_NEW_PRODUCTS_SQL),
    ("stale_customer_patches", jobs.STALE_CUSTOMER_PATCHES_SQL),
    ("customer_snapshot_initial", jobs.CUSTOMER_SNAPSHOT_INITIAL_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf01, name, sql):
    assert_same(getattr(jobs, name)(spark, sf01), sql, sf01)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, sql):
    assert_same(getattr(jobs, name)(spark, odd_dir), sql, odd_dir)


ALLOWED = {("pending", "confirmed"), ("pending", "cancelled"), ("confirmed", "shipped"), ("shipped", "delivered")}


def brute_force_replay(source_dir):
    """Apply each batch in turn with pandas, row by row, as a plain reading of the rules."""
    con = duck(source_dir)
    customers = con.execute("SELECT * FROM shop_customers").df().set_index("customer_id", drop=False)
    orders = con.execute("SELECT order_id, status, updated_at FROM shop_orders").df().set_index("order_id", drop=False)
    orders["changes"] = 0
    feeds = {
        n: con.execute(f"SELECT DISTINCT * FROM {n}").df()
        for n in ["customer_patches", "order_status_changes", "customer_signups", "product_patches", "product_listings"]
    }
    batches = sorted(set().union(*[set(f["batch_at"]) for f in feeds.values()]))
    refused = []
    new_rows = []
    for b in batches:
        for _, p in feeds["customer_patches"][feeds["customer_patches"].batch_at == b].iterrows():
            if p.customer_id in customers.index:
                for c in ["first_name", "last_name", "email", "phone"]:
                    if p[c] is not None and not pd.isna(p[c]):
                        customers.at[p.customer_id, c] = p[c]
                customers.at[p.customer_id, "updated_at"] = p.updated_at
        for _, r in feeds["order_status_changes"][feeds["order_status_changes"].batch_at == b].iterrows():
            if r.order_id not in orders.index:
                refused.append((r.order_id, b, r.status, None, "unknown_order"))
                continue
            cur = orders.at[r.order_id, "status"]
            if (cur, r.status) in ALLOWED:
                orders.at[r.order_id, "status"] = r.status
                orders.at[r.order_id, "updated_at"] = r.updated_at
                orders.at[r.order_id, "changes"] += 1
            else:
                refused.append((r.order_id, b, r.status, cur, "not_allowed"))
        start = int(max(customers.index.max(), max([x[0] for x in new_rows], default=0)))
        signups = feeds["customer_signups"][feeds["customer_signups"].batch_at == b].sort_values("signup_ref")
        for i, (_, s) in enumerate(signups.iterrows(), start=1):
            new_rows.append((start + i, s))
        for cid, s in new_rows[len(new_rows) - len(signups):]:
            customers.loc[cid] = [cid, s.first_name, s.last_name, s.email, s.phone, s.date_of_birth, s.gender, b, b]
    # DuckDB hands DATE columns to pandas as timestamps; compare them as dates.
    customers["date_of_birth"] = pd.to_datetime(customers["date_of_birth"]).dt.date
    return customers, orders, refused


@pytest.fixture(scope="module")
def brute(sf01):
    return brute_force_replay(sf01)


def _clean(v):
    if v is None or (not isinstance(v, str) and pd.isna(v)):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def test_replay_change_batches_equals_brute_force(spark, sf01, brute):
    customers, _, _ = brute
    got = rows([tuple(r) for r in jobs.replay_change_batches(spark, sf01).collect()])
    expected = rows([tuple(_clean(v) for v in r) for r in customers.itertuples(index=False)])
    assert len(got) == len(expected)
    assert got == expected


def test_replay_order_status_equals_brute_force(spark, sf01, brute):
    _, orders, _ = brute
    got = rows([tuple(r) for r in jobs.replay_order_status_changes(spark, sf01).collect()])
    expected = rows([(int(r.order_id), r.status, _clean(r.updated_at), int(r.changes)) for r in orders.itertuples()])
    assert got == expected


def test_refused_status_changes_equals_brute_force(spark, sf01, brute):
    _, _, refused = brute
    got = rows([tuple(r) for r in jobs.refused_status_changes(spark, sf01).collect()])
    expected = rows([(int(o), _clean(b), req, cur, why) for o, b, req, cur, why in refused])
    assert got == expected


def test_apply_change_batch_counts(spark, sf01):
    got = {r.step: r.rows_applied for r in jobs.apply_change_batch(spark, sf01).collect()}
    con = duck(sf01)
    first = "(SELECT MIN(batch_at) FROM customer_patches)"
    assert got["customer_patch"] == con.execute(
        f"SELECT COUNT(DISTINCT customer_id) FROM customer_patches WHERE batch_at = {first} "
        "AND customer_id IN (SELECT customer_id FROM shop_customers)"
    ).fetchone()[0]
    assert got["new_customers"] == con.execute(
        f"SELECT COUNT(*) FROM customer_signups WHERE batch_at = {first}"
    ).fetchone()[0]
    assert got["new_products"] == con.execute(
        f"SELECT COUNT(*) FROM product_listings WHERE batch_at = {first}"
    ).fetchone()[0]
    assert set(got) == set(jobs.STEPS)


def test_tables_after_a_batch_are_readable(spark, sf01):
    applied = {r.step: r.rows_applied for r in jobs.apply_change_batch(spark, sf01).collect()}
    customers, products, orders = (current_table(spark, "batch", t, k) for t, k in jobs.STATE_KEYS.items())
    before = jobs.read_state(spark, sf01)
    assert customers.count() == before["shop_customers"].count() + applied["new_customers"]
    assert products.count() == before["shop_products"].count() + applied["new_products"]
    moved = orders.select("order_id", "status").exceptAll(before["shop_orders"].select("order_id", "status"))
    assert moved.count() == applied["order_status"]


def test_appended_customers_are_readable(spark, sf01):
    added = jobs.append_new_customers(spark, sf01)
    now = current_table(spark, "appended_customers", "shop_customers", "customer_id")
    before = jobs.read_state(spark, sf01)["shop_customers"]
    assert rows(now.collect()) == rows(before.unionByName(added.select(*before.columns)).collect())


def test_later_snapshots_write_only_touched_customers(spark, sf01):
    run = jobs.customer_history(spark, sf01)
    patched = jobs.replay(spark, sf01).delta(spark, "shop_customers", 0)
    assert spark.read.parquet(f"{run.snapshots[1]}/kind=open").count() == patched.count()
    everyone = jobs.replay(spark, sf01).state(spark, "shop_customers")
    assert run.open_versions(spark).count() == everyone.count()


def test_customers_as_of_equals_history_folded_by_hand(spark, sf01):
    at = jobs.AS_OF_INSTANT
    expected = {}
    for r in jobs.customer_history_replay(spark, sf01).select("customer_id", "email", "valid_from").collect():
        if r.valid_from <= at and (r.customer_id not in expected or r.valid_from > expected[r.customer_id][0]):
            expected[r.customer_id] = (r.valid_from, r.email)
    got = {r.customer_id: (r.valid_from, r.email) for r in jobs.customers_as_of(spark, sf01).collect()}
    assert got == expected


def test_history_properties(spark, sf01):
    h = jobs.customer_history_replay(spark, sf01)
    open_per_key = h.groupBy("customer_id").agg(F.count_if(F.col("valid_to").isNull()).alias("n"))
    assert open_per_key.where("n <> 1").count() == 0
    from pyspark.sql import Window

    w = Window.partitionBy("customer_id").orderBy("valid_from")
    gaps = h.withColumn("next_from", F.lead("valid_from").over(w)).where(
        F.col("next_from").isNotNull() & ~F.col("valid_to").eqNullSafe(F.col("next_from"))
    )
    assert gaps.count() == 0
    again = jobs.customer_history_replay(spark, sf01)
    assert again.count() == h.count()


def test_scd2_golden_case(spark):
    schema = "customer_id bigint, phone string, updated_at timestamp_ntz"
    d = lambda s: dt.datetime.fromisoformat(s)
    run1 = spark.createDataFrame(
        [(1, "a", d("2024-01-01")), (2, "b", d("2024-01-01")), (3, "c", d("2024-01-10")),
         (4, "d", d("2024-01-01")), (5, "e", d("2024-01-01"))], schema)
    run2 = spark.createDataFrame(
        [(1, "a2", d("2024-02-01")), (2, "b2", d("2024-01-01")), (3, "c2", d("2024-01-05")),
         (5, "e", d("2024-02-01")), (6, "f", d("2024-02-01"))], schema)
    initial = hist.scd2_initial(run1)
    step = hist.scd2_changes(initial, run2, "customer_id")
    got = sorted((r.customer_id, r.phone, r.valid_from, r.valid_to) for r in step.collect())
    expected_open = [(1, "a2", d("2024-02-01"), None), (2, "b", d("2024-01-01"), None), (3, "c", d("2024-01-10"), None),
                     (4, "d", d("2024-01-01"), None), (5, "e", d("2024-02-01"), None), (6, "f", d("2024-02-01"), None)]
    expected_closed = [(1, "a", d("2024-01-01"), d("2024-02-01")), (5, "e", d("2024-01-01"), d("2024-02-01"))]
    assert got == sorted(expected_open + expected_closed)
    # Applying run 2 again to the new open set changes nothing.
    open2 = step.where("kind = 'open'").drop("kind")
    again = hist.scd2_changes(open2, run2, "customer_id")
    assert again.where("kind = 'closed'").count() == 0
    assert sorted(tuple(r) for r in again.drop("kind").collect()) == sorted(tuple(r) for r in open2.collect())


def test_scd2_rejects_missing_timestamp(spark):
    df = spark.createDataFrame([(1, None)], "customer_id bigint, updated_at timestamp_ntz")
    with pytest.raises(hist.MissingTimestampError):
        hist.require_timestamps(df)


def test_patch_rejects_two_changes_for_one_key(spark):
    customers = spark.createDataFrame([(1, "a", None, None, None, dt.datetime(2024, 1, 1))],
                                      "customer_id bigint, first_name string, last_name string, email string, phone string, updated_at timestamp_ntz")
    patches = spark.createDataFrame([(1, dt.datetime(2025, 1, 6), "x", dt.datetime(2025, 1, 6)),
                                     (1, dt.datetime(2025, 1, 6), "y", dt.datetime(2025, 1, 6))],
                                    "customer_id bigint, batch_at timestamp_ntz, first_name string, updated_at timestamp_ntz")
    with pytest.raises(ch.ConflictingChangeError):
        ch.patch_customers(customers, patches)


def test_patch_with_missing_column_keeps_values(spark):
    products = spark.createDataFrame([(1, "n", "cat", "sub", "br", 10.0, 5.0)],
                                     "product_id bigint, name string, category string, subcategory string, brand string, price double, cost double")
    patches = spark.createDataFrame([(1, dt.datetime(2025, 1, 6), 12.0)], "product_id bigint, batch_at timestamp_ntz, price double")
    out = ch.patch_products(products, patches).collect()[0]
    assert (out.price, out.cost, out.category, out.brand) == (12.0, 5.0, "cat", "br")


def test_reprice_floors_and_nulls(spark):
    from decimal import Decimal as D

    products = spark.createDataFrame([(1, D("1000.00"), D("100.00")), (2, D("1000.00"), None), (3, D("10.00"), D("10.00"))],
                                     "product_id bigint, price decimal(10,2), cost decimal(10,2)")
    rates = spark.createDataFrame([(1, D("-0.99"), D("0.10")), (2, D("0.10"), D("0.05")), (3, None, D("-0.99"))],
                                  "product_id bigint, price_rate decimal(4,2), cost_rate decimal(4,2)")
    got = sorted(tuple(r) for r in ch.reprice_products(products, rates).collect())
    assert got == [(1, D("50.00"), D("110.00")), (2, D("1100.00"), None), (3, None, D("20.00"))]


def test_consecutive_numbers_ignore_partitioning(spark):
    from bazaar.operators.ranking import consecutive_numbers

    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k")).repartition(13)
    got = consecutive_numbers(df, ["k"], "n", partitions=7).collect()
    assert sorted((r.k, r.n) for r in got) == [(k, k + 1) for k in range(5000)]


def test_replay_on_odd_rows_equals_brute_force(spark, odd_dir):
    customers, orders, _ = brute_force_replay(odd_dir)
    got = rows([tuple(r) for r in jobs.replay_change_batches(spark, odd_dir).collect()])
    expected = rows([tuple(_clean(v) for v in r) for r in customers.itertuples(index=False)])
    assert got == expected
    got_orders = rows([tuple(r) for r in jobs.replay_order_status_changes(spark, odd_dir).collect()])
    assert got_orders == rows(
        [(int(r.order_id), r.status, _clean(r.updated_at), int(r.changes)) for r in orders.itertuples()]
    )


def test_count_strictly_below_each_equals_brute_force(spark):
    from decimal import Decimal as D

    from bazaar.operators.ranking import count_strictly_below_each

    # Made-up values with ties, NULLs and one value shared by many rows.
    vals = [(i, i % 7 if i % 11 else None, D(i % 5) / 4, -(i % 3)) for i in range(300)] + [(1000 + i, 3, D("0.5"), 0) for i in range(200)]
    df = spark.createDataFrame(vals, "id bigint, a int, b decimal(10,2), c int").repartition(9)
    got = {r.id: (r.wa, r.wb, r.wc) for r in count_strictly_below_each(df, {"a": "wa", "b": "wb", "c": "wc"}, 5).collect()}

    def below(col, x):
        return None if x is None else sum(1 for v in vals if v[col] is not None and v[col] < x)

    assert got == {v[0]: (below(1, v[1]), below(2, v[2]), below(3, v[3])) for v in vals}


def test_history_from_deltas_equals_history_from_full_states(spark, sf01):
    """Snapshots taken from each batch's delta equal those taken from the whole table."""
    run = jobs.replay(spark, sf01)
    open_versions = hist.scd2_initial(jobs.read_state(spark, sf01)["shop_customers"])
    closed = []
    for i in range(len(run.batches)):
        step = hist.scd2_changes(open_versions, run.state(spark, "shop_customers", i), "customer_id")
        step = step.cache()
        closed.append(step.where("kind = 'closed'").drop("kind"))
        open_versions = step.where("kind = 'open'").drop("kind")
    cols = [c for c in open_versions.columns]
    expected = open_versions.select(*cols)
    for c in closed:
        expected = expected.unionByName(c.select(*cols))
    got = jobs.customer_history_replay(spark, sf01).select(*cols)
    assert rows([tuple(r) for r in got.collect()]) == rows([tuple(r) for r in expected.collect()])


def test_newest_state_takes_latest_delta(spark):
    from bazaar.operators.versions import newest_state

    base = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k bigint, v string")
    d1 = spark.createDataFrame([(2, "b1"), (4, "d1")], "k bigint, v string")
    d2 = spark.createDataFrame([(2, "b2"), (3, None)], "k bigint, v string")
    got = sorted(tuple(r) for r in newest_state(base, [d1, d2], "k").collect())
    assert got == [(1, "a"), (2, "b2"), (3, None), (4, "d1")]


def test_batch_check_names_the_conflicting_feed(spark):
    ok = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    bad = spark.createDataFrame([(1, "a"), (1, "b")], "k bigint, v string")
    ch.require_one_change_per_key_each([("ok", ok, "k")])
    with pytest.raises(ch.ConflictingChangeError, match="second"):
        ch.require_one_change_per_key_each([("first", ok, "k"), ("second", bad, "k")])
