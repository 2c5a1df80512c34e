"""Replayed catalogue, published marts, merged accounts and order totals, against plain versions."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from bazaar.operators import replay as rp
from bazaar.operators.marts import counted_lines
from bazaar.plans import changes, identity, marts, quality, refresh
from bazaar.sources.io import new_run_dir
from bazaar.sources.published import current_table
from tests.helpers import assert_same, duck, rows

PATCHED = ("price", "cost", "category", "subcategory", "brand")


def replay_catalogue_by_hand(source_dir):
    """Final products and their versions, batch by batch and row by row."""
    con = duck(source_dir)
    fetch = lambda sql: [dict(zip([c[0] for c in con.description], r)) for r in con.execute(sql).fetchall()]
    products = {r["product_id"]: r for r in fetch("SELECT * FROM shop_products")}
    versions = {key: [[dict(r), None, None]] for key, r in products.items()}
    patches, listings = fetch("SELECT DISTINCT * FROM product_patches"), fetch("SELECT DISTINCT * FROM product_listings ORDER BY listing_ref")
    for batch in sorted({r["batch_at"] for r in patches + listings}):
        for p in patches:
            if p["batch_at"] == batch and p["product_id"] in products:
                product = products[p["product_id"]]
                before = [product[c] for c in PATCHED]
                product.update({c: p[c] for c in PATCHED if p[c] is not None})
                if before != [product[c] for c in PATCHED]:
                    versions[p["product_id"]][-1][2] = batch
                    versions[p["product_id"]].append([dict(product), batch, None])
        for new in [r for r in listings if r["batch_at"] == batch]:
            key = max(products, default=0) + 1
            name = " ".join(filter(None, [new["brand"], new["subcategory"]]))
            products[key] = {"product_id": key, "name": name} | {c: new[c] for c in ("category", "subcategory", "brand", "price", "cost", "weight_kg")} | {"created_at": batch}
            versions[key] = [[dict(products[key]), batch, None]]
    return products, [(*r.values(), i + 1, start, end) for of in versions.values() for i, (r, start, end) in enumerate(of)]


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_catalogue_and_its_history_equal_the_replay_by_hand(spark, folder, request):
    source_dir = request.getfixturevalue(folder)
    products, versions = replay_catalogue_by_hand(source_dir)
    assert rows(changes.replay_product_changes(spark, source_dir).collect()) == rows(p.values() for p in products.values())
    history = changes.product_history_replay(spark, source_dir)
    assert rows(history.collect()) == rows(versions)


def test_patch_is_ignored_until_its_product_is_listed(spark):
    at = [dt.datetime(2025, 1, day) for day in (1, 2, 3)]
    products = spark.createDataFrame([(1, D("5.00"), None), (2, None, "x")], "id bigint, price decimal(10,2), brand string")
    added = spark.createDataFrame([(3, None, "new", at[1])], "id bigint, price decimal(10,2), brand string, batch_at timestamp_ntz")
    patches = [(1, at[0], None, "a"), (1, at[2], D("5.00"), "a"), (3, at[0], D("1.00"), "early"), (3, at[1], D("2.00"), "early"), (3, at[2], D("3.00"), None), (9, at[0], D("1.00"), "none")]
    feed = spark.createDataFrame(patches, "id bigint, batch_at timestamp_ntz, price decimal(10,2), brand string")
    replayed = rp.replayed_patches(products, added, feed, "id", ("price", "brand"), ("patch", "add"))
    assert rows(replayed.collect()) == rows(
        [(1, D("5.00"), "a", at[0], "patch", False), (1, D("5.00"), "a", at[2], "patch", True), (3, None, "new", at[1], "add", False), (3, D("3.00"), "new", at[2], "patch", True)]
    )
    history = rp.versions_by_value(products, replayed, "id", ("price", "brand"))
    assert rows(history.select("id", "version", "valid_from", "valid_to").collect()) == rows(
        [(1, 1, None, at[0]), (1, 2, at[0], None), (2, 1, None, None), (3, 1, at[1], at[2]), (3, 2, at[2], None)]
    )
    assert rp.replayed_patches(products, added.limit(0), feed.limit(0), "id", ("price", "brand"), ("patch", "add")).count() == 0


def test_stopped_replay_goes_on_with_the_missing_tables(spark, sf001, monkeypatch):
    written, real = [], changes.materialize_table

    def stops_at_orders(df, path):
        if "replay/shop_orders" in path:
            raise OSError("stopped")
        written.append(path)
        return real(df, path)

    monkeypatch.setattr(changes, "materialize_table", stops_at_orders)
    with pytest.raises(OSError):
        changes.replay(spark, sf001)
    monkeypatch.setattr(changes, "materialize_table", lambda df, path: written.append(path) or real(df, path))
    run = changes.replay(spark, sf001)
    assert sorted(p.split("/replay/")[1].split("/")[0] for p in written) == ["shop_customers", "shop_orders", "shop_products"]
    assert set(run.folders.values()) == set(written)
    counts = {r.step for r in run.counts(spark).collect()}
    assert counts == set(changes.STEPS)


def test_audit_turns_the_sources_into_the_replayed_tables(spark, sf01):
    audit = changes.audit_replayed_changes(spark, sf01).collect()
    assert len({(r.table_name, r.row_id, r.column_name) for r in audit}) == len(audit) > 0
    run = changes.replay(spark, sf01)
    for table, columns in changes.AUDITED.items():
        key = changes.STATE_KEYS[table]
        text = [F.col(c).cast("string").alias(c) for c in (key, *columns)]
        state = {int(r[key]): r.asDict() for r in changes.source_scan(spark, sf01, table).select(*text).collect()}
        for r in audit:
            if "shop_" + r.table_name == table:
                assert state[r.row_id][r.column_name] == r.old_value != r.new_value
                state[r.row_id][r.column_name] = r.new_value
        final = {int(r[key]): r.asDict() for r in run.state(spark, table).select(*text).collect()}
        assert state == {k: v for k, v in final.items() if k in state}


def test_refreshed_marts_report_what_changed(spark, odd_dir):
    got = {r.mart_name: tuple(r)[1:] for r in refresh.refresh_published_marts(spark, odd_dir).collect()}
    after = {name: current_table(spark, "marts", name) for name in marts.MART_KEYS}
    marts.build_marts(spark, odd_dir)
    for name, key in marts.MART_KEYS.items():
        old, new = [{r[key]: r.asDict() | {"avg_selling_price": None} for r in t.collect()} for t in (current_table(spark, "marts", name), after[name])]
        assert got[name] == (len(old), len(new), len(new.keys() - old.keys()), sum(old[k] != new[k] for k in old))
    assert got["dim_customers"][3] and got["fct_customer_summary"][2]


def test_repricing_replaces_the_product_marts_only(spark, sf01):
    got = {r.mart_name: r for r in refresh.publish_repricing(spark, sf01).collect()}
    assert {n for n, r in got.items() if r.rebuilt} == {"dim_products", "fct_product_summary"}
    assert got["dim_customers"].rows_changed == got["fct_customer_summary"].rows_changed == 0
    assert 0 < got["fct_product_summary"].rows_changed <= got["dim_products"].rows_changed
    prices = {r.product_id: r for r in changes.reprice_products(spark, sf01).collect()}
    for r in current_table(spark, "marts", "dim_products").collect():
        new = prices.get(r.product_key)
        assert new is None or new.price is None or new.price == r.product_list_price


def test_publishing_one_mart_keeps_the_others(spark, odd_dir):
    marts.build_marts(spark, odd_dir)
    before = {name: current_table(spark, "marts", name).inputFiles() for name in marts.MART_KEYS}
    marts.dim_products(spark, odd_dir)
    after = {name: current_table(spark, "marts", name).inputFiles() for name in marts.MART_KEYS}
    assert [name for name in before if before[name] != after[name]] == ["dim_products"]


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_reconciled_revenue_and_monthly_mismatches_match_sql(spark, folder, request):
    source_dir = request.getfixturevalue(folder)
    assert_same(refresh.reconcile_mart_revenue(spark, source_dir), refresh.RECONCILE_MART_REVENUE_SQL, source_dir)
    assert_same(quality.order_total_mismatch_by_month(spark, source_dir), quality.ORDER_TOTAL_MISMATCH_BY_MONTH_SQL, source_dir)


def test_revenue_audit_shares_its_lines_with_the_product_fact(spark, sf01, monkeypatch):
    seen, real = [], refresh.store
    monkeypatch.setattr(refresh, "store", lambda spark, df, *to: seen.append(df) or real(spark, df, *to))
    refresh.reconcile_mart_revenue(spark, sf01)
    (both,) = seen
    both.collect()
    plan = both._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "ReusedExchange" in plan


def test_revenue_missing_from_a_fact_fails_the_audit(spark, sf01, monkeypatch):
    real = refresh.product_fact
    best = real(*marts.load(spark, sf01, "shop_products", "shop_orders", "shop_order_items")).orderBy(F.desc("sales_amount")).first().product_key
    monkeypatch.setattr(refresh, "product_fact", lambda *tables: real(*tables).where(F.col("product_key") != best))
    with pytest.raises(refresh.LostRevenueError, match="in_product_fact"):
        refresh.reconcile_mart_revenue(spark, sf01)


def test_order_totals_of_hand_worked_orders(spark, tmp_path):
    at = dt.datetime(2024, 5, 3)
    orders = [(1, at, D("10.00"), D("2.00"), D("1.00")), (2, at, D("10.01"), D("2.00"), D("1.00")), (3, at, None, D("0.00"), D("0.00")), (4, at, D("7.00"), D("0.00"), D("0.00"))]
    bases = [(1, D("9.00")), (1, D("9.00")), (2, D("9.00")), (3, D("9.00")), (9, D("1.00"))]
    spark.createDataFrame(orders, "order_id bigint, order_date timestamp_ntz, total_amount decimal(10,2), shipping_cost decimal(10,2), discount_amount decimal(10,2)").write.parquet(f"{tmp_path}/shop_orders.parquet")
    spark.createDataFrame(bases, "order_id bigint, base_amount decimal(10,2)").write.parquet(f"{tmp_path}/order_base_amounts.parquet")
    got = {r.order_id: (r.computed_total, r.difference) for r in quality.order_total_recomputed(spark, str(tmp_path)).collect()}
    assert got == {1: (D("10.00"), D("0.00")), 2: (D("10.00"), D("0.01")), 3: (D("9.00"), None), 4: (None, None)}
    (month,) = quality.order_total_mismatch_by_month(spark, str(tmp_path)).collect()
    assert tuple(month) == (dt.date(2024, 5, 1), 4, 2, 1, D("10.01"), D("0.01"))


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_merged_accounts_keep_every_total(spark, folder, request):
    source_dir = request.getfixturevalue(folder)
    merged = identity.merge_customer_accounts(spark, source_dir)
    groups = {r.customer_id: r.group_id for r in identity.duplicate_customer_accounts(spark, source_dir).collect()}
    fact = marts.fct_customer_summary(spark, source_dir).collect()
    wanted = {}
    for r in fact:
        of = wanted.setdefault(groups.get(r.customer_key, r.customer_key), [])
        of.append(r)
    dates = ("first_order_completed_at", "last_order_completed_at")
    got = {r.customer_key: r for r in merged.collect()}
    assert got.keys() == wanted.keys()
    for key, accounts in wanted.items():
        assert got[key].accounts == len(accounts)
        for c in merged.columns[1:-1]:
            values = [a[c] for a in accounts if a[c] is not None]
            assert got[key][c] == ((min if "first" in c else max)(values, default=None) if c in dates else sum(values))


def test_hot_order_is_dealt_out_before_the_join(spark):
    # One made-up order holds nearly all lines.
    items = spark.range(20_000).select("id", F.lit(1).alias("order_id"), F.col("id").alias("order_item_id"), (F.col("id") % 7).alias("product_id"))
    orders = spark.createDataFrame([(1, "delivered")], "order_id bigint, status string")
    lines = counted_lines(items.unionByName(items), orders)
    assert lines.count() == 20_000
    per_task = [r["count"] for r in lines.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    assert max(per_task) < 10_000


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_published_customer_history_and_its_report(spark, folder, request, monkeypatch):
    source_dir = request.getfixturevalue(folder)
    seen, real = [], changes.publish

    def publish(spark, area, tables):
        real(spark, area, tables)
        if area == "history":
            seen.append(current_table(spark, "history", "customers", changes.VERSION_KEY).collect())

    monkeypatch.setattr(changes, "publish", publish)
    monkeypatch.setattr(changes, "resumable_run_dir", lambda spark, area, *rest: new_run_dir(spark, area))
    report = changes.publish_customer_history(spark, source_dir).orderBy("snapshot_no").collect()
    monkeypatch.undo()
    assert rows(seen[-1]) == rows(changes.customer_history_replay(spark, source_dir).select(*seen[-1][0].__fields__).collect())

    run = changes.replay(spark, source_dir, ("shop_customers",))
    assert [r.batch_at for r in report] == [None, *run.batches] and len(seen) == len(report)
    compared = changes.ch.CUSTOMER_PATCH_COLUMNS
    before = set()
    for i, (r, history) in enumerate(zip(report, seen)):
        state = (run.state(spark, "shop_customers", i - 1) if i else changes.source_scan(spark, source_dir, "shop_customers")).collect()
        versions = {(v.customer_id, v.valid_from) for v in history}
        open_now = {v.customer_id: v for v in history if v.valid_to is None}
        missed = sum(any(s[c] != open_now[s.customer_id][c] for c in compared) for s in state)
        closed = sum(v.valid_to is not None for v in history) - (sum(v.valid_to is not None for v in seen[i - 1]) if i else 0)
        assert tuple(r)[2:] == (len(state), len(versions - before), closed, missed, len(history))
        before = versions
