"""Sketch results checked against exact counts from DuckDB."""

import pytest

from bazaar.plans import reports as r
from tests.helpers import duck

DIRS = ["sf001", "sf01", "odd_dir"]


@pytest.mark.parametrize("which", DIRS)
def test_daily_buyers_within_bounds(spark, request, which):
    d = request.getfixturevalue(which)
    exact = dict(duck(d).execute(
        "SELECT CAST(order_date AS DATE), COUNT(DISTINCT customer_id) FROM shop_orders "
        "WHERE customer_id IS NOT NULL GROUP BY 1").fetchall())
    got = {x.order_day: x.approx_buyers for x in r.approx_daily_buyers(spark, d).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= (1 if n < 10 else 0.1 * n)


@pytest.mark.parametrize("which", DIRS)
def test_quantiles_within_rank_error(spark, request, which):
    d = request.getfixturevalue(which)
    con = duck(d)
    values = {}
    for month, v in con.execute(
        "SELECT date_trunc('month', order_date)::DATE, total_amount FROM shop_orders "
        "WHERE status = 'delivered' AND total_amount IS NOT NULL").fetchall():
        values.setdefault(month, []).append(v)
    got = {x.month: x for x in r.approx_order_value_quantiles(spark, d).collect()}
    assert set(got) == set(values)
    for month, vs in values.items():
        n = len(vs)
        assert got[month].orders == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[month], name)
            assert v in vs
            assert sum(x < v for x in vs) <= q * n + 0.01 * n
            assert sum(x <= v for x in vs) >= q * n - 0.01 * n


@pytest.mark.parametrize("which", DIRS)
def test_heavy_hitters(spark, request, which):
    d = request.getfixturevalue(which)
    exact = dict(duck(d).execute(
        "WITH l AS (SELECT DISTINCT i.order_item_id, i.product_id FROM shop_order_items i "
        "JOIN shop_orders o ON i.order_id = o.order_id WHERE o.status = 'delivered' AND i.product_id IS NOT NULL) "
        "SELECT product_id, COUNT(*) FROM l GROUP BY 1").fetchall())
    n = sum(exact.values())
    got = {x.product_id: x.est_lines for x in r.approx_top_selling_products(spark, d).collect()}
    for p, c in exact.items():
        if c >= 0.01 * n:
            assert p in got
        if c < 0.005 * n:
            assert p not in got
    for p, est in got.items():
        assert abs(est - exact[p]) <= 0.001 * n
