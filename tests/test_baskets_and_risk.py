"""Products bought together and payment risk, against plain counts and later outcomes."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from bazaar.operators.baskets import bought_together
from bazaar.operators.payment_risk import failure_chances, payment_attempts, train_payment_risk
from bazaar.plans import reports
from tests.helpers import assert_same, duck


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_pairs_match_sql(spark, folder, request):
    source_dir = request.getfixturevalue(folder)
    assert_same(reports.product_pairs_bought_together(spark, source_dir), reports.PRODUCT_PAIRS_BOUGHT_TOGETHER_SQL, source_dir)


def test_pairs_with_a_huge_order_equal_brute_force(spark):
    # Made-up orders: one bulk order holds every product, some are large, most are small.
    rng = random.Random(2)
    sizes = [3] * 400 + [30] * 12 + [12]
    orders = {i: set(rng.sample(range(60), n)) for i, n in enumerate(sizes)}
    orders[1000] = set(range(10_000))
    counts = Counter(pair for products in list(orders.values())[:-1] for pair in combinations(sorted(products), 2))
    alone = Counter(p for products in orders.values() for p in products)
    wanted = {(a, b): (n + 1, alone[a]) for (a, b), n in counts.items() if n + 1 >= 3}
    lines = spark.createDataFrame([(o, p) for o, products in orders.items() for p in products] + [(1, None), (None, 1), (0, min(orders[0]))], "order_id bigint, product_id bigint")
    got = {(r.product_a, r.product_b): (r.orders_together, r.orders_a) for r in bought_together(lines, 3, small_order=10).collect()}
    assert got == wanted
    assert bought_together(lines.limit(0)).count() == 0


def test_failure_chances_hold_on_later_payments(spark, sf01):
    got = {r.payment_id: r.failure_probability for r in reports.payment_failure_model(spark, sf01).collect()}
    outcome = dict(duck(sf01).execute("SELECT DISTINCT payment_id, status = 'failed' FROM shop_payments WHERE status IN ('completed', 'failed') AND payment_date >= TIMESTAMP '2024-07-01'").fetchall())
    assert got.keys() == outcome.keys() and all(0 <= p <= 1 for p in got.values())
    failed, fine = [[p for i, p in got.items() if outcome[i] is side] for side in (True, False)]
    better = sum((f > c) + 0.5 * (f == c) for f in failed for c in fine)
    assert better / (len(failed) * len(fine)) >= 0.6
    assert abs(sum(got.values()) / len(got) - len(failed) / len(got)) <= 0.03


def test_payment_risk_without_past_or_failures(spark, odd_dir):
    payments, orders = reports.load(spark, odd_dir, "shop_payments", "shop_orders")
    attempts = payment_attempts(payments, orders)
    assert {r.failure_probability for r in failure_chances(train_payment_risk(attempts.limit(0)), attempts).collect()} == {0.5}
    calm = train_payment_risk(attempts.where(F.col("failed") == 0))
    assert all(r.failure_probability < 0.01 for r in failure_chances(calm, attempts).collect())
