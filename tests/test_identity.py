"""Account matching against a brute-force union-find and DuckDB SQL."""

import pytest

from bazaar.operators import identity as ident
from bazaar.operators.components import connected_components
from bazaar.plans import identity as jobs
from tests.helpers import assert_same, duck


def _norm_email(v):
    if v is None:
        return None
    v = v.strip().lower()
    return v or None


def _norm_phone(v):
    if v is None:
        return None
    v = v.strip()
    return v or None


def brute_groups(rows):
    """Union-find over every pair of accounts, the plain reading of the rule."""
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, a in enumerate(rows):
        for b in rows[i + 1:]:
            e = _norm_email(a[1]) is not None and _norm_email(a[1]) == _norm_email(b[1])
            p = _norm_phone(a[2]) is not None and _norm_phone(a[2]) == _norm_phone(b[2])
            if e or p:
                ra, rb = find(a[0]), find(b[0])
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for r in rows:
        groups.setdefault(find(r[0]), []).append(r[0])
    return sorted((c, min(g), len(g)) for g in groups.values() if len(g) > 1 for c in g)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_duplicate_accounts_equal_brute_force(spark, request, which):
    d = request.getfixturevalue(which)
    rows = duck(d).execute("SELECT customer_id, email, phone FROM shop_customers").fetchall()
    got = sorted(tuple(r) for r in jobs.duplicate_customer_accounts(spark, d).collect())
    assert got == brute_groups(rows)


def test_long_chain_and_shared_values(spark):
    # Made-up accounts: a chain 1-2-...-40 alternating email and phone links,
    # one value shared by many accounts, and unlinked or empty values.
    rows = []
    for i in range(1, 41):
        rows.append((i, f"e{(i + 1) // 2}@x" if i % 2 else f"e{i // 2}@x ", f"p{i // 2}" if i % 2 == 0 else f"p{(i - 1) // 2}"))
    rows += [(100 + i, " HOT@x", None) for i in range(30)]
    rows += [(200, "", " "), (201, None, None), (202, "solo@x", "solo")]
    df = spark.createDataFrame(rows, "customer_id bigint, email string, phone string")
    got = sorted(tuple(r) for r in ident.duplicate_accounts(df).collect())
    assert got == brute_groups(rows)


def test_chain_of_a_thousand_settles_with_the_second_smallest_at_the_far_end(spark):
    # A path over 1,000 made-up accounts whose two smallest ids sit at its ends.
    order = [1, *range(1000, 2, -1), 2]
    df = spark.createDataFrame(list(zip(order, order[1:])), "src bigint, dst bigint")
    got = {tuple(r) for r in connected_components(df).collect()}
    assert got == {(i, 1) for i in range(1, 1001)}


def test_components_of_loops_repeats_and_nulls(spark):
    df = spark.createDataFrame([(5, 5), (7, 6), (6, 7), (7, 6), (None, 7), (9, None)], "src bigint, dst bigint")
    assert sorted(tuple(r) for r in connected_components(df).collect()) == [(5, 5), (6, 6), (7, 6)]


def test_signups_match_sql(spark, sf01):
    assert_same(jobs.signups_matching_existing_accounts(spark, sf01), jobs.SIGNUPS_MATCHING_EXISTING_ACCOUNTS_SQL, sf01)


def test_signups_match_sql_odd(spark, odd_dir):
    assert_same(jobs.signups_matching_existing_accounts(spark, odd_dir), jobs.SIGNUPS_MATCHING_EXISTING_ACCOUNTS_SQL, odd_dir)
