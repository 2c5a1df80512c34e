"""The newest rows of some keys of a table kept as a base plus deltas."""

from bazaar.operators.versions import newest_rows, newest_state


def test_newest_rows_are_found_without_the_keys_of_earlier_deltas(spark):
    base = spark.createDataFrame([(k, 0) for k in range(10)] + [(2, 0), (None, 0)], "k bigint, v bigint")
    deltas = [spark.createDataFrame(rows, "k bigint, v bigint") for rows in ([(1, 1), (3, 1)], [(3, 2), (12, 2)], [(5, 3), (5, 3)])]
    wanted = spark.createDataFrame([(k,) for k in (1, 1, 2, 3, 5, 7, 12, 40, None)], "k bigint")
    got = newest_rows(base, deltas, wanted, "k")
    expected = newest_state(base, deltas, "k").join(wanted.distinct(), "k", "left_semi")
    rows = sorted(map(tuple, got.collect()))
    assert rows == sorted(map(tuple, expected.collect())) == [(1, 1), (2, 0), (2, 0), (3, 2), (5, 3), (7, 0), (12, 2)]
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan and "LeftAnti" not in plan


def test_newest_rows_of_a_base_alone_keep_its_repeats(spark):
    base = spark.createDataFrame([(1, 0), (2, 0), (2, 0), (3, None), (None, 0)], "k bigint, v bigint")
    wanted = spark.createDataFrame([(2,), (2,), (3,), (9,), (None,)], "k bigint")
    got = newest_rows(base, [], wanted, "k")
    assert sorted(map(tuple, got.collect())) == [(2, 0), (2, 0), (3, None)]
    assert "Window" not in got._jdf.queryExecution().optimizedPlan().toString()
