"""Marking rows by a key set: the same flags however Spark joins the set."""

import pytest

from bizlens.functions.lookup import mark_keys


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def big(spark):
    rows = [(i % 50 if i % 7 else None, f"s{i % 3}", i) for i in range(1000)]
    return spark.createDataFrame(rows, "k long, s string, v long")


@pytest.mark.parametrize("threshold,join", [("10MB", "BroadcastHashJoin"), ("-1", "SortMergeJoin")])
def test_join_follows_the_size_of_the_key_set(spark, big, threshold, join):
    keys = spark.createDataFrame([(3, "s0"), (3, "s1"), (49, "s2"), (None, "s0"), (3, "s0")],
                                 "k long, s string")
    settings = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    for name in settings:
        spark.conf.set(name, threshold)
    try:
        got = mark_keys(big, keys, ["k", "s"], "hit")
        want = {r.v for r in big.collect() if r.k is not None and (r.k, r.s) in {(3, "s0"), (3, "s1"), (49, "s2")}}
        rows = got.collect()
        assert len(rows) == 1000
        assert {r.v for r in rows if r.hit} == want
        assert join in _plan(got)
    finally:
        for name in settings:
            spark.conf.unset(name)


def test_empty_key_set_marks_nothing(spark, big):
    got = mark_keys(big, spark.createDataFrame([], "k long"), ["k"], "hit")
    assert got.where("hit").count() == 0 and got.count() == 1000
