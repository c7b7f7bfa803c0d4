"""Monotonic check across many range partitions, against brute force."""

import random

from pyspark.sql import functions as F

from tabsight.operators import sequence as Q


def _brute(vals):
    v = [x for x in vals if x is not None]
    inc = all(b >= a for a, b in zip(v, v[1:]))
    dec = all(b <= a for a, b in zip(v, v[1:]))
    return inc, dec


def test_monotonic_wide_matches_brute_force(spark):
    rnd = random.Random(3)
    n = 2000
    rows = []
    for i in range(n):
        rows.append((i, i * 2 if rnd.random() > 0.1 else None, n - i, rnd.randint(0, 5),
                     f"k{i:05d}", None))
    df = spark.createDataFrame(rows, "o long, up long, down long, noise long, txt string, empty string")
    df = df.repartition(7)
    vals = {c: F.col(c) for c in ["up", "down", "noise", "txt", "empty"]}
    got = {r.label: (r.increasing, r.decreasing) for r in Q.monotonic_wide(df, ["o"], vals, partitions=6).collect()}
    ordered = sorted(rows)
    for j, c in enumerate(["up", "down", "noise", "txt", "empty"], start=1):
        assert got[c] == _brute([r[j] for r in ordered]), c


def test_monotonic_long_groups_span_partitions(spark):
    rows = [("a", 0, i, float(i)) for i in range(500)] + [("b", 1, i, float(500 - i)) for i in range(300)] \
        + [("c", 2, i, float(i % 7)) for i in range(400)]
    df = spark.createDataFrame(rows, "scope string, ordinal int, row_index long, v double")
    got = {(r.scope, r.ordinal): (r.increasing, r.decreasing)
           for r in Q.monotonic_long(df, ["scope", "ordinal"], "row_index", F.col("v"), partitions=9).collect()}
    assert got == {("a", 0): (True, False), ("b", 1): (False, True), ("c", 2): (False, False)}


def test_monotonic_compares_large_integers_exactly(spark):
    big = 2**53
    rows = [(1, big + 1, -big - 1, None), (2, big, -big, 5), (3, None, -1, None), (4, big - 1, 2**63 - 1, 5)]
    df = spark.createDataFrame(rows, "o long, down long, up long, same long")
    got = {r.label: (r.increasing, r.decreasing) for r in Q.monotonic_wide(df, ["o"], {c: F.col(c) for c in df.columns[1:]}).collect()}
    assert got == {"down": (False, True), "up": (True, False), "same": (True, True)}


def test_summaries_of_many_columns_are_chained_without_python_for_each(spark):
    df = spark.range(20).selectExpr("'a' as scope", "cast(id % 3 as int) as ordinal", "id as row_index", "cast(id as double) as v")
    flags = Q.monotonic_long(df, ["scope", "ordinal"], "row_index", F.col("v"), partitions=4)
    assert "FlatMapGroupsInPandas" not in flags._jdf.queryExecution().optimizedPlan().toString()
    assert {(r.increasing, r.decreasing) for r in flags.collect()} == {(True, False)}
