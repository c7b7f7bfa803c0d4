"""Distributed order statistics against Spark's single-buffer aggregates and brute force."""

import random

from pyspark.sql import functions as F

from tabsight.operators import ordered as O


def test_exact_quantiles_match_percentile(spark):
    rnd = random.Random(9)
    rows = []
    for g in ["a", "b", "c"]:
        size = {"a": 1, "b": 2, "c": 3000}[g]
        for _ in range(size):
            rows.append((g, float(rnd.randint(0, 50)) if g != "c" else round(rnd.gauss(10, 3), 1), rnd.randint(1, 4)))
    df = spark.createDataFrame(rows, "g string, x double, w long")
    got = {r.g: (r.q1, r.med, r.q3) for r in
           O.exact_quantiles(df, ["g"], "x", "w", [0.25, 0.5, 0.75], ["q1", "med", "q3"], partitions=7).collect()}
    want = {r.g: tuple(r.q) for r in
            df.groupBy("g").agg(F.percentile("x", [0.25, 0.5, 0.75], F.col("w")).alias("q")).collect()}
    assert got.keys() == want.keys()
    for g in got:
        for a, b in zip(got[g], want[g]):
            assert abs(a - b) < 1e-9, (g, got[g], want[g])


def test_range_method_matches_buffer(spark, monkeypatch):
    rnd = random.Random(4)
    rows = [(g, float(rnd.randint(0, 300)), rnd.randint(1, 3)) for g in ("a", "b") for _ in range(800)]
    df = spark.createDataFrame(rows, "g string, x double, w long")
    monkeypatch.setattr(O, "SINGLE_BUFFER_MAX", 0)
    got = {r.g: (r.q1, r.q3) for r in O.exact_quantiles(df, ["g"], "x", "w", [0.25, 0.75], ["q1", "q3"]).collect()}
    want = {r.g: tuple(r.q) for r in df.groupBy("g").agg(F.percentile("x", [0.25, 0.75], F.col("w")).alias("q")).collect()}
    for g in want:
        assert all(abs(a - b) < 1e-9 for a, b in zip(got[g], want[g]))


def test_global_row_number_is_gap_free(spark):
    rnd = random.Random(2)
    rows = [(rnd.randint(0, 100), i) for i in range(1000)]
    df = spark.createDataFrame(rows, "k int, i int")
    out = O.global_row_number(df, [F.col("k"), F.col("i")], partitions=6).collect()
    by_pos = sorted(out, key=lambda r: r.row_number)
    assert [r.row_number for r in by_pos] == list(range(1, 1001))
    assert [(r.k, r.i) for r in by_pos] == sorted(rows)
