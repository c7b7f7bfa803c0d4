"""Chart datasets on built rows, against brute-force Python."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from tabsight.operators import charts as K


def test_histogram_matches_right_closed_bins(spark):
    rnd = random.Random(11)
    xs = [round(rnd.uniform(0, 100), 1) for _ in range(400)] + [0.0, 100.0, 50.0]
    df = spark.createDataFrame([(x,) for x in xs] + [(None,), (float("nan"),)], "x double")
    got = {r["bin_index"]: r["count"] for r in K.histogram(df, F.col("x")).collect()}
    n, lo, hi = len(xs), min(xs), max(xs)
    bins = min(10, max(3, int(math.floor(math.sqrt(n)))))
    width = (hi - lo) / bins
    edges = [lo + i * width for i in range(1, bins)]
    want = {}
    for x in xs:
        b = 1 + sum(1 for e in edges if e < x)
        want[b] = want.get(b, 0) + 1
    assert got == want


def test_top_n_keeps_real_other_category(spark):
    rows = [(f"c{i}", float(100 - i)) for i in range(12)] + [("Other", 1000.0), (None, 5.0), ("c1", float("nan"))]
    df = spark.createDataFrame(rows, "cat string, v double")
    got = [(r.rank, r.category, r.value, r.is_other) for r in K.top_n_with_other(df, F.col("cat"), F.col("v")).collect()]
    got.sort()
    assert got[0] == (1, "Other", 1000.0, False)
    assert got[-1] == (11, "Other", 91.0 + 90.0 + 89.0, True)
    assert len(got) == 11


def test_correlation_pairwise_complete(spark):
    rnd = random.Random(5)
    rows = []
    for _ in range(200):
        a = rnd.gauss(0, 1)
        b = a * 2 + rnd.gauss(0, 0.5) if rnd.random() > 0.2 else None
        rows.append((a, b, 3.0))
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = {(r.x, r.y): r for r in K.correlation_pairs(df, ["a", "b", "c"]).collect()}
    pairs = [(a, b) for a, b, _ in rows if b is not None]
    r = np.corrcoef([p[0] for p in pairs], [p[1] for p in pairs])[0, 1]
    assert math.isclose(got[("a", "b")].r, r, rel_tol=1e-9)
    assert got[("a", "b")].pairs == len(pairs)
    assert got[("a", "c")].r is None
