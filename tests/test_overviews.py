"""Segments, correlations, repeated records and load profiles on small tables, against plain loops."""

import datetime
import json
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd

from tabsight.operators.comovement import pairwise_correlations
from tabsight.operators.profile import duplicate_summary
from tabsight.operators.repeated import record_samples, repeated_records
from tabsight.operators.segments import segment_overview


def test_segments_of_all_pairs(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["West", "west", " West", None]), rng.choice([1.0, 2.5, -0.0, 0.0, float("nan"), None]), rng.choice([None, 3, -3, 10]),
             rng.choice(["12", " 7 ", "1,000", None, "-2e1"]), 5.0 * rng.choice([-1, 1])) for _ in range(400)]
    df = spark.createDataFrame(rows, "place string, level double, units int, typed string, `net gain` double")
    sums = defaultdict(list)
    for place, level, units, typed, net in rows:
        number = {"12": 12.0, " 7 ": 7.0, "-2e1": -20.0}.get(typed)
        for dimension, value in (("place", place), ("level", None if level is None or math.isnan(level) else f"{level + 0.0:g}")):
            for metric, x in (("units", units), ("typed", number), ("net gain", net)):
                if value is not None and x is not None:
                    sums[dimension, metric, value].append(x)
    whole = defaultdict(float)
    for (dimension, metric, _), xs in sums.items():
        whole[dimension, metric] += sum(xs)
    found = segment_overview(df, ["place", "level"], ["units", "typed", "net gain"]).collect()
    assert {(r.dimension, r.metric, r.value): (r.row_count, r.total) for r in found} == {k: (len(xs), sum(xs)) for k, xs in sums.items()}
    for r in found:
        total = whole[r.dimension, r.metric]
        assert math.isclose(r.mean, r.total / r.row_count)
        assert r.share_pct is None if total == 0 else abs(r.share_pct - r.total / total * 100) < 0.00501
    assert segment_overview(df, [], ["units"]).collect() == []


def test_correlations_of_200_columns_with_gaps(spark):
    """In one pass, equal to a pairwise calculation; constant columns and few common rows have none."""
    rng = np.random.default_rng(5)
    x = rng.normal(1e6, 50, (300, 200)) + np.outer(rng.normal(0, 80, 300), rng.normal(size=200))
    x[rng.random(x.shape) < 0.3] = np.nan
    x[:, 7] = 3.3
    x[2:, 8] = np.nan
    rows = spark.createDataFrame([([(c, None if np.isnan(v) else float(v)) for c, v in enumerate(row)],) for row in x], "cells array<struct<c int, x double>>")
    found = {(r.a, r.b): (r.n, r.r) for r in pairwise_correlations(rows.repartition(7), 200).collect()}
    frame = pd.DataFrame(x)
    expected = frame.corr(min_periods=3)
    assert len(found) == 200 * 199 // 2
    for (a, b), (n, r) in found.items():
        assert n == (frame[a].notna() & frame[b].notna()).sum()
        assert r is None if 7 in (a, b) or 8 in (a, b) else abs(r - expected[a][b]) < 1e-9
    assert pairwise_correlations(rows.where("false"), 200).collect() == []


def test_repeated_records(spark):
    rows = [("a", 1, None), ("a", 1, None), ("a", 2, None), ("b", 1, 0.0), ("b", 1, -0.0), ("c", 1, 2.0), (None, 1, 1.0), (None, 1, None), ("n", 1, float("nan")), ("n", 1, float("nan"))]
    found = repeated_records(spark.createDataFrame(rows, "id string, v int, w double"), ["id"]).collect()
    assert {r.id: (r.records, r.duplicate_rows, r.changed_columns) for r in found} == {"a": (3, 1, ["v"]), "b": (2, 1, []), None: (2, 0, ["w"]), "n": (2, 1, [])}


LOADS = "load int, x double, t string, at timestamp_ntz"


def load_rows(rng, load, n):
    return [(load, rng.choice([None, float("nan"), float(rng.randrange(5000))]), rng.choice([None, f"t{rng.randrange(3000)}"]), datetime.datetime(2024, 1, 1 + rng.randrange(20))) for _ in range(n)]


def test_duplicate_rows_by_their_hashes(spark):
    """Equal rows count as copies; values that change places, or stand beside nulls, don't."""
    nan = float("nan")
    rows = [("a", None, 1.0, [1]), (None, "a", 1.0, [1]), ("a", "", 1.0, [1]), ("", "a", 1.0, [1]), ("ab", "c", nan, [1]), ("a", "bc", nan, [1]),
            ("ab", "c", nan, [1, 2]), ("ab", "c", nan, None), (None, None, 0.0, []), (None, None, None, [])]
    schema = "x string, `y z` string, n double, list array<int>"
    assert duplicate_summary(spark.createDataFrame(rows, schema)).first()[:] == (10, 0, 1)
    more = rows + rows[:5] * 2 + [(None, None, -0.0, [])]
    assert duplicate_summary(spark.createDataFrame(more, schema).repartition(5)).first()[:] == (21, 11, 3)
    assert duplicate_summary(spark.createDataFrame([], schema)).first()[:] == (0, 0, 0)


def test_samples_of_repeated_records(spark):
    rng = random.Random(8)
    rows = [(rng.choice([None, "", *"abcdefgh"]), rng.randrange(3), rng.choice([None, *range(9)])) for _ in range(300)]
    rows += [("once", 1, 1), ("same", 1, 1), ("same", 1, 1)]
    df = spark.createDataFrame(rows, "id string, part int, `units sold` int")
    versions = defaultdict(Counter)
    for r in rows:
        versions[r[:2]][r] += 1
    found = record_samples(df, ["id", "part"]).collect()
    by_key = defaultdict(list)
    for r in found:
        record = json.loads(r.record)
        assert list(record) == ["id", "part", "units sold"]
        assert versions[r.id, r.part][tuple(record.values())] == r.copies
        by_key[r.id, r.part].append((r.sample_rank, r.record))
    assert {k: len(v) for k, v in by_key.items()} == {k: min(5, len(v)) for k, v in versions.items() if sum(v.values()) > 1}
    assert all(len(set(r for _, r in v)) == len(v) and sorted(i for i, _ in v) == list(range(1, len(v) + 1)) for v in by_key.values())
    assert sorted(record_samples(df.repartition(9), ["id", "part"]).collect(), key=repr) == sorted(found, key=repr)
    assert {r.sample_rank for r in record_samples(df, ["id", "part"], 1).collect()} == {1}
