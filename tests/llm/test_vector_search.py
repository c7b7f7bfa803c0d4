import math
import random

import pytest
from pyspark.sql import functions as F

from tabsight.llm.vector_search import nearest_by_product

VECTORS = "vec_id bigint, embedding array<float>, label int"


def by_brute_force(rows, k=5):
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in sorted(i for i in whole if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:k]
        out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scores)]
    return out


@pytest.mark.parametrize("leaf", [4, 256])
def test_equals_brute_force(spark, monkeypatch, leaf):
    rng = random.Random(leaf)
    rows = [(i, [round(rng.gauss(0, 1), 1) for _ in range(6)]) for i in range(900)]
    rows += [(i, rows[3][1]) for i in range(900, 1000)]
    rows += [(1000, None), (1001, [1.0, None, 0.0]), (1002, [float("nan")] * 6), (1003, [float("inf")] * 6), (1050, []), (1051, [9.5, -9.5]), (1100, [2.0])]
    table = spark.createDataFrame([(i, v, 0) for i, v in rows], VECTORS)
    got = nearest_by_product(table, F.col("vec_id") % 50 == 0)
    assert sorted(map(tuple, got.collect())) == by_brute_force([(i, None if v is None else [None if x is None else float(x) for x in single(v)]) for i, v in rows])


def single(values):
    import numpy as np
    return [None if x is None else np.float32(x) for x in values]


def test_few_rows_and_large_components(spark):
    assert nearest_by_product(spark.createDataFrame([], VECTORS), F.col("vec_id") % 50 == 0).collect() == []
    assert nearest_by_product(spark.createDataFrame([(0, [1.0], 0)], VECTORS), F.lit(True)).collect() == []
    rows = [(0, [2.0**20, 1.0], 0), (1, [2.0**20, 2.0], 0), (2, [2.0**20, 3.0], 0), (3, [1e30, 0.0], 0)]
    got = nearest_by_product(spark.createDataFrame(rows, VECTORS), F.col("vec_id") == 0)
    assert [tuple(r)[1:] for r in sorted(got.collect())] == [(1, 3, 2**63 - 1), (2, 2, 2**56 + 3 * 2**16), (3, 1, 2**56 + 2 * 2**16)]
