"""Approximate profile mode stays within its stated error bounds of the exact results."""

import bisect
import os

import pandas as pd

from tabsight.plans import approx_jobs, profile_jobs


def test_approx_distinct_within_bounds(spark, sf001):
    exact = {(r.table_name, r.column_name): r.unique_count for r in profile_jobs.distinct_counts_job(spark, sf001).collect()}
    for r in approx_jobs.approx_distinct_counts_job(spark, sf001).collect():
        e = exact[(r.table_name, r.column_name)]
        if e <= 1000:
            assert r.approx_unique == e, (r.column_name, r.approx_unique, e)
        else:
            assert abs(r.approx_unique - e) <= 0.05 * e, (r.column_name, r.approx_unique, e)


def test_approx_quantiles_rank_bound(spark, sf001):
    for r in approx_jobs.approx_quantiles_job(spark, sf001).collect():
        pdf = pd.read_parquet(os.path.join(sf001, f"{r.table_name}.parquet"), columns=[r.column_name])
        vals = sorted(float(v) for v in pdf[r.column_name].dropna().tolist())
        n = len(vals)
        assert r.n == n
        assert r.q1 <= r.median <= r.q3
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            lo, hi = bisect.bisect_left(vals, q), bisect.bisect_right(vals, q) - 1
            assert lo <= hi, (r.column_name, q)
            target = p * (n - 1)
            dist = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert dist <= 0.01 * n, (r.column_name, p, q, dist)


def test_approx_top_values_bounds(spark, sf001):
    non_missing = {(r.table_name, r.column_name): r.non_missing
                   for r in profile_jobs.distinct_counts_job(spark, sf001).collect()}
    exact = {}
    for r in profile_jobs.top_values_job(spark, sf001).collect():
        exact.setdefault((r.table_name, r.column_name), {})[r["value"]] = r["count"]
    approx = {}
    for r in approx_jobs.approx_top_values_job(spark, sf001).collect():
        approx.setdefault((r.table_name, r.column_name), {})[r["value"]] = r["approx_count"]
    for key, top in exact.items():
        n = non_missing[key]
        got = approx.get(key, {})
        fifth = min(top.values()) if len(top) == 5 else 0
        for value, count in top.items():
            if value in got:
                assert abs(got[value] - count) <= 0.01 * n, (key, value)
            if count > fifth + 0.02 * n:
                assert value in got, (key, value)
