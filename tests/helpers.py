"""Comparison helpers shared by the tests."""

import math
import os

import duckdb


def duckdb_rows(base_dir, sql, tables):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base_dir, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def same_rows(a, b, rel=1e-9):
    """Order-insensitive comparison with float tolerance."""
    if len(a) != len(b):
        return False
    ka = sorted((tuple(_norm(v) for v in r) for r in a), key=repr)
    kb = sorted((tuple(_norm(v) for v in r) for r in b), key=repr)
    for ra, rb in zip(ka, kb):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=rel, abs_tol=1e-6):
                    return False
            elif x != y:
                return False
    return True
