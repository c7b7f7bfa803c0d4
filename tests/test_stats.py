"""Column statistics and roles on small built tables, against brute force."""

import math
import random
import re

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabsight.functions import values as V
from tabsight.operators import batch_analysis as B
from tabsight.operators import profile as P
from tabsight.operators import roles as R
from tabsight.operators import stats as S


def _brute_skew(xs):
    n = len(xs)
    m = sum(xs) / n
    m2 = sum((x - m) ** 2 for x in xs) / n
    m3 = sum((x - m) ** 3 for x in xs) / n
    if n < 3 or m2 == 0:
        return None
    return m3 / m2 ** 1.5 * math.sqrt(n * (n - 1)) / (n - 2)


def test_stats_match_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(300):
        v = rnd.choice([None, float("nan"), round(rnd.lognormvariate(3, 1), 2), 0.0, -1.5])
        t = rnd.choice([None, "West", "west", " West", "East", "12", "1,000", "N/A"])
        rows.append((i, v, t))
    rows += [rows[0], rows[1]]  # repeated rows
    df = spark.createDataFrame(rows, "id long, v double, t string").repartition(5)
    prof = P.TableProfile(df, "t", ["id"])
    s = {r.column_name: r for r in prof.stats.join(prof.quartiles, ["scope", "ordinal"], "left").collect()}
    vals = [r[1] for r in rows if r[1] is not None and not math.isnan(r[1])]
    assert s["v"].missing_count == len(rows) - len(vals)
    assert s["v"].unique_count == len(set(vals))
    assert math.isclose(s["v"].mean, sum(vals) / len(vals), rel_tol=1e-9)
    assert math.isclose(s["v"].median, float(pd.Series(vals).median()), rel_tol=1e-12)
    assert math.isclose(s["v"].std, float(pd.Series(vals).std(ddof=0)), rel_tol=1e-9)
    assert math.isclose(s["v"].skew, _brute_skew(vals), rel_tol=1e-7)
    texts = [r[2] for r in rows if r[2] is not None]
    assert s["t"].unique_count == len(set(texts))
    assert s["t"].numeric_conf == round(sum(1 for t in texts if t.strip() == "12") / len(texts), 4)
    dup = P.duplicate_summary(df).first()
    assert dup.duplicate_rows == len(rows) - len(set(rows))


def test_role_ladder_edges(spark):
    base = dict(scope="s", ordinal=0, kind="string", row_count=100, non_missing=100, missing_pct=0.0,
                unique_count=50, unique_pct=50.0, avg_length=5.0, max_length=10, numeric_conf=0.0,
                boolean_conf=0.0, datetime_conf=0.0, all_integral=None, monotonic=None, n=0, skew=None)
    cases = [
        (dict(column_name="flag", boolean_conf=0.95), ("boolean", "dimension")),
        (dict(column_name="amount", numeric_conf=0.9), ("numeric", "metric")),
        (dict(column_name="amount", numeric_conf=0.8999), ("categorical", "dimension")),
        (dict(column_name="customer_id", numeric_conf=0.95), ("numeric", "id")),
        (dict(column_name="seq", numeric_conf=1.0, unique_pct=95.0, all_integral=True, monotonic=True, n=25), ("numeric", "id")),
        (dict(column_name="seq", numeric_conf=1.0, unique_pct=95.0, all_integral=True, monotonic=True, n=24), ("numeric", "metric")),
        (dict(column_name="when", datetime_conf=0.85), ("datetime", "datetime")),
        (dict(column_name="note", avg_length=50.0), ("text", "text")),
        (dict(column_name="code", unique_pct=95.0, unique_count=95), ("text", "id")),
        (dict(column_name="label", unique_pct=95.0, unique_count=95), ("text", "text")),
        (dict(column_name="x", unique_pct=60.0, unique_count=60, missing_pct=85.0), ("unknown", "ignored")),
        (dict(column_name="y", unique_pct=60.0, unique_count=60), ("text", "text")),
        (dict(column_name="z", non_missing=0), ("unknown", "ignored")),
    ]
    rows = [{**base, **c} for c, _ in cases]
    schema = ("scope string, ordinal int, kind string, row_count long, non_missing long, missing_pct double, "
              "unique_count long, unique_pct double, avg_length double, max_length int, numeric_conf double, "
              "boolean_conf double, datetime_conf double, all_integral boolean, monotonic boolean, n long, "
              "skew double, column_name string")
    df = spark.createDataFrame([tuple(r[k] for k in [f.split()[0] for f in schema.split(", ")]) for r in rows], schema)
    got = [(r.inferred_type, r.role) for r in R.infer_roles(df).collect()]
    assert got == [want for _, want in cases]


def test_identifiers_need_25_numbers_not_rows(spark):
    def role(numbers, rows):
        df = spark.createDataFrame([(i, i if i < numbers else None) for i in range(rows)], "r long, step long")
        return {r.column_name: r.role for r in P.TableProfile(df, "t", ["r"]).roles.collect()}["step"]

    assert role(20, 30) == "metric"
    assert role(25, 30) == "id"


def longest_method(df, capsys):
    """Bytes of the longest method that Spark generates for a query."""
    spark = df.sparkSession
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        capsys.readouterr()
        df.select("*").explain("codegen")
        return max(int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_statistics_are_compiled(spark, monkeypatch, capsys):
    """The JVM only interprets methods of more than 8000 bytes, which takes several times as long."""
    aggregated = []
    monkeypatch.setattr(S, "cut_lineage", lambda df: aggregated.append(df) or df)
    freq = spark.range(9).selectExpr("'t' scope", "int(id % 2) ordinal", "string(id) key", "'string' cell_kind", "id cnt")
    meta = spark.createDataFrame([("t", 0, "a", "string", "string"), ("t", 1, "b", "number", "double")], "scope string, ordinal int, column_name string, kind string, dtype string")
    S.column_stats(freq, meta, spark.range(2).selectExpr("'t' scope", "int(id) ordinal", "int(id) fmt"), one_table=True)
    assert longest_method(aggregated[0], capsys) < 8000


def test_analysis_rows_are_compiled(spark, capsys):
    cell = "named_struct('position', int(id), 'name', 'a', 'kind', 'string', 'value', string(id))"
    decoded = spark.range(9).selectExpr("string(id) dataset_id", "id row_index", f"array({cell}) cells")
    slots = spark.range(9).selectExpr("string(id) scope", "'m0' slot", "int(id) ordinal", "'a' column_name", "int(null) fmt")
    assert longest_method(B.analysis_rows(decoded, slots), capsys) < 8000


def test_length_of_numbers_with_exponents(spark):
    numbers = [1.5e-7, -1.5e-7, 1e7, -1e10, 12345678.9, -12345678.25, 1e22, 5e-324, 1.7976931348623157e308, 0.5, -2.0, float("inf")]
    key = V.exact_key(F.col("x"), T.DoubleType())
    shown = spark.createDataFrame([(x,) for x in numbers], "x double").select(
        V.display_length(key, F.lit("number"), F.lit("double")).alias("length"), F.length(V.double_text(F.col("x"))).alias("expected")).collect()
    assert [r.length for r in shown] == [r.expected for r in shown]
