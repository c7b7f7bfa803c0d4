"""Numbers and records that must not lose digits, characters or rows."""

import math
import random
import struct

from pyspark.sql import functions as F

from tabsight.functions.numbers import decimal_text, number_values
from tabsight.functions.values import double_text
from tabsight.operators.ordered import global_row_number
from tabsight.plans.chart_jobs import order_day
from tabsight.plans.draft_jobs import rewrite_verdicts


def test_double_text_reads_back(spark):
    rng = random.Random(1)
    values = [0.0012345678901234567, 1e22, 1e-7, 1.5e300, 5e-324, 100.0, -2.5, 0.1, 1e16, 12345678.9, -1e7, 120000000.0]
    values += [x for x in (struct.unpack("d", rng.randbytes(8))[0] for _ in range(500)) if math.isfinite(x)]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", double_text(F.col("v")).alias("t")).collect()
    for r in rows:
        assert float(r.t) == r.v and "E" not in r.t and not r.t.endswith(".") and not (r.t.endswith("0") and "." in r.t), r
    odd = spark.createDataFrame([(0.0,), (-0.0,), (float("nan"),), (None,)], "v double").select(double_text(F.col("v")))
    assert [r[0] for r in odd.collect()] == ["0", "0", None, None]


def test_number_tokens_of_any_length(spark):
    long = "1" * 30
    text = f"{long} 1,000.50% -2 -2.5 007 0.10 -0 12 +12.0 0.{'0' * 20}1"
    values = spark.createDataFrame([(text,)], "t string").select(F.transform(F.array_sort(number_values(F.col("t"))), decimal_text)).first()[0]
    assert values == ["-2.5", "-2", "0", f"0.{'0' * 20}1", "0.1", "7", "12", "1000.5", long]
    drafts = spark.createDataFrame([(1, "Sales rose by 5.", f"Sales rose by 5 to {long}."), (2, "1,000 units", "1000.0 units")], "draft_id int, source_text string, rewrite_text string")
    assert {r.draft_id: (r.verdict, r.unsupported) for r in rewrite_verdicts(drafts).collect()} == {1: ("unsupported_number", [long]), 2: ("accepted", [])}


def test_every_row_gets_its_own_position(spark):
    df = spark.range(600_000).select(F.xxhash64("id").alias("v"), F.repeat(F.lit("wide"), 20).alias("w"))
    found = global_row_number(df, [F.col("v").asc()]).agg(F.count("*"), F.countDistinct("row_number"), F.min("row_number"), F.max("row_number")).first()
    assert tuple(found) == (600_000, 600_000, 1, 600_000)


def test_order_days_have_one_format(spark):
    texts = ["1/1/2024", "2024-01-02", "2024-1-3", "2024-02-30", " 2024-01-02", "2024-01-02T00:00:00", None]
    days = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "d string").select(order_day("d").cast("string")).collect()]
    assert days[:4] == [None, "2024-01-02", None, None] and days[5:] == [None, None]
