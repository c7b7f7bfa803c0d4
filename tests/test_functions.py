"""Column expressions: canonical text, number and date recognition, number tokens."""

import math

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabsight.functions import dates as D
from tabsight.functions import numbers as NUM
from tabsight.functions import values as V


def _one(spark, expr, rows, schema):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr).collect()]


def test_double_text_is_plain_and_shortest(spark):
    rows = [(538.58,), (123456789.12,), (5.0,), (-0.0,), (0.0001,), (float("nan"),), (None,), (-97974.14,)]
    got = _one(spark, V.double_text(F.col("x")), rows, "x double")
    assert got == ["538.58", "123456789.12", "5", "0", "0.0001", None, None, "-97974.14"]


def test_number_text_pattern(spark):
    texts = ["12", "-3.5", "+.5", "1e3", "1.", " 7 ", "1,000", "$5", "12d", "nan", "inf", "", "0x10", "1_000"]
    got = _one(spark, V.is_number_text(V.trimmed(F.col("t"))), [(t,) for t in texts], "t string")
    assert got == [True, True, True, True, True, True, False, False, False, False, False, False, False, False]


def test_boolean_tokens(spark):
    texts = ["Yes", " n ", "TRUE", "0", "maybe", "10"]
    got = _one(spark, V.is_boolean_text(V.trimmed(F.col("t"))), [(t,) for t in texts], "t string")
    assert got == [True, True, True, True, False, False]


def test_date_format_detection(spark):
    texts = ["2024-01-05", "2025-02-30", "1/5/2024", "13/5/2024", "2024-01-05T10:11:12", "2024-01-05 10:11",
             "2024-01", "20240105", "not a date", "00/00/0000", "2025-13-45"]
    got = _one(spark, D.format_index(F.col("t")), [(t,) for t in texts], "t string")
    assert got == [1, None, 4, 5, 2, 3, 6, 7, None, None, None]


def test_number_tokens(spark):
    # Invented report sentences, made up for this test.
    rows = [("Revenue rose 12.50% to 1,000 units; item x12 and -3 left.",)]
    got = _one(spark, F.transform(F.array_sort(NUM.number_values(F.col("t"))), NUM.decimal_text), rows, "t string")
    assert got == [["-3", "2", "12.5", "1000"]]


def test_missing_counts_nan(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], T.StructType([T.StructField("x", T.DoubleType())]))
    got = df.select(F.count_if(V.is_missing(F.col("x"), T.DoubleType()))).first()[0]
    assert got == 2
    assert not math.isnan(1.0)
