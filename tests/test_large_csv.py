"""Files cut into parts give the records that a sequential reader finds."""

import csv
import io
import random

import pytest
from pyspark.sql.types import StringType, StructField, StructType

from tabsight.plans.load_jobs import load_csv
from tabsight.sources.large_csv import left_open, read_csv

TEXTS = StructType([StructField(name, StringType()) for name in "abc"])


def field(rng):
    kind = rng.randrange(8)
    body = "".join(rng.choice(["x", "é", ",", '""', "\n", "\r\n", " ", "word"]) for _ in range(rng.choice([0, 3, 12, 400 if rng.random() < 0.05 else 5])))
    if kind < 3:
        return f'"{body}"'
    return rng.choice(["plain", 'mid"quote', "N/A", "", ' "late quote', '"closed"then more', "12.5", "null"])


def test_a_field_longer_than_many_parts(spark, tmp_path):
    long = '"' + 'line with ""quotes"", commas\n' * 20_000 + '"'
    (tmp_path / "t.csv").write_text(f"a,b,c\n1,{long},3\n4,5,6\n")
    rows = load_csv(spark, str(tmp_path), TEXTS).orderBy("row_index").collect()
    assert [(r.a, len(r.b), r.c) for r in rows] == [("1", len('line with "quotes", commas\n') * 20_000, "3"), ("4", 1, "6")]


def test_quotes_left_open():
    for line, after_closed, after_open in [("a,b", False, True), ('a,"b', True, False), ('"a""', True, False), ('a"b', False, False), ('x,""', False, True), ('",', True, False), ('"a"b"', False, False)]:
        assert (left_open(line, False), left_open(line, True)) == (after_closed, after_open), line


def test_types_folders_and_faults(spark, tmp_path):
    one = tmp_path / "one"
    one.mkdir()
    (one / "1.csv").write_text("n,when,x\n1,2024-01-02 03:04:05.123456,1.5\nno,,NaN\n")
    (one / "2.csv").write_text("n,when,x\n7,2024-01-02 00:00:00,1e3,extra\n8\n")
    (one / "3.csv").write_text("")
    found = read_csv(spark, str(one), StructType.fromDDL("x double, n bigint, when timestamp_ntz"))
    assert sorted((r.file[-5:], r.row_index, r.x, r.n, str(r.when)) for r in found.rows.collect()) == [
        ("1.csv", 0, 1.5, 1, "2024-01-02 03:04:05.123456"), ("1.csv", 1, None, None, "None"), ("2.csv", 1, None, 8, "None")]
    assert [(r.row_index, r.fields[3]) for r in found.rejected.collect()] == [(0, "extra")]
    with pytest.raises(ValueError, match="missing from the header"):
        read_csv(spark, str(one), TEXTS)
    (one / "4.csv").write_text("n,other\n")
    with pytest.raises(ValueError, match="different headers"):
        read_csv(spark, str(one), TEXTS)
    (tmp_path / "open.csv").write_text('a,b,c\n1,2,3\n4,"5,6\n7,8,9\n')
    with pytest.raises(ValueError, match="never closed; it begins in record 2"):
        read_csv(spark, str(tmp_path / "open.csv"), TEXTS)
    (tmp_path / "empty.csv").write_text("")
    assert read_csv(spark, str(tmp_path / "empty.csv"), TEXTS).rows.collect() == []
