"""From uploaded bytes to columns and findings, on small files made up for these tests."""

import datetime as dt
import json

from tabsight.plans.finding_records_jobs import finding_records
from tabsight.plans.upload_analysis_jobs import decoded_uploads, upload_version_changes_job


def test_columns_of_numbers_hold_numbers(spark):
    rows = spark.createDataFrame([("d", 0, ["+01", "1", None]), ("d", 1, ["1.0", "x", None]), ("d", 2, ["12345678901234567891", None, None])],
                                 "dataset_id string, row_index long, texts array<string>")
    columns = spark.createDataFrame([("d", 0, "n"), ("d", 1, "t"), ("d", 2, "empty")], "dataset_id string, position int, name string")
    got = [[(c.name, c.kind, c.value) for c in r.cells] for r in decoded_uploads(rows, columns).orderBy("row_index").collect()]
    assert got == [[("n", "number", "1"), ("t", "string", "1"), ("empty", "null", None)],
                   [("n", "number", "1"), ("t", "string", "x"), ("empty", "null", None)],
                   [("n", "number", "12345678901234567891"), ("t", "null", None), ("empty", "null", None)]]


def test_changes_between_versions(spark, tmp_path):
    day = dt.datetime(2025, 1, 1)
    files = [(1, "Stock.csv", b"item,price,old\nbolt,5,x\nnut,7,y\nnail,8,z\n", day),
             (3, "stock.CSV", b"price,item,new\ncheap,bolt,1\n,nut,2\ndear,nail,3\n", day + dt.timedelta(days=1)),
             (2, "stock.csv", b"broken\n1,2\n", day + dt.timedelta(hours=1)), (4, "other.csv", b"a\n1\n", day)]
    spark.createDataFrame(files, "file_id long, file_name string, content binary, uploaded_at timestamp").write.parquet(str(tmp_path / "upload_files.parquet"))
    got = {r.name: (r.file_id, r.previous_file_id, r.change, r.old_missing_pct, r.new_missing_pct) for r in upload_version_changes_job(spark, str(tmp_path)).collect()}
    assert got == {"item": (3, 1, "same", 0.0, 0.0), "price": (3, 1, "retyped", 0.0, 33.33), "old": (3, 1, "removed", 0.0, None), "new": (3, 1, "added", None, 0.0)}


def test_records_behind_findings(spark):
    rows = [{"revenue": 100.5 + i, "region": "East" if i % 3 else "West", "notes": None if i % 2 else f"n{i}"} for i in range(30)]
    rows[7]["revenue"] = 99999.5
    rows += [rows[4], rows[7], rows[4]]
    records = spark.createDataFrame([("d", i, json.dumps(r)) for i, r in enumerate(rows)], "dataset_id string, row_index long, record string")
    columns = spark.createDataFrame([("d", i, n, n) for i, n in enumerate(rows[0])], "dataset_id string, position int, name string, original_name string")
    got = {}
    for r in finding_records(records, columns).collect():
        assert json.loads(r.record) == rows[r.row_index]
        got.setdefault((r.metric, r.column_name), set()).add((r.row_index, r.first_row_index, r.value))
    assert got["duplicate_row_count", ""] == {(30, 4, None), (31, 7, None), (32, 4, None)}
    assert got["missing_percentage", "notes"] == {(i, None, None) for i, r in enumerate(rows) if r["notes"] is None}
    assert got["iqr_outlier_count", "revenue"] == {(7, None, 99999.5), (31, None, 99999.5)}
