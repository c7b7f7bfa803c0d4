"""Stored-record decoding and rewrite checks on small built rows."""

from pyspark.sql import functions as F

from tabsight.plans import draft_jobs
from tabsight.sources import records as REC


def test_decode_kinds_and_alignment(spark):
    records = spark.createDataFrame([
        ("ds1", 0, '{"a": 5.0, "b": "x", "c": true, "d": null, "extra": 1}'),
        ("ds1", 1, '{"a": 2.50, "b": "5", "c": false}'),
        ("ds1", 2, '{"a": 12345678901234567890, "b": null}'),
    ], "dataset_id string, row_index long, record string")
    columns = spark.createDataFrame([
        ("ds1", 0, "a", "A"), ("ds1", 1, "b", "B"), ("ds1", 2, "c", "C"), ("ds1", 3, "d", "D"), ("ds1", 4, "b", "B2"),
    ], "dataset_id string, position int, name string, original_name string")
    cells = REC.record_cells(REC.decoded_records(records, columns)).orderBy("row_index", "position").collect()
    got = [(r.row_index, r.position, r.value, r.kind) for r in cells]
    assert got == [
        (0, 0, "5", "number"), (0, 1, "x", "string"), (0, 2, "true", "boolean"), (0, 3, None, "null"),
        (0, 4, "x", "string"),
        (1, 0, "2.5", "number"), (1, 1, "5", "string"), (1, 2, "false", "boolean"), (1, 3, None, "null"),
        (1, 4, "5", "string"),
        (2, 0, "12345678901234567890", "number"), (2, 1, None, "null"), (2, 2, None, "null"), (2, 3, None, "null"),
        (2, 4, None, "null"),
    ]


def test_a_record_is_parsed_once_for_all_its_columns(spark):
    records = spark.createDataFrame([("ds1", 0, '{"a": 5, "b": "x"}')], "dataset_id string, row_index long, record string")
    columns = spark.createDataFrame([("ds1", 0, "a"), ("ds1", 1, "b")], "dataset_id string, position int, name string")
    plan = REC.decoded_records(records, columns)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1
    # A lookup in the parsed record, not one that parses it first.
    assert "element_at(" in plan and "element_at(from_json(" not in plan


def test_rewrite_verdicts(spark):
    # Paragraphs and rewrites are made up for this test.
    drafts = spark.createDataFrame([
        (1, "Revenue grew 12.5% to 1,000 units.", "Revenue grew 12.50% to 1000 units."),
        (2, "East holds 40% of sales.", "East holds 45% of sales, up from 3."),
        (3, "Quality score is 80.", None),
        (4, "Quality score is 80.", "   "),
        (5, "Item x12 shipped.", "Item shipped (2 of them)."),
    ], "draft_id long, source_text string, rewrite_text string")
    got = {r.draft_id: (r.verdict, list(r.unsupported), r.final_text)
           for r in draft_jobs.rewrite_verdicts(drafts).collect()}
    assert got[1][0] == "accepted" and got[1][2] == "Revenue grew 12.50% to 1000 units."
    assert got[2][:2] == ("unsupported_number", ["3", "45"])
    assert got[3] == ("missing", [], "Quality score is 80.")
    assert got[4][0] == "blank"
    assert got[5][0] == "accepted"
