"""Stored dataset rows: JSON records decoded against each dataset's columns.

A record is parsed once into a map of VARIANT values (JVM-side); each of
the dataset's columns (in position order) then picks its value, kind and
canonical text.  The column list is attached per dataset by a size-checked
lookup join, so records are never joined cell by cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsight.functions import values as V
from tabsight.operators.joins import lookup_join

CELL_KINDS = ("string", "number", "boolean", "null")


def decode_value(v: Column, t: Column) -> tuple[Column, Column]:
    """Kind and text of one VARIANT JSON value (null when absent) of type ``t``."""
    kind = (F.when(t.isNull() | (t == "VOID"), F.lit("null"))
             .when(t == "STRING", F.lit("string"))
             .when(t == "BOOLEAN", F.lit("boolean"))
             .when(t.rlike("^(DECIMAL|BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT)"), F.lit("number"))
             .otherwise(F.lit("string")))
    text = F.variant_get(v, "$", "string")
    value = (F.when(t == "BOOLEAN", F.lower(text))
              .when(t.isin("DOUBLE", "FLOAT"), V.double_text(F.variant_get(v, "$", "double")))
              .otherwise(text))
    return kind, value


def column_lists(columns: DataFrame) -> DataFrame:
    """(dataset_id, cols): each dataset's (position, name) list in position order."""
    return columns.groupBy("dataset_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("position").cast("int").alias("position"),
                                             F.col("name")))).alias("cols"))


def decoded_records(records: DataFrame, columns: DataFrame) -> DataFrame:
    """(dataset_id, row_index, cells array<struct<position,name,kind,value>>)."""
    rec = lookup_join(records.select("dataset_id", "row_index", "record"), column_lists(columns), ["dataset_id"])
    parsed = F.from_json(F.col("record"), "map<string,variant>")

    def described(c, **more):
        return F.struct(c["position"].alias("position"), c["name"].alias("name"), *(col.alias(name) for name, col in more.items()))

    def decoded(c):
        kind, value = decode_value(c["v"], c["t"])
        return described(c, kind=kind, value=value)
    # Step by step: inside one lambda, every mention of a value would look it up and type it again.
    # Each column is paired with the parsed record; named inside the lambda, the record would be parsed for each column.
    found = F.zip_with("cols", F.array_repeat(parsed, F.size("cols")), lambda c, m: described(c, v=F.element_at(m, c["name"])))
    typed = F.transform(found, lambda c: described(c, v=c["v"], t=F.schema_of_variant(c["v"])))
    return rec.select("dataset_id", "row_index", F.transform(typed, decoded).alias("cells"))


def row_content() -> Column:
    """Text that is equal for two decoded rows of a dataset exactly when all their values are."""
    return F.to_json(F.transform("cells", lambda c: F.struct(c["kind"], c["value"])))


def row_print() -> list[Column]:
    """128 bits of hash under which equal decoded rows of a dataset meet.

    A hash passes over nulls; the kinds tell which values are missing.
    """
    return [F.xxhash64(F.lit(seed), F.col("cells.kind"), F.col("cells.value")).alias(f"_print{seed}") for seed in (1, 2)]


def record_cells(decoded: DataFrame) -> DataFrame:
    """(dataset_id, row_index, position, name, value, kind) long form."""
    return decoded.select("dataset_id", "row_index", F.explode("cells").alias("c")).select(
        "dataset_id", "row_index", "c.position", "c.name", "c.value", "c.kind")
