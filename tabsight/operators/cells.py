"""Long-form cells and the per-value frequency table.

A table with k columns is profiled through one frequency table
``(scope, ordinal, key, cell_kind, cnt)``: one row per distinct value of each
column (plus one row with a null key carrying the missing count).  It is built
with one scan and one shuffle whose partial aggregation collapses repeated
values before the exchange, so a hot value costs one row per task rather than
one row per occurrence.  Every exact per-column statistic is derived from it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabsight.functions import values as V

COLUMN_META_SCHEMA = T.StructType([
    T.StructField("scope", T.StringType()),
    T.StructField("ordinal", T.IntegerType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("dtype", T.StringType()),
])


@dataclass(frozen=True)
class ColumnInfo:
    ordinal: int
    name: str
    kind: str
    dtype: T.DataType

    @property
    def dtype_name(self) -> str:
        return self.dtype.simpleString()


def column_infos(df: DataFrame) -> list[ColumnInfo]:
    return [ColumnInfo(i, f.name, V.kind_of(f.dataType), f.dataType)
            for i, f in enumerate(df.schema.fields)]


def column_meta(spark: SparkSession, scope: str, df: DataFrame) -> DataFrame:
    """One row per column: (scope, ordinal, column_name, kind, dtype)."""
    rows = [(scope, c.ordinal, c.name, c.kind, c.dtype_name) for c in column_infos(df)]
    return spark.createDataFrame(rows, COLUMN_META_SCHEMA)


def table_cells(df: DataFrame, scope: str) -> DataFrame:
    """Explode a typed table into (scope, ordinal, key, cell_kind) cells.

    ``key`` is the exact text of the value (null when missing); the explode
    feeds the partial aggregation in the same stage, so cells are never
    materialised.
    """
    structs = []
    for c in column_infos(df):
        col = F.col(f"`{c.name}`")
        key = F.when(~V.is_missing(col, c.dtype), V.exact_key(col, c.dtype))
        structs.append(F.struct(F.lit(c.ordinal).alias("ordinal"),
                                key.cast("string").alias("key"),
                                F.lit(c.kind).alias("cell_kind")))
    return (df.select(F.explode(F.array(*structs)).alias("c"))
              .select(F.lit(scope).alias("scope"), "c.ordinal", "c.key", "c.cell_kind"))


def frequencies(df: DataFrame, scope: str) -> DataFrame:
    """(scope, ordinal, key, cell_kind, cnt): occurrences of each value of a typed table.

    Only the value and its column's place are compared and moved.
    """
    infos = column_infos(df)
    keys = [F.when(~V.is_missing(F.col(f"`{c.name}`"), c.dtype), V.exact_key(F.col(f"`{c.name}`"), c.dtype)).cast("string") for c in infos]
    counts = df.select(F.posexplode(F.array(*keys)).alias("ordinal", "key")).groupBy("ordinal", "key").agg(F.count(F.lit(1)).alias("cnt"))
    kinds = F.array(*(F.lit(c.kind) for c in infos))
    return counts.select(F.lit(scope).alias("scope"), "ordinal", "key", F.get(kinds, F.col("ordinal")).alias("cell_kind"), "cnt")


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
