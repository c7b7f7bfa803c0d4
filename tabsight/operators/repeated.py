"""Records that came more than once under the same key, and what differs between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

NESTED = (T.ArrayType, T.MapType, T.StructType, T.VariantType)


def row_print(df: DataFrame) -> list[Column]:
    """Keys under which equal rows of ``df`` meet: 128 bits of hash for its flat columns, and nested columns as they are.

    Null equals null, NaN equals NaN and -0.0 equals 0.0.  A hash passes over
    nulls, so each column is followed by whether it is null.
    """
    flat = [F.col(f"`{f.name}`") for f in df.schema if not isinstance(f.dataType, NESTED)]
    marked = [x for c in flat for x in (c, c.isNull())]
    nested = [F.col(f"`{f.name}`") for f in df.schema if isinstance(f.dataType, NESTED)]
    return [F.xxhash64(F.lit(seed), *marked).alias(f"_print{seed}") for seed in (1, 2)] + nested


def _sent_twice(df: DataFrame, keys: list[str]) -> DataFrame:
    """Different rows under keys that have more than one row, each with ``_n``, how often it came.

    Only a hash of each key is shuffled at first.  Whole rows follow for the
    hashes that repeat, and equal rows are counted before they move.  A few
    other rows may be among them, if hashes of different keys agree.
    """
    hashed = df.withColumn("_key", F.xxhash64(*(F.col(f"`{k}`") for k in keys)))
    twice = hashed.groupBy("_key").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_key")
    return hashed.join(twice, "_key", "left_semi").groupBy(*(F.col(f"`{c}`") for c in df.columns)).agg(F.count(F.lit(1)).alias("_n"))


def record_samples(df: DataFrame, keys: list[str], limit: int = 5) -> DataFrame:
    """Up to ``limit`` different rows of each key with more than one row: the keys, ``sample_rank``, ``copies`` and the row as JSON in ``record``.

    The rows with the smallest hashes are taken, so the choice is fair, stays the
    same however the table is dealt, and needs only ``limit`` rows of a key from
    each task.
    """
    names = [F.col(f"`{k}`") for k in keys]
    rows = _sent_twice(df, keys)
    record = F.to_json(F.struct(*(F.col(f"`{c}`") for c in df.columns)), {"ignoreNullFields": "false"})
    first = Window.partitionBy(*names).orderBy(*row_print(df)[:2])
    sampled = rows.withColumn("_rank", F.row_number().over(first)).where(F.col("_rank") <= max(limit, 2))
    # One row that came once is no repeated record; its hash only met that of another key.
    real = F.sum("_n").over(Window.partitionBy(*names)) > 1
    return sampled.withColumn("_real", real).where(F.col("_real") & (F.col("_rank") <= limit)).select(
        *names, F.col("_rank").alias("sample_rank"), F.col("_n").alias("copies"), record.alias("record"))


def repeated_records(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key with more than one record: the keys, ``records``, ``duplicate_rows`` and ``changed_columns``.

    Keys are compared exactly, null equal to null.  ``duplicate_rows`` counts
    rows beyond the first of each set of equal ones; ``changed_columns`` names, in
    table order, the columns with more than one value, null being one.
    """
    rows = _sent_twice(df, keys)

    def changed(name: str):
        c = F.col(f"`{name}`")
        differs = F.coalesce(F.min(c) != F.max(c), F.lit(False)) | ((F.count(c) > 0) & (F.count(c) < F.count(F.lit(1))))
        return F.when(differs, F.lit(name))

    named = F.array_compact(F.array(*(changed(c) for c in df.columns if c not in keys)))
    return rows.groupBy(*(F.col(f"`{k}`") for k in keys)).agg(
        F.sum("_n").alias("records"), F.sum(F.col("_n") - 1).alias("duplicate_rows"), named.alias("changed_columns")).where("records > 1")
