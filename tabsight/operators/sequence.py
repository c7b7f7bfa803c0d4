"""Order-dependent checks: is a column monotonic along the row order?

A global ``lag`` window would put the whole table in one task.  Instead the
rows are range-partitioned on the order key and sorted within partitions;
each partition folds its rows into a tiny summary per column (first, last,
non-decreasing, non-increasing, count), and the summaries -- at most one per
partition and column -- are chained in partition order.  Work and memory per
task stay bounded whatever the table size.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabsight._shipping import ship_by_value

ship_by_value(__name__)

SUMMARY_SCHEMA = ("part int, g string, cnt long, first_num double, last_num double, "
                  "first_str string, last_str string, inc boolean, dec boolean")


def _as_comparable(series: pd.Series):
    """Drop missing values; return (values, is_text)."""
    s = series.dropna()
    if pd.api.types.is_datetime64_any_dtype(s):
        return s.astype("int64").astype("float64").to_numpy(), False
    if pd.api.types.is_numeric_dtype(s) and not pd.api.types.is_bool_dtype(s):
        return s.astype("float64").to_numpy(), False
    return s.astype(object).to_numpy(), True


def _sortable_text(col: Column) -> Column:
    """Text whose code-point order is the order of 64-bit integers, which doubles round above 2^53."""
    return F.lpad((col.cast("decimal(20,0)") + F.lit(Decimal(2**63))).cast("string"), 20, "0")


def _segment_summary(vals: np.ndarray):
    if len(vals) == 0:
        return None
    if len(vals) > 1:
        a, b = vals[:-1], vals[1:]
        inc = bool(np.all(b >= a))
        dec = bool(np.all(b <= a))
    else:
        inc = dec = True
    return [vals[0], vals[-1], inc, dec, len(vals)]


def _merge(state, seg):
    if seg is None:
        return state
    if state is None:
        return list(seg)
    first, last, inc, dec, cnt = state
    s_first, s_last, s_inc, s_dec, s_cnt = seg
    return [first, s_last, inc and s_inc and last <= s_first,
            dec and s_dec and last >= s_first, cnt + s_cnt]


def _emit(part, states, is_text):
    rows = []
    for g, st in states.items():
        if st is None:
            continue
        first, last, inc, dec, cnt = st
        text = is_text.get(g, False)
        rows.append({"part": part, "g": str(g), "cnt": int(cnt),
                     "first_num": None if text else float(first),
                     "last_num": None if text else float(last),
                     "first_str": str(first) if text else None,
                     "last_str": str(last) if text else None,
                     "inc": bool(inc), "dec": bool(dec)})
    return pd.DataFrame(rows, columns=["part", "g", "cnt", "first_num", "last_num",
                                       "first_str", "last_str", "inc", "dec"])


def _wide_folder(value_cols: list[str]):
    def fold(batches):
        from pyspark import TaskContext
        part = TaskContext.get().partitionId()
        states = {c: None for c in value_cols}
        is_text = {}
        for batch in batches:
            for c in value_cols:
                vals, text = _as_comparable(batch[c])
                if len(vals):
                    is_text[c] = text
                states[c] = _merge(states[c], _segment_summary(vals))
        yield _emit(part, states, is_text)
    return fold


def _long_folder():
    def fold(batches):
        from pyspark import TaskContext
        part = TaskContext.get().partitionId()
        states, is_text = {}, {}
        for batch in batches:
            for g, seg in batch.groupby("g", sort=False):
                vals, text = _as_comparable(seg["v"])
                if len(vals):
                    is_text[g] = text
                states[g] = _merge(states.get(g), _segment_summary(vals))
        yield _emit(part, states, is_text)
    return fold


def _combine(summaries: DataFrame) -> DataFrame:
    """(g, increasing, decreasing): the summaries of each column, chained in partition order."""
    w = Window.partitionBy("g").orderBy("part")
    s = summaries.where("cnt > 0").select("*", F.lag("last_num").over(w).alias("prev_num"), F.lag("last_str").over(w).alias("prev_str"))

    # The first summary has nothing before it, and each has either numbers or text.
    def unless(num: Column, text: Column) -> Column:
        return ~F.coalesce(num, text, F.lit(False))
    rises = F.col("inc") & unless(F.col("prev_num") > F.col("first_num"), F.col("prev_str") > F.col("first_str"))
    falls = F.col("dec") & unless(F.col("prev_num") < F.col("first_num"), F.col("prev_str") < F.col("first_str"))
    return s.groupBy("g").agg(F.bool_and(rises).alias("increasing"), F.bool_and(falls).alias("decreasing"))


def monotonic_wide(df: DataFrame, order: list[str], values: dict[str, Column],
                   partitions: int | None = None) -> DataFrame:
    """(g, increasing, decreasing) for each named value expression.

    ``order`` lists the columns of the declared row order (ascending, nulls
    first).  Values are compared as numbers/timestamps by value and strings
    by code point; missing values are skipped.  Columns with 0 or 1 value
    are monotonic both ways.
    """
    spark = df.sparkSession
    okeys = [F.col(f"`{c}`").asc_nulls_first() for c in order]
    labels = list(values)
    cols = [F.col(f"`{c}`") for c in order] + [values[k].alias(f"_v{i}") for i, k in enumerate(labels)]
    sel = df.select(*cols)
    ranged = sel.repartitionByRange(partitions, *okeys) if partitions else sel.repartitionByRange(*okeys)
    sorted_parts = ranged.sortWithinPartitions(*okeys)
    vcols = [f"_v{i}" for i in range(len(labels))]
    exact = [_sortable_text(F.col(c)).alias(c) if isinstance(sel.schema[c].dataType, T.LongType) else F.col(c) for c in vcols]
    summaries = sorted_parts.select(*exact).mapInPandas(_wide_folder(vcols), SUMMARY_SCHEMA)
    flags = _combine(summaries)
    mapping = spark.createDataFrame([(f"_v{i}", k) for i, k in enumerate(labels)], "g string, label string")
    every = (mapping.join(flags, "g", "left")
             .select("label",
                     F.coalesce("increasing", F.lit(True)).alias("increasing"),
                     F.coalesce("decreasing", F.lit(True)).alias("decreasing")))
    return every


def monotonic_long(cells: DataFrame, group_cols: list[str], order_col: str, value: Column,
                   partitions: int | None = None) -> DataFrame:
    """(group_cols..., increasing, decreasing) for long-form cells.

    cells hold one value per row; each group (e.g. dataset and column) is a
    sequence ordered by ``order_col``.  Groups may span many partitions.
    """
    gkey = F.to_json(F.struct(*[F.col(c) for c in group_cols]))
    sel = cells.select(*[F.col(c) for c in group_cols], F.col(order_col), value.alias("v"),
                       gkey.alias("g"))
    okeys = [F.col(c).asc_nulls_first() for c in group_cols] + [F.col(order_col).asc_nulls_first()]
    ranged = sel.repartitionByRange(partitions, *okeys) if partitions else sel.repartitionByRange(*okeys)
    sorted_parts = ranged.sortWithinPartitions(*okeys)
    summaries = sorted_parts.select("g", "v").mapInPandas(_long_folder(), SUMMARY_SCHEMA)
    flags = _combine(summaries)
    groups = sel.select("g", *group_cols).distinct()
    return (groups.join(flags, "g", "left")
            .select(*group_cols,
                    F.coalesce("increasing", F.lit(True)).alias("increasing"),
                    F.coalesce("decreasing", F.lit(True)).alias("decreasing")))
