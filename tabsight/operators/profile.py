"""Table profile: statistics, roles, warnings, duplicates, quality score.

``TableProfile`` ties the operators together for one typed table and keeps
the small per-column results cached so one job does not recompute them.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsight.functions import values as V
from tabsight.operators import cells as C
from tabsight.operators import roles as R
from tabsight.operators import sequence as Q
from tabsight.operators import stats as S
from tabsight.operators.repeated import row_print
from tabsight.session import staged


def duplicate_summary(df: DataFrame) -> DataFrame:
    """(row_count, duplicate_rows, largest_group) of exact duplicate rows.

    Rows are compared by 128 bits of hash, so a row costs the shuffle as much
    however wide it is; a hot repeated row is counted before it moves.
    """
    groups = df.groupBy(*row_print(df)).agg(F.count(F.lit(1)).alias("g"))
    return groups.agg(F.coalesce(F.sum("g"), F.lit(0)).cast("long").alias("row_count"),
                      F.coalesce(F.sum(F.col("g") - 1), F.lit(0)).cast("long").alias("duplicate_rows"),
                      F.coalesce(F.max("g"), F.lit(0)).cast("long").alias("largest_group"))


def missing_by_column(df: DataFrame, scope: str) -> DataFrame:
    """(scope, ordinal, column_name, row_count, missing_count): one pass, no shuffle."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        aggs.append(F.count_if(V.is_missing(F.col(f"`{f.name}`"), f.dataType)).alias(f"m{i}"))
    one = df.agg(*aggs)
    items = [F.struct(F.lit(i).alias("ordinal"), F.lit(f.name).alias("column_name"),
                      F.col(f"m{i}").alias("missing_count")) for i, f in enumerate(df.schema.fields)]
    return (one.select("_rows", F.explode(F.array(*items)).alias("x"))
               .select(F.lit(scope).alias("scope"), "x.ordinal", "x.column_name",
                       F.col("_rows").alias("row_count"), "x.missing_count"))


def rows_with_missing(df: DataFrame) -> DataFrame:
    any_missing = F.lit(False)
    for f in df.schema.fields:
        any_missing = any_missing | V.is_missing(F.col(f"`{f.name}`"), f.dataType)
    return df.agg(F.count_if(any_missing).alias("rows_with_missing"))


class TableProfile:
    """Profile of one typed table, identified by ``scope`` (its name)."""

    def __init__(self, df: DataFrame, scope: str, leading_order: list[str]):
        self.df = df
        self.scope = scope
        self.spark = df.sparkSession
        self.order = S.row_order(df, leading_order)

    def release(self) -> None:
        """Unpersist cached per-column tables."""
        for name in ("stats", "roles", "quality_table"):
            if name in self.__dict__:
                self.__dict__[name].unpersist()

    @cached_property
    def meta(self) -> DataFrame:
        return F.broadcast(C.column_meta(self.spark, self.scope, self.df))

    @cached_property
    def frequencies(self) -> DataFrame:
        """Value counts per column, stored for the statistics that share them.

        They may be as large as the table, so they are kept in files, not in memory.
        """
        return staged(C.frequencies(self.df, self.scope), "frequencies")

    @cached_property
    def stats(self) -> DataFrame:
        dated = S.date_like_columns(self.frequencies, self.meta)
        fmts = S.first_formats_of_table(self.df, self.scope, self.order, columns=dated)
        return S.column_stats(self.frequencies, self.meta, fmts, one_table=True).cache()

    @cached_property
    def counts(self) -> DataFrame:
        """Row, missing and distinct counts per column (frequency table only)."""
        counts = self.meta.join(S.value_counts(self.frequencies), ["scope", "ordinal"], "left")
        return counts.fillna(0, ["row_count", "missing_count", "unique_count", "non_missing"])

    @cached_property
    def quartiles(self) -> DataFrame:
        return S.quartiles(self.frequencies, self.meta)

    @cached_property
    def monotonic(self) -> DataFrame:
        """Monotonic flags of parsed numbers, for columns the id rule needs.

        Only columns that could be row identifiers (mostly numeric, unique,
        whole numbers, enough rows) need the order-dependent check; the
        sorted pass runs only when such a column exists.
        """
        cand = (self.stats.where((F.col("numeric_conf") >= R.NUMERIC_CONFIDENCE)
                                 & (F.col("n") >= R.ID_MIN_NUMBERS)
                                 & (F.col("unique_pct") >= R.ID_UNIQUE_PCT)
                                 & F.coalesce(F.col("all_integral"), F.lit(False)))
                .select("column_name").collect())
        if not cand:
            return self.spark.createDataFrame([], "label string, monotonic boolean")
        dtypes = dict((f.name, f.dataType) for f in self.df.schema.fields)
        values = {r.column_name: V.numeric_value(F.col(f"`{r.column_name}`"), dtypes[r.column_name])
                  for r in cand}
        flags = Q.monotonic_wide(self.df, self.order, values)
        return flags.select("label", (F.col("increasing") | F.col("decreasing")).alias("monotonic"))

    @cached_property
    def roles(self) -> DataFrame:
        s = (self.stats.join(self.monotonic.withColumnRenamed("label", "column_name"),
                             "column_name", "left"))
        return R.column_warning_codes(R.infer_roles(s)).cache()

    @cached_property
    def duplicates(self) -> DataFrame:
        return duplicate_summary(self.df).withColumn("scope", F.lit(self.scope))

    @cached_property
    def quality_table(self) -> DataFrame:
        return self.quality().cache()

    def quality(self) -> DataFrame:
        """(scope, missing_cell_pct, duplicate_pct, duplicate_rows, warning_count, quality_score, band)."""
        cols = len(self.df.columns)
        per_table = (self.roles.groupBy("scope")
                     .agg(F.sum("missing_count").alias("missing_cells"),
                          F.first("row_count").alias("row_count"),
                          F.sum(F.size("warning_codes")).alias("column_warnings")))
        q = per_table.join(self.duplicates.drop("row_count"), "scope")
        missing_pct = V.percent(F.col("missing_cells"), F.col("row_count") * F.lit(cols))
        dup_pct = V.percent(F.col("duplicate_rows"), F.col("row_count"))
        warnings = (F.col("column_warnings") + F.when(F.col("duplicate_rows") > 0, 1).otherwise(0)).cast("int")
        q = q.select("scope", missing_pct.alias("missing_cell_pct"), dup_pct.alias("duplicate_pct"),
                     "duplicate_rows", "row_count", "missing_cells", warnings.alias("warning_count"))
        score = R.quality_score_expr(F.col("missing_cell_pct"), F.col("duplicate_pct"), F.col("warning_count"))
        return q.withColumn("quality_score", score).withColumn("band", R.band_expr(F.col("quality_score")))


_SHARED: dict = {}


def prepare_all(profiles: list["TableProfile"]) -> None:
    """Resolve each profile's statistics and roles, one thread per profile."""
    pending = [p for p in profiles if "roles" not in p.__dict__]
    if len(pending) <= 1:
        return
    with ThreadPoolExecutor(max_workers=len(pending)) as pool:
        list(pool.map(lambda p: p.roles, pending))


def _fingerprint(path: str):
    try:
        st = os.stat(path)
        return (st.st_mtime_ns, st.st_size)
    except OSError:
        return None


def shared_profile(spark, path: str, scope: str, leading_order: list[str], load) -> TableProfile:
    """Session-wide profile of the table at ``path`` (recomputed when the files change)."""
    key = (id(spark), path, scope, tuple(leading_order))
    fp = _fingerprint(path)
    hit = _SHARED.get(key)
    if hit is not None and hit[0] == fp and fp is not None:
        return hit[1]
    prof = TableProfile(load(), scope, leading_order)
    _SHARED[key] = (fp, prof)
    return prof


def clear_shared_profiles() -> None:
    """Drop every shared profile and its cached tables."""
    for _, prof in list(_SHARED.values()):
        prof.release()
    _SHARED.clear()
