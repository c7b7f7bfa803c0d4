"""Profiling jobs over the business tables (retail orders, account snapshots)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabsight.functions import dates as D
from tabsight.functions import names as N
from tabsight.functions import values as V
from tabsight.operators import cells as C
from tabsight.operators import profile as P
from tabsight.operators import roles as R
from tabsight.operators import sequence as Q
from tabsight.sources.tables import PROFILED_TABLES, ROW_ORDER, read_table, table_path

NUMERIC_DTYPES = ("tinyint", "smallint", "int", "bigint", "float", "double")


def table_profile(spark: SparkSession, base_dir: str, table: str) -> P.TableProfile:
    """Profile of one business table, shared by every job of the session.

    Like a stored profile, it is computed once per unchanged table (keyed by
    path and file fingerprint) and reused by charts, insights and checks.
    """
    return P.shared_profile(spark, table_path(base_dir, table), table, ROW_ORDER[table],
                            lambda: read_table(spark, base_dir, table))


def table_profiles(spark: SparkSession, base_dir: str, prepare: bool = True) -> list[P.TableProfile]:
    """Profiles of the business tables.

    With ``prepare``, the small decisions each profile makes on its own
    statistics (which columns hold dates, which could be identifiers) run for
    both tables at the same time from separate threads; jobs that only need
    value counts skip them.
    """
    profiles = [table_profile(spark, base_dir, t) for t in PROFILED_TABLES]
    if prepare:
        P.prepare_all(profiles)
    return profiles


def _union(frames):
    return C.union_all(frames)


def column_missing_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per column and per table, with percentages."""
    frames = []
    for name in PROFILED_TABLES:
        df = read_table(spark, base_dir, name)
        k = len(df.columns)
        m = P.missing_by_column(df, name)
        w = Window.partitionBy("scope")
        cells = F.sum("missing_count").over(w)
        frames.append(m.select(
            F.col("scope").alias("table_name"), "column_name", F.col("ordinal").cast("int").alias("ordinal"),
            F.col("row_count").cast("long").alias("row_count"), F.lit(k).cast("int").alias("column_count"),
            F.col("missing_count").cast("long").alias("missing_count"),
            V.percent(F.col("missing_count"), F.col("row_count")).alias("missing_pct"),
            cells.cast("long").alias("table_missing_cells"),
            V.percent(cells, F.col("row_count") * F.lit(k)).alias("table_missing_pct")))
    return _union(frames)


def duplicate_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact duplicate rows per table and the duplicate-rows warning."""
    frames = []
    for name in PROFILED_TABLES:
        d = P.duplicate_summary(read_table(spark, base_dir, name))
        frames.append(d.select(
            F.lit(name).alias("table_name"), "row_count", "duplicate_rows",
            V.percent(F.col("duplicate_rows"), F.col("row_count")).alias("duplicate_pct"),
            "largest_group",
            F.when(F.col("duplicate_rows") > 0, F.lit("DUPLICATE_ROWS")).alias("warning")))
    return _union(frames)


def _stats(spark, base_dir):
    return _union([p.stats for p in table_profiles(spark, base_dir)])


def distinct_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct non-missing values per column and their share."""
    s = _union([p.counts for p in table_profiles(spark, base_dir, prepare=False)])
    return s.select(F.col("scope").alias("table_name"), "column_name", "non_missing",
                    "unique_count", V.percent(F.col("unique_count"), F.col("non_missing")).alias("unique_pct"))


def numeric_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Min, max, mean, median, population std, G1 skew, all-integral per numeric column."""
    s = _union([p.stats.join(p.quartiles, ["scope", "ordinal"], "left")
                for p in table_profiles(spark, base_dir)]).where(F.col("dtype").isin(*NUMERIC_DTYPES))
    return s.select(F.col("scope").alias("table_name"), "column_name", F.col("n").cast("long").alias("n"),
                    "min_value", "max_value", "mean", "median", "std", "skew", "all_integral")


def top_values_of(profile: P.TableProfile, k: int = 5) -> DataFrame:
    """The k most frequent values per column, ties by text ascending.

    ``row_number() <= k`` is planned as a per-task partial group limit before
    the shuffle, so only k rows per column and task move.
    """
    f = profile.frequencies.where(F.col("key").isNotNull()).join(profile.meta, ["scope", "ordinal"])
    f = f.withColumn("value", V.display_text(F.col("key"), F.col("kind"), F.col("dtype")))
    w = Window.partitionBy("scope", "ordinal").orderBy(F.col("cnt").desc(), F.col("value"))
    top = f.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    totals = profile.counts.select("scope", "ordinal", "non_missing")
    return top.join(totals, ["scope", "ordinal"]).select(
        F.col("scope").alias("table_name"), "column_name", F.col("rank").cast("int").alias("rank"),
        "value", F.col("cnt").cast("long").alias("count"),
        V.percent(F.col("cnt"), F.col("non_missing")).alias("percentage"))


def top_values_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five most frequent values of each column with counts and shares."""
    return _union([top_values_of(p) for p in table_profiles(spark, base_dir, prepare=False)])


def sample_values_of(df: DataFrame, order: list[str], k: int = 5) -> DataFrame:
    """First k non-missing values of each column in the declared row order."""
    in_order = [F.col(f"`{c}`").asc_nulls_first() for c in order]
    samples = []
    for f in df.schema.fields:
        col = F.col(f"`{f.name}`")
        # Each task passes on its first k rows only; nothing else is sorted or moved.
        first = df.where(~V.is_missing(col, f.dataType)).orderBy(*in_order).limit(k)
        ranked = first.withColumn("_rank", F.row_number().over(Window.orderBy(*in_order)))
        samples.append(ranked.select(F.lit(f.name).alias("column_name"), F.col("_rank").cast("int").alias("sample_rank"),
                                     V.text_form(col, f.dataType).cast("string").alias("value")))
    return C.union_all(samples)


def sample_values_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """First five non-missing values per retail order column, in row order."""
    df = read_table(spark, base_dir, "retail_orders")
    from tabsight.operators.stats import row_order
    return sample_values_of(df, row_order(df, ROW_ORDER["retail_orders"]))


def text_lengths_of(profile: P.TableProfile) -> DataFrame:
    """Average and longest length of the canonical text of the present values."""
    f = profile.frequencies.where(F.col("key").isNotNull()).join(profile.meta, ["scope", "ordinal"])
    f = f.withColumn("len", F.char_length(V.display_text(F.col("key"), F.col("kind"), F.col("dtype"))))
    agg = f.groupBy("scope", "ordinal").agg(F.sum(F.col("cnt") * F.col("len")).alias("ls"),
                                           F.sum("cnt").alias("nm"), F.max("len").alias("max_length"))
    out = profile.meta.join(agg, ["scope", "ordinal"], "left")
    return out.select(F.col("scope").alias("table_name"), "column_name",
                      F.when(F.col("nm") > 0, F.round(F.col("ls") / F.col("nm"), 2)).alias("avg_length"),
                      F.col("max_length").cast("int").alias("max_length"))


def text_lengths_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average and longest text length of each column's values."""
    return _union([text_lengths_of(p) for p in table_profiles(spark, base_dir, prepare=False)])


def parse_confidence_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each text column that reads as number, boolean or date."""
    s = _stats(spark, base_dir).where(F.col("dtype") == "string")
    return s.select(F.col("scope").alias("table_name"), "column_name",
                    "numeric_conf", "boolean_conf", "datetime_conf")


def memory_estimate_of(df: DataFrame, scope: str) -> DataFrame:
    """Logical bytes per column: fixed widths for numbers, UTF-8 length for text."""
    widths = {"bigint": 8, "double": 8, "timestamp": 8, "timestamp_ntz": 8, "int": 4,
              "boolean": 1, "float": 4, "smallint": 2, "tinyint": 1, "date": 4}
    aggs = []
    for i, f in enumerate(df.schema.fields):
        col = F.col(f"`{f.name}`")
        t = f.dataType.simpleString()
        if t == "string":
            aggs.append(F.coalesce(F.sum(F.octet_length(col)), F.lit(0)).cast("long").alias(f"b{i}"))
        else:
            aggs.append((F.count(col) * F.lit(widths.get(t, 8))).cast("long").alias(f"b{i}"))
    one = df.agg(*aggs)
    items = [F.struct(F.lit(f.name).alias("column_name"), F.col(f"b{i}").alias("bytes"))
             for i, f in enumerate(df.schema.fields)]
    total = sum((F.col(f"b{i}") for i in range(len(df.columns))), F.lit(0))
    return (one.select(total.alias("table_bytes"), F.explode(F.array(*items)).alias("x"))
               .select(F.lit(scope).alias("table_name"), "x.column_name",
                       F.col("x.bytes").cast("long").alias("bytes"),
                       F.col("table_bytes").cast("long").alias("table_bytes")))


def memory_estimate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated logical size of each table and column."""
    return _union([memory_estimate_of(read_table(spark, base_dir, t), t) for t in PROFILED_TABLES])


def monotonic_check_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each retail order column never decreases / increases in row order."""
    df = read_table(spark, base_dir, "retail_orders")
    from tabsight.operators.stats import row_order
    order = row_order(df, ROW_ORDER["retail_orders"])
    values = {}
    for f in df.schema.fields:
        col = F.col(f"`{f.name}`")
        values[f.name] = F.when(~V.is_missing(col, f.dataType), col)
    flags = Q.monotonic_wide(df, order, values)
    return flags.select(F.col("label").alias("column_name"), "increasing", "decreasing",
                        (F.col("increasing") | F.col("decreasing")).alias("monotonic"))


def _roles(spark, base_dir):
    return _union([p.roles for p in table_profiles(spark, base_dir)])


def role_inference_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logical type and analytical role of each column."""
    r = _roles(spark, base_dir)
    return r.select(F.col("scope").alias("table_name"), "column_name",
                    F.col("ordinal").cast("int").alias("ordinal"), "inferred_type", "role")


def column_warnings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per column warning."""
    r = _roles(spark, base_dir)
    return r.select(F.col("scope").alias("table_name"), "column_name",
                    F.explode("warning_codes").alias("code"))


def quality_score_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score per table with its readiness band."""
    q = _union([p.quality() for p in table_profiles(spark, base_dir)])
    return q.select(F.col("scope").alias("table_name"), "missing_cell_pct", "duplicate_pct",
                    "warning_count", "quality_score", "band")


def role_lists_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column names per role list, in table order."""
    r = _roles(spark, base_dir)
    return R.role_lists(r).withColumnRenamed("scope", "table_name")


def review_lists_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns to review: missing values, high cardinality, suspicious typing."""
    r = R.top_missing_rank(_roles(spark, base_dir))
    codes = F.col("warning_codes")
    has_missing = F.col("missing_count") > 0
    high_card = (F.col("unique_pct") >= 80) | F.array_contains(codes, "HIGH_CARDINALITY")
    suspicious = ((F.col("role") == "ignored") | (F.col("inferred_type") == "unknown")
                  | F.array_contains(codes, "SUSPICIOUS_DATE_PARSING")
                  | F.array_contains(codes, "NUMERIC_STORED_AS_TEXT")
                  | F.array_contains(codes, "SKEWED_DISTRIBUTION"))
    out = r.select(F.col("scope").alias("table_name"), "column_name", has_missing.alias("has_missing"),
                   high_card.alias("high_cardinality"), suspicious.alias("suspicious"),
                   F.col("top_missing_rank").cast("int").alias("top_missing_rank"))
    return out.where(F.col("has_missing") | F.col("high_cardinality") | F.col("suspicious"))


def date_steps(profile: P.TableProfile, roles: DataFrame) -> DataFrame:
    """(column_name, date_step_days) for datetime columns.

    Distinct calendar days per column are few (bounded by the date span), so
    ordering them per column with ``lag`` is cheap.
    """
    df = profile.df
    dt_cols = roles.where(F.col("inferred_type") == "datetime").select("column_name", "date_format", "kind").collect()
    if not dt_cols:
        return df.sparkSession.createDataFrame([], "column_name string, date_step_days int")
    dtypes = dict((f.name, f.dataType) for f in df.schema.fields)
    items = []
    for r in dt_cols:
        col = F.col(f"`{r.column_name}`")
        if r.kind == V.KIND_TIMESTAMP:
            day = F.to_date(col)
        else:
            day = F.to_date(D.parse_with_format(V.trimmed(col), int(r.date_format or 0))) \
                if r.date_format else F.lit(None).cast("date")
        items.append(F.struct(F.lit(r.column_name).alias("column_name"), day.alias("day")))
    days = (df.select(F.explode(F.array(*items)).alias("x")).select("x.*")
              .where(F.col("day").isNotNull()).distinct())
    w = Window.partitionBy("column_name").orderBy("day")
    gaps = days.withColumn("gap", F.datediff("day", F.lag("day").over(w)))
    return gaps.groupBy("column_name").agg(F.min(F.when(F.col("gap") > 0, F.col("gap"))).cast("int")
                                           .alias("date_step_days"))


def profile_extras_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quartiles, zero/negative counts, rows with any missing value, date step."""
    frames = []
    for p in table_profiles(spark, base_dir):
        r = p.roles.join(p.quartiles, ["scope", "ordinal"], "left").where(
            F.col("inferred_type").isin("numeric", "datetime"))
        steps = date_steps(p, r)
        rwm = P.rows_with_missing(p.df)
        is_num = F.col("inferred_type") == "numeric"
        out = (r.join(steps, "column_name", "left").crossJoin(rwm)
                .select(F.col("scope").alias("table_name"), "column_name",
                        F.when(is_num, F.col("q1")).alias("q1"), F.when(is_num, F.col("q3")).alias("q3"),
                        F.when(is_num, F.col("zero_count")).cast("long").alias("zero_count"),
                        F.when(is_num, F.col("negative_count")).cast("long").alias("negative_count"),
                        F.when(~is_num, F.col("date_step_days")).cast("int").alias("date_step_days"),
                        F.col("rows_with_missing").cast("long").alias("rows_with_missing")))
        frames.append(out)
    return _union(frames)


def column_profile_frame(roles: DataFrame) -> DataFrame:
    """The full per-column profile from the roles table."""
    numeric_type = F.col("dtype").isin(*NUMERIC_DTYPES)
    show_num = numeric_type | ((F.col("kind") == "string") & (F.col("inferred_type") == "numeric"))

    def num(c, digits=None):
        v = F.when(show_num, F.col(c))
        return F.round(v, digits) if digits else v
    return roles.select(
        F.col("scope").alias("table_name"), "column_name", F.col("ordinal").cast("int").alias("ordinal"),
        "inferred_type", "role", F.col("missing_count").cast("long").alias("missing_count"), "missing_pct",
        F.col("unique_count").cast("long").alias("unique_count"), "unique_pct",
        num("min_value").alias("min_value"), num("max_value").alias("max_value"),
        num("mean", 6).alias("mean"), num("median", 6).alias("median"), num("std", 6).alias("std"),
        num("skew", 6).alias("skew"), "avg_length", "max_length", "warning_codes")


def column_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full per-column profile: the basis of charts, insights and reports."""
    return column_profile_frame(_union([p.roles.join(p.quartiles, ["scope", "ordinal"], "left")
                                        for p in table_profiles(spark, base_dir)]))


def candidate_columns_of(roles: DataFrame) -> DataFrame:
    """(scope, kind, rank, column_name) candidate metrics, dimensions, datetimes."""
    label = F.lower(F.concat_ws(" ", F.col("column_name"),
                                F.coalesce(F.col("label"), F.col("column_name"))
                                if "label" in roles.columns else F.col("column_name")))
    id_ish = (F.col("role") == "id") | F.col("id_like")
    metric = ((F.col("role") == "metric") & ~id_ish & (F.col("unique_count") > 1)
              & (F.col("missing_pct") < 80) & (F.col("std").isNull() | (F.col("std") > 0)))
    dimension = ((F.col("role") == "dimension") & ~id_ish & (F.col("unique_count") > 1)
                 & (F.col("missing_pct") < 80))
    datetime = (F.col("role") == "datetime") & (F.col("missing_pct") < 80)
    base = roles.select("scope", "column_name", "ordinal", "missing_pct", "unique_pct",
                        label.alias("label_text"),
                        F.when(metric, "metric").when(dimension, "dimension").when(datetime, "datetime")
                        .alias("kind")).where(F.col("kind").isNotNull())
    base = base.withColumn(
        "term", F.when(F.col("kind") == "metric", N.term_rank_col(F.col("label_text"), N.METRIC_TERMS))
        .when(F.col("kind") == "dimension", N.term_rank_col(F.col("label_text"), N.DIMENSION_TERMS))
        .otherwise(F.lit(0)))
    tie = F.when(F.col("kind") == "metric", F.col("missing_pct")).when(
        F.col("kind") == "dimension", F.col("unique_pct")).otherwise(F.lit(0.0))
    w = Window.partitionBy("scope", "kind").orderBy(
        F.col("term"), F.when(F.col("kind") == "datetime", F.col("ordinal")).otherwise(F.lit(0)),
        tie, F.col("column_name"))
    return base.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "scope", "kind", "rank", "column_name", "ordinal")


def candidate_columns_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ranked candidate metric, dimension and datetime columns per table."""
    c = candidate_columns_of(_roles(spark, base_dir))
    return c.withColumnRenamed("scope", "table_name").drop("ordinal")


# Reference SQL (DuckDB dialect, tables as views under their names).
DUPLICATE_ROWS_SQL = """
WITH r AS (SELECT *, count(*) AS n FROM retail_orders GROUP BY ALL),
a AS (SELECT *, count(*) AS n FROM account_snapshots GROUP BY ALL),
g AS (SELECT 'retail_orders' AS table_name, n FROM r UNION ALL SELECT 'account_snapshots', n FROM a)
SELECT table_name, sum(n)::BIGINT AS row_count, sum(n - 1)::BIGINT AS duplicate_rows,
       round(sum(n - 1) * 100.0 / sum(n), 2) AS duplicate_pct, max(n)::BIGINT AS largest_group,
       CASE WHEN sum(n - 1) > 0 THEN 'DUPLICATE_ROWS' END AS warning
FROM g GROUP BY table_name
"""
