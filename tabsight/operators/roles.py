"""Type/role inference, column warnings, quality score and role lists.

Everything here works on the small per-column statistics table (one row per
column), so it is a projection with CASE expressions, never a data pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from tabsight.functions import names as N

# Thresholds of the type/role ladder and of the column warnings.
BOOLEAN_CONFIDENCE = 0.95
NUMERIC_CONFIDENCE = 0.90
DATETIME_CONFIDENCE = 0.85
SUSPICIOUS_DATETIME = 0.35
LONG_TEXT_AVG = 50
LONG_TEXT_MAX = 120
ID_UNIQUE_PCT = 95
LOW_CARDINALITY_UNIQUE = 20
MOSTLY_MISSING_PCT = 80
HIGH_MISSING_PCT = 30
HIGH_CARDINALITY_PCT = 80
SKEW_WARNING = 2
ID_MIN_NUMBERS = 25


def infer_roles(stats: DataFrame) -> DataFrame:
    """Add id_like, inferred_type, role_before (ladder result) and role.

    Expects the column statistics plus a boolean ``monotonic`` column
    (non-decreasing or non-increasing parsed numbers in row order).
    """
    name = F.coalesce(F.col("label"), F.col("column_name")) if "label" in stats.columns else F.col("column_name")
    s = stats.withColumn("id_like", N.id_like_col(name))
    nm = F.col("non_missing")
    unique_id = ((F.col("n") >= ID_MIN_NUMBERS) & (F.col("unique_pct") >= ID_UNIQUE_PCT)
                 & F.coalesce(F.col("all_integral"), F.lit(False))
                 & F.coalesce(F.col("monotonic"), F.lit(False)))
    def step(t, r, i):
        t = F.lit(t) if isinstance(t, str) else t
        r = F.lit(r) if isinstance(r, str) else r
        return F.struct(t.alias("t"), r.alias("r"), F.lit(i).alias("step"))

    ladder = (
        F.when(nm == 0, step("unknown", "ignored", 0))
        .when(F.col("boolean_conf") >= BOOLEAN_CONFIDENCE,
              step("boolean", "dimension", 1))
        .when(F.col("numeric_conf") >= NUMERIC_CONFIDENCE,
              step("numeric", F.when(F.col("id_like") | unique_id, "id").otherwise("metric"), 2))
        .when(F.col("datetime_conf") >= DATETIME_CONFIDENCE,
              step("datetime", "datetime", 3))
        .when((F.col("avg_length") >= LONG_TEXT_AVG) | (F.col("max_length") >= LONG_TEXT_MAX),
              step("text", "text", 4))
        .when(F.col("unique_pct") >= ID_UNIQUE_PCT,
              step("text", F.when(F.col("id_like"), "id").otherwise("text"), 5))
        .when((F.col("unique_count") <= LOW_CARDINALITY_UNIQUE) | (F.col("unique_pct") <= 50),
              step("categorical", "dimension", 6))
        .when(F.col("missing_pct") >= MOSTLY_MISSING_PCT,
              step("unknown", "ignored", 7))
        .otherwise(step("text", "text", 8)))
    s = s.withColumn("_ladder", ladder)
    return (s.withColumn("inferred_type", F.col("_ladder.t"))
             .withColumn("role_before", F.col("_ladder.r"))
             .withColumn("ladder_step", F.col("_ladder.step"))
             .withColumn("role", F.when(F.col("missing_pct") >= MOSTLY_MISSING_PCT, F.lit("ignored"))
                         .otherwise(F.col("role_before")))
             .drop("_ladder"))


def column_warning_codes(roles: DataFrame) -> DataFrame:
    """Add ``warning_codes``: sorted codes of the column's warnings."""
    name = F.coalesce(F.col("label"), F.col("column_name")) if "label" in roles.columns else F.col("column_name")
    step = F.col("ladder_step")
    codes = [
        F.when((step == 2) & (F.col("kind") == "string"), F.lit("NUMERIC_STORED_AS_TEXT")),
        F.when((step > 2) & (F.col("datetime_conf") >= SUSPICIOUS_DATETIME)
               & (F.col("datetime_conf") < DATETIME_CONFIDENCE) & N.date_like_col(name),
               F.lit("SUSPICIOUS_DATE_PARSING")),
        F.when(F.col("missing_pct") >= HIGH_MISSING_PCT, F.lit("HIGH_MISSINGNESS")),
        F.when((F.col("missing_pct") >= MOSTLY_MISSING_PCT) & (F.col("role_before") != "ignored"),
               F.lit("MOSTLY_MISSING_COLUMN")),
        F.when(F.col("unique_count") == 1, F.lit("CONSTANT_COLUMN")),
        F.when(F.col("role") == "id", F.lit("POSSIBLE_ID_COLUMN")),
        F.when((F.col("unique_pct") >= HIGH_CARDINALITY_PCT) & F.col("role").isin("dimension", "text"),
               F.lit("HIGH_CARDINALITY")),
        F.when((F.col("inferred_type") == "numeric") & (F.col("n") >= 8)
               & (F.abs(F.col("skew")) >= SKEW_WARNING), F.lit("SKEWED_DISTRIBUTION")),
    ]
    return roles.withColumn("warning_codes", F.array_sort(F.filter(F.array(*codes), lambda x: x.isNotNull())))


def quality_score_expr(missing_cell_pct, duplicate_pct, warning_count):
    score = (F.lit(100.0)
             - F.least(F.lit(35.0), missing_cell_pct * 0.8)
             - F.least(F.lit(25.0), duplicate_pct * 0.7)
             - F.least(F.lit(25.0), warning_count.cast("double") * 3.0))
    return F.round(F.greatest(F.lit(0.0), F.least(F.lit(100.0), score)), 2)


def band_expr(score):
    return (F.when(score >= 90, F.lit("clean")).when(score >= 75, F.lit("usable"))
             .otherwise(F.lit("needs_review")))


def role_lists(profile: DataFrame, scope_col: str = "scope") -> DataFrame:
    """Per scope: numeric, categorical, datetime, id and text column names in order."""
    def ordered(cond):
        return F.transform(
            F.array_sort(F.collect_list(F.when(cond, F.struct("ordinal", "column_name")))),
            lambda x: x["column_name"])
    return (profile.groupBy(scope_col)
            .agg(ordered(F.col("inferred_type") == "numeric").alias("numeric_columns"),
                 ordered(F.col("inferred_type").isin("categorical", "boolean")).alias("categorical_columns"),
                 ordered(F.col("inferred_type") == "datetime").alias("datetime_columns"),
                 ordered(F.col("role") == "id").alias("id_columns"),
                 ordered(F.col("role") == "text").alias("text_columns")))


def top_missing_rank(profile: DataFrame, scope_col: str = "scope") -> DataFrame:
    """Rank 1..5 of the columns with the most missing values (ties by ordinal)."""
    has_missing = (F.col("missing_count") > 0).cast("int")
    w = Window.partitionBy(scope_col).orderBy(has_missing.desc(), F.col("missing_count").desc(),
                                              F.col("ordinal"))
    return profile.withColumn("_rk", F.row_number().over(w)).withColumn(
        "top_missing_rank",
        F.when((F.col("_rk") <= 5) & (F.col("missing_count") > 0), F.col("_rk"))).drop("_rk")
