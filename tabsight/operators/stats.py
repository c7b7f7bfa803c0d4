"""Exact per-column statistics derived from the frequency table.

Two aggregates over the frequency table give every column statistic:

* pass 1 (grouped by column): counts, missing, distinct, text lengths,
  parse confidences, numeric sums and extremes;
* pass 2 (frequency rows joined to their column mean): central moments for
  standard deviation and skewness, and exact quartiles via the weighted
  ``percentile`` aggregate, whose buffer holds one entry per distinct value
  rather than one per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsight.functions import dates as D
from tabsight.functions import values as V
from tabsight.operators import ordered as O
from tabsight.operators.joins import lookup_join
from tabsight.session import cut_lineage

KEYS = ["scope", "ordinal"]


def _share(count_col, denominator_col):
    return F.when(denominator_col > 0,
                  F.round(count_col.cast("double") / denominator_col.cast("double"), 4))


COUNTS = ["row_count", "missing_count", "unique_count", "non_number_values", "n", "zero_count", "negative_count",
          "number_text_count", "boolean_text_count", "date_text_count"]


def column_stats(freq: DataFrame, meta: DataFrame, first_formats: DataFrame, one_table: bool = False) -> DataFrame:
    """Statistics of every column in ``meta``, with zero counts where it has no rows.

    freq: (scope, ordinal, key, cell_kind, cnt)
    meta: (scope, ordinal, column_name, kind, dtype); kind 'record' marks
          columns of stored JSON records whose kind is decided by the values.
    first_formats: (scope, ordinal, fmt) date format of each text column's
          first date-like value in row order (may lack rows).
    one_table: the columns are those of a single table, so few that joins to
          them are broadcast unseen; otherwise they are counted first.  Either
          way no column's values gather in one task.
    """
    def described(values, columns, how="inner"):
        return values.join(F.broadcast(columns), KEYS, how) if one_table else lookup_join(values, columns, KEYS, how)

    f = described(described(freq, meta), first_formats, "left")
    text_kind = F.col("kind").isin(V.KIND_STRING, "record")
    # Text needs trimming and pattern tests; numeric keys are already exact number text.
    f = f.withColumn("t", F.when(text_kind, V.trimmed(F.col("key"))).otherwise(F.col("key")))
    t = F.col("t")
    num = (F.when(F.col("kind") == V.KIND_NUMBER, F.col("key").cast("double"))
            .when(text_kind, V.parse_number_text(t)))
    shown_len = V.display_length(F.col("key"), F.col("kind"), F.col("dtype"))
    present = F.col("key").isNotNull()
    cnt = F.col("cnt")

    def csum(cond):
        return F.sum(F.when(cond, cnt).otherwise(F.lit(0)))

    f = f.withColumn("num", num).withColumn("len", shown_len)
    p1 = (f.groupBy("scope", "ordinal", "column_name", "kind", "dtype")
           .agg(F.sum(cnt).alias("row_count"),
                csum(~present).alias("missing_count"),
                F.count("key").alias("unique_count"),
                csum(present & (F.col("cell_kind") != V.KIND_NUMBER)).alias("non_number_values"),
                csum(F.col("num").isNotNull()).alias("n"),
                F.sum(cnt * F.col("num")).alias("num_sum"),
                F.min("num").alias("min_value"),
                F.max("num").alias("max_value"),
                F.bool_and(F.when(F.col("num").isNotNull(), F.col("num") == F.floor("num"))).alias("all_integral"),
                F.bool_and(F.when(present, F.col("num").isin(0.0, 1.0))).alias("all_binary"),
                csum(F.col("num") == 0).alias("zero_count"),
                csum(F.col("num") < 0).alias("negative_count"),
                csum(text_kind & F.col("num").isNotNull()).alias("number_text_count"),
                csum(present & text_kind & V.is_boolean_text(F.col("t"))).alias("boolean_text_count"),
                csum(present & text_kind & F.col("fmt").isNotNull()
                     & D.fits_format_dynamic(F.col("t"), F.col("fmt"))).alias("date_text_count"),
                F.sum(cnt * F.col("len")).alias("length_sum"),
                F.max("len").alias("max_length"),
                F.sum(F.when(present, cnt * F.octet_length("key"))).alias("octets"),
                F.first("fmt", ignorenulls=True).alias("date_format")))

    # One row for each column; the moments need them, too.
    p1 = cut_lineage(p1)
    p1 = meta.join(p1.drop("column_name", "kind", "dtype"), KEYS, "left").fillna(0, COUNTS)
    p1 = p1.withColumn("non_missing", F.col("row_count") - F.col("missing_count"))
    # Stored records: a column is numeric when every present value is a number.
    kind = (F.when(F.col("kind") != "record", F.col("kind"))
             .when((F.col("non_number_values") == 0) & (F.col("non_missing") > 0), V.KIND_NUMBER)
             .otherwise(V.KIND_STRING))
    p1 = p1.withColumn("value_kind", kind)
    p1 = p1.withColumn("mean", F.when(F.col("n") > 0, F.col("num_sum") / F.col("n")))

    moments = (described(f.where(F.col("num").isNotNull()), p1.select(*KEYS, "mean", F.col("n").alias("values")))
                .withColumn("d", F.col("num") - F.col("mean"))
                .groupBy(*KEYS)
                .agg((F.sum(cnt * F.col("d") * F.col("d")) / F.first("values")).alias("m2"),
                     (F.sum(cnt * F.col("d") * F.col("d") * F.col("d")) / F.first("values")).alias("m3")))

    s = p1.join(moments, KEYS, "left")
    constant = F.col("min_value") == F.col("max_value")
    m2 = F.when(constant, F.lit(0.0)).otherwise(F.col("m2"))
    n = F.col("n").cast("double")
    skew = F.when((F.col("n") >= 3) & (m2 > 0),
                  F.col("m3") / F.pow(m2, 1.5) * F.sqrt(n * (n - 1)) / (n - 2))
    nm = F.col("non_missing")
    is_string = F.col("value_kind") == V.KIND_STRING
    is_number = F.col("value_kind") == V.KIND_NUMBER
    integral_type = F.col("dtype").isin("tinyint", "smallint", "int", "bigint")
    numeric_conf = (F.when(nm == 0, F.lit(None).cast("double"))
                    .when(is_string, _share(F.col("number_text_count"), nm))
                    .when(is_number, F.lit(1.0)).otherwise(F.lit(0.0)))
    boolean_conf = (F.when(nm == 0, F.lit(None).cast("double"))
                    .when(is_string, _share(F.col("boolean_text_count"), nm))
                    .when(is_number & (integral_type | (F.col("kind") == "record")),
                          F.when(F.col("all_binary"), 1.0).otherwise(0.0))
                    .when(F.col("value_kind") == V.KIND_BOOLEAN, F.lit(1.0))
                    .otherwise(F.lit(0.0)))
    datetime_conf = (F.when(nm == 0, F.lit(None).cast("double"))
                     .when(is_string, F.coalesce(_share(F.col("date_text_count"), nm), F.lit(0.0)))
                     .when(F.col("value_kind") == V.KIND_TIMESTAMP, F.lit(1.0))
                     .otherwise(F.lit(0.0)))
    return s.select(
        "scope", "ordinal", "column_name", F.col("value_kind").alias("kind"), "dtype",
        "row_count", "missing_count", "non_missing", "unique_count",
        V.percent(F.col("missing_count"), F.col("row_count")).alias("missing_pct"),
        V.percent(F.col("unique_count"), nm).alias("unique_pct"),
        F.when(nm > 0, F.round(F.col("length_sum") / nm, 2)).alias("avg_length"),
        F.col("max_length").cast("int").alias("max_length"),
        numeric_conf.alias("numeric_conf"), boolean_conf.alias("boolean_conf"),
        datetime_conf.alias("datetime_conf"), "date_format",
        "n", "min_value", "max_value", "mean",
        F.when(F.col("n") > 0, F.sqrt(m2)).alias("std"),
        skew.alias("skew"), "all_integral", "zero_count", "negative_count", "octets")


def date_like_columns(freq: DataFrame, meta: DataFrame) -> list[str]:
    """Names of text columns with at least one value that reads as a date.

    Checked on the distinct values (the frequency table), so the per-row
    first-value search only runs for these columns.
    """
    f = freq.where(F.col("key").isNotNull()).join(meta.where(F.col("kind") == V.KIND_STRING), KEYS)
    hits = (f.select("column_name", V.trimmed(F.col("key")).alias("t"))
             .groupBy("column_name").agg(F.count(D.format_index(F.col("t"))).alias("dates")).where("dates > 0").collect())
    return [r.column_name for r in hits]


def value_counts(freq: DataFrame) -> DataFrame:
    """(scope, ordinal, row_count, missing_count, non_missing, unique_count) from the frequency table alone."""
    cnt = F.col("cnt")
    present = F.col("key").isNotNull()
    c = freq.groupBy(*KEYS).agg(F.sum(cnt).alias("row_count"),
                                F.sum(F.when(~present, cnt).otherwise(0)).alias("missing_count"),
                                F.count("key").alias("unique_count"))
    return c.withColumn("non_missing", F.col("row_count") - F.col("missing_count"))


def quartiles(freq: DataFrame, meta: DataFrame) -> DataFrame:
    """(scope, ordinal, q1, median, q3) of the numbers (parsed for text) of each column.

    Exact, with linear interpolation, computed from the value counts with a
    range-partitioned running count, so a column's values never have to fit
    in one task.
    """
    f = lookup_join(freq, meta.select(*KEYS, "kind"), KEYS).where(
        F.col("kind").isin(V.KIND_STRING, V.KIND_NUMBER, "record"))
    f = f.withColumn("num", V.parse_number_text(V.trimmed(F.col("key")))).where(F.col("num").isNotNull())
    return O.exact_quantiles(f.select(*KEYS, "num", "cnt"), KEYS, "num", "cnt", [0.25, 0.5, 0.75],
                             ["q1", "median", "q3"])


def first_formats_of_table(df: DataFrame, scope: str, order: list[str],
                           columns: list[str] | None = None) -> DataFrame:
    """(scope, ordinal, fmt): date format of the first date-like value.

    For every text column, the minimum of the row-order key over the values
    that read as a date picks the first such value; one aggregate, no sort.
    """
    trim_cols, idx_cols, aggs, ordinals = [], [], [], []
    for i, fld in enumerate(df.schema.fields):
        if V.kind_of(fld.dataType) != V.KIND_STRING or (columns is not None and fld.name not in columns):
            continue
        trim_cols.append(V.trimmed(F.col(f"`{fld.name}`")).alias(f"t{i}"))
        idx_cols.append(D.format_index(F.col(f"t{i}")).alias(f"i{i}"))
        aggs.append(F.min_by(F.col(f"i{i}"), F.when(F.col(f"i{i}").isNotNull(), F.col("_o"))).alias(f"f{i}"))
        ordinals.append(i)
    spark = df.sparkSession
    if not aggs:
        return spark.createDataFrame([], "scope string, ordinal int, fmt int")
    order_struct = F.struct(*[F.col(f"`{c}`") for c in order])
    trimmed = df.select(order_struct.alias("_o"), *trim_cols)
    one = trimmed.select("_o", *idx_cols).agg(*aggs)
    return (one.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("ordinal"), F.col(f"f{i}").cast("int").alias("fmt")) for i in ordinals]))
        .alias("x"))
        .select(F.lit(scope).alias("scope"), "x.ordinal", "x.fmt"))


def row_order(df: DataFrame, leading: list[str]) -> list[str]:
    """Declared row order: the leading columns, then every other column."""
    rest = [c for c in df.columns if c not in leading]
    return list(leading) + rest
