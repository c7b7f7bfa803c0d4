"""Jobs over stored datasets: decode records, profile every dataset at once,
store and re-store profiles by dataset, rank datasets by quality."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsight.functions import dates as D
from tabsight.functions import values as V
from tabsight.operators import ordered as O
from tabsight.operators import roles as R
from tabsight.operators import sequence as Q
from tabsight.operators import stats as S
from tabsight.operators.joins import lookup_join
from tabsight.sources import records as REC
from tabsight.sources import sinks
from tabsight.session import cut_lineage, staged
from tabsight.sources.tables import read_table


def _inputs(spark, base_dir):
    return read_table(spark, base_dir, "dataset_records"), read_table(spark, base_dir, "dataset_columns")


def stored_records_decode_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed long-form cells of every stored record, aligned with the column list."""
    records, columns = _inputs(spark, base_dir)
    cells = REC.record_cells(REC.decoded_records(records, columns))
    return cells.select("dataset_id", F.col("row_index").cast("long"), F.col("position").cast("int"),
                        "name", "value", "kind")


class RecordsProfile:
    """Column and dataset profiles of every dataset in one pass, from its rows as ``decoded_records`` gives them."""

    def __init__(self, decoded: DataFrame, columns: DataFrame):
        self.columns = columns
        self.decoded = staged(decoded, "decoded")
        self.cells = REC.record_cells(self.decoded).select(
            F.col("dataset_id").alias("scope"), F.col("position").alias("ordinal"), "row_index",
            "name", F.col("value").alias("key"), F.col("kind").alias("cell_kind"))

    def meta(self) -> DataFrame:
        return self.columns.select(F.col("dataset_id").alias("scope"), F.col("position").cast("int").alias("ordinal"),
                                   F.col("name").alias("column_name"), F.lit("record").alias("kind"),
                                   F.lit("record").alias("dtype")).dropDuplicates(["scope", "ordinal"])

    @cached_property
    def freq(self) -> DataFrame:
        """Occurrences of each value of a column, and the first record that has it."""
        return staged(self.cells.groupBy("scope", "ordinal", "key", "cell_kind").agg(
            F.count(F.lit(1)).alias("cnt"), F.min("row_index").alias("first_row")), "frequencies")

    def quartiles(self) -> DataFrame:
        return S.quartiles(self.freq, self.meta())

    def stats(self) -> DataFrame:
        t = self.freq.where(F.col("key").isNotNull()).select(
            "scope", "ordinal", "first_row", V.trimmed(F.col("key")).alias("t"))
        fmts = (t.select("scope", "ordinal", "first_row", D.format_index(F.col("t")).alias("fmt"))
                 .groupBy("scope", "ordinal")
                 .agg(F.min_by("fmt", F.when(F.col("fmt").isNotNull(), F.col("first_row"))).alias("fmt")))
        return S.column_stats(self.freq.drop("first_row"), self.meta(), cut_lineage(fmts))

    def roles(self) -> DataFrame:
        """Column roles; statistics are materialised once in the shared checkpoint folder.

        The order-dependent identifier test runs only over the cells of
        columns that could be identifiers, and not at all when there are none.
        """
        st = cut_lineage(self.stats())
        cand = st.where((F.col("numeric_conf") >= R.NUMERIC_CONFIDENCE) & (F.col("n") >= R.ID_MIN_NUMBERS)
                        & (F.col("unique_pct") >= R.ID_UNIQUE_PCT)
                        & F.coalesce(F.col("all_integral"), F.lit(False))).select("scope", "ordinal")
        if cand.limit(1).count() == 0:
            return R.column_warning_codes(R.infer_roles(st.withColumn("monotonic", F.lit(None).cast("boolean"))))
        # Written once: the identifier test reads them several times.
        cells = staged(lookup_join(self.cells.select("scope", "ordinal", "row_index", "key"), cand, ["scope", "ordinal"], "left_semi"), "identifiers")
        mono = Q.monotonic_long(cells, ["scope", "ordinal"], "row_index",
                                V.parse_number_text(V.trimmed(F.col("key"))))
        mono = mono.select("scope", "ordinal", (F.col("increasing") | F.col("decreasing")).alias("monotonic"))
        return R.column_warning_codes(R.infer_roles(st.join(mono, ["scope", "ordinal"], "left")))

    def row_counts(self) -> DataFrame:
        """(dataset_id, row_count, duplicate_rows): duplicates equal an earlier row in every column value."""
        groups = self.decoded.groupBy("dataset_id", *REC.row_print()).agg(F.count(F.lit(1)).alias("g"))
        return groups.groupBy("dataset_id").agg(F.sum("g").alias("row_count"), F.sum(F.col("g") - 1).alias("duplicate_rows"))

    def dataset_rows(self, roles: DataFrame) -> DataFrame:
        ds_cols = self.columns.groupBy("dataset_id").agg(F.count(F.lit(1)).cast("int").alias("column_count"))
        per = roles.groupBy(F.col("scope").alias("dataset_id")).agg(
            F.sum("missing_count").alias("missing_cells"), F.sum(F.size("warning_codes")).alias("column_warnings"))
        d = ds_cols.join(self.row_counts(), "dataset_id", "left").join(per, "dataset_id", "left")
        d = d.select("dataset_id", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"), "column_count",
                     F.coalesce("missing_cells", F.lit(0)).cast("long").alias("missing_cells"),
                     F.coalesce("duplicate_rows", F.lit(0)).cast("long").alias("duplicate_rows"),
                     F.coalesce("column_warnings", F.lit(0)).alias("column_warnings"))
        cells = F.col("row_count") * F.col("column_count")
        d = d.select("dataset_id", "row_count", "column_count", "missing_cells",
                     V.percent(F.col("missing_cells"), cells).alias("missing_cell_pct"), "duplicate_rows",
                     V.percent(F.col("duplicate_rows"), F.col("row_count")).alias("duplicate_pct"),
                     (F.col("column_warnings") + F.when(F.col("duplicate_rows") > 0, 1).otherwise(0))
                     .cast("int").alias("warning_count"))
        return d.withColumn("quality_score", R.quality_score_expr(
            F.col("missing_cell_pct"), F.col("duplicate_pct"), F.col("warning_count")))


def records_column_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missingness, distinct values, type and role of every stored column."""
    records, columns = _inputs(spark, base_dir)
    roles = RecordsProfile(REC.decoded_records(records, columns), columns).roles()
    return roles.select(F.col("scope").alias("dataset_id"), F.col("ordinal").cast("int").alias("position"),
                        F.col("column_name").alias("name"), F.col("missing_count").cast("long").alias("missing_count"),
                        "missing_pct", F.col("unique_count").cast("long").alias("unique_count"), "unique_pct",
                        "inferred_type", "role")


DATASET_COLUMNS = ["dataset_id", "row_count", "column_count", "missing_cells", "missing_cell_pct",
                   "duplicate_rows", "duplicate_pct", "warning_count", "quality_score"]


def profile_datasets(records: DataFrame, columns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(dataset rows, column rows) of the datasets present in ``columns``."""
    rp = RecordsProfile(REC.decoded_records(records, columns), columns)
    roles = cut_lineage(rp.roles())
    column_rows = roles.join(rp.quartiles(), ["scope", "ordinal"], "left").select(
        F.col("scope").alias("dataset_id"), F.col("ordinal").cast("int").alias("position"),
        F.col("column_name").alias("name"), "inferred_type", "role",
        F.col("missing_count").cast("long").alias("missing_count"), "missing_pct",
        F.col("unique_count").cast("long").alias("unique_count"), "unique_pct", "avg_length", "max_length",
        "min_value", "max_value", "mean", "median", "std", "skew", "warning_codes")
    return rp.dataset_rows(roles).select(*DATASET_COLUMNS), column_rows


def store_dataset_profiles(spark: SparkSession, base_dir: str, records: DataFrame, columns: DataFrame) -> str:
    """Profile the given datasets and replace their stored rows; returns the store folder."""
    root = sinks.store_root(spark, base_dir)
    ds_rows, col_rows = profile_datasets(records, columns)
    sinks.replace_rows(col_rows, f"{root}/column_profiles")
    sinks.replace_rows(ds_rows, f"{root}/dataset_profiles")
    return root


def _stored_rows(spark, root, columns):
    stored = sinks.stored_rows(spark, f"{root}/dataset_profiles")
    ids = columns.select("dataset_id").distinct()
    return stored.join(ids, "dataset_id", "left_semi").select(*DATASET_COLUMNS)


def dataset_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile every stored dataset, write column and dataset profiles, return the dataset rows."""
    records, columns = _inputs(spark, base_dir)
    root = store_dataset_profiles(spark, base_dir, records, columns)
    return _stored_rows(spark, root, columns)


def profile_store_rerun_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Re-profile the first half of the datasets (also after a stopped run) and read the store back.

    The stopped run is a write whose tasks fail partway; its staged files are
    never committed, so the store keeps its previous rows until the restart.
    """
    records, columns = _inputs(spark, base_dir)
    root = store_dataset_profiles(spark, base_dir, records, columns)
    ids = columns.select("dataset_id").distinct()
    total = ids.count()
    ranked = O.global_row_number(ids, [F.col("dataset_id")], "pos")
    half = ranked.where(F.col("pos") <= total // 2).select("dataset_id")
    sub_cols = columns.join(half, "dataset_id", "left_semi")
    sub_recs = records.join(half, "dataset_id", "left_semi")
    store_dataset_profiles(spark, base_dir, sub_recs, sub_cols)
    if total // 2 > 0:
        ds_rows, _ = profile_datasets(sub_recs, sub_cols)
        stop_at = ranked.where(F.col("pos") == max(1, total // 4)).select("dataset_id")
        broken = ds_rows.join(stop_at.withColumn("_stop", F.lit(True)), "dataset_id", "left").withColumn(
            "quality_score", F.when(F.col("_stop"), F.raise_error(F.lit("run stopped")))
            .otherwise(F.col("quality_score"))).drop("_stop")
        try:
            sinks.replace_rows(broken, f"{root}/dataset_profiles")
        except Exception as stopped:
            if "run stopped" not in str(stopped):
                raise
        store_dataset_profiles(spark, base_dir, sub_recs, sub_cols)
    return _stored_rows(spark, root, columns)


def dataset_quality_leaderboard_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Datasets ranked from worst quality score, with catalog details."""
    records, columns = _inputs(spark, base_dir)
    ds_rows, _ = profile_datasets(records, columns)
    cat = read_table(spark, base_dir, "dataset_catalog").select("dataset_id", "file_name", "status")
    order = [F.col("quality_score").asc(), F.col("warning_count").desc(), F.col("dataset_id").asc()]
    ranked = O.global_row_number(ds_rows.join(cat, "dataset_id", "left"), order, "worst_rank")
    return ranked.select("worst_rank", "dataset_id", "file_name", "status", "quality_score", "warning_count",
                         R.band_expr(F.col("quality_score")).alias("band"))
