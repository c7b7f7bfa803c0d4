"""Sorted copies of tables from which any page can be read without the rest."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabsight.session import scratch_path

PART_ROWS = 100_000
#: Ranges are cut by a sample that passes through the driver; from so many on, they grow with the table.
RANGES = 200
RANGE_ROWS = 1_000_000
RANGE_PARTS = 100_000


@dataclass(frozen=True)
class SortedTable:
    """Rows in parts by range of the order, and an index of each part's first row number and size."""
    spark: SparkSession
    path: str
    order: tuple[str, ...]
    schema: StructType

    def index(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/index")

    def page(self, number: int, size: int) -> DataFrame:
        """Page ``number`` (from 1) of ``size`` rows, in order; empty beyond the last one.

        Reads the index and the parts that hold the page.
        """
        if number < 1 or size < 1:
            raise ValueError("pages and their sizes count from 1")
        first = (number - 1) * size
        parts = self.index().where((F.col("first_row") < first + size) & (F.col("first_row") + F.col("n_rows") > first)).orderBy("first_row").collect()
        rows = self.spark.read.schema(self.schema).parquet(f"{self.path}/rows").where(F.col("_part").isin([p["_part"] for p in parts])).drop("_part")
        skipped = first - parts[0].first_row if parts else 0
        return rows.orderBy(*(f"`{c}`" for c in self.order)).offset(skipped).limit(size)

    def pages(self, size: int) -> int:
        rows = self.index().agg(F.sum("n_rows")).first()[0] or 0
        return -(-rows // size)


def sorted_table(df: DataFrame, order: list[str], part_rows: int = PART_ROWS) -> SortedTable:
    """Store ``df`` sorted by ``order`` (ascending, nulls first) and then by its other columns, with an index.

    Parts hold at most ``part_rows`` rows, however often one key comes.  Ranges of
    the order are sorted and then cut into parts, so that many small parts need no
    more ranges than a few large ones.
    """
    spark, path = df.sparkSession, scratch_path(df.sparkSession, "sorted")
    order = [*order, *(c for c in df.columns if c not in order)]
    columns = [F.col(f"`{c}`") for c in order]
    rows = df.count()
    ranges = max(1, min(-(-rows // part_rows), max(RANGES, rows // RANGE_ROWS)))
    ordered = df.repartitionByRange(ranges, *columns).sortWithinPartitions(*columns)
    # The id counts the rows of its range in the lower 33 bits.
    within = F.floor(F.col("_part").bitwiseAND((1 << 33) - 1) / part_rows)
    number = F.shiftright("_part", 33) * RANGE_PARTS + F.least(within, F.lit(RANGE_PARTS - 1))
    parts = ordered.withColumn("_part", F.monotonically_increasing_id()).withColumn("_part", number.cast("int"))
    parts.write.partitionBy("_part").parquet(f"{path}/rows")
    sizes = spark.read.schema(parts.schema).parquet(f"{path}/rows").groupBy("_part").agg(F.count(F.lit(1)).alias("n_rows"))
    # One row for each part.
    before = F.sum("n_rows").over(Window.orderBy("_part")) - F.col("n_rows")
    sizes.withColumn("first_row", before).write.parquet(f"{path}/index")
    return SortedTable(spark, path, tuple(order), parts.schema)
