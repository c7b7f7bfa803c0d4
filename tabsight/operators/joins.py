"""Joins of a large table with a per-key lookup table.

The lookup side is broadcast only after its size is checked; beyond the
limit the join is salted so that a hot key (one dataset holding a third of
all rows) is spread over many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_MAX_ROWS = 2_000_000
SALT_BUCKETS = 64


def lookup_join(big: DataFrame, small: DataFrame, on: list[str], how: str = "inner",
                max_broadcast_rows: int = BROADCAST_MAX_ROWS, salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """Join ``big`` to ``small`` on ``on``; small side broadcast when it is proven small."""
    rows = small.count()
    if rows <= max_broadcast_rows:
        return big.join(F.broadcast(small), on, how)
    # A hash of the row, so that a repeated task deals its rows as before.
    row = F.xxhash64(*(F.col(f"`{c}`") for c in big.columns))
    salted_big = big.withColumn("_salt", F.pmod(row, F.lit(salt_buckets)).cast("int"))
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    return salted_big.join(salted_small, on + ["_salt"], how).drop("_salt")
