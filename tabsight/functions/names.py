"""Column-name rules: identifiers, dates, business terms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A name is identifier-like when one of these tokens stands alone in it
# (bounded by start/end, '_', ' ' or '-'), or it ends in '_id'.
ID_NAME_PATTERN = r"(^|[_ -])(id|uuid|guid|key|code|number|no)([_ -]|$)"

# Name fragments that mark a date-like column (case-insensitive).
DATE_NAME_TERMS = ["date", "time", "month", "year"]

# Business terms that rank candidate metrics and dimensions, most preferred
# first; a name containing none ranks after all of them.
METRIC_TERMS = ["revenue", "sales", "profit", "amount", "cost", "margin", "price",
                "total", "units", "quantity"]
DIMENSION_TERMS = ["region", "category", "product", "segment", "market", "channel"]


def id_like_col(name: Column) -> Column:
    low = F.lower(name)
    return low.rlike(ID_NAME_PATTERN) | low.endswith("_id")


def date_like_col(name: Column) -> Column:
    low = F.lower(name)
    expr = F.lit(False)
    for term in DATE_NAME_TERMS:
        expr = expr | low.contains(term)
    return expr


def term_rank_col(label: Column, terms: list[str]) -> Column:
    """0-based index of the first term contained in label; len(terms) if none."""
    expr = F.lit(len(terms))
    for i in range(len(terms) - 1, -1, -1):
        expr = F.when(label.contains(terms[i]), F.lit(i)).otherwise(expr)
    return expr
