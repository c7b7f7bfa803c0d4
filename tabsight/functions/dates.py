"""Date and time text recognition.

A text column's date format is taken from its first value (in the table's
declared row order) that reads as a real calendar date or time in one of the
formats below, tried in order; the rest of the column must match that format.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Recognised date/time text formats, in the order they are tried:
# (shape pattern, Spark datetime pattern).
DATE_FORMATS = [
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
    (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$", "yyyy-MM-dd'T'HH:mm:ss"),
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}(:\d{2})?$", "yyyy-MM-dd HH:mm[:ss]"),
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "M/d/yyyy"),
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "d/M/yyyy"),
    (r"^\d{4}-\d{2}$", "yyyy-MM"),
    (r"^\d{8}$", "yyyyMMdd"),
]

# How text in any of the formats begins.
_BEGINNING = r"^(\d{4}-\d{2}|\d{1,2}/\d{1,2}/\d{4}|\d{8})"

ISO_DAY = 1  # index of yyyy-MM-dd in DATE_FORMATS (1-based)


def parse_with_format(text: Column, index: int) -> Column:
    """Timestamp of text read with format ``index`` (1-based), else null.

    The shape pattern guards the parser so that only text written exactly in
    the format is read; the parser rejects impossible dates (Feb 30, month 13).
    """
    shape, pattern = DATE_FORMATS[index - 1]
    return F.when(text.rlike(shape), F.try_to_timestamp(text, F.lit(pattern)))


def fits_format(text: Column, index: int) -> Column:
    return parse_with_format(text, index).isNotNull()


def format_index(text: Column) -> Column:
    """1-based index of the first format the text fits, else null.

    ``text`` should be a column reference (project the trimmed text first):
    the shape tests are mutually exclusive except for the two slash forms,
    so each value is parsed at most twice.
    """
    def ok(i):
        return F.try_to_timestamp(text, F.lit(DATE_FORMATS[i - 1][1])).isNotNull()

    def shaped(i):
        return text.rlike(DATE_FORMATS[i - 1][0])

    # Most text that is no date ends here.
    possible = F.substring(text, 1, 1).between("0", "9") & text.rlike(_BEGINNING)
    return (F.when(~possible, F.lit(None).cast("int"))
             .when(shaped(1), F.when(ok(1), F.lit(1)))
             .when(shaped(2), F.when(ok(2), F.lit(2)))
             .when(shaped(3), F.when(ok(3), F.lit(3)))
             .when(shaped(4), F.when(ok(4), F.lit(4)).when(ok(5), F.lit(5)))
             .when(shaped(6), F.when(ok(6), F.lit(6)))
             .when(shaped(7), F.when(ok(7), F.lit(7))))


def fits_format_dynamic(text: Column, index: Column) -> Column:
    """Like fits_format, with the format index given per row."""
    expr = F.lit(False)
    for i in range(1, len(DATE_FORMATS) + 1):
        expr = F.when(index == i, fits_format(text, i)).otherwise(expr)
    return F.coalesce(expr, F.lit(False))


def parse_dynamic(text: Column, index: Column) -> Column:
    """Timestamp of text read with the per-row format index."""
    expr = F.lit(None).cast("timestamp")
    for i in range(1, len(DATE_FORMATS) + 1):
        expr = F.when(index == i, parse_with_format(text, i)).otherwise(expr)
    return expr
