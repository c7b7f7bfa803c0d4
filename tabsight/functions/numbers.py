"""Number tokens in prose, for checking rewritten report text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number token: optional sign, a digit, digits or commas, optional
# fraction, optional '%'; it cannot start right after a Latin letter.
NUMBER_TOKEN = r"(?<![A-Za-z])[-+]?\d[\d,]*(?:\.\d+)?%?"


def _value(token: Column) -> Column:
    """A token's number as digits, of any length, with a key that sorts by value."""
    plain = F.regexp_replace(F.regexp_replace(token, "[-+,%]", ""), r"^0+(?=\d)", "")
    plain = F.regexp_replace(F.regexp_replace(plain, r"(\.\d*?)0+$", "$1"), r"\.$", "")
    negative = token.startswith("-") & (plain != "0")
    whole = F.length(F.substring_index(plain, ".", 1))
    return F.struct(
        F.when(negative, -whole).otherwise(whole).alias("size"),
        F.when(negative, F.concat(F.translate(plain, "0123456789", "9876543210"), F.lit("~"))).otherwise(plain).alias("key"),
        F.when(negative, F.concat(F.lit("-"), plain)).otherwise(plain).alias("text"))


def number_values(text: Column) -> Column:
    """The distinct numeric values of the tokens in a text; equal values are equal however they are written."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(NUMBER_TOKEN), 0), _value))


def decimal_text(value: Column) -> Column:
    """Plain decimal text without trailing zeros ('2.50' -> '2.5', '1000.0' -> '1000')."""
    return value["text"]


def is_blank(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "") == ""
