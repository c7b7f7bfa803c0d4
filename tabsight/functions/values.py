"""Value-level expressions: missingness, canonical text, parsing tests.

All of these are built-in Spark expressions so they stay inside whole-stage
code generation; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Tokens read as booleans (compared lower-cased and trimmed).
BOOLEAN_TOKENS = ["true", "false", "yes", "no", "y", "n", "1", "0"]

# A plain decimal number: optional sign, digits with optional fraction or a
# fraction alone, optional exponent.  Thousands separators, currency signs,
# trailing letters, 'nan' and 'inf' are not numbers.
NUMBER_PATTERN = r"^[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?$"

# Leading/trailing white space removed before parsing text.
_EDGE_SPACE = " \t\n\x0b\f\r"

KIND_NUMBER = "number"
KIND_STRING = "string"
KIND_BOOLEAN = "boolean"
KIND_TIMESTAMP = "timestamp"
KIND_OTHER = "other"


def kind_of(dtype: T.DataType) -> str:
    """Coarse value kind of a Spark data type."""
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType,
                          T.FloatType, T.DoubleType, T.DecimalType)):
        return KIND_NUMBER
    if isinstance(dtype, T.StringType):
        return KIND_STRING
    if isinstance(dtype, T.BooleanType):
        return KIND_BOOLEAN
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return KIND_TIMESTAMP
    return KIND_OTHER


def is_integral_type(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))


def is_fractional_type(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.FloatType, T.DoubleType))


def is_missing(col: Column, dtype: T.DataType) -> Column:
    """Null, or NaN in a floating-point column."""
    if is_fractional_type(dtype):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def trimmed(col: Column) -> Column:
    """Text with surrounding white space removed."""
    return F.btrim(col, F.lit(_EDGE_SPACE))


def is_number_text(text: Column) -> Column:
    """True when the (already trimmed) text is a plain decimal number."""
    return F.coalesce(text.rlike(NUMBER_PATTERN), F.lit(False))


def parse_number_text(text: Column) -> Column:
    """Double value of a plain decimal number text, else null."""
    return F.when(text.rlike(NUMBER_PATTERN), text.cast("double"))


def is_boolean_text(text: Column) -> Column:
    return F.coalesce((F.octet_length(text) <= 5) & F.lower(text).isin(BOOLEAN_TOKENS), F.lit(False))


def double_text(col: Column) -> Column:
    """Shortest plain decimal text of a double; integral values lose '.0'.

    Spark prints the shortest digits that read back as the same double, for
    large and tiny values with an exponent; the point is moved to its place.
    -0.0 prints as 0.  NaN and null give null, infinities their names.
    """
    short = F.abs(col).cast("string")
    mantissa = F.substring_index(short, "E", 1)
    whole = F.substring_index(mantissa, ".", 1)
    digits = F.regexp_replace(F.regexp_replace(mantissa, r"\.", ""), r"(?<=\d)0+$", "")
    point = F.length(whole) + F.when(short.contains("E"), F.substring_index(short, "E", -1).cast("int")).otherwise(0)
    size = F.length(digits)
    plain = (F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
             .when(point >= size, F.rpad(digits, point, "0"))
             .otherwise(F.concat(F.substring(digits, F.lit(1), point), F.lit("."), F.substring(digits, point + 1, size))))
    return (F.when(col.isNull() | F.isnan(col), F.lit(None).cast("string"))
            .when(col == 0, F.lit("0"))
            .when(F.abs(col) == float("inf"), col.cast("string"))
            .otherwise(F.concat(F.when(col < 0, "-").otherwise(""), plain)))


def text_form(col: Column, dtype: T.DataType) -> Column:
    """Canonical display text of a value.

    Strings unchanged, integers as digits, doubles in shortest decimal form,
    booleans 'true'/'false', timestamps 'yyyy-MM-dd HH:mm:ss', dates
    'yyyy-MM-dd'.
    """
    if isinstance(dtype, T.StringType):
        return col
    if is_integral_type(dtype):
        return col.cast("string")
    if is_fractional_type(dtype):
        return double_text(col.cast("double"))
    if isinstance(dtype, T.DecimalType):
        return double_text(col.cast("double"))
    if isinstance(dtype, T.BooleanType):
        return F.when(col, F.lit("true")).when(~col, F.lit("false"))
    if isinstance(dtype, T.DateType):
        return F.date_format(col, "yyyy-MM-dd")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(col, "yyyy-MM-dd HH:mm:ss")
    return col.cast("string")


def exact_key(col: Column, dtype: T.DataType) -> Column:
    """Text that is equal for two values exactly when the values are equal.

    Used as the grouping key for distinct counts and frequencies; timestamps
    keep their fractional seconds, doubles their full precision (Spark's
    round-trip text, cheap per row), and -0.0 equals 0.0.  The display text
    is derived from the key once per distinct value (``display_text``).
    """
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return col.cast("string")
    if is_fractional_type(dtype) or isinstance(dtype, T.DecimalType):
        x = col.cast("double")
        return F.when(x == 0, F.lit(0.0)).otherwise(x).cast("string")
    return text_form(col, dtype)


def display_text(key: Column, kind: Column, dtype: Column) -> Column:
    """Canonical display text of a value from its exact key (see exact_key)."""
    fractional = dtype.isin("float", "double") | dtype.startswith("decimal")
    return (F.when(kind == KIND_TIMESTAMP, F.substring(key, 1, 19))
             .when((kind == KIND_NUMBER) & fractional, double_text(key.cast("double")))
             .otherwise(key))


def numeric_value(col: Column, dtype: T.DataType) -> Column:
    """Double value for numeric columns, parsed number for text, else null."""
    kind = kind_of(dtype)
    if kind == KIND_NUMBER:
        return F.when(~is_missing(col, dtype), col.cast("double"))
    if kind == KIND_STRING:
        return parse_number_text(trimmed(col))
    return F.lit(None).cast("double")


def percent(numerator: Column, denominator: Column, digits: int = 2) -> Column:
    """round(n / d * 100, digits), 0 when d <= 0."""
    return F.when(denominator <= 0, F.lit(0.0)).otherwise(
        F.round(numerator.cast("double") / denominator.cast("double") * 100.0, digits))


def ratio_or_null(numerator: Column, denominator: Column) -> Column:
    return F.when(denominator > 0, numerator.cast("double") / denominator.cast("double"))


def is_finite(col: Column) -> Column:
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) < F.lit(float("inf")))


def display_length(key: Column, kind: Column, dtype: Column) -> Column:
    """Length in code points of display_text(key), computed cheaply.

    Spark's double text differs from the plain display text only by a
    trailing '.0' or an exponent, which tells how many places the point moves.
    """
    fractional = dtype.isin("float", "double") | dtype.startswith("decimal")
    is_double = (kind == KIND_NUMBER) & fractional
    digits = F.char_length(F.regexp_replace(key, r"^-|\.0?E.*$|\.|E.*$", ""))
    exponent = F.substring_index(key, "E", -1).cast("int")
    # 1.5E-7 reads 0.00000015, 1.5E7 has its digits filled up with zeros, and longer ones keep a point.
    plain = F.when(exponent < 0, digits + 1 - exponent).when(exponent + 1 >= digits, exponent + 1).otherwise(digits + 1)
    return (F.when(kind == KIND_TIMESTAMP, F.least(F.char_length(key), F.lit(19)))
             .when(is_double & key.contains("E"), plain + key.startswith("-").cast("int"))
             .when(is_double & key.endswith(".0"), F.char_length(key) - 2)
             .otherwise(F.char_length(key)))
