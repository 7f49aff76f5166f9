"""Strict conversions between numbers and text.

Spark's casts are too lenient for manually entered data: they parse ``1d`` and ``1f`` as 1, and ``NaN`` as a number.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from deedbook.functions.text import SPACE

# Capture groups: 1 = trimmed number, 2 = integer digits, 3 = fractional digits, 4 = exponent.
_DECIMAL = rf"^{SPACE}*+([+-]?(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]++))?){SPACE}*+\z"
_SHORT_INTEGER = r"^-?[0-9]{1,18}(?:\.0*)?\z"


def is_number(text: Column) -> Column:
    """Return true if the trimmed text is ASCII digits with an optional sign, decimal point and exponent."""
    return text.rlike(_DECIMAL)


def is_whole_number(text: Column) -> Column:
    """Return true if the text represents an integer, such as ``12.0`` or ``1.2e1``. Exact for input of any length."""
    integer, fraction, exponent = (
        F.regexp_extract(text, _DECIMAL, group) for group in (2, 3, 4)
    )
    digit_count = F.length(
        F.regexp_replace(F.concat(integer, fraction), r"(?<!0)0++\z", "")
    )
    point_position = F.length(integer) + F.when(exponent == "", 0.0).otherwise(
        exponent.try_cast("double")
    )
    return text.rlike(_SHORT_INTEGER) | (
        is_number(text) & (digit_count <= F.greatest(point_position, F.lit(0.0)))
    )


def parse_number(text: Column) -> Column:
    """Parse text as a double, returning null if it is not a decimal number."""
    return F.when(
        is_number(text), F.regexp_extract(text, _DECIMAL, 1).try_cast("double")
    )


def parse_whole_number(text: Column) -> Column:
    """Parse text as a bigint without floating-point precision loss. Return null unless it is an integer in range."""
    exact_value = (
        F.regexp_extract(text, _DECIMAL, 1).try_cast("decimal(38,0)").try_cast("bigint")
    )
    # The decimal cast rejects large exponents even when the value is zero.
    parsed = F.coalesce(exact_value, F.when(parse_number(text) == 0, 0))
    fast_path = F.substring_index(text, ".", 1).try_cast("bigint")
    return F.when(text.rlike(_SHORT_INTEGER), fast_path).when(
        is_whole_number(text), parsed
    )


def shortest_decimal(number: Column) -> Column:
    """Format a number without scientific notation or a trailing ``.0``."""
    formatted = F.call_function("format_number", number, F.lit("0." + "#" * 340))
    return F.when(is_finite(number), formatted).otherwise(number.cast("string"))


def two_decimals(number: Column) -> Column:
    """Format a double in fixed-point notation with two decimal places, rounding half away from zero."""
    overflow_fallback = F.when(number.isNotNull(), F.format_string("%.2f", number))
    return F.coalesce(
        number.try_cast("decimal(38,2)").cast("string"), overflow_fallback
    )


def is_finite(number: Column) -> Column:
    """Return true unless the number is infinite or NaN, which Spark orders above infinity."""
    return F.abs(number.cast("double")) < float("inf")


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null so that it does not propagate through sums and means."""
    return F.nanvl(number, F.lit(None))


def plain_number(number: Column) -> Column:
    """Normalize NaN to null and -0.0 to 0.0, so that equal values have the same string representation."""
    return nan_to_null(number) + 0.0
