"""Strict number parsing, and number formatting for stage output files."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    get,
    raise_error,
    regexp_replace,
    sort_array,
    split,
    transform,
    when,
)

from diurnal.weather import PROFILE_TYPE, VALUE_TYPE

# Characters allowed in a number: sign, ASCII digits, decimal point and exponent. Spark's cast validates their order,
# but on its own it would also accept padding and non-ASCII digits.
NUMBER_PATTERN = r"[-+.0-9eE]+"
INTEGER_PATTERN = r"[-+0-9]+"

# The decimal cast hangs or fails on extreme exponents, so these numbers are first rewritten as zero or marked invalid.
_ZERO_OR_UNDERFLOW_PATTERN = r"(?<![^|])[+-]?(?=\.?\d)(?:0*+\.?0*+[eE][+-]?\d++|\d*+\.?\d*+[eE]-0*+\d{6,}+)(?![^|])"
_OVERFLOW_EXPONENT_PATTERN = r"[eE]\+?0*+\d{6}"


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether all of `text` matches `pattern`. Unlike `$`, this rejects a trailing line separator."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_integer(text: Column) -> Column:
    """Parse a 32-bit integer, returning null for invalid input."""
    return when(matches_fully(text, INTEGER_PATTERN), text.try_cast("int"))


def parse_number(text: Column) -> Column:
    """Parse a number rounded to four decimal places, returning null if it is invalid or its magnitude reaches 10^8."""
    return when(
        matches_fully(text, NUMBER_PATTERN),
        _normalize_extreme_exponents(text).try_cast(VALUE_TYPE),
    )


def split_numbers(text: Column) -> Column:
    """Parse `|`-delimited fields of `NUMBER_PATTERN` characters into an array, with null for each invalid number."""
    return split(_normalize_extreme_exponents(text), r"\|").try_cast(PROFILE_TYPE)


def null_if_excess_nulls(values: Column, max_nulls: Column | int) -> Column:
    """Return the array unchanged, or null if it has more than `max_nulls` nulls or no non-null elements."""
    return when(get(sort_array(values), max_nulls).isNotNull(), values)


def parse_numbers(text: Column, count: int) -> Column:
    """Parse exactly `count` `|`-delimited numbers into an array, returning null for any other input."""
    return null_if_excess_nulls(
        when(matches_fully(text, joined(NUMBER_PATTERN, count)), split_numbers(text)), 0
    )


def joined(pattern: str, count: int) -> str:
    """Build a regex that matches `count` `|`-delimited occurrences of `pattern`."""
    return rf"(?:{pattern})(?:\|(?:{pattern})){{{count - 1}}}"


def format_decimal(value: Column) -> Column:
    """Format a value as the shortest string with a fractional digit: `50.0`, `-1.3334`, `5.0E-4`, `1.25E7`.

    Magnitudes of at least 10^7, and nonzero magnitudes below 0.001, use scientific notation.
    """
    plain_text = value.cast(VALUE_TYPE).cast("string")
    magnitude = F.abs(value)
    formatted = (
        when(
            magnitude >= 10**7,
            regexp_replace(plain_text, r"(\d)(\d{7})\.(\d{4})", "$1.$2$3E7"),
        )
        .when(
            (magnitude > 0) & (magnitude * 1000 < 1),
            regexp_replace(plain_text, r"0\.000(\d)", "$1.0E-4"),
        )
        .otherwise(plain_text)
    )
    return regexp_replace(formatted, r"(\.\d+?)0+(?!\d)", "$1")


def format_decimals(values: Column) -> Column:
    """Format an array as `|`-delimited text. Raises on a null element, since skipping it would shift later fields."""
    null_error = raise_error("stored text cannot hold a single missing value")
    return array_join(
        transform(values, lambda value: coalesce(format_decimal(value), null_error)),
        "|",
    )


def _normalize_extreme_exponents(text: Column) -> Column:
    has_exponent = text.contains("E") | text.contains("e")
    normalized = regexp_replace(
        regexp_replace(text, _ZERO_OR_UNDERFLOW_PATTERN, "0"),
        _OVERFLOW_EXPONENT_PATTERN,
        "too large",
    )
    return when(has_exponent, normalized).otherwise(text)
