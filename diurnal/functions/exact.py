"""Exact fixed-point arithmetic on values with four decimal places.

Means are floored, so floating-point summation error would affect the fourth decimal place and make
results depend on row order. Tables therefore store decimals, and vector operations use fixed-point
*units*: integer ten-thousandths stored as BIGINT.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    expr,
    floor,
    lit,
    pmod,
    signum,
    try_divide,
)

from diurnal.weather import VALUE_TYPE

FIXED_POINT_SCALE = 10_000
WIDE_INTEGER = "decimal(38,0)"


def floored_mean(total: Column, count: Column) -> Column:
    """Return `total / count` floored to four decimal places, or null if `count` is 0.

    The quotient has 18 decimal places, so it cannot round across a ten-thousandth for counts below 10^14.
    """
    quotient = try_divide(total.cast("decimal(24,4)"), count.cast("decimal(14,0)"))
    return floor(quotient, 4).cast(VALUE_TYPE)


def or_zero(value: Column) -> Column:
    """Replace a null decimal value with 0."""
    return coalesce(value, lit(0).cast(VALUE_TYPE))


def floor_div(dividend: Column, divisor: Column) -> Column:
    """Divide integers, rounding toward negative infinity, and return a BIGINT. The divisor must be positive."""
    return call_function("div", dividend - pmod(dividend, divisor), divisor)


def exact_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two counts, with enough precision to order any two distinct ratios correctly."""
    return numerator.cast("decimal(25,12)") / denominator.cast("decimal(13,0)")


def to_units(value: Column) -> Column:
    """Convert a decimal value to fixed-point units (ten-thousandths)."""
    return (value * FIXED_POINT_SCALE).cast("bigint")


def from_units(units: Column) -> Column:
    """Convert fixed-point units to a value with four decimal places."""
    return (units.cast("decimal(13,0)") * expr("0.0001BD")).cast(VALUE_TYPE)


def float_to_units(value: Column) -> Column:
    """Convert a 32-bit float to fixed-point units, rounding its binary value half away from zero.

    A cast to decimal would round the float's shortest string representation, which is a different number.
    """
    scaled = value.cast("double") * FIXED_POINT_SCALE
    return (signum(scaled) * floor(F.abs(scaled) + 0.5)).cast("bigint")
