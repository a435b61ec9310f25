"""Predicates on measurements and strict parsing of numeric strings."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    isnan,
    isnotnull,
    least,
    lit,
    log2,
    when,
)

# Floating-point rounding makes a mean depend on summation order. Derived values are compared with this tolerance
# so that results do not depend on partitioning.
TOLERANCE = 1e-9

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]+)? *\z"


def is_finite(value: Column | str) -> Column:
    """Return true unless the value is NaN or infinite. Null input returns null."""
    return F.abs(value) <= sys.float_info.max


def finite_or_null(col_name: str) -> Column:
    """Return the column's value if it is finite, otherwise null."""
    return when(is_finite(col_name), col(col_name))


def is_measured(value: Column | str) -> Column:
    """Return true unless the value is null or NaN. Threshold checks need this as Spark sorts NaN above all numbers."""
    return isnotnull(value) & ~isnan(value)


def is_outside(value: Column, low: Column | float, high: Column | float) -> Column:
    """Return true if the value is strictly below ``low`` or above ``high``. Null and NaN return false."""
    return is_measured(value) & ((value < low) | (value > high))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def binary_exponent(value: Column | str) -> Column:
    """Return a finite value's base-2 exponent, for scaling it so its square cannot overflow. Zero gives the minimum."""
    return least(coalesce(floor(log2(F.abs(value))), lit(-1074)), lit(1023))


def sum_if(condition: Column, col_name: str) -> Column:
    """Sum a column over the rows that match the condition, returning 0 if none match."""
    return F.sum(when(condition, col(col_name)).otherwise(0))


def parse_integer(cell: Column) -> Column:
    """Parse optionally signed digits as a 32-bit integer, returning null for anything else."""
    return when(cell.rlike(_INTEGER_PATTERN), cell.try_cast("int"))


def parse_decimal(cell: Column) -> Column:
    """Parse a decimal as a double. Unlike a cast, returns null for ``NaN``, ``inf``, ``1d`` and ``0x1p3``."""
    return when(cell.rlike(_DECIMAL_PATTERN), cell.try_cast("double"))
