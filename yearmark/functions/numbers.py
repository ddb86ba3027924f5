"""Numeric parsing, validation and division that behave the same with ANSI mode on or off."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, split, try_divide, when

DECIMAL_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)"
EXPONENT_PATTERN = r"(?:[eE][+-]?[0-9]++)?"

# Valid range for non-zero feature values: lower bound inclusive, upper bound exclusive.
PLAUSIBLE_RANGE = (0.001, 10_000_000.0)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def read_number(text: Column, exponent: bool = True) -> Column:
    """Parse all of ``text`` as a finite ASCII decimal number, returning null if it is not one.

    A plain cast would also accept padding, ``NaN``, ``1d`` and hexadecimal numbers.
    """
    pattern = rf"\A{DECIMAL_PATTERN}{EXPONENT_PATTERN if exponent else ''}\z"
    return when(text.rlike(pattern), finite_or_null(text.try_cast("double")))


def is_plausible(value: Column) -> Column:
    """Return whether the value is zero or within ``PLAUSIBLE_RANGE``; false for NaN."""
    lower, upper = PLAUSIBLE_RANGE
    return (value == 0) | ((value >= lower) & (value < upper))


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp the value to ``[lower, upper]``, preserving nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with zero."""
    return coalesce(value, lit(0))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the ratio, or zero if the denominator is zero or either input is null."""
    return zero_if_null(try_divide(numerator, denominator))


def constant_array(values: Iterable[float]) -> Column:
    """Build an array of doubles from a single literal; one literal per value slows planning."""
    csv_values = ",".join(repr(float(value)) for value in values)
    return split(lit(csv_values), ",").cast("array<double>")
