"""Numeric expressions for sums, ratios and rounding."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions import as_column

MONEY_TYPE = "decimal(38,2)"


def exact(number: float | Decimal) -> Column:
    """Return a decimal literal of the number as written, so that 0.1 compares as exactly one tenth."""
    return F.lit(Decimal(str(number)))


def coalesce_zero(value: Column | str, data_type: str = "bigint") -> Column:
    """Cast the value to ``data_type``, replacing null with 0."""
    return F.coalesce(as_column(value).cast(data_type), F.lit(0).cast(data_type))


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum the value over the rows that match the condition."""
    return F.sum(F.when(condition, as_column(value)))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double; null if the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``100 * numerator / denominator`` as a double; null if the denominator is 0."""
    return ratio(as_column(numerator).cast("double") * 100, denominator)


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide decimals or integers, rounding half away from zero to ``scale`` places; null if the denominator is 0.

    Dividing high-precision decimals already rounds to six places, and double rounding can leave the last digit off
    by one. Subtracting the remainder first makes the division exact.
    """
    numerator = numerator.cast("decimal(38,6)")
    denominator = denominator.cast("decimal(38,6)")
    dividend = F.abs(numerator) * (2 * 10**scale) + F.abs(denominator)
    divisor = F.abs(denominator) * 2
    quotient = F.try_divide(dividend - F.try_mod(dividend, divisor), divisor)
    sign = F.when((numerator < 0) == (denominator < 0), 1).otherwise(-1)
    return (quotient * sign / 10**scale).cast(f"decimal(38,{scale})")


def stable_percent(fraction: Column) -> Column:
    """Convert a fraction to a percentage, rounded to nine places to mask floating-point noise from summation order."""
    return F.round(fraction * 100, 9)


def display_percent(fraction: Column) -> Column:
    """Convert a fraction to a percentage, rounded to one decimal place."""
    return F.round(stable_percent(fraction), 1)


def is_finite(value: Column | str) -> Column:
    """Return whether the value is neither NaN nor infinite; null for null input."""
    return F.abs(value) < float("inf")
