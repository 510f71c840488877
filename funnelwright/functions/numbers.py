"""Sums, ratios and rounding. Ratios are null if the denominator is zero or null; rounding is half away from zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelwright.functions.columns import ColumnOrName, column

MICROS_PER_RUPEE = 1_000_000


def coalesce_zero(value: ColumnOrName) -> Column:
    return F.coalesce(value, F.lit(0))


def total(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum over the rows matching ``where``, returning 0 instead of null if there are no values."""
    return coalesce_zero(
        F.sum(value if where is None else F.when(where, column(value)))
    )


def whole(amount: ColumnOrName) -> Column:
    """Round an exact numeric amount to the nearest integer."""
    return F.round(amount).cast("long")


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    return F.try_divide(
        column(numerator).cast("double"), column(denominator).cast("double")
    )


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``100 * numerator / denominator``. Multiplying first keeps round results, such as 10, exact."""
    return safe_divide(column(numerator) * 100.0, denominator)


def to_wide_integer(value: ColumnOrName) -> Column:
    """Cast an integer to ``decimal(30,0)`` so that products and sums can exceed 64 bits without overflow."""
    return column(value).cast("decimal(30,0)")


def rounded_quotient(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two integers and round to the nearest integer, without using floating point."""
    dividend = to_wide_integer(numerator)
    divisor = F.nullif(to_wide_integer(denominator), F.lit(0))
    # Doubling a quotient carries into its integer part exactly when its fractional part is at least 0.5.
    return F.call_function("div", dividend * 2, divisor) - F.call_function(
        "div", dividend, divisor
    )


def micros_to_rupees(micros: ColumnOrName) -> Column:
    return column(micros).cast("double") / MICROS_PER_RUPEE


def micros_to_whole_rupees(micros: ColumnOrName) -> Column:
    return rounded_quotient(micros, F.lit(MICROS_PER_RUPEE))


def clamp(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))
