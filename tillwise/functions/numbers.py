"""Numeric expressions that return the same results with Spark's ANSI mode on or off."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sum money as decimals so that summation order cannot affect totals or rankings.
MONEY_TOTAL_TYPE = "decimal(28,2)"


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return zero_if_null(F.sum(value))


def sum_money(amount: Column | str) -> Column:
    """Sum monetary amounts exactly, returning 0 for empty or all-null input."""
    return total(amount).cast(MONEY_TOTAL_TYPE)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if the denominator is 0."""
    return F.try_divide(_to_double(numerator), _to_double(denominator))


def _to_double(value: Column | str) -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast("double")
