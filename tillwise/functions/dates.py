"""Date arithmetic on ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.functions.text import UNKNOWN


def timestamp_literal_sql(value: datetime) -> str:
    """Format a naive datetime as a SQL ``TIMESTAMP_NTZ`` literal."""
    if value.tzinfo is not None:
        raise ValueError(f"The shop's times have no time zone, but {value} has one")
    return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"


def moment(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. ``F.lit`` would interpret the value in the local time zone."""
    return F.expr(timestamp_literal_sql(value))


def full_days_between(start: Column, end: Column) -> Column:
    """Return the number of full 24-hour periods from ``start`` to ``end``, truncated toward zero.

    Unlike ``datediff``, which counts date boundaries, this returns 0 for 23:00 to 01:00 the next day.
    """
    return F.extract(F.lit("DAY"), end - start).cast("bigint")


def days_before(column: str, as_of: datetime) -> Column:
    """Return the number of full days from a timestamp column to ``as_of``, negative for future timestamps."""
    return full_days_between(F.col(column), moment(as_of))


def calendar_date(column: str) -> Column:
    """Cast a timestamp column to a date."""
    return F.col(column).cast("date")


def truncate_to_month(column: str) -> Column:
    """Return the first day of the column's month as a date."""
    return F.trunc(calendar_date(column), "month")


def month_label(month: Column) -> Column:
    """Format a date as ``yyyy-MM``, or return ``unknown`` if it is null."""
    return F.coalesce(F.substring_index(month.cast("string"), "-", 2), F.lit(UNKNOWN))


def calendar_months_between(start: str, end: str) -> Column:
    """Return the number of calendar months from the ``start`` date column to the ``end`` date column."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def month_starts(end: datetime, num_months: int) -> list[datetime]:
    """Return the last ``num_months`` month starts at or before ``end``, oldest first."""
    end_month = end.year * 12 + end.month - 1
    return [
        datetime(month // 12, month % 12 + 1, 1)
        for month in range(end_month - num_months + 1, end_month + 1)
    ]


def latest_mature_cutoff(as_of: datetime, horizon_days: int) -> datetime:
    """Return the latest month start that is at least ``horizon_days`` before ``as_of``."""
    return month_starts(as_of - timedelta(days=horizon_days), 1)[0]
