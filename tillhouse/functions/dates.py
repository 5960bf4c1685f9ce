"""Date arithmetic. Warehouse dates are in UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
_SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def month_index(date: Column | str) -> Column:
    """Return a sequential month index for a date. Subtracting two gives their difference in calendar months."""
    return F.year(date) * 12 + F.month(date)


def month_sequence(start: Column | str, end: Column | str) -> Column:
    """Return an array of month start dates from ``start`` to ``end`` inclusive. Both must be the first of a month."""
    return F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))
