"""Parse feed strings into numbers and dates. Invalid input returns null and never fails a job.

Spark's casts accept more than the feeds allow (``1d``, ``0x1p3``, ``NaN``, tabs, five-digit years), so values
are validated against a regex before casting. Leading and trailing spaces are ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
_NUMBER_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_DATE_PATTERN = (
    r"^ *(?!0000)[0-9]{4}(-[0-9]{1,2}-[0-9]{1,2}([ T]|\z)|(-[0-9]{1,2})? *\z)"
)


def parse_integer(text: Column) -> Column:
    """Parse an optional sign followed by digits as a 32-bit integer. Values such as ``2.0`` return null."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number with an optional exponent as a double."""
    number = text.try_cast("double")
    return F.when(text.rlike(_NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_date(text: Column) -> Column:
    """Parse a year-month-day date, ignoring any trailing time. A year or year-month resolves to its first day."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


PARSERS = {"int": parse_integer, "double": parse_number, "date": parse_date}
