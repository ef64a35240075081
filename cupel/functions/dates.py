"""Date arithmetic that is independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, datediff, lit, weekday

from cupel.functions.rules import coalesce_false


def days_between(start: str | date, end: str | date) -> Column:
    """Return the calendar days between two columns or dates; 23:59 to 00:01 counts as one day."""
    return datediff(_to_date_column(end), _to_date_column(start))


def is_weekend(column: str) -> Column:
    """Return whether the date is a Saturday or Sunday, or false if it is null."""
    return coalesce_false(weekday(column) >= 5)


def timestamp_literal(timestamp: datetime) -> Column:
    """Return the wall-clock time as a `timestamp_ntz` literal."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def _to_date_column(value: str | date) -> Column:
    return (col(value) if isinstance(value, str) else lit(value.isoformat())).cast(
        "date"
    )
