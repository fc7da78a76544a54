"""Date arithmetic on local timestamps, independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import datediff, lit, trunc

from tillroll.functions.columns import ColumnOrName, as_column

SECONDS_PER_HOUR = 3600


def local_time(moment: datetime | date) -> Column:
    """Return a ``timestamp_ntz`` literal. A plain ``F.lit`` would apply the system time zone."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def to_day(moment: ColumnOrName) -> Column:
    return as_column(moment).cast("date")


def month_start(moment: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return trunc(to_day(moment), "month")


def year_start(moment: ColumnOrName) -> Column:
    """Return the first day of the year."""
    return trunc(to_day(moment), "year")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the calendar days from ``start`` to ``end``; 23:30 to 00:30 counts as one day."""
    return datediff(to_day(end), to_day(start)).cast("bigint")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return elapsed seconds with microsecond precision, assuming 24-hour days."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return seconds_between(start, end).cast("double") / SECONDS_PER_HOUR
