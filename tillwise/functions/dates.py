"""Date and calendar expressions. None of them depends on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    date_from_unix_date,
    datediff,
    lit,
    month,
    pmod,
    trunc,
    unix_micros,
    weekday,
    year,
)

MICROSECONDS_PER_DAY = 86_400_000_000
DAYS_PER_YEAR = 365.25


def month_start(day: Column | str) -> Column:
    return trunc(day, "month")


def week_start(day: Column | str) -> Column:
    """Return the Monday of the week containing ``day``."""
    return trunc(day, "week")


def week_end(day: Column | str) -> Column:
    """Return the Sunday on or after ``day``."""
    return date_add(week_start(day), 6)


def is_weekend(day: Column | str) -> Column:
    return weekday(day) >= 5


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Count the month boundaries between two dates. For example, 31 January to 1 February is 1."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def years_since(start: Column | str, day: Column | str) -> Column:
    return datediff(day, start) / DAYS_PER_YEAR


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    micros = unix_micros(timestamp)
    midnight_micros = micros - pmod(micros, lit(MICROSECONDS_PER_DAY))
    return date_from_unix_date((midnight_micros / MICROSECONDS_PER_DAY).cast("int"))
