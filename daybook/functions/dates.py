"""Date expressions. None of them depends on the session time zone or raises on invalid input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    date_add,
    date_from_unix_date,
    dayofmonth,
    explode,
    floor,
    lit,
    sequence,
    transform,
    trunc,
    unix_date,
    when,
)

# Calendar grains, using the format names that `trunc` accepts. Weeks start on Monday.
CALENDAR_GRAINS = ("week", "month", "quarter", "year")


def day_of(timestamp: str | Column) -> Column:
    """Return the calendar date of a wall-clock timestamp."""
    return (col(timestamp) if isinstance(timestamp, str) else timestamp).cast("date")


def month_of(day: str | Column) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def month_number(day: str | Column) -> Column:
    """Return the number of months since January 1970, so consecutive months differ by one."""
    return (F.year(day) - 1970) * 12 + F.month(day) - 1


def month_from_number(number: str | Column) -> Column:
    """Convert a `month_number` to the first day of that month."""
    return add_months(date_from_unix_date(lit(0)), number)


def month_key(day: str | Column) -> Column:
    """Return a date's month as a yyyymm integer, or 0 for null. Used to partition stored tables."""
    return coalesce(F.year(day) * 100 + F.month(day), lit(0))


def add_one_year(day: str | Column) -> Column:
    """Add one year to a date; 29 February becomes 28 February."""
    return add_months(day, 12)


def explode_date_range(start_date: str | Column, end_date: str | Column) -> Column:
    """Generate one row per date from `start_date` to `end_date`, inclusive."""
    epoch_days = sequence(unix_date(start_date), unix_date(end_date))
    return explode(transform(epoch_days, date_from_unix_date))


def date_to_key(day: str | Column) -> Column:
    """Convert a date to a yyyymmdd integer key."""
    return month_key(day) * 100 + dayofmonth(day)


def date_from_key(key: Column) -> Column:
    """Parse an eight-digit yyyymmdd integer key as a date, returning null if it is invalid."""
    year = floor(key / 10_000)
    month = floor(key / 100) % 100
    day = key % 100
    month_start = month_from_number(((year - 1970) * 12 + month - 1).cast("int"))
    candidate = date_add(month_start, day - 1)
    # An out-of-range day rolls over into another month, so its day of month no longer matches.
    is_valid = (
        year.between(1000, 9999) & month.between(1, 12) & (dayofmonth(candidate) == day)
    )
    return when(is_valid, candidate)
