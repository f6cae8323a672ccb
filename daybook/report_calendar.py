"""The run day of a report and the date ranges derived from it."""

from __future__ import annotations

from calendar import isleap
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column

# Business dates use UTC+10 all year, without daylight saving.
BUSINESS_TIMEZONE = timezone(timedelta(hours=10))

# Named queries default to this run day so that their results are reproducible.
# Scheduled jobs and the command line default to today instead.
PINNED_RUN_DAY = date(2021, 8, 1)

# Last-year data ends this long before the run day, so once shifted it extends half a year past it.
LAST_YEAR_LAG = timedelta(days=180)

ONE_DAY = timedelta(days=1)
# Subtracting this offset gives the same weekday in the previous year.
WEEKDAY_ALIGNED_YEAR = timedelta(weeks=52)


def business_day(moment: datetime | None = None) -> date:
    """Return the business date of a timezone-aware datetime (default: now)."""
    return (moment or datetime.now(timezone.utc)).astimezone(BUSINESS_TIMEZONE).date()


@dataclass(frozen=True)
class DayRange:
    """A date range with inclusive bounds."""

    first: date
    last: date

    def holds(self, day: Column) -> Column:
        """Check whether a date column is within the range; null for a null date."""
        return day.between(self.first, self.last)

    @property
    def length(self) -> int:
        return max((self.last - self.first).days + 1, 0)

    def days(self) -> list[date]:
        return [self.first + timedelta(days=offset) for offset in range(self.length)]

    def leap_days(self) -> list[date]:
        """Return every 29 February in the range."""
        years = range(self.first.year, self.last.year + 1)
        candidates = (date(year, 2, 29) for year in years if isleap(year))
        return [day for day in candidates if self.first <= day <= self.last]

    def shifted(self, offset: timedelta) -> DayRange:
        return DayRange(self.first + offset, self.last + offset)

    def reaching_back(self, days: int) -> DayRange:
        """Return the range with its start moved earlier by the given number of days."""
        return DayRange(self.first - timedelta(days=days), self.last)


@dataclass(frozen=True)
class ReportCalendar:
    """Date boundaries for one report run. The run day itself is incomplete and is not reported."""

    run_day: date

    @classmethod
    def on(cls, run_day: date | None) -> ReportCalendar:
        """Create the calendar for the given run day, or for today at UTC+10 if it is None."""
        return cls(run_day or business_day())

    @property
    def last_date(self) -> date:
        """The last complete day."""
        return self.run_day - ONE_DAY

    @property
    def run_key(self) -> int:
        """The run day as a yyyymmdd integer."""
        return self.run_day.year * 10_000 + self.run_day.month * 100 + self.run_day.day

    def new_year(self, years_back: int) -> date:
        """Return 1 January, `years_back` years before the run day's year."""
        return date(self.run_day.year - years_back, 1, 1)

    @property
    def current(self) -> DayRange:
        """Date range of the daily report's current period."""
        return DayRange(self.new_year(3), self.last_date)

    @property
    def last_year(self) -> DayRange:
        """Date range that the daily report shifts forward one year for its last-year period."""
        return DayRange(self.new_year(2), self.run_day - LAST_YEAR_LAG)

    @property
    def last_year_terminations(self) -> DayRange:
        """The `last_year` range for terminations, which ends one day earlier."""
        return DayRange(self.last_year.first, self.last_year.last - ONE_DAY)

    @property
    def comparable(self) -> DayRange:
        """Complete days for which the daily report has data in both periods."""
        return DayRange(self.new_year(1), self.last_date)

    @property
    def draft(self) -> DayRange:
        """Date range of the draft report."""
        return DayRange(self.new_year(2), self.last_date)

    @property
    def finished_months(self) -> range:
        """Complete months of the current period, as month offsets from January 1970."""
        bounds = self.current.first, self.run_day
        return range(*(12 * (day.year - 1970) + day.month - 1 for day in bounds))
