"""Date helpers: date ranges, month arithmetic and timezone-naive timestamp literals."""

import calendar
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, expr


@dataclass(frozen=True)
class DayRange:
    """An inclusive range of dates from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"A day range cannot end on {self.last}, before its first day {self.first}."
            )

    @classmethod
    def starting(cls, start_date: date, num_days: int) -> "DayRange":
        return cls(start_date, start_date + timedelta(days=num_days - 1))

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    @property
    def next_day(self) -> date:
        return self.last + timedelta(days=1)

    def widened(self, before: int = 0, after: int = 0) -> "DayRange":
        return DayRange(
            self.first - timedelta(days=before), self.last + timedelta(days=after)
        )

    def holds(self, column: str) -> Column:
        """Return a predicate that checks whether a date column is in the range and can be pushed down to the scan."""
        return col(column).between(self.first, self.last)


def weekly(start_date: date, count: int) -> tuple[date, ...]:
    """Return ``count`` dates at weekly intervals, beginning with ``start_date``."""
    return tuple(start_date + timedelta(weeks=week) for week in range(count))


def add_months(moment: datetime, months: int) -> datetime:
    """Add calendar months, preserving the time and day of month, or clamping to the last day of a shorter month."""
    year, month_index = divmod(moment.year * 12 + moment.month - 1 + months, 12)
    last_day = calendar.monthrange(year, month_index + 1)[1]
    return moment.replace(
        year=year, month=month_index + 1, day=min(moment.day, last_day)
    )


def month_ends(year: int, month: int, count: int) -> tuple[datetime, ...]:
    """Return 00:00 on the last day of each of ``count`` consecutive months, beginning with the given month."""
    return tuple(
        add_months(datetime(year, month, 1), offset + 1) - timedelta(days=1)
        for offset in range(count)
    )


def timestamp_ntz_literal(moment: datetime) -> str:
    """Format a naive datetime as a SQL ``timestamp_ntz`` literal."""
    if moment.tzinfo is not None:
        raise ValueError(
            f"Invoice times have no zone, so they cannot be compared with {moment}."
        )
    return f"TIMESTAMP_NTZ '{moment.isoformat(sep=' ')}'"


def wall_clock(moment: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal column. ``F.lit`` would shift it by the system and session time zones."""
    return expr(timestamp_ntz_literal(moment))
