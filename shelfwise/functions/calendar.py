"""Report clock and season calendar.

Reports never read the wall clock: each takes an ``as_of`` instant, which is
turned into plain date literals on the driver. Filters then compare the bare
date columns with literals, so they reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

import calendar as _cal
import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Season of each calendar month, January to December.
SEASON_BY_MONTH = (
    "Winter", "Winter", "Spring", "Spring", "Summer", "Summer",
    "Summer", "Monsoon", "Monsoon", "Monsoon", "Monsoon", "Winter",
)

SEASONS = ("Winter", "Spring", "Summer", "Monsoon")

# The snapshot instant the stored tables describe ("today" of the data).
SNAPSHOT_AS_OF = _dt.datetime(2026, 3, 15, 12, 0, 0, tzinfo=_dt.timezone.utc)


def to_instant(as_of) -> _dt.datetime:
    """Normalise ``as_of`` to an aware UTC datetime.

    Accepts an aware or naive datetime (naive means UTC), a date (midnight UTC)
    or ISO text such as ``"2026-03-15 12:00:00"``. ``None`` means now.
    """
    if as_of is None:
        return _dt.datetime.now(_dt.timezone.utc)
    if isinstance(as_of, str):
        as_of = _dt.datetime.fromisoformat(as_of.strip().replace("Z", "+00:00"))
    if isinstance(as_of, _dt.datetime):
        if as_of.tzinfo is None:
            return as_of.replace(tzinfo=_dt.timezone.utc)
        return as_of.astimezone(_dt.timezone.utc)
    if isinstance(as_of, _dt.date):
        return _dt.datetime(as_of.year, as_of.month, as_of.day, tzinfo=_dt.timezone.utc)
    raise TypeError(f"as_of must be a datetime, date or ISO string, not {type(as_of)!r}")


@dataclass(frozen=True)
class Clock:
    """Date bounds of one ``as_of`` instant.

    ``day`` is the UTC date of the instant. Expiry is measured from ``lo``: the
    same day when the instant is exactly midnight, otherwise the next day, since
    stock expiring today has already expired once the day has started.
    """

    day: _dt.date
    lo: _dt.date

    @classmethod
    def of(cls, as_of) -> "Clock":
        t = to_instant(as_of)
        day = t.date()
        midnight = (t.hour, t.minute, t.second, t.microsecond) == (0, 0, 0, 0)
        return cls(day=day, lo=day if midnight else day + _dt.timedelta(days=1))

    def plus(self, days: int) -> _dt.date:
        return self.day + _dt.timedelta(days=days)

    def minus(self, days: int) -> _dt.date:
        return self.day - _dt.timedelta(days=days)


def utc_date(instant: Column | str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_add(F.lit(_dt.date(1970, 1, 1)), F.floor(F.unix_micros(instant) / F.lit(86_400_000_000)).cast("int"))


def season_of_month(month: int, calendar=SEASON_BY_MONTH) -> str:
    return calendar[month - 1]


def season_col(date_col: Column | str, calendar=SEASON_BY_MONTH) -> Column:
    """Season label of a date column, from the twelve-entry month calendar; NULL for a NULL date."""
    labels = F.array(*[F.lit(s) for s in calendar])
    month = F.month(date_col)
    # without the condition Spark takes the label for one that is never NULL
    return F.when(month.isNotNull(), F.element_at(labels, month))


def next_month_target(day: _dt.date) -> _dt.date:
    """The same day of month one month later, overflowing when it is missing.

    31 January gives 3 March (2 March in leap years): the surplus days spill
    into the month after, instead of clamping to the end of February.
    """
    year, month = (day.year + 1, 1) if day.month == 12 else (day.year, day.month + 1)
    last = _cal.monthrange(year, month)[1]
    if day.day <= last:
        return _dt.date(year, month, day.day)
    return _dt.date(year, month, last) + _dt.timedelta(days=day.day - last)


def upcoming_season(as_of, calendar=SEASON_BY_MONTH) -> str:
    """Season of next month's date, as used by the seasonal restocking report."""
    return season_of_month(next_month_target(Clock.of(as_of).day).month, calendar)
