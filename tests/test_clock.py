"""The report clock: as_of instants in any zone become UTC day bounds."""

from __future__ import annotations

import datetime as dt

from shelfwise.functions import Clock, to_instant


def test_midnight_and_later_instants():
    assert Clock.of("2026-03-15 00:00:00") == Clock(dt.date(2026, 3, 15), dt.date(2026, 3, 15))
    assert Clock.of("2026-03-15 00:00:00.000001") == Clock(dt.date(2026, 3, 15), dt.date(2026, 3, 16))
    assert Clock.of(dt.date(2026, 3, 15)).lo == dt.date(2026, 3, 15)


def test_other_zones_are_turned_into_utc():
    late_evening_in_new_york = "2026-03-15T23:30:00-05:00"
    assert Clock.of(late_evening_in_new_york).day == dt.date(2026, 3, 16)
    assert to_instant("2026-03-15T12:00:00Z") == dt.datetime(2026, 3, 15, 12, tzinfo=dt.timezone.utc)
    naive = dt.datetime(2026, 3, 15, 12)
    assert to_instant(naive).tzinfo == dt.timezone.utc


def test_offsets_from_the_day():
    clock = Clock.of("2026-03-15 12:00:00")
    assert clock.plus(90) == dt.date(2026, 6, 13) and clock.minus(90) == dt.date(2025, 12, 15)
