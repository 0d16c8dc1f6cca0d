"""Time parsing, the report clock and trailing-window predicates.

Event times in the sources are wall-clock text. The rules here are the only
place that decides how such text becomes a date and a timestamp:

* ``event_date`` is the first 10 characters when they are a real calendar
  date written ``YYYY-MM-DD``; anything else (day-first layouts, unpadded
  months, impossible dates, words, blanks) is NULL.
* ``event_ts`` is the first 19 characters when they are such a date, a space
  or ``T``, and a real time ``HH:MM:SS``. Text that is exactly a date means
  its midnight. Fractions and zone suffixes are cut off, never converted.

The clock is always an explicit ``as_of`` value, never the wall clock. Ages are
fractional days from the midnight of the event date to ``as_of``. A row is in
the trailing window of N days when its age is at most N, so at a midday
``as_of`` the last 7 days are today and the six dates before it.

Everything is a built-in column expression, so parsing runs inside
whole-stage code generation with no Python in the data path.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trailing windows of every profile measure: lifetime, then 56, 28, 14 and 7 days.
WINDOWS: tuple[tuple[str, int | None], ...] = (
    ("life", None),
    ("d56", 56),
    ("d28", 28),
    ("d14", 14),
    ("d7", 7),
)

# Time-of-day labels, by hour of the event (an unreadable time counts as night).
DAYPART_MORNING = "Manhã"  # hours 7 to 12
DAYPART_AFTERNOON = "Tarde"  # hours 13 to 18
DAYPART_EVENING = "Noite"  # hours 19 to 23
DAYPART_NIGHT = "Madrugada"  # hours 0 to 6, and a NULL hour

_DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_TEXT = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}$"


@dataclass(frozen=True)
class AsOf:
    """The report clock: a wall-clock instant with no zone."""

    instant: dt.datetime

    @classmethod
    def parse(cls, value: str | dt.datetime) -> "AsOf":
        if isinstance(value, dt.datetime):
            return cls(value.replace(tzinfo=None))
        return cls(dt.datetime.fromisoformat(str(value)).replace(tzinfo=None))

    @property
    def date(self) -> dt.date:
        return self.instant.date()

    @property
    def day_fraction(self) -> float:
        t = self.instant
        seconds = t.hour * 3600 + t.minute * 60 + t.second + t.microsecond / 1e6
        return seconds / 86400.0

    def window_start(self, days: int) -> dt.date:
        """First event date whose age at this clock is at most ``days``."""
        back = days - 1 if self.day_fraction > 0 else days
        return self.date - dt.timedelta(days=back)

    def date_lit(self) -> Column:
        return F.lit(self.date)

    def ts_lit(self) -> Column:
        """The clock as a ``timestamp_ntz`` literal, independent of the session zone."""
        return F.lit(self.instant.isoformat(sep=" ")).cast("timestamp_ntz")


@dataclass(frozen=True)
class SnapshotClock:
    """A report clock read from a date column, at a fixed time of day.

    Lets one aggregate compute profiles for many report dates at once: each
    row carries the date of the snapshot it counts towards.
    """

    date_col: str = "snapshot_date"
    day_fraction: float = 0.5

    def date_lit(self) -> Column:
        return F.col(self.date_col)

    def window_start_col(self, days: int) -> Column:
        back = days - 1 if self.day_fraction > 0 else days
        return F.date_sub(F.col(self.date_col), back)


def parse_event_date(text: Column) -> Column:
    """Strict ``YYYY-MM-DD`` date from the first 10 characters, else NULL."""
    head = F.substring(text, 1, 10)
    return F.when(head.rlike(_DATE_PREFIX), F.try_to_date(head, "yyyy-MM-dd"))


def parse_event_ts(text: Column) -> Column:
    """Strict wall-clock ``timestamp_ntz`` from the first 19 characters, else NULL."""
    day = parse_event_date(text)
    sep = F.substring(text, 11, 1)
    clock = F.substring(text, 12, 8)
    hh = F.substring(clock, 1, 2).try_cast("int")
    mi = F.substring(clock, 4, 2).try_cast("int")
    ss = F.substring(clock, 7, 2).try_cast("int")
    timed = (
        day.isNotNull()
        & sep.isin(" ", "T")
        & clock.rlike(_TIME_TEXT)
        & (hh <= 23)
        & (mi <= 59)
        & (ss <= 59)
    )
    return (
        F.when(F.length(text) == 10, F.when(day.isNotNull(), day.cast("timestamp_ntz")))
        .when(timed, F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), hh, mi, ss))
    )


def age_days(event_date: Column, as_of: "AsOf | SnapshotClock") -> Column:
    """Fractional days from the midnight of ``event_date`` to ``as_of``."""
    return F.datediff(as_of.date_lit(), event_date).cast("double") + F.lit(as_of.day_fraction)


def in_window(event_date: Column, as_of: "AsOf | SnapshotClock", days: int | None) -> Column:
    """True when a row dated ``event_date`` lies in the trailing window of ``days``.

    ``None`` is the lifetime window and holds every row. Future dates are in
    every window; a NULL date is in no bounded window.
    """
    if days is None:
        return F.lit(True)
    if isinstance(as_of, SnapshotClock):
        return event_date >= as_of.window_start_col(days)
    return event_date >= F.lit(as_of.window_start(days))


def weekday_of(ts: Column) -> Column:
    """Weekday as text, '0' for Sunday through '6' for Saturday."""
    return (F.dayofweek(ts) - 1).cast("string")


def daypart_of(hour: Column) -> Column:
    """Time-of-day label of an hour; a NULL hour is night."""
    return (
        F.when(hour.between(7, 12), F.lit(DAYPART_MORNING))
        .when(hour.between(13, 18), F.lit(DAYPART_AFTERNOON))
        .when(hour.between(19, 23), F.lit(DAYPART_EVENING))
        .otherwise(F.lit(DAYPART_NIGHT))
    )
