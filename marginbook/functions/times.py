"""Timestamp helpers and reporting periods. All days, months and years are in UTC."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from marginbook.functions.columns import as_column, reusable

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_LOCAL_TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
)
_AWARE_TIMESTAMP_PATTERN = (
    rf"\A *+{_LOCAL_TIMESTAMP_PATTERN}(?:Z|[+-][0-9]{{2}}:[0-9]{{2}}) *+\z"
)
_NAIVE_TIMESTAMP_PATTERN = rf"\A *+{_LOCAL_TIMESTAMP_PATTERN} *+\z"


@reusable
def read_time(text: Column | str) -> Column:
    """Read ``2023-05-17T08:30:12.345Z``; fraction and zone are optional, and no zone means UTC.

    Text of any other shape, and times that the calendar lacks, give null.
    """
    return F.when(
        F.rlike(text, F.lit(_AWARE_TIMESTAMP_PATTERN)),
        F.trim(text).try_cast("timestamp_ltz"),
    ).when(
        F.rlike(text, F.lit(_NAIVE_TIMESTAMP_PATTERN)),
        F.concat(F.trim(text), F.lit("Z")).try_cast("timestamp_ltz"),
    )


def time_text(time: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, adding six fractional digits if nonzero."""
    since_epoch = F.expr("INTERVAL '0.000001' SECOND") * F.unix_micros(time)
    text = (F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch).cast("string")
    padded = F.regexp_substr(F.concat(text, F.lit("00000")), F.lit(r".*\.[0-9]{6}"))
    return F.when(F.unix_micros(time) % 1_000_000 == 0, text).otherwise(padded)


def to_micros(span: timedelta) -> int:
    return span // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


@reusable
def shift(time: Column | str, span: timedelta) -> Column:
    return F.timestamp_micros(F.unix_micros(time) + to_micros(span))


def time_bucket_index(time: Column | str, slot: timedelta) -> Column:
    """Return the index of the timestamp's bucket of width ``slot``, counted from the epoch."""
    return F.floor(F.unix_seconds(time) / slot.total_seconds())


@reusable
def floor_time(time: Column | str, slot: timedelta) -> Column:
    return F.timestamp_seconds(
        time_bucket_index(time, slot) * int(slot.total_seconds())
    )


@reusable
def utc_day(time: Column | str) -> Column:
    return F.date_from_unix_date(time_bucket_index(time, DAY).cast("int"))


def utc_month(time: Column | str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(utc_day(time), "month")


def utc_year(time: Column | str) -> Column:
    return F.year(utc_day(time))


@reusable
def is_before(time: Column | str, day: date) -> Column:
    """Check whether the timestamp is before the start of ``day``."""
    return as_column(time) < _utc_midnight(day)


def _utc_midnight(day: date, days_later: int = 0) -> Column:
    since_epoch = day - date(1970, 1, 1) + days_later * DAY
    return F.timestamp_seconds(F.lit(int(since_epoch.total_seconds())))


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``start`` to ``end``. Empty if ``start`` is after ``end``."""

    start: date
    end: date

    @classmethod
    def year(cls, year: int) -> Period:
        return cls(date(year, 1, 1), date(year, 12, 31))

    @classmethod
    def quarter(cls, year: int, quarter: int) -> Period:
        """Return the period for a calendar quarter, numbered 1 to 4."""
        next_quarter_start = date(year + quarter // 4, 3 * quarter % 12 + 1, 1)
        return cls(date(year, 3 * quarter - 2, 1), next_quarter_start - DAY)

    @property
    def next_day(self) -> date:
        return self.end + DAY

    def contains(self, time: Column | str) -> Column:
        """Check whether the timestamp falls within the period; null for a null timestamp."""
        return ~is_before(time, self.start) & (
            as_column(time) < _utc_midnight(self.end, days_later=1)
        )
