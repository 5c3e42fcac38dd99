"""Time arithmetic in UTC, whatever time zone the session happens to use."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
DAY = timedelta(days=1)


def utc_now() -> datetime:
    """The wall clock."""
    return datetime.now(UTC)


def start_of_day(day: date) -> datetime:
    """The instant at which a UTC day begins."""
    return datetime(day.year, day.month, day.day, tzinfo=UTC)


def time_bucket(time: Column | str, width: timedelta) -> Column:
    """The number of the ``width``-long stretch since 1970 in which ``time`` falls."""
    return F.floor(F.unix_seconds(time) / width.total_seconds())


def utc_date(time: Column | str) -> Column:
    """The UTC date of an instant."""
    return F.date_from_unix_date(time_bucket(time, DAY).cast("int"))


def utc_midnight(day: Column | str) -> Column:
    """The instant at which a UTC date begins."""
    return _epoch_day_to_timestamp(F.unix_date(day))


def shift_timestamp(time: Column | str, by: timedelta) -> Column:
    """An instant moved by elapsed time, so that daylight saving plays no part."""
    return F.timestamp_micros(F.unix_micros(time) + by // MICROSECOND)


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end`` minus ``start`` after both are floored to seconds."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end`` minus ``start`` in seconds, with the fraction."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def format_utc(time: Column | str, pattern: str) -> Column:
    """An instant formatted in UTC. ``date_format`` would use the session's zone."""
    return F.to_csv(F.struct(time), {"timeZone": "UTC", "timestampFormat": pattern})


def _epoch_day_to_timestamp(number: Column | int) -> Column:
    return F.timestamp_seconds(
        F.lit(number).cast("long") * (DAY // timedelta(seconds=1))
    )
