"""Time helpers.

All slot arithmetic is done on epoch microseconds, so slots align to the Unix
epoch and no result depends on the session time zone: a 15-minute slot is
``[k * 900 s, (k + 1) * 900 s)`` and an hour or a day is a UTC hour or day.
"""

from __future__ import annotations

from datetime import datetime, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS = 1_000_000
SLOT_SECONDS = 15 * 60
HOUR_SECONDS = 60 * 60
DAY_SECONDS = 24 * 60 * 60

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def parse_instant(text: str, zone: str = "UTC") -> int:
    """Epoch microseconds of an ISO time; a time without offset is local time in ``zone``."""
    value = datetime.fromisoformat(text)
    if value.tzinfo is None:
        value = value.replace(tzinfo=ZoneInfo(zone))
    delta = value - _EPOCH
    return (delta.days * 86_400 + delta.seconds) * MICROS + delta.microseconds


def iso_text(us: int) -> str:
    """ISO text (UTC, no offset) of epoch microseconds."""
    from datetime import timedelta

    return (_EPOCH + timedelta(microseconds=us)).replace(tzinfo=None).isoformat()


def check_bounds(start_us: int, end_us: int) -> None:
    """Reject a range whose start is later than its end."""
    if start_us > end_us:
        raise ValueError(f"start {iso_text(start_us)} is later than end {iso_text(end_us)}")


def instant(us: int) -> Column:
    """A TIMESTAMP literal for epoch microseconds."""
    return F.timestamp_micros(F.lit(us))


def floor_to(us: int, seconds: int) -> int:
    """Floor epoch microseconds to a multiple of ``seconds`` (Python side)."""
    step = seconds * MICROS
    return us - us % step


def spine_size(start_us: int, end_us: int, seconds: int) -> int:
    """Number of slots from the slot holding start through the one holding end."""
    return (floor_to(end_us, seconds) - floor_to(start_us, seconds)) // (seconds * MICROS) + 1


def epoch_micros(col: Column | str, dtype: T.DataType | None = None) -> Column:
    """Epoch microseconds of a TIMESTAMP, or of a TIMESTAMP_NTZ read as UTC."""
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(dtype, T.TimestampNTZType):
        epoch = F.lit(datetime(1970, 1, 1)).cast("timestamp_ntz")
        return F.timestamp_diff("MICROSECOND", epoch, c)
    return F.unix_micros(c)


def bucket_micros(us: Column, seconds: int) -> Column:
    """Floor epoch microseconds to an epoch-aligned bucket of ``seconds``."""
    step = F.lit(seconds * MICROS)
    return us - F.pmod(us, step)


def bucket_start(col: Column | str, seconds: int, dtype: T.DataType | None = None) -> Column:
    """Start of the epoch-aligned bucket holding a time, as a TIMESTAMP."""
    return F.timestamp_micros(bucket_micros(epoch_micros(col, dtype), seconds))


def utc_day(col: Column | str) -> Column:
    """UTC calendar day of a TIMESTAMP as a DATE, whatever the session zone."""
    c = F.col(col) if isinstance(col, str) else col
    us = F.unix_micros(c)
    days = (bucket_micros(us, DAY_SECONDS) / F.lit(DAY_SECONDS * MICROS)).cast("int")
    return F.date_from_unix_date(days)


def wallclock_text(us: Column, seconds: bool = True) -> Column:
    """Print epoch microseconds as UTC ``yyyy-MM-ddTHH:mm[:ss]`` without offset."""
    day_us = F.lit(DAY_SECONDS * MICROS)
    of_day = F.pmod(us, day_us)
    days = ((us - of_day) / day_us).cast("int")
    secs = (of_day / F.lit(MICROS)).cast("long")

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    parts = [
        F.date_from_unix_date(days).cast("string"),
        F.lit("T"),
        two(F.floor(secs / 3600)),
        F.lit(":"),
        two(F.floor(F.pmod(secs, F.lit(3600)) / 60)),
    ]
    if seconds:
        parts += [F.lit(":"), two(F.pmod(secs, F.lit(60)))]
    return F.concat(*parts)
