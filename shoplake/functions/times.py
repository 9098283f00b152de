"""Time expressions: parsing date-time text, epoch milliseconds, windows,
day keys and ages.  Every expression is a built-in Spark column expression,
so it stays inside whole-stage code generation."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DATETIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"
DAY_KEY_FORMAT = "yyyyMMdd"

# Epoch milliseconds of the years 1 to 9999.
CALENDAR_MS = (-62_135_596_800_000, 253_402_300_799_999)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_datetime(c) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to a timestamp (session zone, UTC for the
    jobs); null when absent or unparsable."""
    return F.try_to_timestamp(_col(c), F.lit(DATETIME_FORMAT))


def parse_date(c) -> Column:
    """``yyyy-MM-dd`` text to a date; null when absent or unparsable."""
    return F.to_date(F.try_to_timestamp(_col(c), F.lit(DATE_FORMAT)))


def millis_to_ts(c) -> Column:
    """Epoch milliseconds to a timestamp.

    Clients now and then send nanoseconds or other nonsense.  A time outside
    the years 1 to 9999 has no timestamp, day or window text: they are null,
    and the log is counted with those that have none."""
    return F.timestamp_millis(F.when(_col(c).between(*CALENDAR_MS), _col(c)))


def ts_to_millis(c) -> Column:
    """Timestamp to epoch milliseconds."""
    return F.unix_millis(_col(c))


def format_datetime(c) -> Column:
    return F.date_format(_col(c), DATETIME_FORMAT)


def day_of_millis(c) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return F.to_date(millis_to_ts(c))


def window_start_millis(ts_ms, size_ms: int) -> Column:
    """Start of the epoch-aligned tumbling window holding ``ts_ms``."""
    ts = _col(ts_ms)
    return F.try_subtract(ts, F.pmod(ts, F.lit(size_ms)))


def window_end_millis(ts_ms, size_ms: int) -> Column:
    return millis_later(window_start_millis(ts_ms, size_ms), size_ms)


def millis_later(ts_ms, delay_ms: int) -> Column:
    """``delay_ms`` after ``ts_ms``; the largest number if that is beyond it."""
    return F.when(_col(ts_ms).isNotNull(), F.coalesce(F.try_add(_col(ts_ms), F.lit(delay_ms)), F.lit((1 << 63) - 1)))


def window_bounds(ts_ms, size_ms: int) -> tuple[Column, Column]:
    """``(stt, edt)`` as ``yyyy-MM-dd HH:mm:ss`` text for the tumbling window
    ``[stt, edt)`` of the given size holding ``ts_ms``."""
    start = window_start_millis(ts_ms, size_ms)
    return format_datetime(millis_to_ts(start)), format_datetime(millis_to_ts(millis_later(start, size_ms)))


def day_key(day) -> Column:
    """Date to its integer ``yyyyMMdd`` key."""
    return F.date_format(_col(day), DAY_KEY_FORMAT).cast("int")


def day_from_key(key: int) -> _dt.date:
    """Integer ``yyyyMMdd`` (0 means today, UTC) to a date."""
    if not key:
        return _dt.datetime.now(_dt.timezone.utc).date()
    return _dt.datetime.strptime(str(int(key)), "%Y%m%d").date()


def age_in_periods(birthday, as_of, period_days: int = 365) -> Column:
    """Whole ``period_days`` periods from ``birthday`` to ``as_of``, rounded
    down (365-day periods, not calendar years)."""
    return F.floor(F.datediff(_col(as_of), _col(birthday)) / F.lit(period_days)).cast("int")


def now_millis() -> Column:
    """Emission time in epoch milliseconds."""
    return F.unix_millis(F.current_timestamp())
