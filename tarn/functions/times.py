"""Strict timestamp parsing and UTC date arithmetic, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3600
DAY = 86400
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# An ISO 8601 string or datetime (UTC if naive), epoch milliseconds, a timedelta before now,
# or "today" for the start of the current UTC day.
TimeSpec = str | datetime | int | timedelta

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"


def epoch_micros(time_spec: TimeSpec, now: datetime | None = None) -> int:
    """Convert ``time_spec`` to epoch microseconds. ``now`` defaults to the current time."""
    if isinstance(time_spec, int):
        return time_spec * 1000
    if isinstance(time_spec, timedelta):
        return epoch_micros((now or datetime.now(UTC)) - time_spec)
    if time_spec == "today":
        return epoch_micros(timedelta(0), now) // (DAY * 10**6) * DAY * 10**6
    dt = datetime.fromisoformat(time_spec) if isinstance(time_spec, str) else time_spec
    return (dt.replace(tzinfo=dt.tzinfo or UTC) - EPOCH) // timedelta(microseconds=1)


def timestamp_literal(time_spec: TimeSpec) -> Column:
    """Convert ``time_spec`` to a timestamp literal."""
    return F.timestamp_micros(F.lit(epoch_micros(time_spec)))


def _parse_strict(text: Column | str, pattern: str) -> Column:
    parsed = F.concat(text, F.lit("Z")).try_cast("timestamp")
    return F.when(F.regexp_like(text, F.lit(rf"\A{pattern}\z")), parsed)


def parse_seconds(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as UTC. Return null for other formats or invalid times."""
    return _parse_strict(text, f"{_DATE_PATTERN} {_TIME_PATTERN}")


def parse_iso_millis(text: Column | str) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss.SSS`` as UTC. Return null for other formats or invalid times."""
    return _parse_strict(text, rf"{_DATE_PATTERN}T{_TIME_PATTERN}\.[0-9]{{3}}")


def period_index(ts: Column | str, seconds: int) -> Column:
    """Return the index of the fixed-length period containing ``ts``, counted from the epoch."""
    return F.floor(F.unix_seconds(ts) / seconds)


def time_bucket(ts: Column | str, seconds: int) -> Column:
    """Truncate ``ts`` to the start of its UTC minute, hour, day or other fixed-length period."""
    return F.timestamp_seconds(period_index(ts, seconds) * seconds)


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of ``ts``."""
    return F.date_from_unix_date(period_index(ts, DAY).cast("int"))


def collect_epoch_days(ts: Column | str, margin_seconds: int = 0) -> Column:
    """Aggregate the distinct UTC epoch days within ``margin_seconds`` of any timestamp.

    The array size is bounded by the date range, not by the row count.
    """
    start, end = (
        F.unix_seconds(ts) + offset for offset in (-margin_seconds, margin_seconds)
    )
    day_ranges = F.collect_set(F.sequence(F.floor(start / DAY), F.floor(end / DAY)))
    return F.array_distinct(F.flatten(day_ranges))


def utc_week(ts: Column | str) -> Column:
    """Return the Monday of the UTC week containing ``ts``."""
    return F.date_sub(F.next_day(utc_day(ts), "Monday"), 7)


def utc_month(ts: Column | str) -> Column:
    """Return the UTC month of ``ts`` as ``yyyy-MM``."""
    return F.substring_index(utc_day(ts).cast("string"), "-", 2)


def hour_of_day(ts: Column | str) -> Column:
    """Return the UTC hour of ``ts``, from 0 to 23."""
    return F.pmod(period_index(ts, HOUR), F.lit(24)).cast("int")


def format_timestamp(ts: Column | str, millis: bool = False) -> Column:
    """Format ``ts`` in UTC as ``yyyy-MM-dd HH:mm:ss``, appending ``.SSS`` if ``millis`` is set."""
    since_midnight = F.make_dt_interval(secs=F.pmod(F.unix_seconds(ts), F.lit(DAY)))
    formatted = (utc_day(ts).cast("timestamp_ntz") + since_midnight).cast("string")
    if not millis:
        return formatted
    return F.concat(
        formatted, F.format_string(".%03d", F.pmod(F.unix_millis(ts), F.lit(1000)))
    )


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional minutes."""
    return F.try_subtract(F.unix_micros(end), F.unix_micros(start)) / (MINUTE * 1e6)
