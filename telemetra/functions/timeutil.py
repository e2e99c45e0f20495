"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_SECOND = 1_000_000


def parse_instant(value: str | datetime) -> datetime:
    """An aware UTC datetime from ISO-8601 text or a datetime.

    Text without an offset, and naive datetimes, are taken as UTC.
    """
    if isinstance(value, datetime):
        dt = value
    else:
        text = value.strip()
        if text.endswith(("Z", "z")):
            text = text[:-1] + "+00:00"
        dt = datetime.fromisoformat(text)
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def ts_literal(value: str | datetime) -> Column:
    """A timestamp literal for an instant given as ISO-8601 text or datetime."""
    return F.lit(parse_instant(value)).cast("timestamp")


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in fractional seconds, from microsecond times."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(_MICROS_PER_SECOND))


def minutes_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in fractional minutes, from microsecond times."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(60.0 * _MICROS_PER_SECOND)


def epoch_bucket(ts: Column, seconds: int) -> Column:
    """The start of the epoch-aligned bucket of ``seconds`` holding ``ts``."""
    width = seconds * _MICROS_PER_SECOND
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of ``ts``, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))
