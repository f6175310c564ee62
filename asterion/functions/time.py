"""Time parsing and calendar bucketing (UTC)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Calendar periods a star history can be bucketed by; weeks start on Monday.
INTERVALS = ("day", "week", "month")

# The only accepted wire format for star times: 2024-01-31T23:59:59Z.
ISO_UTC_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"
ISO_UTC_FORMAT = "yyyy-MM-dd'T'HH:mm:ssX"


def validate_interval(interval: str) -> str:
    """Return ``interval`` if it is a known period, else raise ``ValueError``."""
    if interval not in INTERVALS:
        raise ValueError(f"{interval!r} is no interval; choose from {', '.join(INTERVALS)}")
    return interval


def parse_iso_utc(text: Column) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SSZ`` text naming a real UTC time; anything else is null.

    The shape check rejects space-separated, date-only and single-digit forms that
    a lenient parser would accept; the parse itself rejects impossible dates.
    """
    return F.when(
        text.rlike(ISO_UTC_REGEX), F.try_to_timestamp(text, F.lit(ISO_UTC_FORMAT))
    )


def parse_iso_text(text: Column) -> Column:
    """Parse ISO-8601 text with an optional zone (listing dates); null when unreadable."""
    return text.try_cast("timestamp")


def period_start(ts: Column, interval: str) -> Column:
    """Start of the UTC day, Monday-starting week or month containing ``ts``."""
    return F.date_trunc(validate_interval(interval), ts)


def previous_evening_cutoff(now: Column | None = None) -> Column:
    """18:00:00 UTC on the day before ``now`` (default: the current time)."""
    now = F.current_timestamp() if now is None else now
    return F.date_trunc("day", now) - F.expr("INTERVAL 6 HOURS")


def as_utc_literal(value: dt.datetime | dt.date | str | None) -> Column | None:
    """A timestamp literal for a bound; naive values and text are read as UTC."""
    if value is None:
        return None
    if isinstance(value, str):
        return F.to_timestamp(F.lit(value))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return F.to_timestamp(F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")))
    return F.to_timestamp(F.lit(value.strftime("%Y-%m-%d 00:00:00")))
