"""Helpers for event timestamps, calendar periods and local time.

Timestamps are ``timestamp_ntz`` values in UTC. Nothing here depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    explode,
    expr,
    lit,
    sequence,
    substring,
    substring_index,
    timestamp_seconds,
    trunc,
)

# yyyy-MM-dd HH:mm:ss with optional fractional seconds; year 0 is invalid.
TIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:[0-5]\d(\.\d{1,6})?\z"

# The IANA time zone ids under "Australia/".
AUSTRALIAN_TIME_ZONES = (
    "ACT Adelaide Brisbane Broken_Hill Canberra Currie Darwin Eucla Hobart LHI Lindeman Lord_Howe"
    " Melbourne NSW North Perth Queensland South Sydney Tasmania Victoria West Yancowinna"
).split()
FALLBACK_TIME_ZONE = "Australia/Brisbane"

# Earliest valid timestamp. Offsets from it are non-negative, so truncation always rounds down.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_UNIX_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_time(text: str) -> Column:
    """Parse ``text`` as a timestamp; null unless the entire string is a valid date and time."""
    return expr(
        f"CASE WHEN {text} RLIKE r'{TIME_PATTERN}' THEN try_cast({text} AS TIMESTAMP_NTZ) END"
    )


def parse_minute(text: str) -> Column:
    """Parse like ``parse_time``, at minute precision. Truncating the string first is cheaper."""
    minute = f"try_cast(left({text}, {len('yyyy-MM-dd HH:mm')}) AS TIMESTAMP_NTZ)"
    return expr(f"CASE WHEN {text} RLIKE r'{TIME_PATTERN}' THEN {minute} END")


def floor_time(timestamp: str, unit: str) -> Column:
    """Truncate a timestamp to the ``MINUTE``, ``HOUR`` or ``DAY``."""
    return expr(f"{_ORIGIN} + CAST({timestamp} - {_ORIGIN} AS INTERVAL {unit})")


def time_slot(timestamp: str, slot_seconds: int) -> Column:
    """Return the index of the fixed-width time slot containing the timestamp."""
    return expr(f"CAST({timestamp} - {_ORIGIN} AS BIGINT) DIV {slot_seconds}")


def recent_time_slots(
    timestamp: str, slot_seconds: int, lookback_seconds: int
) -> Column:
    """Explode to one row per slot overlapping the lookback window that ends at the timestamp."""
    first_slot = time_slot(
        f"{timestamp} - INTERVAL {lookback_seconds} SECONDS", slot_seconds
    )
    return explode(sequence(first_slot, time_slot(timestamp, slot_seconds)))


def seconds_between(start: str, end: str) -> Column:
    """Return the elapsed time in fractional seconds; negative if ``end`` is before ``start``."""
    return expr(f"CAST(CAST({end} - {start} AS DECIMAL(18, 6)) AS DOUBLE)")


def to_utc_ntz(instant: str) -> Column:
    """Convert a ``timestamp_ltz`` to a ``timestamp_ntz`` in UTC."""
    return expr(f"{_UNIX_EPOCH} + INTERVAL '0.000001' SECOND * unix_micros({instant})")


def from_utc_ntz(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` in UTC to a ``timestamp_ltz``."""
    return timestamp_seconds((timestamp - expr(_UNIX_EPOCH)).cast("DECIMAL(18, 6)"))


def calendar_periods(date: str = "date") -> dict[str, Column]:
    """Return ``month`` (first day) and ``week`` (Monday) columns, for ``withColumns``."""
    return {"month": trunc(date, "month"), "week": trunc(date, "week")}


def city_time_zone(city: str, fallback: str = FALLBACK_TIME_ZONE) -> Column:
    """Return ``Australia/<city>`` if it is a valid time zone id, otherwise ``fallback``."""
    names = ", ".join(f"'{name}'" for name in AUSTRALIAN_TIME_ZONES)
    city_tz = expr(
        f"CASE WHEN {city} IN ({names}) THEN concat('Australia/', {city}) END"
    )
    return coalesce(city_tz, lit(fallback))


def to_local_time(timestamp: str, time_zone: str) -> Column:
    """Convert a UTC timestamp to local time in the zone given by the ``time_zone`` column."""
    return expr(f"convert_timezone('UTC', {time_zone}, {timestamp})")


def time_of_day(timestamp: Column) -> Column:
    """Format as ``HH:mm:ss``. ``date_format`` would shift times in the session zone's DST gap."""
    return substring(substring_index(timestamp.cast("string"), " ", -1), 1, 8)
