"""Expressions over the nested ``event`` payload."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from roamlake.functions.times import parse_time

EVENT_TYPES = ("message", "reaction", "subscription")

_TIME_TEXT_SQL = "coalesce(event.datetime, event.message_ts)"
# Optional top-level column holding the precomputed timestamp string; see ``read_events``.
PRECOMPUTED_TIME_TEXT_COL = "_time_text"

# Flattened column name -> source expression in the payload.
_FLAT_FIELDS = {
    "message_id": "event.message_id",
    "sender_id": "event.message_from",
    "recipient_id": "event.message_to",
    "reactor_id": "event.reaction_from",
    "subscriber": "event.user",
    "channel_id": "event.subscription_channel",
    "time_text": _TIME_TEXT_SQL,
}


def payload_fields(*names: str) -> list[Column]:
    """Return payload fields aliased to the flattened names used throughout the library."""
    return [expr(f"{_FLAT_FIELDS[name]} AS {name}") for name in names]


def time_text_expr(events: DataFrame) -> str:
    """Return the SQL expression for the timestamp string, preferring the precomputed column."""
    return (
        PRECOMPUTED_TIME_TEXT_COL
        if PRECOMPUTED_TIME_TEXT_COL in events.columns
        else _TIME_TEXT_SQL
    )


def event_time() -> Column:
    """Parse ``datetime``, or ``message_ts`` if it is null. Return null if parsing fails."""
    return parse_time(_TIME_TEXT_SQL)


def digest(*columns: str) -> Column:
    """Hash the columns with SHA-256 so events can be compared without shuffling their text.

    Nulls hash equally, and differ from both an empty string and a payload with all-null fields.
    """
    # Adding zero normalizes -0.0 to 0.0; they are the same coordinate but serialize differently.
    values = (
        f"{name} + 0D AS {name}" if name in ("lat", "lon") else name for name in columns
    )
    return expr(f"unhex(sha2(to_json(struct({', '.join(values)})), 256))")


def type_counts(alias_format: str = "{}s") -> list[Column]:
    """Return aggregates that count messages, reactions and subscriptions."""
    return [
        expr(f"count_if(event_type = '{event_type}')").alias(
            alias_format.format(event_type)
        )
        for event_type in EVENT_TYPES
    ]
