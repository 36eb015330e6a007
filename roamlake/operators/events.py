"""Base views of the nested event table, used as job inputs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnull,
    monotonically_increasing_id,
    struct,
    when,
)

from roamlake.functions.columns import prevent_filter_pushdown, row_count
from roamlake.functions.geo import is_valid_position
from roamlake.functions.payload import (
    PRECOMPUTED_TIME_TEXT_COL,
    digest,
    event_time,
    payload_fields,
    time_text_expr,
)
from roamlake.functions.times import calendar_periods, parse_minute, parse_time
from roamlake.operators.repeats import split_duplicate_candidates

_PLAIN_COLUMNS = ("date", "event_type", "lat", "lon")
_ID_FIELDS = (
    "message_id",
    "message_from",
    "reaction_from",
    "user",
    "subscription_channel",
)

TimeParser = Callable[[str], Column]


def with_calendar_periods(rows: DataFrame, date: str = "date") -> DataFrame:
    """Add ``month`` (first day of the month) and ``week`` (Monday) from the ``date`` column."""
    return rows.withColumns(calendar_periods(date))


def flatten_events(events: DataFrame) -> DataFrame:
    """Flatten each event into a typed row. Unparseable times and invalid positions become null.

    ``month`` and ``week`` are derived from the staging date, not the event time.
    """
    has_valid_position = is_valid_position()
    return with_calendar_periods(events).select(
        "date",
        "month",
        "week",
        "event_type",
        event_time().alias("event_time"),
        *payload_fields(
            "message_id", "sender_id", "recipient_id", "subscriber", "channel_id"
        ),
        when(has_valid_position, col("lat")).alias("lat"),
        when(has_valid_position, col("lon")).alias("lon"),
    )


def with_event_id(events: DataFrame) -> DataFrame:
    """Add a unique, non-negative ``event_id`` without a shuffle, unless the column exists.

    Apply this directly to a file scan so that retried tasks assign the same IDs to the same rows.
    """
    if "event_id" in events.columns:
        return events
    return events.withColumn("event_id", monotonically_increasing_id())


def payload_id_fields(events: DataFrame) -> list[str]:
    """Return the ID fields in the payload schema, which cheaply distinguish nearly all payloads."""
    available_fields = events.schema["event"].dataType.names
    return [f"event.{name}" for name in _ID_FIELDS if name in available_fields]


def filter_geolocated_events(events: DataFrame) -> DataFrame:
    """Return the events with a valid position."""
    return events.filter(is_valid_position())


def located_activity(events: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``date``, ``event_type``, ``sender_id``, ``lat`` and ``lon`` of geolocated events."""
    return filter_geolocated_events(events).select(
        "date", "event_type", *payload_fields("sender_id"), "lat", "lon", *extra_cols
    )


def distinct_activity(events: DataFrame) -> DataFrame:
    """Return ``located_activity`` after deduplicating events that are equal in every column.

    Only events that match another on date, type, position and IDs are fully hashed and shuffled.
    """
    unique_events, duplicate_candidates = _split_duplicate_candidates(events)
    return unique_events.union(duplicate_candidates.distinct().drop("digest"))


def weighted_activity(events: DataFrame) -> DataFrame:
    """Return ``located_activity`` with a ``weight`` summing to the ``distinct_activity`` count.

    Every event has weight 1, and each group of n duplicates adds a correction row with weight
    1 - n. This avoids rescanning the payload just to find the events without duplicates.
    """
    _, duplicate_candidates = _split_duplicate_candidates(events)
    corrections = duplicate_candidates.groupBy(*duplicate_candidates.columns).agg(
        expr("1 - count(*) AS weight")
    )
    all_activity = located_activity(events, expr("1L AS weight"))
    return all_activity.union(corrections.filter("weight < 0").drop("digest"))


def _split_duplicate_candidates(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``located_activity`` into unique events and possible duplicates with a ``digest``."""
    events = events.drop(PRECOMPUTED_TIME_TEXT_COL)
    digest_cols = (f"`{name}`" for name in events.columns if name not in _PLAIN_COLUMNS)
    key_cols = (*_PLAIN_COLUMNS, *payload_id_fields(events))
    unique_events, duplicate_candidates = split_duplicate_candidates(
        filter_geolocated_events(events), *key_cols
    )
    return located_activity(unique_events), located_activity(
        duplicate_candidates, digest(*digest_cols).alias("digest")
    )


def dedupe_events(events: DataFrame) -> DataFrame:
    """Deduplicate events by payload and count each payload's ``deliveries``.

    Prefer the delivery with a valid position, then the one with the earliest date.
    """
    payload_cols = ["message_id", "sender_id", "subscriber", "channel_id", "time_text"]
    deliveries = events.filter("event IS NOT NULL").select(
        digest("event").alias("digest"),
        *payload_fields(*payload_cols),
        struct(
            (~is_valid_position().eqNullSafe(True)).alias("unlocated"),
            "date",
            isnull("lat").alias("no_lat"),
            "lat",
            isnull("lon").alias("no_lon"),
            "lon",
            isnull("event_type").alias("no_type"),
            "event_type",
        ).alias("delivery"),
    )
    return (
        deliveries.groupBy("digest", *payload_cols)
        .agg(F.min("delivery").alias("best"), row_count("deliveries"))
        .select(
            *payload_cols,
            "best.date",
            "best.event_type",
            "best.lat",
            "best.lon",
            "deliveries",
        )
    )


def select_with_event_time(
    events: DataFrame, *columns: Column | str, parse: TimeParser = parse_time
) -> DataFrame:
    """Select ``columns`` and ``event_time``, dropping events whose time cannot be parsed."""
    return (
        events.select(*columns, expr(f"{time_text_expr(events)} AS time_text"))
        .withColumn("event_time", prevent_filter_pushdown(parse("time_text")))
        .filter("event_time IS NOT NULL")
        .drop("time_text")
    )


def user_positions(
    events: DataFrame, *extra_cols: Column | str, parse: TimeParser = parse_time
) -> DataFrame:
    """Select ``user_id``, ``lat``, ``lon`` and ``event_time`` from events that have all four.

    ``user_id`` is the sender, regardless of event type.
    """
    sent_events = filter_geolocated_events(events).filter(
        "event.message_from IS NOT NULL"
    )
    return select_with_event_time(
        sent_events,
        expr("event.message_from AS user_id"),
        "lat",
        "lon",
        *extra_cols,
        parse=parse,
    )


def user_positions_by_minute(events: DataFrame) -> DataFrame:
    """Return ``user_positions`` with the time truncated to the minute as ``seen_at``."""
    positions = user_positions(events, parse=parse_minute)
    return positions.selectExpr("user_id", "event_time AS seen_at", "lat", "lon")


def message_positions(events: DataFrame) -> DataFrame:
    """Return the distinct positions per sender and minute."""
    return user_positions_by_minute(events).distinct()


def recency_sort_key() -> Column:
    """Return a sort key whose maximum is the latest position, with ties going to lowest lat/lon."""
    return expr("struct(event_time, -lat AS south, -lon AS west)")


def latest_positions(events: DataFrame) -> DataFrame:
    """Return each sender's latest position as ``user_id``, ``seen_at``, ``lat`` and ``lon``."""
    return (
        user_positions(events)
        .groupBy("user_id")
        .agg(F.max(recency_sort_key()).alias("latest"))
        .selectExpr(
            "user_id",
            "latest.event_time AS seen_at",
            "-latest.south AS lat",
            "-latest.west AS lon",
        )
    )


def last_message_time(events: DataFrame) -> DataFrame:
    """Return each sender's latest parseable message ``datetime`` as ``last_message_at``.

    There is no fallback to ``message_ts``, and a position is not required.
    """
    return (
        events.filter("event_type = 'message'")
        .filter("event.message_from IS NOT NULL AND event.datetime IS NOT NULL")
        .groupBy(expr("event.message_from AS user_id"))
        .agg(F.max(parse_time("event.datetime")).alias("last_message_at"))
        .filter("last_message_at IS NOT NULL")
    )


def extract_subscriptions(events: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``subscriber`` and ``channel_id`` from subscription events where both are non-null."""
    return (
        events.filter("event_type = 'subscription'")
        .filter("event.user IS NOT NULL AND event.subscription_channel IS NOT NULL")
        .select(*payload_fields("subscriber", "channel_id"), *extra_cols)
    )


def channel_members(events: DataFrame) -> DataFrame:
    """Return the distinct (``subscriber``, ``channel_id``) pairs, regardless of position."""
    return extract_subscriptions(events).distinct()


def subscription_positions(events: DataFrame) -> DataFrame:
    """Return the distinct subscription positions (``lat``, ``lon``) per user and channel."""
    return extract_subscriptions(
        filter_geolocated_events(events), "lat", "lon"
    ).distinct()


def dated_subscription_positions(events: DataFrame) -> DataFrame:
    """Return ``subscription_positions`` with the earliest staging ``date`` of each row."""
    return (
        extract_subscriptions(filter_geolocated_events(events), "lat", "lon", "date")
        .groupBy("subscriber", "channel_id", "lat", "lon")
        .agg(expr("min(date) AS date"))
    )
