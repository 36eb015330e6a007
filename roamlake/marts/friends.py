"""The friend mart: nearby subscribers to the same channel who have never messaged each other."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_date, lit

from roamlake.functions.payload import digest
from roamlake.functions.times import time_of_day, to_local_time
from roamlake.operators.events import (
    filter_geolocated_events,
    last_message_time,
    payload_id_fields,
)
from roamlake.operators.joins import attach_user_attributes, skew_join
from roamlake.operators.repeats import split_duplicate_candidates
from roamlake.operators.zoning import ZoneIndex, closest_per_key
from roamlake.social.contacts import PAIR_KEY, first_message_dates, uncontacted_pairs
from roamlake.social.matching import (
    MAX_DISTANCE_KM,
    closest_match,
    friend_rule_payload,
    channel_matches_with_zone,
)
from roamlake.sources.scratch import materialize

FRIEND_FIELDS = (
    "user",
    "subscription_channel",
    "message_from",
    "message_to",
    "datetime",
)


def friend_mart(
    events: DataFrame,
    zones: ZoneIndex,
    max_km: float = MAX_DISTANCE_KM,
    run_date: dt.date | None = None,
    distinct_pairs: bool = True,
    located_contacts_only: bool = False,
    one_per_payload: bool = False,
    localize: bool = True,
) -> DataFrame:
    """Return one row per recommended pair, with the left user's zone at their closest match.

    The last four options reproduce the output of the mart's first version.
    ``distinct_pairs=False`` emits one row per match. ``located_contacts_only`` ignores messages
    without a valid position. ``one_per_payload`` deduplicates events by payload, keeping the one
    closest to a city. ``localize=False`` leaves ``local_time`` in UTC.
    """
    located = (
        _deduplicate_located_events(events, zones)
        if one_per_payload
        else filter_geolocated_events(events)
    )
    matches = channel_matches_with_zone(located, zones, max_km)
    messages = located if located_contacts_only else events
    if distinct_pairs:
        recommendations = uncontacted_pairs(closest_match(matches, PAIR_KEY), messages)
    else:
        # A single pair may account for most of the matches, so the join must handle skewed keys.
        recommendations = skew_join(
            matches, first_message_dates(messages), PAIR_KEY, "left_anti"
        )
    return add_recommendation_timestamps(
        recommendations, last_message_time(events), zones, run_date, localize
    )


def add_recommendation_timestamps(
    pairs: DataFrame,
    last_messages: DataFrame,
    zones: ZoneIndex,
    run_date: dt.date | None = None,
    localize: bool = True,
) -> DataFrame:
    """Add the run date (today by default) and the time of day of the left user's last message."""
    message_times = last_messages.selectExpr(
        "string(user_id) AS user_left", "last_message_at"
    )
    enriched = attach_user_attributes(
        pairs.select(*PAIR_KEY, "zone_id"), [message_times], "user_left"
    )
    display_time = (
        to_local_time("last_message_at", "tz") if localize else col("last_message_at")
    )
    return zones.describe(enriched, tz="tz").select(
        *PAIR_KEY,
        (lit(run_date) if run_date else current_date()).alias("processed_dttm"),
        "zone_id",
        time_of_day(display_time).alias("local_time"),
    )


def _deduplicate_located_events(events: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Deduplicate geolocated events by payload, pruning it to the fields the friend rule reads."""
    user_events = events.filter(
        "event.user IS NOT NULL OR event.message_to IS NOT NULL"
    )
    unique, candidates = split_duplicate_candidates(
        filter_geolocated_events(user_events), *payload_id_fields(events)
    )
    hashed = candidates.withColumns(
        {"digest": digest("event"), "event": friend_rule_payload()}
    )
    deduplicated = closest_per_key(
        hashed, zones, "digest", ["lat", "lon", "event_type"]
    )
    columns = ("event", "event_type", "lat", "lon", "date")
    unique_pruned = unique.withColumn("event", friend_rule_payload())
    return materialize(
        unique_pruned.select(*columns).union(deduplicated.select(*columns))
    )
