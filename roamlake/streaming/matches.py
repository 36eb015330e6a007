"""Streaming jobs that match pairs of events regardless of arrival order."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from roamlake.functions.payload import payload_fields
from roamlake.functions.times import recent_time_slots, time_slot
from roamlake.operators.events import (
    dated_subscription_positions,
    select_with_event_time,
)
from roamlake.operators.joins import skew_join, pair_up
from roamlake.operators.proximity import with_distance_km
from roamlake.social.contacts import PAIR_KEY, first_message_dates, canonical_pair
from roamlake.social.matching import (
    MAX_DISTANCE_KM,
    channel_matches,
    friend_rule_payload,
)
from roamlake.sources.logs import LogSpec
from roamlake.sources.scratch import materialize
from roamlake.streaming.feed import (
    MAX_AHEAD_DAYS,
    MAX_DELAY_DAYS,
    EventFeed,
    append_batch,
    has_plausible_time,
)
from roamlake.streaming.recent import update_and_load_state

REACTION_MATCH_SCHEMA = (
    "message_id BIGINT, sender_id BIGINT,"
    " sent_at TIMESTAMP_NTZ, reacted_at TIMESTAMP_NTZ, distance_km DOUBLE"
)
SUGGESTION_SCHEMA = (
    "user_left STRING, user_right STRING, suggested_on DATE, withdrawn_on DATE"
)


def _earliest_pair_dates(pairs: DataFrame) -> DataFrame:
    min_dates = (F.min(name).alias(name) for name in ("suggested_on", "withdrawn_on"))
    return pairs.groupBy(*PAIR_KEY).agg(*min_dates)


def _earliest_position_dates(positions: DataFrame) -> DataFrame:
    grouped = positions.groupBy("subscriber", "channel_id", "lat", "lon")
    return grouped.agg(F.min("date").alias("date"))


_PAIRS_LOG = LogSpec(SUGGESTION_SCHEMA, _earliest_pair_dates, "user_left")
_SUBSCRIPTIONS_LOG = LogSpec(
    "subscriber STRING, channel_id BIGINT, lat DOUBLE, lon DOUBLE, date DATE",
    _earliest_position_dates,
    "channel_id",
)


def stream_reaction_matches(
    spark: SparkSession, feed: EventFeed, output_path: str, max_hours: int = 24
) -> None:
    """Join each reaction to its message, if sent up to ``max_hours`` earlier, and append the match.

    A stream-stream join would keep all reactions to a viral message in one state partition.
    Instead, each batch loads recent state for its own message IDs, and hot keys are joined in
    tiles. Late rows whose matches may already have been evicted go to ``<output>.overdue``.
    """
    window_days = MAX_DELAY_DAYS + MAX_AHEAD_DAYS + math.ceil(max_hours / 24)
    message_slot = time_slot("event_time", 3600 * max_hours)
    candidate_slots = recent_time_slots(
        "event_time", 3600 * max_hours, 3600 * max_hours
    )
    within_window = f"event_time_right BETWEEN event_time_left AND event_time_left + INTERVAL {max_hours} HOURS"

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Hash the file name and row index so that duplicate rows also spread across tiles.
        batch = batch.selectExpr(
            "*", "xxhash64(_metadata.file_name, _metadata.row_index) AS copy"
        )
        incoming, state = update_and_load_state(
            feed, batch, batch_id, batch.columns, window_days, output_path
        )
        previous = skew_join(
            state, incoming.select("message_id").distinct(), "message_id", "semi"
        )
        combined = incoming.selectExpr("*", "true AS is_new").union(
            previous.selectExpr("*", "false")
        )
        messages = combined.filter("event_type = 'message'").withColumn(
            "slot", message_slot
        )
        # New reactions join to new and stored messages; stored reactions only to new messages.
        reactions = (
            combined.filter("event_type = 'reaction'")
            .withColumn(
                "is_new", expr("explode(if(is_new, array(true, false), array(true)))")
            )
            .withColumn("slot", candidate_slots)
        )
        matches = (
            pair_up(messages, reactions, ["message_id", "slot", "is_new"])
            .filter(within_window)
            .transform(
                with_distance_km, "lat_left", "lon_left", "lat_right", "lon_right"
            )
            .selectExpr(
                "message_id",
                "sender_id_left AS sender_id",
                "event_time_left AS sent_at",
                "event_time_right AS reacted_at",
                "distance_km",
            )
        )
        append_batch(matches, output_path, batch_id)

    events = feed.events(spark).filter(
        "event_type IN ('message', 'reaction') AND event.message_id IS NOT NULL"
    )
    columns = [
        "event_type",
        *payload_fields("message_id", "sender_id"),
        "lat",
        "lon",
        "date",
    ]
    valid_events = select_with_event_time(events, *columns).filter(has_plausible_time())
    feed.run("matches", valid_events, process_batch)


def stream_friend_suggestions(
    spark: SparkSession,
    feed: EventFeed,
    table_path: str,
    max_km: float = MAX_DISTANCE_KM,
) -> None:
    """Suggest user pairs with matching subscriptions, and withdraw a pair on its first message.

    Each batch is joined to the subscription history of its channels, and appends its matches and
    contacts to the table. Read the table with ``read_friend_suggestions``.
    """
    history_path = feed.state_path("subscriptions")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        incoming = materialize(dated_subscription_positions(batch))
        history = feed.open_log(spark, _SUBSCRIPTIONS_LOG, history_path, batch_id)
        previous = skew_join(
            history, incoming.select("channel_id").distinct(), "channel_id", "semi"
        )
        matches = (
            channel_matches(
                previous.unionByName(incoming), incoming, max_km, where="true"
            )
            .groupBy(*canonical_pair("user_left", "user_right"))
            .agg(expr("min(greatest(date_left, date_right)) AS suggested_on"))
        )
        withdrawals = first_message_dates(batch).toDF(*PAIR_KEY, "withdrawn_on")
        feed.open_log(spark, _PAIRS_LOG, table_path, batch_id)
        _PAIRS_LOG.append(
            matches.unionByName(withdrawals, allowMissingColumns=True), table_path
        )
        _SUBSCRIPTIONS_LOG.append(incoming, history_path)

    events = feed.events(spark).filter("event_type IN ('message', 'subscription')")
    feed.run(
        "suggestions", events.withColumn("event", friend_rule_payload()), process_batch
    )


def read_friend_suggestions(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the suggestions, excluding pairs in contact on or before their first match date."""
    pairs = _PAIRS_LOG.read(spark, table_path).filter("suggested_on IS NOT NULL")
    return pairs.filter("suggested_on < withdrawn_on OR withdrawn_on IS NULL")
