"""Friend recommendations for nearby users who share a channel and have never been in contact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr

from roamlake.functions.columns import row_count
from roamlake.functions.geo import km_to_metres
from roamlake.operators.events import (
    channel_members,
    latest_positions,
    subscription_positions,
)
from roamlake.operators.joins import skew_join
from roamlake.operators.overlap import with_shared_count
from roamlake.operators.proximity import distance_join
from roamlake.operators.ranking import top_per_group
from roamlake.operators.zoning import ZoneIndex
from roamlake.social.contacts import (
    PAIR_KEY,
    symmetrize_pairs,
    conversations,
    first_message_dates,
    uncontacted_pairs,
)
from roamlake.sources.scratch import materialize

MAX_DISTANCE_KM = 1.0


def friend_rule_payload() -> Column:
    """Prune the payload to the fields needed for friend recommendations."""
    return expr(
        "struct(event.user, event.subscription_channel, event.message_from, event.message_to)"
    )


def channel_matches(
    left: DataFrame,
    right: DataFrame,
    max_km: float,
    where: str = "subscriber_left < subscriber_right",
) -> DataFrame:
    """Join positions of different subscribers to the same channel that are under ``max_km`` apart.

    The subscriber columns are renamed to ``user_left`` and ``user_right``. Both inputs are read
    more than once.
    """
    return distance_join(
        left, right, max_km, on=["channel_id"], owner="subscriber", where=where
    ).withColumnsRenamed(
        {"subscriber_left": "user_left", "subscriber_right": "user_right"}
    )


def zoned_subscriptions(events: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Return the distinct subscription positions per user and channel, with their zones."""
    return zones.assign(subscription_positions(events)).drop("distance_km")


def channel_matches_with_zone(
    events: DataFrame, zones: ZoneIndex, max_km: float = MAX_DISTANCE_KM
) -> DataFrame:
    """Self-join all subscriptions with ``channel_matches``, using the left side's ``zone_id``."""
    positions = materialize(zoned_subscriptions(events, zones))
    matches = channel_matches(positions, positions, max_km)
    return matches.selectExpr(
        "channel_id", *PAIR_KEY, "distance_km", "zone_id_left AS zone_id"
    )


def closest_match(
    matches: DataFrame, keys: list[str], *aggregates: Column
) -> DataFrame:
    """Return ``closest_km`` and its ``zone_id`` per key, breaking ties by the lowest zone id."""
    return (
        matches.groupBy(*keys)
        .agg(
            *aggregates,
            expr("min(struct(distance_km AS closest_km, zone_id)) AS closest"),
        )
        .select("*", "closest.*")
        .drop("closest")
    )


def nearby_subscribers(
    events: DataFrame, zones: ZoneIndex, max_km: float = MAX_DISTANCE_KM
) -> DataFrame:
    """Return each channel's pairs who subscribed under ``max_km`` apart, regardless of time."""
    matches = channel_matches_with_zone(events, zones, max_km)
    return closest_match(matches, ["channel_id", *PAIR_KEY], row_count("matches"))


def recommended_pairs(events: DataFrame, max_km: float = MAX_DISTANCE_KM) -> DataFrame:
    """Return nearby, uncontacted co-subscriber pairs with their ``matches`` and ``closest_km``."""
    positions = materialize(subscription_positions(events))
    pairs = (
        channel_matches(positions, positions, max_km)
        .groupBy(*PAIR_KEY)
        .agg(row_count("matches"), expr("min(distance_km) AS closest_km"))
    )
    return uncontacted_pairs(pairs, events)


def ranked_friend_suggestions(
    events: DataFrame, count: int = 5, max_km: float = MAX_DISTANCE_KM
) -> DataFrame:
    """Return each user's top recommendations, by most shared channels, then shortest distance."""
    members = materialize(channel_members(events).toDF("owner", "item"))
    pairs = recommended_pairs(events, max_km).select(
        *PAIR_KEY, km_to_metres(col("closest_km")).alias("closest_m")
    )
    pairs_with_counts = with_shared_count(
        materialize(pairs), members, "shared_channels"
    )
    order_by = [desc("shared_channels"), "closest_m", "suggested_user"]
    suggestions = symmetrize_pairs(pairs_with_counts, "subscriber", "suggested_user")
    return top_per_group(suggestions, ["subscriber"], order_by, count).select(
        "subscriber", "place", "suggested_user", "shared_channels", "closest_m"
    )


def friends_by_last_position(
    events: DataFrame, zones: ZoneIndex, max_km: float = MAX_DISTANCE_KM
) -> DataFrame:
    """Recommend friends using senders' latest positions instead of their subscription positions."""
    last_positions = zones.assign(latest_positions(events)).selectExpr(
        "string(user_id) AS subscriber", "user_id", "lat", "lon", "zone_id"
    )
    positions = materialize(
        skew_join(channel_members(events), last_positions, "subscriber").selectExpr(
            "user_id AS subscriber", "channel_id", "lat", "lon", "zone_id"
        )
    )
    return (
        channel_matches(positions, positions, max_km)
        .groupBy(*PAIR_KEY)
        .agg(
            row_count("shared_channels"),
            expr("min(distance_km) AS distance_km"),
            expr("min(zone_id_left) AS zone_id"),
        )
        .join(conversations(events), PAIR_KEY, "left_anti")
    )


def recommendation_backtest(
    events: DataFrame,
    zones: ZoneIndex,
    cutoff: dt.date,
    max_km: float = MAX_DISTANCE_KM,
    band_km: float = 0.25,
) -> DataFrame:
    """Compute the conversion rate of pairs recommended from the events before ``cutoff``.

    A pair converts if its first message is on or after ``cutoff``. Results are grouped by zone and
    distance ``band`` to show whether proximity affects conversion.
    """
    past_events = events.filter(col("date") < cutoff)
    return (
        closest_match(channel_matches_with_zone(past_events, zones, max_km), PAIR_KEY)
        .join(first_message_dates(events), PAIR_KEY, "left")
        .filter(f"first_date IS NULL OR first_date >= DATE '{cutoff}'")
        .groupBy("zone_id", expr(f"int(floor(closest_km / {band_km}D)) AS band"))
        .agg(row_count("pairs"), expr("count(first_date) AS converted"))
        .withColumn("rate", expr("converted / pairs"))
    )
