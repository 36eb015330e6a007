"""Subscription overlap between users and between channels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from roamlake.operators.events import channel_members
from roamlake.operators.overlap import overlapping_pairs
from roamlake.operators.ranking import top_per_group
from roamlake.social.contacts import PAIR_KEY


def co_subscribers(events: DataFrame, min_shared: int = 2) -> DataFrame:
    """Return the pairs of users with at least ``min_shared`` channels in common."""
    members = channel_members(events).toDF("owner", "item")
    return (
        overlapping_pairs(members, min_shared, expr("min(item) AS first_channel"))
        .select("owner_left", "owner_right", "shared", "first_channel")
        .toDF(*PAIR_KEY, "shared_channels", "first_channel")
    )


def channel_overlap(
    events: DataFrame, count: int = 10, min_shared: int = 2
) -> DataFrame:
    """Return the top ``count`` similar channels per channel, by Jaccard index of subscribers."""
    members = channel_members(events).toDF("item", "owner")
    similarities = overlapping_pairs(members, min_shared).selectExpr(
        "stack(2, owner_left, owner_right, owner_right, owner_left) AS (channel_id, other_channel)",
        "shared AS shared_users",
        "shared / (size_left + size_right - shared) AS jaccard",
    )
    top_matches = top_per_group(
        similarities, ["channel_id"], [desc("jaccard"), "other_channel"], count
    )
    return top_matches.select(
        "channel_id", "place", "other_channel", "shared_users", "jaccard"
    )
