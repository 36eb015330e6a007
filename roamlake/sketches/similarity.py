"""Set similarity join on subscriptions, using each user's rarest channels as a short signature."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roamlake.functions.columns import row_count
from roamlake.operators.events import channel_members
from roamlake.operators.joins import skew_join
from roamlake.operators.overlap import overlapping_pairs, with_shared_count
from roamlake.social.contacts import PAIR_KEY
from roamlake.sources.scratch import materialize

# Above this limit, a user's signature includes all their channels, so no task has to sort them.
MAX_RANKED_CHANNELS = 10_000

# Floating-point tolerance, so ceil() does not push a product such as 0.1 * 30 to the next integer.
_EPSILON = 1e-9


def approx_similar_subscribers(
    events: DataFrame, min_jaccard: float = 0.5, min_channels: int = 3
) -> DataFrame:
    """Find user pairs whose channel sets have a Jaccard index of at least ``min_jaccard``.

    Users with fewer than ``min_channels`` channels are excluded. If two users share k channels, at
    least two of them remain in both signatures after each user's k - 2 most popular channels are
    dropped (prefix filtering; Wang, Li and Feng, 2012). Only users with that signature overlap are
    compared, which prunes candidates from large channels without false negatives.
    """
    if not 0 < min_jaccard <= 1:
        raise ValueError(
            f"The Jaccard limit must be above 0 and at most 1, not {min_jaccard}"
        )
    min_overlap = max(
        1, math.ceil(2 * min_channels * min_jaccard / (1 + min_jaccard) - _EPSILON)
    )
    min_signature_overlap = min(2, min_overlap)
    members = materialize(channel_members(events).toDF("owner", "item"))
    channel_counts = (
        members.groupBy("owner")
        .agg(row_count("size"))
        .filter(f"size >= {min_channels}")
    )
    subscriber_counts = members.groupBy("item").agg(row_count("audience"))
    popularity_rank = (
        f"row_number() OVER (PARTITION BY owner, if(size > {MAX_RANKED_CHANNELS}, item, NULL)"
        " ORDER BY audience DESC, item)"
    )
    required_overlap = (
        f"greatest({min_overlap}, ceil(size * {min_jaccard}D - {_EPSILON}))"
    )
    signatures = materialize(
        skew_join(
            skew_join(members, channel_counts, "owner"), subscriber_counts, "item"
        )
        .withColumn("rank", expr(popularity_rank))
        .filter(
            f"size > {MAX_RANKED_CHANNELS} OR rank > {required_overlap} - {min_signature_overlap}"
        )
        .selectExpr("struct(owner AS name, size) AS owner", "item")
    )
    size_columns = "owner_left.size, owner_right.size"
    size_filter = f"least({size_columns}) / greatest({size_columns}) >= {min_jaccard}D"
    candidates = overlapping_pairs(
        signatures, min_signature_overlap, where=size_filter
    ).selectExpr(
        "owner_left.name AS user_left",
        "owner_right.name AS user_right",
        "owner_left.size + owner_right.size AS sizes",
    )
    return (
        with_shared_count(materialize(candidates), members, "shared_channels")
        .withColumn("jaccard", expr("shared_channels / (sizes - shared_channels)"))
        .filter(f"jaccard >= {min_jaccard}D")
        .select(*PAIR_KEY, "shared_channels", "jaccard")
    )
