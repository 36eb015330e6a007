"""Channel recommendations using item-to-item collaborative filtering."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc, expr

from roamlake.functions.columns import row_count
from roamlake.operators.events import channel_members
from roamlake.operators.joins import skew_join, pair_up, repartition_by_workload
from roamlake.operators.overlap import overlapping_pairs
from roamlake.operators.ranking import top_per_group, with_rank
from roamlake.sources.publishing import write_mart
from roamlake.sources.scratch import materialize, materialize_and_measure

FIRST_DEPTH = 32

_DEPTH_GROWTH = 8
# Added to a channel's subscriber count to avoid overconfident weights for very small channels.
_SHRINKAGE = 2
# Weights are fixed-point integers so that sums do not depend on aggregation order.
_WEIGHT_SCALE = 10**9
_RANKS_PER_ARRAY = 10_000


def recommend_channels(
    events: DataFrame, cutoff: dt.date, model_path: str, count: int = 10
) -> DataFrame:
    """Recommend the top ``count`` new channels for each user who subscribed before ``cutoff``."""
    members = materialize(channel_members(events.filter(col("date") < cutoff)))
    train_channel_model(members, model_path)
    return suggest_channels(members, model_path, count)


def train_channel_model(members: DataFrame, model_path: str) -> None:
    """Write the channel neighbour and popularity tables to ``model_path``.

    Channels are neighbours if they share at least two subscribers. A neighbour's weight is the
    smoothed fraction of the channel's subscribers who also subscribe to the neighbour.
    """
    related = (
        overlapping_pairs(members.toDF("item", "owner"), min_shared=2)
        .selectExpr(
            "stack(2, owner_left, owner_right, size_left, owner_right, owner_left, size_right)"
            " AS (channel_id, related_id, audience)",
            "shared",
        )
        .withColumn(
            "weight",
            expr(f"bigint(shared / (audience + {_SHRINKAGE}) * {_WEIGHT_SCALE})"),
        )
        .select("channel_id", "related_id", "weight")
    )
    write_mart(related, f"{model_path}/related")
    channel_sizes = members.groupBy("channel_id").agg(row_count("audience"))
    write_mart(
        with_rank(channel_sizes, [desc("audience"), "channel_id"]),
        f"{model_path}/popular",
    )


def suggest_channels(members: DataFrame, model_path: str, count: int) -> DataFrame:
    """Rank channels by summed neighbour weight, padding short lists with popular channels.

    Joining every subscriber to every neighbour is too expensive for large channels. Instead,
    Fagin's threshold algorithm scans neighbours by descending weight and increases the depth only
    for users whose top ``count`` could still include an unscanned channel. Rankings and scores
    are identical to those of the full computation.
    """
    spark = members.sparkSession
    related, popular = (
        spark.read.parquet(f"{model_path}/{name}") for name in ("related", "popular")
    )
    pending = members
    depth = FIRST_DEPTH
    partial_scores = []
    while True:
        neighbours, estimated_rows = _get_top_neighbours(pending, related, depth, count)
        scan_boundaries = skew_join(
            pending, neighbours.filter(f"place > {depth}"), "channel_id"
        ).selectExpr(
            "subscriber",
            "channel_id AS cut_channel",
            "unread",
            "related_id AS first_unread",
        )
        scanned = neighbours.filter(f"place <= {depth}").drop("place")
        candidates = materialize(
            _generate_candidates(pending, scanned, popular, count, estimated_rows)
        )
        thresholds, pending_count = materialize_and_measure(
            _compute_score_thresholds(candidates, scan_boundaries, count),
            "count_if(NOT settled)",
        )
        shortlist = materialize(
            skew_join(candidates, thresholds, "subscriber", "left")
            .filter("nvl(settled, true) AND surplus + nvl(slack, 0) >= nvl(bar, 0)")
            .selectExpr(
                "subscriber",
                "channel_id",
                "weight",
                "rank",
                "surplus + slack AS at_most",
            )
        )
        partial_scores += [
            shortlist.drop("at_most"),
            _lookup_remaining_weights(shortlist, scan_boundaries, related),
        ]
        if not pending_count:
            break
        pending = materialize(
            skew_join(
                pending, thresholds.filter("NOT settled"), "subscriber", "left_semi"
            )
        )
        depth *= _DEPTH_GROWTH
    total_scores = (
        reduce(DataFrame.unionByName, partial_scores)
        .groupBy("subscriber", "channel_id")
        .agg(expr("sum(weight) AS weight"), expr("min(rank) AS rank"))
    )
    return _best(total_scores, count).selectExpr(
        "subscriber", "place", "channel_id", f"weight / {_WEIGHT_SCALE} AS score"
    )


def _best(candidates: DataFrame, count: int) -> DataFrame:
    order_by = [desc("weight"), asc_nulls_last("rank"), "channel_id"]
    return top_per_group(candidates, ["subscriber"], order_by, count)


def _get_top_neighbours(
    members: DataFrame, related: DataFrame, depth: int, count: int
) -> tuple[DataFrame, int]:
    """Return each subscribed channel's top ``depth + 1`` neighbours and a candidate row bound.

    ``unread`` is the highest weight beyond a channel's top ``depth``, or 0 if there is none.
    """
    channel_sizes = members.groupBy("channel_id").agg(row_count("audience"))
    all_neighbours = skew_join(related, channel_sizes, "channel_id", "left_semi")
    max_unscanned_weight = expr(
        f"max(if(place > {depth}, weight, 0)) OVER (PARTITION BY channel_id)"
    )
    top_neighbours = top_per_group(
        all_neighbours, ["channel_id"], [desc("weight"), "related_id"], depth + 1
    )
    neighbours = materialize(top_neighbours.withColumn("unread", max_unscanned_weight))
    neighbour_counts = neighbours.groupBy("channel_id").agg(row_count("length"))
    estimated_rows = expr(f"nvl(sum(audience * (nvl(length, 0) + {count + 2})), 0)")
    return (
        neighbours,
        channel_sizes.join(neighbour_counts, "channel_id", "left")
        .agg(estimated_rows)
        .first()[0],
    )


def _generate_candidates(
    members: DataFrame,
    neighbours: DataFrame,
    popular: DataFrame,
    count: int,
    estimated_rows: int,
) -> DataFrame:
    """Generate candidate channels for each user, excluding existing subscriptions.

    ``weight`` is the sum of the scanned weights. ``surplus`` is the total by which they exceed
    the highest unscanned weight in their respective neighbour lists.
    """
    by_similarity = pair_up(members, neighbours, ["channel_id"]).selectExpr(
        "subscriber_left AS subscriber",
        "related_id_right AS channel_id",
        "weight_right AS weight",
        "weight_right - unread_right AS surplus",
    )
    # For a user with n subscriptions, the top n + ``count`` channels include enough new ones.
    by_popularity = (
        members.groupBy("subscriber")
        .agg(expr(f"count(*) + {count} AS depth"))
        .selectExpr("*", f"explode(sequence(1, depth, {_RANKS_PER_ARRAY})) AS start")
        .selectExpr(
            "subscriber",
            f"explode(sequence(start, least(depth, start + {_RANKS_PER_ARRAY - 1}))) AS rank",
        )
        .join(popular, "rank")
        .select("subscriber", "channel_id", "rank")
    )
    candidates = by_similarity.unionByName(
        by_popularity, allowMissingColumns=True
    ).unionByName(
        members.selectExpr("subscriber", "channel_id", "true AS own"),
        allowMissingColumns=True,
    )
    sum_exprs = (
        expr(f"nvl(sum({name}), 0) AS {name}") for name in ("weight", "surplus")
    )
    return (
        repartition_by_workload(candidates, estimated_rows, "subscriber", "channel_id")
        .groupBy("subscriber", "channel_id")
        .agg(*sum_exprs, expr("min(rank) AS rank"), expr("any(own) AS own"))
        .filter("own IS NULL")
        .drop("own")
    )


def _compute_score_thresholds(
    candidates: DataFrame, scan_boundaries: DataFrame, count: int
) -> DataFrame:
    """Compute each user's score threshold and stopping condition.

    ``bar`` is the weight of the candidate ranked ``count``, and ``slack`` is the upper bound on
    unscanned weight. A non-candidate channel scores at most ``slack``, and reaches it only if its
    ID is at least every ``first_unread`` ID. A user is ``settled`` when no such channel can enter
    their top ``count``.
    """
    kth_candidate = _best(candidates, count).filter(f"place = {count}")
    upper_bounds = scan_boundaries.groupBy("subscriber").agg(
        expr("sum(unread) AS slack"), expr("max(first_unread) AS first_unread")
    )
    wins_ties = "rank IS NOT NULL OR channel_id < first_unread"
    stop_condition = (
        f"slack IS NULL OR weight > slack OR weight = slack AND ({wins_ties})"
    )
    return kth_candidate.join(upper_bounds, "subscriber", "full").selectExpr(
        "subscriber",
        "weight AS bar",
        "slack",
        f"nvl({stop_condition}, false) AS settled",
    )


def _lookup_remaining_weights(
    shortlist: DataFrame, scan_boundaries: DataFrame, related: DataFrame
) -> DataFrame:
    """Look up the unscanned neighbour weights for shortlisted candidates."""
    partially_scored = shortlist.filter("at_most > weight").select(
        "subscriber", "channel_id"
    )
    weights = related.selectExpr(
        "channel_id AS cut_channel", "related_id AS channel_id", "weight"
    )
    return (
        skew_join(
            skew_join(partially_scored, scan_boundaries, "subscriber"),
            weights,
            ["cut_channel", "channel_id"],
        )
        .filter("weight < unread OR weight = unread AND channel_id >= first_unread")
        .selectExpr("subscriber", "channel_id", "weight", "bigint(NULL) AS rank")
    )
