"""Shortest path lengths between pairs of users in the contact graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from roamlake.operators.joins import skew_join, join_both_users
from roamlake.operators.ranking import with_rank
from roamlake.social.contacts import PAIR_KEY, mutual_contacts
from roamlake.social.matching import MAX_DISTANCE_KM, recommended_pairs
from roamlake.sources.scratch import materialize, materialize_and_measure

# Users with more contacts than this are hubs. The threshold affects performance, not results.
HUB_CONTACTS = 300

_ENDPOINT_COLS = ["near", "far"]


def recommendation_hops(
    events: DataFrame, max_hops: int = 4, max_km: float = MAX_DISTANCE_KM
) -> DataFrame:
    """Compute the shortest path length over mutual contacts for each recommended pair.

    ``hops`` is null if there is no path within ``max_hops``.
    """
    if max_hops < 1:
        raise ValueError(f"The limit must be at least one hop, not {max_hops}")
    contacts = materialize(mutual_contacts(events).toDF(*PAIR_KEY))
    # Renumber users by degree, so the endpoint with the lower id has the lower degree.
    degrees = contacts.groupBy(col("user_left").alias("user_id")).count()
    nodes = with_rank(degrees, ["count", "user_id"]).select("user_id", "rank")
    min_hub_id = 1 + degrees.filter(f"count <= {HUB_CONTACTS}").count()
    links = materialize(
        join_both_users(contacts, nodes).selectExpr(
            "rank_left AS near", "rank_right AS far"
        )
    )
    subscribers = nodes.selectExpr("string(user_id)", "rank")
    pairs = materialize(
        join_both_users(
            recommended_pairs(events, max_km), subscribers, "left"
        ).selectExpr(
            *PAIR_KEY,
            "least(rank_left, rank_right) AS near",
            "greatest(rank_left, rank_right) AS far",
        )
    )
    # A user with no contacts has a null rank, so least and greatest both return the other rank.
    distances = _shortest_path_lengths(
        pairs.filter("near != far").select(*_ENDPOINT_COLS), links, min_hub_id, max_hops
    )
    return skew_join(pairs, distances, _ENDPOINT_COLS, "left").select(*PAIR_KEY, "hops")


def _shortest_path_lengths(
    pairs: DataFrame, links: DataFrame, min_hub_id: int, max_hops: int
) -> DataFrame:
    """Return ``hops`` for each of the distinct ``pairs`` that is at most ``max_hops`` apart.

    Uses bidirectional BFS: each endpoint expands halfway and the results are joined on the middle
    node. The search stops at hubs to avoid enumerating their contacts for every pair. A shorter
    recursive search then runs between the hub and the other endpoint, deduplicated across pairs.
    """
    depths = {"near": (max_hops + 1) // 2, "far": max_hops // 2}
    reachable = {
        side: _find_reachable_nodes(pairs, side, links, min_hub_id, depths[side])
        for side in _ENDPOINT_COLS
    }
    from_near = skew_join(pairs, reachable["near"], "near")
    paths = skew_join(
        from_near, reachable["far"].toDF("far", "node", "rest"), ["far", "node"]
    )
    paths = paths.selectExpr(*_ENDPOINT_COLS, "hops + rest AS hops")
    if max_hops > 2:
        from_near, from_far = (
            skew_join(pairs, reachable[side].filter(f"node >= {min_hub_id}"), side)
            .filter(f"hops BETWEEN 1 AND {depths[side] - 1} AND node != {other_side}")
            .selectExpr(
                "struct(near, far) AS pair",
                "hops AS spent",
                f"least(node, {other_side}) AS near",
                f"greatest(node, {other_side}) AS far",
            )
            for side, other_side in (_ENDPOINT_COLS, _ENDPOINT_COLS[::-1])
        )
        hub_pairs, num_hub_pairs = materialize_and_measure(
            from_near.union(from_far), "count(*)"
        )
        if num_hub_pairs:
            hub_distances = _shortest_path_lengths(
                hub_pairs.select(*_ENDPOINT_COLS).distinct(),
                links,
                min_hub_id,
                max_hops - 1,
            )
            paths = paths.union(
                skew_join(hub_pairs, hub_distances, _ENDPOINT_COLS).selectExpr(
                    "pair.*", "spent + hops"
                )
            )
    return (
        paths.filter(f"hops <= {max_hops}")
        .groupBy(*_ENDPOINT_COLS)
        .agg(F.min("hops").alias("hops"))
    )


def _find_reachable_nodes(
    pairs: DataFrame, side: str, links: DataFrame, min_hub_id: int, max_hops: int
) -> DataFrame:
    """Run BFS up to ``max_hops`` from each distinct ``side`` endpoint, without crossing hubs."""
    visited = pairs.selectExpr(side, f"{side} AS node", "0 AS hops").distinct()
    for hops in range(max_hops):
        frontier = visited.filter(
            f"hops = {hops} AND (hops = 0 OR node < {min_hub_id})"
        )
        neighbours = skew_join(frontier, links.toDF("node", "next"), "node")
        combined = visited.union(neighbours.selectExpr(side, "next", "hops + 1"))
        visited = materialize(
            combined.groupBy(side, "node").agg(F.min("hops").alias("hops"))
        )
    return visited
