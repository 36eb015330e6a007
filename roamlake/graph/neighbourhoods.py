"""Density-based user clustering with exact grid-based DBSCAN (after Gan and Tao, 2015).

Space is divided into cubes small enough that any two users in the same cube are neighbours. All
users in a dense cube are therefore core users with no distance checks, and clustering runs on cubes
instead of users. This avoids enumerating all neighbour pairs in dense regions.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, floor, struct

from roamlake.functions.columns import row_count
from roamlake.functions.geo import km_to_unit_chord, unit_vector
from roamlake.operators.components import connected_components
from roamlake.operators.events import latest_positions
from roamlake.operators.joins import skew_join, pair_up
from roamlake.operators.proximity import distance_join
from roamlake.sources.scratch import materialize

_AXES = "xyz"
_CUBE_PAIR = ["cube_id_left", "cube_id_right"]


def user_neighbourhoods(
    events: DataFrame, radius_km: float = 1.0, min_users: int = 5
) -> DataFrame:
    """Cluster senders by their latest positions using DBSCAN."""
    return density_clusters(latest_positions(events), radius_km, min_users)


def density_clusters(
    positions: DataFrame, radius_km: float, min_users: int
) -> DataFrame:
    """Assign each user a ``role`` (core, border or noise) and ``cluster_id`` (lowest core user id).

    A core user has at least ``min_users`` users closer than ``radius_km``, including themselves. A
    border user is a non-core neighbour of a core user, and takes the lowest neighbouring cluster id.
    """
    cube_size = 0.999999 * km_to_unit_chord(radius_km) / math.sqrt(3)
    cube = struct(*(floor(col(axis) / cube_size).alias(axis) for axis in _AXES))
    vectors = positions.select("user_id", "lat", "lon").withColumns(unit_vector())
    users = _with_core_flag(
        materialize(vectors.withColumn("cube", cube)), radius_km, min_users
    )
    core = users.filter("is_core")
    non_core = users.filter("NOT is_core")
    core_labels = materialize(
        skew_join(core, _cluster_core_cubes(core, radius_km), "cube").select(
            "user_id", "lat", "lon", "cluster_id"
        )
    )
    border_labels = (
        distance_join(core_labels, non_core, radius_km)
        .groupBy(col("user_id_right").alias("user_id"))
        .agg(expr("min(cluster_id_left) AS cluster_id"))
    )
    return core_labels.selectExpr("user_id", "'core' AS role", "cluster_id").union(
        non_core.join(border_labels, "user_id", "left").selectExpr(
            "user_id", "if(cluster_id IS NULL, 'noise', 'border')", "cluster_id"
        )
    )


def _with_core_flag(users: DataFrame, radius_km: float, min_users: int) -> DataFrame:
    """Add ``is_core``, counting neighbours only for users in sparse cubes to bound join fan-out."""
    sparse_cubes = users.groupBy("cube").count().filter(f"count < {min_users}")
    sparse_users = materialize(skew_join(users, sparse_cubes, "cube", "left_semi"))
    neighbour_counts = (
        distance_join(users.select("user_id", "lat", "lon"), sparse_users, radius_km)
        .groupBy(col("user_id_right").alias("user_id"))
        .agg(row_count("neighbours"))
    )
    is_core = f"neighbours IS NULL OR neighbours >= {min_users} AS is_core"
    return materialize(
        users.join(neighbour_counts, "user_id", "left").selectExpr(
            *users.columns, is_core
        )
    )


def _cluster_core_cubes(core: DataFrame, radius_km: float) -> DataFrame:
    """Return the ``cluster_id`` of each ``cube`` that contains core users.

    Two cubes are connected if a core user in one is a neighbour of a core user in the other. Most
    pairs are pruned by bounding box or confirmed by their extreme points; only the remaining pairs
    are compared exhaustively.
    """
    chord = km_to_unit_chord(radius_km)

    def within_radius(box_a: str, box_b: str) -> str:
        gaps = (
            f"greatest(0D, {box_a}.min_{axis} - {box_b}.max_{axis},"
            f" {box_b}.min_{axis} - {box_a}.max_{axis})"
            for axis in _AXES
        )
        return f"{' + '.join(f'pow({gap}, 2)' for gap in gaps)} < {chord**2!r}D"

    bounds = [(agg, axis) for agg in ("min", "max") for axis in _AXES]
    point = f"struct({', '.join(f'{axis} AS {agg}_{axis}' for agg, axis in bounds)})"
    box = (
        f"struct({', '.join(f'{agg}({axis}) AS {agg}_{axis}' for agg, axis in bounds)})"
    )
    extreme_points = ", ".join(f"{agg}_by({point}, {axis})" for agg, axis in bounds)
    cubes = materialize(
        core.groupBy("cube").agg(
            expr("min(user_id) AS cube_id"),
            expr("min_by(lat, user_id) AS lat"),
            expr("min_by(lon, user_id) AS lon"),
            expr(f"{box} AS box"),
            expr(f"array_distinct(array({extreme_points})) AS outermost"),
        )
    )
    is_candidate = (
        f"cube_id_left <= cube_id_right AND {within_radius('box_left', 'box_right')}"
    )
    has_close_extremes = f"exists(outermost_left, a -> exists(outermost_right, b -> {within_radius('a', 'b')}))"
    candidates = materialize(
        distance_join(cubes, cubes, 3 * radius_km, where=is_candidate).selectExpr(
            *_CUBE_PAIR,
            "cube_left",
            "cube_right",
            "box_left",
            "box_right",
            f"{has_close_extremes} AS proven",
        )
    )

    def get_candidate_points(side: str, other_side: str) -> DataFrame:
        return (
            core.selectExpr(f"cube AS cube_{side}", f"{point} AS point")
            .distinct()
            .join(candidates.filter("NOT proven"), f"cube_{side}")
            .filter(within_radius("point", f"box_{other_side}"))
            .select(*_CUBE_PAIR, "point")
        )

    point_pairs = pair_up(
        get_candidate_points("left", "right"),
        get_candidate_points("right", "left"),
        _CUBE_PAIR,
    )
    confirmed = (
        point_pairs.filter(within_radius("point_left", "point_right"))
        .select(*_CUBE_PAIR)
        .distinct()
    )
    components = connected_components(
        candidates.filter("proven").select(*_CUBE_PAIR).union(confirmed)
    )
    clusters = components.selectExpr("node AS cube_id", "component_id AS cluster_id")
    return cubes.join(clusters, "cube_id").select("cube", "cluster_id")
