"""Exact k-nearest-neighbour search with no distance limit, for densities that vary a millionfold.

Any ``k`` other users give an upper bound on the distance to a user's nearest neighbours. Adjacent
users on a Z-order curve provide the initial search radius. Consecutive users on that curve are
grouped into a tree of bounding boxes. Each query descends into the boxes within its radius and
shrinks the radius at each level, so a remote user is compared with only the near edge of a dense city.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    sin,
    sort_array,
    spark_partition_id,
    struct,
)

from roamlake.functions.geo import (
    EARTH_RADIUS_KM,
    MAX_EARTH_DISTANCE_KM,
    distance_km,
    unit_vector,
    km_to_metres,
    z_order,
)
from roamlake.operators.joins import skew_join
from roamlake.operators.ranking import top_per_group, with_rank
from roamlake.sources.scratch import materialize, materialize_and_measure

BOX_SIZE = 32

_POSITION_COLUMNS = ["lat", "lon"]
# Search radii are chord lengths on the unit sphere. Distances up to a metre apart can tie.
_CHORD_TIE_TOLERANCE = 0.0011 / EARTH_RADIUS_KM


def nearest_neighbours(positions: DataFrame, k: int) -> DataFrame:
    """Return each user's ``k`` nearest neighbours, given one position per user.

    The result has ``user_id``, ``place``, ``neighbour_id`` and ``distance_m``. Distances are
    compared in whole metres, and ties go to the lowest ID. The search runs once per distinct
    position, and only the ``k + 1`` lowest IDs at each position are candidates.
    """
    positions = materialize(positions.select("user_id", *_POSITION_COLUMNS))
    eligible_df = top_per_group(positions, _POSITION_COLUMNS, ["user_id"], k + 1)
    with_radius_df, num_users = materialize_and_measure(
        _with_search_radius(eligible_df, k), "count(*)"
    )
    candidates_df = _find_candidate_neighbours(
        with_rank(with_radius_df, ["curve", "user_id"]), num_users, k
    ).select(
        *_POSITION_COLUMNS,
        col("other.user_id").alias("neighbour_id"),
        km_to_metres(distance_km("lat", "lon", "other.lat", "other.lon")).alias(
            "distance_m"
        ),
    )
    sort_columns = ["distance_m", "neighbour_id"]
    neighbours_df = (
        top_per_group(candidates_df, _POSITION_COLUMNS, sort_columns, k + 1)
        .groupBy(*_POSITION_COLUMNS)
        .agg(sort_array(collect_list(struct(*sort_columns))).alias("closest"))
    )
    nearest_excluding_self = (
        f"slice(filter(closest, other -> other.neighbour_id != user_id), 1, {k})"
    )
    return (
        skew_join(positions, neighbours_df, _POSITION_COLUMNS)
        .selectExpr(
            "user_id", f"posexplode({nearest_excluding_self}) AS (index, other)"
        )
        .selectExpr(
            "user_id", "index + 1 AS place", "other.neighbour_id", "other.distance_m"
        )
    )


def _find_candidate_neighbours(
    users_df: DataFrame, num_users: int, k: int
) -> DataFrame:
    """Pair each distinct position with every ``other`` user who may be a nearest neighbour."""
    users_df = users_df.withColumns(unit_vector())
    bbox_columns = {
        f"{bound}_{axis}": (bound, axis) for bound in ("min", "max") for axis in "xyz"
    }
    points_df = boxes_df = users_df.selectExpr(
        f"(rank - 1) div {BOX_SIZE} AS parent",
        "struct(user_id, lat, lon) AS other",
        "1 AS users",
        *(f"{axis} AS {name}" for name, (_, axis) in bbox_columns.items()),
    )
    bbox_aggs = [
        expr(f"{bound}({name}) AS {name}") for name, (bound, _) in bbox_columns.items()
    ]
    levels = []
    while num_users > BOX_SIZE ** (len(levels) + 1):
        boxes_df = materialize(
            boxes_df.groupBy(col("parent").alias("box"))
            .agg(F.sum("users").alias("users"), *bbox_aggs)
            .withColumn("parent", expr(f"box div {BOX_SIZE}"))
        )
        levels.append(boxes_df)

    def chord_length_sql(delta_template: str) -> str:
        return f"sqrt({' + '.join(f'pow({delta_template.format(axis)}, 2)' for axis in 'xyz')})"

    within_radius = (
        f"{chord_length_sql('greatest(min_{0} - {0}, {0} - max_{0}, 0)')} <= reach"
    )
    covering_radius = f"{chord_length_sql('greatest({0} - min_{0}, max_{0} - {0})')} + {_CHORD_TIE_TOLERANCE!r}D"
    min_covering_radius = (
        f"min(if(users > {k}, {covering_radius}, NULL)) OVER (PARTITION BY lat, lon)"
    )
    query_columns = [*_POSITION_COLUMNS, *"xyz", "reach"]
    root_expr = f"(rank - 1) div {BOX_SIZE ** (len(levels) + 1)} AS parent"
    queries_df = users_df.filter("place = 1").selectExpr(*query_columns, root_expr)
    for boxes_df in reversed(levels):
        queries_df = materialize(
            skew_join(queries_df, boxes_df, "parent")
            .filter(within_radius)
            .withColumn("reach", expr(f"least(reach, {min_covering_radius})"))
            .filter(within_radius)
            .selectExpr(*query_columns, "box AS parent")
        )
    return skew_join(queries_df, points_df, "parent").filter(within_radius)


def _with_search_radius(users_df: DataFrame, k: int) -> DataFrame:
    """Add the Z-order value (``curve``) and a search radius (``reach``) covering ``k`` other users."""
    curve_window = "OVER (PARTITION BY stretch ORDER BY curve, user_id)"
    adjacent_positions = {
        f"{window_fn}_{offset}": expr(
            f"{window_fn}(struct(lat, lon), {offset}) {curve_window}"
        )
        for window_fn in ("lag", "lead")
        for offset in range(1, k + 1)
    }
    distances = [
        coalesce(
            distance_km("lat", "lon", f"{name}.lat", f"{name}.lon"),
            lit(MAX_EARTH_DISTANCE_KM),
        )
        for name in adjacent_positions
    ]
    bound_km = sort_array(array(*distances))[k - 1]
    search_radius = 2 * sin(bound_km / (2 * EARTH_RADIUS_KM)) + _CHORD_TIE_TOLERANCE
    return (
        users_df.withColumn("curve", z_order())
        .repartitionByRange("curve", "user_id")
        .withColumn("stretch", spark_partition_id())
        .withColumns(adjacent_positions)
        .select(*users_df.columns, "curve", search_radius.alias("reach"))
    )
