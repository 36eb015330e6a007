"""Point-to-zone assignment. Each zone is the Voronoi cell of its centre."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    pandas_udf,
    sin,
    sqrt,
)

from roamlake.functions.columns import prevent_filter_pushdown
from roamlake.functions.geo import (
    EARTH_RADIUS_KM,
    KM_PER_DEGREE,
    MAX_EARTH_DISTANCE_KM,
    distance_km,
    round_half_up,
    unit_vector,
)
from roamlake.functions.kernels import FLOAT_TOLERANCE, nearest_centres, unit_vectors
from roamlake.operators.joins import skew_join
from roamlake.operators.proximity import (
    CELL_KEY,
    distance_join,
    with_cell,
    explode_cells_in_radius,
)
from roamlake.operators.ranking import first_per_group
from roamlake.sources.scratch import materialize, materialize_and_measure

# Above this limit, the generated method is too large for the JVM to JIT-compile.
MAX_INLINE_ZONES = 30
MAX_BROADCAST_ZONES = 200_000

_INITIAL_RADIUS_KM = 0.25
_RADIUS_GROWTH_FACTOR = 8


class ZoneIndex:
    """A zone table (``zone_id``, ``lat``, ``lon``, ...) prepared for spatial lookups.

    The table size is checked once and determines the lookup strategy. Up to ``MAX_INLINE_ZONES``
    centres are inlined in a generated expression, and up to ``MAX_BROADCAST_ZONES`` are broadcast
    and searched in batches. Neither strategy shuffles the points. Larger tables use a grid join.
    All three treat distances within floating-point tolerance (a few nanometres) as ties.
    """

    def __init__(self, zones: DataFrame) -> None:
        arrow_table = zones.limit(MAX_BROADCAST_ZONES + 1).toArrow()
        self.is_small = arrow_table.num_rows <= MAX_BROADCAST_ZONES
        self._centres = arrow_table.select(["zone_id", "lat", "lon"]).sort_by("zone_id")
        self.table = (
            zones.sparkSession.createDataFrame(arrow_table) if self.is_small else zones
        )

    def assign(self, points: DataFrame, digits: int | None = None) -> DataFrame:
        """Add the nearest ``zone_id`` and its ``distance_km`` to rows with a valid position.

        There is no distance limit, and ties go to the lowest ID. With ``digits``, distances are
        rounded before they are compared. The result is empty if there are no zones.
        """
        if not self.is_small:
            return self._assign_by_join(points, digits)
        if not self._centres.num_rows:
            return points.where("false").selectExpr(
                "*", "0L AS zone_id", "0D AS distance_km"
            )
        use_inline = self._centres.num_rows <= MAX_INLINE_ZONES
        assigned_df = (self._centre_inline if use_inline else self._centre_by_search)(
            points, digits
        )
        distance = _round_distance(
            distance_km("lat", "lon", "centre.lat", "centre.lon"), digits
        )
        return assigned_df.select(
            *points.columns, "centre.zone_id", distance.alias("distance_km")
        )

    def assign_where_known(self, df: DataFrame) -> DataFrame:
        """Add ``zone_id`` to rows with a valid or null position. Null positions get a null zone."""
        if self.is_small and not self._centres.num_rows:
            return df.selectExpr("*", "CAST(NULL AS BIGINT) AS zone_id")
        has_position = "lat IS NOT NULL AND lon IS NOT NULL AS _known"
        filled_df = df.selectExpr("*", has_position).fillna(0.0, ["lat", "lon"])
        masked_columns = {
            name: expr(f"if(_known, {name}, NULL)")
            for name in ("lat", "lon", "zone_id")
        }
        return (
            self.assign(filled_df)
            .withColumns(masked_columns)
            .drop("_known", "distance_km")
        )

    def distances(self, points: DataFrame, max_km: float) -> DataFrame:
        """Return one row per point and ``zone_id`` whose centre is less than ``max_km`` away."""
        zone_cells_df = explode_cells_in_radius(
            self.table.select("zone_id", "lat", "lon"), max_km
        )
        zone_cells_df = zone_cells_df.withColumnsRenamed(
            {"lat": "centre_lat", "lon": "centre_lon"}
        )
        distance = prevent_filter_pushdown(
            distance_km("lat", "lon", "centre_lat", "centre_lon")
        )
        return (
            with_cell(points, max_km)
            .join(self._for_join(zone_cells_df), list(CELL_KEY))
            .where(f"abs(lat - centre_lat) <= {max_km / KM_PER_DEGREE!r}D")
            .select(*points.columns, "zone_id", distance.alias("distance_km"))
            .where(col("distance_km") < max_km)
        )

    def describe(self, df: DataFrame, on: str = "zone_id", **columns: str) -> DataFrame:
        """Left join zone attributes, given as ``alias="source_column"``, using join key ``on``."""
        alias_exprs = [f"{source} AS {alias}" for alias, source in columns.items()]
        attributes_df = self.table.selectExpr(f"zone_id AS {on}", *alias_exprs)
        return df.join(self._for_join(attributes_df), on, "left")

    def _for_join(self, zones_df: DataFrame) -> DataFrame:
        return broadcast(zones_df) if self.is_small else zones_df

    @cached_property
    def _vectors(self) -> np.ndarray:
        return unit_vectors(
            self._centres["lat"].to_numpy(), self._centres["lon"].to_numpy()
        )

    def _centre_inline(self, points: DataFrame, digits: int | None) -> DataFrame:
        """Add the nearest ``centre`` by squared chord length, which avoids per-zone trigonometry.

        Each squared length is computed once. Ties go to the lowest zone ID.
        """
        squared_chords = {}
        for index, vector in enumerate(self._vectors.tolist()):
            deltas = (f"(_{axis} - {value!r}D)" for axis, value in zip("xyz", vector))
            squared_chords[f"_square_{index}"] = expr(
                " + ".join(f"{delta} * {delta}" for delta in deltas)
            )
        tie_threshold = sqrt("_best") + FLOAT_TOLERANCE
        if digits is not None:
            nearest_km = expr(f"{2 * EARTH_RADIUS_KM}D * asin(sqrt(_best) / 2)")
            tie_threshold_km = (
                round_half_up(nearest_km, digits) + _rounding_step_km(digits) / 2
            )
            tie_threshold = greatest(
                tie_threshold, 2 * sin(tie_threshold_km / (2 * EARTH_RADIUS_KM))
            )
        when_clauses = " ".join(
            f"WHEN {name} <= _tied THEN {index}"
            for index, name in enumerate(squared_chords)
        )

        def centre_field_sql(name: str, type_suffix: str) -> str:
            literals = (
                f"{value!r}{type_suffix}" for value in self._centres[name].to_pylist()
            )
            return f"array({', '.join(literals)})[_slot] AS {name}"

        centre_fields = [
            centre_field_sql("zone_id", "L"),
            centre_field_sql("lat", "D"),
            centre_field_sql("lon", "D"),
        ]
        # Non-nullable axes avoid per-product null checks, which would dominate the generated code.
        axes = {
            f"_{axis}": coalesce(value, lit(0.0))
            for axis, value in unit_vector().items()
        }
        return (
            points.withColumns(axes)
            .withColumns(squared_chords)
            .withColumn("_best", expr(f"least(4D, {', '.join(squared_chords)})"))
            .withColumn("_tied", tie_threshold**2)
            .withColumn(
                "_slot",
                prevent_filter_pushdown(expr(f"CASE {when_clauses} ELSE 0 END")),
            )
            .withColumn("centre", expr(f"struct({', '.join(centre_fields)})"))
        )

    def _centre_by_search(self, points: DataFrame, digits: int | None) -> DataFrame:
        """Add the nearest ``centre`` using a pandas UDF that searches the broadcast centres."""
        sc = points.sparkSession.sparkContext
        broadcast_centres = sc.broadcast((self._centres.to_pandas(), self._vectors))
        rounding_step = _rounding_step_km(digits) / EARTH_RADIUS_KM

        @pandas_udf("zone_id BIGINT, lat DOUBLE, lon DOUBLE")
        def nearest_centre(lat: pd.Series, lon: pd.Series) -> pd.DataFrame:
            centres, vectors = broadcast_centres.value
            indices = nearest_centres(
                unit_vectors(lat.to_numpy(), lon.to_numpy()), vectors, rounding_step
            )
            return centres.take(indices).reset_index(drop=True)

        return points.withColumn(
            "centre", prevent_filter_pushdown(nearest_centre("lat", "lon"))
        )

    def _assign_by_join(self, points: DataFrame, digits: int | None) -> DataFrame:
        """Assign zones by distance join, expanding the radius for unmatched distinct positions."""
        centres_df = materialize(self.table.select("zone_id", "lat", "lon"))
        pending_df = materialize(points.select("lat", "lon").distinct())
        min_distance_km = expr(
            "min(distance_km) OVER (PARTITION BY lat_left, lon_left)"
        )
        result_dfs, radius_km = [], _INITIAL_RADIUS_KM
        while True:
            matched_df = materialize(
                distance_join(
                    pending_df, centres_df, radius_km + _rounding_step_km(digits)
                )
                .withColumn("distance_km", _round_distance(col("distance_km"), digits))
                .withColumn("least_km", min_distance_km)
                .where(
                    col("distance_km")
                    <= col("least_km") + FLOAT_TOLERANCE * EARTH_RADIUS_KM
                )
                .groupBy(col("lat_left").alias("lat"), col("lon_left").alias("lon"))
                .agg(
                    expr(
                        "min(struct(zone_id_right AS zone_id, distance_km)) AS closest"
                    )
                )
                .where(col("closest.distance_km") < radius_km)
            )
            result_dfs.append(matched_df)
            unmatched_df = pending_df.join(matched_df, ["lat", "lon"], "left_anti")
            pending_df, num_pending = materialize_and_measure(unmatched_df, "count(*)")
            if not num_pending or radius_km > MAX_EARTH_DISTANCE_KM:
                break
            radius_km *= _RADIUS_GROWTH_FACTOR
        assigned_df = skew_join(
            points, reduce(DataFrame.union, result_dfs), ["lat", "lon"]
        )
        return assigned_df.select(
            *points.columns, "closest.zone_id", "closest.distance_km"
        )


def closest_per_key(
    points: DataFrame, zones: ZoneIndex, key: str, then_by: Sequence[str]
) -> DataFrame:
    """Assign zones and return the row closest to a zone centre for each value of ``key``.

    Ties are broken by ``zone_id`` and then ``then_by``, in ascending order with nulls last.
    """
    sort_columns = [
        asc_nulls_last(name) for name in ("distance_km", "zone_id", *then_by)
    ]
    return first_per_group(zones.assign(points), [key], sort_columns)


def _rounding_step_km(digits: int | None) -> float:
    return 0.0 if digits is None else 0.1**digits


def _round_distance(distance: Column, digits: int | None) -> Column:
    return distance if digits is None else round_half_up(distance, digits)
