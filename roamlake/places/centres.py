"""Refit zone centres to the centroids of their events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from roamlake.functions.columns import row_count
from roamlake.functions.geo import distance_km, unit_vector, km_to_metres
from roamlake.operators.events import filter_geolocated_events
from roamlake.operators.zoning import ZoneIndex
from roamlake.sources.scratch import materialize

# If the mean of the unit vectors has a smaller norm, they cancel out and give no direction.
_MIN_VECTOR_NORM = 1e-12


def refit_zone_centres(
    events: DataFrame, zones: ZoneIndex, iterations: int = 10
) -> DataFrame:
    """Refit zone centres with spherical k-means, initialized from the city centres.

    Returns each new centre with its displacement, event count and mean distance to its events.
    """
    points = materialize(
        filter_geolocated_events(events).groupBy("lat", "lon").agg(row_count("events"))
    )
    fitted_zones = zones
    for _ in range(iterations):
        new_centres = _update_centres(points, fitted_zones)
        fitted_zones = ZoneIndex(
            new_centres if zones.is_small else materialize(new_centres)
        )
    fit_metrics = (
        fitted_zones.assign(points)
        .groupBy("zone_id")
        .agg(
            expr("sum(events) AS events"),
            expr("sum(distance_km * events) / sum(events) AS mean_km"),
        )
    )
    return (
        zones.describe(fitted_zones.table, city_lat="lat", city_lon="lon")
        .join(fit_metrics, "zone_id", "left")
        .select(
            "zone_id",
            "lat",
            "lon",
            km_to_metres(distance_km("city_lat", "city_lon", "lat", "lon")).alias(
                "moved_m"
            ),
            expr("coalesce(events, 0) AS events"),
            km_to_metres(col("mean_km")).alias("mean_m"),
        )
    )


def _update_centres(points: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Move each centre to the spherical mean of its events, or keep it if the mean is undefined."""
    weighted_vectors = (
        zones.assign(points)
        .withColumns(unit_vector())
        .selectExpr(
            "zone_id", "events", *(f"{axis} * events AS {axis}" for axis in "xyz")
        )
    )
    has_direction = f"hypot(hypot(x, y), z) > events * {_MIN_VECTOR_NORM}"
    return (
        weighted_vectors.unionByName(
            zones.table.select("zone_id", "lat", "lon"), allowMissingColumns=True
        )
        .groupBy("zone_id")
        .agg(
            *(
                expr(f"sum({name}) AS {name}")
                for name in ("events", *"xyz", "lat", "lon")
            )
        )
        .selectExpr(
            "zone_id",
            f"if({has_direction}, degrees(atan2(z, hypot(x, y))), lat) AS lat",
            f"if({has_direction}, degrees(atan2(y, x)), lon) AS lon",
        )
    )
