"""Spatial distribution of events by zone and grid cell. Events are not deduplicated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, lit

from roamlake.functions.columns import row_count
from roamlake.functions.payload import payload_fields
from roamlake.operators.events import located_activity
from roamlake.operators.zoning import ZoneIndex


def nearest_zone(events: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Return the nearest city and the distance to it for each event with a valid position."""
    zoned_events = zones.assign(located_activity(events, *payload_fields("message_id")))
    return zones.describe(zoned_events, city="city").select(
        "date",
        "event_type",
        "message_id",
        "lat",
        "lon",
        "zone_id",
        "city",
        "distance_km",
    )


def zone_distances(
    events: DataFrame, zones: ZoneIndex, max_km: float = 100.0
) -> DataFrame:
    """Join each event to every city less than ``max_km`` away, not just the nearest."""
    geolocated_events = located_activity(events, *payload_fields("message_id"))
    return zones.distances(geolocated_events, max_km).select(
        "date", "event_type", "message_id", "lat", "lon", "zone_id", "distance_km"
    )


def zone_distance_rings(
    events: DataFrame, zones: ZoneIndex, radii_km: Sequence[int] = (5, 25, 100, 500)
) -> DataFrame:
    """Count the events within each radius of each city, and how many are assigned to its zone."""
    radii = sorted(set(radii_km))
    ring_cases = " ".join(f"WHEN distance_km < {km} THEN {km}" for km in radii)
    points = zones.assign(located_activity(events)).selectExpr(
        "sender_id", "lat", "lon", "zone_id AS own_zone"
    )
    ring_metrics = (
        zones.distances(points, radii[-1])
        .groupBy("zone_id", "sender_id", expr(f"CASE {ring_cases} END AS ring_km"))
        .agg(
            row_count("events"),
            expr("count_if(own_zone = zone_id) AS own_events"),
            expr("sum(distance_km) AS total_km"),
        )
        .withColumn("radius_km", _explode_literals(radii))
        .filter("ring_km <= radius_km")
        .groupBy("zone_id", "radius_km")
        .agg(
            expr("sum(events) AS events"),
            expr("sum(own_events) AS own_events"),
            _count_distinct_senders(),
            expr("sum(total_km) / sum(events) AS mean_km"),
        )
    )
    rings = zones.table.select("zone_id", _explode_literals(radii).alias("radius_km"))
    rings_with_metrics = rings.join(ring_metrics, ["zone_id", "radius_km"], "left")
    return rings_with_metrics.fillna(0, ["events", "own_events", "senders"])


def nearest_suburb(events: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Aggregate events by nearest suburb in ``zones``, including suburbs with no events."""
    suburb_metrics = (
        zones.assign(located_activity(events))
        .groupBy("zone_id")
        .agg(
            row_count("events"),
            _count_distinct_senders(),
            expr("avg(distance_km) AS mean_km"),
            expr("max(distance_km) AS max_km"),
        )
    )
    return (
        zones.table.select("zone_id", "city")
        .join(suburb_metrics, "zone_id", "left")
        .fillna(0, ["events", "senders"])
        .withColumnsRenamed({"zone_id": "suburb_id", "city": "name"})
    )


def rezone_events(
    events: DataFrame, zones: ZoneIndex, new_zones: ZoneIndex
) -> DataFrame:
    """Compute how each zone's events are redistributed across ``new_zones``."""
    old_assignments = zones.assign(located_activity(events)).selectExpr(
        "sender_id", "lat", "lon", "zone_id AS old_zone"
    )
    return (
        new_zones.assign(old_assignments)
        .groupBy("old_zone", col("zone_id").alias("new_zone"))
        .agg(row_count("events"), _count_distinct_senders())
        .withColumn("share", expr("events / sum(events) OVER (PARTITION BY old_zone)"))
    )


def activity_heatmap(
    events: DataFrame, levels: Sequence[int] = (1, 16, 256)
) -> DataFrame:
    """Count events, messages and senders per grid cell at each resolution (cells per degree)."""
    return (
        located_activity(events)
        .withColumn("cells_per_degree", _explode_literals(sorted(set(levels))))
        .groupBy(
            "cells_per_degree",
            expr("int(floor(lat * cells_per_degree)) AS cell_y"),
            expr("int(floor(lon * cells_per_degree)) AS cell_x"),
        )
        .agg(
            row_count("events"),
            expr("count_if(event_type = 'message') AS messages"),
            _count_distinct_senders(),
        )
    )


def _count_distinct_senders() -> Column:
    return expr("count(DISTINCT sender_id) AS senders")


def _explode_literals(values: Sequence[int]) -> Column:
    return explode(lit(list(values)))
