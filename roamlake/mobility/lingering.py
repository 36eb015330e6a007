"""Stay point detection, based on Li et al. (2008).

Each cluster of points is anchored at the first point outside the previous anchor's radius, so the
scan is inherently sequential. A high-volume sender's timeline slices are still scanned in parallel:
each starts from an estimated carryover anchor and is rescanned if the preceding slices produce a
different one. Scans with different initial anchors converge quickly, so the estimates are usually
stable after the second pass.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, expr

from roamlake.functions.geo import km_to_unit_chord
from roamlake.functions.kernels import merge_around_anchors
from roamlake.mobility.points import point_timelines
from roamlake.operators.timelines import SLICE_KEY
from roamlake.sources.scratch import materialize, materialize_and_measure


def stay_points(
    events: DataFrame, radius_km: float = 0.2, min_minutes: int = 20
) -> DataFrame:
    """Find periods of at least ``min_minutes`` spent less than ``radius_km`` from an anchor."""
    timelines = point_timelines(events)
    visits = timelines.distinct_rows().selectExpr(
        *SLICE_KEY,
        "is_cut",
        "event_time",
        "lat",
        "lon",
        "event_time AS left_at",
        "1L AS points",
    )
    if timelines.cuts is not None:
        visits = materialize(visits)
        carryover_anchors = _get_carryover_anchors(
            visits.filter("is_cut"), timelines.cuts, radius_km
        )
        visits = visits.unionByName(_anchors_to_seed_visits(carryover_anchors))
    meets_min_duration = f"left_at - event_time >= INTERVAL {min_minutes} MINUTES"
    return (
        _group_visits_per_slice(visits, radius_km)
        .filter(f"is_cut OR {meets_min_duration}")
        .groupBy("user_id", "event_time", "lat", "lon")
        .agg(expr("max(left_at) AS left_at"), expr("sum(points) AS points"))
        .filter(meets_min_duration)
        .selectExpr(
            "user_id", "event_time AS arrived_at", "left_at", "lat", "lon", "points"
        )
    )


def _group_visits_per_slice(visits: DataFrame, radius_km: float) -> DataFrame:
    """Merge visits into partial clusters per slice, keyed by the anchor's time and position."""
    return (
        visits.repartition(*SLICE_KEY)
        .sortWithinPartitions(*SLICE_KEY, "event_time", "lat", "lon")
        .mapInArrow(
            partial(merge_around_anchors, chord=km_to_unit_chord(radius_km)),
            visits.schema,
        )
    )


def _anchors_to_seed_visits(slices: DataFrame) -> DataFrame:
    """Convert carryover anchors to seed visits with zero points, which sort first in each slice."""
    return slices.selectExpr(
        *SLICE_KEY,
        "true AS is_cut",
        "inherited.*",
        "inherited.event_time AS left_at",
        "0L AS points",
    )


def _get_carryover_anchors(
    visits: DataFrame, boundaries: DataFrame, radius_km: float
) -> DataFrame:
    """Iteratively resolve the active anchor at the start of each slice except a user's first."""
    slices = boundaries.selectExpr(
        "user_id", "posexplode(array_prepend(cuts, NULL)) AS (slice, inherited)"
    ).selectExpr("*", "inherited AS handed_on", "true AS is_stale")
    carryover_expr = (
        "last(nullif(handed_on, inherited), true) OVER (PARTITION BY user_id ORDER BY slice"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    while True:
        stale_slices = slices.filter("is_stale")
        visits_to_rescan = visits.join(broadcast(stale_slices), SLICE_KEY, "left_semi")
        last_anchors = (
            _group_visits_per_slice(
                visits_to_rescan.unionByName(
                    _anchors_to_seed_visits(stale_slices.filter("slice > 0"))
                ),
                radius_km,
            )
            .groupBy(*SLICE_KEY)
            .agg(expr("max(struct(event_time, lat, lon)) AS last_anchor"))
        )
        updated_slices = (
            slices.join(last_anchors, SLICE_KEY, "left")
            .withColumn("handed_on", coalesce("last_anchor", "handed_on"))
            .selectExpr(
                *SLICE_KEY,
                "handed_on",
                "inherited AS guess",
                f"{carryover_expr} AS anchor",
            )
            .selectExpr(
                *SLICE_KEY,
                "handed_on",
                "anchor AS inherited",
                "NOT anchor <=> guess AS is_stale",
            )
        )
        slices, stale_count = materialize_and_measure(
            updated_slices, "count_if(is_stale)"
        )
        if not stale_count:
            return slices.filter("slice > 0")
