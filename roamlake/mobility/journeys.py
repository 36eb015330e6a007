"""Intercity travel: origin-destination flows, frequent routes, trips from home and relocations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from roamlake.functions.columns import row_count
from roamlake.functions.geo import distance_km
from roamlake.mobility.track import HOME_AFTER_DAYS, city_visits, get_home_zones
from roamlake.operators.joins import skew_join
from roamlake.operators.runs import find_consecutive_runs
from roamlake.operators.zoning import ZoneIndex
from roamlake.sources.scratch import materialize

STAYS_PER_WINDOW = 10_000


def city_flows(track: DataFrame) -> DataFrame:
    """Compute weekly moves, distinct travellers and median time gap per origin and destination."""
    flow_key = ["week", "from_zone", "to_zone"]
    moves = (
        city_visits(track)
        .filter("from_zone IS NOT NULL")
        .selectExpr(
            "trunc(arrived_at, 'week') AS week",
            "from_zone",
            "zone_id AS to_zone",
            "user_id",
            "CAST(arrived_at - set_out_at AS BIGINT) DIV 60 AS gap_minutes",
        )
    )
    # Compute the exact median from a histogram of whole minutes instead of collecting every move.
    counts = moves.groupingSets(
        [[*flow_key, "user_id"], [*flow_key, "gap_minutes"]],
        *flow_key,
        "user_id",
        "gap_minutes",
    ).agg(row_count("tally"))
    return counts.groupBy(*flow_key).agg(
        expr("sum(tally) FILTER (WHERE user_id IS NOT NULL) AS moves"),
        expr("count(user_id) AS travellers"),
        expr("percentile(gap_minutes, 0.5, tally) AS median_gap_minutes"),
    )


def frequent_routes(
    track: DataFrame, min_stops: int = 3, max_stops: int = 4, min_travellers: int = 2
) -> DataFrame:
    """Find consecutive stay sequences (e.g. ``7>3>7``) with at least ``min_travellers`` senders."""

    def bucket_expr(stay_no: str) -> str:
        return f"({stay_no}) DIV {STAYS_PER_WINDOW}"

    # Replicate a stay into the next bucket if it can start a route that ends in that bucket.
    buckets = f"sequence({bucket_expr('stay_no')}, {bucket_expr(f'stay_no + {max_stops - 1}')})"
    recent_zones_expr = (
        "collect_list(string(zone_id)) OVER (PARTITION BY user_id, window_no ORDER BY stay_no"
        f" ROWS {max_stops - 1} PRECEDING)"
    )
    return (
        city_visits(track)
        .selectExpr("user_id", "stay_no", "zone_id", f"explode({buckets}) AS window_no")
        .withColumn("recent", expr(recent_zones_expr))
        .filter(f"window_no = {bucket_expr('stay_no')}")
        .withColumn("stops", expr(f"explode(sequence({min_stops}, {max_stops}, 1))"))
        .filter("stops <= stay_no")
        .groupBy(
            expr("array_join(slice(recent, -stops, stops), '>') AS route"), "stops"
        )
        .agg(expr("count(DISTINCT user_id) AS travellers"), row_count("occurrences"))
        .filter(f"travellers >= {min_travellers}")
    )


def trips_from_home(
    track: DataFrame, zones: ZoneIndex, home_after_days: int = HOME_AFTER_DAYS
) -> DataFrame:
    """Return one row per trip: consecutive stays outside the home city after a stay in it."""
    visits = materialize(
        city_visits(track).select("user_id", "zone_id", "arrived_at", "days")
    )
    with_home = skew_join(visits, get_home_zones(visits, home_after_days), "user_id")
    with_home = zones.describe(with_home, lat="lat", lon="lon")
    with_home = zones.describe(with_home, "home_zone", home_lat="lat", home_lon="lon")
    with_distance = with_home.withColumn(
        "km", distance_km("home_lat", "home_lon", "lat", "lon")
    )
    return (
        find_consecutive_runs(
            with_distance, "arrived_at", label="zone_id != home_zone", peak="km"
        )
        .filter("label AND previous_at IS NOT NULL")
        .selectExpr(
            "user_id",
            "first_at AS left_at",
            "next_at AS returned_at",
            "length AS stops",
            "peak AS farthest_km",
        )
    )


def home_moves(track: DataFrame, home_after_days: int = HOME_AFTER_DAYS) -> DataFrame:
    """Find relocations: long stays in a different city from the sender's previous long stay."""
    user_window = "OVER (PARTITION BY user_id ORDER BY arrived_at)"
    return (
        city_visits(track)
        .filter(f"days > {home_after_days}")
        .selectExpr(
            "user_id",
            "arrived_at AS moved_at",
            f"lag(zone_id) {user_window} AS from_zone",
            "zone_id AS to_zone",
            f"lag(days) {user_window} AS days_before",
            "days AS days_after",
        )
        .filter("from_zone != to_zone")
    )


def daily_city_population(
    track: DataFrame,
    first_day: dt.date,
    last_day: dt.date,
    remembered_days: int = 27,
    home_after_days: int = HOME_AFTER_DAYS,
) -> DataFrame:
    """Count residents, visitors and senders with no known home per city at the end of each UTC day.

    An inactive sender's last city is forward-filled for ``remembered_days``; then they are dropped.
    """
    track = materialize(track)
    end_of_day_zones = track.groupBy("user_id", expr("date(seen_at) AS day")).agg(
        expr("max_by(zone_id, seen_at) AS zone_id")
    )
    next_active_day = "lead(day) OVER (PARTITION BY user_id ORDER BY day)"
    intervals = end_of_day_zones.selectExpr(
        "user_id",
        "zone_id",
        f"greatest(day, DATE '{first_day}') AS since",
        f"least({next_active_day} - 1, day + {remembered_days}, DATE '{last_day}') AS until",
    ).filter("since <= until")
    count_columns = ("residents", "visitors", "unsettled")
    # Aggregate identical intervals first, so the exploded rows do not scale with the sender count.
    return (
        intervals.join(
            get_home_zones(city_visits(track), home_after_days), "user_id", "left"
        )
        .groupBy("zone_id", "since", "until")
        .agg(
            expr("count_if(home_zone = zone_id) AS residents"),
            expr("count_if(home_zone != zone_id) AS visitors"),
            expr("count_if(home_zone IS NULL) AS unsettled"),
        )
        .withColumn("offset", expr("explode(sequence(0, datediff(until, since)))"))
        .groupBy(expr("since + offset AS day"), "zone_id")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
    )
