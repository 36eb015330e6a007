"""Check every report with an exact result against its reference SQL definition."""

from __future__ import annotations

import datetime as dt
from functools import partial

import pytest

from roamlake.definitions import build_definition_sql
from roamlake.graph import queries as graph
from roamlake.lake import queries as lake
from roamlake.marts import queries as marts
from roamlake.marts.friends import friend_mart
from roamlake.marts.users import user_mart
from roamlake.marts.zones import zone_mart
from roamlake.mobility import queries as mobility
from roamlake.operators.events import flatten_events
from roamlake.places import queries as places
from roamlake.places.edits import edited_zones
from roamlake.sketches import queries as sketches
from roamlake.social import queries as social
from roamlake.sources.events import nullify_empty_event_type
from roamlake.tables import load_edit_lines, load_events, load_zones
from tests.comparing import assert_matches_sql

QUERIES = [
    lake.dedupe_events,
    lake.event_lateness,
    lake.lake_inventory,
    lake.validate_events,
    marts.user_registrations,
    marts.zone_registrations,
    marts.zone_weekly_activity,
    marts.zone_monthly_activity,
    mobility.message_positions,
    mobility.last_message_time,
    mobility.user_minute_zone,
    mobility.current_city,
    mobility.home_city,
    mobility.city_arrivals,
    mobility.city_stays,
    mobility.city_flows,
    mobility.frequent_routes,
    mobility.trips_from_home,
    mobility.home_moves,
    mobility.daily_city_population,
    mobility.user_last_seen,
    mobility.user_travel_distance,
    mobility.impossible_travel,
    mobility.fill_missing_positions,
    mobility.user_commutes,
    mobility.roaming_radius,
    places.nearest_zone,
    places.zone_distances,
    places.zone_distance_rings,
    places.nearest_suburb,
    places.rezone_events,
    places.activity_heatmap,
    places.zone_activity_rollup,
    places.zone_active_users,
    places.zone_activity_spikes,
    places.zone_retention_cohorts,
    places.zone_local_hours,
    places.zone_top_channels,
    places.zone_message_flows,
    social.contact_pairs,
    social.mutual_contact_suggestions,
    social.co_subscribers,
    social.channel_overlap,
    social.subscription_positions,
    social.nearby_subscribers,
    social.uncontacted_pairs,
    social.ranked_friend_suggestions,
    social.friends_by_last_position,
    social.recommendation_backtest,
    social.nearest_users,
    social.user_encounters,
    social.reply_times,
    social.contact_distances,
    social.contact_triangles,
    graph.recommendation_hops,
    sketches.approx_similar_subscribers,
]
DEFINITION_NAMES = {
    "validate_events": "event_verdicts",
    "uncontacted_pairs": "recommended_pairs",
    "approx_similar_subscribers": "similar_subscribers",
}

dated_friend_mart = partial(friend_mart, run_date=dt.date(2022, 6, 1))
MARTS = {
    "user_mart": user_mart,
    "zone_mart": zone_mart,
    "friend_mart": dated_friend_mart,
    "zone_mart_legacy": partial(
        zone_mart, one_per_message_id=True, registrations_by_zone=False
    ),
    "friend_mart_legacy": partial(
        dated_friend_mart,
        distinct_pairs=False,
        located_contacts_only=True,
        one_per_payload=True,
        localize=False,
    ),
}

UNSCALABLE_PLAN_NODES = (
    "CartesianProduct",
    "NestedLoopJoin",
    "BatchEvalPython",
    "SinglePartition",
)


def assert_scalable_plan(result_df, capsys) -> None:
    """Assert that the result plan and any printed intermediate plans have no unscalable nodes."""
    result_df.explain()
    plan = capsys.readouterr().out
    assert [node for node in UNSCALABLE_PLAN_NODES if node in plan] == []


def test_flatten_events_matches_sql(spark, tables):
    flattened_df = flatten_events(nullify_empty_event_type(load_events(spark, tables)))
    assert_matches_sql(flattened_df, tables, build_definition_sql("flatten_events"))


def test_zones_match_sql_before_and_after_edits(spark, tables):
    zones_df = load_zones(spark, tables).table
    assert_matches_sql(zones_df, tables, build_definition_sql("zones"))
    edited_df = edited_zones(zones_df, load_edit_lines(spark, tables))
    assert_matches_sql(edited_df, tables, build_definition_sql("edited_zones"))
