"""Command-line interface. Each job and report is a subcommand whose parameters become options."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from roamlake.graph import groups, influence, neighbourhoods, paths
from roamlake.lake import compaction, loading, merging, quality
from roamlake.marts import zones as zone_marts
from roamlake.mobility import habits, journeys, lingering, points, track
from roamlake.models import channels as channel_model
from roamlake.models import churn, forecast, new_contacts, next_city, segments, spoofing
from roamlake.operators import events as views
from roamlake.operators.zoning import ZoneIndex
from roamlake.places import activity, anonymity, centres, coverage, edits
from roamlake.plans import erasure, publish, releases, updates, user_history
from roamlake.session import build_session
from roamlake.sketches import audiences, similarity, traffic
from roamlake.social import channels, contacts, matching, nearby, ties
from roamlake.sources import files
from roamlake.sources.events import DEFAULT_DEPTH_DAYS, read_date_window, read_events
from roamlake.sources.publishing import write_mart
from roamlake.sources.scratch import scratch_space
from roamlake.sources.zones import read_edit_lines, read_zones
from roamlake.streaming import ingest, matches, senders
from roamlake.streaming import zones as zone_streams
from roamlake.streaming.feed import EventFeed

# Jobs write their own output.
JOBS = (
    loading.ingest_event_window,
    loading.ingest_new_days,
    loading.backfill_lake_days,
    merging.merge_late_events,
    compaction.compact_event_lake,
    quality.validate_events,
    edits.load_zones,
    edits.upsert_zones,
    publish.publish_user_mart,
    publish.publish_zone_mart,
    publish.publish_friend_mart,
    publish.refresh_marts,
    publish.staging_to_marts,
    publish.mart_totals,
    updates.update_user_mart,
    updates.update_zone_mart,
    updates.update_friend_mart,
    releases.publish_audited_marts,
    erasure.erase_users,
    user_history.publish_user_history,
    user_history.update_user_history,
    anonymity.release_anonymous_activity,
    ingest.stream_lake_ingest,
    ingest.stream_dedupe_events,
    zone_streams.stream_zone_hourly,
    senders.stream_current_city,
    senders.stream_city_arrivals,
    senders.stream_user_sessions,
    matches.stream_reaction_matches,
    matches.stream_friend_suggestions,
)

# Reports return a DataFrame, which is written to --output.
REPORTS = (
    views.flatten_events,
    views.with_event_id,
    views.dedupe_events,
    views.message_positions,
    views.last_message_time,
    quality.event_lateness,
    quality.lake_inventory,
    quality.reconcile_lake,
    user_history.users_as_of,
    zone_marts.user_registrations,
    zone_marts.zone_registrations,
    zone_marts.zone_weekly_activity,
    zone_marts.zone_monthly_activity,
    track.user_minute_zone,
    track.current_city,
    track.home_city,
    track.city_arrivals,
    track.city_stays,
    journeys.city_flows,
    journeys.frequent_routes,
    journeys.trips_from_home,
    journeys.home_moves,
    journeys.daily_city_population,
    points.user_last_seen,
    points.user_travel_distance,
    points.impossible_travel,
    points.fill_missing_positions,
    lingering.stay_points,
    habits.user_commutes,
    habits.roaming_radius,
    coverage.nearest_zone,
    coverage.zone_distances,
    coverage.zone_distance_rings,
    coverage.nearest_suburb,
    coverage.rezone_events,
    coverage.activity_heatmap,
    activity.zone_activity_rollup,
    activity.zone_active_users,
    activity.zone_activity_spikes,
    activity.zone_retention_cohorts,
    activity.zone_local_hours,
    activity.zone_top_channels,
    activity.zone_message_flows,
    centres.refit_zone_centres,
    contacts.contact_pairs,
    contacts.mutual_contact_suggestions,
    channels.co_subscribers,
    channels.channel_overlap,
    matching.zoned_subscriptions,
    matching.nearby_subscribers,
    matching.recommended_pairs,
    matching.ranked_friend_suggestions,
    matching.friends_by_last_position,
    matching.recommendation_backtest,
    nearby.nearest_users,
    nearby.user_encounters,
    ties.reply_times,
    ties.contact_distances,
    ties.contact_triangles,
    groups.contact_components,
    groups.contact_communities,
    groups.infer_home_city,
    influence.contact_pagerank,
    paths.recommendation_hops,
    neighbourhoods.user_neighbourhoods,
    audiences.approx_zone_users,
    audiences.approx_zone_overlap,
    traffic.approx_distance_quantiles,
    traffic.approx_heavy_keys,
    similarity.approx_similar_subscribers,
    new_contacts.predict_new_contacts,
    channel_model.recommend_channels,
    next_city.predict_next_city,
    churn.predict_user_churn,
    forecast.forecast_zone_activity,
    segments.segment_travellers,
    spoofing.detect_spoofed_accounts,
    senders.read_current_cities,
    senders.read_city_arrivals,
    senders.read_user_sessions,
    matches.read_friend_suggestions,
)


def _zones(spark: SparkSession, cities_path: str) -> ZoneIndex:
    return ZoneIndex(read_zones(spark, cities_path))


def _new_zones(spark: SparkSession, new_cities_path: str) -> ZoneIndex:
    return _zones(spark, new_cities_path)


def _events(
    spark: SparkSession,
    events_path: str,
    end_date: dt.date | None = None,
    depth: int = DEFAULT_DEPTH_DAYS,
) -> DataFrame:
    if end_date:
        return read_date_window(spark, events_path, end_date, depth)
    return read_events(spark, events_path)


def _lines(spark: SparkSession, edits_path: str) -> DataFrame:
    return read_edit_lines(spark, edits_path)


# Arguments built by a factory. The factory's parameters are exposed as options instead.
_ARGUMENT_FACTORIES = {
    "events": _events,
    "zones": _zones,
    "new_zones": _new_zones,
    "track": track.city_track,
    "lines": _lines,
    "feed": EventFeed,
}
_OPTION_TYPES = {
    "str": {"type": str},
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": argparse.BooleanOptionalAction},
    "dt.date": {"type": dt.date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "Sequence[int]": {"type": int, "nargs": "+"},
}
_SUMMARY_ROWS = 50


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job and report."""
    parser = argparse.ArgumentParser(
        "roamlake", description="Geo-analytics over social events."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for function in (*JOBS, *REPORTS):
        description = inspect.getdoc(function).replace("``", "")
        subparser = subparsers.add_parser(
            _to_kebab_case(function.__name__),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(function=function)
        options = _get_cli_options(function)
        if function in REPORTS:
            options["output"] = {"required": True, "help": "Parquet folder to replace"}
        for name, settings in options.items():
            subparser.add_argument(f"--{_to_kebab_case(name)}", **settings)
    return parser


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a parsed command, then write the report or print the job's summary."""
    if options.function in REPORTS:
        for name, value in vars(options).items():
            if name.endswith("_path"):
                files.require_disjoint_paths(spark, value, options.output)
    with scratch_space(spark):
        result = _call_with_resolved_args(
            options.function, {**vars(options), "spark": spark}
        )
        if options.function in REPORTS:
            write_mart(result, options.output)
        elif isinstance(result, DataFrame):
            result.show(_SUMMARY_ROWS)
        elif result is not None:
            print("Written:", ", ".join(map(str, result)) or "nothing")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the command in its own Spark session."""
    options = build_parser().parse_args(argv)
    with build_session(f"roamlake {options.function.__name__}") as spark:
        run(spark, options)


def _get_cli_options(function: Callable[..., Any]) -> dict[str, dict[str, Any]]:
    options = {}
    for name, parameter in inspect.signature(function).parameters.items():
        settings = _OPTION_TYPES.get(parameter.annotation.removesuffix(" | None"))
        if name in _ARGUMENT_FACTORIES:
            options.update(_get_cli_options(_ARGUMENT_FACTORIES[name]))
        elif settings and parameter.default is parameter.empty:
            options[name] = {**settings, "required": True}
        elif settings:
            options[name] = dict(
                settings, default=parameter.default, help="default: %(default)s"
            )
    return options


def _call_with_resolved_args(
    function: Callable[..., Any], provided: dict[str, Any]
) -> Any:
    kwargs = {
        name: (
            _call_with_resolved_args(_ARGUMENT_FACTORIES[name], provided)
            if name in _ARGUMENT_FACTORIES
            else provided[name]
        )
        for name in inspect.signature(function).parameters
        if name in _ARGUMENT_FACTORIES or name in provided
    }
    return function(**kwargs)


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
