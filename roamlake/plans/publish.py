"""Full-refresh jobs that publish the marts from the lake and the city file.

Every job takes an optional ``suspects_path``, the stored output of ``detect_spoofed_accounts``.
When it is given, events from the flagged accounts are excluded.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from roamlake.lake.loading import ingest_new_days
from roamlake.marts.friends import FRIEND_FIELDS, friend_mart
from roamlake.marts.users import USER_FIELDS
from roamlake.marts.zones import ZONE_FIELDS, zone_mart
from roamlake.mobility.track import HOME_AFTER_DAYS
from roamlake.models.spoofing import exclude_suspect_events
from roamlake.operators.zoning import ZoneIndex
from roamlake.plans.summaries import rebuild_friends, rebuild_users, rebuild_zones
from roamlake.social.matching import MAX_DISTANCE_KM
from roamlake.sources import files
from roamlake.sources.events import DEFAULT_DEPTH_DAYS, read_events
from roamlake.sources.publishing import write_mart
from roamlake.sources.scratch import scratch_space
from roamlake.sources.zones import read_zones

# Marts in refresh order, each with a control total expression used to tell versions apart.
CONTROL_TOTALS = {
    "user_mart": "sum(travel_count)",
    "zone_mart": "sum(week_message)",
    "friend_mart": "count(local_time)",
}
MART_FIELDS = tuple(dict.fromkeys([*USER_FIELDS, *ZONE_FIELDS, *FRIEND_FIELDS]))

RebuildFn = Callable[[DataFrame, ZoneIndex, str], None]


def publish_user_mart(
    spark: SparkSession,
    events_path: str,
    cities_path: str,
    output_path: str,
    home_after_days: int = HOME_AFTER_DAYS,
    newest_first: bool = False,
    suspects_path: str | None = None,
) -> None:
    """Overwrite the user mart: each sender's current city, home, itinerary and local time."""
    rebuild = partial(
        rebuild_users, home_after_days=home_after_days, newest_first=newest_first
    )
    _publish(
        spark,
        rebuild,
        USER_FIELDS,
        events_path,
        cities_path,
        suspects_path,
        output_path,
    )


def publish_zone_mart(
    spark: SparkSession,
    events_path: str,
    cities_path: str,
    output_path: str,
    one_per_message_id: bool = False,
    registrations_by_zone: bool = True,
    suspects_path: str | None = None,
) -> None:
    """Overwrite the zone mart: weekly and monthly counts of events and new users per zone."""
    rebuild = rebuild_zones
    if one_per_message_id or not registrations_by_zone:
        rebuild = _make_legacy_rebuild(
            zone_mart, one_per_message_id, registrations_by_zone
        )
    required_fields = (
        (*ZONE_FIELDS, "message_id") if one_per_message_id else ZONE_FIELDS
    )
    _publish(
        spark,
        rebuild,
        required_fields,
        events_path,
        cities_path,
        suspects_path,
        output_path,
    )


def publish_friend_mart(
    spark: SparkSession,
    events_path: str,
    cities_path: str,
    output_path: str,
    max_km: float = MAX_DISTANCE_KM,
    run_date: dt.date | None = None,
    distinct_pairs: bool = True,
    located_contacts_only: bool = False,
    one_per_payload: bool = False,
    localize: bool = True,
    suspects_path: str | None = None,
) -> None:
    """Overwrite the friend mart: nearby subscribers of a channel who never messaged each other."""
    rebuild = partial(rebuild_friends, max_km=max_km, run_date=run_date)
    if located_contacts_only or one_per_payload or not (distinct_pairs and localize):
        legacy_options = (
            distinct_pairs,
            located_contacts_only,
            one_per_payload,
            localize,
        )
        rebuild = _make_legacy_rebuild(friend_mart, max_km, run_date, *legacy_options)
    _publish(
        spark,
        rebuild,
        FRIEND_FIELDS,
        events_path,
        cities_path,
        suspects_path,
        output_path,
    )


def refresh_marts(
    spark: SparkSession,
    lake_path: str,
    cities_path: str,
    output_dir: str,
    run_date: dt.date | None = None,
    suspects_path: str | None = None,
    on_published: Callable[[str], None] | None = None,
) -> list[str]:
    """Rebuild the user, zone and friend marts in that order, and return the names of those rebuilt.

    A failure leaves the later marts unchanged. The next run resumes from the first unfinished
    mart, or starts over if the inputs or the run date have changed.
    """
    run_date = run_date or dt.datetime.now(dt.timezone.utc).date()
    rebuild_fns = (
        rebuild_users,
        rebuild_zones,
        partial(rebuild_friends, run_date=run_date),
    )
    events, zones = load_mart_inputs(spark, lake_path, cities_path, suspects_path)
    input_fingerprint = fingerprint(
        spark, *filter(None, (lake_path, cities_path, suspects_path))
    )
    progress_dir = _resolve_progress_dir(
        spark, output_dir, f"{run_date}-{input_fingerprint}"
    )
    rebuilt_marts = []
    for name, rebuild in zip(CONTROL_TOTALS, rebuild_fns):
        if files.exists(spark, f"{progress_dir}/{name}"):
            continue
        with scratch_space(spark):
            rebuild(events, zones, f"{output_dir}/{name}")
        files.mark(spark, f"{progress_dir}/{name}")
        rebuilt_marts.append(name)
        if on_published:
            on_published(name)
    return rebuilt_marts


def staging_to_marts(
    spark: SparkSession,
    staging_path: str,
    cities_path: str,
    lake_path: str,
    output_dir: str,
    end_date: dt.date,
    depth: int = DEFAULT_DEPTH_DAYS,
    run_date: dt.date | None = None,
    suspects_path: str | None = None,
) -> list[str]:
    """Ingest new days in the lookback window into the lake, then refresh all three marts."""
    ingest_new_days(spark, staging_path, lake_path, end_date, depth)
    return refresh_marts(
        spark, lake_path, cities_path, output_dir, run_date, suspects_path
    )


def mart_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read each published mart and return its row count and control total."""
    totals = (
        spark.read.parquet(f"{output_dir}/{name}").selectExpr(
            f"'{name}' AS mart",
            f"{run_order} AS run_order",
            "count(*) AS row_count",
            f"coalesce({total_expr}, 0) AS control_total",
        )
        for run_order, (name, total_expr) in enumerate(CONTROL_TOTALS.items(), start=1)
    )
    return reduce(DataFrame.union, totals)


def load_mart_inputs(
    spark: SparkSession,
    events_path: str,
    cities_path: str,
    suspects_path: str | None,
    needs: Sequence[str] = MART_FIELDS,
) -> tuple[DataFrame, ZoneIndex]:
    """Load the events, excluding any suspect accounts, and the zone index."""
    zones = ZoneIndex(read_zones(spark, cities_path))
    events = read_events(spark, events_path, needs, ready_times=True)
    return apply_suspect_filter(events, suspects_path), zones


def apply_suspect_filter(events: DataFrame, suspects_path: str | None) -> DataFrame:
    """Filter out events from suspect accounts if ``suspects_path`` is given."""
    if not suspects_path:
        return events
    return exclude_suspect_events(
        events, events.sparkSession.read.parquet(suspects_path)
    )


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Return a short hash of the given paths and their current content summaries."""
    content_summaries = [(path, files.content_summary(spark, path)) for path in paths]
    return hashlib.sha256(repr(content_summaries).encode()).hexdigest()[:16]


def _make_legacy_rebuild(
    build_mart: Callable[..., DataFrame], *options: object
) -> RebuildFn:
    """Return a rebuild function that applies a mart's legacy (first version) rules.

    Legacy marts are for comparison only and are never updated incrementally.
    """
    return lambda events, zones, path: write_mart(
        build_mart(events, zones, *options), path
    )


def _publish(
    spark: SparkSession,
    build: RebuildFn,
    needs: Sequence[str],
    events_path: str,
    cities_path: str,
    suspects_path: str | None,
    output_path: str,
) -> None:
    for input_path in (events_path, cities_path):
        files.require_disjoint_paths(spark, input_path, output_path)
    with scratch_space(spark):
        build(
            *load_mart_inputs(spark, events_path, cities_path, suspects_path, needs),
            output_path,
        )


def _resolve_progress_dir(spark: SparkSession, output_dir: str, inputs: str) -> str:
    """Return the directory for this refresh's completion markers.

    Reuses the last refresh's directory if it is unfinished and has the same ``inputs``; otherwise
    creates a new one.
    """
    run_dirs = files.glob_paths(spark, f"{output_dir}/_refreshes/*")
    if run_dirs and run_dirs[-1].endswith(inputs):
        if not all(
            files.exists(spark, f"{run_dirs[-1]}/{name}") for name in CONTROL_TOTALS
        ):
            return run_dirs[-1]
    run_number = (
        int(run_dirs[-1].rpartition("/")[2].partition("-")[0]) + 1 if run_dirs else 1
    )
    progress_dir = f"{output_dir}/_refreshes/{run_number:08d}-{inputs}"
    files.make_folder(spark, progress_dir)
    return progress_dir
