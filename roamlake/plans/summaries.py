"""Build the marts from stored summary tables of the lake, which incremental updates append to.

Summaries are stored in ``<mart>.summaries`` and contain no message text. Readers reduce them with
min, max or distinct, so a new batch is applied by appending its summary, and this is idempotent.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from roamlake.marts.friends import add_recommendation_timestamps
from roamlake.marts.users import build_user_mart_from_track
from roamlake.marts.zones import (
    daily_counts,
    first_sent_events,
    build_zone_mart_from_daily_counts,
)
from roamlake.mobility.track import (
    HOME_AFTER_DAYS,
    nearest_zone_per_minute,
    assign_sighting_zones,
)
from roamlake.operators.events import last_message_time
from roamlake.operators.zoning import ZoneIndex
from roamlake.session import run_concurrently
from roamlake.social.contacts import PAIR_KEY, first_message_dates, canonical_pair
from roamlake.social.matching import (
    MAX_DISTANCE_KM,
    channel_matches,
    closest_match,
    zoned_subscriptions,
)
from roamlake.sources import files
from roamlake.sources.publishing import recover_interrupted_rewrites, write_mart


class Summaries:
    """Reads and writes the named summary tables of one mart."""

    def __init__(self, spark: SparkSession, mart_path: str) -> None:
        self._spark = spark
        self._root = f"{mart_path.rstrip('/')}.summaries"

    def read(self, name: str) -> DataFrame:
        """Read a stored summary, first recovering any interrupted rewrite."""
        path = f"{self._root}/{name}"
        recover_interrupted_rewrites(self._spark, path)
        if files.find_data_file(self._spark, path) is None:
            raise FileNotFoundError(
                f"There is no {path}; publish the mart in full once"
            )
        return self._spark.read.parquet(path)

    def replace(
        self, **summaries: DataFrame | Callable[[], DataFrame]
    ) -> list[DataFrame]:
        """Overwrite summaries concurrently and return them read back from storage.

        Pass a callable if building a summary triggers Spark jobs, so it does not block the others.
        """

        def overwrite_summary(name: str) -> DataFrame:
            df = summaries[name]() if callable(summaries[name]) else summaries[name]
            write_mart(df, f"{self._root}/{name}")
            return self._spark.read.schema(df.schema).parquet(f"{self._root}/{name}")

        return run_concurrently(self._spark, overwrite_summary, summaries)

    def extend(self, **increments: DataFrame) -> list[DataFrame]:
        """Append to summaries concurrently and return their full contents."""

        def append_to_summary(name: str) -> DataFrame:
            schema = self.read(name).schema
            increments[name].write.parquet(f"{self._root}/{name}", mode="append")
            return self._spark.read.schema(schema).parquet(f"{self._root}/{name}")

        return run_concurrently(self._spark, append_to_summary, increments)


def build_track_with_distances(events: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Build the track, keeping distances so a late-arriving event can update a minute's zone."""
    return nearest_zone_per_minute(assign_sighting_zones(events, zones)).drop(
        "positions"
    )


def closest_match_per_pair(matches: DataFrame) -> DataFrame:
    """Reduce ``channel_matches`` to the closest match for each pair of users.

    Each row has that match's ``distance_km`` and the left user's zone in that match.
    """
    left_zone = expr(
        "if(user_left < user_right, zone_id_left, zone_id_right) AS zone_id"
    )
    canonical_matches = matches.select(
        *canonical_pair(*PAIR_KEY), "distance_km", left_zone
    )
    return closest_match(canonical_matches, PAIR_KEY).withColumnRenamed(
        "closest_km", "distance_km"
    )


def rebuild_users(
    events: DataFrame,
    zones: ZoneIndex,
    mart_path: str,
    home_after_days: int = HOME_AFTER_DAYS,
    newest_first: bool = False,
) -> None:
    """Rebuild the user mart and its track summary."""
    summaries = Summaries(events.sparkSession, mart_path)
    (track,) = summaries.replace(track=build_track_with_distances(events, zones))
    write_mart(
        build_user_mart_from_track(track, zones, home_after_days, newest_first),
        mart_path,
    )


def rebuild_zones(events: DataFrame, zones: ZoneIndex, mart_path: str) -> None:
    """Rebuild the zone mart and its summaries: daily counts and each sender's first event."""
    daily_totals, first_events = Summaries(events.sparkSession, mart_path).replace(
        days=lambda: daily_counts(events, zones),
        firsts=first_sent_events(events, zones),
    )
    write_mart(build_zone_mart_from_daily_counts(daily_totals, first_events), mart_path)


def rebuild_friends(
    events: DataFrame,
    zones: ZoneIndex,
    mart_path: str,
    max_km: float = MAX_DISTANCE_KM,
    run_date: dt.date | None = None,
) -> None:
    """Rebuild the friend mart and its summaries: positions, matches, contacts and last messages."""
    summaries = Summaries(events.sparkSession, mart_path)

    def build_matches() -> DataFrame:
        (positions,) = summaries.replace(positions=zoned_subscriptions(events, zones))
        return closest_match_per_pair(channel_matches(positions, positions, max_km))

    matches, contacts, last_messages = summaries.replace(
        matches=build_matches,
        contacts=first_message_dates(events),
        last_messages=last_message_time(events),
    )
    uncontacted_pairs = matches.join(contacts, PAIR_KEY, "left_anti")
    write_mart(
        add_recommendation_timestamps(
            uncontacted_pairs, last_messages, zones, run_date
        ),
        mart_path,
    )
