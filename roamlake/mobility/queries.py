"""Mobility report queries over a table directory."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from roamlake.mobility import habits, journeys, lingering, points, track
from roamlake.operators import events as views
from roamlake.tables import load_events_and_zones, load_events

POPULATION_DAYS = (dt.date(2022, 3, 1), dt.date(2022, 5, 24))


def load_track(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load events and zones and build the city track for all senders."""
    return track.city_track(*load_events_and_zones(spark, tables_dir))


def message_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the distinct positions per sender and minute."""
    return views.message_positions(load_events(spark, tables_dir))


def last_message_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the time of each sender's latest message with a non-null ``datetime``."""
    return views.last_message_time(load_events(spark, tables_dir))


def user_minute_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one city per sender and active minute."""
    return track.user_minute_zone(*load_events_and_zones(spark, tables_dir))


def current_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each sender's current city and the local time of their last message."""
    events, zones = load_events_and_zones(spark, tables_dir)
    return track.current_city(track.city_track(events, zones), zones)


def home_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each sender's home city, where known."""
    events, zones = load_events_and_zones(spark, tables_dir)
    return track.home_city(track.city_track(events, zones), zones)


def city_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one row for each arrival of a sender in a city."""
    return track.city_arrivals(load_track(spark, tables_dir))


def city_stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each sender's city stays and their durations."""
    return track.city_stays(load_track(spark, tables_dir))


def city_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute weekly origin-destination flows."""
    return journeys.city_flows(load_track(spark, tables_dir))


def frequent_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find routes of three or four stops taken by multiple senders."""
    return journeys.frequent_routes(load_track(spark, tables_dir))


def trips_from_home(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each sender's trips away from their home city."""
    events, zones = load_events_and_zones(spark, tables_dir)
    return journeys.trips_from_home(track.city_track(events, zones), zones)


def home_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each sender's changes of home city."""
    return journeys.home_moves(load_track(spark, tables_dir))


def daily_city_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count residents and visitors per city for each day in the ``POPULATION_DAYS`` range."""
    return journeys.daily_city_population(
        load_track(spark, tables_dir), *POPULATION_DAYS
    )


def user_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each sender's last known position, zone and message time."""
    return points.user_last_seen(*load_events_and_zones(spark, tables_dir))


def user_travel_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute travel distance metrics per sender."""
    return points.user_travel_distance(load_events(spark, tables_dir))


def impossible_travel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find consecutive positions that imply an impossible travel speed."""
    return points.impossible_travel(load_events(spark, tables_dir))


def fill_missing_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forward-fill a recent position for messages that have none."""
    return points.fill_missing_positions(*load_events_and_zones(spark, tables_dir))


def stay_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect each sender's stay points."""
    return lingering.stay_points(load_events(spark, tables_dir))


def user_commutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the distance between each sender's inferred home and work locations."""
    return habits.user_commutes(*load_events_and_zones(spark, tables_dir))


def roaming_radius(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each sender's radius of gyration."""
    return habits.roaming_radius(load_events(spark, tables_dir))
