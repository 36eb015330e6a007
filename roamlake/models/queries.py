"""Model queries over a table directory. Each call retrains, saving models to a scratch path."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from roamlake.mobility.track import city_track
from roamlake.models import (
    channels,
    churn,
    forecast,
    new_contacts,
    next_city,
    segments,
    spoofing,
)
from roamlake.sources.scratch import new_scratch_path
from roamlake.tables import load_events_and_zones, load_events

CUTOFF = dt.date(2022, 4, 25)
FORECAST_START = dt.date(2022, 5, 18)


def predict_new_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict how likely each pair recommended at ``CUTOFF`` is to start messaging."""
    events = load_events(spark, tables_dir)
    return new_contacts.predict_new_contacts(
        events, CUTOFF, new_scratch_path(spark, "model")
    )


def recommend_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommend ten channels for each user as of ``CUTOFF``."""
    events = load_events(spark, tables_dir)
    return channels.recommend_channels(events, CUTOFF, new_scratch_path(spark, "model"))


def predict_next_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each sender's next city after ``CUTOFF``."""
    events, zones = load_events_and_zones(spark, tables_dir)
    track = city_track(events, zones)
    return next_city.predict_next_city(
        track, zones, CUTOFF, new_scratch_path(spark, "model")
    )


def predict_user_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict how likely each sender is to be inactive for 27 days from ``CUTOFF``."""
    events = load_events(spark, tables_dir)
    return churn.predict_user_churn(events, CUTOFF, new_scratch_path(spark, "model"))


def forecast_zone_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast each zone's daily event counts for the week from ``FORECAST_START``."""
    return forecast.forecast_zone_activity(
        *load_events_and_zones(spark, tables_dir), FORECAST_START
    )


def segment_travellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster senders into five segments by travel behaviour."""
    return segments.segment_travellers(
        city_track(*load_events_and_zones(spark, tables_dir))
    )


def detect_spoofed_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each sender for signs of automation or location spoofing."""
    return spoofing.detect_spoofed_accounts(*load_events_and_zones(spark, tables_dir))
