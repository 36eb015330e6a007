"""Entry points for running social graph queries against a table directory."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from roamlake.social import channels, contacts, matching, nearby, ties
from roamlake.tables import load_events_and_zones, load_events

BACKTEST_CUTOFF = dt.date(2022, 4, 25)


def contact_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return user pairs with at least one message between them."""
    return contacts.contact_pairs(load_events(spark, tables_dir))


def mutual_contact_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return uncontacted user pairs with multiple contacts in common."""
    return contacts.mutual_contact_suggestions(load_events(spark, tables_dir))


def co_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return user pairs with multiple channels in common."""
    return channels.co_subscribers(load_events(spark, tables_dir))


def channel_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the ten most similar channels for each channel."""
    return channels.channel_overlap(load_events(spark, tables_dir))


def subscription_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the subscription positions and zones for each user and channel."""
    return matching.zoned_subscriptions(*load_events_and_zones(spark, tables_dir))


def nearby_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each channel's pairs of users who subscribed within 1 km of each other."""
    return matching.nearby_subscribers(*load_events_and_zones(spark, tables_dir))


def uncontacted_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return nearby co-subscribers who have never been in contact, with their distance."""
    return matching.recommended_pairs(load_events(spark, tables_dir))


def ranked_friend_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top five friend suggestions for each user."""
    return matching.ranked_friend_suggestions(load_events(spark, tables_dir))


def friends_by_last_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return uncontacted co-subscribers whose latest positions are near each other."""
    return matching.friends_by_last_position(*load_events_and_zones(spark, tables_dir))


def recommendation_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return conversion rates for the recommendations as of ``BACKTEST_CUTOFF``."""
    return matching.recommendation_backtest(
        *load_events_and_zones(spark, tables_dir), BACKTEST_CUTOFF
    )


def nearest_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the five nearest users for each sender."""
    return nearby.nearest_users(load_events(spark, tables_dir))


def user_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return pairs of users who were near each other at about the same time."""
    return nearby.user_encounters(load_events(spark, tables_dir))


def reply_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each user's reply frequency and response time."""
    return ties.reply_times(load_events(spark, tables_dir))


def contact_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the distances between users who message each other."""
    return ties.contact_distances(load_events(spark, tables_dir))


def contact_triangles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure each user's local clustering in the contact graph."""
    return ties.contact_triangles(load_events(spark, tables_dir))
