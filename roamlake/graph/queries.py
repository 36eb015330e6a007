"""Graph analysis queries over a tables directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roamlake.graph import groups, influence, neighbourhoods, paths
from roamlake.tables import load_events_and_zones, load_events


def contact_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the connected components of users linked by messages."""
    return groups.contact_components(load_events(spark, tables_dir))


def contact_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect communities in the contact graph."""
    return groups.contact_communities(load_events(spark, tables_dir))


def infer_home_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infer missing home cities from those of each user's contacts."""
    return groups.infer_home_city(*load_events_and_zones(spark, tables_dir))


def contact_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each user's PageRank in the contact graph."""
    return influence.contact_pagerank(load_events(spark, tables_dir))


def recommendation_hops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the hop distance in the contact graph for each recommended pair."""
    return paths.recommendation_hops(load_events(spark, tables_dir))


def user_neighbourhoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster users into dense neighbourhoods without using the city list."""
    return neighbourhoods.user_neighbourhoods(load_events(spark, tables_dir))
