"""Loaders for a tables directory, the exchange format for extracts: one Parquet table per input.

It contains ``geo_events`` and ``geo_events_next``, the place tables ``cities`` and ``suburbs``, and
``city_edit_lines``. Each package's ``queries`` module runs against such a directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roamlake.operators.zoning import ZoneIndex
from roamlake.sources.events import read_events
from roamlake.sources.zones import parse_zones

_PLACE_SCHEMA = "id BIGINT, city STRING, lat STRING, lng STRING"
_EDIT_LINE_SCHEMA = "line_no BIGINT, line STRING"


def table_path(tables_dir: str, name: str) -> str:
    """Return the path of the named table."""
    return f"{tables_dir}/{name}.parquet"


def load_events(
    spark: SparkSession, tables_dir: str, name: str = "geo_events"
) -> DataFrame:
    """Load an event table."""
    return read_events(spark, table_path(tables_dir, name))


def load_places(
    spark: SparkSession, tables_dir: str, name: str = "cities"
) -> DataFrame:
    """Load a place table, leaving its coordinates as unparsed strings."""
    return spark.read.schema(_PLACE_SCHEMA).parquet(table_path(tables_dir, name))


def load_zones(spark: SparkSession, tables_dir: str, name: str = "cities") -> ZoneIndex:
    """Build a zone index from a place table."""
    return ZoneIndex(parse_zones(load_places(spark, tables_dir, name)))


def load_edit_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the numbered lines of the city edits file."""
    return spark.read.schema(_EDIT_LINE_SCHEMA).parquet(
        table_path(tables_dir, "city_edit_lines")
    )


def load_events_and_zones(
    spark: SparkSession, tables_dir: str
) -> tuple[DataFrame, ZoneIndex]:
    """Load the events and the zone index, the inputs to most reports."""
    return load_events(spark, tables_dir), load_zones(spark, tables_dir)
