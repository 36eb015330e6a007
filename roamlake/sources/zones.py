"""The city file (``id;city;lat;lng`` with decimal commas) and the zone table made from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit, ltrim, posexplode, split
from pyspark.sql.types import StringType, StructField, StructType

from roamlake.functions.geo import parse_degrees, is_valid_position
from roamlake.functions.times import FALLBACK_TIME_ZONE, city_time_zone
from roamlake.sources.schemas import SchemaError

CITY_FILE_COLUMNS = ("id", "city", "lat", "lng")
CITY_FILE_SEPARATOR = ";"
ZONE_SCHEMA = "zone_id BIGINT, city STRING, lat DOUBLE, lon DOUBLE, tz STRING"

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_BYTE_ORDER_MARK = "\ufeff"


def with_zone_timezones(
    zones: DataFrame, fallback: str = FALLBACK_TIME_ZONE
) -> DataFrame:
    """Derive ``tz`` from the city name, preserving any existing non-null values."""
    city_tz = city_time_zone("city", fallback)
    return zones.withColumn(
        "tz", coalesce("tz", city_tz) if "tz" in zones.columns else city_tz
    )


def parse_zones(cities: DataFrame) -> DataFrame:
    """Parse city records into the zone table, dropping rows with invalid IDs or coordinates."""
    parsed_zones = cities.withColumns(
        {
            "zone_id": expr("try_cast(id AS BIGINT)"),
            "lat": parse_degrees("lat"),
            "lon": parse_degrees("lng"),
        }
    )
    valid_zones = parsed_zones.filter("zone_id IS NOT NULL").filter(is_valid_position())
    return with_zone_timezones(valid_zones).select(
        "zone_id", "city", "lat", "lon", "tz"
    )


def read_zones(
    spark: SparkSession, path: str, sep: str = CITY_FILE_SEPARATOR
) -> DataFrame:
    """Read zones from a city CSV. Columns may be in any order and may include ``tz``."""
    reader = spark.read.options(sep=sep, **_CSV_OPTIONS)
    header = [
        name.lstrip(_BYTE_ORDER_MARK).strip() for name in reader.csv(path).columns
    ]
    missing = [name for name in CITY_FILE_COLUMNS if name not in header]
    if missing:
        raise SchemaError(
            f"The header of the city file {path} lacks {', '.join(missing)}"
        )
    schema = StructType([StructField(name, StringType()) for name in header])
    return parse_zones(reader.schema(schema).csv(path).fillna({"city": ""}))


def write_city_file(cities: DataFrame, path: str) -> None:
    """Write the columns ``id``, ``city``, ``lat`` and ``lng`` as a city CSV."""
    writer = cities.select(*CITY_FILE_COLUMNS).write
    writer.options(sep=CITY_FILE_SEPARATOR, **_CSV_OPTIONS).csv(path)


def read_edit_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read one hand-edited text file into ``line_no`` (1-based) and ``line`` columns."""
    text = ltrim("value", lit(_BYTE_ORDER_MARK))
    lines = spark.read.text(path, wholetext=True).select(
        posexplode(split(text, r"\r?\n"))
    )
    return lines.selectExpr("pos + 1L AS line_no", "col AS line")
