"""The stored zone table, and hand-edited changes to it: one ``id;city;lat;lng`` per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    isnull,
    lit,
    size,
    split,
    transform,
    trim,
    when,
)

from roamlake.functions.geo import parse_degrees, is_valid_position
from roamlake.operators.ranking import first_per_group
from roamlake.sources.publishing import recover_interrupted_rewrites, write_mart
from roamlake.sources.scratch import materialize
from roamlake.sources.zones import (
    CITY_FILE_COLUMNS,
    CITY_FILE_SEPARATOR,
    ZONE_SCHEMA,
    read_zones,
    with_zone_timezones,
)


def load_zones(spark: SparkSession, cities_path: str, zones_path: str) -> None:
    """Overwrite the stored zone table with the valid rows of a city file."""
    write_mart(read_zones(spark, cities_path), zones_path)


def parse_edit_lines(lines: DataFrame) -> DataFrame:
    """Parse numbered edit lines, skipping headers and blanks. Invalid lines get a ``reason``."""
    fields = transform(split("line", CITY_FILE_SEPARATOR), lambda field: trim(field))
    data_lines = lines.withColumn("fields", fields).filter(
        (trim("line") != "") & (col("fields") != lit(list(CITY_FILE_COLUMNS)))
    )
    parsed = data_lines.withColumns(
        {
            "zone_id": expr(
                r"if(fields[0] RLIKE r'^\d{1,18}\z', bigint(fields[0]), NULL)"
            ),
            "city": expr("get(fields, 1)"),
            "lat": parse_degrees("get(fields, 2)"),
            "lon": parse_degrees("get(fields, 3)"),
        }
    )
    rejection_reason = (
        when(size("fields") != len(CITY_FILE_COLUMNS), "field_count")
        .when(isnull("zone_id"), "bad_id")
        .when(col("city") == "", "empty_name")
        .when(~is_valid_position().eqNullSafe(True), "bad_centre")
    )
    return parsed.withColumn("reason", rejection_reason).drop("fields")


def edited_zones(zones: DataFrame, lines: DataFrame) -> DataFrame:
    """Merge the last valid edit for each ID into the zone table and add a ``change`` column.

    Zones are never deleted. A zone keeps its time zone unless its name changes.
    """
    valid_lines = parse_edit_lines(lines).filter("reason IS NULL")
    latest_edits = first_per_group(valid_lines, ["zone_id"], [desc("line_no")])
    change_expr = (
        "CASE WHEN old.lat IS NULL THEN 'added'"
        " WHEN new.lat != old.lat OR new.lon != old.lon THEN 'moved'"
        " WHEN new.city != old.city THEN 'renamed' ELSE 'unchanged' END AS change"
    )
    merged = zones.alias("old").join(latest_edits.alias("new"), "zone_id", "full")
    return with_zone_timezones(
        merged.selectExpr(
            "zone_id",
            *(
                f"coalesce(new.{name}, old.{name}) AS {name}"
                for name in ("city", "lat", "lon")
            ),
            "if(new.city != old.city, NULL, old.tz) AS tz",
            change_expr,
        )
    )


def upsert_zones(
    spark: SparkSession, zones_path: str, lines: DataFrame, quarantine_path: str
) -> DataFrame:
    """Upsert edit lines into the stored zone table and quarantine the invalid lines.

    Returns the ``change`` for every ``zone_id``. The upsert is idempotent.
    """
    rejected = parse_edit_lines(lines).filter("reason IS NOT NULL")
    write_mart(rejected.select("line_no", "line", "reason"), quarantine_path)
    recover_interrupted_rewrites(spark, zones_path)
    merged = materialize(
        edited_zones(spark.read.schema(ZONE_SCHEMA).parquet(zones_path), lines)
    )
    write_mart(merged.drop("change"), zones_path)
    return merged.select("zone_id", "change")
