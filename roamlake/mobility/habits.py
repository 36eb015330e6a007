"""Home and work location inference, commute distance and radius of gyration per sender."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roamlake.functions.columns import row_count
from roamlake.functions.geo import EARTH_RADIUS_KM, distance_km, unit_vector
from roamlake.functions.times import to_local_time
from roamlake.operators.events import user_positions
from roamlake.operators.zoning import ZoneIndex

# Predicates for typical home and work hours, evaluated on the local time column ``shown``.
HOME_HOURS = "hour(shown) >= 20 OR hour(shown) < 7"
WORK_HOURS = "weekday(shown) < 5 AND hour(shown) BETWEEN 9 AND 16"


def user_commutes(
    events: DataFrame, zones: ZoneIndex, cells_per_degree: int = 128, min_days: int = 1
) -> DataFrame:
    """Compute the distance between each sender's top grid cells during home and work hours.

    Cells are ranked by distinct local days, so a burst of messages on one evening cannot dominate.
    Both cells need at least ``min_days`` of activity; ties go to the south-western cell.
    """

    def cell_centre_expr(column: str) -> str:
        return f"(floor({column} * {cells_per_degree}) + 0.5D) / {cells_per_degree} AS {column}"

    zoned_positions = zones.describe(zones.assign(user_positions(events)), tz="tz")
    return (
        zoned_positions.withColumn("shown", to_local_time("event_time", "tz"))
        .filter(f"({HOME_HOURS}) OR ({WORK_HOURS})")
        .selectExpr(
            "user_id",
            f"{HOME_HOURS} AS at_home",
            cell_centre_expr("lat"),
            cell_centre_expr("lon"),
            "shown",
        )
        .groupBy("user_id", "at_home", "lat", "lon")
        .agg(expr("count(DISTINCT date(shown)) AS days"))
        .filter(f"days >= {min_days}")
        .groupBy("user_id")
        .agg(
            expr("min(struct(-days, lat, lon, days)) FILTER (WHERE at_home) AS home"),
            expr(
                "min(struct(-days, lat, lon, days)) FILTER (WHERE NOT at_home) AS work"
            ),
        )
        .dropna()
        .selectExpr(
            "user_id",
            *(
                f"{location}.{field} AS {location}_{field}"
                for location in ("home", "work")
                for field in ("lat", "lon", "days")
            ),
        )
        .withColumn(
            "commute_km", distance_km("home_lat", "home_lon", "work_lat", "work_lon")
        )
    )


def roaming_radius(events: DataFrame) -> DataFrame:
    """Compute each sender's radius of gyration: the RMS distance of their points from the centroid.

    Using chord distances allows a single pass and works across the antimeridian. Unlike total
    distance travelled, the radius does not grow with message frequency.
    """
    variance_expr = " + ".join(f"var_pop({axis})" for axis in "xyz")
    return (
        user_positions(events)
        .distinct()
        .withColumns(unit_vector())
        .groupBy("user_id")
        .agg(
            row_count("points"),
            expr(f"{EARTH_RADIUS_KM}D * sqrt({variance_expr}) AS radius_km"),
        )
    )
