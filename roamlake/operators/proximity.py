"""Distance joins implemented as equi-joins on the cells of a global grid.

Each grid row is four search radii high and is divided into cells at least that wide. The search
radius around a point therefore overlaps one to four cells, 2.25 on average. Columns wrap around
at the antimeridian, and a row at a pole is a single cell.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from roamlake.functions.columns import prevent_filter_pushdown
from roamlake.functions.geo import (
    KM_PER_DEGREE,
    distance_km,
    round_half_up,
    is_valid_position,
)
from roamlake.operators.joins import pair_up

CELL_KEY = ("cell_row", "cell_column")

_CELL_SIZE_IN_RADII = 4
# Cells are slightly oversized so that floating-point error cannot drop a matching pair.
_DEGREES_PER_KM = 1.000001 / KM_PER_DEGREE


def with_distance_km(
    rows: DataFrame,
    lat1: str,
    lon1: str,
    lat2: str,
    lon2: str,
    digits: int | None = None,
) -> DataFrame:
    """Add ``distance_km`` between two positions in each row, or null if either is invalid."""
    both_valid = is_valid_position(lat1, lon1) & is_valid_position(lat2, lon2)
    distance = when(both_valid, distance_km(lat1, lon1, lat2, lon2))
    return rows.withColumn(
        "distance_km", distance if digits is None else round_half_up(distance, digits)
    )


def with_cell(points_df: DataFrame, radius_km: float | str) -> DataFrame:
    """Add the grid cell containing each point. ``radius_km`` is a number or a column name."""
    return _assign_grid_cells(
        points_df, radius_km, lambda coordinate, margin: f"floor({coordinate})"
    )


def explode_cells_in_radius(points_df: DataFrame, radius_km: float | str) -> DataFrame:
    """Explode each point into one row per grid cell that may overlap its search radius."""

    def cell_range_sql(coordinate: str, margin: str) -> str:
        return f"explode(sequence(floor({coordinate} - {margin}), floor({coordinate} + {margin})))"

    return _assign_grid_cells(points_df, radius_km, cell_range_sql)


def distance_join(
    left_df: DataFrame,
    right_df: DataFrame,
    radius_km: float | str,
    on: Sequence[str] = (),
    owner: str | None = None,
    where: str = "true",
) -> DataFrame:
    """Join rows that match on the ``on`` columns and are strictly less than ``radius_km`` apart.

    Both sides must have valid ``lat`` and ``lon``. ``right_df`` is replicated across cells, so it
    should be the smaller side. The result has the ``pair_up`` output columns plus ``distance_km``.
    ``where`` is a SQL predicate on the ``pair_up`` columns, applied before computing the distance.
    If ``radius_km`` is a column name, it must be included in ``on``.
    """
    candidates_df = pair_up(
        with_cell(left_df, radius_km),
        explode_cells_in_radius(right_df, radius_km),
        [*on, *CELL_KEY],
        owner,
    )
    distance = distance_km("lat_left", "lon_left", "lat_right", "lon_right")
    return (
        candidates_df.filter(
            f"({where}) AND abs(lat_left - lat_right) < {_radius_degrees_sql(radius_km)}"
        )
        .drop(*CELL_KEY)
        .withColumn("distance_km", prevent_filter_pushdown(distance))
        .filter(f"distance_km < double({radius_km})")
    )


def _radius_degrees_sql(radius_km: float | str) -> str:
    if not isinstance(radius_km, str) and not radius_km > 0:
        raise ValueError(f"The distance limit must be positive, not {radius_km}")
    return f"(double({radius_km}) * {_DEGREES_PER_KM!r}D)"


def _assign_grid_cells(
    points_df: DataFrame, radius_km: float | str, index_fn: Callable[[str, str], str]
) -> DataFrame:
    """Add grid cells. ``index_fn`` builds the index SQL from a coordinate and radius in cell units."""
    radius_deg = _radius_degrees_sql(radius_km)
    cell_height = f"({_CELL_SIZE_IN_RADII} * {radius_deg})"
    margin = f"{1 / _CELL_SIZE_IN_RADII}D"
    # The radius spans the most longitude at the grid row's poleward edge.
    edge_lat = f"least(90D, {cell_height} * greatest(-cell_row, cell_row + 1))"
    lon_span = f"asin(least(1D, sin(radians(least(90D, {radius_deg}))) / cos(radians({edge_lat}))))"
    num_columns = (
        f"greatest(1L, floor(2 * pi() / ({_CELL_SIZE_IN_RADII} * {lon_span})))"
    )
    column_index = index_fn(
        "lon / 360 * grid_columns", f"if(grid_columns = 1, 0D, {margin})"
    )
    return (
        points_df.selectExpr(
            "*", f"{index_fn(f'lat / {cell_height}', margin)} AS cell_row"
        )
        .withColumn("grid_columns", prevent_filter_pushdown(expr(num_columns)))
        .selectExpr("*", f"{column_index} AS cell_column")
        .selectExpr(
            *points_df.columns,
            "cell_row",
            "pmod(cell_column, grid_columns) AS cell_column",
        )
    )
