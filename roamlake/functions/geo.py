"""Coordinate and great-circle distance helpers."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)
MAX_EARTH_DISTANCE_KM = math.pi * EARTH_RADIUS_KM


def is_valid_position(lat: str = "lat", lon: str = "lon") -> Column:
    """Check that ``lat`` is in [-90, 90] and ``lon`` in [-180, 180]. Never true for NaN or null."""
    return expr(f"{lat} >= -90 AND {lat} <= 90 AND {lon} >= -180 AND {lon} <= 180")


def distance_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Return the haversine distance between valid positions in degrees, or null for null input."""
    haversine = (
        f"pow(sin(radians({lat2} - {lat1}) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2}))"
        f" * pow(sin(radians({lon2} - {lon1}) / 2), 2)"
    )
    # For antipodal points, rounding error can push the term above 1, making asin return NaN.
    return expr(f"{2 * EARTH_RADIUS_KM}D * nanvl(asin(sqrt({haversine})), pi() / 2)")


def km_to_unit_chord(km: float) -> float:
    """Convert a great-circle distance in kilometres to a chord length on the unit sphere."""
    return 2 * math.sin(min(km, MAX_EARTH_DISTANCE_KM) / EARTH_RADIUS_KM / 2)


def round_half_up(distance: Column, digits: int) -> Column:
    """Round a non-negative double half up, avoiding Spark's conversion to decimal."""
    scale = 10.0**digits
    return floor(distance * scale + 0.5) / scale


def km_to_metres(km: Column) -> Column:
    """Convert kilometres to metres, rounded to the nearest integer."""
    return floor(km * 1000.0 + 0.5)


def unit_vector(lat: str = "lat", lon: str = "lon") -> dict[str, Column]:
    """Return a position's unit-sphere ``x``, ``y`` and ``z`` columns, for ``withColumns``."""
    return {
        "x": expr(f"cos(radians({lat})) * cos(radians({lon}))"),
        "y": expr(f"cos(radians({lat})) * sin(radians({lon}))"),
        "z": expr(f"sin(radians({lat}))"),
    }


def z_order(lat: str = "lat", lon: str = "lon") -> Column:
    """Return the Z-order (Morton) code. Positions with similar codes are usually close together."""

    def spread_bits(degrees: str) -> str:
        # Parsing the binary digits as base 4 interleaves them with zero bits.
        return f"CAST(conv(bin(floor(({degrees} + 180) * {2**21})), 4, 10) AS BIGINT)"

    return expr(f"2 * {spread_bits(lat)} + {spread_bits(lon)}")


def parse_degrees(text: str) -> Column:
    """Trim spaces and parse a plain decimal with a comma or point separator; null if invalid."""
    return expr(
        rf"CASE WHEN trim({text}) RLIKE r'^-?[0-9]+([,.][0-9]+)?\z'"
        f" THEN try_cast(replace(trim({text}), ',', '.') AS DOUBLE) END"
    )
