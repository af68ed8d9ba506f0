"""Distance and grid functions for a spherical Earth. Coordinates are in degrees."""

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, expr, floor

EARTH_RADIUS_KM = 6371.0088


def great_circle_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Return the haversine distance in km: exactly 0 for identical points, null if any coordinate is null."""
    haversine = (
        f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2)"
        f" + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lng_b} - {lng_a}) / 2), 2)"
    )
    not_null = f"{lat_a} + {lng_a} + {lat_b} + {lng_b} IS NOT NULL"
    return expr(
        f"CASE WHEN {not_null} THEN {2 * EARTH_RADIUS_KM}d * asin(sqrt(least({haversine}, 1))) END"
    )


def great_circle_km_numpy(lat_a, lng_a, lat_b, lng_b) -> np.ndarray:
    """NumPy implementation of `great_circle_km` for steps that run in Python."""
    haversine = (
        np.sin(np.radians(lat_b - lat_a) / 2) ** 2
        + np.cos(np.radians(lat_a))
        * np.cos(np.radians(lat_b))
        * np.sin(np.radians(lng_b - lng_a) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(haversine, 1)))


def is_valid_coordinate(lat: str, lng: str) -> Column:
    """Check whether both coordinates are in range; never true for null or NaN."""
    return expr(f"{lat} BETWEEN -90 AND 90 AND {lng} BETWEEN -180 AND 180")


def grid_index(degrees: str, cells_per_degree: int | Column) -> Column:
    """Return the grid row index for a latitude, or the column index for a longitude."""
    return floor(col(degrees) * cells_per_degree)


def encode_cell_id(y: str, x: str) -> Column:
    """Encode a grid cell's row and column as one integer that sorts by row, then by column."""
    return expr(f"shiftleft(bigint({y}), 32) + ({x})")


def decode_cell_id(cell_id: str, y: str, x: str) -> tuple[Column, Column]:
    """Decode an id produced by `encode_cell_id` into columns named `y` and `x`."""
    row = f"shiftright({cell_id} + {1 << 31}, 32)"
    return expr(row).alias(y), expr(f"{cell_id} - shiftleft({row}, 32)").alias(x)


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the straight-line chord length, both in km."""
    return 2 * EARTH_RADIUS_KM * math.sin(arc_km / (2 * EARTH_RADIUS_KM))
