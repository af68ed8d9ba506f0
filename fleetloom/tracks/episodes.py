"""Segment tracks into trips (consecutive moving legs) and stops (consecutive stationary legs).

This is a gaps-and-islands problem: every step that fails the moving or stationary condition starts a
new run. Its position begins the trip or stop, and the matching legs that follow make up the rest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, when

from fleetloom.functions.time import SECOND, micros_between
from fleetloom.tracks.positions import (
    IS_MOVING,
    IS_STATIONARY,
    TRACK_TIMELINE,
    VEHICLE_KEYS,
)

MIN_STOP_SECONDS = 120


def trips(steps: DataFrame) -> DataFrame:
    """Return one row per trip with its start and end position, leg count and distance."""
    is_moving = expr(f"coalesce({IS_MOVING}, false)")
    aggregations = {
        "started_at": (F.min, "updated_at"),
        "updated_at": (F.max, "updated_at"),
        "start_lat": (F.max, when(~is_moving, col("lat"))),
        "start_lng": (F.max, when(~is_moving, col("lng"))),
        "end_lat": (_latest_value, "lat"),
        "end_lng": (_latest_value, "lng"),
        "leg_count": (F.sum, is_moving.cast("long")),
        "distance_km": (F.sum, when(is_moving, col("distance_km"))),
    }
    return TRACK_TIMELINE.runs(
        steps, ~is_moving, aggregations, col("leg_count") > 0
    ).withColumnRenamed("updated_at", "ended_at")


def stops(steps: DataFrame, min_seconds: int = MIN_STOP_SECONDS) -> DataFrame:
    """Return one row per stop of at least `min_seconds`, located at the mean of its positions."""
    is_stationary = expr(f"coalesce({IS_STATIONARY}, false)")
    aggregations = {
        "arrived_at": (F.min, "updated_at"),
        "left_at": (F.max, "updated_at"),
        "position_count": (F.sum, lit(1)),
        "lat_sum": (F.sum, "lat"),
        "lng_sum": (F.sum, "lng"),
    }
    meets_min_duration = micros_between("arrived_at", "left_at") >= min_seconds * SECOND
    return TRACK_TIMELINE.runs(
        steps, ~is_stationary, aggregations, keep=meets_min_duration
    ).selectExpr(
        *VEHICLE_KEYS,
        "arrived_at",
        "left_at",
        "position_count",
        "lat_sum / position_count AS lat",
        "lng_sum / position_count AS lng",
    )


def _latest_value(value: Column | str) -> Column:
    return max_by(value, "updated_at")
