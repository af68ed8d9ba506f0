"""Resample tracks to a fixed interval, for playback and for comparing vehicles."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, sequence, timestamp_micros, when

from fleetloom.functions.time import MINUTE, micros_between, time_bucket
from fleetloom.tracks.positions import IS_OBSERVED, VEHICLE_KEYS


def resample_by_minute(steps: DataFrame) -> DataFrame:
    """Return a position at each whole minute, either as reported or linearly interpolated along a leg.

    Reporting gaps are not filled, and tracks are not extrapolated beyond their endpoints.
    """
    minute_after_leg_start = time_bucket("from_at", MINUTE) + 1
    position_minute_ceil = time_bucket("updated_at", MINUTE, shift=MINUTE - 1)
    minute_bounds = {
        "first_minute": when(expr(IS_OBSERVED), minute_after_leg_start).otherwise(
            position_minute_ceil
        ),
        "last_minute": time_bucket("updated_at", MINUTE),
    }
    return (
        steps.withColumns(minute_bounds)
        .filter("first_minute <= last_minute")
        .withColumn("minute", explode(sequence("first_minute", "last_minute")))
        .withColumn("minute_at", timestamp_micros(col("minute") * MINUTE))
        .withColumn(
            "progress",
            micros_between("from_at", "minute_at")
            / micros_between("from_at", "updated_at"),
        )
        .selectExpr(
            *VEHICLE_KEYS,
            "minute_at",
            "if(minute_at = updated_at, lat, from_lat + (lat - from_lat) * progress) AS lat",
            "if(minute_at = updated_at, lng, from_lng + (lng - from_lng) * progress) AS lng",
            "minute_at != updated_at AS interpolated",
        )
    )
