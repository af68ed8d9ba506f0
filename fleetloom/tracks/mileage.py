"""Daily and weekly distance driven per vehicle, excluding reporting gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, row_number, unix_date

from fleetloom.functions.time import utc_day, utc_week
from fleetloom.sources.scratch import materialize
from fleetloom.tracks.positions import IS_OBSERVED, VEHICLE_KEYS


def daily_distance(steps: DataFrame) -> DataFrame:
    """Return each vehicle's distance per UTC day, with a rolling seven-calendar-day total and a cumulative total."""
    daily_totals = (
        steps.filter(IS_OBSERVED)
        .groupBy(*VEHICLE_KEYS, utc_day("updated_at").alias("drive_day"))
        .agg(count("*").alias("leg_count"), F.sum("distance_km").alias("distance_km"))
    )
    vehicle_window = Window.partitionBy(*VEHICLE_KEYS).orderBy("day_number")
    window_totals = {
        "week_km": F.sum("distance_km").over(vehicle_window.rangeBetween(-6, 0)),
        "odometer_km": F.sum("distance_km").over(vehicle_window),
    }
    return (
        daily_totals.withColumn("day_number", unix_date("drive_day"))
        .withColumns(window_totals)
        .drop("day_number")
    )


def rank_weekly_top_vehicles(steps: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` vehicles by distance per organization and UTC week, with their share of the fleet total.

    Distances are rounded to whole metres for ranking, so floating-point summation order cannot decide a tie.
    """
    week_keys = ["organization_id", "week_start"]
    week_start = utc_week("updated_at").alias("week_start")
    weekly_totals = materialize(
        steps.filter(IS_OBSERVED)
        .groupBy(*VEHICLE_KEYS, week_start)
        .agg(F.sum("distance_km").alias("distance_km"))
    )
    # Spark applies the limit on `place` in each task before the shuffle, so no task sorts a whole fleet.
    rank_window = Window.partitionBy(*week_keys).orderBy(
        expr("round(distance_km * 1000)").desc(), "vehicle_id"
    )
    top_vehicles = weekly_totals.withColumn(
        "place", row_number().over(rank_window)
    ).filter(col("place") <= top_n)
    fleet_totals = weekly_totals.groupBy(*week_keys).agg(
        F.sum("distance_km").alias("fleet_km")
    )
    return top_vehicles.join(fleet_totals, week_keys).selectExpr(
        *week_keys,
        "bigint(place) AS place",
        "vehicle_id",
        "distance_km",
        "try_divide(distance_km, fleet_km) AS fleet_share"
    )
