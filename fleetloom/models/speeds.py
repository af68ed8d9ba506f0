"""Hourly driving speed percentiles and speed anomaly detection per organization."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, percentile_approx, when

from fleetloom.functions.time import utc_day, utc_hour_of_day
from fleetloom.operators.quantiles import compute_medians
from fleetloom.sources.scratch import materialize
from fleetloom.tracks.positions import VEHICLE_KEYS, filter_driving_steps

# The rank error of an approximate quantile is at most the group size divided by this value.
RANK_ACCURACY = 5_000

# The anomaly threshold is 3.5 standard deviations, each estimated as 1.4826 times the median absolute deviation (MAD).
MARGIN_PER_DEVIATION = 3.5 * 1.4826
MIN_VEHICLE_DAYS = 5


def hourly_speed_quantiles(steps: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of driving speed per organization and UTC hour."""
    return (
        filter_driving_steps(steps)
        .groupBy("organization_id", utc_hour_of_day("updated_at").alias("hour_of_day"))
        .agg(
            count("*").alias("leg_count"),
            percentile_approx("speed_kmh", [0.5, 0.9, 0.99], RANK_ACCURACY).alias(
                "kmh"
            ),
        )
        .selectExpr(
            "* EXCEPT (kmh)",
            "kmh[0] AS p50_kmh",
            "kmh[1] AS p90_kmh",
            "kmh[2] AS p99_kmh",
        )
    )


def detect_vehicle_day_anomalies(steps: DataFrame) -> DataFrame:
    """Flag vehicle-days whose driving speed differs from the organization's median by more than a MAD-based margin."""
    org_keys = ["organization_id"]
    daily_speeds = materialize(
        filter_driving_steps(steps)
        .groupBy(*VEHICLE_KEYS, utc_day("updated_at").alias("drive_day"))
        .agg(expr("3600 * sum(distance_km) / sum(seconds) AS day_kmh"))
    )
    baselines = materialize(
        compute_medians(daily_speeds, org_keys, "day_kmh", "usual_kmh").join(
            daily_speeds.groupBy(*org_keys).count(), org_keys
        )
    )
    deviations = daily_speeds.join(baselines, org_keys).withColumn(
        "departure", expr("abs(day_kmh - usual_kmh)")
    )
    mad_by_org = materialize(
        compute_medians(deviations, org_keys, "departure", "deviation")
    )
    margin = when(
        col("count") >= MIN_VEHICLE_DAYS, MARGIN_PER_DEVIATION * col("deviation")
    )
    return (
        deviations.join(mad_by_org, org_keys)
        .withColumn("margin_kmh", margin)
        .selectExpr(
            *daily_speeds.columns,
            "usual_kmh",
            "margin_kmh",
            "coalesce(departure > margin_kmh, false) AS is_anomaly",
        )
    )
