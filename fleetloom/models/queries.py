"""Query entry points that run the estimates and models on a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetloom.defaults import TRAINING_END, TRAINING_START
from fleetloom.functions.time import seconds_between
from fleetloom.models import trip_duration
from fleetloom.models.forecast import forecast_activity
from fleetloom.models.next_cell import predict_next_cells
from fleetloom.models.sketches import daily_summaries, estimate_distinct_counts
from fleetloom.models.speeds import hourly_speed_quantiles, detect_vehicle_day_anomalies
from fleetloom.models.standby import assign_standby_points
from fleetloom.operators.sizing import sized_for
from fleetloom.places.traffic import extract_cell_moves
from fleetloom.sources.inputs import read_raw
from fleetloom.sources.scratch import materialize, scratch_folder
from fleetloom.sources.tables import Table
from fleetloom.tracks.positions import VEHICLE_KEYS, read_steps
from fleetloom.tracks.queries import vehicle_positions, vehicle_stops, vehicle_trips
from fleetloom.warehouse.staging import stage_events


def approx_distinct_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vehicles and locations per day, per month and overall from persisted daily summaries."""
    table = Table(spark, f"{scratch_folder(spark, 'models')}/daily_summaries")
    return estimate_distinct_counts(
        table.replace(daily_summaries(stage_events(read_raw(spark, data_dir))))
    )


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate driving speed percentiles by organization and hour of day, as an indicator of congestion."""
    return hourly_speed_quantiles(read_steps(spark, data_dir))


def vehicle_day_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every vehicle-day, flagging those whose speed is an outlier within the organization."""
    return detect_vehicle_day_anomalies(read_steps(spark, data_dir))


def next_cell_model(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Predict the most likely next cell for each cell and evaluate it on moves after the training period."""
    return predict_next_cells(
        extract_cell_moves(read_steps(spark, data_dir)), training_end
    )


def trip_duration_model(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Train and persist a model on earlier trips, then return actual and predicted durations for later trips."""
    trips = materialize(vehicle_trips(spark, data_dir))
    table = Table(spark, f"{scratch_folder(spark, 'models')}/trip_duration")
    actual_seconds = seconds_between("started_at", "ended_at").alias("actual_seconds")
    with sized_for(trips):
        model = table.replace(
            trip_duration.train(trips.filter(col("ended_at") < training_end))
        )
        scored = trip_duration.predict(
            model, trips.filter(col("started_at") >= training_end)
        )
        return materialize(
            scored.select(
                *VEHICLE_KEYS, "started_at", actual_seconds, "predicted_seconds"
            )
        )


def fleet_activity_forecast(
    spark: SparkSession,
    data_dir: str,
    training_start: datetime = TRAINING_START,
    training_end: datetime = TRAINING_END,
) -> DataFrame:
    """Return a one-week forecast of hourly active vehicles per organization, alongside the actual counts."""
    return forecast_activity(
        vehicle_positions(spark, data_dir), training_start, training_end
    )


def standby_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each stop to the nearest of up to five standby points in its region."""
    return assign_standby_points(vehicle_stops(spark, data_dir))
