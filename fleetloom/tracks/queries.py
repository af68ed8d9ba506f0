"""Track query entry points that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from fleetloom.operators.sizing import sized_for
from fleetloom.sources.inputs import read_raw
from fleetloom.sources.scratch import materialize, scratch_folder
from fleetloom.sources.tables import Table
from fleetloom.tracks.episodes import stops, trips
from fleetloom.tracks.health import count_faults
from fleetloom.tracks.mileage import daily_distance, rank_weekly_top_vehicles
from fleetloom.tracks.positions import extract_legs, positions, read_reports, read_steps
from fleetloom.tracks.resample import resample_by_minute
from fleetloom.tracks.simplify import simplify_tracks
from fleetloom.tracks.speed_filter import find_speed_outliers


def vehicle_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's valid GPS positions, one per timestamp."""
    return positions(read_reports(spark, data_dir))


def vehicle_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance, duration and speed between each pair of consecutive positions."""
    return extract_legs(read_steps(spark, data_dir))


def vehicle_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's trips, defined as segments of continuous movement."""
    with sized_for(read_raw(spark, data_dir)):
        return materialize(trips(read_steps(spark, data_dir)))


def vehicle_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location and time range of each vehicle stop."""
    with sized_for(read_raw(spark, data_dir)):
        return materialize(stops(read_steps(spark, data_dir)))


def vehicle_daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily distance with rolling seven-day and cumulative totals, for maintenance planning."""
    return daily_distance(read_steps(spark, data_dir))


def weekly_busiest_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three vehicles by distance per organization and week."""
    return rank_weekly_top_vehicles(read_steps(spark, data_dir))


def track_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all tracks to one-minute intervals."""
    return resample_by_minute(read_steps(spark, data_dir))


def track_speed_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outlier positions that imply an implausible speed from the vehicle's last accepted position."""
    return find_speed_outliers(read_reports(spark, data_dir))


def tracker_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clock and GPS faults per vehicle, to identify trackers that need servicing."""
    return count_faults(read_raw(spark, data_dir))


def track_simplify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify daily tracks for maps and long-term storage, write them to a table and return its rows."""
    table = Table(spark, f"{scratch_folder(spark, 'tracks')}/simplified_tracks")
    return table.replace(simplify_tracks(read_reports(spark, data_dir)))
