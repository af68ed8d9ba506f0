"""The three representations of a vehicle's track that downstream jobs build on.

* Reports are the valid coordinates a vehicle sent, including duplicates and unparseable timestamps.
* Positions are the reports deduplicated to one per vehicle and timestamp.
* Steps are the positions, each enriched with the leg from the previous position.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fleetloom.functions.evaluation import once, filter_not_null
from fleetloom.functions.geo import great_circle_km, is_valid_coordinate
from fleetloom.functions.time import seconds_between
from fleetloom.operators.timeline import Timeline
from fleetloom.sources.inputs import read_raw
from fleetloom.warehouse.staging import stage_events

# Vehicle IDs are only unique within an organization.
VEHICLE_KEYS = ("organization_id", "vehicle_id")
TRACK_TIMELINE = Timeline(VEHICLE_KEYS, "updated_at")
POSITION_COLUMNS = [*VEHICLE_KEYS, "updated_at", "lat", "lng"]
POSITION_SCHEMA = "organization_id string, vehicle_id string, updated_at timestamp, lat double, lng double"

# Thresholds for classifying a leg as a reporting gap, stationary, or a GPS error, respectively.
MAX_REPORT_GAP_SECONDS = 300
MIN_MOVING_KMH = 3
MAX_PLAUSIBLE_KMH = 150

IS_OBSERVED = f"seconds <= {MAX_REPORT_GAP_SECONDS}"
IS_MOVING = f"{IS_OBSERVED} AND speed_kmh >= {MIN_MOVING_KMH}"
IS_STATIONARY = f"{IS_OBSERVED} AND speed_kmh < {MIN_MOVING_KMH}"
IS_DRIVING = f"{IS_MOVING} AND speed_kmh <= {MAX_PLAUSIBLE_KMH}"


def vehicle_events(staged: DataFrame) -> DataFrame:
    """Return vehicle events of any type with a non-null vehicle ID, organization ID and timestamp."""
    return filter_not_null(filter_vehicle_events(staged), "updated_at")


def filter_vehicle_events(staged: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the staged vehicle rows with non-null keys. Selecting only the keys avoids timestamp parsing."""
    return staged.filter(
        "entity_type = 'vehicle' AND organization_id IS NOT NULL AND entity_id IS NOT NULL"
    ).selectExpr(
        "organization_id",
        "entity_id AS vehicle_id",
        "updated_at",
        "event_type",
        "entity_location_lat AS lat",
        "entity_location_lng AS lng",
        *extra_columns,
    )


def extract_position_reports(staged: DataFrame) -> DataFrame:
    """Return the vehicle rows with a valid latitude and longitude."""
    return (
        filter_vehicle_events(staged)
        .filter(is_valid_coordinate("lat", "lng"))
        .select(*POSITION_COLUMNS)
    )


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read position reports from the raw table in `data_dir`."""
    return extract_position_reports(stage_events(read_raw(spark, data_dir)))


def positions(reports: DataFrame, timeline: Timeline = TRACK_TIMELINE) -> DataFrame:
    """Deduplicate reports per vehicle and timestamp, keeping the smallest latitude, then longitude."""
    return timeline.least_per_instant(
        filter_not_null(reports, "updated_at"), "lat", "lng"
    )


def read_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read positions from the raw table in `data_dir`, keeping each vehicle in one partition unless it is skewed."""
    reports = read_reports(spark, data_dir)
    return positions(reports, TRACK_TIMELINE.fitted_to(reports)).select(
        *POSITION_COLUMNS
    )


def build_track_steps(reports: DataFrame) -> DataFrame:
    """Build the steps of all vehicles, using a single shuffle unless a vehicle has too many reports."""
    timeline = TRACK_TIMELINE.fitted_to(reports)
    return with_legs(positions(reports, timeline), timeline)


def read_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read track steps from the raw table in `data_dir`."""
    return build_track_steps(read_reports(spark, data_dir))


def with_legs(track: DataFrame, timeline: Timeline = TRACK_TIMELINE) -> DataFrame:
    """Convert positions to steps. The leg columns are null for a vehicle's first position.

    Adds `from_at`, `from_lat`, `from_lng`, `seconds`, `distance_km` and `speed_kmh`.
    """
    lagged = timeline.lag(track, from_at="updated_at", from_lat="lat", from_lng="lng")
    return (
        lagged.withColumn(
            "distance_km", great_circle_km("from_lat", "from_lng", "lat", "lng")
        )
        .withColumn("seconds", seconds_between("from_at", "updated_at"))
        .withColumn("speed_kmh", expr("3600 * distance_km / seconds"))
    )


def filter_driving_steps(steps: DataFrame) -> DataFrame:
    """Return the steps that are moving at a plausible speed, excluding reporting gaps."""
    return steps.withColumn("speed_kmh", once("speed_kmh")).filter(IS_DRIVING)


def extract_legs(steps: DataFrame) -> DataFrame:
    """Return one row per pair of consecutive positions of a vehicle, regardless of the gap between them."""
    return steps.filter("from_at IS NOT NULL").selectExpr(
        *VEHICLE_KEYS,
        "from_at",
        "updated_at AS to_at",
        "seconds",
        "distance_km",
        "speed_kmh",
    )
