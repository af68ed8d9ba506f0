"""Operating-period and duty queries over a data directory."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetloom.defaults import RUN_CUTOFFS
from fleetloom.operators.sizing import sized_for
from fleetloom.periods import coverage, duty, schedule
from fleetloom.periods.revisions import (
    PeriodHistory,
    get_current_periods,
    extract_revisions,
)
from fleetloom.plans.warehouse import Warehouse
from fleetloom.sources.inputs import read_raw, split_by_load_time
from fleetloom.sources.scratch import materialize, scratch_folder
from fleetloom.tracks.positions import (
    extract_position_reports,
    read_reports,
    read_steps,
    build_track_steps,
)
from fleetloom.tracks.queries import vehicle_positions
from fleetloom.warehouse.staging import stage_events


def operating_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current organization, start and finish of each operating period."""
    return get_current_periods(
        extract_revisions(stage_events(read_raw(spark, data_dir)))
    )


def operating_period_history(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = RUN_CUTOFFS[-1:]
) -> DataFrame:
    """Return every version of each period, built incrementally from batches split at `cutoffs`."""
    history = PeriodHistory(spark, scratch_folder(spark, "period-history"))
    for batch_id, raw in enumerate(
        split_by_load_time(read_raw(spark, data_dir), cutoffs), 1
    ):
        history.merge(stage_events(raw), batch_id)
    return history.read()


def exclusive_period_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distance per period, counting each leg once so that period and off-period distances sum to the mileage."""
    return coverage.exclusive_distances(
        read_steps(spark, data_dir), operating_periods(spark, data_dir)
    )


def off_period_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance each vehicle drove outside any operating period."""
    return coverage.distance_outside_periods(
        read_steps(spark, data_dir), operating_periods(spark, data_dir)
    )


def unannounced_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each organization's off-period driving intervals, which may indicate missing periods."""
    return coverage.service_outside_periods(
        read_steps(spark, data_dir), operating_periods(spark, data_dir)
    )


def period_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of an organization's periods that overlap and therefore double-count driving."""
    return schedule.find_overlapping_periods(operating_periods(spark, data_dir))


def service_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each organization's continuous service windows and the gaps between them."""
    return schedule.build_service_windows(operating_periods(spark, data_dir))


def registration_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each duty session with the distance driven in it."""
    sessions = duty.build_duty_sessions(_read_registrations(spark, data_dir))
    return duty.session_distances(read_steps(spark, data_dir), sessions)


def unregistered_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions that vehicles reported while they were not registered."""
    return duty.positions_off_duty(
        read_reports(spark, data_dir), _read_registrations(spark, data_dir)
    )


def peak_registered_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of vehicles concurrently on duty in each operating period."""
    return duty.peak_on_duty(
        duty.build_duty_sessions(_read_registrations(spark, data_dir)),
        operating_periods(spark, data_dir),
    )


def _read_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    return duty.filter_registration_events(stage_events(read_raw(spark, data_dir)))
