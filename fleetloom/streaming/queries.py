"""Query entry points that replay a data directory's history through each streaming job in several batches."""

import math

from pyspark.sql import DataFrame, SparkSession

from fleetloom.defaults import RUN_CUTOFFS
from fleetloom.sources.buckets import SnapshotBucket
from fleetloom.sources.folders import Folder
from fleetloom.sources.inputs import (
    EVENT_COLUMNS,
    read_input,
    read_raw,
    split_by_load_time,
)
from fleetloom.sources.lake import Lake
from fleetloom.sources.scratch import scratch_folder
from fleetloom.streaming.contact import ReportingSessions, SilenceAlerts
from fleetloom.streaming.distance import PeriodDistances
from fleetloom.streaming.events import CorrectedFact, DistinctEvents
from fleetloom.streaming.fleet import FleetWindows, LiveFleetState
from fleetloom.streaming.ingest import RawIngest
from fleetloom.streaming.job import StreamJob


def stream_raw_ingest(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Ingest all source files through a watched directory and return the events in the raw table."""
    home = scratch_folder(spark, "stream")
    lines = read_input(spark, data_dir, "source_lines")
    lake = Lake(spark, f"{home}/lake", watched=True)
    object_keys = lines.select("object_key").distinct()
    Folder(spark, lake.raw_folder).create()
    files = SnapshotBucket(object_keys, lines).copy(object_keys, lake)
    job = RawIngest(spark, home)
    job.catch_up(lake.raw_folder, math.ceil(files.count() / num_batches))
    return job.read().select(*EVENT_COLUMNS)


def stream_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged events, deduplicated regardless of how often or how late they were delivered."""
    return _replay(DistinctEvents, spark, data_dir)


def stream_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event fact table with later deliveries upserted over earlier ones."""
    return _replay(CorrectedFact, spark, data_dir)


def stream_period_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incrementally maintained report of average distance per operating period."""
    return _replay(PeriodDistances, spark, data_dir)


def stream_live_fleet_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's latest position and registration status for the live map."""
    return _replay(LiveFleetState, spark, data_dir)


def stream_fleet_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active vehicle and event counts per organization in 15-minute sliding windows."""
    return _replay(FleetWindows, spark, data_dir)


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's sessions of continuous reporting."""
    return _replay(ReportingSessions, spark, data_dir)


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for registered vehicles that sent no events for over ten minutes."""
    return _replay(SilenceAlerts, spark, data_dir)


def _replay(
    job_class: type[StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    return job_class(spark, scratch_folder(spark, "stream")).replay(
        split_by_load_time(read_raw(spark, data_dir), RUN_CUTOFFS)
    )
