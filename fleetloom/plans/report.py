"""End-to-end pipeline from event files to the average distance per operating period."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetloom.periods.distance import average_distances
from fleetloom.periods.revisions import get_current_periods, extract_revisions
from fleetloom.plans.load import RawZone, load_unseen
from fleetloom.plans.warehouse import Warehouse
from fleetloom.session import run_concurrently
from fleetloom.sources.buckets import Bucket
from fleetloom.sources.lake import Lake
from fleetloom.sources.tables import Table
from fleetloom.tracks.positions import extract_position_reports, build_track_steps
from fleetloom.warehouse.staging import stage_events


def run_distance_report(
    spark: SparkSession, bucket: Bucket, home: str, now: datetime
) -> DataFrame:
    """Run the load, build, test and report stages, with all tables under `home`, and return the saved report.

    Data test failures are recorded but don't block the report. An interrupted job can be rerun with
    the same or a later `now` without loading any file twice.
    """
    zone = RawZone(spark, f"{home}/raw")
    warehouse = Warehouse(spark, f"{home}/warehouse")
    load_unseen(bucket, Lake(spark, f"{home}/lake"), zone, now)
    raw_df = zone.read()
    warehouse.build(raw_df)

    # Read from staging, because the append-only fact table contains duplicates and misses late-arriving rows.
    staged_df = stage_events(raw_df)
    report_df = average_distances(
        build_track_steps(extract_position_reports(staged_df)),
        get_current_periods(extract_revisions(staged_df)),
    )
    table = Table(spark, f"{home}/reports/avg_distance_per_period")
    _, saved_df = run_concurrently(
        spark, lambda: warehouse.test(raw_df), lambda: table.replace(report_df)
    )
    return saved_df
