"""Load jobs and audits that run on a data directory. Jobs that write files use a new scratch directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from fleetloom.defaults import LOAD_TIME, RETENTION_TIME, TYPED_FIELDS
from fleetloom.ingest import audits
from fleetloom.ingest.compaction import compact
from fleetloom.ingest.drift import discover_fields
from fleetloom.ingest.flatten import faulty_lines, flatten_events
from fleetloom.plans.load import (
    RawZone,
    load_hourly,
    load_listed,
    find_recently_changed_files,
    replace_with_recent,
    sync_lake,
)
from fleetloom.plans.report import run_distance_report
from fleetloom.plans.upkeep import files_by_load_day, compact_small_files
from fleetloom.sources.buckets import (
    SnapshotBucket,
    is_event_file,
    modified_in_last_interval,
)
from fleetloom.sources.inputs import (
    BATCH_EXTRA_SCHEMA,
    EVENT_COLUMNS,
    EVENT_SCHEMA,
    input_path,
    read_input,
    read_raw,
)
from fleetloom.sources.lake import Lake, get_latest_versions
from fleetloom.sources.scratch import scratch_folder
from fleetloom.sources.tables import Table, create_empty_df


def json_flatten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each line that is a JSON object into columns, keeping its source file and line number."""
    return flatten_events(read_input(spark, data_dir, "source_lines"))


def json_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write event file lines that are corrupt or have a type mismatch to a quarantine table for repair."""
    quarantine = Table(spark, f"{scratch_folder(spark, 'load')}/faulty_lines")
    return quarantine.replace(
        faulty_lines(
            read_input(spark, data_dir, "source_lines").filter(is_event_file())
        )
    )


def json_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field in the bucket's files, with its observed types and when it was first seen."""
    return discover_fields(
        read_input(spark, data_dir, "source_lines"),
        read_input(spark, data_dir, "source_objects"),
    )


def lake_full_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy every object whose key ends in 'json' (including '.ndjson') and return metadata for the copies."""
    bucket = _source_bucket(spark, data_dir)
    lake = Lake(spark, scratch_folder(spark, "lake"))
    return lake.describe(
        bucket.copy(bucket.listing().filter(col("object_key").endswith("json")), lake)
    )


def lake_hourly_copy(
    spark: SparkSession, data_dir: str, now: datetime = LOAD_TIME
) -> DataFrame:
    """Copy the event files modified in the hour up to `now` and return metadata for the copies."""
    bucket = _source_bucket(spark, data_dir)
    lake = Lake(spark, scratch_folder(spark, "lake"))
    return lake.describe(
        bucket.copy(
            bucket.listing().filter(is_event_file() & modified_in_last_interval(now)),
            lake,
        )
    )


def lake_catch_up(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Copy the event files that the lake lacks or holds an old version of, and describe the copies.

    They replace the old ones in `lake_dir`, the folder that the lake's listing describes, if that is given.
    """
    lake = Lake(
        spark,
        lake_dir or scratch_folder(spark, "lake"),
        read_input(spark, data_dir, "lake_objects"),
    )
    return lake.describe(sync_lake(_source_bucket(spark, data_dir), lake))


def raw_first_load(
    spark: SparkSession, data_dir: str, now: datetime = LOAD_TIME
) -> DataFrame:
    """Run the hourly load on an empty lake and return the events in the raw table."""
    lake, zone = _create_lake_and_zone(spark)
    load_hourly(_source_bucket(spark, data_dir), lake, zone, now)
    return zone.read().select(*EVENT_COLUMNS)


def raw_widening_load(
    spark: SparkSession, data_dir: str, now: datetime = LOAD_TIME
) -> DataFrame:
    """Run an initial raw load that keeps all undeclared JSON fields in a map and also promotes some to columns."""
    scratch_dir = scratch_folder(spark, "load")
    zone = RawZone(
        spark, f"{scratch_dir}/raw", all_fields=True, typed_fields=TYPED_FIELDS
    )
    load_hourly(
        _source_bucket(spark, data_dir), Lake(spark, f"{scratch_dir}/lake"), zone, now
    )
    return zone.read(all_columns=True)


def raw_hourly_load(
    spark: SparkSession, data_dir: str, now: datetime = LOAD_TIME
) -> DataFrame:
    """Run one incremental hourly load on a copy of the raw table and return the result."""
    lake, zone = _create_lake_and_zone(
        spark, read_input(spark, data_dir, "lake_objects")
    )
    zone.table.append(read_raw(spark, data_dir), "history")
    load_hourly(_source_bucket(spark, data_dir), lake, zone, now)
    return zone.read()


def raw_recent_replace(
    spark: SparkSession, data_dir: str, now: datetime = LOAD_TIME
) -> DataFrame:
    """Overwrite a table with the events from lake files modified in the hour before `now` or later."""
    lake, zone = _create_lake_and_zone(
        spark, read_input(spark, data_dir, "lake_objects")
    )
    _source_bucket(spark, data_dir).copy(
        find_recently_changed_files(lake.inventory(), now), lake
    )
    target = Table(spark, f"{zone.path}/recent_events", EVENT_SCHEMA)
    replace_with_recent(lake, target, now)
    return target.read()


def raw_batch_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the pending batch, which has a different schema, to a copy of the raw table and return the result."""
    zone = RawZone(spark, scratch_folder(spark, "load"))
    zone.table.append(read_raw(spark, data_dir), "history")
    zone.append_parquet(input_path(data_dir, "merged_batch"), "merged")
    # An empty batch doesn't evolve the table schema, so add the columns that callers expect.
    return zone.read(all_columns=True).unionByName(
        create_empty_df(spark, BATCH_EXTRA_SCHEMA), allowMissingColumns=True
    )


def path_list_load(
    spark: SparkSession, data_dir: str, now: datetime = LOAD_TIME
) -> DataFrame:
    """Reload the event files in the lake inventory that are still in the bucket, and report each file's outcome."""
    keys = get_latest_versions(read_input(spark, data_dir, "lake_objects")).filter(
        is_event_file()
    )
    return load_listed(
        keys, _source_bucket(spark, data_dir), *_create_lake_and_zone(spark), now
    )


def bucket_to_distance_report(
    spark: SparkSession, data_dir: str, now: datetime = LOAD_TIME
) -> DataFrame:
    """Compute the average distance per operating period, end to end from the bucket's files."""
    return run_distance_report(
        spark, _source_bucket(spark, data_dir), scratch_folder(spark, "report"), now
    )


def raw_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the raw table with one row per group of duplicates."""
    return compact(
        read_raw(spark, data_dir),
        Table(spark, f"{scratch_folder(spark, 'load')}/raw_compacted"),
    )


def raw_small_file_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw table as one batch per load, compact all but the latest load day, and return daily file stats."""
    zone = RawZone(spark, scratch_folder(spark, "load"))
    zone.table.create_from(
        read_raw(spark, data_dir).withColumn(
            "batch", expr("'load_' || unix_micros(loaded_at)")
        )
    )
    counts_before = files_by_load_day(zone).selectExpr(
        "load_day", "files AS files_before"
    )
    compact_small_files(zone)
    return counts_before.join(files_by_load_day(zone), "load_day").select(
        "load_day",
        "load_count",
        "row_count",
        (col("load_day") < counts_before.agg(F.max("load_day")).scalar()).alias(
            "merged"
        ),
        "files_before",
        col("files").alias("files_after"),
        col("bytes").alias("bytes_after"),
    )


def hourly_window_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which event files the hourly runs picked up once, twice or never."""
    listing = read_input(spark, data_dir, "source_objects")
    runs = read_input(spark, data_dir, "load_runs")
    return audits.audit_hourly_windows(listing, runs)


def lake_sync_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which event files must be copied to sync the lake with the bucket."""
    return audits.plan_sync(
        read_input(spark, data_dir, "source_objects"),
        read_input(spark, data_dir, "lake_objects"),
    )


def lake_retention(
    spark: SparkSession, data_dir: str, now: datetime = RETENTION_TIME
) -> DataFrame:
    """List the object versions that the retention policy would delete at `now` (dry run)."""
    return audits.find_expired_versions(
        read_input(spark, data_dir, "lake_objects"), now
    )


def load_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the ingestion lag of events into the raw table, per organization and day."""
    return audits.profile_load_lag(read_raw(spark, data_dir))


def load_run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the run log against the rows that each scheduled run actually appended."""
    return audits.reconcile_runs(
        read_input(spark, data_dir, "load_runs"), read_raw(spark, data_dir)
    )


def _source_bucket(spark: SparkSession, data_dir: str) -> SnapshotBucket:
    return SnapshotBucket(
        read_input(spark, data_dir, "source_objects"),
        read_input(spark, data_dir, "source_lines"),
    )


def _create_lake_and_zone(
    spark: SparkSession, inventory: DataFrame | None = None
) -> tuple[Lake, RawZone]:
    scratch_dir = scratch_folder(spark, "load")
    return Lake(spark, f"{scratch_dir}/lake", inventory), RawZone(
        spark, f"{scratch_dir}/raw"
    )
