"""Load job: copy event files from a bucket to the lake and ingest them into the raw table.

Each run is named after its timestamp and persists every step under that name. Rerunning with the
same timestamp resumes an interrupted run and is a no-op for a completed one.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from fleetloom.functions.json import is_blank
from fleetloom.functions.time import as_utc, utc
from fleetloom.ingest.audits import plan_sync
from fleetloom.ingest.drift import with_undeclared_fields
from fleetloom.ingest.flatten import flatten_events, parse_lines
from fleetloom.session import run_concurrently
from fleetloom.sources.buckets import (
    LOAD_INTERVAL,
    Bucket,
    is_event_file,
    modified_in_last_interval,
)
from fleetloom.sources.folders import Folder
from fleetloom.sources.inputs import RAW_SCHEMA
from fleetloom.sources.lake import EVENTS_PREFIX, Lake, get_latest_versions
from fleetloom.sources.scratch import materialize
from fleetloom.sources.tables import (
    BatchTable,
    Table,
    create_empty_df,
    validate_column_types,
)

_MANIFEST_SCHEMA = "object_key string, etag string, stamp string"
_QUARANTINE_SCHEMA = "object_key string, line_text string"


class RawZone:
    """The folder that holds the raw table and its load metadata.

    By default, loads keep only the declared JSON fields. With `all_fields`, undeclared fields go into the
    `extra_fields` map column. Each path in `typed_fields` also gets its own column of the given type.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        all_fields: bool = False,
        typed_fields: Mapping[str, str] | None = None,
    ):
        self.spark, self.path = spark, path
        self.all_fields = all_fields or bool(typed_fields)
        self.typed_fields = typed_fields or {}
        self.table = BatchTable(
            spark, f"{path}/raw_data", widens=True, merge_every=None
        )
        self.declared = BatchTable(spark, self.table.folder.path, RAW_SCHEMA)
        self.quarantine = BatchTable(spark, f"{path}/corrupt_lines", _QUARANTINE_SCHEMA)
        self.manifests = BatchTable(spark, f"{path}/manifests", _MANIFEST_SCHEMA)
        self.flattened = BatchTable(spark, f"{path}/flattened", merge_every=None)

    def read(self, all_columns: bool = False) -> DataFrame:
        """Read the raw table. With `all_columns`, include columns added through schema evolution."""
        if not all_columns:
            return self.declared.read()
        empty_df = create_empty_df(self.spark, RAW_SCHEMA)
        return (
            empty_df.unionByName(self.table.read(), allowMissingColumns=True)
            if self.table.batches()
            else empty_df
        )

    def read_batch(self, batch: str) -> DataFrame:
        """Read one batch with the declared schema."""
        return self.declared.read([batch])

    def append_lines(
        self, lines_df: DataFrame, batch: str, loaded_at: datetime
    ) -> None:
        """Flatten and persist `lines_df`, then quarantine corrupt lines and append events to the raw table.

        The JSON is parsed once, and both tables are written concurrently from the result.
        """
        if self.is_loaded(batch):
            return
        parsed_df = parse_lines(lines_df)
        if self.all_fields:
            parsed_df = with_undeclared_fields(parsed_df, self.typed_fields)
            validate_column_types(parsed_df, self.read(all_columns=True).schema)
        self.flattened.append(
            parsed_df.withColumn("line_text", when(~col("is_event"), col("line_text"))),
            batch,
        )
        flattened_df = self.flattened.read([batch])
        corrupt_df = flattened_df.filter(
            ~col("is_event") & ~is_blank("line_text")
        ).select("object_key", "line_text")
        events_df = flattened_df.filter("is_event").drop(*lines_df.columns, "is_event")
        run_concurrently(
            self.spark,
            lambda: self.quarantine.append(corrupt_df, batch),
            lambda: self.table.append(
                events_df.withColumn("loaded_at", lit(as_utc(loaded_at))), batch
            ),
        )

    def is_loaded(self, batch: str) -> bool:
        return self.table.has(batch) and self.quarantine.has(batch)

    def append_parquet(self, path: str, batch: str) -> None:
        """Append already flattened rows from Parquet, matching columns by name and adding new ones.

        Missing or empty input is a no-op. Raises on a type mismatch with an existing column.
        """
        if not Folder(self.spark, path).has_files():
            return
        df = self.spark.read.parquet(path)
        if not df.isEmpty():
            validate_column_types(df, self.read(all_columns=True).schema)
            self.table.append(df, batch)


def format_run_name(now: datetime) -> str:
    """Return the run's batch name: its timestamp at second precision, in a format that `utc` can parse."""
    return as_utc(now).strftime("%Y%m%dT%H%M%SZ")


def load_hourly(bucket: Bucket, lake: Lake, zone: RawZone, now: datetime) -> None:
    """Run a full load if the lake has no event files, otherwise an incremental load of the hour ending at `now`."""
    if lake.has_events():
        load_last_hour(bucket, lake, zone, now)
    else:
        _load_objects(bucket.listing().filter(is_event_file()), bucket, lake, zone, now)


def load_last_hour(bucket: Bucket, lake: Lake, zone: RawZone, now: datetime) -> None:
    """Load the event files modified in the hour ending at `now`, regardless of the lake's contents."""
    _load_objects(
        bucket.listing().filter(is_event_file() & modified_in_last_interval(now)),
        bucket,
        lake,
        zone,
        now,
    )


def load_unseen(bucket: Bucket, lake: Lake, zone: RawZone, now: datetime) -> None:
    """Resume interrupted runs, then load event files whose content has not been ingested yet, regardless of age."""
    completed_runs = set(zone.table.batches()) & set(zone.quarantine.batches())
    for interrupted_run in sorted(set(zone.manifests.batches()) - completed_runs):
        _complete_load(bucket, lake, zone, utc(interrupted_run))
    manifests_df = zone.manifests.read()
    candidates_df = materialize(
        bucket.listing()
        .filter(is_event_file())
        .join(manifests_df, ["object_key", "stamp"], "left_anti")
    )
    _load_objects(
        candidates_df.join(manifests_df, ["object_key", "etag"], "left_anti"),
        bucket,
        lake,
        zone,
        now,
    )


def sync_lake(bucket: Bucket, lake: Lake) -> DataFrame:
    """Copy event files that are missing from the lake or whose content differs, and return their keys."""
    pending_df = materialize(
        plan_sync(bucket.listing(), lake.inventory()).filter(
            "action IN ('copy', 'refresh')"
        )
    )
    return bucket.copy(pending_df, lake)


def load_listed(
    keys_df: DataFrame, bucket: Bucket, lake: Lake, zone: RawZone, now: datetime
) -> DataFrame:
    """Load each `object_key` that still exists, and return a load summary for every requested key."""
    requested_df = keys_df.select("object_key").distinct()
    _load_objects(
        bucket.listing().join(requested_df, "object_key", "left_semi"),
        bucket,
        lake,
        zone,
        now,
    )

    run_name = format_run_name(now)
    status_df = requested_df.selectExpr(
        "object_key", "false AS found", "boolean(NULL) AS is_event"
    )
    if zone.table.has(run_name):
        status_df = status_df.union(
            zone.manifests.read([run_name]).selectExpr("object_key", "true", "NULL")
        )
        status_df = status_df.union(
            zone.flattened.read([run_name]).selectExpr("object_key", "true", "is_event")
        )
    return status_df.groupBy("object_key").agg(
        F.max("found").alias("found"),
        expr("count_if(is_event) AS loaded_rows"),
        expr("count_if(NOT is_event) AS skipped_lines"),
    )


def find_recently_changed_files(inventory_df: DataFrame, now: datetime) -> DataFrame:
    """Return the `object_key` of each lake event file updated in the hour ending at `now`, or later."""
    latest_df = get_latest_versions(
        inventory_df.filter(col("lake_key").startswith(EVENTS_PREFIX))
    )
    return latest_df.filter(col("updated_at") >= as_utc(now) - LOAD_INTERVAL).select(
        "object_key"
    )


def replace_with_recent(lake: Lake, target: Table, now: datetime) -> None:
    """Overwrite `target` with the events in the files from `find_recently_changed_files`. No-op if no files changed."""
    recent_files_df = find_recently_changed_files(lake.inventory(), now)
    if not recent_files_df.isEmpty():
        target.replace(
            flatten_events(lake.read_lines(recent_files_df)).drop("object_key")
        )


def _load_objects(
    objects_df: DataFrame, bucket: Bucket, lake: Lake, zone: RawZone, now: datetime
) -> None:
    run_name = format_run_name(now)
    if zone.is_loaded(run_name) or (
        not zone.manifests.has(run_name) and objects_df.isEmpty()
    ):
        return
    # Write the manifest first: copying changes the lake, so a retry would otherwise select different objects.
    zone.manifests.append(objects_df.select("object_key", "etag", "stamp"), run_name)
    _complete_load(bucket, lake, zone, now)


def _complete_load(bucket: Bucket, lake: Lake, zone: RawZone, now: datetime) -> None:
    copied_df = bucket.copy(zone.manifests.read([format_run_name(now)]), lake)
    zone.append_lines(lake.read_lines(copied_df), format_run_name(now), now)
