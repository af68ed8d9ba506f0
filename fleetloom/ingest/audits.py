"""Ingestion audits: missed files, stale copies, expired versions and late-arriving events."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    lit,
    struct,
    unix_micros,
    when,
)

from fleetloom.functions.time import (
    DAY,
    HOUR,
    as_utc,
    micros_between,
    seconds_between,
    time_bucket,
    utc_day,
)
from fleetloom.operators.joins import join_null_safe
from fleetloom.operators.quantiles import percentile_rank, values_at_ranks
from fleetloom.sources.buckets import is_event_file
from fleetloom.sources.inputs import EVENT_COLUMNS
from fleetloom.sources.lake import get_latest_versions
from fleetloom.sources.scratch import materialize
from fleetloom.warehouse.staging import stage_events

RETENTION_DAYS = 30
LATE_AFTER_SECONDS = 7200


def audit_hourly_windows(listing: DataFrame, runs: DataFrame) -> DataFrame:
    """Count the successful runs whose one-hour lookback window covered each event file.

    `status` is 'once' or 'repeated' for covered files. An uncovered file is 'lost' if a successful run
    started after it was written, and 'pending' otherwise.
    """
    successful_runs = runs.filter(
        "outcome = 'success' AND started_at IS NOT NULL"
    ).select("started_at", "run_id")
    start_hour = time_bucket("started_at", HOUR)
    windows = successful_runs.withColumn(
        "hour", explode(array(start_hour - 1, start_hour))
    )
    same_hour = time_bucket("last_modified", HOUR) == col("hour")
    status = (
        when(col("run_count") == 1, "once")
        .when(col("run_count") > 1, "repeated")
        .when(
            successful_runs.agg(F.max("started_at")).scalar() > col("last_modified"),
            "lost",
        )
        .otherwise("pending")
    )
    return (
        listing.filter(is_event_file())
        .join(
            windows,
            same_hour & micros_between("last_modified", "started_at").between(0, HOUR),
            "left",
        )
        .groupBy("object_key", "last_modified")
        .agg(
            count("run_id").alias("run_count"),
            F.min(struct("started_at", "run_id")).alias("first"),
        )
        .select(
            "object_key",
            "run_count",
            col("first.run_id").alias("first_run_id"),
            status.alias("status"),
        )
    )


def reconcile_runs(runs: DataFrame, raw: DataFrame) -> DataFrame:
    """Count the raw rows and duplicates loaded by each logged run, matching `loaded_at` to `started_at`.

    A successful run is 'loaded' or 'empty'. Any other run is 'idle', or 'partial' if it still wrote rows.
    If runs share a start time, rows are attributed to the first successful one (or the first, if none
    succeeded) and the others are 'shared_start'. Runs that started after the table's latest load are
    'unknown'. Loads that match no logged run are reported as separate 'unlogged' rows.
    """
    loads = materialize(
        raw.groupBy(col("loaded_at").alias("started_at")).agg(
            count("*").alias("appended")
        )
    )
    first_loads = raw.groupBy(*EVENT_COLUMNS).agg(
        F.min("loaded_at").alias("started_at")
    )
    new_event_counts = first_loads.groupBy("started_at").agg(count("*").alias("new"))
    owners = runs.groupBy("started_at").agg(
        expr("min(struct(NOT outcome <=> 'success', run_id)).run_id AS claimant")
    )
    load_counts = loads.join(new_event_counts, "started_at", "left")
    joined = runs.join(owners, "started_at", "left").join(
        load_counts, "started_at", "full"
    )
    return joined.withColumn(
        "last_load", loads.agg(F.max("started_at")).scalar()
    ).selectExpr(
        *runs.columns,
        "if(run_id <=> claimant, coalesce(appended, 0), 0) AS row_count",
        "if(run_id <=> claimant, coalesce(appended, 0) - coalesce(new, 0), 0) AS repeated_rows",
        """CASE WHEN run_id IS NULL THEN 'unlogged'
                WHEN coalesce(started_at > last_load, started_at IS NOT NULL) THEN 'unknown'
                WHEN appended IS NOT NULL AND run_id != claimant THEN 'shared_start'
                WHEN outcome = 'success' THEN nvl2(appended, 'loaded', 'empty')
                ELSE nvl2(appended, 'partial', 'idle') END AS status""",
    )


def plan_sync(listing: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return the action needed to sync each file from the bucket to the lake, comparing ETags, not timestamps."""
    lake_files = (
        get_latest_versions(inventory)
        .filter(is_event_file())
        .withColumnRenamed("etag", "lake_etag")
    )
    return (
        listing.filter(is_event_file())
        .join(lake_files, "object_key", "full")
        .selectExpr(
            "object_key",
            "CASE WHEN lake_etag IS NULL THEN 'copy' WHEN etag IS NULL THEN 'lake_only'"
            " WHEN etag != lake_etag THEN 'refresh' ELSE 'keep' END AS action",
            "if(etag IS NULL OR etag = lake_etag, 0, size_bytes) AS bytes_to_copy",
            "coalesce(versions, 0) AS lake_versions",
        )
    )


def find_expired_versions(
    inventory: DataFrame, now: datetime, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Return versions at least `retention_days` old, flagging whether their key still has an unexpired version."""
    age_days = floor((unix_micros(lit(as_utc(now))) - unix_micros("updated_at")) / DAY)
    versions = inventory.withColumn("age_days", age_days)
    stats = versions.groupBy("lake_key").agg(
        F.max("version_id").alias("newest"), F.min("age_days").alias("least_age")
    )
    return (
        versions.filter(col("age_days") >= retention_days)
        .join(stats, "lake_key")
        .select(
            "lake_key",
            "version_id",
            "size_bytes",
            "age_days",
            (col("version_id") == col("newest")).alias("is_current"),
            (col("least_age") < retention_days).alias("key_survives"),
        )
    )


def profile_load_lag(raw: DataFrame) -> DataFrame:
    """Summarize the lag between event time and load time per organization and load day."""
    group_cols = ["organization_id", "load_day"]
    events = stage_events(raw, "loaded_at").filter("updated_at IS NOT NULL")
    lag = seconds_between("updated_at", "loaded_at").alias("lag")
    lags = materialize(
        events.select("organization_id", utc_day("loaded_at").alias("load_day"), lag)
    )
    totals = lags.groupBy(*group_cols).agg(
        count("*").alias("row_count"),
        count_if(col("lag") > LATE_AFTER_SECONDS).alias("late_count"),
        F.max("lag").alias("max_seconds"),
    )
    ranks = {"p50_seconds": percentile_rank(50), "p95_seconds": percentile_rank(95)}
    profile = join_null_safe(
        totals, values_at_ranks(lags, group_cols, "lag", ranks), group_cols
    )
    return profile.select(*group_cols, "row_count", "late_count", *ranks, "max_seconds")
