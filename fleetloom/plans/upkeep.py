"""Table maintenance: small-file compaction of the raw table and deletion of vehicle data."""

from collections import defaultdict
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from fleetloom.functions.time import as_utc, utc_day
from fleetloom.operators.joins import broadcast_if_small
from fleetloom.operators.sizing import sized_for
from fleetloom.plans.load import RawZone
from fleetloom.plans.warehouse import Warehouse
from fleetloom.session import run_concurrently
from fleetloom.sources.scratch import materialize
from fleetloom.sources.tables import create_empty_df
from fleetloom.warehouse.dimensions import rebuild_dimensions
from fleetloom.warehouse.staging import stage_events


def compact_small_files(zone: RawZone) -> int:
    """Compact the raw batches of every load day except the latest, and return the number of days rewritten.

    A day is rewritten only if it has an uncompacted batch. Imported batches that span multiple load
    days are skipped.
    """
    load_day = utc_day("loaded_at")
    day_ranges = (
        zone.declared.read_with_batch()
        .groupBy("batch")
        .agg(F.min(load_day), F.max(load_day))
        .collect()
    )
    latest_day = max((max_day for _, _, max_day in day_ranges if max_day), default=None)
    batches_by_day = defaultdict(list)
    for batch, min_day, max_day in day_ranges:
        if min_day and min_day == max_day != latest_day:
            batches_by_day[min_day].append(batch)
    uncompacted = set(zone.table.unmerged())
    compaction_groups = [
        sorted(batches)
        for _, batches in sorted(batches_by_day.items())
        if not uncompacted.isdisjoint(batches)
    ]
    if compaction_groups:
        zone.table.merge(compaction_groups)
    return len(compaction_groups)


def files_by_load_day(zone: RawZone) -> DataFrame:
    """Return the raw table's load and row counts per `load_day`, with the `files` and `bytes` a read of it scans."""
    if not zone.table.batches():
        return create_empty_df(
            zone.spark,
            "load_day date, load_count long, row_count long, files long, bytes long",
        )
    raw_df = zone.declared.read_with_batch(
        None, col("_metadata.file_path"), col("_metadata.file_size")
    )
    counts_df = raw_df.groupBy("loaded_at", "file_path", "file_size").count()
    counts_df = materialize(counts_df.withColumn("load_day", utc_day("loaded_at")))
    load_stats_df = counts_df.groupBy("load_day").agg(
        count_distinct("loaded_at"), F.sum("count")
    )
    file_stats_df = (
        counts_df.dropDuplicates(["load_day", "file_path"])
        .groupBy("load_day")
        .agg(count("*"), F.sum("file_size"))
    )
    return load_stats_df.join(file_stats_df, "load_day").toDF(
        "load_day", "load_count", "row_count", "files", "bytes"
    )


def find_inactive_vehicles(raw_df: DataFrame, since: datetime) -> DataFrame:
    """Return the `id` of each vehicle with no rows loaded at or after `since`."""
    by_id = raw_df.filter("id IS NOT NULL").groupBy("id")
    activity_df = by_id.agg(
        expr("bool_or(on_entity = 'vehicle') AS is_vehicle"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return activity_df.filter(
        col("is_vehicle") & (col("last_loaded_at") < as_utc(since))
    ).select("id")


def erase_entities(ids_df: DataFrame, zone: RawZone, warehouse: Warehouse) -> None:
    """Delete all rows for each entity `id`, along with locations and organizations that only they reference.

    Covers the raw table, its flattened batches, the fact table and the dimensions, but not lake files,
    quarantined lines or streaming tables. If interrupted, rerun with the same ids.
    """
    ids_df = broadcast_if_small(materialize(ids_df.select("id").dropna().distinct()))
    with sized_for(zone.read()):
        run_concurrently(
            zone.spark,
            lambda: warehouse.fact.erase(ids_df.toDF("entity_id")),
            lambda: rebuild_dimensions(
                stage_events(zone.read().join(ids_df, "id", "left_anti")),
                warehouse.path,
            ),
            lambda: zone.flattened.erase(ids_df),
        )
        zone.table.erase(ids_df)
