"""Streaming jobs that deduplicate events and upsert them into the event fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, every, isnotnull, isnull, lit

from fleetloom.functions.time import utc_day
from fleetloom.operators.joins import apply_bloom_filter
from fleetloom.operators.sizing import sized_for
from fleetloom.session import run_concurrently
from fleetloom.sources.scratch import materialize
from fleetloom.sources.tables import BatchTable, KeyedTable, matching_partition_filter
from fleetloom.streaming.job import StreamJob
from fleetloom.warehouse.dimensions import extend_dimensions
from fleetloom.warehouse.fact import EVENT_KEYS, FACT_COLUMNS, FACT_SCHEMA, to_fact_rows
from fleetloom.warehouse.merge import (
    deduplicate_and_match_stored,
    filter_keyed_rows,
    precedence_key,
    quarantine_unkeyed_rows,
    materialize_deliveries,
)
from fleetloom.warehouse.staging import STAGED_SCHEMA, stage_events


class DistinctEvents(StreamJob):
    """Appends each distinct staged event once. Duplicates share an event day, so only that partition is checked."""

    def __init__(self, spark: SparkSession, home: str):
        super().__init__(spark, home)
        self.table = BatchTable(
            spark, f"{home}/events", f"{STAGED_SCHEMA}, event_day date", "event_day"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self.table.has(batch_id):
            return
        events = stage_events(batch).withColumn("event_day", utc_day("updated_at"))
        stored_events = apply_bloom_filter(
            self.table.read().filter(matching_partition_filter(events, "event_day")),
            events,
            EVENT_KEYS,
        )
        # A single aggregation deduplicates both within the batch (before the shuffle) and against stored events.
        combined = events.withColumn("is_new", lit(True)).unionByName(
            stored_events.withColumn("is_new", lit(False))
        )
        deduplicated = combined.groupBy(*events.columns).agg(
            every("is_new").alias("is_new")
        )
        self.table.append(deduplicated.filter("is_new").drop("is_new"), batch_id)

    def read(self) -> DataFrame:
        return self.table.read().drop("event_day")


class CorrectedFact(StreamJob):
    """Upserts events into the fact table and extends its dimensions. An event's last loaded version wins."""

    # Stored alongside the fact columns because they are needed to rank later deliveries against the stored row.
    _EXTRA = {
        "loaded_at": "timestamp",
        "entity_location_lat": "double",
        "entity_location_lng": "double",
    }

    def __init__(self, spark: SparkSession, home: str):
        super().__init__(spark, home)
        schema = ", ".join(
            [
                FACT_SCHEMA,
                *(f"{name} {data_type}" for name, data_type in self._EXTRA.items()),
                "event_day date",
            ]
        )
        self.table = KeyedTable(
            spark, f"{home}/fct_event", schema, EVENT_KEYS, "event_day"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self.table.has(batch_id):
            return
        staged = stage_events(batch, "loaded_at")
        keyed_events = filter_keyed_rows(staged)
        with sized_for(batch, self.spark):
            upserts, _, _ = run_concurrently(
                self.spark,
                lambda: materialize(self._winners(keyed_events)),
                lambda: extend_dimensions(keyed_events, self.home),
                lambda: quarantine_unkeyed_rows(staged, self.home, batch_id),
            )
            fact_rows = to_fact_rows(upserts, *self._EXTRA, "event_day")
            self.table.commit(
                fact_rows, upserts.filter("is_correction"), batch_id, gathered=True
            )

    def read(self) -> DataFrame:
        return self.table.read_in_place().selectExpr(
            *FACT_COLUMNS,
            "location_id IS NOT NULL AS has_location_id",
            "nvl2(location_id, entity_location_lat, NULL) AS location_lat",
            "nvl2(location_id, entity_location_lng, NULL) AS location_lng",
            "loaded_at",
        )

    def _winners(self, keyed_events: DataFrame) -> DataFrame:
        """Return the batch's highest-precedence row per event, if it is new or supersedes the stored row."""
        precedence = precedence_key(latest="loaded_at")
        events = materialize_deliveries(keyed_events, latest="loaded_at")
        partition_filter = matching_partition_filter(events, "event_day")
        stored_events = self.table.read(
            lambda df: apply_bloom_filter(df, events, EVENT_KEYS)
        ).filter(partition_filter)
        return (
            deduplicate_and_match_stored(events, stored_events, latest="loaded_at")
            .filter(isnull("rival") | (precedence < col("rival")))
            .withColumn("is_correction", isnotnull("rival"))
            .drop("rival")
        )
