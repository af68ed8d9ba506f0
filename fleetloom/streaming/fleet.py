"""Streaming fleet metrics: each vehicle's latest state, and activity in sliding windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when, window
from pyspark.sql.streaming import DataStreamReader

from fleetloom.functions.geo import is_valid_coordinate
from fleetloom.functions.time import utc_week
from fleetloom.operators.joins import apply_bloom_filter
from fleetloom.session import run_concurrently
from fleetloom.sources.scratch import materialize
from fleetloom.sources.tables import BatchTable, KeyedTable, matching_partition_filter
from fleetloom.streaming.job import STREAM_COMPACTION_INTERVAL, StreamJob
from fleetloom.tracks.positions import VEHICLE_KEYS, vehicle_events
from fleetloom.warehouse.staging import stage_events

_STATE_SCHEMA = (
    "organization_id string, vehicle_id string, last_event_at timestamp, position_at timestamp, "
    "lat double, lng double, is_registered boolean"
)
_WINDOW_KEYS = ["organization_id", "window_start", "window_end", "week"]
_COUNT_COLUMNS = ["event_count", "register_count", "deregister_count", "vehicle_count"]
_WINDOW_SCHEMA = "organization_id string, window_start timestamp, window_end timestamp"


class LiveFleetState(StreamJob):
    """Maintains each vehicle's latest event time, latest position and registration status.

    The state is one small row per vehicle, so it is kept in a streaming aggregation. Each batch
    upserts the changed vehicles into a table.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, home: str):
        super().__init__(spark, home)
        self.table = KeyedTable(
            spark,
            f"{home}/fleet_state",
            _STATE_SCHEMA,
            VEHICLE_KEYS,
            fold_every=STREAM_COMPACTION_INTERVAL,
        )

    def source(self, reader: DataStreamReader, input_dir: str) -> DataFrame:
        # Negate the coordinates so that max() picks the latest timestamp and breaks ties by the smallest coordinates.
        position = when(
            is_valid_coordinate("lat", "lng"),
            expr("struct(updated_at, -lat AS south, -lng AS west)"),
        )
        registration = expr(
            "if(event_type IN ('register', 'deregister'), struct(updated_at, event_type), NULL)"
        )
        return (
            vehicle_events(stage_events(super().source(reader, input_dir)))
            .groupBy(*VEHICLE_KEYS)
            .agg(
                F.max("updated_at").alias("last_event_at"),
                F.max(position).alias("position"),
                F.max(registration).alias("registration"),
            )
            .selectExpr(
                *VEHICLE_KEYS,
                "last_event_at",
                "position.updated_at AS position_at",
                "-position.south AS lat",
                "-position.west AS lng",
                "registration.event_type <=> 'register' AS is_registered",
            )
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # A stateful batch must be computed exactly once and in full, even if it was applied before.
        changed_vehicles = materialize(batch)
        self.table.commit(changed_vehicles, changed_vehicles, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


class FleetWindows(StreamJob):
    """Counts events, registrations and exact distinct vehicles per organization and sliding window.

    Each batch's counts are added to the stored totals. A second table records the vehicles seen in each
    window, so that each is counted only once. The window duration is a multiple of the slide interval.
    """

    def __init__(
        self,
        spark: SparkSession,
        home: str,
        slide_minutes: int = 5,
        slides_per_window: int = 3,
    ):
        super().__init__(spark, home)
        self.slide = f"{slide_minutes} minutes"
        self.length = f"{slide_minutes * slides_per_window} minutes"
        count_fields = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
        self.table = KeyedTable(
            spark,
            f"{home}/windows",
            f"{_WINDOW_SCHEMA}, {count_fields}, week date",
            _WINDOW_KEYS[:2],
            "week",
        )
        self._seen = BatchTable(
            spark,
            f"{home}/seen",
            f"{_WINDOW_SCHEMA}, vehicle_id string, week date",
            "week",
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        batch_counts = materialize(self._visits(batch))
        partition_filter = matching_partition_filter(batch_counts, "week")
        seen_vehicles = apply_bloom_filter(
            self._seen.read(range(batch_id)).filter(partition_filter),
            batch_counts,
            [*VEHICLE_KEYS, "window_start"],
        )
        new_vehicles = batch_counts.join(
            seen_vehicles, seen_vehicles.columns, "left_anti"
        ).select(*seen_vehicles.columns)
        candidates = self.table.read(
            lambda df: apply_bloom_filter(df, batch_counts, _WINDOW_KEYS[:2])
        ).filter(partition_filter)
        stored_totals = candidates.join(
            batch_counts.select(*_WINDOW_KEYS).distinct(), _WINDOW_KEYS, "left_semi"
        )
        totals = (
            stored_totals.unionByName(batch_counts, allowMissingColumns=True)
            .unionByName(
                new_vehicles.withColumn("vehicle_count", lit(1)),
                allowMissingColumns=True,
            )
            .groupBy(*_WINDOW_KEYS)
            .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        )
        run_concurrently(
            self.spark,
            lambda: self.table.commit(totals, stored_totals, batch_id),
            lambda: self._seen.append(new_vehicles, batch_id),
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("week")

    def _visits(self, batch: DataFrame) -> DataFrame:
        """Count events per vehicle and window, pre-aggregating by slide to avoid replicating events across windows."""
        slide_counts = (
            vehicle_events(stage_events(batch))
            .groupBy(
                *VEHICLE_KEYS,
                window("updated_at", self.slide)["start"].alias("slide_start"),
            )
            .agg(
                count("*").alias("event_count"),
                expr("count_if(event_type = 'register') AS register_count"),
                expr("count_if(event_type = 'deregister') AS deregister_count"),
            )
        )
        return (
            slide_counts.withColumn(
                "span", window("slide_start", self.length, self.slide)
            )
            .groupBy(
                *VEHICLE_KEYS,
                col("span.start").alias("window_start"),
                col("span.end").alias("window_end"),
            )
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in _COUNT_COLUMNS
                    if name in slide_counts.columns
                )
            )
            .withColumn("week", utc_week("window_start"))
        )
