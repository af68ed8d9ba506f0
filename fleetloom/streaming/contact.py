"""Vehicle event sessionization and alerts for registered vehicles that stop reporting."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_set,
    date_from_unix_date,
    explode,
    expr,
    isnotnull,
    sequence,
    trunc,
    unix_date,
    unix_micros,
    when,
)

from fleetloom.functions.time import DAY, SECOND, micros_between, time_bucket, utc_week
from fleetloom.operators.joins import broadcast_if_small, apply_bloom_filter
from fleetloom.operators.timeline import Timeline
from fleetloom.session import run_concurrently
from fleetloom.sources.scratch import materialize
from fleetloom.sources.tables import BatchTable, KeyedTable, matching_partition_filter
from fleetloom.streaming.job import StreamJob
from fleetloom.tracks.positions import VEHICLE_KEYS, vehicle_events
from fleetloom.warehouse.staging import stage_events

# Regardless of event volume, this timeline sees at most one row per vehicle per session gap (a few minutes).
_SESSION_START_TIMELINE = Timeline(VEHICLE_KEYS, "first_at", spread=False)
_SESSION_SCHEMA = (
    "organization_id string, vehicle_id string, first_at timestamp, last_at timestamp, event_count bigint, "
    "registration bigint, week date"
)
_ALERT_SCHEMA = "organization_id string, vehicle_id string, silent_from timestamp, resumed_at timestamp, week date"

_MAX_BROADCAST_VEHICLES = 200_000
_WEEK = 7 * DAY
# The few sessions longer than a week go in this sentinel partition, which every batch reads.
_SENTINEL_WEEK = date(9999, 12, 27)

# Encodes a register (odd) or deregister (even) event as one integer. The maximum is the latest event,
# with register taking precedence on timestamp ties.
_ENCODED_REGISTRATION_SQL = "2 * unix_micros(updated_at) + CASE event_type WHEN 'register' THEN 1 WHEN 'deregister' THEN 0 END"


class ReportingSessions(StreamJob):
    """Sessionizes each vehicle's events, allowing at most `gap_seconds` between consecutive events.

    Each batch's sessions are merged with nearby stored sessions, so a late event can extend a session
    or merge two. Earlier events are never reprocessed. Sessions are partitioned by the week they end
    in, so a batch scans only the weeks of its events and the adjacent ones.
    """

    def __init__(self, spark: SparkSession, home: str, gap_seconds: int = 300):
        super().__init__(spark, home)
        self.gap = gap_seconds * SECOND
        self.table = KeyedTable(
            spark,
            f"{home}/sessions",
            _SESSION_SCHEMA,
            [*VEHICLE_KEYS, "first_at"],
            "week",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has(batch_id):
            return
        events_df = vehicle_events(stage_events(batch_df)).selectExpr(
            *VEHICLE_KEYS,
            "updated_at AS first_at",
            "updated_at AS last_at",
            "1L AS event_count",
            f"{_ENCODED_REGISTRATION_SQL} AS registration",
        )
        incoming_df = materialize(self._merge(events_df))
        nearby_df = self._stored_near(incoming_df)
        self.table.revise(
            nearby_df, self._merge(incoming_df.unionByName(nearby_df)), batch_id
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("registration", "week")

    def _merge(self, sessions_df: DataFrame) -> DataFrame:
        aggregations = {
            "event_count": (F.sum, "event_count"),
            "registration": (F.max, "registration"),
        }
        merged_df = _SESSION_START_TIMELINE.merge_intervals(
            sessions_df, "last_at", self.gap, aggregations
        )
        exceeds_week = micros_between("first_at", "last_at") > _WEEK
        return merged_df.withColumn(
            "week", when(exceeds_week, _SENTINEL_WEEK).otherwise(utc_week("last_at"))
        )

    def _stored_near(self, incoming_df: DataFrame) -> DataFrame:
        """Read the incoming vehicles' stored sessions from the week partitions that may hold merge candidates."""
        first_week, last_week = (
            trunc(
                date_from_unix_date(time_bucket(column, DAY, offset).cast("int")),
                "week",
            )
            for column, offset in (
                ("first_at", -self.gap),
                ("last_at", self.gap + _WEEK),
            )
        )
        weeks = array_append(
            sequence(first_week, last_week, expr("INTERVAL 7 DAYS")), _SENTINEL_WEEK
        )
        lookup_keys_df = incoming_df.select(*VEHICLE_KEYS, explode(weeks).alias("week"))
        stored_df = self.table.read(
            lambda df: apply_bloom_filter(df, lookup_keys_df, lookup_keys_df.columns)
        )
        return materialize(
            stored_df.filter(matching_partition_filter(lookup_keys_df, "week"))
        )


class SilenceAlerts(StreamJob):
    """Creates an alert whenever a registered vehicle sends no events for more than `silence_seconds`.

    Alerts are derived from the gaps after sessions rather than from individual events. After a vehicle's
    last session, the gap is measured up to the load time high-water mark. An alert is closed when the
    vehicle reports again, and retracted if late events fill the gap.
    """

    def __init__(self, spark: SparkSession, home: str, silence_seconds: int = 600):
        super().__init__(spark, home)
        self._sessions = ReportingSessions(spark, home, silence_seconds)
        self._clock = BatchTable(spark, f"{home}/clock", "before bigint, now bigint")
        self.table = KeyedTable(
            spark,
            f"{home}/alerts",
            _ALERT_SCHEMA,
            [*VEHICLE_KEYS, "silent_from"],
            "week",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has(batch_id):
            return
        _, (previous_watermark, watermark) = run_concurrently(
            self.spark,
            lambda: self._sessions.apply(batch_df, batch_id),
            lambda: self._advance_clock(batch_df, batch_id),
        )
        changes_df = materialize(self._changes(batch_df, batch_id, previous_watermark))
        sessions_df = materialize(self._condensed_sessions(changes_df))
        unchanged_ranges_df = sessions_df.groupBy(*VEHICLE_KEYS).agg(
            expr(
                "collect_list(if(is_single, NULL, struct(first_at, last_at))) AS folds"
            )
        )
        stored_df = self.table.read(
            lambda df: apply_bloom_filter(df, changes_df, VEHICLE_KEYS)
        )
        affected_alerts_df = stored_df.join(
            broadcast_if_small(unchanged_ranges_df, _MAX_BROADCAST_VEHICLES),
            list(VEHICLE_KEYS),
        ).filter(
            "NOT exists(folds, fold -> fold.first_at <= silent_from AND silent_from < fold.last_at)"
        )
        self.table.revise(
            affected_alerts_df.drop("folds"),
            self._alerts(sessions_df, watermark),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("week")

    def _changes(
        self, batch_df: DataFrame, batch_id: int, previous_watermark: int | None
    ) -> DataFrame:
        """Find the time ranges in which each vehicle's alerts must be recomputed.

        These are the `weeks` in which a session changed or had not yet timed out, plus everything from
        `registered_from`, the vehicle's first register or deregister event in the batch, onward.
        """
        affected_df = self._sessions.table.added_by(batch_id)
        if previous_watermark is not None:
            timeout_cutoff = previous_watermark - self._sessions.gap
            recent_df = self._sessions.table.read().filter(
                unix_date("week") + 7 > timeout_cutoff // DAY
            )
            affected_df = affected_df.unionByName(
                recent_df.filter(unix_micros("last_at") >= timeout_cutoff)
            )
        registrations_df = vehicle_events(
            stage_events(batch_df).filter("event_type IN ('register', 'deregister')")
        )
        return (
            affected_df.unionByName(registrations_df, allowMissingColumns=True)
            .groupBy(*VEHICLE_KEYS)
            .agg(
                collect_set(utc_week("last_at")).alias("weeks"),
                F.min("updated_at").alias("registered_from"),
            )
        )

    def _condensed_sessions(self, changes_df: DataFrame) -> DataFrame:
        """Return sessions whose alerts may change, collapsing each run of other sessions into one row before the shuffle."""
        stored_df = self._sessions.table.read(
            lambda df: apply_bloom_filter(df, changes_df, VEHICLE_KEYS)
        )
        return (
            stored_df.join(
                broadcast_if_small(changes_df, _MAX_BROADCAST_VEHICLES),
                list(VEHICLE_KEYS),
            )
            .withColumn("week", utc_week("last_at"))
            .groupBy(
                *VEHICLE_KEYS,
                expr(
                    "if(array_contains(weeks, week) OR last_at >= registered_from, first_at, NULL) AS session"
                ),
                expr("size(filter(weeks, other -> other < week)) AS stretch"),
            )
            .agg(
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
                F.max("registration").alias("registration"),
            )
            .withColumn("is_single", isnotnull("session"))
        )

    def _advance_clock(
        self, batch_df: DataFrame, batch_id: int
    ) -> tuple[int | None, int | None]:
        """Advance the load time high-water mark and return its previous and new values in epoch microseconds."""
        previous_df = self._clock.read([batch_id - 1] if batch_id else []).selectExpr(
            "now AS before", "now"
        )
        load_times_df = previous_df.union(
            batch_df.selectExpr("NULL", "unix_micros(loaded_at)")
        )
        self._clock.append(
            load_times_df.selectExpr("max(before) AS before", "max(now) AS now"),
            batch_id,
        )
        return tuple(self._clock.read([batch_id]).first())

    def _alerts(self, sessions_df: DataFrame, watermark: int | None) -> DataFrame:
        enriched_df = _SESSION_START_TIMELINE.earlier_max(
            _SESSION_START_TIMELINE.lead(sessions_df, resumed_at="first_at"),
            "earlier",
            "registration",
        )
        is_registered = expr("(greatest(registration, earlier) & 1) = 1")
        is_silent = isnotnull("resumed_at") | (
            unix_micros("last_at") + self._sessions.gap < watermark
        )
        return enriched_df.filter(is_registered & is_silent).select(
            *VEHICLE_KEYS,
            col("last_at").alias("silent_from"),
            "resumed_at",
            utc_week("last_at").alias("week"),
        )
