"""Incrementally maintain the average distance per operating period from out-of-order positions and revisions.

Alongside the positions, the job stores an hourly summary per vehicle: the first and last position,
the position count, and the distance travelled within the hour. Each batch computes the metrics of its
affected hours before and after the update, including the nearest position on either side, and adds the
delta to each period's totals. The cost of an update is therefore independent of the period's age. Only
revised periods are fully recomputed, from the summaries and the individual positions in boundary hours.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    inline,
    lag,
    lit,
    max_by,
    struct,
    trunc,
    unix_date,
    unix_micros,
)

from fleetloom.functions.evaluation import filter_not_null
from fleetloom.functions.geo import great_circle_km
from fleetloom.functions.time import HOUR, max_timestamp, time_bucket
from fleetloom.operators.intervals import shares_of_intervals
from fleetloom.operators.joins import broadcast_if_small, apply_bloom_filter
from fleetloom.operators.sizing import sized_for
from fleetloom.operators.timeline import Timeline
from fleetloom.periods.distance import period_shares
from fleetloom.periods.revisions import (
    PERIOD_SPAN,
    REVISION_SCHEMA,
    get_current_periods,
    extract_revisions,
)
from fleetloom.session import run_concurrently
from fleetloom.sources.scratch import materialize
from fleetloom.sources.tables import BatchTable, KeyedTable, matching_partition_filter
from fleetloom.streaming.job import STREAM_COMPACTION_INTERVAL, StreamJob
from fleetloom.tracks.positions import (
    POSITION_COLUMNS,
    POSITION_SCHEMA,
    TRACK_TIMELINE,
    VEHICLE_KEYS,
    extract_position_reports,
    positions,
    with_legs,
)
from fleetloom.warehouse.staging import stage_events

_POSITION_STRUCT = "struct<updated_at: timestamp, lat: double, lng: double>"
_SUMMARY_SCHEMA = (
    f"organization_id string, vehicle_id string, hour bigint, opening {_POSITION_STRUCT}, closing {_POSITION_STRUCT}, "
    "positions bigint, inner_km double, week date"
)
_TOTALS_SCHEMA = "period_id string, organization_id string, vehicle_count bigint, position_count bigint, km double"
_PERIOD_KEYS = ["period_id", "organization_id"]
_ORGANIZATION_HOUR_KEYS = ["organization_id", "hour"]
_MAX_BROADCAST_VEHICLES = 200_000


class PeriodDistances(StreamJob):
    """Maintains the distance report and its underlying revision, position and hourly summary tables."""

    def __init__(self, spark: SparkSession, home: str):
        super().__init__(spark, home)
        self._revisions = BatchTable(spark, f"{home}/revisions", REVISION_SCHEMA)
        self._positions = BatchTable(
            spark, f"{home}/positions", f"{POSITION_SCHEMA}, hour long, day date", "day"
        )
        self._summaries = BatchTable(
            spark, f"{home}/vehicle_hours", _SUMMARY_SCHEMA, "week"
        )
        self.table = KeyedTable(
            spark,
            f"{home}/report",
            _TOTALS_SCHEMA,
            ["period_id"],
            fold_every=STREAM_COMPACTION_INTERVAL,
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if not self.table.has(batch_id):
            with sized_for(batch, self.spark):
                self._update(stage_events(batch), batch_id)

    def read(self) -> DataFrame:
        # Treat totals up to a micrometre as zero: they are floating-point error from deltas that cancel out.
        avg_distance = expr("if(km > 1e-9, km, 0) / vehicle_count")
        return self.table.read().withColumn("avg_distance_km", avg_distance).drop("km")

    def _update(self, staged: DataFrame, batch_id: int) -> None:
        new_reports = _with_dates(
            _with_hour(
                filter_not_null(
                    extract_position_reports(staged), "updated_at"
                ).distinct()
            )
        ).drop("week")
        sorted_reports = new_reports.hint("rebalance", "day").sortWithinPartitions(
            "day", *VEHICLE_KEYS, "updated_at"
        )
        run_concurrently(
            self.spark,
            lambda: self._positions.append(sorted_reports, batch_id, gathered=True),
            lambda: self._revisions.append(
                extract_revisions(staged).distinct(), batch_id
            ),
        )
        affected_hours = materialize(
            self._positions.read([batch_id])
            .select(*VEHICLE_KEYS, "hour", "day")
            .distinct()
        )
        periods = get_current_periods(self._revisions.read())
        revised_ids = self._revisions.read([batch_id]).select("period_id")
        reports = materialize(
            self._reports_in(affected_hours).select(*POSITION_COLUMNS, "batch")
        )
        unrevised_periods = periods.join(revised_ids, "period_id", "left_anti")
        revised_periods, deltas, _ = run_concurrently(
            self.spark,
            lambda: materialize(periods.join(revised_ids, "period_id", "left_semi")),
            lambda: materialize(
                self._differences(
                    reports, affected_hours, materialize(unrevised_periods), batch_id
                )
            ),
            lambda: self._summaries.append(self._summarize(reports), batch_id),
        )
        stored_totals = self.table.read().join(deltas, "period_id", "left_semi")
        totals = _aggregate_period_totals(
            stored_totals.unionByName(deltas).unionByName(
                self._totals_of(revised_periods)
            )
        )
        self.table.commit(
            totals, deltas.select("period_id").union(revised_ids), batch_id
        )

    def _reports_in(self, hours: DataFrame) -> DataFrame:
        stored_reports = self._positions.read_with_batch().filter(
            matching_partition_filter(hours, "day")
        )
        join_keys = [name for name in (*VEHICLE_KEYS, "hour") if name in hours.columns]
        return apply_bloom_filter(stored_reports, hours, join_keys).join(
            hours, join_keys, "left_semi"
        )

    def _summarize(self, reports: DataFrame) -> DataFrame:
        position = struct("updated_at", "lat", "lng")
        previous_position = lag(position).over(
            Window.partitionBy(*VEHICLE_KEYS, "hour").orderBy("updated_at")
        )
        summaries = (
            _with_hour(positions(reports, TRACK_TIMELINE.fitted_to(reports)))
            .withColumn("before", previous_position)
            .groupBy(*VEHICLE_KEYS, "hour")
            .agg(
                F.min(position).alias("opening"),
                F.max(position).alias("closing"),
                count("*").alias("positions"),
                F.sum(great_circle_km("before.lat", "before.lng", "lat", "lng")).alias(
                    "inner_km"
                ),
            )
        )
        return _with_dates(summaries).drop("day")

    def _differences(
        self,
        reports: DataFrame,
        affected_hours: DataFrame,
        periods: DataFrame,
        batch_id: int,
    ) -> DataFrame:
        """Compute the batch's deltas to the totals of `periods`. Rows common to the old and new track cancel out."""
        signs = expr(
            f"explode(if(bigint(batch) < {batch_id}, array(1, -1), array(1))) AS sign"
        )
        reports = reports.select(*POSITION_COLUMNS, signs)
        adjacent_positions = self._neighbours(affected_hours, batch_id).withColumn(
            "sign", explode(array(lit(1), lit(-1)))
        )
        timeline = Timeline((*VEHICLE_KEYS, "sign"), "updated_at").fitted_to(reports)
        track = positions(reports.unionByName(adjacent_positions), timeline)
        steps = with_legs(materialize(track) if timeline.spread else track, timeline)
        measures = {"km": col("distance_km")}, {"seen": lit(1)}
        join_keys = ["organization_id"]
        shares = shares_of_intervals(
            steps,
            timeline,
            "from_at",
            periods,
            PERIOD_SPAN,
            join_keys,
            *measures,
            sieved=True,
        )
        signed_shares = shares.selectExpr(
            *_PERIOD_KEYS,
            "sign * entries AS vehicle_count",
            "sign * seen AS position_count",
            "sign * km AS km",
        )
        return _aggregate_period_totals(signed_shares).filter(
            "position_count != 0 OR abs(km) > 1e-10"
        )

    def _neighbours(self, affected_hours: DataFrame, batch_id: int) -> DataFrame:
        """Return the first and last position of each unchanged track segment around a vehicle's affected hours."""
        hours_by_vehicle = affected_hours.groupBy(*VEHICLE_KEYS).agg(
            collect_list("hour").alias("touched")
        )
        return (
            self._summaries.read_with_batch(range(batch_id))
            .join(
                broadcast_if_small(hours_by_vehicle, _MAX_BROADCAST_VEHICLES),
                list(VEHICLE_KEYS),
            )
            .filter("NOT array_contains(touched, hour)")
            .groupBy(
                *VEHICLE_KEYS,
                expr("size(filter(touched, other -> other < hour)) AS stretch"),
            )
            .agg(
                expr("min(struct(hour, -bigint(batch), opening)).opening AS first"),
                expr("max(struct(hour, bigint(batch), closing)).closing AS last"),
            )
            .select(*VEHICLE_KEYS, inline(array("first", "last")))
        )

    def _totals_of(self, periods: DataFrame) -> DataFrame:
        """Fully recompute `periods`, returning partial aggregates that sum to their totals."""
        track = materialize(self._condensed_track(periods))
        steps = with_legs(track, TRACK_TIMELINE.fitted_to(track))
        measures = {"km": coalesce("inner_km", "distance_km")}, {"seen": col("weight")}
        shares = period_shares(steps, periods, *measures, sieved=True)
        return shares.selectExpr(
            *_PERIOD_KEYS, "entries AS vehicle_count", "seen AS position_count", "km"
        )

    def _condensed_track(self, periods: DataFrame) -> DataFrame:
        """Return the tracks during `periods`, with each non-boundary hour reduced to its first and last position.

        The last position carries the `weight` of all positions after the first, and the hour's `inner_km`.
        """
        bounds = array(
            time_bucket("period_start", HOUR), time_bucket("period_finish", HOUR)
        )
        boundary_hours = _with_dates(
            periods.select("organization_id", explode(bounds).alias("hour"))
            .dropna()
            .distinct()
        )
        boundary_positions = positions(self._reports_in(boundary_hours)).selectExpr(
            "*", "1L AS weight", "double(NULL) AS inner_km"
        )

        last_hour = coalesce(
            time_bucket("period_finish", HOUR),
            floor(unix_micros(max_timestamp()) / HOUR),
        )
        hour_ranges = periods.groupBy("organization_id").agg(
            F.min(time_bucket("period_start", HOUR)).alias("first_hour"),
            F.max(last_hour).alias("last_hour"),
        )
        first_week = boundary_hours.agg(F.min(unix_date("week"))).first()[0]
        latest_summary = max_by(
            struct("opening", "closing", "positions", "inner_km"),
            col("batch").cast("long"),
        )
        endpoints_expr = "stack(2, opening, 1L, double(NULL), closing, positions - 1, inner_km) AS (place, weight, inner_km)"
        hourly_endpoints = (
            self._summaries.read_with_batch()
            .filter(unix_date("week") >= first_week)
            .join(broadcast_if_small(hour_ranges), "organization_id")
            .filter("hour > first_hour AND hour < last_hour")
            .join(boundary_hours, _ORGANIZATION_HOUR_KEYS, "left_anti")
            .groupBy(*VEHICLE_KEYS, "hour")
            .agg(latest_summary.alias("newest"))
            .select(*VEHICLE_KEYS, "newest.*")
            .selectExpr(*VEHICLE_KEYS, endpoints_expr)
            .filter("weight > 0")
            .select(*VEHICLE_KEYS, "place.*", "weight", "inner_km")
        )
        return boundary_positions.unionByName(hourly_endpoints)


def _aggregate_period_totals(shares: DataFrame) -> DataFrame:
    totals = (
        F.sum(measure).alias(measure)
        for measure in ("vehicle_count", "position_count", "km")
    )
    return shares.groupBy(*_PERIOD_KEYS).agg(*totals)


def _with_hour(track: DataFrame) -> DataFrame:
    return track.withColumn("hour", time_bucket("updated_at", HOUR))


def _with_dates(df: DataFrame) -> DataFrame:
    day = expr("date_from_unix_date(int(floor(hour / 24)))")
    return df.withColumns({"day": day, "week": trunc(day, "week")})
