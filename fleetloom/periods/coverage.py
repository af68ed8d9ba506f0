"""Attribution of driving to operating periods. A leg is off-period unless a single period contains both endpoints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    struct,
    unix_micros,
)

from fleetloom.functions.time import MINUTE, max_timestamp
from fleetloom.operators.intervals import join_dense_instants
from fleetloom.operators.timeline import Timeline
from fleetloom.periods.revisions import PERIOD_SPAN
from fleetloom.sources.scratch import materialize
from fleetloom.tracks.positions import IS_OBSERVED, VEHICLE_KEYS, filter_driving_steps

_ORGANIZATION_KEYS = ("organization_id",)
_LEG_START_TIMELINE = Timeline(_ORGANIZATION_KEYS, "from_at", slice_width=10 * MINUTE)


def distance_outside_periods(steps: DataFrame, periods: DataFrame) -> DataFrame:
    """Return the count and distance of each vehicle's observed legs, in total and off-period."""
    return (
        _flag_off_period_legs(steps.filter(IS_OBSERVED), periods)
        .groupBy(*VEHICLE_KEYS)
        .agg(
            count("*").alias("leg_count"),
            F.sum("distance_km").alias("distance_km"),
            count_if("is_off").alias("off_leg_count"),
            expr("sum(if(is_off, distance_km, 0)) AS off_distance_km"),
        )
    )


def service_outside_periods(
    steps: DataFrame, periods: DataFrame, max_break_minutes: int = 30
) -> DataFrame:
    """Merge each organization's off-period driving legs into intervals with no gap over `max_break_minutes`."""
    off_period_legs = _flag_off_period_legs(
        filter_driving_steps(steps), periods
    ).filter("is_off")
    legs = off_period_legs.withColumnsRenamed(
        {"from_at": "started_at", "updated_at": "ended_at"}
    )
    measures = {"leg_count": (F.sum, lit(1)), "distance_km": (F.sum, "distance_km")}
    # No skew handling needed: pre-aggregation leaves at most one row per fleet and break-length time bucket.
    timeline = Timeline(_ORGANIZATION_KEYS, "started_at", spread=False)
    return timeline.merge_intervals(
        legs, "ended_at", max_break_minutes * MINUTE, measures
    )


def exclusive_distances(steps: DataFrame, periods: DataFrame) -> DataFrame:
    """Aggregate vehicles, legs and distance per period, counting each leg once; off-period legs get a null `period_id`.

    A leg contained in several periods is assigned by latest start, then earliest finish, then smallest id.
    Where periods overlap heavily, that is nearly always the most recently started period, which a single
    as-of join finds. Only the legs that outlast that period are range-joined to their other periods.
    """
    leg_columns = [*VEHICLE_KEYS, "from_at", "updated_at", "distance_km"]
    finish = coalesce("period_finish", max_timestamp()).alias("finish")
    rank = struct(
        (-unix_micros("period_start")).alias("age"),
        finish,
        col("period_id").alias("id"),
    )
    ranked = materialize(
        periods.filter(PERIOD_SPAN.has_length()).withColumn("rank", rank)
    )
    starts = ranked.groupBy(
        *_ORGANIZATION_KEYS, col("period_start").alias("from_at")
    ).agg(F.min("rank").alias("rank"))
    legs = materialize(steps.filter("from_at IS NOT NULL").select(*leg_columns))
    joined = materialize(_LEG_START_TIMELINE.as_of(legs, starts, "rank"))

    is_resolved = expr("rank IS NULL OR updated_at < rank.finish")
    unresolved = joined.filter(~is_resolved).select(*leg_columns)
    matches = join_dense_instants(
        unresolved, "from_at", ranked, PERIOD_SPAN, _ORGANIZATION_KEYS
    ).filter("updated_at < rank.finish")
    candidates = matches.select(*leg_columns, "rank").unionByName(
        unresolved, allowMissingColumns=True
    )
    assigned = joined.filter(is_resolved).unionByName(
        candidates.groupBy(*leg_columns).agg(F.min("rank").alias("rank"))
    )
    return assigned.groupBy(*_ORGANIZATION_KEYS, col("rank.id").alias("period_id")).agg(
        count_distinct("vehicle_id").alias("vehicle_count"),
        count("*").alias("leg_count"),
        F.sum("distance_km").alias("distance_km"),
    )


def _flag_off_period_legs(steps: DataFrame, periods: DataFrame) -> DataFrame:
    """Return the legs with an `is_off` flag marking those that no period contains.

    Of the periods that have started when a leg begins, only the latest finish matters, so one
    as-of lookup per leg is enough, however many periods overlap.
    """
    starts = periods.groupBy(
        *_ORGANIZATION_KEYS, col("period_start").alias("from_at")
    ).agg(F.max(coalesce("period_finish", max_timestamp())).alias("covered_until"))
    with_prev_max = _LEG_START_TIMELINE.earlier_max(starts, "before", "covered_until")
    extensions = with_prev_max.filter("before IS NULL OR covered_until > before")
    legs = materialize(
        steps.select(*VEHICLE_KEYS, "from_at", "updated_at", "distance_km")
    )
    with_coverage = _LEG_START_TIMELINE.as_of(legs, extensions, "covered_until")
    return with_coverage.withColumn(
        "is_off", expr("covered_until IS NULL OR updated_at >= covered_until")
    )
