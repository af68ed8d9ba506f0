"""Duty sessions, from a vehicle's register event to its deregister event."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    min_by,
    struct,
    unix_micros,
    zeroifnull,
)

from fleetloom.functions.time import HOUR, MINUTE, SECOND, time_bucket
from fleetloom.operators.intervals import Span, join_instants, shares_of_intervals
from fleetloom.operators.timeline import Timeline
from fleetloom.periods.distance import total_km
from fleetloom.periods.revisions import PERIOD_SPAN
from fleetloom.sources.scratch import materialize
from fleetloom.tracks.positions import (
    POSITION_COLUMNS,
    TRACK_TIMELINE,
    VEHICLE_KEYS,
    positions,
    vehicle_events,
)

SESSION_SPAN = Span("registered_at", "deregistered_at")


def filter_registration_events(staged: DataFrame) -> DataFrame:
    """Return the register and deregister events with an `is_register` flag."""
    events = vehicle_events(staged).filter("event_type IN ('register', 'deregister')")
    return events.selectExpr(
        *VEHICLE_KEYS, "updated_at", "event_type = 'register' AS is_register"
    )


def build_duty_sessions(events: DataFrame) -> DataFrame:
    """Sessionize the output of `filter_registration_events`; `deregistered_at` is null for open sessions.

    A register event opens a session unless one is already open, and the next deregister event closes it.
    On equal timestamps, the deregister event sorts first.
    """
    timeline = Timeline(VEHICLE_KEYS, "updated_at", ties=("is_register",)).fitted_to(
        events
    )
    is_session_start = expr("is_register AND NOT coalesce(was_register, false)")
    bounds = {
        "registered_at": (F.min, expr("if(is_register, updated_at, NULL)")),
        "deregistered_at": (F.min, expr("if(is_register, NULL, updated_at)")),
    }
    with_previous = timeline.lag(events.distinct(), was_register="is_register")
    return timeline.runs(
        with_previous, is_session_start, bounds, isnotnull("registered_at")
    )


def session_distances(steps: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return each session with its position count and the distance between those positions."""
    sessions = materialize(sessions)
    partial_sums = shares_of_intervals(
        steps,
        TRACK_TIMELINE,
        "from_at",
        sessions,
        SESSION_SPAN,
        VEHICLE_KEYS,
        {"km": col("distance_km")},
        {"seen": lit(1)},
    )
    return (
        partial_sums.unionByName(sessions, allowMissingColumns=True)
        .groupBy(*sessions.columns)
        .agg(
            zeroifnull(F.sum("seen")).alias("position_count"),
            total_km("km").alias("distance_km"),
        )
    )


def positions_off_duty(reports: DataFrame, events: DataFrame) -> DataFrame:
    """Return the positions reported while unregistered, with the vehicle's latest deregistration time, if any."""
    states = events.groupBy(*VEHICLE_KEYS, "updated_at").agg(
        F.max("is_register").alias("is_registered")
    )
    changes = states.withColumn(
        "state", struct("is_registered", col("updated_at").alias("since"))
    )
    timeline = TRACK_TIMELINE.fitted_to(
        reports.unionByName(events, allowMissingColumns=True)
    )
    return (
        timeline.as_of(positions(reports), changes, "state")
        .filter("NOT coalesce(state.is_registered, false)")
        .selectExpr(*POSITION_COLUMNS, "state.since AS deregistered_at")
    )


def peak_on_duty(sessions: DataFrame, periods: DataFrame) -> DataFrame:
    """Return each period's initial and peak number of concurrent sessions, and when the peak was first reached.

    A period joins to individual count changes only in its first and last second. It uses per-second
    peaks in its first and last minute, per-minute peaks in its first and last hour, and hourly
    peaks in between, so the cost per period doesn't grow with fleet size.
    """
    join_keys = ["organization_id"]
    periods = materialize(periods.filter(PERIOD_SPAN.has_length()))
    peak_agg = F.max(
        struct("on_duty", (-unix_micros("at")).alias("earliness"), "at")
    ).alias("best")

    peaks = materialize(_count_open_sessions(sessions, periods))
    candidates = []
    for width in (SECOND, MINUTE, HOUR):
        boundaries = array(
            time_bucket("period_start", width),
            time_bucket("period_finish", width, shift=-1),
        )
        bucketed = peaks.withColumn("block", time_bucket("at", width))
        candidates.append(
            periods.withColumn("block", explode(boundaries))
            .join(bucketed, [*join_keys, "block"])
            .drop("block")
        )
        peaks = (
            bucketed.groupBy(*join_keys, "block")
            .agg(peak_agg)
            .select(*join_keys, "best.at", "best.on_duty")
        )
    candidates.append(join_instants(peaks, "at", periods, PERIOD_SPAN, join_keys))
    return (
        reduce(DataFrame.unionByName, candidates)
        .filter(PERIOD_SPAN.holds("at"))
        .groupBy("period_id", *join_keys)
        .agg(min_by("on_duty", "at").alias("vehicles_at_start"), peak_agg)
        .selectExpr(
            "* EXCEPT (best)", "best.on_duty AS peak_vehicles", "best.at AS peak_at"
        )
    )


def _count_open_sessions(sessions: DataFrame, periods: DataFrame) -> DataFrame:
    """Count each organization's open sessions at every session boundary and period start."""
    unpivot_expr = "stack(2, registered_at, 1, deregistered_at, -1) AS (at, change)"
    deltas = (
        sessions.selectExpr("organization_id", unpivot_expr)
        .filter("at IS NOT NULL")
        .union(periods.selectExpr("organization_id", "period_start", "0"))
        .groupBy("organization_id", "at")
        .agg(F.sum("change").alias("change"))
    )
    running_counts = Timeline(("organization_id",), "at").running_sum(
        materialize(deltas), "on_duty", "change"
    )
    return running_counts.select("organization_id", "at", "on_duty")
