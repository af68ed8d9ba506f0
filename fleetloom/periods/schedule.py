"""Overlaps and gaps between an organization's operating periods."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif

from fleetloom.functions.time import max_timestamp, seconds_between
from fleetloom.operators.intervals import join_instants
from fleetloom.operators.timeline import Timeline
from fleetloom.periods.revisions import PERIOD_SPAN
from fleetloom.sources.scratch import materialize


def find_overlapping_periods(periods: DataFrame) -> DataFrame:
    """Return each pair of overlapping periods within an organization, with the overlap interval.

    Two periods overlap if and only if one contains the other's start, so the cost scales with the
    number of overlaps rather than the number of pairs.
    """
    later_periods = periods.filter(PERIOD_SPAN.has_length()).selectExpr(
        "organization_id",
        "period_id AS later_id",
        "period_start AS overlap_start",
        "period_finish AS later_finish",
    )
    return (
        join_instants(
            later_periods, "overlap_start", periods, PERIOD_SPAN, ["organization_id"]
        )
        .filter("period_start < overlap_start OR period_id < later_id")
        .selectExpr(
            "least(period_id, later_id) AS period_a",
            "greatest(period_id, later_id) AS period_b",
            "organization_id",
            "overlap_start",
            "least(period_finish, later_finish) AS overlap_finish",
        )
        .withColumn(
            "overlap_seconds", seconds_between("overlap_start", "overlap_finish")
        )
    )


def build_service_windows(periods: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent periods into service windows, each with the gap since the previous window."""
    timeline = Timeline(("organization_id",), "window_start")
    intervals = periods.filter(PERIOD_SPAN.has_length()).select(
        "organization_id",
        col("period_start").alias("window_start"),
        coalesce("period_finish", max_timestamp()).alias("window_finish"),
    )
    windows = materialize(
        timeline.merge_intervals(
            intervals, "window_finish", 0, {"period_count": (F.sum, lit(1))}
        )
    )
    return timeline.lag(windows, previous_finish="window_finish").select(
        "organization_id",
        "window_start",
        nullif(col("window_finish"), max_timestamp()).alias("window_finish"),
        "period_count",
        seconds_between("previous_finish", "window_start").alias("break_seconds"),
    )
