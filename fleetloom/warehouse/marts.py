"""Data marts that aggregate the star schema for dashboards."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    count,
    count_distinct,
    expr,
    grouping_id,
    lag,
    struct,
    to_date,
    xxhash64,
    zeroifnull,
)

from fleetloom.functions.keys import pack_key
from fleetloom.functions.time import utc_day
from fleetloom.operators.sizing import repartition_by_key, estimate_num_partitions
from fleetloom.operators.skew import hot_keys
from fleetloom.sources.scratch import materialize
from fleetloom.warehouse.fact import with_calendar

_ROLLUP_LEVELS = ("organization_id", "year_month", "is_weekend", "event_type")


def activity_rollup(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Return exact event, entity and location counts, with a subtotal for each `depth` of the hierarchy.

    Two distinct counts in one rollup would expand every fact row fifteen times. Instead, the fact table is
    pre-aggregated to distinct entities and to counts of first-seen locations, and each is rolled up separately.
    """
    events = with_calendar(fact, dim_date, "year_month", "is_weekend")
    events = materialize(
        events.select(
            *_ROLLUP_LEVELS, "entity_id", pack_key("location_id").alias("place")
        )
    )
    depth = (len(_ROLLUP_LEVELS) - bit_count(grouping_id())).cast("long").alias("depth")
    entity_counts = (
        events.groupBy(*_ROLLUP_LEVELS, "entity_id")
        .count()
        .rollup(*_ROLLUP_LEVELS)
        .agg(
            depth,
            F.sum("count").alias("event_count"),
            count_distinct("entity_id").alias("entity_count"),
        )
    )
    counts_by_depth = array(
        *(
            expr(f"sum(if(new_from <= {level}, count, 0))")
            for level in range(len(_ROLLUP_LEVELS) + 1)
        )
    )
    location_counts = (
        _count_new_locations_by_depth(
            events.select(*_ROLLUP_LEVELS, "place").filter("place IS NOT NULL")
        )
        .rollup(*_ROLLUP_LEVELS)
        .agg(depth, counts_by_depth.alias("by_depth"))
        .selectExpr(*_ROLLUP_LEVELS, "depth", "by_depth[int(depth)] AS location_count")
    )
    return (
        entity_counts.unionByName(location_counts, allowMissingColumns=True)
        .groupBy("depth", *_ROLLUP_LEVELS)
        .agg(
            *(
                zeroifnull(F.max(name)).alias(name)
                for name in ("event_count", "entity_count", "location_count")
            )
        )
    )


def _count_new_locations_by_depth(visits: DataFrame) -> DataFrame:
    """Count each group's rows by `new_from`, the minimum depth at which a row is the first occurrence of its `place`.

    With a location's rows sorted by the rollup levels, this is the first level that differs from the previous row.
    """
    num_partitions = estimate_num_partitions(visits.sparkSession, visits.count())
    if skewed_keys := hot_keys(visits, ["place"], num_partitions):
        is_skewed = xxhash64("place").isin(skewed_keys)
        visits = visits.filter(~is_skewed).union(visits.filter(is_skewed).distinct())
    previous_levels = lag(struct(*_ROLLUP_LEVELS)).over(
        Window.partitionBy("place").orderBy(*_ROLLUP_LEVELS)
    )
    when_clauses = " ".join(
        f"WHEN NOT before.{level} <=> {level} THEN {depth}"
        for depth, level in enumerate(_ROLLUP_LEVELS, 1)
    )
    first_seen_depth = expr(
        f"CASE WHEN before IS NULL THEN 0 {when_clauses} END AS new_from"
    )
    return (
        repartition_by_key(visits, num_partitions, "place")
        .withColumn("before", previous_levels)
        .groupBy(*_ROLLUP_LEVELS, first_seen_depth)
        .count()
    )


def calendar_coverage(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Return activity counts for every day that is in the calendar or has events, to show gaps on either side."""
    daily_counts = (
        fact.filter("updated_at IS NOT NULL")
        .groupBy(utc_day("updated_at").alias("event_day"))
        .agg(
            count("*").alias("event_count"),
            count_distinct("entity_id").alias("entity_count"),
        )
    )
    days = dim_date.select(
        to_date("date_day").alias("event_day"), "date_id", "is_weekend"
    )
    return days.join(daily_counts, "event_day", "full").fillna(
        0, ["event_count", "entity_count"]
    )
