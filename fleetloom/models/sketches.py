"""Approximate distinct counts over any date range, using mergeable daily HyperLogLog sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    when,
    xxhash64,
)

from fleetloom.functions.time import utc_day
from fleetloom.tracks.positions import vehicle_events

# A HyperLogLog sketch of 2^14 registers takes 16 KB at most and has a standard error of 0.8%.
SKETCH_PRECISION = 14


def daily_summaries(staged_events: DataFrame) -> DataFrame:
    """Count vehicle events and build vehicle and location sketches per organization and UTC day."""
    # Hash the inputs because sketches ignore empty strings, which are valid ids.
    location_hash = when(isnotnull("lat") & isnotnull("lng"), xxhash64("lat", "lng"))
    return (
        vehicle_events(staged_events)
        .groupBy("organization_id", utc_day("updated_at").alias("day"))
        .agg(
            count("*").alias("event_count"),
            hll_sketch_agg(xxhash64("vehicle_id"), SKETCH_PRECISION).alias("vehicles"),
            hll_sketch_agg(location_hash, SKETCH_PRECISION).alias("locations"),
        )
    )


def estimate_distinct_counts(summaries: DataFrame) -> DataFrame:
    """Roll up event counts and estimated distinct vehicles and locations by day, by month and overall ('all')."""
    spans = array(col("day").cast("string"), date_format("day", "yyyy-MM"), lit("all"))
    return (
        summaries.withColumn("span", explode(spans))
        .groupBy("organization_id", "span")
        .agg(
            F.sum("event_count").alias("event_count"),
            hll_sketch_estimate(hll_union_agg("vehicles")).alias("vehicle_estimate"),
            hll_sketch_estimate(hll_union_agg("locations")).alias("location_estimate"),
        )
    )
