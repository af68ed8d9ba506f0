"""Spatiotemporal proximity detection between vehicles of the same organization."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    sequence,
    struct,
    xxhash64,
)

from fleetloom.functions.geo import great_circle_km
from fleetloom.functions.time import SECOND, micros_between, time_bucket
from fleetloom.functions.vectors import cube_number, cubes_within, point_at
from fleetloom.operators.sizing import estimate_num_partitions
from fleetloom.operators.skew import find_self_join_hot_keys, join_salted
from fleetloom.sources.scratch import materialize

# Bucket sizes as multiples of the distance and time thresholds. At these sizes most positions are far from
# a bucket boundary, and each probes 2.4 buckets on average.
_CUBE_FACTOR = 8
_TIME_BUCKET_FACTOR = 4
_BUCKET_KEYS = ["organization_id", "tick", "cube"]


def find_encounters(
    track: DataFrame, max_km: float = 0.05, max_seconds: int = 30
) -> DataFrame:
    """Return each pair of vehicles with positions within `max_km` and `max_seconds` of each other.

    Positions are bucketed by space and time, and each probes the buckets in range for later positions.
    A vehicle's positions in a bucket are collected into an array that is exploded only for other vehicles,
    so a vehicle is never compared with itself and only matching pairs are shuffled. Hot buckets,
    such as a crowded depot, are salted to spread the comparisons across tasks.
    """
    cube_km = _CUBE_FACTOR * max_km
    max_micros = max_seconds * SECOND
    point = point_at("lat", "lng")
    time_key = time_bucket("updated_at", _TIME_BUCKET_FACTOR * max_micros)
    vehicle_buckets = materialize(
        track.withColumn("point", point)
        .withColumns({"tick": time_key, "cube": cube_number("point", cube_km)})
        .groupBy("vehicle_id", *_BUCKET_KEYS)
        .agg(collect_list(struct("updated_at", "lat", "lng")).alias("stay"))
    )
    candidates = vehicle_buckets.withColumnRenamed("vehicle_id", "host_id")
    positions = vehicle_buckets.select("vehicle_id", *_BUCKET_KEYS, inline("stay"))
    probe_time_keys = sequence(
        time_key,
        time_bucket("updated_at", _TIME_BUCKET_FACTOR * max_micros, shift=max_micros),
    )
    probes = positions.withColumn("point", point).withColumn(
        "cube", explode(cubes_within("point", cube_km, max_km))
    )
    probes = probes.withColumn("tick", explode(probe_time_keys)).drop("point")

    hot_keys = find_self_join_hot_keys(positions, _BUCKET_KEYS)
    salt = xxhash64("vehicle_id", "updated_at")
    num_partitions = estimate_num_partitions(track.sparkSession, positions.count())
    time_diff = micros_between("updated_at", "host_at")
    return (
        join_salted(
            probes,
            candidates,
            _BUCKET_KEYS,
            hot=hot_keys,
            salt=salt,
            tasks=num_partitions,
        )
        .filter("vehicle_id != host_id")
        .selectExpr("*", "inline(stay) AS (host_at, host_lat, host_lng)")
        .filter(
            time_diff.between(0, max_micros)
            & ((time_diff > 0) | expr("vehicle_id < host_id"))
        )
        .withColumn("km", great_circle_km("lat", "lng", "host_lat", "host_lng"))
        .filter(col("km") <= max_km)
        .groupBy(
            "organization_id",
            least("vehicle_id", "host_id").alias("vehicle_a"),
            greatest("vehicle_id", "host_id").alias("vehicle_b"),
        )
        .agg(
            count("*").alias("meeting_count"),
            F.min("updated_at").alias("first_met_at"),
            F.max("host_at").alias("last_met_at"),
            F.min("km").alias("min_distance_km"),
        )
    )
