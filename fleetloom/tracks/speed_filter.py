"""Reject positions that imply an implausible speed from the vehicle's last trusted position.

Each decision depends on all earlier ones, but very long tracks are still processed by multiple tasks.
Tracks are split into equal-sized slices that are scanned in parallel, each assuming that the previous
slice ended on a trusted position. Where that assumption fails, the slice is rescanned from the correct
position, until all start positions converge. The result is identical to a single sequential scan.
"""

import itertools
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, row_number, spark_partition_id, struct

from fleetloom.functions.geo import great_circle_km_numpy
from fleetloom.functions.time import SECOND
from fleetloom.sources.scratch import materialize
from fleetloom.sources.tables import create_literal_df, create_empty_df
from fleetloom.tracks.positions import (
    MAX_PLAUSIBLE_KMH,
    TRACK_TIMELINE,
    VEHICLE_KEYS,
    positions,
)

_SLICE_KEYS = [*VEHICLE_KEYS, "slice"]
_POINT_COLUMNS = ["micros", "lat", "lng"]
_POINT_SCHEMA = "organization_id string, vehicle_id string, slice int, micros long, lat double, lng double"
_REJECTED_SCHEMA = f"{_POINT_SCHEMA}, trusted_micros long, trusted_lat double, trusted_lng double, speed_kmh double"


def drop_speed_outliers(
    reports: DataFrame, max_kmh: float = MAX_PLAUSIBLE_KMH
) -> DataFrame:
    """Drop reports whose vehicle and timestamp are flagged by `find_speed_outliers`."""
    return reports.join(
        materialize(find_speed_outliers(reports, max_kmh)),
        [*VEHICLE_KEYS, "updated_at"],
        "left_anti",
    )


def find_speed_outliers(
    reports: DataFrame, max_kmh: float = MAX_PLAUSIBLE_KMH, slices: int | None = None
) -> DataFrame:
    """Return each rejected position with the timestamp of the last trusted position and the implied speed.

    Unless `slices` is given, tracks are only split when a vehicle has too many reports for one task.
    """
    timeline = TRACK_TIMELINE if slices else TRACK_TIMELINE.fitted_to(reports)
    points = positions(reports, timeline).selectExpr(
        *VEHICLE_KEYS, "0 AS slice", "unix_micros(updated_at) AS micros", "lat", "lng"
    )
    if timeline.spread:
        partitioned = points.repartitionByRange(
            *([slices] if slices else []), *VEHICLE_KEYS, "micros"
        )
        rejected = _scan_until_converged(
            materialize(partitioned.withColumn("slice", spark_partition_id())), max_kmh
        )
    else:
        rejected = _scan_slices(points, max_kmh)
    return rejected.selectExpr(
        *VEHICLE_KEYS,
        "timestamp_micros(micros) AS updated_at",
        "lat",
        "lng",
        "timestamp_micros(trusted_micros) AS trusted_at",
        "speed_kmh",
    )


def _scan_until_converged(points: DataFrame, max_kmh: float) -> DataFrame:
    """Scan all slices, then rescan those whose start position changed. Only slice boundaries are collected."""
    spark = points.sparkSession
    point = struct(
        struct(*VEHICLE_KEYS).alias("vehicle"),
        struct(*_POINT_COLUMNS).alias("position"),
    )
    trusted = struct(*(f"trusted_{column}" for column in _POINT_COLUMNS))
    slice_bounds = sorted(
        points.groupBy("slice")
        .agg(F.min(point).alias("first"), F.max(point).alias("last"))
        .collect()
    )
    adjacent_slices = [
        (a, b)
        for a, b in itertools.pairwise(slice_bounds)
        if a.last.vehicle == b.first.vehicle
    ]

    start_positions = {
        later.slice: earlier.last.position for earlier, later in adjacent_slices
    }
    stale_ids, scans = {bounds.slice for bounds in slice_bounds}, []
    while stale_ids:
        seed_rows = [
            (*b.first.vehicle, b.slice, *start_positions[b.slice])
            for _, b in adjacent_slices
            if b.slice in stale_ids
        ]
        scan_input = points.filter(col("slice").isin(stale_ids)).union(
            create_literal_df(spark, seed_rows, _POINT_SCHEMA)
        )
        rejected = materialize(_scan_slices(scan_input, max_kmh))
        scans = [
            *((earlier, valid_ids - stale_ids) for earlier, valid_ids in scans),
            (rejected, stale_ids),
        ]

        last_rejections = rejected.groupBy("slice").agg(
            F.max(point), max_by(trusted, point)
        )
        trusted_by_outlier = dict(last_rejections.drop("slice").collect())
        updated_starts = {
            b.slice: trusted_by_outlier.get(a.last, a.last.position)
            for a, b in adjacent_slices
            if a.slice in stale_ids
        }
        stale_ids = {
            slice_id
            for slice_id, start in updated_starts.items()
            if start != start_positions[slice_id]
        }
        start_positions |= updated_starts
    rejected_dfs = [
        rejected.filter(col("slice").isin(valid_ids)) for rejected, valid_ids in scans
    ]
    return reduce(
        DataFrame.union, rejected_dfs, create_empty_df(spark, _REJECTED_SCHEMA)
    )


def _scan_slices(points: DataFrame, max_kmh: float) -> DataFrame:
    """Return the rejected positions in each slice, assuming its first position is trusted."""
    is_first = (
        row_number().over(Window.partitionBy(*_SLICE_KEYS).orderBy("micros")) == 1
    )
    ordered = points.withColumn("is_first", is_first).sortWithinPartitions(
        *_SLICE_KEYS, "micros"
    )
    return ordered.mapInArrow(partial(_scan_batches, max_kmh=max_kmh), _REJECTED_SCHEMA)


def _scan_batches(
    batches: Iterator[pa.RecordBatch], max_kmh: float
) -> Iterator[pa.RecordBatch]:
    """Stream over sorted slices, carrying only the latest trusted position from batch to batch."""
    carryover = []
    for batch in batches:
        batch = pa.concat_batches([*carryover, batch])
        columns = [
            batch[name].to_numpy(zero_copy_only=False)
            for name in (*_POINT_COLUMNS, "is_first")
        ]
        rejected_idx, trusted_idx, speeds = _find_outlier_indices(*columns, max_kmh)
        last_idx = len(batch) - 1
        carryover = [
            batch.slice(
                trusted_idx[-1] if last_idx in rejected_idx[-1:] else last_idx, 1
            )
        ]
        outliers = batch.select([*_SLICE_KEYS, *_POINT_COLUMNS]).take(rejected_idx)
        for name in _POINT_COLUMNS:
            outliers = outliers.append_column(
                f"trusted_{name}", batch[name].take(trusted_idx)
            )
        yield outliers.append_column("speed_kmh", pa.array(speeds))


def _find_outlier_indices(
    micros, lat, lng, is_first, max_kmh: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the rejected row indices, their last trusted row indices, and the speeds. Row 0 is trusted."""

    def speed_kmh(origin, target):
        km = great_circle_km_numpy(lat[origin], lng[origin], lat[target], lng[target])
        return 3600 * km / ((micros[target] - micros[origin]) / SECOND)

    def find_next_trusted(origin: int) -> int:
        """Search in exponentially growing windows, so that short and long runs of rejections are both cheap."""
        start, window_size = origin + 1, 16
        while start < len(micros):
            window = slice(start, start + window_size)
            # The first row of another slice may have the same timestamp as the origin.
            with np.errstate(divide="ignore", invalid="ignore"):
                reachable = is_first[window] | (speed_kmh(origin, window) <= max_kmh)
            if reachable.any():
                return start + reachable.argmax()
            start = start + window_size
            window_size = 4 * window_size
        return len(micros)

    # Rejections can only begin where the speed between consecutive rows is too high, so loop over those rows only.
    candidates = np.flatnonzero(~is_first[1:]) + 1
    trusted_idx, cursor = np.full(len(micros), -1), 0
    for jump_idx in candidates[
        speed_kmh(candidates - 1, candidates) > max_kmh
    ].tolist():
        if jump_idx > cursor:
            cursor = find_next_trusted(jump_idx - 1)
            trusted_idx[jump_idx:cursor] = jump_idx - 1
    rejected_idx = np.flatnonzero(trusted_idx >= 0)
    return (
        rejected_idx,
        trusted_idx[rejected_idx],
        speed_kmh(trusted_idx[rejected_idx], rejected_idx),
    )
