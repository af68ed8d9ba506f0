"""Simplify daily tracks with the Douglas-Peucker algorithm.

Each task simplifies chunks of bounded size. Larger days are first split with Spark aggregations, using the
same split points and arithmetic as the in-memory algorithm, so the result does not depend on chunk size.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    row_number,
    sqrt,
    struct,
    try_divide,
    unix_micros,
    when,
)

from fleetloom.functions.time import utc_day
from fleetloom.sources.scratch import materialize
from fleetloom.tracks.positions import (
    POSITION_COLUMNS,
    POSITION_SCHEMA,
    TRACK_TIMELINE,
    VEHICLE_KEYS,
    positions,
)

TOLERANCE_DEGREES = 0.0005
MAX_CHUNK_POSITIONS = 200_000

_VEHICLE_DAY_KEYS = [*VEHICLE_KEYS, "day"]
# A chunk's ID (`piece`) is the timestamp of its starting split point. A day's first chunk uses a minimum sentinel.
_CHUNK_KEYS = [*_VEHICLE_DAY_KEYS, "piece"]
_FIRST_CHUNK_ID = -(1 << 62)


def simplify_tracks(
    reports: DataFrame,
    tolerance: float = TOLERANCE_DEGREES,
    max_piece: int = MAX_CHUNK_POSITIONS,
) -> DataFrame:
    """Return the simplified track for each vehicle and UTC day, always keeping its first and last positions.

    Every dropped position lies within `tolerance`, in planar degrees, of the segment between the retained
    positions on either side. When several positions are equally far from a segment, it is split at the one
    closest to its midpoint in time, with any remaining tie going to the earlier position.
    """
    daily_positions = positions(reports, TRACK_TIMELINE.fitted_to(reports)).select(
        *POSITION_COLUMNS,
        utc_day("updated_at").alias("day"),
        unix_micros("updated_at").alias("micros"),
        lit(_FIRST_CHUNK_ID).alias("piece"),
    )
    daily_counts = reports.groupBy(
        *VEHICLE_KEYS, utc_day("updated_at").alias("day")
    ).count()
    large_days = materialize(daily_counts.filter(col("count") > max_piece))
    if not large_days.isEmpty():
        chunks = _split_large_chunks(
            daily_positions.join(large_days, _VEHICLE_DAY_KEYS, "left_semi"),
            tolerance,
            max(max_piece, 2),
        )
        daily_positions = reduce(
            DataFrame.unionByName,
            chunks,
            daily_positions.join(large_days, _VEHICLE_DAY_KEYS, "left_anti"),
        )

    return (
        daily_positions.withColumn(
            "opens_piece",
            row_number().over(Window.partitionBy(*_CHUNK_KEYS).orderBy("micros")) == 1,
        )
        .sortWithinPartitions(*_CHUNK_KEYS, "micros")
        .mapInArrow(partial(_simplify_batches, tolerance=tolerance), POSITION_SCHEMA)
    )


def _split_large_chunks(
    df: DataFrame, tolerance: float, max_piece: int
) -> Iterator[DataFrame]:
    """Split chunks at their farthest positions until none exceeds `max_piece`. Both halves include the split point."""
    columns = df.columns
    point = struct("micros", "lng", "lat")
    while True:
        df = materialize(df)
        endpoints = F.min(point).alias("a"), F.max(point).alias("b")
        chunk_stats = df.groupBy(*_CHUNK_KEYS).agg(count("*").alias("size"), *endpoints)
        large_chunks = materialize(chunk_stats.filter(col("size") > max_piece))
        yield df.join(large_chunks, _CHUNK_KEYS, "left_anti")
        if large_chunks.isEmpty():
            return
        df = df.join(large_chunks, _CHUNK_KEYS)
        tie_breakers = expr("-abs(2 * micros - a.micros - b.micros)"), expr(
            "-micros AS early"
        )
        rank = struct(_segment_distance().alias("error"), *tie_breakers)
        farthest = df.groupBy(*_CHUNK_KEYS).agg(F.max(rank).alias("farthest"))
        split_time = when(
            col("farthest.error") > tolerance, -col("farthest.early")
        ).alias("split")
        chunk_ids_sql = """CASE WHEN split IS NULL THEN if(micros IN (a.micros, b.micros), array(piece), NULL)
            WHEN micros < split THEN array(piece) WHEN micros > split THEN array(split) ELSE array(piece, split) END"""
        df = df.join(
            materialize(farthest.select(*_CHUNK_KEYS, split_time)), _CHUNK_KEYS
        )
        df = df.withColumn("piece", explode(expr(chunk_ids_sql))).select(*columns)


def _segment_distance() -> Column:
    def clip(ratio: Column) -> Column:
        return least(greatest(ratio, lit(0.0)), lit(1.0))

    offset, direction = (
        [col(f"{prefix}{axis}") - col(f"a.{axis}") for axis in ("lng", "lat")]
        for prefix in ("", "b.")
    )
    return sqrt(
        _squared_segment_distance(
            offset, direction, lambda num, denom: clip(try_divide(num, denom))
        )
    )


def _squared_segment_distance(offset, direction, clipped_ratio):
    """Return the squared point-to-segment distance for columns or arrays. Vectors are relative to the segment start."""
    (x, y), (dx, dy) = offset, direction
    t = clipped_ratio(x * dx + y * dy, dx * dx + dy * dy)
    return (x - t * dx) * (x - t * dx) + (y - t * dy) * (y - t * dy)


def _simplify_batches(
    batches: Iterator[pa.RecordBatch], tolerance: float
) -> Iterator[pa.RecordBatch]:
    for batch in _align_batches_to_chunks(batches):
        points = np.stack([batch["lng"], batch["lat"]])
        is_chunk_start = batch["opens_piece"].to_numpy(zero_copy_only=False)
        keep_mask = _douglas_peucker(
            points, batch["micros"].to_numpy(), is_chunk_start, tolerance
        )
        is_duplicate_endpoint = is_chunk_start & (
            batch["piece"].to_numpy() != _FIRST_CHUNK_ID
        )
        yield batch.select(POSITION_COLUMNS).filter(keep_mask & ~is_duplicate_endpoint)


def _align_batches_to_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Realign batch boundaries so that no chunk spans multiple batches."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_chunk_start = np.flatnonzero(
            batch["opens_piece"].to_numpy(zero_copy_only=False)
        )[-1]
        pending = [batch.slice(last_chunk_start)]
        yield batch.slice(0, last_chunk_start)
    yield from pending


def _douglas_peucker(
    points: np.ndarray, micros: np.ndarray, is_chunk_start: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a boolean mask of the points to keep. Each iteration splits all unresolved segments at once."""

    def clipped_ratio(num: np.ndarray, denom: np.ndarray) -> np.ndarray:
        return np.clip(
            np.divide(num, denom, out=np.zeros(len(num)), where=denom > 0), 0, 1
        )

    keep_mask = is_chunk_start | np.roll(is_chunk_start, -1)
    sentinel = np.iinfo(np.int64).max
    candidates = np.flatnonzero(~keep_mask)
    while candidates.size:
        vertices = np.flatnonzero(keep_mask)
        next_vertex = np.searchsorted(vertices, candidates)
        a = vertices[next_vertex - 1]
        b = vertices[next_vertex]
        error = np.sqrt(
            _squared_segment_distance(
                points[:, candidates] - points[:, a],
                points[:, b] - points[:, a],
                clipped_ratio,
            )
        )
        _, segment_starts, segment_ids = np.unique(
            next_vertex, return_index=True, return_inverse=True
        )
        max_error = np.maximum.reduceat(error, segment_starts)[segment_ids]
        midpoint_offset = np.where(
            error == max_error,
            np.abs(2 * micros[candidates] - micros[a] - micros[b]),
            sentinel,
        )
        is_best = (
            midpoint_offset
            == np.minimum.reduceat(midpoint_offset, segment_starts)[segment_ids]
        )
        farthest = np.minimum.reduceat(
            np.where(is_best, candidates, sentinel), segment_starts
        )
        keep_mask[farthest[max_error[segment_starts] > tolerance]] = True
        candidates = candidates[(max_error > tolerance) & ~keep_mask[candidates]]
    return keep_mask
