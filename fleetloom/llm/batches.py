"""Helpers for processing Arrow batches of text inside tasks, in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetloom.llm.expressions import WHITESPACE

CHUNK_BYTES = 4 << 20


def build_byte_mask(characters: str) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, that is true for the given ASCII `characters`."""
    return np.isin(np.arange(256), list(characters.encode("ascii")))


IS_WHITESPACE = build_byte_mask(WHITESPACE)


def iter_chunk_slices(
    values: pa.Array, max_bytes: int, row_bytes: int = 1
) -> Iterator[slice]:
    """Yield consecutive slices exceeding `max_bytes` by at most one value, with `row_bytes` of overhead per row."""
    sizes = (
        pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64) + row_bytes
    )
    chunk_starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // max_bytes, prepend=-1)
    )
    return (
        slice(start, end)
        for start, end in pairwise([*chunk_starts.tolist(), len(values)])
    )


def chunks(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = CHUNK_BYTES,
    row_bytes: int = 1,
) -> Iterator[pa.RecordBatch]:
    """Split each batch into chunks by the byte size of `column`, using `iter_chunk_slices`."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in iter_chunk_slices(batch[column], max_bytes, row_bytes)
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and zero-based offsets of a string array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array with one value per slice of `data` between consecutive `offsets`."""
    offsets_buffer = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def split_words(texts: pa.Array, split_table: np.ndarray) -> pa.ListArray:
    """Split each text into binary words at whitespace and between bytes a and b where `split_table[a, b]` is true."""
    data, text_offsets = to_bytes_and_offsets(texts)
    split_table = (split_table | (IS_WHITESPACE[:, None] != IS_WHITESPACE)).ravel()
    is_start = np.ones(len(data) + 1, bool)
    is_start[1:-1] = split_table[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_start[text_offsets] = True
    starts = np.flatnonzero(is_start)
    is_word = ~IS_WHITESPACE[data[starts[:-1]]]
    list_offsets = np.searchsorted(starts[:-1][is_word], text_offsets).astype(np.int32)
    return pa.ListArray.from_arrays(
        list_offsets, to_binary_array(data, starts).filter(is_word)
    )


def aggregate_counts(
    df: DataFrame,
    update: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Aggregate `df` into an array of integer totals, calling `update` to add each batch in place.

    Each task computes partial totals and Spark sums them by cell, so the driver collects at most one value per cell.
    """

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, np.int64)
        for batch in batches:
            update(totals, batch)
        cells = np.flatnonzero(totals)
        yield pa.record_batch([cells, totals.ravel()[cells]], ["cell", "total"])

    partial_totals = df.mapInArrow(aggregate_partition, "cell long, total long")
    cell_totals = (
        partial_totals.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    )
    result = np.zeros(shape, np.int64)
    result.ravel()[cell_totals["cell"].to_numpy()] = cell_totals["total"].to_numpy()
    return result
