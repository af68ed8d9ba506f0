"""Helpers for shuffling billions of integers as compressed blocks instead of rows.

One row per n-gram would shuffle several times the size of the text. Instead, each task emits one block
per shard. Blocks are columnar and split into byte planes, so small and similar values compress well.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

BLOCK_SCHEMA = "shard long, kind long, block binary"
_ARROW_SCHEMA = pa.schema(
    {"shard": pa.int64(), "kind": pa.int64(), "block": pa.binary()}
)
_MERGE_ROWS = 1 << 20

Columns = Sequence[np.ndarray]


def pack(keys: np.ndarray, *values: np.ndarray) -> bytes:
    """Compress sorted `keys` (stored delta-encoded) and other 64-bit columns of any length into a block."""
    # Zigzag-encode so that small negative numbers also take few bytes.
    columns = [
        (column << 1 ^ column >> 63).astype("<u8")
        for column in (np.diff(keys, prepend=0), *values)
    ]
    shapes = [
        (len(column), (int(column.max(initial=0)).bit_length() + 7) // 8)
        for column in columns
    ]
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    parts = [
        bytes([len(columns)]),
        compressor.compress(np.array(shapes, "<u4").tobytes()),
    ]
    for column, (_, width) in zip(columns, shapes):
        for plane in column.view(np.uint8).reshape(-1, 8).T[:width]:
            parts += [
                compressor.compress(plane.tobytes()),
                compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([*parts, compressor.flush()])


def unpack(block: bytes) -> Columns:
    """Decode a block produced by `pack` into its original columns."""
    data = np.frombuffer(
        zstandard.ZstdDecompressor().decompressobj().decompress(block[1:]), np.uint8
    )
    columns, offset = [], 8 * block[0]
    for length, width in data[:offset].view("<u4").reshape(-1, 2).tolist():
        column = np.zeros((length, 8), np.uint8)
        column[:, :width] = (
            data[offset : offset + length * width].reshape(width, length).T
        )
        column = column.view("<u8").ravel()
        columns.append((column >> 1 ^ -(column & 1)).view(np.int64))
        offset += length * width
    return [np.cumsum(columns[0]), *columns[1:]]


def to_record_batch(blocks: Iterable[tuple[int, int, bytes]]) -> pa.RecordBatch:
    """Convert (shard, kind, block) tuples to a record batch matching `BLOCK_SCHEMA`."""
    return pa.RecordBatch.from_pylist(
        [dict(zip(_ARROW_SCHEMA.names, block)) for block in blocks], _ARROW_SCHEMA
    )


def partition_by_shard(
    shards: np.ndarray, *columns: np.ndarray
) -> Iterator[tuple[int, Columns]]:
    """Yield (shard, columns) for each non-empty shard, preserving row order within the shard."""
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(np.diff(shards[order], prepend=-1)).tolist()
    for start, end in pairwise([*starts, len(order)]):
        yield int(shards[order[start]]), [
            column[order[start:end]] for column in columns
        ]


def read_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, int, Columns]]:
    """Yield (shard, kind, columns) for each row, unpacking blocks lazily."""
    for batch in batches:
        for shard, kind, block in zip(
            batch["shard"].to_pylist(), batch["kind"].to_pylist(), batch["block"]
        ):
            yield shard, kind, unpack(block.as_py())


def map_shards(
    blocks: DataFrame,
    func: Callable[[Iterator[tuple[int, Columns]]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Repartition blocks by shard and stream each shard's (kind, columns) pairs to `func` in ascending kind order."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, shard_blocks in groupby(
            read_blocks(batches), key=lambda block: block[0]
        ):
            yield from func((kind, columns) for _, kind, columns in shard_blocks)

    return (
        blocks.repartition("shard")
        .sortWithinPartitions("shard", "kind")
        .mapInArrow(process_partition, schema)
    )


def sum_by_key(
    parts: Iterable[Columns], num_columns: int, key_width: int = 1
) -> Columns:
    """Group by the first `key_width` of `num_columns` columns and sum the rest. The result is sorted by key.

    Parts are merged incrementally, so memory scales with the number of distinct keys rather than rows.
    """
    buffered = [[np.empty(0, np.int64)] * num_columns]
    pending_rows = 0
    for part in parts:
        if pending_rows > max(_MERGE_ROWS, len(buffered[0][0])):
            buffered = [_merge_partial_sums(buffered, key_width)]
            pending_rows = 0
        buffered.append(part)
        pending_rows += len(part[0])
    return _merge_partial_sums(buffered, key_width)


def _merge_partial_sums(parts: list[Columns], key_width: int) -> Columns:
    columns = [np.concatenate(column) for column in zip(*parts)]
    keys = columns[:key_width]
    values = columns[key_width:]
    order = np.lexsort(keys[::-1])
    is_group_start = np.arange(len(order)) == 0
    for sorted_key in (key[order] for key in keys):
        is_group_start[1:] |= sorted_key[1:] != sorted_key[:-1]
    starts = np.flatnonzero(is_group_start)
    return [
        *(key[order[starts]] for key in keys),
        *(np.add.reduceat(column[order], starts) for column in values),
    ]
