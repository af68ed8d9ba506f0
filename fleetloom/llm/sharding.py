"""Partition similar documents into size-balanced shards with a k-d tree, using only built-in functions.

Each node is split at the byte-weighted median of its widest dimension, relative to the corpus's range.
All medians of a tree level are computed together, by refining histograms over a narrow table until they
are within tolerance. The finished tree is applied as a column expression, so document texts are
shuffled only once, when slots are assigned.

Within a dimension, documents are ordered by a composite key of coordinate, text hash and id hash. The hashes
break ties between any number of documents with the same coordinate, and keep identical texts adjacent.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    floor,
    get,
    length,
    lit,
    log1p,
    octet_length,
    pmod,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from fleetloom.llm.expressions import nested_literal, text_or_empty
from fleetloom.operators.joins import broadcast_if_small
from fleetloom.session import get_shuffle_partitions
from fleetloom.sources.scratch import materialize

TARGET_BYTES = 1 << 30

_COORDINATE_BITS = 18
_TEXT_BITS = 24
_ID_BITS = 20
_BIN_BITS = 10
# As fractions of a shard's size: the median's error tolerance, and the size above which a duplicate group may be split.
_TOLERANCE = 0.001
_HEAVY_GROUP = 0.1
_HEAVY_GROUP_ROWS = 8
_SORT_BYTES = 32 << 20


def default_dimensions() -> list[Column]:
    """Return dimensions that depend only on the text: log length, log line count, and bytes per character."""
    text = text_or_empty()
    n_newlines = octet_length(text) - octet_length(F.replace(text, lit("\n")))
    return [
        log1p(octet_length(text)),
        log1p(n_newlines),
        (octet_length(text) + 1) / (length(text) + 1),
    ]


def shard_documents(
    documents: DataFrame,
    dimensions: Sequence[Column | str] | None = None,
    target_bytes: int = TARGET_BYTES,
    shards: int | None = None,
) -> DataFrame:
    """Add `size`, `shard` and `slot` to the documents, replacing any existing columns with those names.

    `size` is the text's UTF-8 byte length plus 1, so 1 for a null text. The shard count is derived from
    `target_bytes` unless `shards` is given; with few or very long documents, some shards may be empty.
    Slots are contiguous from 0, in a pseudorandom order that depends only on ids and texts.

    `dimensions` defaults to `default_dimensions()`. Non-numeric dimensions are hashed, and null, NaN and
    infinite numbers sort first. Identical texts with equal dimensions share a shard, unless there are enough
    of them to skew shard sizes. Every row is assigned a shard, and duplicate rows always get the same one.
    """
    df = documents.select(
        struct("*").alias("document"),
        *_sharding_columns(documents, dimensions or default_dimensions()),
    )
    features = materialize(df.drop("document"))
    axes = [f"axes.{axis}" for axis in features.schema["axes"].dataType.names]
    total_bytes, *ranges = features.agg(
        F.sum("size"), *(array(F.min(axis), F.max(axis)) for axis in axes)
    ).first()
    total_bytes = total_bytes or 0
    shards = shards or max(1, math.ceil(total_bytes / target_bytes))

    initial_cols = {
        "point": array(
            *(_scale_axis(axis, *bounds) for axis, bounds in zip(axes, ranges))
        ),
        "shard": lit(0),
    }
    df, features = df.withColumns(initial_cols), features.withColumns(initial_cols)
    # Maps each node's id (the index of its first shard) to its shard count.
    nodes = {0: shards}
    while nodes := {node: leaves for node, leaves in nodes.items() if leaves > 1}:
        splits = _find_median_splits(features, nodes, len(axes), total_bytes / shards)
        df, features = _assign_child_nodes(df, splits), _assign_child_nodes(
            features, splits
        )
        nodes = {
            node: leaves
            for split in splits
            for node, leaves in split.children().items()
        }

    n_buckets = max(
        math.ceil(total_bytes / shards / _SORT_BYTES),
        8 * get_shuffle_partitions(documents.sparkSession) // shards,
        1,
    )
    added_cols = ("size", "shard", "slot")
    original_cols = [
        col("document")[name].alias(name)
        for name in documents.columns
        if name.lower() not in added_cols
    ]
    return _with_slots(df, features, n_buckets).select(*original_cols, *added_cols)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write documents to a new directory, partitioned by shard. Reading a shard's files in name order gives slot order."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


@dataclass(frozen=True)
class _MedianSplit:
    """Search state for a node's median, which lies `wanted` bytes into the key range from `low` to `high`.

    Once the search converges, `low` is the first key of the right child.
    """

    node: int
    leaves: int
    axis: int
    low: int
    high: int
    wanted: int

    def children(self) -> dict[int, int]:
        left_leaves = self.leaves // 2
        return {
            self.node: left_leaves,
            self.node + left_leaves: self.leaves - left_leaves,
        }

    def shift(self) -> int:
        """Return how many low key bits the next histogram ignores. Id bits are used only within a single text hash."""
        range_bits = (self.high - self.low).bit_length()
        return max(
            range_bits - _BIN_BITS,
            0 if _has_same_text_hash(self.low, self.high) else _ID_BITS,
        )


def _has_same_text_hash(low: int, high: int) -> bool:
    return low >> _ID_BITS == high >> _ID_BITS


def _sharding_columns(
    documents: DataFrame, dimensions: Sequence[Column | str]
) -> list[Column]:
    columns = [
        col(dimension) if isinstance(dimension, str) else dimension
        for dimension in dimensions
    ]
    axes = []
    for index, (column, field) in enumerate(
        zip(columns, documents.select(*columns).schema)
    ):
        value = (
            column if isinstance(field.dataType, NumericType) else xxhash64(column)
        ).cast("double")
        axes.append(when(F.abs(value) < math.inf, value).alias(f"axis_{index}"))
    text_hash = shiftrightunsigned(xxhash64(text_or_empty()), 64 - _TEXT_BITS)
    id_hash = xxhash64("doc_id")
    return [
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        struct(*axes).alias("axes"),
        (
            shiftleft(text_hash, _ID_BITS) + shiftrightunsigned(id_hash, 64 - _ID_BITS)
        ).alias("tie"),
        id_hash.alias("id_hash"),
    ]


def _scale_axis(axis: str, low: float | None, high: float | None) -> Column:
    if low == high:
        return lit(0).cast("long")
    normalized = (col(axis) / 2 - low / 2) / (high / 2 - low / 2)
    return floor(zeroifnull(normalized) * ((1 << _COORDINATE_BITS) - 1))


def _find_median_splits(
    features: DataFrame, nodes: dict[int, int], n_axes: int, shard_bytes: float
) -> list[_MedianSplit]:
    """Find the split point of each non-empty node. Each pass collects one row per node to the driver."""
    bounds = [
        array(F.min(col("point")[axis]), F.max(col("point")[axis]))
        for axis in range(n_axes)
    ]
    pending, splits = {}, []
    for node, size, ranges in (
        features.groupBy("shard").agg(F.sum("size"), array(*bounds)).collect()
    ):
        if leaves := nodes.get(node):
            axis = max(range(n_axes), key=lambda i: ranges[i][1] - ranges[i][0])
            low = ranges[axis][0] << _TEXT_BITS + _ID_BITS
            high = (ranges[axis][1] + 1 << _TEXT_BITS + _ID_BITS) - 1
            pending[node] = _MedianSplit(
                node, leaves, axis, low, high, wanted=size * (leaves // 2) // leaves
            )

    while pending:
        for median_bin in _find_median_bins(features, list(pending.values())):
            split = replace(
                pending.pop(median_bin.shard),
                low=median_bin.low,
                high=median_bin.high,
                wanted=median_bin.wanted,
            )
            is_heavy = (
                median_bin.bytes > _HEAVY_GROUP * shard_bytes
                and median_bin.rows >= _HEAVY_GROUP_ROWS
            )
            is_unsplittable = split.low == split.high or (
                _has_same_text_hash(split.low, split.high) and not is_heavy
            )
            if is_unsplittable or median_bin.bytes <= _TOLERANCE * shard_bytes:
                splits.append(
                    split
                    if 2 * split.wanted <= median_bin.bytes
                    else replace(split, low=split.high + 1)
                )
            else:
                pending[split.node] = split
    return splits


def _find_median_bins(features: DataFrame, splits: list[_MedianSplit]) -> list[Row]:
    """Refine the histogram for each pending split and return the bin that contains its median."""
    candidates = _with_split(features, splits).filter(
        "key BETWEEN cut.low AND cut.high"
    )
    bins = candidates.groupBy(
        "shard", "cut.wanted", expr("shiftright(key, cut.shift)")
    ).agg(
        *map(
            expr,
            (
                "sum(size) AS bytes",
                "count(*) AS rows",
                "min(key) AS low",
                "max(key) AS high",
            ),
        )
    )
    preceding_bytes = F.sum("bytes").over(
        Window.partitionBy("shard").orderBy("low")
    ) - col("bytes")
    return (
        bins.withColumn("wanted", col("wanted") - preceding_bytes)
        .filter("wanted >= 0 AND wanted < bytes")
        .collect()
    )


def _with_split(df: DataFrame, splits: list[_MedianSplit]) -> DataFrame:
    """Add `cut`, the split for each row's node (null for leaves), and `key`, the row's sort key on the split axis."""
    splits_by_node = {
        split.node: {**asdict(split), "shift": split.shift()} for split in splits
    }
    lookup = nested_literal(
        [
            splits_by_node.get(node)
            for node in range(max(splits_by_node, default=0) + 1)
        ],
        "array<struct<leaves: int, axis: int, low: long, high: long, wanted: long, shift: int>>",
    )
    key = shiftleft(get("point", col("cut.axis")), _TEXT_BITS + _ID_BITS) + col("tie")
    # The explode generator stops the optimizer from inlining each level's expression at every use in the next level.
    return df.withColumn("cut", explode(array(get(lookup, col("shard"))))).withColumn(
        "key", key
    )


def _assign_child_nodes(df: DataFrame, splits: list[_MedianSplit]) -> DataFrame:
    child = expr("if(key >= cut.low, shard + shiftright(cut.leaves, 1), shard)")
    return _with_split(df, splits).withColumn("shard", child).drop("cut", "key")


def _with_slots(df: DataFrame, features: DataFrame, n_buckets: int) -> DataFrame:
    """Number each shard's rows bucket by bucket, so that no task sorts a whole shard."""
    bucket = pmod(xxhash64("id_hash", "tie"), lit(n_buckets))
    counts = features.groupBy("shard", bucket.alias("bucket")).count()
    preceding_rows = F.sum("count").over(
        Window.partitionBy("shard").orderBy("bucket")
    ) - col("count")
    offsets = broadcast_if_small(
        materialize(counts.select("shard", "bucket", preceding_rows.alias("offset")))
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "bucket").orderBy("id_hash", "tie")
    )
    with_offsets = df.withColumn("bucket", bucket).join(offsets, ["shard", "bucket"])
    return with_offsets.withColumn("slot", col("offset") + row_number - 1)
