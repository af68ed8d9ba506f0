"""Hot key detection and joins for skewed data.

Row counts per key are estimated from a sample of the key columns. They are only used to choose
between equivalent plans, so an estimate is sufficient.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    desc,
    explode,
    greatest,
    isnotnull,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    when,
    xxhash64,
)

from fleetloom.functions.evaluation import once
from fleetloom.operators.joins import MAX_BROADCAST_ROWS
from fleetloom.operators.sizing import repartition_by_key
from fleetloom.session import get_shuffle_partitions

# A key is hot if its row count exceeds both half an average shuffle partition and this minimum.
MIN_HOT_ROWS = 20_000
# A key with more rows than this is too large for a window partition, regardless of the other keys' sizes.
MAX_WINDOW_ROWS = 2_000_000

_ROWS_PER_PROBE = 500
# Salt buckets are hash-partitioned, so several per partition are needed for an even distribution.
_SALT_BUCKETS_PER_PARTITION = 4
# Width of the truncated key hash in lookup requests. A collision only causes an unnecessary copy.
_REQUEST_BITS = 40


def has_hot_key(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether a window partitioned by `keys` would produce a heavily skewed task."""
    return estimate_key_stats(rows, keys)[0]


def estimate_key_stats(rows: DataFrame, keys: Sequence[str]) -> tuple[bool, int]:
    """Return whether there is a hot key (see `has_hot_key`) and the estimated total row count."""
    max_key_rows, total_rows = (
        size or 0
        for size in _estimate_key_counts(rows, keys)
        .selectExpr("max(size)", "sum(size)")
        .first()
    )
    half_partition = total_rows / get_shuffle_partitions(rows.sparkSession) / 2
    return (
        max_key_rows > min(max(half_partition, MIN_HOT_ROWS), MAX_WINDOW_ROWS),
        total_rows,
    )


def hot_keys(
    rows: DataFrame, keys: Sequence[str], tasks: int | None = None
) -> list[int]:
    """Return the hot key hashes. By definition there are at most two per shuffle partition, or per task if given."""
    key_counts = _estimate_key_counts(rows, keys)
    half_partition = (
        key_counts.agg(F.sum("size")).scalar()
        / (tasks or get_shuffle_partitions(rows.sparkSession))
        / 2
    )
    return [
        row.key
        for row in key_counts.filter(
            col("size") > greatest(half_partition, lit(MIN_HOT_ROWS))
        ).collect()
    ]


def find_self_join_hot_keys(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hot key hashes for a self-join, where far fewer rows per key are enough to overload a task."""
    frequent_keys = _estimate_key_counts(rows, keys).filter(
        col("size") > MIN_HOT_ROWS // 10
    )
    return [
        row.key
        for row in frequent_keys.orderBy(desc("size")).take(
            2 * get_shuffle_partitions(rows.sparkSession)
        )
    ]


def row_salt(rows: DataFrame) -> Column:
    """Return a per-row salt that is deterministic across task retries.

    Rows read directly from Parquet are hashed by file path and row index, so even duplicates get
    different salts. Other rows are hashed by their values and partition ID.
    """
    if _has_file_metadata(rows):
        metadata = rows.metadataColumn("_metadata")
        return xxhash64(metadata["file_path"], metadata["row_index"])
    hashable_cols = [
        rows[f"`{name}`"] for name, dtype in rows.dtypes if "map<" not in dtype
    ]
    return xxhash64(spark_partition_id(), *hashable_cols)


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: Sequence[int] | None = None,
    salt: Column | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting hot keys to spread their rows across all tasks.

    Adaptive execution splits partitions by compressed size, so it misses skew caused by many identical
    rows. Here, a hot key's `lookup` rows are replicated to every salt bucket, and each row in `rows` is
    assigned a bucket by `salt` (default: `row_salt`). Pass the result of `hot_keys` as `hot` if it can be computed
    from a cheaper source than `rows`. If `tasks` is given, both sides are shuffled into that many partitions.
    """

    def join(left: DataFrame, right: DataFrame, *on: str) -> DataFrame:
        if tasks:
            left = repartition_by_key(left, tasks, *on)
            right = repartition_by_key(right, tasks, *on)
        return left.join(right, list(on), how)

    hot = hot_keys(rows, keys, tasks) if hot is None else hot
    if not hot:
        return join(rows, lookup, *keys)
    hot_key_buckets = _SALT_BUCKETS_PER_PARTITION * (
        tasks or get_shuffle_partitions(rows.sparkSession)
    )
    salt_buckets = when(xxhash64(*keys).isin(hot), hot_key_buckets).otherwise(1)
    replicated = lookup.withColumn("lane", explode(sequence(lit(0), salt_buckets - 1)))
    salted = rows.withColumn(
        "lane", pmod(row_salt(rows) if salt is None else salt, salt_buckets).cast("int")
    )
    return join(salted, replicated, *keys, "lane").drop("lane")


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_broadcast: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join a narrow, materialized `lookup`, using a broadcast join up to `max_broadcast` rows and salting otherwise."""
    if lookup.count() <= max_broadcast:
        return rows.join(broadcast(lookup), list(keys), how)
    return join_salted(rows, lookup, keys, how)


def join_grouped(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    group_col: str,
    tasks: int,
    pack: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    unpack: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Left join on `key`, partitioning `rows` by `group_col`, which should not be skewed. `rows` is read three times.

    Partitioning by the join key scatters a group's rows, so compression worsens as the partition count grows. Here they
    stay co-located, and each partition requests the `lookup` rows it needs by a truncated key hash. Lookup rows are shuffled
    in the format produced by `pack`, with hot keys replicated to all partitions. The key must have the same type on both sides.
    """
    request_hash = once(shiftrightunsigned(xxhash64(key), 64 - _REQUEST_BITS)).alias(
        "request"
    )
    is_hot = col("request").isin(
        [
            key_hash % 2**64 >> 64 - _REQUEST_BITS
            for key_hash in hot_keys(rows, [key], tasks)
        ]
    )
    assigned = rows.withColumn("task_no", pmod(F.hash(group_col), lit(tasks)))

    requests = repartition_by_key(
        assigned.select(request_hash, "task_no").filter(~is_hot), tasks, "request"
    ).distinct()
    packed_lookup = repartition_by_key(
        pack(lookup.select("*", request_hash)), tasks, "request"
    )
    partition_ids = when(is_hot, sequence(lit(0), lit(tasks - 1))).when(
        isnotnull("task_no"), array("task_no")
    )
    replicated = packed_lookup.join(
        requests.hint("shuffle_hash"), "request", "left"
    ).withColumn("task_no", explode(partition_ids))
    colocated_lookup = unpack(
        replicated.drop("request").repartitionById(tasks, "task_no")
    ).hint("shuffle_hash")
    return (
        assigned.repartitionById(tasks, "task_no")
        .join(colocated_lookup, ["task_no", key], "left")
        .drop("task_no")
    )


def _has_file_metadata(rows: DataFrame) -> bool:
    metadata_cols = rows._jdf.queryExecution().analyzed().metadataOutput()
    dtypes = [
        metadata_cols.apply(index).dataType().simpleString()
        for index in range(metadata_cols.size())
    ]
    return sum("row_index" in dtype for dtype in dtypes) == 1


def _estimate_key_counts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    sampled_keys = rows.select(*keys).sample(1 / _ROWS_PER_PROBE, seed=0)
    return sampled_keys.groupBy(xxhash64(*keys).alias("key")).agg(
        (count("*") * _ROWS_PER_PROBE).alias("size")
    )
