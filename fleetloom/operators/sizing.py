"""Scale partition counts with input size to bound task memory and keep sorts and aggregations from spilling."""

import math
import re
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from fleetloom.session import get_shuffle_partitions, with_settings

ROWS_PER_TASK = 250_000

_COMPRESSED_ROW_BYTES = 64
_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_PARTITION_SIZE_CONFS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_PARQUET_CODEC_CONF = "spark.sql.parquet.compression.codec"


def estimate_num_partitions(spark: SparkSession, row_count: int) -> int | None:
    """Return the partition count needed for `row_count` rows, or None if the session's settings are sufficient."""
    required = math.ceil(row_count / ROWS_PER_TASK)
    configured = get_shuffle_partitions(spark)
    # Adaptive execution may coalesce the configured shuffle partitions down to one per core.
    return (
        max(required, configured)
        if required > min(configured, spark.sparkContext.defaultParallelism)
        else None
    )


def repartition_by_key(
    df: DataFrame, tasks: int | None, *keys: Column | str
) -> DataFrame:
    """Hash-partition `df` by `keys`, into `tasks` partitions if given."""
    return df.repartition(tasks, *keys) if tasks else df.repartition(*keys)


@contextmanager
def sized_for(df: DataFrame, *sessions: SparkSession) -> Iterator[None]:
    """Temporarily tune partition settings to the size of `df`, in its own session and any additional `sessions`.

    This triggers a count, so `df` should be cheap to read. Unless the session sets a codec, Parquet files
    are written with Zstandard, which unlike Snappy compresses hexadecimal keys to half their size.
    """
    row_count = df.count()
    task_bytes = ROWS_PER_TASK * _COMPRESSED_ROW_BYTES
    with ExitStack() as stack:
        for spark in (df.sparkSession, *sessions):
            settings = {
                _PARQUET_CODEC_CONF: spark.conf.get(_PARQUET_CODEC_CONF, None) or "zstd"
            }
            if tasks := estimate_num_partitions(spark, row_count):
                settings[_INITIAL_PARTITIONS_CONF] = str(
                    max(tasks, int(spark.conf.get(_INITIAL_PARTITIONS_CONF, None) or 0))
                )
                for key in _PARTITION_SIZE_CONFS:
                    configured = spark.conf.get(key, None)
                    settings[key] = str(
                        min(task_bytes, _parse_bytes(configured))
                        if configured
                        else task_bytes
                    )
            stack.enter_context(with_settings(spark, settings))
        yield


def _parse_bytes(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) << 10 * " kmgtp".index(unit)
