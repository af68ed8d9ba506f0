"""Source buckets and the distributed copy of their objects into the lake.

A bucket is backed by either a folder of files or a snapshot held in two tables. Both implement:

* `listing()`: return the `object_key`, `last_modified`, `size_bytes`, `etag` and `stamp` of each object. `etag`
  changes only with the content. `stamp` is cheaper to get and changes with the content, but may also change without it.
* `copy(objects_df, lake)`: copy each selected object in the listing to one file, byte for byte. This overwrites
  any existing copy, skips objects deleted since they were listed, and returns the copied keys.
"""

import itertools
from collections.abc import Callable, Iterator
from datetime import datetime, timedelta
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit

from fleetloom.functions.time import as_utc
from fleetloom.sources.folders import Folder
from fleetloom.sources.lake import Lake
from fleetloom.sources.objects import ObjectStore, file_name, list_files, spread
from fleetloom.sources.scratch import materialize, scratch_folder

LOAD_INTERVAL = timedelta(hours=1)
LINES_PER_PART = 100_000


def is_event_file() -> Column:
    """Return whether `object_key` ends in `.json` (case-sensitive)."""
    return col("object_key").endswith(".json")


def modified_in_last_interval(now: datetime) -> Column:
    """Return whether `last_modified` is within the hour ending at `now` (both bounds inclusive)."""
    return col("last_modified").between(as_utc(now) - LOAD_INTERVAL, as_utc(now))


class FolderBucket:
    """A bucket backed by a folder on any storage accessible to the executors."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = Folder(spark, path).path

    def listing(self) -> DataFrame:
        return list_files(self.spark, self.path).withColumnRenamed(
            "file_name", "object_key"
        )

    def copy(self, objects_df: DataFrame, lake: Lake) -> DataFrame:
        return _concatenate_parts(
            objects_df.selectExpr("object_key", "0 AS part", "object_key AS file_name"),
            self.path,
            lake,
        )


class SnapshotBucket:
    """A bucket backed by an object listing and a DataFrame of lines (`object_key`, `line_no`, `line_text`)."""

    def __init__(
        self, objects: DataFrame, lines: DataFrame, lines_per_part: int = LINES_PER_PART
    ):
        self._objects = objects
        self._lines = lines
        self._lines_per_part = lines_per_part

    def listing(self) -> DataFrame:
        return self._objects.withColumn("stamp", col("etag"))

    def copy(self, objects_df: DataFrame, lake: Lake) -> DataFrame:
        """Copy objects to the lake. Parts of large objects are sorted and encoded in parallel, then concatenated as bytes."""
        keys_df = objects_df.select("object_key")
        lines_df = self._lines.join(keys_df, "object_key", "left_semi").select(
            "object_key",
            expr(f"line_no div {self._lines_per_part} AS part"),
            "line_no",
            concat("line_text", lit("\n")).cast("binary").alias("content"),
        )
        multipart_df = materialize(
            lines_df.filter("part != 0")
            .selectExpr("object_key", "true AS has_parts")
            .distinct()
        )
        # Add an empty placeholder row per object so that empty objects are written too.
        contents_df = lines_df.union(
            keys_df.selectExpr("object_key", "0L", "0L", "X''")
        ).join(multipart_df, "object_key", "left")
        sorted_df = spread(
            contents_df,
            "object_key",
            "part",
            min_tasks=self._lines.rdd.getNumPartitions(),
        )
        sorted_df = sorted_df.sortWithinPartitions(
            "object_key", "part", "line_no"
        ).drop("line_no")

        parts_folder = scratch_folder(lake.spark, "parts")
        write_partition = partial(
            _write_lines,
            folder=lake.raw_folder,
            name_of=lake.file_name,
            parts_folder=parts_folder,
        )
        written_df = materialize(
            sorted_df.mapInArrow(
                write_partition, "object_key string, part long, file_name string"
            )
        )
        if not multipart_df.isEmpty():
            _concatenate_parts(
                written_df.join(multipart_df, "object_key", "left_semi"),
                parts_folder,
                lake,
            )
        return written_df.filter("part = 0").select("object_key")


Bucket = FolderBucket | SnapshotBucket


def _concatenate_parts(
    parts_df: DataFrame, source_folder: str, lake: Lake
) -> DataFrame:
    sorted_df = spread(parts_df, "object_key").sortWithinPartitions(
        "object_key", "part"
    )
    transfer_partition = partial(
        _transfer_objects,
        source_folder=source_folder,
        folder=lake.raw_folder,
        name_of=lake.file_name,
    )
    return materialize(sorted_df.mapInArrow(transfer_partition, "object_key string"))


def _transfer_objects(
    batches: Iterator[pa.RecordBatch],
    source_folder: str,
    folder: str,
    name_of: Callable[[str], str],
) -> Iterator[pa.RecordBatch]:
    source = ObjectStore(source_folder)
    target = ObjectStore(folder)
    rows = (row for batch in batches for row in batch.to_pylist())
    for key, parts in itertools.groupby(rows, itemgetter("object_key")):
        part_names = [part["file_name"] for part in parts]
        if None not in source.sizes(part_names):
            target.write(
                name_of(key),
                (chunk for name in part_names for chunk in source.chunks(name)),
            )
            yield pa.record_batch({"object_key": [key]})


def _write_lines(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    name_of: Callable[[str], str],
    parts_folder: str,
) -> Iterator[pa.RecordBatch]:
    target_store = ObjectStore(folder)
    parts_store = ObjectStore(parts_folder)
    for (key, part, has_parts), chunks in itertools.groupby(
        _chunks_by_part(batches), itemgetter(0, 1, 2)
    ):
        store, name = (
            (parts_store, f"{part}/{file_name(key)}")
            if has_parts
            else (target_store, name_of(key))
        )
        store.write(name, (content for *_, content in chunks))
        yield pa.record_batch(
            {"object_key": [key], "part": [part], "file_name": [name]}
        )


def _chunks_by_part(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, int, bool | None, bytes]]:
    """Yield `(object_key, part, has_parts, content)` for each run of rows in a batch with the same key and part."""
    for batch in batches:
        keys, parts = batch["object_key"], batch["part"]
        run_ends = np.union1d(
            pc.run_end_encode(keys).run_ends, pc.run_end_encode(parts).run_ends
        )
        for start, end in itertools.pairwise([0, *run_ends.tolist()]):
            content = b"".join(batch["content"][start:end].to_pylist())
            yield keys[start].as_py(), parts[start].as_py(), batch["has_parts"][
                start
            ].as_py(), content
