"""Object storage utilities: key escaping, distributed file listing, and streaming I/O from Spark tasks."""

import hashlib
import io
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from urllib.parse import quote

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    pandas_udf,
    regexp_replace,
    replace,
    timestamp_micros,
    try_url_decode,
)

from fleetloom.session import get_shuffle_partitions
from fleetloom.sources.scratch import materialize

RANGE_BYTES = 64 << 20
_CHUNK_BYTES = 8 << 20
_LINE_BUFFER_BYTES = 64 << 10

# Sequences that are valid in an object key but must be escaped in a file name.
_UNSTORABLE_PATTERN = r"""
    (?:^|(?<=/))(?:/|\.(?=\.?(?:/|\Z)))  # an empty name, or "." or ".."
    | /\Z                                # a slash that makes an empty name
    | (?<=json)/                         # a slash that makes a folder of what may also be an event file
    | \x00
    | %(?=2E|2F|00|25|/%-)               # what would be taken for one of these escapes
"""
# Characters that are valid in a file name but prevent Spark's file listing from finding the file.
_UNLISTABLE_PATTERN = r"""
    | [%:*?\[\]{}\\]                     # Hadoop reads these as patterns or schemes
    | [^\x20-\x7e]                       # a JVM in the POSIX locale only sees local files with ASCII names
    | (?:^|(?<=/))[._]                   # a first character that hides a file
"""
# Names over the file system's length limit are split across subfolders, keeping the extension intact.
_OVERLONG_NAME_PATTERN = re.compile(rb"[^/]{256,}")
_NAME_CHUNK_PATTERN = re.compile(rb"[^/]{220}[\x80-\xbf]*+(?=[^/]{8})")
_CONTINUATION_MARKER = "%/%-"


def file_name(key: str, listable: bool = False) -> str:
    """Convert an object key to a relative file path, escaping anything that is invalid in a file name.

    If `listable` is set, also escape characters that would hide the file from a Spark file stream.
    """
    unsafe_pattern = re.compile(
        _UNSTORABLE_PATTERN + _UNLISTABLE_PATTERN * listable, re.VERBOSE
    )
    escaped = unsafe_pattern.sub(
        lambda match: "".join(f"%{byte:02X}" for byte in match[0].encode()), key
    )
    replacement = rb"\g<0>" + _CONTINUATION_MARKER.encode()
    return _OVERLONG_NAME_PATTERN.sub(
        lambda match: _NAME_CHUNK_PATTERN.sub(replacement, match[0]), escaped.encode()
    ).decode()


def file_name_to_key(name: Column, listable: bool = False) -> Column:
    """Convert a file name back to its object key. This is the inverse of `file_name`."""
    joined_name = replace(name, lit(_CONTINUATION_MARKER))
    return _unescape(
        joined_name
        if listable
        else regexp_replace(joined_name, "%(?!2E|2F|00|25)", "%25")
    )


def scanned_file_name(folder: str) -> Column:
    """Return each row's source file path relative to `folder`, for a scan of files under that folder."""
    depth = len([segment for segment in folder.split("/") if segment])
    return _unescape(
        regexp_replace("_metadata.file_path", rf"^(?:[^/]+/+){{{depth}}}", "")
    )


def spread(df: DataFrame, *partition_columns: str, min_tasks: int = 1) -> DataFrame:
    """Repartition files across all cores. Even small files are slow to process, so partitions must not be coalesced."""
    return df.repartition(
        max(df.sparkSession.sparkContext.defaultParallelism, min_tasks),
        *partition_columns,
    )


def list_files(
    spark: SparkSession, folder: str, folders_per_task: int = 100
) -> DataFrame:
    """List the `file_name`, `last_modified`, `size_bytes`, `stamp` and `etag` of each file under `folder`.

    Each task traverses a limited number of subfolders, and the next pass redistributes the rest across
    all executors. Unlike Spark's own listing, this includes empty and hidden files, and the result
    stays distributed.

    `etag` is the MD5 of the content, which is read only for rows whose ETag is used. `stamp` needs no
    extra I/O and changes whenever the file is written or touched, so it identifies which ETags to check.
    """
    schema = "name string, is_file boolean, modified_micros long, size_bytes long"
    subfolders_df = spark.range(1, numPartitions=1).selectExpr("'' AS name")
    listing_dfs = []
    list_entries = partial(_list_subfolders, folder=folder, budget=folders_per_task)
    while not listing_dfs or not listing_dfs[-1].where("NOT is_file").isEmpty():
        listing_dfs.append(materialize(subfolders_df.mapInArrow(list_entries, schema)))
        subfolders_df = spread(
            listing_dfs[-1].where("NOT is_file").select("name"), "name"
        )

    @pandas_udf("string")
    def compute_etag(names: pd.Series) -> pd.Series:
        return names.map(ObjectStore(folder).md5)

    return spread(reduce(DataFrame.union, listing_dfs).where("is_file"), "name").select(
        col("name").alias("file_name"),
        timestamp_micros("modified_micros").alias("last_modified"),
        "size_bytes",
        concat_ws("@", "size_bytes", "modified_micros").alias("stamp"),
        compute_etag("name").alias("etag"),
    )


def read_lines(
    files_df: DataFrame,
    folder: str,
    listable: bool = False,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Read each `file_name` under `folder` into rows of `object_key` and `line_text`, skipping missing files.

    Executors read only these files, splitting large ones into byte ranges. LF is the only line delimiter.
    Unlike Spark's text reader, this preserves every byte regardless of line position or file name.
    """
    schema = "file_name string, start long"
    ranges_df = files_df.select("file_name").mapInArrow(
        partial(_split_byte_ranges, folder=folder, size=range_bytes), schema
    )
    repartitioned_df = spread(
        ranges_df,
        "file_name",
        "start",
        min_tasks=get_shuffle_partitions(files_df.sparkSession),
    )
    lines_df = repartitioned_df.mapInArrow(
        partial(_lines, folder=folder, size=range_bytes),
        "file_name string, lines array<binary>",
    )
    keyed_df = lines_df.withColumn(
        "object_key", file_name_to_key(col("file_name"), listable)
    )
    return keyed_df.select(
        "object_key", explode(col("lines").cast("array<string>")).alias("line_text")
    )


def _split_byte_ranges(
    batches: Iterator[pa.RecordBatch], folder: str, size: int
) -> Iterator[pa.RecordBatch]:
    store = ObjectStore(folder)
    for batch in batches:
        names = batch["file_name"].to_pylist()
        offsets_per_file = [
            range(0, file_size or 0, size) for file_size in store.sizes(names)
        ]
        if ranges := [
            {"file_name": name, "start": start}
            for name, offsets in zip(names, offsets_per_file)
            for start in offsets
        ]:
            yield pa.RecordBatch.from_pylist(ranges)


def _lines(
    batches: Iterator[pa.RecordBatch], folder: str, size: int
) -> Iterator[pa.RecordBatch]:
    store = ObjectStore(folder)
    for batch in batches:
        for name, start in zip(
            batch["file_name"].to_pylist(), batch["start"].to_pylist()
        ):
            for lines in store.lines(name, start, start + size):
                yield pa.record_batch(
                    {
                        "file_name": [name],
                        "lines": pa.array([lines], pa.list_(pa.binary())),
                    }
                )


def _list_subfolders(
    batches: Iterator[pa.RecordBatch], folder: str, budget: int
) -> Iterator[pa.RecordBatch]:
    """Yield the files in the given subfolders and up to `budget` nested ones, plus any unvisited subfolders."""
    store = ObjectStore(folder)
    for batch in batches:
        pending_folders = batch["name"].to_pylist()
        while pending_folders:
            entries = store.entries(pending_folders.pop())
            subfolders = entries.filter(pc.invert(entries["is_file"]))[
                "name"
            ].to_pylist()
            if len(subfolders) <= budget:
                budget -= len(subfolders)
                pending_folders += subfolders
                entries = entries.filter(entries["is_file"])
            yield entries


def _unescape(text: Column) -> Column:
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)


class ObjectStore:
    """PyArrow-based access to a folder at a fully qualified Hadoop path, for use inside Spark tasks."""

    def __init__(self, folder: str):
        scheme, location = folder.split(":", 1)
        if scheme == "file":
            self._fs = fs.LocalFileSystem()
            self._root = location
        else:
            scheme = "s3" if scheme == "s3a" else scheme
            self._fs, self._root = fs.FileSystem.from_uri(
                f"{scheme}:{quote(location, safe='/:@')}"
            )

    def entries(self, subfolder: str) -> pa.RecordBatch:
        """List the files and folders directly inside `subfolder`."""
        infos = self._fs.get_file_info(
            fs.FileSelector(
                f"{self._root}/{subfolder}", allow_not_found=bool(subfolder)
            )
        )
        columns = {
            "name": pa.array(
                [posixpath.join(subfolder, info.base_name) for info in infos],
                pa.string(),
            ),
            "is_file": pa.array([info.is_file for info in infos], pa.bool_()),
            "modified_micros": pa.array(
                [(info.mtime_ns or 0) // 1000 for info in infos], pa.int64()
            ),
            "size_bytes": pa.array([info.size for info in infos], pa.int64()),
        }
        return pa.record_batch(columns)

    def sizes(self, names: list[str]) -> list[int | None]:
        """Return each file's size in bytes, or None if it doesn't exist."""
        infos = self._fs.get_file_info([f"{self._root}/{name}" for name in names])
        return [info.size if info.is_file else None for info in infos]

    def md5(self, name: str) -> str | None:
        """Return the MD5 hex digest of a file's content, or None if the file no longer exists."""
        digest = hashlib.md5(usedforsecurity=False)
        try:
            for chunk in self.chunks(name):
                digest.update(chunk)
        except FileNotFoundError:
            return None
        return digest.hexdigest()

    def lines(self, name: str, start: int, end: int) -> Iterator[list[bytes]]:
        """Yield the lines starting in the byte range [`start`, `end`), a few megabytes at a time, without line feeds."""
        with io.BufferedReader(
            self._fs.open_input_file(f"{self._root}/{name}"), _LINE_BUFFER_BYTES
        ) as source:
            if start:
                source.seek(start - 1)
                start += len(source.readline()) - 1
            while start < end and (
                chunk := source.read(min(_CHUNK_BYTES, end - start))
            ):
                chunk += b"" if chunk.endswith(b"\n") else source.readline()
                start += len(chunk)
                yield chunk.removesuffix(b"\n").split(b"\n")

    def chunks(self, name: str) -> Iterator[bytes]:
        with self._fs.open_input_stream(
            f"{self._root}/{name}", compression=None
        ) as source:
            while chunk := source.read(_CHUNK_BYTES):
                yield chunk

    def write(self, name: str, chunks: Iterable[bytes]) -> None:
        """Write to a hidden temporary file and then rename it, so readers never see a partial file."""
        path = f"{self._root}/{name}"
        temp_path = f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}"
        self._fs.create_dir(posixpath.dirname(path))
        with self._fs.open_output_stream(temp_path, compression=None) as target:
            for chunk in chunks:
                target.write(chunk)
        self._fs.move(temp_path, path)
