"""The data lake: a folder that stores a copy of each event file at `raw/<object_key>`."""

import hashlib
from collections.abc import Callable, Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, pandas_udf, struct, substr

from fleetloom.sources.folders import Folder
from fleetloom.sources.objects import (
    RANGE_BYTES,
    ObjectStore,
    file_name,
    file_name_to_key,
    list_files,
    read_lines,
    spread,
)

RAW_PREFIX = "raw/"
EVENTS_PREFIX = "raw/data/"


class Lake:
    """The lake at `path`. Pass the storage's `inventory` of file versions, if available, to avoid listing the folder.

    Set `watched` if a stream reads the lake, to escape file names that Spark's file listing would ignore.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        inventory: DataFrame | None = None,
        watched: bool = False,
    ):
        self.spark = spark
        self._inventory = inventory
        self._watched = watched
        self.folder = Folder(spark, path)
        self.raw_folder = Folder(spark, f"{self.folder.path}/{RAW_PREFIX}").path
        self.file_name = partial(file_name, listable=watched)

    def inventory(self) -> DataFrame:
        """Return the `lake_key`, `version_id`, `updated_at`, `size_bytes` and `etag` of each file version."""
        if self._inventory is not None:
            return self._inventory
        Folder(self.spark, self.raw_folder).create()
        lake_key = concat(
            lit(RAW_PREFIX), file_name_to_key(col("file_name"), self._watched)
        )
        files_df = list_files(self.spark, self.raw_folder).withColumn(
            "lake_key", lake_key
        )
        return files_df.selectExpr(
            "lake_key",
            "1L AS version_id",
            "last_modified AS updated_at",
            "size_bytes",
            "etag",
        )

    def has_events(self) -> bool:
        if self._inventory is None:
            return self.folder.has_files(EVENTS_PREFIX)
        return not self._inventory.where(
            col("lake_key").startswith(EVENTS_PREFIX)
        ).isEmpty()

    def read_lines(
        self, keys_df: DataFrame, range_bytes: int = RANGE_BYTES
    ) -> DataFrame:
        """Read the lake file for each `object_key` as (`object_key`, `line_text`) rows, without listing other files."""
        key_to_file_name = self.file_name

        @pandas_udf("string")
        def to_file_names(object_keys: pd.Series) -> pd.Series:
            return object_keys.map(key_to_file_name)

        files_df = keys_df.select(to_file_names("object_key").alias("file_name"))
        return read_lines(files_df, self.raw_folder, self._watched, range_bytes)

    def describe(self, keys_df: DataFrame) -> DataFrame:
        """Read the lake file for each `object_key` and return its `lake_key`, line count and MD5 checksum."""
        compute_stats = partial(
            _compute_file_stats, folder=self.raw_folder, name_of=self.file_name
        )
        return spread(keys_df, "object_key").mapInPandas(
            compute_stats, "lake_key string, line_count long, content_md5 string"
        )


def get_latest_versions(inventory_df: DataFrame) -> DataFrame:
    """Return the latest version and the number of `versions` for each `object_key` under `raw/` in the inventory."""
    return (
        inventory_df.where(col("lake_key").startswith(RAW_PREFIX))
        .groupBy(substr("lake_key", lit(len(RAW_PREFIX) + 1)).alias("object_key"))
        .agg(
            F.max(struct("version_id", "updated_at", "etag")).alias("newest"),
            count("*").alias("versions"),
        )
        .select("object_key", "newest.*", "versions")
    )


def _compute_file_stats(
    batches: Iterator[pd.DataFrame], folder: str, name_of: Callable[[str], str]
) -> Iterator[pd.DataFrame]:
    store = ObjectStore(folder)

    def compute_stats(key: str) -> tuple[str, int, str]:
        digest = hashlib.md5(usedforsecurity=False)
        line_count = 0
        for chunk in store.chunks(name_of(key)):
            digest.update(chunk)
            line_count += chunk.count(b"\n")
        return RAW_PREFIX + key, line_count, digest.hexdigest()

    for batch in batches:
        yield pd.DataFrame(
            map(compute_stats, batch.object_key),
            columns=["lake_key", "line_count", "content_md5"],
        )
