"""Parquet-backed tables with writes that are safe to retry after a failure.

* `Table` is overwritten in full, e.g. a dimension table.
* `BatchTable` is appended to in atomic batches, e.g. the raw table.
* `KeyedTable` applies batches of inserts, updates and deletes, e.g. a streaming job's output.
* `DayTable` is partitioned by day and supports partition overwrites, e.g. the keyed fact table.
"""

import json
import math
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    from_json,
    lit,
    pmod,
    regexp_extract,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetloom.operators.joins import with_bloom_filter_match
from fleetloom.session import run_concurrently
from fleetloom.sources import catalog
from fleetloom.sources.folders import Folder, OwnedFolder
from fleetloom.sources.scratch import materialize

# Auto-compaction runs once a table has this many folders of similar size.
COMPACTION_INTERVAL = 32
COMPACTED_FILE_BYTES = 256 << 20

_SUCCESS_MARKER = "_SUCCESS"
_SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
# Spark's file listing skips these names, so streaming readers don't reprocess compacted rows.
_MERGED = "_merged"
_CATALOG_NAMES = "_catalog_names"


class SchemaDriftError(ValueError):
    """Raised when incoming column names or types don't match the table schema."""

    def __init__(self, column: str, expected_type: str | None, actual_type: str | None):
        super().__init__(
            f"column {column} is {expected_type or 'absent'} in the table, {actual_type or 'absent'} in the rows"
        )
        self.column = column


def conform_to_schema(rows: DataFrame, table_schema: StructType) -> DataFrame:
    """Reorder columns to match `table_schema`. Raise if names or types differ; nullability is ignored."""
    expected_types = {
        field.name: field.dataType.simpleString() for field in table_schema
    }
    actual_types = dict(rows.dtypes)
    for column in expected_types | actual_types:
        if expected_types.get(column) != actual_types.get(column):
            raise SchemaDriftError(
                column, expected_types.get(column), actual_types.get(column)
            )
    return rows.select(*expected_types)


def validate_column_types(rows: DataFrame, table_schema: StructType) -> None:
    """Raise if a column present in both `rows` and `table_schema` has mismatched types."""
    shared_schema = StructType(
        [field for field in table_schema if field.name in rows.columns]
    )
    conform_to_schema(rows.select(*shared_schema.names), shared_schema)


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Inline a few rows in the query plan, so the optimizer knows the row count and no Python task is needed."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty."""
    return create_literal_df(spark, [], schema)


def partition_values(rows: DataFrame, column: str) -> list[str | None]:
    """Collect the distinct values of a partition column as strings."""
    return [
        row[0]
        for row in rows.select(column)
        .distinct()
        .select(col(column).cast("string"))
        .collect()
    ]


def partition_filter(column: str, values: Sequence[str | None]) -> Column:
    """Build a predicate that prunes a scan to the given partition values."""
    string_value = col(column).cast("string")
    return string_value.isin(list(values)) | (
        string_value.isNull() & lit(None in values)
    )


def matching_partition_filter(rows: DataFrame, column: str) -> Column:
    """Build a `partition_filter` for the partitions present in `rows`."""
    return partition_filter(column, partition_values(rows, column))


def _build_writer(
    rows: DataFrame,
    mode: str,
    partition_column: str | None = None,
    gathered: bool = False,
) -> DataFrameWriter:
    """Build a writer. Set `gathered` to skip rebalancing when rows are already clustered by partition."""
    if partition_column:
        # Rebalancing gives a small partition one file and splits a large one over many tasks.
        rows = rows if gathered else rows.hint("rebalance", partition_column)
        return _build_writer(rows, mode).partitionBy(partition_column)
    return rows.write.mode(mode).option(_SUCCESS_MARKER_CONF, "true")


@dataclass(frozen=True)
class RowCodec:
    """Converts rows to and from a compact intermediate encoding during writes. Defaults to the identity."""

    pack: Callable[[DataFrame], DataFrame] = lambda rows: rows
    unpack: Callable[[DataFrame], DataFrame] = lambda rows: rows


class _Journal:
    """A write-ahead journal that makes overwrites safe by first staging all new rows next to the table.

    Readers see the old rows until a journal entry marks staging as complete, then the staged rows until
    the overwrite finishes. If a writer is interrupted, the next writer completes the overwrite.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_folder: Folder,
        overwrite: Callable[[DataFrame, dict], None],
    ):
        self._spark, self._overwrite = spark, overwrite
        self._folder = Folder(spark, f"{table_folder.path}.journal")

    def note(self) -> dict | None:
        """Return the journal entry describing the pending overwrite, or None if there is none."""
        return (
            json.loads(self._folder.read_text("pending"))
            if self._folder.exists("pending")
            else None
        )

    def rows(self) -> DataFrame:
        return self._spark.read.parquet(f"{self._folder.path}/rows")

    def prepare(
        self, rows: DataFrame, **journal_entry: str | int | None
    ) -> Callable[[], None]:
        """Stage `rows` and return a callback that commits them. Call `recover` first."""
        folder = OwnedFolder(self._spark, self._folder.path)
        _build_writer(rows, "overwrite").parquet(f"{folder.path}/rows")

        def commit() -> None:
            folder.write_text("pending", json.dumps(journal_entry))
            self.recover()
            folder.remove()

        return commit

    def recover(self) -> None:
        if (journal_entry := self.note()) is not None:
            self._overwrite(self.rows(), journal_entry)
            self._folder.rename("pending", f"applied-{uuid.uuid4().hex}")


class Table:
    """A table that supports full overwrites and appends of rows known to be new.

    If `codec` is given, overwrites are journaled in its encoding, so all readers and writers must use the same codec.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        codec: RowCodec | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self._packing = codec or RowCodec()
        self.folder = Folder(spark, path)
        self._journal = _Journal(
            spark,
            self.folder,
            lambda rows, _: self._overwrite(self._packing.unpack(rows)),
        )

    def read(self) -> DataFrame:
        """Read the table. With a declared schema, a table that was never written reads as empty."""
        if self._journal.note() is not None:
            return self._packing.unpack(self._journal.rows())
        if self.schema is None:
            return self.spark.read.parquet(self.folder.path)
        if not self.folder.exists():
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self.folder.path)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Atomically overwrite the table with `rows` and return the stored result."""
        self._journal.recover()
        if self.folder.exists():
            self.prepare(rows)()
        else:
            self._overwrite(rows)
        return self.spark.read.schema(rows.schema).parquet(self.folder.path)

    def prepare(self, rows: DataFrame) -> Callable[[], None]:
        """Stage `rows` and return a callback that commits the overwrite."""
        self._journal.recover()
        return self._journal.prepare(self._packing.pack(rows))

    def append(self, rows: DataFrame) -> None:
        self._journal.recover()
        _build_writer(rows, "append").parquet(self.folder.path)

    def publish(self, name: str) -> None:
        """Register the table in the catalog as `name`."""
        catalog.register_table(self.spark, name, self.folder.path, self.read().schema)

    def _overwrite(self, rows: DataFrame) -> None:
        _build_writer(rows, "overwrite").parquet(self.folder.path)


class BatchTable:
    """An append-only table with one folder per batch, optionally partitioned by `partition_column`.

    A batch is visible once Spark has fully committed it. Appends are idempotent: a committed batch is
    skipped and an incomplete one is rewritten, so a job can be retried after any failure without
    losing or duplicating rows. `widens` enables schema evolution, merging the columns of all batches
    by name.

    Batches can be compacted into larger files, in which each row keeps its batch ID. With `merge_every`,
    appends trigger compaction automatically, so the number of folders scanned grows logarithmically with
    the number of batches. The original batch folders are retained for streaming readers, but table
    reads no longer use them, so a storage retention policy may expire them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        partition_column: str | None = None,
        batch_column: str = "batch",
        widens: bool = False,
        merge_every: int | None = COMPACTION_INTERVAL,
    ):
        self.spark = spark
        self.schema = schema
        self.widens = widens
        self.merge_every = merge_every
        self.partition_column = partition_column
        self.batch_column = batch_column
        self.folder = Folder(spark, path)
        self._journal = _Journal(spark, self.folder, self._overwrite)

    def batches(self) -> list[str]:
        """Return the IDs of the committed batches."""
        return sorted(
            batch for batch_ids in self.folders().values() for batch in batch_ids
        )

    def folders(self) -> dict[str, list[str]]:
        """Map each folder that a read scans to the IDs of the batches it contains."""
        journal_entry = self._journal.note() or {}
        if journal_entry.get("is_everything"):
            return {journal_entry["folder"]: [str(journal_entry["batch"])]}
        folders = self._merged()
        compacted_batches = {
            batch for batch_ids in folders.values() for batch in batch_ids
        }
        for name in {*self.folder.names(), journal_entry.get("folder", "")}:
            column, _, batch = name.partition("=")
            if column == self.batch_column and batch not in compacted_batches:
                if (
                    journal_entry["is_committed"]
                    if name == journal_entry.get("folder")
                    else self.folder.exists(f"{name}/{_SUCCESS_MARKER}")
                ):
                    folders[name] = [batch]
        return folders

    def unmerged(self) -> list[str]:
        """Return the IDs of committed batches that have not been compacted."""
        return sorted(
            batch_ids[0]
            for folder, batch_ids in self.folders().items()
            if not folder.startswith(_MERGED)
        )

    def has(self, batch: str | int) -> bool:
        return str(batch) in self.batches()

    def read(self, batches: Sequence[str | int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        return self.read_with_batch(batches).drop(self.batch_column)

    def read_with_batch(
        self, batches: Sequence[str | int] | None = None, *metadata_columns: Column
    ) -> DataFrame:
        """Like `read`, but include the batch column and any `metadata_columns` derived from `_metadata`."""
        folders, journal_entry = self.folders(), self._journal.note() or {}
        requested_batches = (
            {batch for batch_ids in folders.values() for batch in batch_ids}
            if batches is None
            else set(map(str, batches))
        )
        folders = {
            folder: batch_ids
            for folder, batch_ids in folders.items()
            if not requested_batches.isdisjoint(batch_ids)
        }
        scan_folders = sorted(
            folder for folder in folders if folder != journal_entry.get("folder")
        )
        scans = [
            self._scan(
                [folder for folder in scan_folders if not folder.startswith(_MERGED)],
                ".",
                self.batch_column,
            ),
            self._scan(
                [folder for folder in scan_folders if folder.startswith(_MERGED)],
                _MERGED,
                "origin_batch",
            ),
        ]
        if journal_entry.get("folder") in folders:
            batch_columns = (
                {}
                if journal_entry["batch"] is None
                else {self.batch_column: lit(journal_entry["batch"])}
            )
            scans.append(self._journal.rows().withColumns(batch_columns))
        column_renames = {"origin_batch": self.batch_column}
        dfs = [
            scan.select("*", *metadata_columns).withColumnsRenamed(column_renames)
            for scan in scans
            if scan is not None
        ]
        if not dfs and self.schema is None:
            raise FileNotFoundError(f"no batch is stored in {self.folder.path}")
        if not dfs:
            return create_empty_df(
                self.spark, f"{self.schema}, {self.batch_column} string"
            )
        rows = reduce(
            lambda left, right: left.unionByName(
                right, allowMissingColumns=self.widens
            ),
            dfs,
        )
        excluded_batches = [
            batch
            for batch_ids in folders.values()
            for batch in batch_ids
            if batch not in requested_batches
        ]
        return (
            rows.where(~col(self.batch_column).cast("string").isin(excluded_batches))
            if excluded_batches
            else rows
        )

    def append(self, rows: DataFrame, batch: str | int, gathered: bool = False) -> None:
        self._journal.recover()
        if not self.has(batch):
            writer = _build_writer(rows, "overwrite", self.partition_column, gathered)
            writer.option("partitionOverwriteMode", "static").parquet(
                f"{self.folder.path}/{self._name(batch)}"
            )
        if self.merge_every:
            self._merge_equals()
        self._update_catalog()

    def create_from(self, rows: DataFrame) -> None:
        """Bulk load a new table without a `partition_column` in one job. `rows` must include the batch column."""
        rows.hint("rebalance", self.batch_column).write.partitionBy(
            self.batch_column
        ).parquet(self.folder.path)
        for name in self.folder.names():
            if name.startswith(self._name("")):
                self.folder.mark(f"{name}/{_SUCCESS_MARKER}")

    def prepare(self, rows: DataFrame, batch: str | int) -> Callable[[], None]:
        """Stage `rows` and return a callback that commits them as the table's only batch.

        The table must not have a `partition_column`.
        """
        self._journal.recover()
        return self._journal.prepare(
            rows, folder=self._name(batch), batch=batch, is_everything=True
        )

    def merge(
        self,
        groups: Sequence[Sequence[str]],
        target_file_bytes: int = COMPACTED_FILE_BYTES,
    ) -> None:
        """Compact each group of batches into one folder. Groups must not split an already compacted folder.

        All groups are committed atomically when the new manifest of compacted folders is written.
        """
        self._journal.recover()
        generation = max(self._generations(), default=0) + 1
        batch_to_group = {
            batch: group_id for group_id, group in enumerate(groups) for batch in group
        }
        metadata_columns = col("_metadata.file_path"), col("_metadata.file_size")
        group_column = _map_lookup(batch_to_group, col(self.batch_column)).alias(
            "merged_group"
        )
        files_df = (
            self.read_with_batch(list(batch_to_group), *metadata_columns)
            .select(group_column, "file_path", "file_size")
            .distinct()
        )
        group_sizes = dict(files_df.groupBy("merged_group").sum("file_size").collect())

        rows = self.read_with_batch(list(batch_to_group)).select("*", group_column)
        file_count = _map_lookup(
            {
                group_id: max(size // target_file_bytes, 1)
                for group_id, size in group_sizes.items()
            },
            rows.merged_group,
        )
        file_index = pmod(
            xxhash64(*(name for name, dtype in rows.dtypes if "map<" not in dtype)),
            file_count,
        )
        partition_columns = ["merged_group", *filter(None, [self.partition_column])]
        repartitioned_df = rows.repartition(
            *partition_columns, file_index
        ).withColumnRenamed(self.batch_column, "origin_batch")
        target = f"{_MERGED}/generation={generation}"
        writer = _build_writer(repartitioned_df, "overwrite").option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy(*partition_columns).parquet(f"{self.folder.path}/{target}")

        manifest = {
            folder: batch_ids
            for folder, batch_ids in self._merged().items()
            if batch_ids[0] not in batch_to_group
        }
        for group_id, batches in enumerate(groups):
            self.folder.mark(f"{target}/merged_group={group_id}/{_SUCCESS_MARKER}")
            manifest[f"{target}/merged_group={group_id}"] = list(batches)
        self.folder.write_text(f"{_MERGED}/{generation}.json", json.dumps(manifest))
        self._update_catalog()

    def erase(self, ids: DataFrame) -> None:
        """Delete rows matching `ids`, which holds one of the table's columns, by rewriting the affected folders.

        This includes superseded and uncommitted folders. The table must not have a `partition_column`.
        """
        self._journal.recover()
        if not self.folder.exists():
            return
        compacted_paths = [
            f"{self.folder.path}/{_MERGED}/{name}"
            for name in self.folder.names(_MERGED)
            if "=" in name
        ]
        stored_ids_df = self.spark.read.schema(ids.schema).parquet(
            self.folder.path, *compacted_paths, recursiveFileLookup=True
        )
        parent_folder = regexp_extract(
            "_metadata.file_path", f"((?:{_MERGED}/[^/]+/)?[^/]+)/[^/]+$", 1
        ).alias("folder")
        affected_folders_df = (
            stored_ids_df.select("*", parent_folder)
            .join(ids, ids.columns, "left_semi")
            .select("folder")
            .distinct()
        )
        for (folder,) in affected_folders_df.collect():
            self._journal.prepare(
                self.spark.read.parquet(f"{self.folder.path}/{folder}").transform(
                    _exclude_ids, ids
                ),
                folder=folder,
                batch=None if folder.startswith(_MERGED) else folder.partition("=")[2],
                is_committed=self.folder.exists(f"{folder}/{_SUCCESS_MARKER}"),
            )()
        self._update_catalog()

    def publish(self, name: str) -> None:
        """Register a table without a `partition_column` in the catalog as `name`, and keep it in sync on later writes."""
        self.folder.mark(f"{_CATALOG_NAMES}/{name}")
        self._register(name)

    def _name(self, batch: str | int) -> str:
        return f"{self.batch_column}={batch}"

    def _generations(self) -> list[int]:
        return [
            int(name.removesuffix(".json"))
            for name in self.folder.names(_MERGED)
            if name.endswith(".json")
        ]

    def _merged(self) -> dict[str, list[str]]:
        generations = self._generations()
        return (
            json.loads(self.folder.read_text(f"{_MERGED}/{max(generations)}.json"))
            if generations
            else {}
        )

    def _scan(
        self, folders: list[str], base_path: str, batch_column: str
    ) -> DataFrame | None:
        if not folders:
            return None
        reader = self.spark.read.options(
            basePath=f"{self.folder.path}/{base_path}", mergeSchema=self.widens
        )
        if self.schema is not None:
            reader = reader.schema(f"{self.schema}, {batch_column} string")
        paths = [f"{self.folder.path}/{folder}" for folder in folders]
        return reader.parquet(*paths).drop("generation", "merged_group")

    def _merge_equals(self) -> None:
        """Run size-tiered compaction: merge folders with similar batch counts once a tier has `merge_every` of them."""
        tiers: dict[int, list[list[str]]] = {}
        for batch_ids in self.folders().values():
            tiers.setdefault(
                int(math.log(len(batch_ids) + 0.5, self.merge_every)), []
            ).append(batch_ids)
        if compaction_groups := [
            sorted(sum(tier, []))
            for tier in tiers.values()
            if len(tier) >= self.merge_every
        ]:
            self.merge(compaction_groups)

    def _overwrite(self, rows: DataFrame, journal_entry: dict) -> None:
        if journal_entry.get("is_everything"):
            writer = _build_writer(
                rows.withColumn(self.batch_column, lit(journal_entry["batch"])),
                "overwrite",
            )
            writer.option("partitionOverwriteMode", "static").partitionBy(
                self.batch_column
            ).parquet(self.folder.path)
            if self.folder.exists(journal_entry["folder"]):
                self.folder.mark(f"{journal_entry['folder']}/{_SUCCESS_MARKER}")
            else:
                _build_writer(rows, "overwrite").parquet(
                    f"{self.folder.path}/{journal_entry['folder']}"
                )
        else:
            writer = _build_writer(rows, "overwrite").option(
                _SUCCESS_MARKER_CONF, journal_entry["is_committed"]
            )
            writer.parquet(f"{self.folder.path}/{journal_entry['folder']}")
        self._update_catalog()

    def _update_catalog(self) -> None:
        for name in filter(
            self.spark.catalog.tableExists, self.folder.names(_CATALOG_NAMES)
        ):
            self._register(name)

    def _register(self, name: str) -> None:
        catalog.register_table(
            self.spark, name, self.folder.path, self.read().schema, self.batch_column
        )
        partitions = {
            _partition_name(folder): f"{self.folder.path}/{folder}"
            for folder in self.folders()
        }
        catalog.set_partitions(self.spark, name, self.batch_column, partitions)


def _map_lookup(mapping: Mapping, key: Column) -> Column:
    return from_json(lit(json.dumps(mapping)), "map<string, long>")[key.cast("string")]


def _exclude_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    return rows.join(ids, ids.columns, "left_anti").select(*rows.columns)


def _partition_name(folder: str) -> str:
    """Return a folder's catalog partition value: its batch ID, or a name like "merged-3-0" if compacted."""
    return "-".join(part.rpartition("=")[2].lstrip("_") for part in folder.split("/"))


class KeyedTable:
    """A merge-on-read table with one row per combination of non-null `keys`, updated in numbered batches.

    Each batch stores its inserted rows and tombstones for the keys it updates or deletes, and reads
    filter out the superseded rows. Only changes are written, so one late event doesn't force a
    rewrite of its partition. Batch commits are atomic and idempotent.

    With frequently updated keys, superseded rows would eventually outnumber current ones. With
    `fold_every`, each batch whose ID is a multiple of it writes a full snapshot instead, and earlier
    batches are no longer read. `fold_every` must not change for the lifetime of a table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        partition_column: str | None = None,
        fold_every: int | None = None,
    ):
        self.spark, self.fold_every = spark, fold_every
        self._keys = [*keys, partition_column] if partition_column else list(keys)
        merge_every = None if fold_every else COMPACTION_INTERVAL
        self._added = BatchTable(
            spark, f"{path}/added", schema, partition_column, merge_every=merge_every
        )
        self._retired = BatchTable(
            spark, f"{path}/retired", schema, merge_every=merge_every
        )

    def has(self, batch: int) -> bool:
        return self._added.has(batch) and self._retired.has(batch)

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> DataFrame:
        """Read the current rows. Predicates are pushed down to the scan, and `key_filter` runs before any shuffle."""
        return self._current(*map(key_filter, self._history()))

    def read_in_place(self) -> DataFrame:
        """Read the current rows of a table with few tombstones, scanning twice but shuffling only Bloom filter matches."""
        inserts_df, tombstones_df = self._history()
        flagged_df = with_bloom_filter_match(
            inserts_df, tombstones_df, self._keys, "is_doubtful"
        )
        candidates_df, unmatched_df = (
            flagged_df.where(condition).drop("is_doubtful")
            for condition in ("is_doubtful", "NOT is_doubtful")
        )
        return self._current(candidates_df, tombstones_df).unionByName(
            unmatched_df.drop("batch")
        )

    def added_by(self, batch: int) -> DataFrame:
        """Return the rows upserted by `batch`, or all rows if it is a snapshot batch."""
        return self._added.read([batch])

    def commit(
        self,
        inserts_df: DataFrame,
        tombstones_df: DataFrame,
        batch: int,
        gathered: bool = False,
    ) -> None:
        """Delete the stored rows matching the keys in `tombstones_df`, then insert `inserts_df`."""
        if self._folds(batch):
            inserts_df = (
                self.read()
                .join(tombstones_df, self._keys, "left_anti")
                .unionByName(inserts_df)
            )
        run_concurrently(
            self.spark,
            lambda: self._added.append(inserts_df, batch, gathered),
            lambda: self._retired.append(tombstones_df.select(*self._keys), batch),
        )

    def revise(self, old_df: DataFrame, new_df: DataFrame, batch: int) -> None:
        """Replace the stored rows in `old_df` with `new_df`, writing only the differences."""
        signed_df = old_df.withColumn("sign", lit(-1)).unionByName(
            new_df.withColumn("sign", lit(1))
        )
        diff_df = materialize(
            signed_df.groupBy(*old_df.columns)
            .agg(F.sum("sign").alias("sign"))
            .where("sign != 0")
        )
        self.commit(
            diff_df.where("sign > 0").drop("sign"), diff_df.where("sign < 0"), batch
        )

    def _history(self) -> tuple[DataFrame, DataFrame]:
        committed_batches = sorted(
            map(int, set(self._added.batches()) & set(self._retired.batches()))
        )
        latest_snapshot = max(filter(self._folds, committed_batches), default=0)
        batches = [batch for batch in committed_batches if batch >= latest_snapshot]
        return self._added.read_with_batch(batches), self._retired.read_with_batch(
            batches[1:]
        )

    def _current(self, inserts_df: DataFrame, tombstones_df: DataFrame) -> DataFrame:
        join_conditions = [
            col(f"added.{key}") == col(f"retired.{key}") for key in self._keys
        ]
        join_conditions.append(expr("bigint(added.batch) < bigint(retired.batch)"))
        return (
            inserts_df.alias("added")
            .join(tombstones_df.alias("retired"), join_conditions, "left_anti")
            .drop("batch")
        )

    def _folds(self, batch: int) -> bool:
        return self.fold_every is not None and batch % self.fold_every == 0


class DayTable:
    """A table partitioned by `day_column` that supports overwriting individual partitions.

    Partition overwrites are not atomic, so new rows are first staged in a journal next to the table,
    which `recover` replays after an interruption. If `codec` is given, rows are shuffled and
    journaled in its encoding, which must preserve `day_column`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        day_column: str,
        codec: RowCodec | None = None,
    ):
        self.day_column = day_column
        self._packing = codec or RowCodec()
        self._table = Table(spark, path, schema)
        self.folder = self._table.folder
        self._journal = Folder(spark, f"{self.folder.path}.journal")
        self._pending = Table(spark, f"{self._journal.path}/rows")

    def read(self) -> DataFrame:
        return self._table.read()

    def append(self, rows: DataFrame, gathered: bool = False) -> None:
        clustered_df = rows if gathered else self._gather(self._packing.pack(rows))
        _build_writer(clustered_df, "append", self.day_column, gathered=True).parquet(
            self.folder.path
        )

    def replace_days(self, rows: DataFrame) -> None:
        """Overwrite the day partitions present in `rows`, leaving all other partitions untouched."""
        _build_writer(self._packing.pack(rows), "overwrite").parquet(
            self._pending.folder.path
        )
        self._journal.mark(f"{uuid.uuid4().hex}.pending")
        self.recover()

    def recover(self) -> None:
        """Complete an interrupted overwrite. Call this before any read-modify-write operation."""
        for marker in self._journal.glob("*.pending"):
            rows = self._pending.read()
            # A writer without this codec journals rows unencoded, in the table's schema.
            encoded_df = (
                self._packing.pack(rows)
                if set(rows.dtypes) == set(self.read().dtypes)
                else rows
            )
            writer = _build_writer(
                self._gather(encoded_df), "overwrite", self.day_column, gathered=True
            )
            writer.option("partitionOverwriteMode", "dynamic").parquet(self.folder.path)
            self._journal.rename(marker, marker.replace(".pending", ".applied"))

    def _gather(self, encoded_df: DataFrame) -> DataFrame:
        return self._packing.unpack(encoded_df.hint("rebalance", self.day_column))
