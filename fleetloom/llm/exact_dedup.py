"""Exact deduplication of a growing directory of documents, as a stateful streaming job.

Two texts are duplicates if they are identical after removing ASCII whitespace. The state store (RocksDB,
no TTL) maps each SHA-256 digest to its anchor: the id, file and row index of the first document with
that digest. A document that matches a known digest only counts as a duplicate after a byte-for-byte
comparison with the anchor. Texts are neither stored in state nor copied, and only the texts of matches
and their anchors are shuffled.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    current_timestamp,
    explode,
    expr,
    least,
    length,
    lit,
    sha2,
    struct,
    substring_index,
    unhex,
)
from pyspark.sql.streaming import DataStreamReader

from fleetloom.llm.expressions import text_or_empty, remove_whitespace
from fleetloom.operators.joins import broadcast_if_small, apply_bloom_filter
from fleetloom.operators.skew import join_salted
from fleetloom.session import get_shuffle_partitions
from fleetloom.sources.scratch import materialize, scratch_folder
from fleetloom.sources.tables import BatchTable
from fleetloom.streaming.job import StreamJob

FILES_PER_BATCH = 2000

_SOURCE_SCHEMA = "doc_id long, text string"
_LOCATOR = "struct<file: string, row: long>"
_MEMBER_SCHEMA = f"doc_id long, locator {_LOCATOR}, n_chars int, digest binary, anchor {_LOCATOR}, variant string"
_MATCHES_PER_SALT = 16
_FILE_BUCKETS = 1 << 16


class ExactDeduplication(StreamJob):
    """Streaming job that groups duplicate texts in a directory of Parquet files. The files must be immutable.

    Null is treated as the empty string, so null, empty and blank texts all match. Rows are identified by
    file and row index: identical rows are ordinary duplicates, and ids may be null or non-unique.
    """

    output_mode = "update"
    settings = {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        # Without a shared memory limit, each partition on an executor would allocate its own caches.
        "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
        "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "128",
        # Each partition would also preallocate megabytes of disk, regardless of its state size.
        "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }

    def digest(self, content: Column) -> Column:
        """Hash `content` into the state key. Hash strength only affects the collision rate, never the result."""
        return unhex(sha2(content, 256))

    def source(self, reader: DataStreamReader, input_dir: str) -> DataFrame:
        """Return a stream of each micro-batch's documents, unioned with the state rows for their digests.

        State is kept by an aggregation, so partial aggregation reduces a hot key to one row per task before shuffling.
        """
        self._inbox = input_dir
        # By default, the file source skips files more than a week older than the newest it has seen.
        documents = (
            reader.schema(_SOURCE_SCHEMA)
            .options(recursiveFileLookup="true", maxFileAge="36500d")
            .parquet(input_dir)
        )
        documents = documents.select(
            "doc_id",
            _build_locator(documents).alias("locator"),
            length(text_or_empty()).alias("n_chars"),
            self.digest(_normalized_text()).alias("digest"),
        )
        # This is the micro-batch timestamp, which is stable across retries, so an anchor is never replaced.
        timestamped = documents.withColumn("batch_time", current_timestamp())
        state = timestamped.groupBy("digest").agg(
            F.min(struct("batch_time", "doc_id", "locator")).alias("first")
        )
        return documents.unionByName(state, allowMissingColumns=True)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Record each new document's anchor. On a hash collision, also store its normalized text as `variant`."""
        batch = materialize(batch, session=self.spark)
        anchors = batch.filter("first IS NOT NULL").selectExpr(
            "digest", "first.locator AS anchor"
        )
        documents = materialize(
            join_salted(
                batch.filter("first IS NULL").drop("first"), anchors, ["digest"]
            )
        )
        collisions = materialize(
            self._collisions(
                documents.filter("locator != anchor").select("locator", "anchor")
            )
        )
        self._members().append(documents.join(collisions, "locator", "left"), batch_id)

    def read(self) -> DataFrame:
        """Return one row per processed document: `doc_id`, `keep_id`, `group_size`, `kept`, `digest` and `locator`.

        Each duplicate group keeps the text with the most code points, breaking ties by smallest id (nulls last)
        and then by locator. A later batch can therefore change which document is kept.
        """
        members = (
            self._members().read().withColumn("content", struct("anchor", "variant"))
        )
        survivor = expr(
            "min(struct(-n_chars, doc_id IS NULL, doc_id, locator)) AS keeper"
        )
        groups = materialize(
            members.groupBy("content")
            .agg(survivor, count("*").alias("copies"))
            .filter("copies > 1")
        )
        return join_salted(members, groups, ["content"], "left").selectExpr(
            "doc_id",
            "if(copies IS NULL, doc_id, keeper.doc_id) AS keep_id",
            "coalesce(copies, 1) AS group_size",
            "coalesce(locator = keeper.locator, true) AS kept",
            "digest",
            "locator",
        )

    def _members(self) -> BatchTable:
        return BatchTable(self.spark, f"{self.home}/members", _MEMBER_SCHEMA)

    def _collisions(self, matches: DataFrame) -> DataFrame:
        """Return the `locator` and content (as `variant`) of each digest match whose bytes differ from its anchor's.

        The join is salted to avoid skew on heavily duplicated anchors, replicating the anchor's text for each salt.
        """
        max_salts = lit(8 * get_shuffle_partitions(self.spark))
        num_salts = least(ceil(count("*") / _MATCHES_PER_SALT), max_salts).alias(
            "lanes"
        )
        anchors = materialize(matches.groupBy("anchor").agg(num_salts))
        candidates = join_salted(matches, anchors, ["anchor"])
        lookups = candidates.selectExpr(
            "locator", "anchor", "array(pmod(xxhash64(locator), lanes)) AS lanes"
        ).union(anchors.selectExpr("anchor", "anchor", "sequence(0, lanes - 1)"))
        salted = materialize(self._with_content(materialize(lookups))).withColumn(
            "lane", explode("lanes")
        )
        anchor_texts = salted.filter("locator = anchor").selectExpr(
            "anchor", "lane", "content AS original"
        )
        pairs = salted.filter("locator != anchor").join(
            anchor_texts, ["anchor", "lane"]
        )
        return pairs.filter("content != original").selectExpr(
            "locator", "content AS variant"
        )

    def _with_content(self, lookups: DataFrame) -> DataFrame:
        """Add a `content` column with the normalized text at each `locator`.

        File paths are hashed into a fixed number of buckets, and the scan is pruned to buckets with a requested row.
        """
        file_buckets = lookups.selectExpr(
            f"pmod(xxhash64(locator.file), {_FILE_BUCKETS})"
        ).distinct()
        buckets_sql = ", ".join(str(row[0]) for row in file_buckets.collect()) or "NULL"
        documents = (
            self.spark.read.schema(_SOURCE_SCHEMA)
            .option("recursiveFileLookup", "true")
            .parquet(self._inbox)
        )
        documents = documents.filter(
            f"pmod(xxhash64(_metadata.file_path), {_FILE_BUCKETS}) IN ({buckets_sql})"
        )
        texts = documents.select(_build_locator(documents).alias("locator"), "text")
        candidates = apply_bloom_filter(texts, lookups, ["locator"])
        return candidates.select("locator", _normalized_text().alias("content")).join(
            lookups, "locator"
        )


def find_duplicates(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Run the streaming job over all Parquet documents at `path` and return its result (empty if there are none)."""
    job = ExactDeduplication(spark, scratch_folder(spark, "deduplication"))
    job.catch_up(path, files_per_batch)
    return job.read()


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Keep one document per duplicate group, with all its columns. The input is staged for the stream to read."""
    spark = documents.sparkSession
    staging_dir = f"{scratch_folder(spark, 'inbox')}/documents"
    typed_docs = documents.withColumn("doc_id", col("doc_id").cast("long"))
    typed_docs.write.parquet(staging_dir, compression="zstd")
    duplicates = materialize(
        find_duplicates(spark, staging_dir)
        .filter("NOT kept")
        .select(_strip_directory(col("locator")).alias("place"))
    )
    staged = spark.read.schema(typed_docs.schema).parquet(staging_dir)
    duplicates = broadcast_if_small(duplicates)
    return staged.join(
        duplicates,
        _strip_directory(_build_locator(staged)) == duplicates["place"],
        "left_anti",
    )


def _normalized_text() -> Column:
    return remove_whitespace(text_or_empty())


def _build_locator(df: DataFrame) -> Column:
    metadata = df.metadataColumn("_metadata")
    return struct(
        metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    )


def _strip_directory(locator: Column) -> Column:
    """Strip the directory from a locator's file path. Assumes all files are in the same directory."""
    return struct(
        substring_index(locator["file"], "/", -1).alias("file"),
        locator["row"].alias("row"),
    )
