"""Base class for streaming jobs that watch a directory, keep a checkpoint and update tables per micro-batch.

Events can arrive weeks late and must still be processed, so no job uses a watermark. Unbounded state
is therefore kept in partitioned tables instead of the state store, and each batch reads only the
affected partitions. Spark replays a batch after a failure, so every `apply` must be idempotent.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from fleetloom.session import with_settings
from fleetloom.sources.inputs import RAW_SCHEMA
from fleetloom.sources.scratch import scratch_scope

# Number of batches between compactions, for tables in which every batch updates the same rows.
STREAM_COMPACTION_INTERVAL = 24


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under `home`."""

    output_mode = "append"
    settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, home: str):
        self.spark, self.home = spark, home

    def source(self, reader: DataStreamReader, input_dir: str) -> DataFrame:
        """Return the source stream, which by default reads raw rows from Parquet files."""
        return (
            reader.schema(RAW_SCHEMA)
            .option("recursiveFileLookup", "true")
            .parquet(input_dir)
        )

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's stored result."""

    def start(
        self,
        input_dir: str,
        files_per_batch: int | None = None,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Process new files in `input_dir` every `interval`, or only the files available now if it is not set."""
        reader = self.spark.readStream
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.source(reader, input_dir)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._process)
        )
        with with_settings(self.spark, self.settings):
            return (
                writer.option("checkpointLocation", f"{self.home}/checkpoint")
                .trigger(**trigger)
                .start()
            )

    def catch_up(self, input_dir: str, files_per_batch: int | None = None) -> None:
        """Process the files that have arrived since the last run, then stop."""
        self.start(input_dir, files_per_batch).awaitTermination()

    def replay(self, batches: Iterable[DataFrame]) -> DataFrame:
        """Replay batches of raw rows, resuming from the checkpoint for each, and return the job's result."""
        input_dir = f"{self.home}/inbox"
        for batch in batches:
            batch.write.mode("append").parquet(input_dir)
            self.catch_up(input_dir)
        return self.read()

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.apply(batch, batch_id)
