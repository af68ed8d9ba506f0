"""Ingest event files exactly once as they arrive, without relying on time-based cutoffs."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from fleetloom.plans.load import RawZone
from fleetloom.sources.folders import Folder
from fleetloom.sources.objects import read_lines, scanned_file_name
from fleetloom.streaming.job import StreamJob

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


class RawIngest(StreamJob):
    """Appends the `.json` files in a watched directory to the raw table, and quarantines corrupt lines.

    Files are tracked by path, so a file that is overwritten in place is not reprocessed.
    """

    def __init__(self, spark: SparkSession, home: str):
        super().__init__(spark, home)
        self.zone = RawZone(spark, home)

    def source(self, reader: DataStreamReader, input_dir: str) -> DataFrame:
        """Stream the names of new files. Their lines are read as in batch loads, so the same validation applies."""
        self._inbox = Folder(self.spark, input_dir).path
        reader = reader.schema(_FILE_SCHEMA).options(
            recursiveFileLookup="true", pathGlobFilter="*.json"
        )
        return (
            reader.format("binaryFile")
            .load(input_dir)
            .select(scanned_file_name(self._inbox).alias("file_name"))
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        lines = read_lines(batch, self._inbox, listable=True)
        self.zone.append_lines(lines, f"stream-{batch_id:08d}", datetime.now(UTC))

    def read(self) -> DataFrame:
        return self.zone.read()
