"""The input tables in a data folder, each stored as `<name>.parquet`.

* `raw_data`: the raw table, with one flattened row per loaded event.
* `merged_batch`: flattened rows to be appended to the raw table, with some extra columns.
* `source_objects` and `source_lines`: the source bucket's listing and its file contents, one row per line.
* `lake_objects`: the lake's inventory, with one row per file version.
* `load_runs`: the scheduler's run log for the hourly job.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

EVENT_SCHEMA = (
    "event_name string, on_entity string, created_at string, organization_id string, id string, "
    "location_lat double, location_lng double, location_created_at string, start_at string, finish_at string"
)
EVENT_COLUMNS = [field.split()[0] for field in EVENT_SCHEMA.split(", ")]
RAW_SCHEMA = f"{EVENT_SCHEMA}, loaded_at timestamp"
BATCH_EXTRA_SCHEMA = "location_accuracy double, tags array<string>"

_SCHEMAS = {
    "raw_data": RAW_SCHEMA,
    "source_objects": "object_key string, last_modified timestamp, size_bytes bigint, etag string",
    "source_lines": "object_key string, line_no bigint, line_text string",
    "lake_objects": "lake_key string, version_id bigint, updated_at timestamp, size_bytes bigint, etag string",
    "load_runs": "run_id bigint, scheduled_at timestamp, started_at timestamp, outcome string",
}


def input_path(data_dir: str, name: str) -> str:
    """Return the path of input table `name` under `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(_SCHEMAS[name]).parquet(input_path(data_dir, name))


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw table, which has one flattened row per loaded event."""
    return read_input(spark, data_dir, "raw_data")


def split_by_load_time(
    raw_df: DataFrame, cutoffs: Sequence[datetime]
) -> list[DataFrame]:
    """Split rows by `loaded_at`: before the first cutoff, between consecutive cutoffs, and at or after the last."""
    batches, remaining_df = [], raw_df
    for cutoff in cutoffs:
        batches.append(remaining_df.filter(col("loaded_at") < cutoff))
        remaining_df = raw_df.filter(col("loaded_at") >= cutoff)
    return [*batches, remaining_df]


def snapshots_at(raw_df: DataFrame, cutoffs: Sequence[datetime]) -> list[DataFrame]:
    """Return a snapshot of the raw table just before each cutoff, followed by the full table."""
    return [*(raw_df.filter(col("loaded_at") < cutoff) for cutoff in cutoffs), raw_df]
