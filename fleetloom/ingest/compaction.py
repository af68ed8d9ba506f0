"""Compact the append-only raw table by removing duplicates caused by retries and reloads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from fleetloom.operators.sizing import sized_for
from fleetloom.sources.inputs import EVENT_COLUMNS
from fleetloom.sources.tables import Table


def compact(raw: DataFrame, target: Table) -> DataFrame:
    """Write one row per distinct event with its number of `copies` and its first and last load time.

    Raises RuntimeError if the sum of `copies` doesn't match the row count of `raw`.
    """
    events = raw.groupBy(*EVENT_COLUMNS).agg(
        count("*").alias("copies"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    with sized_for(raw):
        compacted = target.replace(events)
    actual = compacted.agg(F.sum("copies")).first()[0] or 0
    expected = raw.count()
    if actual != expected:
        raise RuntimeError(
            f"the compacted table stands for {actual} rows, but the raw table has {expected}"
        )
    return compacted
