"""Keyed fact table: one row per entity and timestamp, partitioned by day. Accepts arbitrarily late events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, unix_micros, when

from fleetloom.functions.evaluation import filter_not_null
from fleetloom.functions.time import utc_day
from fleetloom.operators.joins import apply_bloom_filter
from fleetloom.operators.sizing import sized_for
from fleetloom.operators.skew import has_hot_key
from fleetloom.session import run_concurrently
from fleetloom.sources.scratch import materialize
from fleetloom.sources.tables import (
    BatchTable,
    DayTable,
    RowCodec,
    partition_filter,
    partition_values,
    matching_partition_filter,
)
from fleetloom.warehouse.dimensions import extend_dimensions
from fleetloom.warehouse.fact import (
    EVENT_KEYS,
    FACT_SCHEMA,
    HAS_ENTITY_AND_ORGANIZATION,
    to_fact_rows,
    restored,
    slim,
    materialize_events,
)

# Deduplication keeps the first row per event when sorted by these columns (ascending, nulls last).
TIE_BREAKERS = (
    "event_type",
    "organization_id",
    "entity_location_lat",
    "entity_location_lng",
    "operating_period_start",
    "operating_period_finish",
)


def filter_keyed_rows(staged: DataFrame) -> DataFrame:
    """Keep rows that have an entity, an organization and a timestamp, and add `event_day`."""
    return filter_not_null(
        staged.filter(HAS_ENTITY_AND_ORGANIZATION), "updated_at"
    ).withColumn("event_day", utc_day("updated_at"))


def quarantine_unkeyed_rows(
    staged: DataFrame, warehouse_dir: str, batch_id: str | int
) -> None:
    """Quarantine the rows that `filter_keyed_rows` drops."""
    unkeyed = staged.filter(
        f"NOT ({HAS_ENTITY_AND_ORGANIZATION} AND updated_at IS NOT NULL)"
    )
    BatchTable(
        staged.sparkSession, f"{warehouse_dir}/unkeyed_events", merge_every=None
    ).append(unkeyed, batch_id)


def precedence_key(latest: str | None = None) -> Column:
    """Build the struct sort key for deduplication. The row with the smallest key is kept.

    If `latest` names a timestamp column, sort by it in descending order before the tie-breakers.
    """
    sort_columns = [(-unix_micros(latest)).alias("age"), col(latest)] if latest else []
    for column in TIE_BREAKERS:
        sort_columns += [isnull(column).alias(f"no_{column}"), col(column)]
    return struct(*sort_columns)


def deduplicate_events(keyed: DataFrame, latest: str | None = None) -> DataFrame:
    """Keep the row with the smallest `precedence_key` for each event.

    Uses an aggregate instead of a window so that partial aggregation removes duplicates before the shuffle.
    """
    value_columns = [*TIE_BREAKERS, latest] if latest else TIE_BREAKERS
    return (
        keyed.groupBy(*EVENT_KEYS)
        .agg(F.min(precedence_key(latest)).alias("best"))
        .select(
            *EVENT_KEYS,
            *(f"best.{column}" for column in value_columns),
            utc_day("updated_at").alias("event_day"),
        )
    )


def materialize_deliveries(keyed: DataFrame, latest: str | None = None) -> DataFrame:
    """Materialize the keyed rows, and deduplicate them if a hot key has enough rows to fill a task."""
    events = materialize_events(keyed)
    return (
        materialize(deduplicate_events(events, latest))
        if has_hot_key(events, EVENT_KEYS)
        else events
    )


def deduplicate_and_match_stored(
    incoming: DataFrame, stored: DataFrame, latest: str | None = None
) -> DataFrame:
    """Deduplicate incoming events and add the `precedence_key` of the matching stored row, if any, as `rival`.

    A single range shuffle on time deduplicates the rows, matches them, and clusters each day into a few tasks.
    """
    combined = incoming.withColumn("is_new", lit(True)).unionByName(
        stored, allowMissingColumns=True
    )
    sort_key = precedence_key(latest)
    value_columns = [*TIE_BREAKERS, latest] if latest else TIE_BREAKERS
    return (
        combined.repartitionByRange(*EVENT_KEYS)
        .groupBy(*EVENT_KEYS)
        .agg(
            F.min(when(col("is_new"), sort_key)).alias("best"),
            F.min(when(isnull("is_new"), sort_key)).alias("rival"),
        )
        .filter("best IS NOT NULL")
        .select(
            *EVENT_KEYS,
            *(f"best.{column}" for column in value_columns),
            utc_day("updated_at").alias("event_day"),
            "rival",
        )
    )


class KeyedFact:
    """Insert-only fact table where the first write of an event wins. A batch reads only the day partitions it touches."""

    def __init__(self, spark: SparkSession, warehouse_dir: str):
        self.spark = spark
        self.warehouse_dir = warehouse_dir
        schema = f"{FACT_SCHEMA}, event_day date"
        self.table = DayTable(
            spark,
            f"{warehouse_dir}/fct_event_by_day",
            schema,
            "event_day",
            RowCodec(slim, restored),
        )

    def merge(self, staged: DataFrame, batch_id: str | int) -> None:
        """Insert the batch's new dimension members, then its new events. Safe to retry after a failure."""
        with sized_for(staged):
            new_events, _, _ = run_concurrently(
                self.spark,
                lambda: self._missing(staged),
                lambda: extend_dimensions(
                    filter_keyed_rows(staged), self.warehouse_dir
                ),
                lambda: quarantine_unkeyed_rows(staged, self.warehouse_dir, batch_id),
            )
            self.table.append(to_fact_rows(new_events, "event_day"), gathered=True)

    def insert(self, staged: DataFrame) -> None:
        """Append the events that aren't stored yet as new files."""
        with sized_for(staged):
            self.table.append(
                to_fact_rows(self._missing(staged), "event_day"), gathered=True
            )

    def backfill(self, staged: DataFrame) -> list[str]:
        """Add new events by rewriting their day partitions, which avoids small files. Return the rewritten days."""
        with sized_for(staged):
            new_events = materialize_events(self._missing(staged))
        days = partition_values(new_events, "event_day")
        if days:
            rows = (
                self.table.read()
                .filter(partition_filter("event_day", days))
                .unionByName(to_fact_rows(new_events, "event_day"))
            )
            with sized_for(rows):
                self.table.replace_days(rows)
        return days

    def _missing(self, staged: DataFrame) -> DataFrame:
        """Return the events that aren't stored yet, without the surrogate keys that would double their size."""
        self.table.recover()
        events = materialize_deliveries(filter_keyed_rows(staged))
        stored = apply_bloom_filter(
            self.table.read().filter(matching_partition_filter(events, "event_day")),
            events,
            EVENT_KEYS,
        )
        return (
            deduplicate_and_match_stored(events, stored.select(*EVENT_KEYS))
            .filter("rival IS NULL")
            .drop("rival")
        )
