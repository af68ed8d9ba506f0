"""The event fact table and its dimension joins.

The fact table is defined as staging joined to the entity, organization and location dimensions
(`star_join`). `fact_rows` returns the same rows without shuffling the events: the dimensions come
from the same events, so the organization join reduces to a null check, the location key can be
computed inline, and the entity join only matters for the rare IDs that have multiple types.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    struct,
    to_date,
    unhex,
    when,
)

from fleetloom.functions.evaluation import once
from fleetloom.functions.keys import event_key, location_key, pack_key, unpack_key
from fleetloom.functions.time import utc_day
from fleetloom.operators.joins import MAX_BROADCAST_ROWS
from fleetloom.operators.sizing import estimate_num_partitions
from fleetloom.operators.skew import (
    has_hot_key,
    hot_keys,
    join_grouped,
    join_salted,
    row_salt,
)
from fleetloom.session import run_concurrently, get_shuffle_partitions
from fleetloom.sources.scratch import materialize

FACT_SCHEMA = (
    "event_id string, entity_id string, updated_at timestamp, organization_id string, location_id string, "
    "operating_period_start timestamp, operating_period_finish timestamp, event_type string"
)
FACT_COLUMNS = [field.split()[0] for field in FACT_SCHEMA.split(", ")]

# Timestamps differ in their leading bytes while IDs share a prefix, so sorting is faster with the timestamp first.
EVENT_KEYS = ["updated_at", "entity_id"]
HAS_ENTITY_AND_ORGANIZATION = "entity_id IS NOT NULL AND organization_id IS NOT NULL"


def find_duplicate_entity_ids(dim_entity: DataFrame) -> DataFrame:
    """Return the IDs with multiple rows in the entity dimension, with the row count as `copies`."""
    id_counts = (
        dim_entity.filter("entity_id IS NOT NULL")
        .groupBy("entity_id")
        .agg(count("*").alias("copies"))
    )
    return id_counts.filter("copies > 1")


def with_fanout_count(staged: DataFrame, dim_entity: DataFrame) -> DataFrame:
    """Add `copies`, the number of fact rows that each staged row produces."""
    duplicate_ids = materialize(find_duplicate_entity_ids(dim_entity))
    if duplicate_ids.count() <= MAX_BROADCAST_ROWS:
        joined = staged.join(broadcast(duplicate_ids), "entity_id", "left")
    else:
        joined = join_salted(staged, duplicate_ids, ["entity_id"], "left")
    return joined.withColumn(
        "copies", expr(f"if({HAS_ENTITY_AND_ORGANIZATION}, coalesce(copies, 1), 0)")
    )


def to_fact_rows(staged: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Project each staged row to the eight fact columns, followed by `extra_columns`.

    A row without coordinates references the (null, null) location; a row with only one gets a null `location_id`.
    """
    lat = col("entity_location_lat")
    lng = col("entity_location_lng")
    surrogate_keys = {
        "event_id": event_key("entity_id", "updated_at"),
        "location_id": when(lat.isNull() == lng.isNull(), location_key(lat, lng)),
    }
    return staged.withColumns(surrogate_keys).select(*FACT_COLUMNS, *extra_columns)


def materialize_events(staged: DataFrame) -> DataFrame:
    """Materialize the staged rows and columns that the fact table needs, sorted by entity for better compression."""
    events = staged.filter(HAS_ENTITY_AND_ORGANIZATION).drop(
        "entity_type", "entity_location_updated_at"
    )
    return materialize(events.sortWithinPartitions("entity_id", "updated_at"))


def fact_rows(
    staged: DataFrame, dim_entity: DataFrame, in_time_order: bool = False
) -> DataFrame:
    """Build fact rows from staged rows with an entity and an organization, one per matching entity dimension row.

    With `in_time_order`, rows are clustered by timestamp to enable file skipping on time filters. That takes
    several passes, so pass the output of `materialize_events` to parse the timestamps only once.
    """
    valid_events = staged.filter(HAS_ENTITY_AND_ORGANIZATION)
    if in_time_order:
        valid_events = valid_events.withColumn(
            "salt", row_salt(valid_events).bitwiseAND(0xFFFF)
        )
    events = with_fanout_count(valid_events, dim_entity).withColumn(
        "copy", expr("explode(sequence(1, copies))")
    )
    if in_time_order:
        # Salting the range key spreads a hot timestamp across partitions. A fixed partition count then
        # stops AQE from coalescing them again, which it would do because the rows compress so well.
        partition_args = (
            [get_shuffle_partitions(staged.sparkSession)]
            if has_hot_key(valid_events, ["updated_at"])
            else []
        )
        events = events.repartitionByRange(
            *partition_args, "updated_at", "salt"
        ).sortWithinPartitions("updated_at")
    return to_fact_rows(events)


def star_join(
    staged: DataFrame,
    dim_entity: DataFrame,
    dim_organization: DataFrame,
    dim_location: DataFrame,
    dim_date: DataFrame,
) -> DataFrame:
    """Build the fact table by joining all four dimensions, adding `entity_type` and `date_id`.

    Use this when the dimensions are maintained elsewhere and may be missing members. Coordinates are joined
    as a struct, in which null equals null, so a plain equi-join also matches rows with both coordinates null.
    """
    events = staged.withColumn(
        "place", expr("struct(entity_location_lat AS lat, entity_location_lng AS lng)")
    )
    places = dim_location.filter(
        "(location_lat IS NULL) = (location_lng IS NULL)"
    ).selectExpr(
        "struct(location_lat AS lat, location_lng AS lng) AS place", "location_id"
    )
    join_specs = {
        "entity_id": (dim_entity, "inner"),
        "organization_id": (dim_organization, "inner"),
        "place": (places, "left"),
    }
    skewed_keys_by_join = run_concurrently(
        staged.sparkSession, *(partial(hot_keys, events, [key]) for key in join_specs)
    )

    joined = events.withColumn("salt", row_salt(events)).drop("entity_type")
    for (key, (dimension, how)), skewed_keys in zip(
        join_specs.items(), skewed_keys_by_join
    ):
        joined = join_salted(joined, dimension, [key], how, skewed_keys, col("salt"))
    fact = joined.withColumn("event_id", event_key("entity_id", "updated_at")).select(
        *FACT_COLUMNS, "entity_type"
    )
    return with_calendar(fact, dim_date, "date_id")


def with_calendar(fact: DataFrame, dim_date: DataFrame, *columns: str) -> DataFrame:
    """Add calendar `columns` by joining on each row's UTC day. They are null for days outside the calendar."""
    days = dim_date.select(to_date("date_day").alias("calendar_day"), *columns)
    return fact.join(days, utc_day("updated_at") == col("calendar_day"), "left").drop(
        "calendar_day"
    )


def slim(fact: DataFrame) -> DataFrame:
    """Encode fact rows compactly to reduce shuffle size. Use `restored` to decode them.

    Hexadecimal keys make up most of a compressed row, so `location_id` is packed, `event_id` is omitted
    wherever it can be derived from the entity and timestamp, and rows are sorted by entity within partitions.
    """
    ordered = _with_packed_keys(fact).sortWithinPartitions("entity_id", "updated_at")
    # The optimizer eliminates a sort below a join unless there is a generator between them.
    return ordered.withColumn("location_id", once("location_id"))


def restored(encoded: DataFrame) -> DataFrame:
    """Decode the output of `slim` back to the original fact rows."""
    event_id = when(isnull("event_id"), event_key("entity_id", "updated_at")).otherwise(
        col("event_id.event_id")
    )
    return encoded.withColumns(
        {"event_id": event_id, "location_id": unpack_key("location_id")}
    )


def with_coordinates(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Return the stored fact's eight columns, `has_location_id`, the location's coordinates, then any other columns."""
    join_keys = ["location_id"]
    packed_columns = {"location_id": pack_key("location_id")}
    places = dim_location.withColumns(packed_columns)
    num_partitions = estimate_num_partitions(fact.sparkSession, fact.count())
    if num_partitions and not has_hot_key(fact, ["entity_id"]):
        joined = join_grouped(
            _with_packed_keys(fact),
            places,
            *join_keys,
            "entity_id",
            num_partitions,
            _strip_location_keys,
            _restore_location_keys,
        )
    else:
        skewed_keys = hot_keys(
            fact.withColumns(packed_columns), join_keys, num_partitions
        )
        encoded = slim(fact.withColumn("lane_salt", row_salt(fact)))
        joined = join_salted(
            encoded,
            places,
            join_keys,
            "left",
            skewed_keys,
            col("lane_salt"),
            num_partitions,
        )
    return restored(joined).select(
        *FACT_COLUMNS,
        isnotnull("location_id").alias("has_location_id"),
        "location_lat",
        "location_lng",
        *(column for column in fact.columns if column not in FACT_COLUMNS),
    )


def _with_packed_keys(fact: DataFrame) -> DataFrame:
    is_derived = col("event_id").eqNullSafe(event_key("entity_id", "updated_at"))
    packed_columns = {
        "event_id": when(~is_derived, struct("event_id")),
        "location_id": pack_key("location_id"),
    }
    return fact.withColumns(packed_columns)


def _packed_location_key() -> Column:
    return unhex(location_key(col("location_lat"), col("location_lng")))


def _strip_location_keys(places: DataFrame) -> DataFrame:
    """Set the packed location key to null wherever it can be derived from the coordinates."""
    is_derived = col("location_id").eqNullSafe(_packed_location_key())
    return places.withColumn("location_id", when(~is_derived, struct("location_id")))


def _restore_location_keys(encoded: DataFrame) -> DataFrame:
    key = when(isnull("location_id"), _packed_location_key()).otherwise(
        col("location_id.location_id")
    )
    return encoded.withColumn("location_id", once(key))
