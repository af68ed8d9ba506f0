"""Dimensions derived from the events: entities, organizations and locations."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetloom.functions.keys import location_key
from fleetloom.operators.joins import join_null_safe, apply_bloom_filter
from fleetloom.session import run_concurrently
from fleetloom.sources.scratch import materialize
from fleetloom.sources.tables import RowCodec, Table


def entities(staged: DataFrame) -> DataFrame:
    """Return distinct entity ID and type pairs, including nulls. An ID seen with two types has two rows."""
    return staged.select("entity_id", "entity_type").distinct()


def organizations(staged: DataFrame) -> DataFrame:
    """Return distinct organization IDs, including null if present."""
    return staged.select("organization_id").distinct()


def locations(staged: DataFrame) -> DataFrame:
    """Return distinct unrounded coordinate pairs with their surrogate keys, including pairs with one or two nulls."""
    pairs = staged.selectExpr(
        "entity_location_lat AS location_lat", "entity_location_lng AS location_lng"
    ).distinct()
    return _with_location_id(pairs)


def _with_location_id(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        location_key(col("location_lat"), col("location_lng")).alias("location_id"), "*"
    )


@dataclass(frozen=True)
class Dimension:
    """A dimension whose members come from the staged events and are identified by the natural `key`.

    `complete` adds the columns derived from that key, so replacing the table only journals the key.
    """

    name: str
    schema: str
    key: tuple[str, ...]
    members: Callable[[DataFrame], DataFrame]
    complete: Callable[[DataFrame], DataFrame] = lambda keys: keys

    def table(self, spark: SparkSession, warehouse_dir: str) -> Table:
        key_codec = RowCodec(
            lambda df: df.select(*self.key),
            lambda df: self.complete(df.select(*self.key)),
        )
        return Table(spark, f"{warehouse_dir}/{self.name}", self.schema, key_codec)

    def rebuild(self, staged: DataFrame, warehouse_dir: str) -> DataFrame:
        """Overwrite the dimension table with the members of `staged`."""
        return self.table(staged.sparkSession, warehouse_dir).replace(
            self.members(staged)
        )

    def add_members(self, staged: DataFrame, warehouse_dir: str) -> None:
        """Append the members of `staged` that are not yet in the dimension table. Idempotent."""
        table = self.table(staged.sparkSession, warehouse_dir)
        incoming_keys = materialize(
            self.members(staged).select(*self.key).sortWithinPartitions(*self.key)
        )
        existing_keys = apply_bloom_filter(
            table.read().select(*self.key), incoming_keys, self.key
        )
        table.append(
            self.complete(
                join_null_safe(incoming_keys, existing_keys, self.key, "left_anti")
            )
        )


ENTITY_DIMENSION = Dimension(
    "dim_entity",
    "entity_id string, entity_type string",
    ("entity_id", "entity_type"),
    entities,
)
ORGANIZATION_DIMENSION = Dimension(
    "dim_organization", "organization_id string", ("organization_id",), organizations
)
LOCATION = Dimension(
    "dim_location",
    "location_id string, location_lat double, location_lng double",
    ("location_lat", "location_lng"),
    locations,
    _with_location_id,
)
EVENT_DIMENSIONS = (ENTITY_DIMENSION, ORGANIZATION_DIMENSION, LOCATION)


def rebuild_dimensions(staged: DataFrame, warehouse_dir: str) -> None:
    """Overwrite all three dimensions with the members of `staged`."""
    run_concurrently(
        staged.sparkSession,
        *(partial(dim.rebuild, staged, warehouse_dir) for dim in EVENT_DIMENSIONS),
    )


def extend_dimensions(staged: DataFrame, warehouse_dir: str) -> None:
    """Add the new members of `staged` to all three dimensions."""
    run_concurrently(
        staged.sparkSession,
        *(partial(dim.add_members, staged, warehouse_dir) for dim in EVENT_DIMENSIONS),
    )
