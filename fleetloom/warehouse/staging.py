"""Staging layer: rename and cast raw columns to the warehouse schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    greatest,
    isnotnull,
    isnull,
    when,
)

from fleetloom.functions.time import parse_timestamp_sql, parse_timestamp
from fleetloom.sources.catalog import quote_identifier
from fleetloom.sources.tables import Table

STAGING_VIEW = "stg_events"

# Accepted values for the entity and event types.
ENTITY_TYPES = ("operating_period", "vehicle")
EVENT_TYPES = ("create", "register", "deregister", "update")

STAGED_SCHEMA = (
    "event_type string, entity_type string, updated_at timestamp, organization_id string, entity_id string, "
    "entity_location_lat double, entity_location_lng double, entity_location_updated_at timestamp, "
    "operating_period_start timestamp, operating_period_finish timestamp"
)

_STAGED_COLUMNS = (
    "event_name AS event_type",
    "on_entity AS entity_type",
    f"{parse_timestamp_sql('created_at')} AS updated_at",
    "organization_id",
    "id AS entity_id",
    "nanvl(location_lat, NULL) AS entity_location_lat",
    "nanvl(location_lng, NULL) AS entity_location_lng",
    f"{parse_timestamp_sql('location_created_at')} AS entity_location_updated_at",
    f"{parse_timestamp_sql('start_at')} AS operating_period_start",
    f"{parse_timestamp_sql('finish_at')} AS operating_period_finish",
)
_TIMESTAMP_STRING_COLUMNS = (
    "created_at",
    "location_created_at",
    "start_at",
    "finish_at",
)


class TimestampParseError(ValueError):
    """Raised when strict staging encounters a timestamp string that cannot be parsed."""


def stage_events(raw: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Map each raw row to the staging schema, keeping the raw columns in `passthrough_columns`.

    Unparseable timestamps and NaN become null. Nothing else is cleaned: strings keep their case and whitespace.
    """
    return raw.selectExpr(*_STAGED_COLUMNS, *passthrough_columns)


def register_staging(raw: DataFrame) -> DataFrame:
    """Register the staged rows as the temporary view `stg_events`."""
    staged = stage_events(raw)
    staged.createOrReplaceTempView(STAGING_VIEW)
    return staged


def publish_staging(spark: SparkSession, database: str) -> None:
    """Create `stg_events` in `database` as a permanent view over its `raw_data` table."""
    view_name = quote_identifier(f"{database}.{STAGING_VIEW}")
    raw_table_name = quote_identifier(f"{database}.raw_data")
    spark.sql(
        f"CREATE OR REPLACE VIEW {view_name} AS SELECT {', '.join(_STAGED_COLUMNS)} FROM {raw_table_name}"
    )


def rejection_reasons() -> Column:
    """Return the comma-separated validation rules that a raw row violates, or an empty string if it is valid."""
    lat = _nan_to_null("location_lat")
    lng = _nan_to_null("location_lng")
    rules = {
        "bad_coordinate": (F.abs(lat) > 90) | (F.abs(lng) > 180),
        "bad_time": _has_unparseable_timestamp(),
        "half_location": lat.isNull() != lng.isNull(),
        "missing_key": expr(
            "id IS NULL OR organization_id IS NULL OR created_at IS NULL"
        ),
        "unknown_entity": isnull("on_entity") | ~col("on_entity").isin(*ENTITY_TYPES),
        "unknown_event": isnull("event_name") | ~col("event_name").isin(*EVENT_TYPES),
    }
    return concat_ws(
        ",", *(when(is_violated, reason) for reason, is_violated in rules.items())
    )


def stage_with_quarantine(
    raw: DataFrame, accepted: Table, quarantine: Table, strict: bool = False
) -> DataFrame:
    """Stage valid rows into `accepted`, quarantine the rest unchanged with their `reasons`, and return the quarantined rows.

    With `strict`, an unparseable timestamp raises `TimestampParseError` before anything is written.
    """
    if strict:
        for row in (
            raw.filter(_has_unparseable_timestamp())
            .select(*_TIMESTAMP_STRING_COLUMNS)
            .take(1)
        ):
            raise TimestampParseError(f"unreadable time text among {row.asDict()}")
    with_reasons = raw.withColumn("reasons", rejection_reasons())
    accepted.replace(stage_events(with_reasons.filter("reasons = ''")))
    return quarantine.replace(with_reasons.filter("reasons != ''"))


def _nan_to_null(column: str) -> Column:
    return expr(f"nanvl({column}, NULL)")


def _has_unparseable_timestamp() -> Column:
    return greatest(
        *(
            isnotnull(column) & parse_timestamp(column).isNull()
            for column in _TIMESTAMP_STRING_COLUMNS
        )
    )
