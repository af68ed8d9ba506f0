"""Flatten nested JSON event lines into the columns of the raw table.

Nearly all lines match the declared schema and are parsed directly. The rest fall back to VARIANT
parsing, which is several times slower but allows each field to be validated independently.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    isnotnull,
    isnull,
    try_variant_get,
    variant_get,
    when,
)
from pyspark.sql.types import DataType, DoubleType, StringType, StructType

from fleetloom.functions.evaluation import once, filter_not_null
from fleetloom.functions.json import (
    is_blank,
    json_type,
    looks_like_json,
    with_json_object,
    with_json_struct,
)

_LOCATION = (
    StructType()
    .add("lat", DoubleType())
    .add("lng", DoubleType())
    .add("at", StringType())
)
_DATA = (
    StructType()
    .add("id", StringType())
    .add("location", _LOCATION)
    .add("start", StringType())
    .add("finish", StringType())
)
EVENT_SCHEMA = (
    StructType()
    .add("event", StringType())
    .add("on", StringType())
    .add("at", StringType())
    .add("organization_id", StringType())
    .add("data", _DATA)
)

# Maps JSON paths to raw table columns. Unlisted paths drop the `data.` prefix and replace dots with underscores.
COLUMN_NAMES = {
    "event": "event_name",
    "on": "on_entity",
    "at": "created_at",
    "data.location.at": "location_created_at",
    "data.start": "start_at",
    "data.finish": "finish_at",
}

_JSON_TYPES = {
    "struct": "object",
    "array": "array",
    "string": "string",
    "boolean": "boolean",
}


def declared_fields(
    schema: StructType = EVENT_SCHEMA, prefix: str = ""
) -> Iterator[tuple[str, DataType]]:
    """Recursively yield the dotted path and type of every field in `schema`."""
    for field in schema:
        yield prefix + field.name, field.dataType
        if isinstance(field.dataType, StructType):
            yield from declared_fields(field.dataType, f"{prefix}{field.name}.")


def declared_leaves(schema: StructType = EVENT_SCHEMA) -> dict[str, DataType]:
    """Return the path and type of each leaf field, which becomes a column when flattened."""
    return {
        path: dtype
        for path, dtype in declared_fields(schema)
        if not isinstance(dtype, StructType)
    }


def column_name(path: str) -> str:
    """Return the raw table column name for a dotted JSON path."""
    return COLUMN_NAMES.get(path, path.removeprefix("data.").replace(".", "_"))


def parse_lines(lines: DataFrame, schema: StructType = EVENT_SCHEMA) -> DataFrame:
    """Add `is_event`, true if `line_text` is one JSON object, and a column for each leaf of `schema`.

    Missing keys and type mismatches produce null, except that string columns store the JSON text
    of any value. An invalid field never affects the other fields in the line.
    """
    # The two parsers serialize numbers and objects differently, so only the VARIANT parser casts them to strings.
    parsed = with_json_struct(lines, F.col("line_text"), schema, "fitted")
    parsed = parsed.withColumn(
        "fitted", once(when(~_may_have_type_mismatch(schema), F.col("fitted")))
    )
    matches_schema = isnotnull("fitted")
    parsed = with_json_object(
        parsed, when(~matches_schema, F.col("line_text")), "document"
    )
    fields = [
        when(matches_schema, F.col(f"fitted.{path}"))
        .otherwise(_extract_field(path, dtype))
        .alias(column_name(path))
        for path, dtype in declared_leaves(schema).items()
    ]
    return parsed.select(
        *lines.columns,
        (matches_schema | isnotnull("document")).alias("is_event"),
        *fields,
    )


def flatten_events(lines: DataFrame, schema: StructType = EVENT_SCHEMA) -> DataFrame:
    """Return one flattened row per line that is a JSON object, with the other input columns first."""
    return parse_lines(lines, schema).filter("is_event").drop("is_event", "line_text")


def faulty_lines(lines: DataFrame, schema: StructType = EVENT_SCHEMA) -> DataFrame:
    """Return invalid non-blank lines with a `reason`: 'corrupt' (not a JSON object) or 'wrong_type' (per `schema`)."""
    typed_lines = with_json_struct(
        lines.filter(~is_blank("line_text")), F.col("line_text"), schema, "fitted"
    )
    candidates = typed_lines.filter(_may_have_type_mismatch(schema))

    mismatches = [
        ~json_type(_get_variant(path)).isin("null", _json_type_of(dtype))
        for path, dtype in declared_fields(schema)
    ]
    reason = when(isnull("document"), "corrupt").when(_any_of(mismatches), "wrong_type")
    parsed = with_json_object(candidates, F.col("line_text"), "document")
    return filter_not_null(
        parsed.select(*lines.columns, reason.alias("reason")), "reason"
    )


def _may_have_type_mismatch(schema: StructType) -> Column:
    """Check whether a line failed to match `schema`, or may have had a non-string value in a string field."""
    string_cols = [
        F.col(f"fitted.{path}")
        for path, dtype in declared_leaves(schema).items()
        if dtype == StringType()
    ]
    return isnull("fitted") | _any_of(
        [looks_like_json(col) for col in string_cols]
    ).eqNullSafe(True)


def _any_of(conditions: list[Column]) -> Column:
    return array_contains(array(*conditions), True)


def _get_variant(path: str) -> Column:
    return variant_get("document", f"$.{path}", "variant")


def _json_type_of(dtype: DataType) -> str:
    return _JSON_TYPES.get(dtype.typeName(), "number")


def _extract_field(path: str, dtype: DataType) -> Column:
    value = try_variant_get("document", f"$.{path}", dtype.simpleString())
    return (
        value
        if dtype == StringType()
        else when(json_type(_get_variant(path)) == _json_type_of(dtype), value)
    )
