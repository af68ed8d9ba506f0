"""Strict JSON parsing: a fast path for lines that match a schema, and VARIANT for arbitrary structures.

Spark's parsers stop after the first value and ignore whatever follows. To detect trailing text, each
line is parsed as the first element of an array whose second element is a random sentinel. The sentinel
only ends up in that position if the line was exactly one complete value.
"""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    isnull,
    lit,
    map_from_arrays,
    schema_of_variant,
    substring,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from fleetloom.functions.evaluation import once

_SENTINEL = f"seal_{secrets.token_hex(8)}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}

# Maps the three-letter prefix of a parsed value's Spark type name to its JSON type.
_JSON_TYPES = {
    "OBJ": "object",
    "ARR": "array",
    "STR": "string",
    "BIG": "number",
    "DEC": "number",
    "DOU": "number",
    "BOO": "boolean",
    "VOI": "null",
}


def with_json_struct(
    df: DataFrame, text: Column, schema: StructType, name: str
) -> DataFrame:
    """Parse `text` into the struct column `name`; null unless it is exactly one JSON object matching `schema`.

    Missing and unknown keys are allowed. String fields accept any value and store its JSON text.
    """
    envelope = (
        StructType()
        .add(_SENTINEL, ArrayType(StructType([*schema]).add(_SENTINEL, "boolean")))
        .add("misfit", "string")
    )
    wrapped = concat(
        lit(f'{{"{_SENTINEL}":['), text, lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    parsed = df.withColumn(
        "sealed", once(from_json(wrapped, envelope, _STRICT_JSON_OPTIONS))
    )
    items = col("sealed")[_SENTINEL]
    is_valid = isnull("sealed.misfit") & get(items, 1)[_SENTINEL]
    return parsed.withColumn(name, once(when(is_valid, items[0]))).drop("sealed")


def with_json_object(df: DataFrame, text: Column, name: str) -> DataFrame:
    """Parse `text` into the VARIANT column `name`; null unless it is exactly one JSON object.

    Duplicate keys resolve to the last value. Spark only supports this through a session config, which
    this function enables as a side effect.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = df.withColumn(
        "sealed", once(try_parse_json(concat(lit("["), text, lit(f',"{_SENTINEL}"]'))))
    )
    is_object = (try_variant_get("sealed", "$[1]", "string") == _SENTINEL) & text.rlike(
        r"^\s*\{"
    )
    return parsed.withColumn(
        name, once(when(is_object, variant_get("sealed", "$[0]", "variant")))
    ).drop("sealed")


def json_type(value: Column) -> Column:
    """Return the JSON type: 'object', 'array', 'string', 'number', 'boolean' or 'null'; null for a missing value."""
    type_by_prefix = map_from_arrays(
        lit(list(_JSON_TYPES)), lit(list(_JSON_TYPES.values()))
    )
    return type_by_prefix[substring(schema_of_variant(value), 1, 3)]


def looks_like_json(text: Column) -> Column:
    """Check whether a string field may have been coerced from a JSON object, array, number or boolean."""
    return text.rlike(r'^(?:[\[{"]|(?:true|false|[-+.\deE]++)\z)')


def is_blank(text: str) -> Column:
    """Check whether a line is empty or contains only spaces, tabs and carriage returns."""
    return col(text).rlike(r"^[ \t\r]*\z")
