"""Schema drift handling: discover the fields present in event files and preserve undeclared ones."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    expr,
    flatten,
    lit,
    map_entries,
    map_from_entries,
    md5,
    parse_json,
    replace,
    schema_of_variant,
    size,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import StringType

from fleetloom.functions.evaluation import once
from fleetloom.functions.json import json_type, with_json_object
from fleetloom.ingest.flatten import column_name, declared_fields, declared_leaves
from fleetloom.sources.scratch import materialize

# Nesting levels flattened per pass. Only more deeply nested lines need another pass.
_LEVELS_PER_PASS = 4
# Maximum path depth in `extra_fields`. Deeper objects are stored unflattened as the value of their path.
_PATH_KEYS = 6


def discover_fields(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Return line count, file count and earliest modification time per path and JSON type in the listed files.

    Arrays are leaves. If two keys in a line map to the same path ("a.b", and "b" inside "a"), the line counts once.
    """
    shapes = materialize(_group_by_shape(lines, "object_key"))
    paths = (
        _extract_leaves(shapes)
        .select("shape", array_join("keys", ".").alias("path"), "json_type")
        .distinct()
    )
    return (
        shapes.join(listing, "object_key")
        .join(paths, "shape")
        .groupBy("path", "json_type")
        .agg(
            F.sum("lines").alias("line_count"),
            count_distinct("object_key").alias("object_count"),
            F.min("last_modified").alias("first_modified"),
        )
        .withColumn("is_known", col("path").isin(*declared_leaves()))
    )


def with_undeclared_fields(
    lines: DataFrame, typed_fields: Mapping[str, str] | None = None
) -> DataFrame:
    """Add `extra_fields`, a map from path to JSON text for values in `line_text` not captured by a declared column.

    This preserves all fields, regardless of their number, names or type changes.
    Paths are dot-separated, and keys containing a dot or a backtick are quoted with backticks. Each path
    in `typed_fields` is also promoted to a column of the given type, which is null if the cast fails.
    """
    string_paths = [
        path for path, dtype in declared_leaves().items() if dtype == StringType()
    ]

    def is_extra(leaf: Column) -> Column:
        path = leaf["path"]
        leaf_type = json_type(leaf["value"])
        is_declared = path.isin(*dict(declared_fields())) & coalesce(
            leaf_type.isin("null", "object"), lit(True)
        )
        return ~(
            is_declared
            | path.isin(string_paths)
            | (path.isin(*declared_leaves()) & (leaf_type == "number"))
        )

    def to_map_entry(leaf: Column) -> Column:
        return struct(leaf["path"], coalesce(to_json(leaf["value"]), lit("null")))

    extra_leaves = F.filter(_members(lit(None), col("document"), _PATH_KEYS), is_extra)
    extra_fields = map_from_entries(transform(extra_leaves, to_map_entry))
    parsed = with_json_object(lines, col("line_text"), "document").withColumn(
        "extra_fields", once(extra_fields)
    )
    typed_cols = [
        try_variant_get(parse_json(col("extra_fields")[path]), "$", dtype).alias(
            column_name(path)
        )
        for path, dtype in (typed_fields or {}).items()
    ]
    return parsed.select(*lines.columns, *typed_cols, "extra_fields")


def _members(parent_path: Column, parent: Column, max_depth: int) -> Column:
    """Return each leaf's `path` and `value`, up to `max_depth` levels deep; null if `parent` is not an object."""

    def flatten_member(member: Column) -> Column:
        key = member["key"]
        quoted = concat(lit("`"), replace(key, lit("`"), lit("``")), lit("`"))
        member_path = concat_ws(
            ".", parent_path, when(key.rlike("[.`]"), quoted).otherwise(key)
        )
        leaf = array(struct(member_path.alias("path"), member["value"].alias("value")))
        if max_depth == 1:
            return leaf
        has_members = size(_as_map(member["value"])) > 0
        return when(
            has_members, _members(member_path, member["value"], max_depth - 1)
        ).otherwise(leaf)

    return flatten(transform(map_entries(_as_map(parent)), flatten_member))


def _as_map(value: Column) -> Column:
    return try_variant_get(value, "$", "map<string, variant>")


def _group_by_shape(lines: DataFrame, *keys: str) -> DataFrame:
    """Group lines by schema hash (`shape`) and `keys`, returning a line count and one `example` per group."""
    documents = with_json_object(lines, col("line_text"), "document").filter(
        "document IS NOT NULL"
    )
    shape = md5(schema_of_variant("document")).alias("shape")
    return documents.groupBy(shape, *keys).agg(
        count("*").alias("lines"), any_value("line_text").alias("example")
    )


def _extract_leaves(shapes: DataFrame) -> DataFrame:
    """Return the `keys` and `json_type` of every non-object value in each `shape`."""
    objects = shapes.groupBy("shape").agg(any_value("example").alias("nested"))
    objects = objects.selectExpr(
        "*", "cast(array() AS array<string>) AS keys", "'object' AS json_type"
    )
    pass_results = []
    while not pass_results or not objects.isEmpty():
        values = objects.withColumn("value", parse_json("nested"))
        for _ in range(_LEVELS_PER_PASS):
            values = _flatten_one_level(values)
        nested = when(col("json_type") == "object", to_json("value"))
        pass_results.append(
            materialize(
                values.select("shape", "keys", "json_type", nested.alias("nested"))
            )
        )
        objects = pass_results[-1].filter("json_type = 'object'")
    return (
        reduce(DataFrame.union, pass_results)
        .filter("json_type != 'object'")
        .drop("nested")
    )


def _flatten_one_level(values: DataFrame) -> DataFrame:
    """Explode each object into its members, passing leaves through."""
    parents = values.selectExpr(
        "shape", "keys", "json_type", "if(json_type = 'object', value, NULL) AS parent"
    )
    members = parents.lateralJoin(
        values.sparkSession.tvf.variant_explode_outer(col("parent").outer())
    )
    return members.filter("parent IS NULL OR key IS NOT NULL").select(
        "shape",
        expr("nvl2(key, array_append(keys, key), keys) AS keys"),
        coalesce(json_type(col("value")), "json_type").alias("json_type"),
        "value",
    )
