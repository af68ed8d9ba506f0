"""Text and array column expressions shared by the operators."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_remove,
    coalesce,
    concat,
    element_at,
    from_json,
    lit,
    replace,
    sequence,
    size,
    split,
    transform,
)

WHITESPACE = " \t\n\v\f\r"
WORD = r"[^\x20\x09-\x0D]+"

_SCAN_BLOCK = 128


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce("text", lit(""))


def split_on_whitespace(text: Column) -> Column:
    """Split on ASCII whitespace, dropping empty strings. Splitting on a single literal character avoids a regex."""
    for char in WHITESPACE.strip(" "):
        text = replace(text, lit(char), lit(" "))
    return array_remove(split(text, " "), "")


def remove_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace from `text`."""
    for char in WHITESPACE:
        text = replace(text, lit(char))
    return text


def nested_literal(value: list | dict, schema: str) -> Column:
    """Build a single literal from a nested value. Unlike `lit`, this doesn't add a plan node per element."""
    return from_json(lit(json.dumps(value)), schema)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    The optimizer may otherwise inline a column's expression into a higher-order function's lambda,
    where it is re-evaluated for every element.
    """
    return transform(F.array(value), lambda x: body(x))[0]


def array_sum(values: Column, data_type: str = "long") -> Column:
    """Sum an array's elements as `data_type`."""
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return 0 followed by the cumulative results of the associative `combine` over an integer array.

    Appending to an array copies it, so the scan runs in blocks to limit the cost for long arrays.
    """

    def scan(array: Column, initial: Column) -> Column:
        return aggregate(
            array,
            F.array(initial),
            lambda acc, x: array_append(acc, combine(element_at(acc, -1), x)),
        )

    def scan_in_blocks(array: Column) -> Column:
        def append_block(acc: Column, offset: Column) -> Column:
            block = scan(F.slice(array, offset + 1, _SCAN_BLOCK), element_at(acc, -1))
            return concat(acc, F.slice(block, 2, _SCAN_BLOCK))

        return aggregate(
            sequence(lit(0), size(array), lit(_SCAN_BLOCK)),
            F.array(lit(0)),
            append_block,
        )

    return let(values, scan_in_blocks)
