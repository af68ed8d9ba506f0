"""Filter documents by id, or by id and text hash when different texts may share an id.

If the keys are small enough to broadcast, no text is shuffled. Otherwise each text is shuffled once, and skewed
keys are spread across all tasks. Ids are matched null-safely, and all columns are preserved.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from fleetloom.operators.joins import MAX_BROADCAST_ROWS
from fleetloom.operators.skew import join_lookup
from fleetloom.sources.scratch import materialize


def text_hash() -> Column:
    """Return the `text_hash` column, which distinguishes texts that share an id."""
    return xxhash64("text").alias("text_hash")


def filter_by_ids(
    documents: DataFrame, ids: DataFrame, max_broadcast: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Return the documents whose `doc_id` is in `ids`.

    The result is materialized if the join requires a shuffle, so it is cheap to read repeatedly.
    """
    lookup_keys = materialize(ids.select(_join_key()))
    filtered = _filter_by_key(
        documents, _join_key(), lookup_keys, "left_semi", max_broadcast
    )
    return filtered if lookup_keys.count() <= max_broadcast else materialize(filtered)


def semi_join_documents(
    documents: DataFrame, keys: DataFrame, max_broadcast: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Return the documents that have a match in `keys` on `doc_id` and `text_hash`."""
    lookup_keys = materialize(keys.select(_join_key("text_hash")))
    return _filter_by_key(
        documents, _join_key(text_hash()), lookup_keys, "left_semi", max_broadcast
    )


def anti_join_documents(
    documents: DataFrame, keys: DataFrame, max_broadcast: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Return the documents that have no match in `keys` on `doc_id` and `text_hash`."""
    lookup_keys = materialize(keys.select(_join_key("text_hash")))
    return _filter_by_key(
        documents, _join_key(text_hash()), lookup_keys, "left_anti", max_broadcast
    )


def _join_key(*extra_cols: Column | str) -> Column:
    """Build a null-safe join key. It is a struct because null struct fields compare equal in a join."""
    return struct(col("doc_id").cast("long").alias("doc_id"), *extra_cols).alias("key")


def _filter_by_key(
    documents: DataFrame,
    key: Column,
    lookup_keys: DataFrame,
    how: str,
    max_broadcast: int,
) -> DataFrame:
    keyed = documents.select(key, struct("*").alias("document"))
    return join_lookup(keyed, lookup_keys, ["key"], how, max_broadcast).select(
        "document.*"
    )
