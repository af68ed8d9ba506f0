"""Null-safe joins, plus broadcast and Bloom filter helpers that avoid shuffling the large side of a join."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    isnotnull,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

MAX_BROADCAST_ROWS = 1_000_000
_BLOOM_FILTER_WORDS = 1 << 20


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint to `df` if it has at most `max_rows` rows; otherwise return it unchanged.

    This triggers a count, so `df` should be narrow and cheap to read.
    """
    return broadcast(df) if df.count() <= max_rows else df


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter `df` to rows whose `keys` occur in `keys_df`, plus some false positives, without shuffling `df`.

    Broadcasts a bitmap of the key hashes, capped at about a million words regardless of the number of
    keys. Matching is null-safe, and the keys must have the same types on both sides.
    """
    return df.join(*_build_bitmap_filter(keys_df, keys), "left_semi")


def with_bloom_filter_match(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add a boolean `output_col` indicating whether `apply_bloom_filter` would keep each row."""
    flagged = df.join(*_build_bitmap_filter(keys_df, keys), "left").withColumn(
        output_col, isnotnull("sieve_word")
    )
    return flagged.drop("sieve_word", "sieve_bits")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti equi-join, keeping the key columns from `left`."""
    renamed = {key: f"right_{key}" for key in keys}
    condition = reduce(
        and_,
        (col(key).eqNullSafe(col(right_key)) for key, right_key in renamed.items()),
    )
    return left.join(right.withColumnsRenamed(renamed), condition, how).drop(
        *renamed.values()
    )


def _build_bitmap_filter(
    keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Return the broadcast bitmap words for `keys_df` and a join condition that tests whether a row's bit is set."""
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 6), lit(_BLOOM_FILTER_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = keys_df.groupBy(word_index.alias("sieve_word")).agg(
        bit_or(bit_mask).alias("sieve_bits")
    )
    return broadcast(bitmap), (word_index == col("sieve_word")) & (
        bit_mask.bitwiseAND(col("sieve_bits")) != 0
    )
