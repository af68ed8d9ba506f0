"""Exact Jaccard similarity self-join using prefix filtering (Xiao, Wang, Lin and Yu, WWW 2008)."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from fleetloom.session import get_shuffle_partitions
from fleetloom.sources.scratch import materialize

# Names of identical sets are paired in blocks of about this size, to spread heavily duplicated sets across all tasks.
_NAMES_PER_BLOCK = 24
_SIGNATURE_COLUMNS = [f"signature_{word}" for word in range(4)]


def find_similar_sets(
    members: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Return `group`, `a`, `b` and `similarity` for each pair of sets in a group that meets `threshold`, with a < b.

    `members` has one row per `group`, set `name` and long `item`; duplicates are allowed. Identical sets
    are deduplicated before comparison. Sets are never collected into a single row: they are stored as
    64-item bitmaps, which is compact when co-occurring items have nearby IDs.
    """
    bitmaps = materialize(
        members.groupBy("group", "name", shiftright("item", 6).alias("block")).agg(
            expr("bit_or(shiftleft(1L, int(item & 63))) AS bits")
        )
    )
    # Deduplicate identical sets using a 128-bit fingerprint of the group and items.
    hashes = (
        bit_xor(xxhash64(lit(half), "group", "block", "bits")).alias(half)
        for half in ("high", "low")
    )
    sets = materialize(
        bitmaps.groupBy("group", "name")
        .agg(struct(*hashes).alias("content"), F.sum(bit_count("bits")).alias("size"))
        .filter(col("size") >= min_size)
    )
    distinct_bitmaps = materialize(
        bitmaps.join(sets, ["group", "name"]).drop("name").distinct()
    )

    verified_pairs = _verify_candidates(
        _generate_candidate_pairs(distinct_bitmaps, threshold),
        distinct_bitmaps,
        threshold,
    )
    identical_pairs = (
        sets.groupBy("content")
        .count()
        .filter("count > 1")
        .selectExpr("content", "content", "1.0d")
    )
    return _expand_to_named_pairs(verified_pairs.union(identical_pairs), sets)


def _expand_to_named_pairs(similar_pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Expand each pair of content fingerprints into the corresponding pairs of set names."""
    block_counts = sets.groupBy("content").agg(
        ceil(count("*") / _NAMES_PER_BLOCK).alias("blocks")
    )
    block = pmod(xxhash64("name"), col("blocks")).alias("block")
    by_block = sets.join(materialize(block_counts), "content").groupBy(
        "group", "content", block
    )
    blocks = materialize(by_block.agg(collect_list("name").alias("names")))
    return (
        similar_pairs.join(
            blocks.toDF("group", "content_a", "block_a", "names_a"), "content_a"
        )
        .join(blocks.drop("group").toDF("content_b", "block_b", "names_b"), "content_b")
        .repartition(
            get_shuffle_partitions(sets.sparkSession),
            "content_a",
            "block_a",
            "content_b",
            "block_b",
        )
        .withColumn("a", explode("names_a"))
        .withColumn("b", explode("names_b"))
        .filter("content_a != content_b OR a < b")
        .select(
            "group",
            least("a", "b").alias("a"),
            greatest("a", "b").alias("b"),
            "similarity",
        )
    )


def _generate_candidate_pairs(bitmaps: DataFrame, threshold: Fraction) -> DataFrame:
    """Return candidate pairs of sets whose prefixes share an item, with items ordered by ascending frequency.

    In a dense group most such pairs are still dissimilar, so they are pruned before the shuffle. Each
    item flips one bit of its set's signature, so the Hamming distance between two signatures is a lower
    bound on the size of the sets' symmetric difference (Sandes, Teodoro and Melo, 2020).
    """
    items = (
        bitmaps.withColumn("bit", explode(sequence(lit(0), lit(63))))
        .filter("getbit(bits, bit) = 1")
        .selectExpr("group", "content", "size", "shiftleft(block, 6) + bit AS item")
    )
    frequency_window = Window.partitionBy("content").orderBy("count", "item")
    full_set_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    word_index = f"pmod(shiftright(xxhash64(item), 6), {len(_SIGNATURE_COLUMNS)})"
    bit_mask = "shiftleft(1L, int(xxhash64(item) & 63))"
    signature = {
        name: bit_xor(expr(f"if({word_index} = {index}, {bit_mask}, 0)")).over(
            full_set_window
        )
        for index, name in enumerate(_SIGNATURE_COLUMNS)
    }
    ranked = items.join(
        items.groupBy("group", "item").count(), ["group", "item"]
    ).withColumns(
        {"rest": col("size") - row_number().over(frequency_window) + 1, **signature}
    )
    numerator, denominator = threshold.as_integer_ratio()
    prefixes = materialize(ranked.filter(f"rest * {denominator} >= size * {numerator}"))

    def alias_columns(suffix: str) -> list[str]:
        return [
            "group",
            "item",
            *(
                f"{column} AS {column}_{suffix}"
                for column in ("content", "size", "rest", *_SIGNATURE_COLUMNS)
            ),
        ]

    # Salt the join to spread each item's candidates over this many tasks. One side is replicated per salt bucket.
    salt_buckets = 2 * math.isqrt(get_shuffle_partitions(bitmaps.sparkSession))
    smaller = prefixes.filter(_meets_threshold_sql("rest", "size", "size", threshold))
    smaller = smaller.selectExpr(
        *alias_columns("a"), f"explode(sequence(0, {salt_buckets - 1})) AS lane"
    )
    larger = prefixes.selectExpr(
        *alias_columns("b"), f"int(pmod(content.low, {salt_buckets})) AS lane"
    )
    hamming_distance = " + ".join(
        f"bit_count({name}_a ^ {name}_b)" for name in _SIGNATURE_COLUMNS
    )
    return (
        smaller.join(larger, ["group", "item", "lane"])
        .filter("size_a < size_b OR (size_a = size_b AND content_a < content_b)")
        .filter(
            _meets_threshold_sql("least(rest_a, rest_b)", "size_a", "size_b", threshold)
        )
        .filter(
            _meets_threshold_sql(
                f"((size_a + size_b - ({hamming_distance})) div 2)",
                "size_a",
                "size_b",
                threshold,
            )
        )
        .select("content_a", "content_b", "size_a", "size_b")
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, bitmaps: DataFrame, threshold: Fraction
) -> DataFrame:
    return (
        candidates.join(
            bitmaps.selectExpr("content AS content_a", "block", "bits AS bits_a"),
            "content_a",
        )
        .join(
            bitmaps.selectExpr("content AS content_b", "block", "bits AS bits_b"),
            ["content_b", "block"],
        )
        .groupBy(*candidates.columns)
        .agg(expr("sum(bit_count(bits_a & bits_b)) AS shared"))
        .filter(_meets_threshold_sql("shared", "size_a", "size_b", threshold))
        .selectExpr(
            "content_a",
            "content_b",
            "shared / (size_a + size_b - shared) AS similarity",
        )
    )


def _meets_threshold_sql(
    overlap: str, size_a: str, size_b: str, threshold: Fraction
) -> str:
    """Build a SQL predicate testing whether `overlap` shared items meet the threshold, in integer arithmetic."""
    numerator, denominator = threshold.as_integer_ratio()
    return (
        f"{overlap} * {numerator + denominator} >= ({size_a} + {size_b}) * {numerator}"
    )
