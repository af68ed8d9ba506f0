"""Near-duplicate detection with SimHash fingerprints and Golay-code locality-sensitive hashing (LSH).

A fingerprint is split into two halves of three blocks each, and a segment is a half with one block removed.
If two fingerprints are within Hamming distance 3, one half contains at most one differing bit. So for some
block, the segments match exactly in one half and differ by at most two bits in the other, where the Golay
code maps both to a common index. An LSH key concatenates the exact segment and that index, 33 bits in total.
Each fingerprint gets about 32 keys, with no false negatives and few collisions between unrelated fingerprints.

Pairwise comparison only runs on buckets of bounded size. Heavily duplicated texts produce oversized buckets,
which are split using the same pigeonhole principle: when a bucket's varying bits are divided into four groups,
near duplicates match on at least one. This repeats until every bucket fits, again with no false negatives.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_or,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    isnull,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from fleetloom.llm.expressions import let, text_or_empty
from fleetloom.llm.golay import INDEX_BITS, WORD_BITS, nearby_indices
from fleetloom.llm.selection import semi_join_documents, text_hash, anti_join_documents
from fleetloom.operators.components import (
    find_component_roots,
    to_star_edges,
    rebatch_by_key,
)
from fleetloom.operators.skew import MIN_HOT_ROWS, join_salted
from fleetloom.session import get_shuffle_partitions
from fleetloom.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
# Buckets with more distinct fingerprints than this are oversized and get split.
BUCKET_SIZE = 1024

_SEED = 42
_HALF_BITS = 32
_BLOCKS = ((0, 11), (11, 22), (22, 32))


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: a bitwise majority vote over the XXH64 of all shingles, including repeats.

    Only A-Z are lowercased. A text shorter than `shingle_words` is one shingle, and a text with no words returns 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    votes = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(votes > len(hashes) // 2).view(np.int64).item()


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group near duplicates into connected components, returning `doc_id`, `fingerprint` and `component_id`.

    Documents within Hamming distance `max_distance` are connected. `component_id` is the smallest `doc_id`
    in the component, and is null only if all of its ids are null.

    Returns one row per input row, fingerprinted on the full text. Null, empty and blank texts get
    fingerprint 0, which is matched like any other. Duplicate rows belong to the same component.
    """
    return with_components(
        _compute_fingerprints(documents, shingle_words), max_distance
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id (nulls last) in each component, preserving all columns.

    Ties are broken by the smallest text hash, and exact duplicates are reduced to one row. Documents in
    different components are never deduplicated against each other, even if they share an id.
    """
    fingerprints = _compute_fingerprints(documents, shingle_words, text_hash())
    rank = struct(isnull("doc_id").alias("has_no_id"), "doc_id", "text_hash")
    ranked = _with_component_min(
        fingerprints, rank, max_distance, BUCKET_SIZE
    ).withColumn("stays", col("least") == rank)
    duplicates = materialize(
        ranked.groupBy("doc_id", "text_hash", "stays")
        .count()
        .filter("NOT stays OR count > 1")
    )
    unique_docs = anti_join_documents(documents, duplicates)
    repeated_survivors = duplicates.filter("stays")
    if repeated_survivors.isEmpty():
        return unique_docs
    return unique_docs.union(
        semi_join_documents(documents, repeated_survivors).dropDuplicates(
            ["doc_id", "text"]
        )
    )


def with_components(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Add `component_id` to materialized `doc_id` and `fingerprint` rows, searching each distinct fingerprint once."""
    labeled = _with_component_min(
        fingerprints, col("doc_id"), max_distance, bucket_size
    )
    return labeled.selectExpr("doc_id", "fingerprint", "least AS component_id")


def lsh_keys(fingerprints: Column) -> Column:
    """Return each fingerprint's LSH keys. Fingerprints within Hamming distance 3 share at least one key."""
    halves = (
        shiftrightunsigned(fingerprints, _HALF_BITS),
        fingerprints.bitwiseAND((1 << _HALF_BITS) - 1),
    )
    tables = [
        (exact, fuzzy, block)
        for exact, fuzzy in (halves, halves[::-1])
        for block in _BLOCKS
    ]

    def build_table_keys(
        table_id: int, exact: Column, fuzzy: Column, block: tuple[int, int]
    ) -> Column:
        prefix = shiftleft(
            _segment(exact, *block) + (table_id << WORD_BITS), INDEX_BITS
        )
        return transform(
            let(_segment(fuzzy, *block), nearby_indices), lambda index: prefix + index
        )

    return concat(
        *(build_table_keys(table_id, *table) for table_id, table in enumerate(tables))
    )


def build_bounded_buckets(
    distinct_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return `key` and `fingerprint` rows, at most `bucket_size` per key. Every near-duplicate pair shares a key."""
    if bucket_size < 1 << max_distance:
        raise ValueError(
            f"buckets can't be made smaller than {1 << max_distance} fingerprints"
        )
    # Each row explodes into about 30, so fix the partition count to prevent coalescing based on the input size.
    keyed = distinct_df.select("fingerprint").repartition(
        get_shuffle_partitions(distinct_df.sparkSession), "fingerprint"
    )
    keyed = keyed.select(
        explode(lsh_keys(col("fingerprint"))).alias("key"), "fingerprint"
    )
    # The first split treats all bits as varying, so a fingerprint's oversized buckets all map to the same few keys.
    varying_bits, levels = lit(-1).cast("long"), []
    while True:
        bucketed, has_oversized = _with_bucket(
            keyed, varying_bits, max_distance + 1, bucket_size
        )
        if not has_oversized:
            return reduce(lambda acc, level: acc.union(level), levels, bucketed).drop(
                "masks"
            )
        bucketed = materialize(bucketed)
        levels.append(bucketed.filter("masks IS NULL"))
        masked = bucketed.select("fingerprint", explode("masks").alias("mask"))
        keyed = materialize(
            masked.selectExpr(
                "xxhash64(mask, fingerprint & mask) AS key", "fingerprint"
            ).distinct()
        )
        varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))


def _segment(half: Column, start: int, end: int) -> Column:
    """Remove the bits in [`start`, `end`) from a fingerprint half."""
    return shiftleft(shiftright(half, end), start) + half.bitwiseAND((1 << start) - 1)


def _compute_fingerprints(
    documents: DataFrame, shingle_words: int, *extra_cols: Column
) -> DataFrame:
    """Return a materialized DataFrame of `doc_id`, `extra_cols` and `fingerprint`."""

    def fingerprint_texts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = [
                fingerprint(text.as_py(), shingle_words) for text in batch["text"]
            ]
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(fingerprints, pa.int64())
            )

    texts = documents.select(
        col("doc_id").cast("long"),
        *extra_cols,
        text_or_empty().cast("binary").alias("text"),
    )
    return materialize(
        texts.mapInArrow(
            fingerprint_texts, texts.drop("text").schema.add("fingerprint", "long")
        )
    )


def _with_component_min(
    fingerprints: DataFrame, rank: Column, max_distance: int, bucket_size: int
) -> DataFrame:
    """Add `least`, the minimum `rank` in each row's connected component."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"the keys find all links only up to {MAX_DISTANCE} bits, not {max_distance}"
        )
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(rank).alias("rank"))
    )
    roots = find_component_roots(
        _build_edges(nodes, max_distance, bucket_size)
    ).withColumnRenamed("node", "fingerprint")
    labeled = nodes.join(roots, "fingerprint", "left").withColumn(
        "component", coalesce("component", "fingerprint")
    )
    labeled = materialize(labeled)
    min_ranks = materialize(
        labeled.groupBy("component").agg(F.min("rank").alias("least"))
    )
    rank_lookup = materialize(
        join_salted(labeled, min_ranks, ["component"]).select("fingerprint", "least")
    )
    return join_salted(fingerprints, rank_lookup, ["fingerprint"])


def _build_edges(
    distinct_df: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Build edges with the same connectivity as all near-duplicate pairs, at most one edge per compared row."""
    buckets = build_bounded_buckets(distinct_df, max_distance, bucket_size)

    def verify_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "key"):
            pairs = _find_close_pairs(
                batch["key"].to_numpy(), batch["fingerprint"].to_numpy(), max_distance
            )
            yield pa.record_batch(list(to_star_edges(*pairs)), ["src", "dst"])

    return materialize(
        buckets.repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(verify_candidates, "src long, dst long")
    )


def _with_bucket(
    keyed: DataFrame, varying_bits: Column, num_masks: int, bucket_size: int
) -> tuple[DataFrame, bool]:
    """Return the rows of non-singleton buckets, and whether any bucket is oversized.

    Rows in oversized buckets get `masks`. The bucket's `varying_bits` are divided evenly among `num_masks`
    masks, each of which also includes all constant bits.
    """
    bits_sql = "filter(transform(sequence(0, 63), place -> shiftleft(1L, place)), bit -> (varying & bit) != 0)"
    mask_sql = f"aggregate(filter({bits_sql}, (bit, nth) -> nth % {num_masks} = part), ~varying, (mask, bit) -> mask | bit)"
    masks_sql = f"if(size > {bucket_size}, transform(sequence(0, {num_masks - 1}), part -> {mask_sql}), NULL) AS masks"
    buckets = (
        keyed.groupBy("key")
        .agg(count("*").alias("size"), varying_bits.alias("varying"))
        .filter("size > 1")
    )
    buckets = materialize(buckets.selectExpr("key", "size", masks_sql))

    oversized = buckets.filter(col("size") > bucket_size).select(
        xxhash64("key"), "size"
    )
    largest = oversized.orderBy(desc("size")).take(
        2 * get_shuffle_partitions(keyed.sparkSession)
    )
    hot_hashes = [key_hash for key_hash, size in largest if size > MIN_HOT_ROWS]
    return join_salted(
        keyed,
        buckets.drop("size"),
        ["key"],
        hot=hot_hashes,
        salt=xxhash64("fingerprint"),
    ), bool(largest)


def _find_close_pairs(
    keys: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return fingerprint pairs that share a key and are within Hamming distance `max_distance`.

    `keys` must be sorted. Each pass compares every row with the row `offset` positions ahead in its bucket.
    """
    bucket_ends = np.searchsorted(keys, keys, side="right")
    rows = np.arange(len(keys))
    offset = 1
    pairs = [np.empty((2, 0), np.int64)]
    while len(rows := rows[rows + offset < bucket_ends[rows]]):
        matches = rows[
            np.bitwise_count(
                (fingerprints[rows] ^ fingerprints[rows + offset]).view(np.uint64)
            )
            <= max_distance
        ]
        pairs.append(np.stack([fingerprints[matches], fingerprints[matches + offset]]))
        offset += 1
    return tuple(np.concatenate(pairs, axis=1))
