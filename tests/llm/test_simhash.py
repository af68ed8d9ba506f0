import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import col, size

from fleetloom.llm.golay import nearby_indices
from fleetloom.llm.queries import simhash_components
from fleetloom.llm.simhash import (
    drop_near_duplicates,
    lsh_keys,
    find_near_duplicates,
    build_bounded_buckets,
    with_components,
)
from fleetloom.sources.tables import create_literal_df
from tests.compare import collect_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)

MASK = 2**64 - 1


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_components(fingerprints: list[tuple], max_distance: int = 3) -> Counter:
    assignments, unvisited = Counter(), list(fingerprints)
    while unvisited:
        members = [unvisited.pop()]
        for _, fingerprint in members:
            members += [
                row
                for row in unvisited
                if ((row[1] ^ fingerprint) & MASK).bit_count() <= max_distance
            ]
            unvisited = [
                row
                for row in unvisited
                if ((row[1] ^ fingerprint) & MASK).bit_count() > max_distance
            ]
        component_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        assignments.update((*member, component_id) for member in members)
    return assignments


def test_golay_lookup_returns_one_or_six_indices(spark):
    counts = spark.range(1 << 11).groupBy(size(nearby_indices(col("id")))).count()
    assert sorted(collect_rows(counts)) == [(1, 1 + 23 + 253), (6, 1771)]


def test_fingerprints_within_hamming_distance_3_share_lsh_key(spark):
    rng = random.Random(1)
    flip_masks = [
        sum(1 << bit for bit in bits)
        for weight in (1, 2, 3)
        for bits in combinations(range(64), weight)
    ]
    pairs = [
        (signed(bits := rng.getrandbits(64)), signed(bits ^ flip_mask))
        for flip_mask in flip_masks
    ]
    pairs_df = create_literal_df(spark, pairs, "a long, b long").repartition(4)
    pairs_df = pairs_df.select(*(lsh_keys(col(x)).alias(x) for x in "ab"))
    assert all(set(a) & set(b) for a, b in collect_rows(pairs_df))


@pytest.mark.parametrize("max_distance, bucket_size", [(3, 8), (1, 256)])
def test_dense_cluster_and_long_chain_components_match_brute_force(
    spark, max_distance, bucket_size
):
    rng = random.Random(2)
    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    cluster = [
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        for _ in range(300)
    ]
    for _ in range(150):
        chain.append(chain[-1] ^ sum(1 << bit for bit in rng.sample(range(64), 3)))
    fingerprints = list(
        zip(rng.sample(range(10_000), 451), map(signed, cluster + chain))
    )
    result_df = with_components(
        create_literal_df(spark, fingerprints, "doc_id long, fingerprint long"),
        max_distance,
        bucket_size,
    )
    assert Counter(collect_rows(result_df)) == brute_force_components(
        fingerprints, max_distance
    )


def test_splits_dense_cluster_into_bounded_buckets_without_losing_close_pairs(spark):
    rng = random.Random(3)
    centre = rng.getrandbits(64)
    noisy_bits = [63, *rng.sample(range(63), 19)]
    cluster = {
        signed(centre ^ sum(1 << bit for bit in noisy_bits if rng.random() < 0.2))
        for _ in range(1500)
    }
    rows = collect_rows(
        build_bounded_buckets(
            create_literal_df(spark, list(zip(cluster)), "fingerprint long"),
            bucket_size=32,
        )
    )
    assert max(Counter(key for key, _ in rows).values()) <= 32
    bucket_keys = defaultdict(set)
    for key, fingerprint in rows:
        bucket_keys[fingerprint].add(key)
    close_pairs = [
        (a, b) for a, b in combinations(cluster, 2) if ((a ^ b) & MASK).bit_count() <= 3
    ]
    assert len(close_pairs) > 10_000 and all(
        bucket_keys[a] & bucket_keys[b] for a, b in close_pairs
    )


def test_edge_case_components_match_brute_force(spark):
    fingerprints = [
        (doc_id, signed(reference_fingerprint(text)))
        for doc_id, text, _ in make_edge_case_rows()
    ]
    result_df = find_near_duplicates(
        documents(spark, make_edge_case_rows(), "fingerprint", "component_id")
    )
    assert Counter(collect_rows(result_df)) == brute_force_components(fingerprints)


def test_keeps_one_row_per_component_with_duplicate_or_null_ids(spark):
    unique_rows = [
        (doc_id, generate_text(seed), "en")
        for seed, doc_id in enumerate([1, 1, 2, None, None])
    ]
    duplicates = [
        (2, generate_text(0).lower(), "en"),
        (None, generate_text(1), "en"),
        unique_rows[2],
        unique_rows[3],
    ]
    corpus = documents(
        spark, unique_rows + duplicates, "text_hash", "least", "document"
    )
    deduplicated_df = drop_near_duplicates(corpus)
    assert deduplicated_df.dtypes == corpus.dtypes
    assert Counter(row[:3] for row in collect_rows(deduplicated_df)) == Counter(
        unique_rows
    )


def test_query_components_match_brute_force(spark, small_dir):
    expected = brute_force_components(
        [(n, reference_fingerprint(text)) for n, text, _ in read_table_rows(small_dir)]
    )
    results = collect_rows(simhash_components(spark, small_dir))
    assert sorted(results) == sorted(
        (doc_id, f"{bits:016x}", component_id)
        for doc_id, bits, component_id in expected
    )


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="up to 3 bits"):
        with_components(
            create_literal_df(spark, [], "doc_id long, fingerprint long"),
            max_distance=4,
        )
