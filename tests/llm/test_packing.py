import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetloom.llm.packing import BestFitPacker, pack
from fleetloom.llm.queries import PACKING_TOKENIZER, packed_sequences
from fleetloom.llm.tokenizing import tokenize
from fleetloom.sources.tables import create_literal_df
from tests.compare import collect_rows
from tests.llm.corpus import documents, make_edge_case_rows, read_table_rows


def as_bytes(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def brute_force_best_fit(sizes: list[int], capacity: int, max_open_bins: int):
    """Yield each item's best-fit (bin, offset). Bins are kept in LRU order so that `max` breaks ties as the packer does."""
    loads, next_bin_id = {}, 0
    for size in sizes:
        bin_id = max(
            (candidate for candidate in loads if loads[candidate] + size <= capacity),
            key=loads.get,
            default=next_bin_id,
        )
        if bin_id == next_bin_id:
            next_bin_id += 1
            if len(loads) == max_open_bins and size < capacity:
                del loads[max(loads, key=loads.get)]
        offset = loads.pop(bin_id, 0)
        if offset + size < capacity:
            loads[bin_id] = offset + size
        yield bin_id, offset


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 12), max_size=80), st.integers(1, 4))
def test_bitset_packer_matches_brute_force(sizes, max_open_bins):
    assert list(map(BestFitPacker(12, max_open_bins).place, sizes)) == list(
        brute_force_best_fit(sizes, 12, max_open_bins)
    )


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_edge_case_token_ids_match_reference_tokenizer(spark, tokenizer_dir, name):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{name}")
    expected = [
        (row[0], as_bytes(tokenizer.encode(row[1] or "", add_special_tokens=False).ids))
        for row in make_edge_case_rows()
    ]
    actual = tokenize(
        documents(spark, make_edge_case_rows(), "ids"), f"{tokenizer_dir}/{name}"
    )
    assert Counter(collect_rows(actual)) == Counter(expected)


def test_packs_every_token_once_with_near_optimal_sequence_count(
    spark, medium_dir, tokenizer_dir
):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{PACKING_TOKENIZER}")
    expected = []
    for doc_id, text, _ in read_table_rows(medium_dir):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for chunk_index, start in enumerate(range(0, len(ids), 4096)):
            chunk = ids[start : start + 4096]
            expected.append(
                (doc_id, chunk_index, start, len(chunk), zlib.crc32(as_bytes(chunk)))
            )

    actual = collect_rows(packed_sequences(spark, medium_dir))
    assert sorted(row[:5] for row in actual) == sorted(expected)
    sequence_lengths = defaultdict(int)
    for *_, length, _, sequence_id, offset in sorted(actual, key=lambda row: row[-1]):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= 4096
    assert len(sequence_lengths) <= 1.02 * math.ceil(
        sum(sequence_lengths.values()) / 4096
    )


def test_packing_across_multiple_lanes_preserves_every_row(spark):
    rows = [(n, list(range(10 * n, 11 * n))) for n in range(30)] + [
        (7, [5] * 7),
        (7, [5] * 7),
        (None, [6]),
        (31, None),
    ]
    serialized_rows = [
        (doc_id, None if ids is None else as_bytes(ids), 0) for doc_id, ids in rows
    ]
    encoded = create_literal_df(
        spark, serialized_rows, "doc_id long, ids binary, piece int"
    )
    expected = Counter()
    for doc_id, ids in rows:
        ids = [*(ids or []), 1]
        expected.update(
            (doc_id, as_bytes(ids[start : start + 8]))
            for start in range(0, len(ids), 8)
        )

    actual = Counter()
    for _, ids, doc_ids, offsets in collect_rows(
        pack(encoded, 1, 8, open_bins=2, sequences_per_lane=10).sequences()
    ):
        assert len(ids) <= 4 * 8
        actual.update(
            (doc_id, ids[4 * start : 4 * end])
            for doc_id, start, end in zip(doc_ids, offsets, [*offsets[1:], 8])
        )
    assert actual == expected
