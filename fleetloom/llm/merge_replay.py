"""Vectorized byte-pair encoding (BPE) of a batch of words, by replaying merges in rank order.

All words are stored in one linked list of symbols. An inverted index maps each mergeable pair, keyed by
the rank of its merged token, to the positions where it occurs. Each step pops the lowest rank from the index,
applies that merge everywhere, and reindexes only the pairs adjacent to the merged symbols.
"""

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetloom.llm.batches import lengths_to_offsets, to_bytes_and_offsets

_NO_MERGE = np.iinfo(np.int32).max


@dataclass(frozen=True)
class MergeTable:
    """A BPE vocabulary where a token's id is its rank, and adjacent symbols merge if their bytes form a token."""

    tokens: pa.BinaryArray
    byte_ids: np.ndarray
    pairs: np.ndarray
    results: np.ndarray
    # Whether a token is part of a pair with a lower rank than the token itself.
    outranked: np.ndarray

    @classmethod
    def from_ranks(cls, ranks: dict[bytes, int]) -> "MergeTable":
        """Build the table from a vocabulary, which must include every single-byte token."""
        size = max(ranks.values()) + 1
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        merges = sorted(
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        # A (gap, gap) sentinel sorts last, so that binary search always returns a valid index.
        left, right, results = np.array([*merges, (size, size, _NO_MERGE)]).T
        outranked = np.zeros(size, bool)
        outranked[np.concatenate([left[results < left], right[results < right]])] = True
        return cls(
            tokens=pa.array(
                [tokens_by_rank.get(rank) for rank in range(size)], pa.binary()
            ),
            byte_ids=np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
            pairs=left << 32 | right,
            results=results.astype(np.int32),
            outranked=outranked,
        )

    @property
    def gap(self) -> int:
        """A sentinel id that never merges, used as a word separator and as a tombstone for merged symbols."""
        return len(self.tokens)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the id of the token that each pair merges into, or `_NO_MERGE`."""
        pair_keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self.pairs, pair_keys)
        return np.where(
            self.pairs[indices] == pair_keys, self.results[indices], _NO_MERGE
        )

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Encode non-empty words as token ids. A word that is already a token maps to it directly, skipping merges."""
        data, byte_offsets = to_bytes_and_offsets(words)
        word_ids = (
            pc.index_in(words.cast(pa.binary()), self.tokens).fill_null(-1).to_numpy()
        )
        symbols = np.where(
            np.repeat(word_ids >= 0, np.diff(byte_offsets)),
            np.int32(self.gap),
            self.byte_ids[data],
        )
        symbols[byte_offsets[:-1][word_ids >= 0]] = word_ids[word_ids >= 0]

        gaps = byte_offsets + np.arange(len(byte_offsets))
        symbols = _MergeState(
            self, np.insert(symbols, byte_offsets, self.gap), gaps
        ).run()
        token_positions = np.flatnonzero(symbols != self.gap)
        offsets = lengths_to_offsets(
            np.diff(np.searchsorted(token_positions, gaps))
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, symbols[token_positions].astype(np.uint32)
        )


class _MergeState:
    """Mutable merge state for a batch of words, with a gap sentinel before and after each word."""

    _INDEX_STEP = 1 << 19

    def __init__(self, table: MergeTable, symbols: np.ndarray, gaps: np.ndarray):
        self.table = table
        self.symbols = symbols
        self.gaps = gaps
        self.after = np.arange(1, len(symbols) + 1, dtype=np.int32)
        self.before = self.after - 2
        # The current merge rank of each symbol and its successor. Index entries that don't match it are stale.
        self.due = np.full(len(symbols), _NO_MERGE, np.int32)
        self.index: dict[int, list[np.ndarray]] = {}
        self.ranks: list[int] = []

    def run(self) -> np.ndarray:
        positions = np.arange(len(self.symbols) - 1, dtype=np.int32)
        for start in range(0, len(positions), self._INDEX_STEP):
            self._post(positions[start : start + self._INDEX_STEP])
        while self.ranks:
            rank = heapq.heappop(self.ranks)
            candidates = np.concatenate(self.index.pop(rank))
            candidates = np.sort(candidates[self.due[candidates] == rank])
            if len(candidates):
                self._apply(rank, candidates)
        return self.symbols

    def _post(self, positions: np.ndarray) -> None:
        """Add the pairs that start at `positions` to the inverted index."""
        ranks = self.due[positions] = self.table.merged(
            self.symbols[positions], self.symbols[self.after[positions]]
        )
        order = np.argsort(ranks)
        ranks, positions = ranks[order], positions[order]
        starts = np.flatnonzero(
            np.concatenate([[True], ranks[1:] != ranks[:-1]])[: len(ranks)]
        ).tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            if rank in self.index:
                self.index[rank].append(positions[start:end])
            elif rank != _NO_MERGE:
                self.index[rank] = [positions[start:end]]
                heapq.heappush(self.ranks, rank)

    def _apply(self, rank: int, candidates: np.ndarray) -> None:
        left = self._without_overlaps(candidates)
        if self.table.outranked[rank]:
            left = self._until_outranked(rank, left)
        right = self.after[left]
        following = self.after[right]
        self.symbols[left], self.symbols[right] = rank, self.table.gap
        self.due[left] = self.due[right] = _NO_MERGE
        self.after[left], self.before[following] = following, left

        preceding = self.before[left]
        is_unmerged = np.concatenate([[True], preceding[1:] != left[:-1]])
        affected = np.concatenate([left, preceding[is_unmerged]])
        self.due[affected] = _NO_MERGE
        self._post(np.concatenate([affected, candidates[self.due[candidates] == rank]]))

    def _without_overlaps(self, left: np.ndarray) -> np.ndarray:
        """Resolve overlapping pairs, as in "aaa", by keeping every other one from the left."""
        overlaps = self.after[left[:-1]] == left[1:]
        if not overlaps.any():
            return left
        indices = np.arange(len(left))
        run_start = np.maximum.accumulate(
            np.where(np.concatenate([[False], overlaps]), 0, indices)
        )
        return left[(indices - run_start) % 2 == 0]

    def _until_outranked(self, rank: int, left: np.ndarray) -> np.ndarray:
        """Keep each word's merges through the first that creates a lower-rank pair, which must be merged next."""
        new_ids = np.full(len(left), rank)
        follows_merge = np.concatenate(
            [[False], self.before[left[1:]] == self.after[left[:-1]]]
        )
        preceding = np.where(follows_merge, rank, self.symbols[self.before[left]])
        following = self.symbols[self.after[self.after[left]]]
        preempts = (
            np.minimum(
                self.table.merged(preceding, new_ids),
                self.table.merged(new_ids, following),
            )
            < rank
        )
        word_indices = np.searchsorted(self.gaps, left)
        last_preempted_word = np.maximum.accumulate(
            np.where(preempts, word_indices, -1)
        )
        return left[
            np.concatenate([[True], last_preempted_word[:-1] != word_indices[1:]])
        ]
