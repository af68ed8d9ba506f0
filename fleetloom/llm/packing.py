"""Pack tokenized documents into training sequences using bounded-space online best-fit bin packing.

Only documents longer than a sequence are split. The pieces are hash-partitioned into bounded-size groups
(the `lane` column), which are packed in parallel; the token ids are written once and excluded from that shuffle.
"""

import math
from collections import defaultdict
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, expr, lit, pmod, xxhash64

from fleetloom.llm.word_cache import ID_TYPE
from fleetloom.sources.scratch import materialize

SEQUENCE_LENGTH = 4096
MAX_OPEN_BINS = 256
# Every group ends with a few partially filled sequences, so groups should be large enough to amortize the waste.
SEQUENCES_PER_GROUP = 1024


class BestFitPacker:
    """Best-fit bin packer that keeps at most `open_bins` bins open.

    Bit f of a bitset is set if some open bin has exactly f units free. The best fit for an item is the
    lowest set bit at or above its size. The lowest set bit overall is the fullest bin, which is closed
    when another is needed (Csirik and Johnson, "Bounded Space On-Line Bin Packing: Best Is Better
    than First", 2001).
    """

    def __init__(self, capacity: int, open_bins: int):
        self._capacity = capacity
        self._max_open = open_bins
        self._free_spaces = 0
        self._bins_by_space: dict[int, list[int]] = defaultdict(list)
        self._open = self._opened = 0

    def place(self, size: int) -> tuple[int, int]:
        """Assign an item to a bin and return the bin id and the item's offset within it."""
        free_space = self._least_space(size)
        if free_space:
            bin_id = self._take(free_space)
        else:
            if self._open == self._max_open and size < self._capacity:
                self._take(self._least_space(1))
            bin_id, free_space = self._opened, self._capacity
            self._opened += 1
        if free_space > size:
            self._bins_by_space[free_space - size].append(bin_id)
            self._free_spaces |= 1 << free_space - size
            self._open += 1
        return bin_id, self._capacity - free_space

    def _least_space(self, size: int) -> int | None:
        candidates = self._free_spaces >> size
        return (
            size + (candidates & -candidates).bit_length() - 1 if candidates else None
        )

    def _take(self, free_space: int) -> int:
        bins = self._bins_by_space[free_space]
        if len(bins) == 1:
            self._free_spaces ^= 1 << free_space
        self._open -= 1
        return bins.pop(0)


@dataclass(frozen=True)
class PackingResult:
    """Document pieces and their sequence assignments, with `piece_key` as the join key.

    `pieces` has `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and `ids`.
    `placements` has `sequence_id` and `offset`, the piece's token offset in that sequence.
    """

    pieces: DataFrame
    placements: DataFrame

    def sequences(self) -> DataFrame:
        """Return each `sequence_id` with its `ids`, plus its pieces' `doc_ids` and `offsets` for attention masks."""
        grouped = self.pieces.join(self.placements, "piece_key").groupBy("sequence_id")
        ordered = grouped.agg(
            expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS parts")
        )
        return ordered.selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (ids, more) -> concat(ids, more)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )


def pack(
    encoded: DataFrame,
    eos_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    open_bins: int = MAX_OPEN_BINS,
    sequences_per_lane: int = SEQUENCES_PER_GROUP,
) -> PackingResult:
    """Pack the `ids` of every document, followed by `eos_id`, into sequences of at most `sequence_length` tokens.

    Every input row is packed, including duplicates and rows with a null `doc_id`. Null or empty ids produce
    a piece containing only `eos_id`, and empty input produces no sequences. Each group is packed in `doc_id`
    order, and ties go to the sequence that has had that amount of free space the longest.
    """
    pieces = materialize(
        _split_documents(encoded, eos_id, sequence_length), compression="zstd"
    )
    total_tokens = pieces.agg(F.sum("length")).first()[0] or 0
    num_groups = max(1, math.ceil(total_tokens / sequence_length / sequences_per_lane))

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("doc_id", "ascending"), ("piece_key", "ascending")])
        bin_ids, offsets = zip(
            *map(
                BestFitPacker(sequence_length, open_bins).place,
                group["length"].to_pylist(),
            )
        )
        group_id = group["lane"][0].as_py()
        sequence_ids = [bin_id * num_groups + group_id for bin_id in bin_ids]
        return pa.table(
            {
                "piece_key": group["piece_key"],
                "sequence_id": sequence_ids,
                "offset": offsets,
            }
        )

    keyed = pieces.select(
        "piece_key",
        "doc_id",
        "length",
        pmod(xxhash64("piece_key"), lit(num_groups)).alias("lane"),
    )
    placements = keyed.groupBy("lane").applyInArrow(
        pack_group, "piece_key long, sequence_id long, offset long"
    )
    return PackingResult(pieces, placements)


def _split_documents(
    encoded: DataFrame, eos_id: int, sequence_length: int
) -> DataFrame:
    """Split each document into pieces. `piece_key` is nondeterministic until the result is materialized."""
    id_bytes = ID_TYPE.itemsize
    piece_bytes = sequence_length * id_bytes
    with_eos = concat(
        coalesce("ids", lit(b"")), lit(eos_id.to_bytes(id_bytes, "little"))
    )
    slices = f"transform(sequence(1, length(ids), {piece_bytes}), first -> substring(ids, first, {piece_bytes}))"
    pieces = encoded.select("doc_id", with_eos.alias("ids")).selectExpr(
        "doc_id", f"posexplode({slices}) AS (piece, ids)"
    )
    return pieces.selectExpr(
        "monotonically_increasing_id() AS piece_key",
        "doc_id",
        "piece",
        f"piece * {sequence_length}L AS start",
        f"length(ids) div {id_bytes} AS length",
        "ids",
    )
