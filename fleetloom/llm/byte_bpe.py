"""Byte-level BPE encoding and decoding of a corpus, with vocabularies in the `.tiktoken` format."""

import base64
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from fleetloom.llm.batches import to_binary_array, chunks, to_bytes_and_offsets
from fleetloom.llm.expressions import text_or_empty
from fleetloom.llm.merge_replay import MergeTable
from fleetloom.llm.word_cache import ENCODED_SCHEMA, ID_TYPE, encode_by_word

# Pre-tokenization pattern of the public GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def read_ranks(path: str) -> MergeTable:
    """Read a file with one base64 token and its rank per line. The file is only needed on the submitting machine."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return MergeTable.from_ranks(
        {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
    )


def encode(
    documents: DataFrame, table: MergeTable, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Tokenize full texts, returning `doc_id` and `ids`. Each match of `pattern` is encoded independently.

    Each task collects the distinct matches in its partition and applies the merges to all of them at
    once, so there is no shuffle and runtime stays near-linear even for very long matches.

    Returns one row per input row, including duplicate rows and null `doc_id`s. Null or empty text yields no
    token ids, and no special tokens are used. When identical pairs overlap, the leftmost is merged first.
    """

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find_matches = regex.compile(pattern).findall

        def pretokenize(texts: pa.Array) -> pa.ListArray:
            return pa.array(
                [find_matches(text) for text in texts.to_pylist()],
                pa.list_(pa.string()),
            )

        return encode_by_word(batches, pretokenize, table.encode)

    texts = documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(encode_partition, ENCODED_SCHEMA)


def decode(encoded: DataFrame, table: MergeTable) -> DataFrame:
    """Decode token ids, returning `doc_id`, `ids` and the binary `decoded`. Cast `decoded` to string for the text.

    Null `ids` are treated as empty. `decoded` is null if the row contains an out-of-vocabulary id.
    """

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "ids", max_bytes=1 << 20):
            data, offsets = to_bytes_and_offsets(chunk["ids"])
            ids = data.view(ID_TYPE)
            offsets = offsets // ID_TYPE.itemsize
            tokens = table.tokens.take(pa.array(ids, mask=ids >= len(table.tokens)))
            oov_positions = np.flatnonzero(
                tokens.is_null().to_numpy(zero_copy_only=False)
            )
            token_bytes, token_offsets = to_bytes_and_offsets(tokens.fill_null(b""))
            valid_rows = pa.array(
                np.arange(len(chunk)),
                mask=np.diff(np.searchsorted(oov_positions, offsets)) > 0,
            )
            yield chunk.append_column(
                "decoded",
                to_binary_array(token_bytes, token_offsets[offsets]).take(valid_rows),
            )

    ids = encoded.select(
        col("doc_id").cast("long"), coalesce("ids", lit(b"")).alias("ids")
    )
    return ids.mapInArrow(decode_partition, f"{ENCODED_SCHEMA}, decoded binary")
