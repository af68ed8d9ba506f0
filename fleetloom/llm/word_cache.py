"""Tokenize a corpus by encoding each distinct word once and assembling texts from the cached ids.

Each task processes its own partition, so neither texts nor words are shuffled. Token ids are stored in `ids`,
a binary column of little-endian unsigned 32-bit integers that training jobs can memory-map.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

from fleetloom.llm.batches import to_binary_array, chunks, iter_chunk_slices

ID_TYPE = np.dtype("<u4")
ENCODED_SCHEMA = "doc_id long, ids binary"

# Bytes of words buffered per dictionary, and bytes of distinct words per encoder call.
_BLOCK_BYTES = 64 << 20
_ENCODE_BYTES = 2 << 20

Splitter = Callable[[pa.Array], pa.ListArray]
WordEncoder = Callable[[pa.Array], pa.ListArray]


def encode_by_word(
    batches: Iterable[pa.RecordBatch], split: Splitter, encode: WordEncoder
) -> Iterator[pa.RecordBatch]:
    """Yield batches of `doc_id` and `ids`. `split` splits texts into words, and `encode` maps words to token ids."""
    block, buffered_bytes = [], 0
    for chunk in chunks(batches, max_bytes=1 << 20):
        # Copy the document ids, since a slice would keep the whole batch of texts in memory.
        block.append((pa.concat_arrays([chunk["doc_id"]]), split(chunk["text"])))
        buffered_bytes += sum(column.nbytes for column in block[-1])
        if buffered_bytes >= _BLOCK_BYTES:
            yield from _flush_block(block, encode)
            buffered_bytes = 0
    if block:
        yield from _flush_block(block, encode)


def serialize_ids(
    id_lists: pa.ListArray, row_offsets: np.ndarray | slice = slice(None)
) -> pa.BinaryArray:
    """Serialize token id lists to bytes, concatenating the lists between consecutive `row_offsets` if given."""
    return to_binary_array(
        id_lists.values.to_numpy().astype(ID_TYPE, copy=False),
        id_lists.offsets.to_numpy()[row_offsets],
    )


def _flush_block(
    block: list[tuple[pa.Array, pa.ListArray]], encode: WordEncoder
) -> Iterator[pa.RecordBatch]:
    """Encode and clear a block. Its words are released after dictionary encoding to free memory for the encoder."""
    dict_array = (
        pa.chunked_array([words.values for _, words in block])
        .dictionary_encode()
        .combine_chunks()
    )
    doc_chunks = [(doc_ids, words.offsets.to_numpy()) for doc_ids, words in block]
    block.clear()
    pa.default_memory_pool().release_unused()

    id_chunks = [
        encode(dict_array.dictionary[row_slice])
        for row_slice in iter_chunk_slices(dict_array.dictionary, _ENCODE_BYTES)
    ]
    ids_by_word = pa.chunked_array(id_chunks, pa.list_(pa.uint32())).combine_chunks()
    chunk_start = 0
    for doc_ids, offsets in doc_chunks:
        ids = ids_by_word.take(dict_array.indices.slice(chunk_start, offsets[-1]))
        chunk_start += offsets[-1]
        yield pa.record_batch([doc_ids, serialize_ids(ids, offsets)], ["doc_id", "ids"])
