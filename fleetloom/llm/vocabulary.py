"""Build the n-gram model's closed vocabulary and encode texts as trigrams of token ids.

A token is a run of letters and digits, or a run of ASCII punctuation. Case is preserved because all-caps text
signals low quality. The vocabulary contains every token that occurs more than once in the training data.
Out-of-vocabulary tokens map to a word shape: a length class plus the character classes of the first and last byte.
In a run of identical tokens, the third and later ones map to `STUTTER`, which is excluded from training.
Otherwise the model would score "the the the the" as highly predictable text.
"""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from fleetloom.llm.batches import (
    CHUNK_BYTES,
    build_byte_mask,
    chunks,
    to_bytes_and_offsets,
    iter_chunk_slices,
    split_words,
)
from fleetloom.sources.scratch import materialize

_IS_PUNCTUATION = build_byte_mask(string.punctuation)
_SPLITS = _IS_PUNCTUATION[:, None] != _IS_PUNCTUATION
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.punctuation,
)
_BYTE_TO_CHAR_CLASS = np.select(
    [build_byte_mask(chars) for chars in _CHAR_CLASSES],
    range(len(_CHAR_CLASSES)),
    len(_CHAR_CLASSES),
).astype(np.int32)
_SHAPES = (len(_CHAR_CLASSES) + 1, len(_CHAR_CLASSES) + 1, 4)
_BYTES_PER_LENGTH_CLASS = 6

BOUNDARY, STUTTER, _FIRST_SHAPE = 0, 1, 2
FIRST_WORD_ID = _FIRST_SHAPE + int(np.prod(_SHAPES))


@dataclass(frozen=True)
class Vocabulary:
    """The in-vocabulary tokens (`words`) and the number of distinct out-of-vocabulary training tokens (`others`)."""

    words: pa.Array
    others: int

    @property
    def size(self) -> int:
        return FIRST_WORD_ID + len(self.words)

    def token_ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's id and the index of its source text in `texts`."""
        token_lists = split_words(texts, _SPLITS)
        tokens = token_lists.values
        text_indices = token_lists.value_parent_indices().to_numpy()
        data, offsets = to_bytes_and_offsets(tokens)
        length_class = np.minimum(
            (np.diff(offsets) - 1) // _BYTES_PER_LENGTH_CLASS, _SHAPES[2] - 1
        )
        class_pair = (
            _BYTE_TO_CHAR_CLASS[data[offsets[:-1]]] * _SHAPES[1]
            + _BYTE_TO_CHAR_CLASS[data[offsets[1:] - 1]]
        )
        word_indices = self._places(tokens)
        ids = np.where(
            word_indices >= 0,
            FIRST_WORD_ID + word_indices,
            _FIRST_SHAPE + class_pair * _SHAPES[2] + length_class,
        )
        is_repeat = pc.equal(tokens[1:], tokens[:-1]).to_numpy(zero_copy_only=False) & (
            text_indices[1:] == text_indices[:-1]
        )
        ids[2:][is_repeat[1:] & is_repeat[:-1]] = STUTTER
        return ids, text_indices

    @cached_property
    def _index(self) -> tuple[np.ndarray, np.ndarray]:
        """The sorted word hashes and their corresponding indices in `words`."""
        hashes = _hash_tokens(self.words)
        order = np.argsort(hashes)
        return hashes[order], order

    def _places(self, tokens: pa.Array) -> np.ndarray:
        """Return each token's index in `words`, or -1 if it is missing. Tokens are compared by 64-bit hash."""
        if not len(self.words):
            return np.full(len(tokens), -1)
        (hashes, word_indices), encoded = self._index, tokens.dictionary_encode()
        query_hashes, inverse = np.unique(
            _hash_tokens(encoded.dictionary), return_inverse=True
        )
        positions = np.minimum(np.searchsorted(hashes, query_hashes), len(hashes) - 1)
        return np.where(hashes[positions] == query_hashes, word_indices[positions], -1)[
            inverse
        ][encoded.indices.to_numpy()]


def trigrams(
    ids: np.ndarray, text_indices: np.ndarray, num_texts: int
) -> list[np.ndarray]:
    """Return each trigram's three token ids and text index. Texts are padded with two `BOUNDARY` tokens per side."""
    padded = np.full(len(ids) + 2 * num_texts + 2, BOUNDARY, np.int64)
    padded[np.arange(len(ids)) + 2 * text_indices + 2] = ids
    return [
        padded[:-2],
        padded[1:-1],
        padded[2:],
        np.repeat(
            np.arange(num_texts), np.bincount(text_indices, minlength=num_texts) + 2
        ),
    ]


def is_prediction(second: np.ndarray, third: np.ndarray) -> np.ndarray:
    """Return whether each trigram predicts a token or the end of its text, rather than trailing padding."""
    return (second != BOUNDARY) | (third != BOUNDARY)


def learn_vocabulary(texts: DataFrame, max_words: int | None = None) -> Vocabulary:
    """Build a vocabulary of the repeated tokens in `text`, most frequent first, optionally capped at `max_words`.

    Tokens that occur once are excluded so that the word shapes get training data.
    """

    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, max_bytes=16 << 20):
            chunk_counts = pc.value_counts(split_words(chunk["text"], _SPLITS).values)
            yield pa.record_batch(chunk_counts.flatten(), ["token", "uses"])

    counts = texts.mapInArrow(count_tokens, "token binary, uses long")
    counts = materialize(counts.groupBy("token").agg(F.sum("uses").alias("uses")))
    repeated = counts.filter("uses > 1").orderBy(desc("uses"), "token").select("token")
    tokens = (repeated if max_words is None else repeated.limit(max_words)).toArrow()[
        "token"
    ]
    return Vocabulary(
        tokens.cast(pa.large_binary()).combine_chunks(), counts.count() - len(tokens)
    )


def _hash_tokens(tokens: pa.Array) -> np.ndarray:
    values = (
        token
        for row_slice in iter_chunk_slices(tokens, CHUNK_BYTES, row_bytes=64)
        for token in tokens[row_slice].to_pylist()
    )
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(tokens))
