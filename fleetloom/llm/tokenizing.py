"""Encode a corpus as token ids using a Hugging Face `tokenizers` file."""

import os
import string
from collections.abc import Iterable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from fleetloom.llm.batches import (
    build_byte_mask,
    chunks,
    iter_chunk_slices,
    split_words,
)
from fleetloom.llm.expressions import text_or_empty
from fleetloom.llm.word_cache import ENCODED_SCHEMA, serialize_ids, encode_by_word

_ID_LIST_TYPE = pa.list_(pa.uint32())
# Limit the bytes per call, since `tokenizers` uses about 100 times its input size in memory.
_LIBRARY_BYTES = 128 << 10
_PROBE_TEXT = "It's a Word,  été\tand\r\nMORE 12.5 " + " ".join(
    f"Ab{mark}cd{mark}{mark}" for mark in string.punctuation
)


def tokenize(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return `doc_id` and token `ids`, without truncation or added special tokens. Null texts get empty `ids`.

    If a probe text shows that the tokenizer ignores case and whitespace and splits letters from punctuation,
    each task encodes only its distinct words, which is much faster. Otherwise, full texts are encoded.
    The tokenizer file only needs to exist on the driver.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    use_word_cache = _Encoder(tokenizer_json).agrees_by_word()

    def encode_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = _Encoder(tokenizer_json)
        return encoder.by_word(batches) if use_word_cache else encoder.by_text(batches)

    texts = documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(encode_texts, ENCODED_SCHEMA)


class _Encoder:
    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.splits = build_byte_mask(string.ascii_letters)[:, None] & build_byte_mask(
            string.punctuation
        )
        for added_token in self.tokenizer.get_added_tokens_decoder().values():
            token_bytes = list(added_token.content.encode())
            self.splits[token_bytes[:-1], token_bytes[1:]] = False

    def agrees_by_word(self) -> bool:
        probe = [pa.record_batch({"doc_id": [0], "text": [_PROBE_TEXT]})]
        return list(self.by_word(probe)) == list(self.by_text(probe))

    def by_text(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            yield pa.record_batch(
                [chunk["doc_id"], serialize_ids(self._encode(chunk["text"]))],
                ["doc_id", "ids"],
            )

    def by_word(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return encode_by_word(
            batches, lambda texts: split_words(texts, self.splits), self._encode_words
        )

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        id_chunks = []
        for row_slice in iter_chunk_slices(texts, _LIBRARY_BYTES):
            encodings = self.tokenizer.encode_batch_fast(
                texts[row_slice].to_pylist(), add_special_tokens=False
            )
            id_chunks.append(
                pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)
            )
        return pa.chunked_array(id_chunks, _ID_LIST_TYPE).combine_chunks()

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words. Alphabetic ASCII words only need lowercasing, so they skip the normalizer and pre-tokenizer."""
        words = words.cast(pa.string())
        is_alpha = pc.ascii_is_alpha(words)
        alpha_words = pc.ascii_lower(words.filter(is_alpha)).dictionary_encode()
        tokens = map(self.tokenizer.model.tokenize, alpha_words.dictionary.to_pylist())
        alpha_ids = pa.array(
            (tuple([token.id for token in word_tokens]) for word_tokens in tokens),
            _ID_LIST_TYPE,
        )
        other_then_alpha_ids = [
            self._encode(words.filter(pc.invert(is_alpha))),
            alpha_ids.take(alpha_words.indices),
        ]
        return pa.concat_arrays(other_then_alpha_ids).take(
            pc.sort_indices(pc.sort_indices(is_alpha))
        )
