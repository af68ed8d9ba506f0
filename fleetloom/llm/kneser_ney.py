"""A trigram language model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

Counts are sharded by an n-gram's first two tokens and never collected to the driver; only the vocabulary
and per-token statistics are broadcast. To score documents, their trigrams are shuffled to the shards and
joined with the counts there. A trigram is encoded as two integers, a key for its first two tokens and the id
of its third, so that the key width doesn't limit the vocabulary size.

Each trigram needs a lookup on only one shard, because a log-probability decomposes into per-n-gram terms
(Heafield, Koehn and Lavie, 2012): the unigram probability, the backoff weights of the two contexts, and
the gains of an observed bigram and trigram over backing off. The term for a trigram's suffix bigram is
added by the next trigram, which has that bigram as its prefix and so is routed to its shard.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    explode,
    expr,
    lit,
    nullif,
    octet_length,
    pmod,
    sequence,
    try_divide,
    xxhash64,
)

from fleetloom.llm.batches import chunks, aggregate_counts
from fleetloom.llm.blocks import (
    BLOCK_SCHEMA,
    Columns,
    to_record_batch,
    map_shards,
    partition_by_shard,
    pack,
    read_blocks,
    sum_by_key,
)
from fleetloom.llm.expressions import nested_literal, text_or_empty
from fleetloom.llm.vocabulary import (
    FIRST_WORD_ID,
    STUTTER,
    Vocabulary,
    is_prediction,
    learn_vocabulary,
    trigrams,
)
from fleetloom.session import get_shuffle_partitions, with_settings
from fleetloom.sources.scratch import materialize

# Discounts for counts of 1, 2 and 3+, used when there is too little text to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Trigrams take more space than their source text, so scoring runs in several passes to limit disk usage.
SCORING_PASSES = 4

_BIGRAMS, _TRIGRAMS, _REQUESTS, _SUMS = range(4)
_TRAINING_BYTES_PER_SHARD = 8 << 20
_CHUNK_BYTES = 6 << 20
_MAX_CHUNK_ROWS = 1 << 15
# Costs are summed as fixed-point integers, so that the result doesn't depend on summation order.
_FIXED_POINT_SCALE = 1024
_NULL_ID = -(1 << 63)
_PROBE_FRACTION = 0.01
_MIN_REQUESTS_PER_SALT = 1 << 20
# Each training step and scoring pass is materialized, so its shuffle files can be deleted before the next one runs.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class _ShardLayout:
    """Key encoding and shard assignment for n-grams."""

    shared_vocabulary: Broadcast
    shards: int

    @property
    def vocabulary(self) -> Vocabulary:
        return self.shared_vocabulary.value

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        """Map keys to shards using Fibonacci hashing."""
        return (
            keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
        ).view(np.int64) % self.shards

    def shard_of_bigram(self, bigrams: np.ndarray) -> np.ndarray:
        first, second = np.divmod(bigrams, self.vocabulary.size)
        return (self.shard_of(first) + second) % self.shards

    def pack(self, bigrams: np.ndarray, *other_columns: np.ndarray) -> bytes:
        """Serialize a shard's sorted bigrams and other columns, omitting the second token's shard-derivable part."""
        first, second = np.divmod(bigrams, self.vocabulary.size)
        return pack(
            first,
            second // self.shards,
            self.shard_of_bigram(bigrams[:1]),
            *other_columns,
        )

    def restore(self, columns: Columns) -> Columns:
        """Reconstruct the columns passed to `pack` from a block's decoded columns."""
        first, quotient, shard, *other_columns = columns
        second = quotient * self.shards + (shard - self.shard_of(first)) % self.shards
        return [first * self.vocabulary.size + second, *other_columns]

    def postings(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield each chunk's document ids and its distinct (trigram, row) pairs with counts, sorted by trigram."""
        for chunk in chunks(
            batches, max_bytes=_CHUNK_BYTES, row_bytes=_CHUNK_BYTES // _MAX_CHUNK_ROWS
        ):
            first, second, third, rows = trigrams(
                *self.vocabulary.token_ids(chunk["text"]), len(chunk)
            )
            pairs = (
                first * self.vocabulary.size + second,
                third * len(chunk) + rows,
                np.ones_like(rows),
            )
            prefixes, word_row_keys, counts = sum_by_key([pairs], 3, key_width=2)
            del first, second, third, rows, pairs
            yield chunk["doc_id"].to_numpy(), prefixes, *np.divmod(
                word_row_keys, len(chunk)
            ), counts


@dataclass(frozen=True)
class _SmoothingParams:
    """Parameters broadcast to every shard: discounts indexed by count, and per-token statistics."""

    bigram_discounts: np.ndarray
    trigram_discounts: np.ndarray
    unigram: np.ndarray
    context_total: np.ndarray
    backoff: np.ndarray
    # A word shape represents many tokens, so its probability is split evenly among all out-of-vocabulary tokens.
    spelling_cost: float

    def bigram_parts(
        self, bigrams: np.ndarray, continuations: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the discounted term and the backoff term that sum to an observed bigram's probability."""
        context, word = np.divmod(bigrams, len(self.unigram))
        discounted = (
            continuations - self.bigram_discounts[np.minimum(continuations, 3)]
        ) / self.context_total[context]
        return discounted, self.backoff[context] * self.unigram[word]


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model whose counts are materialized in the shared scratch directory."""

    layout: _ShardLayout
    smoothing: Broadcast
    counts: DataFrame

    def score(self, documents: DataFrame, passes: int = SCORING_PASSES) -> DataFrame:
        """Return `doc_id`, `n_tokens` (including end of text) and `log_perplexity`, the mean token cost in nats.

        The result has one row per id, so rows that share an id, including null, are scored together. A text
        without tokens, such as a null text, has a null `log_perplexity`.

        Each of the `passes` scans the documents and scores one hash bucket of them. More passes reduce peak
        disk usage, but shuffle the counts more often. The number of passes doesn't affect the scores.
        """
        doc_id = coalesce(F.col("doc_id").cast("long"), lit(_NULL_ID))
        texts = documents.select(doc_id.alias("doc_id"), text_or_empty().alias("text"))
        num_salts = _lanes(texts, self.layout)
        bucket = pmod(xxhash64("doc_id", octet_length("text")), lit(passes))
        with with_settings(documents.sparkSession, _SHUFFLE_CLEANUP_CONF):
            pass_results = [
                materialize(self._costs(texts.filter(bucket == i), num_salts))
                for i in range(passes)
            ]
        costs = reduce(DataFrame.union, pass_results)
        return costs.groupBy(
            nullif(F.col("doc_id"), lit(_NULL_ID)).alias("doc_id")
        ).agg(
            F.sum("n_tokens").alias("n_tokens"),
            try_divide(F.sum("cost") / _FIXED_POINT_SCALE, F.sum("n_tokens")).alias(
                "log_perplexity"
            ),
        )

    def _costs(self, texts: DataFrame, num_salts: np.ndarray) -> DataFrame:
        """Return partial sums of `cost` and `n_tokens`, to be aggregated by `doc_id`."""
        layout, smoothing = self.layout, self.smoothing
        requests = texts.mapInArrow(
            lambda batches: _build_lookup_requests(batches, layout, num_salts),
            BLOCK_SCHEMA,
        )
        salt = explode(
            sequence(
                lit(0),
                nested_literal(num_salts.tolist(), "array<int>")[F.col("shard")] - 1,
            )
        )
        counts = self.counts.withColumn("lane", salt).withColumn(
            "shard", expr(f"shard + lane * {layout.shards}L")
        )
        combined = counts.drop("lane").union(requests)
        partial_costs = map_shards(
            combined,
            lambda blocks: _join_counts(blocks, layout, smoothing.value),
            BLOCK_SCHEMA,
        )
        return map_shards(
            partial_costs, _sum_document_costs, "doc_id long, cost long, n_tokens long"
        )


def train(documents: DataFrame, vocabulary_words: int | None = None) -> KneserNeyModel:
    """Train a model on all trigrams, without pruning. An empty corpus gives a uniform distribution over tokens.

    The vocabulary includes every token that occurs more than once, unless `vocabulary_words` caps its size.
    """
    texts = documents.select(text_or_empty().alias("text"))
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_shards = max(
        get_shuffle_partitions(documents.sparkSession),
        total_bytes // _TRAINING_BYTES_PER_SHARD,
    )
    broadcast = documents.sparkSession.sparkContext.broadcast
    with with_settings(documents.sparkSession, _SHUFFLE_CLEANUP_CONF):
        layout = _ShardLayout(
            broadcast(learn_vocabulary(texts, vocabulary_words)), num_shards
        )
        partials = texts.mapInArrow(
            lambda batches: _count_trigrams(batches, layout), BLOCK_SCHEMA
        )
        counts = materialize(
            map_shards(
                partials,
                lambda blocks: _count_continuations(blocks, layout),
                BLOCK_SCHEMA,
            )
        )
    return KneserNeyModel(
        layout, broadcast(_estimate_smoothing(counts, layout)), counts
    )


def discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Estimate discounts for counts of 0, 1, 2 and 3+ from the number of n-grams with each count from 1 to 4."""
    if counts_of_counts.all():
        n, k = counts_of_counts, np.arange(1, 4)
        estimate = k - (k + 1) * n[0] / (n[0] + 2 * n[1]) * n[1:] / n[:-1]
        if (estimate > 0).all():
            return np.array([0, *estimate])
    return np.array([0, *FALLBACK_DISCOUNTS])


def _count_trigrams(
    batches: Iterable[pa.RecordBatch], layout: _ShardLayout
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's trigram counts, partitioned by suffix bigram."""
    vocabulary = layout.vocabulary
    for chunk in chunks(batches, max_bytes=_CHUNK_BYTES):
        ids, rows = vocabulary.token_ids(chunk["text"])
        first, second, third, _ = trigrams(
            ids[ids != STUTTER], rows[ids != STUTTER], len(chunk)
        )
        is_target = is_prediction(second, third)
        ngrams = (
            (second * vocabulary.size + third)[is_target],
            first[is_target],
            np.ones(is_target.sum(), np.int64),
        )
        counts = sum_by_key([ngrams], 3, key_width=2)
        partitions = partition_by_shard(layout.shard_of_bigram(counts[0]), *counts)
        yield to_record_batch(
            (shard, _TRIGRAMS, layout.pack(*columns)) for shard, columns in partitions
        )


def _count_continuations(
    blocks: Iterator[tuple[int, Columns]], layout: _ShardLayout
) -> Iterator[pa.RecordBatch]:
    """Count each bigram's distinct predecessors, attach the counts to the trigrams and repartition those by prefix."""
    size = layout.vocabulary.size
    suffixes, first, counts = sum_by_key(
        (layout.restore(columns) for _, columns in blocks), 3, key_width=2
    )
    bigrams, inverse, continuations = np.unique(
        suffixes, return_inverse=True, return_counts=True
    )
    order = np.argsort(first, kind="stable")
    by_prefix = [
        col[order]
        for col in (
            first * size + suffixes // size,
            suffixes % size,
            counts,
            continuations[inverse],
        )
    ]
    for kind, ngram_counts in (
        (_BIGRAMS, (bigrams, continuations)),
        (_TRIGRAMS, by_prefix),
    ):
        partitions = partition_by_shard(
            layout.shard_of_bigram(ngram_counts[0]), *ngram_counts
        )
        yield to_record_batch(
            (shard, kind, layout.pack(*columns)) for shard, columns in partitions
        )


def _estimate_smoothing(counts: DataFrame, layout: _ShardLayout) -> _SmoothingParams:
    size = layout.vocabulary.size

    def accumulate(totals: np.ndarray, batch: pa.RecordBatch) -> None:
        histograms, (predecessors, context_total), successors = np.split(totals, [2, 4])
        for _, kind, columns in read_blocks([batch]):
            keys, *other_columns = layout.restore(columns)
            ngram_counts = other_columns[0 if kind == _BIGRAMS else 1]
            np.add.at(histograms[kind], np.minimum(ngram_counts, 5), 1)
            if kind == _BIGRAMS:
                np.add.at(predecessors, keys % size, 1)
                np.add.at(context_total, keys // size, ngram_counts)
                np.add.at(successors, (np.minimum(ngram_counts, 3), keys // size), 1)

    histograms, (predecessors, context_total), successors = np.split(
        aggregate_counts(counts, accumulate, (8, size)), [2, 4]
    )
    token_discounts = discounts(np.bincount(predecessors, minlength=5)[1:5])[
        np.minimum(predecessors, 3)
    ]
    unigram = predecessors - token_discounts + (token_discounts.sum() or 1) / size
    bigram_discounts = discounts(histograms[_BIGRAMS, 1:5])
    return _SmoothingParams(
        bigram_discounts=bigram_discounts,
        trigram_discounts=discounts(histograms[_TRIGRAMS, 1:5]),
        unigram=unigram / unigram.sum(),
        context_total=context_total,
        backoff=np.divide(
            bigram_discounts @ successors,
            context_total,
            out=np.ones(size),
            where=context_total > 0,
        ),
        spelling_cost=math.log(layout.vocabulary.others + 1),
    )


def _lanes(texts: DataFrame, layout: _ShardLayout) -> np.ndarray:
    """Estimate the number of salts each shard needs to spread skewed requests. Sampling doesn't affect the scores."""

    def accumulate(requests: np.ndarray, batch: pa.RecordBatch) -> None:
        for _, prefixes, *_ in layout.postings([batch]):
            np.add.at(requests, layout.shard_of_bigram(prefixes), 1)

    requests = (
        aggregate_counts(
            texts.sample(_PROBE_FRACTION, seed=0), accumulate, (layout.shards,)
        )
        / _PROBE_FRACTION
    )
    return (requests // max(2 * requests.mean(), _MIN_REQUESTS_PER_SALT)).astype(
        np.int64
    ) + 1


def _build_lookup_requests(
    batches: Iterable[pa.RecordBatch], layout: _ShardLayout, num_salts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Partition each chunk's trigrams by shard, with their document ids and the shard that sums the chunk's costs."""
    for doc_ids, *postings in layout.postings(batches):
        reply_to = layout.shard_of(doc_ids[:1])
        blocks = []
        for shard, (prefixes, words, rows, counts) in partition_by_shard(
            layout.shard_of_bigram(postings[0]), *postings
        ):
            is_present = np.bincount(rows, minlength=len(doc_ids)) > 0
            repeat_indices = np.flatnonzero(counts > 1)
            doc_indices = (np.cumsum(is_present) - 1)[rows]
            id_deltas = np.diff(doc_ids[is_present], prepend=0)
            block = layout.pack(
                prefixes,
                words,
                doc_indices,
                id_deltas,
                repeat_indices,
                counts[repeat_indices],
                reply_to,
            )
            blocks.append(
                (
                    shard + int(reply_to[0] % num_salts[shard]) * layout.shards,
                    _REQUESTS,
                    block,
                )
            )
        yield to_record_batch(blocks)


def _join_counts(
    blocks: Iterator[tuple[int, Columns]],
    layout: _ShardLayout,
    smoothing: _SmoothingParams,
) -> Iterator[pa.RecordBatch]:
    """Load one shard's counts into memory and join the streamed requests against them."""
    widths = {_BIGRAMS: (2, 1), _TRIGRAMS: (4, 2)}
    counts = {kind: sum_by_key([], *width) for kind, width in widths.items()}
    for kind, group in groupby(blocks, key=lambda block: block[0]):
        decoded = (layout.restore(columns) for _, columns in group)
        if kind in counts:
            counts[kind] = sum_by_key(decoded, *widths[kind])
        else:
            yield from map(
                _Shard(counts[_BIGRAMS], counts[_TRIGRAMS], smoothing).answer, decoded
            )


def _sum_document_costs(
    blocks: Iterator[tuple[int, Columns]],
) -> Iterator[pa.RecordBatch]:
    yield pa.record_batch(
        sum_by_key((columns for _, columns in blocks), 3),
        ["doc_id", "cost", "n_tokens"],
    )


class _Shard:
    """Lookup tables of the log-probability terms for one shard's n-grams."""

    def __init__(
        self,
        bigram_counts: Columns,
        trigram_counts: Columns,
        smoothing: _SmoothingParams,
    ):
        self.size = len(smoothing.unigram)
        self.smoothing = smoothing
        self.bigram_gains = bigram_counts[0], np.log1p(
            np.divide(*smoothing.bigram_parts(*bigram_counts))
        )

        prefixes, words, counts, continuations = trigram_counts
        discount = smoothing.trigram_discounts[np.minimum(counts, 3)]
        contexts, context_indices = np.unique(prefixes, return_inverse=True)
        backoff_mass = np.bincount(context_indices, discount)
        lower_order = np.add(
            *smoothing.bigram_parts(
                prefixes % self.size * self.size + words, continuations
            )
        )
        self.backoffs = contexts, np.log(
            backoff_mass / np.bincount(context_indices, counts)
        )
        # Contexts are numbered from 1, because an unseen context looks up as 0 and must not match any trigram.
        self.context_numbers = contexts, np.arange(len(contexts)) + 1
        gains = np.log1p(
            (counts - discount) / (backoff_mass[context_indices] * lower_order)
        )
        self.trigram_gains = (context_indices + 1) * self.size + words, gains

    def answer(self, request: Columns) -> pa.RecordBatch:
        """Return the cost and prediction count that a request's trigrams contribute to each of its documents."""
        (
            prefix,
            word,
            doc_indices,
            id_deltas,
            repeat_indices,
            repeat_counts,
            reply_to,
        ) = request
        counts = np.ones(len(prefix))
        counts[repeat_indices] = repeat_counts
        smoothing = self.smoothing
        context = prefix % self.size
        is_target = is_prediction(context, word)
        oov_penalty = smoothing.spelling_cost * (
            (word >= STUTTER) & (word < FIRST_WORD_ID)
        )
        terms = is_target * (
            np.log(smoothing.unigram[word] * smoothing.backoff[context]) - oov_penalty
        )
        terms += _lookup_sorted(prefix, *self.bigram_gains) + _lookup_sorted(
            prefix, *self.backoffs
        )
        terms += _lookup_sorted(
            _lookup_sorted(prefix, *self.context_numbers) * self.size + word,
            *self.trigram_gains,
        )
        costs = np.rint(-terms * _FIXED_POINT_SCALE)
        sums = (
            np.bincount(doc_indices, counts * values).astype(np.int64)
            for values in (costs, is_target)
        )
        return to_record_batch(
            [(int(reply_to[0]), _SUMS, pack(np.cumsum(id_deltas), *sums))]
        )


def _lookup_sorted(
    wanted: np.ndarray, keys: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Look up each of `wanted` in the sorted `keys` and return its value, or 0 if it is missing."""
    if not len(keys):
        return np.zeros(len(wanted), values.dtype)
    indices = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[indices] == wanted, values[indices], 0)
