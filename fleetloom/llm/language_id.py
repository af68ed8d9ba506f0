"""Nearest-centroid language identification with several centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams. Spherical k-means fits
several centroids per language to cover different scripts or styles, and a text is assigned the language of
the centroid with the highest cosine similarity. The model's size depends only on the number of languages.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, pmod, xxhash64

from fleetloom.llm.batches import chunks, aggregate_counts
from fleetloom.llm.expressions import nested_literal, text_or_empty
from fleetloom.sources.scratch import materialize

UNDETERMINED = "und"
NGRAM_CHARS = 3
FEATURE_BITS = 15
CENTROIDS_PER_LANGUAGE = 4
SAMPLE_PER_LANGUAGE = 2000
ITERATIONS = 4
MAX_LANGUAGES = 256
# A text is rejected if its similarity to its centroid is below this quantile of its language's sample.
REJECTION_RATE = 0.01

_NUM_FEATURES = 1 << FEATURE_BITS
# Weights are summed as fixed-point integers, so that centroids don't depend on row order.
_FIXED_POINT_SCALE = 1 << 24
_COSINE_BINS = 1000
_SPACE = np.uint32(ord(" "))
# Knuth's multiplier for hashing 32-bit numbers.
_HASH_MULTIPLIER = np.uint32(2654435761)


@dataclass(frozen=True)
class CentroidModel:
    """Unit-length `centroids` as columns, each one's index into `languages`, and per-language cosine thresholds."""

    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    owners: np.ndarray
    min_cosines: np.ndarray

    def predict(self, text: str) -> tuple[str, float, bool]:
        """Return the nearest centroid's language, its cosine similarity, and whether that is below the threshold."""
        features, weights = _tfidf_vector(text, self.idf)
        if not len(features) or not len(self.owners):
            return UNDETERMINED, 0.0, True
        cosines = weights @ self.centroids.take(features, axis=0)
        language = self.owners[cosines.argmax()]
        cosine = min(float(cosines.max()), 1.0)
        return (
            self.languages[language],
            cosine,
            bool(cosine < self.min_cosines[language]),
        )


def identify_languages(documents: DataFrame, model: CentroidModel) -> DataFrame:
    """Classify each full text independently, returning `doc_id`, `lang_pred`, its cosine `score` and `rejected`.

    A text that is null or has no letters is rejected as `und` with score 0, as is every text if the model
    is empty. Ties are broken by language name, in ascending order. The result has one row per input row,
    including duplicate rows and null ids.
    """
    schema = "doc_id long, lang_pred string, score double, rejected boolean"

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            predictions = map(
                pa.array, zip(*(model.predict(text.as_py()) for text in batch["text"]))
            )
            yield pa.record_batch(
                [batch["doc_id"], *predictions],
                ["doc_id", "lang_pred", "score", "rejected"],
            )

    return documents.select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    ).mapInArrow(predict, schema)


def fit_centroids(
    labelled: DataFrame,
    centroids_per_language: int = CENTROIDS_PER_LANGUAGE,
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
    iterations: int = ITERATIONS,
) -> CentroidModel:
    """Fit a model on `text` and `lang`, dropping rows where either is null.

    Document frequencies are counted over all texts. The centroids are fitted on about
    `sample_per_language` distinct texts of each language, sampled by hash.
    """
    labelled = labelled.select("lang", "text").dropna()
    doc_counts = dict(
        labelled.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    idf = (
        np.log((1 + sum(doc_counts.values())) / (1 + _document_frequencies(labelled)))
        + 1
    ).astype(np.float32)
    sample = materialize(
        _sample_vectors(labelled, doc_counts, sample_per_language, idf)
    )
    sums = None
    for _ in range(iterations):
        sums = _cluster_sums(
            sample, sums, (len(doc_counts), _NUM_FEATURES, centroids_per_language)
        )
    labels = np.repeat(np.arange(len(doc_counts)), centroids_per_language)
    return _calibrate(
        sample,
        list(doc_counts),
        idf,
        sums.transpose(1, 0, 2).reshape(_NUM_FEATURES, -1),
        labels,
    )


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashed n-grams of a text's lowercased words, padded with one space, and their counts."""
    characters = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<U1")
    is_letter = np.strings.isalpha(characters)
    code_points = np.where(is_letter, characters.view("<u4"), _SPACE)
    code_points = np.concatenate(
        [code_points[:1], code_points[1:][is_letter[1:] | is_letter[:-1]]]
    )
    hashes = [code_points * _HASH_MULTIPLIER]
    for offset in range(1, NGRAM_CHARS):
        hashes.append((hashes[-1][:-1] ^ code_points[offset:]) * _HASH_MULTIPLIER)
    hashes[0] = hashes[0][code_points != _SPACE]
    return np.unique(np.concatenate(hashes) >> 32 - FEATURE_BITS, return_counts=True)


def _tfidf_vector(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    features, counts = ngram_counts(text)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return features, weights / (np.linalg.norm(weights) or 1)


def _document_frequencies(labelled: DataFrame) -> np.ndarray:
    def accumulate(frequencies: np.ndarray, batch: pa.RecordBatch) -> None:
        for text in batch["text"]:
            frequencies[ngram_counts(text.as_py())[0]] += 1

    return aggregate_counts(labelled.select("text"), accumulate, (_NUM_FEATURES,))


def _sample_vectors(
    labelled: DataFrame, doc_counts: dict[str, int], per_language: int, idf: np.ndarray
) -> DataFrame:
    def vectorize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            features, weights = zip(
                *(_tfidf_vector(text.as_py(), idf) for text in chunk["text"])
            )
            list_arrays = [
                pa.array(features).cast(pa.list_(pa.int32())),
                pa.array(weights, pa.list_(pa.float32())),
            ]
            columns = [chunk["language"], chunk["draw"], *list_arrays]
            yield pa.record_batch(columns, ["language", "draw", "features", "weights"])

    language = (
        array_position(nested_literal(list(doc_counts), "array<string>"), col("lang"))
        - 1
    )
    bucket = pmod(
        xxhash64("text"),
        nested_literal(list(doc_counts.values()), "array<long>")[col("language")],
    )
    bucketed = labelled.select(language.alias("language"), "text").withColumn(
        "draw", bucket
    )
    sample = bucketed.filter(col("draw") < per_language).distinct()
    vectors = sample.mapInArrow(
        vectorize, "language long, draw long, features array<int>, weights array<float>"
    )
    return vectors.filter("size(features) > 0")


def _iter_examples(
    batch: pa.RecordBatch,
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    for language, bucket, features, weights in zip(*batch.columns):
        yield language.as_py(), bucket.as_py(), features.values.to_numpy(), weights.values.to_numpy()


def _normalize_centroids(sums: np.ndarray) -> np.ndarray:
    """L2-normalize each column of cluster sums into a centroid. An empty cluster gives the zero vector."""
    return sums / np.maximum(
        np.linalg.norm(sums, axis=-2, keepdims=True), 1 / _FIXED_POINT_SCALE
    )


def _cluster_sums(
    sample: DataFrame, previous_sums: np.ndarray | None, shape: tuple[int, int, int]
) -> np.ndarray:
    """Run one k-means iteration within each language. The first iteration assigns texts to clusters by hash."""
    centroids = None if previous_sums is None else _normalize_centroids(previous_sums)

    def accumulate(sums: np.ndarray, batch: pa.RecordBatch) -> None:
        for language, bucket, features, weights in _iter_examples(batch):
            cluster = (
                bucket % shape[2]
                if centroids is None
                else (weights @ centroids[language, features]).argmax()
            )
            sums[language, features, cluster] += (weights * _FIXED_POINT_SCALE).astype(
                np.int64
            )

    return (
        aggregate_counts(sample, accumulate, shape).astype(np.float32)
        / _FIXED_POINT_SCALE
    )


def _calibrate(
    sample: DataFrame,
    languages: list[str],
    idf: np.ndarray,
    sums: np.ndarray,
    labels: np.ndarray,
) -> CentroidModel:
    """Build the model, pruning centroids caused by label noise and setting each language's rejection threshold.

    Mislabelled texts form clusters too. These are detected by leave-one-out assignment: a centroid is dropped
    if it is assigned no more texts of its own language than of other languages, unless its cluster is the
    largest for its language.
    """
    centroids = _normalize_centroids(sums)
    norms = np.linalg.norm(sums, axis=0)

    def accumulate(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        for language, _, features, weights in _iter_examples(batch):
            cosines = weights @ centroids[features]
            cluster = np.where(labels == language, cosines, -1).argmax()
            dot = cosines[cluster] * norms[cluster]
            cosines[cluster] = np.clip(
                (dot - 1) / np.sqrt(max(norms[cluster] ** 2 - 2 * dot + 1, 1)), 0, 1
            )
            nearest = cosines.argmax()
            counts[
                int(labels[nearest] == language),
                nearest,
                int(cosines[nearest] * (_COSINE_BINS - 1)),
            ] += 1

    mismatches, matches = aggregate_counts(
        sample, accumulate, (2, len(labels), _COSINE_BINS)
    )
    keep_mask = matches.sum(axis=1) > mismatches.sum(axis=1)
    min_cosines = np.zeros(len(languages))
    for language in np.unique(labels[norms > 0]):
        keep_mask[np.where(labels == language, norms, 0).argmax()] = True
        cumulative = np.cumsum(matches[labels == language].sum(axis=0))
        min_cosines[language] = (
            np.searchsorted(cumulative, REJECTION_RATE * cumulative[-1]) / _COSINE_BINS
        )
    return CentroidModel(
        languages,
        idf,
        np.ascontiguousarray(centroids[:, keep_mask]),
        labels[keep_mask],
        min_cosines,
    )
