import math
import re
import string
import time
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetloom.llm import blocks, kneser_ney
from fleetloom.llm.perplexity_filter import classify_by_perplexity
from fleetloom.llm.queries import perplexity_quality
from fleetloom.llm.vocabulary import BOUNDARY, FIRST_WORD_ID, STUTTER, Vocabulary
from tests.compare import collect_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)

LONGS = st.lists(st.integers(-(2**63), 2**63 - 1))


class ReferenceKneserNey:
    """Recursive reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, sentences: list[list[int]], size: int):
        self.size = size
        counts = Counter(
            ngram for sentence in sentences for ngram in self.trigrams(sentence)
        )
        self.followers = defaultdict(dict)
        self.discounts = {}
        for order in (3, 2, 1):
            n = Counter(counts.values())
            self.discounts[order] = kneser_ney.FALLBACK_DISCOUNTS
            if all(n[k] for k in (1, 2, 3, 4)):
                estimate = [
                    k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                    for k in (1, 2, 3)
                ]
                self.discounts[order] = (
                    estimate if min(estimate) > 0 else kneser_ney.FALLBACK_DISCOUNTS
                )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def trigrams(sentence: list[int]):
        padded = [BOUNDARY, BOUNDARY, *sentence, BOUNDARY]
        return zip(padded, padded[1:], padded[2:])

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / self.size
        backoff_prob = self.probability(ngram[1:])
        counts = self.followers.get(ngram[:-1])
        if not counts:
            return backoff_prob
        discounts = {
            word: self.discounts[len(ngram)][min(count, 3) - 1]
            for word, count in counts.items()
        }
        return (
            counts.get(ngram[-1], 0)
            - discounts.get(ngram[-1], 0)
            + sum(discounts.values()) * backoff_prob
        ) / sum(counts.values())


def get_token_ids(vocabulary: Vocabulary, text: str) -> list[int]:
    return vocabulary.token_ids(pa.array([text]))[0].tolist()


@settings(database=None, deadline=None)
@given(LONGS, LONGS)
def test_block_packing_round_trips_any_int64(keys, values):
    columns = [np.array(sorted(keys), np.int64), np.array(values, np.int64)]
    assert [column.tolist() for column in blocks.unpack(blocks.pack(*columns))] == [
        sorted(keys),
        values,
    ]


def test_maps_rare_tokens_to_shape_ids_and_long_repeats_to_stutter_id():
    the_id = FIRST_WORD_ID
    period_id = FIRST_WORD_ID + 1
    ids = get_token_ids(
        Vocabulary(pa.array([b"the", b"."]), 0), "the the\nthe the. cat dog DOG"
    )
    assert ids[:5] == [the_id, the_id, STUTTER, STUTTER, period_id]
    assert STUTTER < ids[5] == ids[6] != ids[7] < FIRST_WORD_ID


def test_sharded_scores_match_reference_model(spark, monkeypatch):
    train_texts = [generate_text(seed, 150) for seed in range(30)] + [
        "of of of of the the the"
    ]
    model = kneser_ney.train(
        documents(spark, [(0, text, "en") for text in train_texts]),
        vocabulary_words=300,
    )
    vocabulary = model.layout.vocabulary
    counts = Counter(
        re.findall(
            f"[a-zA-Z]+|[{re.escape(string.punctuation)}]+", " ".join(train_texts)
        )
    )
    top_tokens = sorted(
        (token for token in counts if counts[token] > 1),
        key=lambda token: (-counts[token], token),
    )[:300]
    assert (vocabulary.words.cast(pa.string()).to_pylist(), vocabulary.others) == (
        top_tokens,
        len(counts) - 300,
    )

    reference = ReferenceKneserNey(
        [
            [i for i in get_token_ids(vocabulary, t) if i != STUTTER]
            for t in train_texts
        ],
        vocabulary.size,
    )
    context = tuple(get_token_ids(vocabulary, "of the"))
    assert sum(
        reference.probability((*context, word)) for word in range(vocabulary.size)
    ) == pytest.approx(1)

    texts = [
        train_texts[0],
        generate_text(100),
        generate_text(101, lang="de"),
        "the",
        "a a a a a",
        "?!",
    ]
    monkeypatch.setattr(
        kneser_ney, "_lanes", lambda _, layout: np.arange(layout.shards) + 1
    )
    scores = model.score(
        documents(spark, [(n, text, "en") for n, text in enumerate(texts)])
    )
    for text, (_, n_tokens, score) in zip(
        texts, sorted(collect_rows(scores)), strict=True
    ):
        ids = get_token_ids(vocabulary, text)
        neg_log_likelihood = -sum(
            math.log(reference.probability(ngram)) for ngram in reference.trigrams(ids)
        )
        neg_log_likelihood += sum(i < FIRST_WORD_ID for i in ids) * math.log(
            vocabulary.others + 1
        )
        assert (n_tokens, score) == (
            len(ids) + 1,
            pytest.approx(neg_log_likelihood / n_tokens, abs=1e-3),
        )


def test_rejects_low_quality_and_keeps_clean_documents(spark, medium_dir):
    results = {
        row.doc_id: row for row in perplexity_quality(spark, medium_dir).collect()
    }
    assert len(results) == len(read_table_rows(medium_dir))
    assert (
        len({row.threshold for row in results.values()}) > 1
    ), "languages have thresholds of their own"
    labels = read_table_rows(medium_dir, "labels", ("doc_id", "quality", "toxic"))
    # High-quality toxic documents are excluded from the trusted training set, so they serve as held-out data.
    assert (
        np.mean(
            [
                results[doc_id].kept
                for doc_id, quality, toxic in labels
                if quality and toxic
            ]
        )
        > 0.95
    )
    assert (
        np.mean([results[doc_id].kept for doc_id, quality, _ in labels if quality])
        > 0.98
    )
    assert (
        np.mean([results[doc_id].kept for doc_id, quality, _ in labels if not quality])
        < 0.1
    )


def test_classifies_edge_case_rows(spark):
    rows = (
        make_edge_case_rows()
        + [(100 + seed, generate_text(seed), "en") for seed in range(60)]
        + [(99, "the " * 300, "en")]
    )
    corpus = documents(spark, rows, "shard", "kept", "quantile", "n_tokens")
    results = classify_by_perplexity(
        corpus, corpus.filter("doc_id BETWEEN 100 AND 200")
    ).collect()
    assert Counter((row.doc_id, row.lang) for row in results) == Counter(
        (row[0], row[2]) for row in rows
    )
    by_id = {row.doc_id: row for row in results}
    assert [
        (by_id[blank_id].perplexity, by_id[blank_id].kept) for blank_id in (1, 2, 3)
    ] == [(None, False)] * 3
    assert [by_id[doc_id].kept for doc_id in (8, 10, 11, None, 6, 99)] == [True] * 4 + [
        False
    ] * 2
    assert by_id[10].perplexity == pytest.approx(by_id[11].perplexity)


def test_empty_trusted_set_keeps_all_documents_with_tokens(spark):
    corpus = documents(spark, make_edge_case_rows()[:5])
    result_df = classify_by_perplexity(corpus, corpus.limit(0)).select(
        "doc_id", "threshold", "kept"
    )
    assert sorted(collect_rows(result_df)) == [
        (doc_id, None, doc_id > 3) for doc_id in range(1, 6)
    ]


def test_rows_with_duplicate_ids_are_classified_independently(spark):
    # The spam text is synthetic.
    texts = [generate_text(200), generate_text(201, 50), "BUY!! NOW!! " * 80]
    rows = [(100 + seed, generate_text(seed), "en") for seed in range(60)]
    rows += [
        (doc_id, text, "en")
        for unique_id, text in enumerate(texts)
        for doc_id in (unique_id, 7, 7, None)
    ]
    corpus = documents(spark, rows, "key", "text_hash", "is_ambiguous")
    result_df = classify_by_perplexity(corpus, corpus.filter("doc_id >= 100"))
    results_by_id = defaultdict(list)
    for doc_id, *result in collect_rows(
        result_df.select("doc_id", "kept", "n_tokens", "perplexity")
    ):
        results_by_id[doc_id].append(tuple(result))
    expected = results_by_id[0] + results_by_id[1] + results_by_id[2]
    assert [kept for kept, _, _ in expected] == [True, True, False]
    assert (sorted(results_by_id[None]), sorted(results_by_id[7])) == (
        sorted(expected),
        sorted(2 * expected),
    )


def test_large_vocabulary_includes_every_repeated_word(spark):
    # The words are synthetic and all have the same word shape.
    words = [f"w{i:05}" for i in range(70_000)]
    model = kneser_ney.train(documents(spark, [(0, " ".join(words), "en")] * 2))
    assert len(model.layout.vocabulary.words) == len(words)
    texts = [words[-50:], words[:-51:-1], [f"x{i:05}" for i in range(50)]]
    scores = model.score(
        documents(spark, [(n, " ".join(text), "en") for n, text in enumerate(texts)])
    )
    ordered_score, reversed_score, unseen_score = (
        score for _, _, score in sorted(collect_rows(scores))
    )
    assert ordered_score + 5 < reversed_score < unseen_score


def test_thresholds_vary_by_length_and_full_slack_applies_only_to_short_texts(spark):
    corpus = documents(
        spark,
        [
            (seed, generate_text(seed, 400 if seed % 2 else 20), "en")
            for seed in range(600)
        ],
    )

    def get_thresholds(**options) -> np.ndarray:
        result_df = classify_by_perplexity(corpus, corpus, **options).filter(
            "doc_id < 2"
        )
        return np.array([row.threshold for row in sorted(result_df.collect())])

    base_thresholds = get_thresholds(slack=1.0)
    short_slack, long_slack = get_thresholds() / base_thresholds
    assert base_thresholds[0] != base_thresholds[1]
    assert short_slack == pytest.approx(4) and 1 < long_slack < 1.25


def test_multi_pass_scoring_cleans_up_shuffles_and_matches_single_pass(spark):
    local_dirs = (
        spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .getLocalDiskDirs()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    corpus = documents(
        spark,
        make_edge_case_rows()
        + [(seed % 30, generate_text(seed, 50 + seed), "en") for seed in range(40)],
    )
    model = kneser_ney.train(corpus)
    existing_files = list_shuffle_files()
    scores = model.score(corpus)
    assert (
        len({Path(file).parent for file in scores.inputFiles()})
        == kneser_ney.SCORING_PASSES
    )

    def count_remaining_shuffles() -> int:
        return len(
            {file.name.split("_")[1] for file in list_shuffle_files() - existing_files}
        )

    deadline = time.monotonic() + 10
    while count_remaining_shuffles() > 1 and time.monotonic() < deadline:
        time.sleep(0.1)
    assert count_remaining_shuffles() <= 1, "only the shuffle of the sample may stay"
    assert Counter(collect_rows(scores)) == Counter(
        collect_rows(model.score(corpus, passes=1))
    )
