import codecs
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from fleetloom.llm.quality_rules import (
    apply_quality_rules,
    jensen_shannon_distance,
    build_language_references,
)
from fleetloom.llm.queries import rule_quality
from fleetloom.sources.tables import create_literal_df
from tests.compare import collect_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)

WORD_PATTERN = re.compile(r"[^ \t-\r]+")


def reference_counts(doc_id, text) -> tuple:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = list(filter(WORD_PATTERN.search, text.split("\n")))
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    counts = (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (
        doc_id,
        *counts,
        n_repeated,
        len(words) < 10 or 100 * n_repeated > 20 * len(words),
    )


def test_edge_case_counts_match_brute_force(spark):
    rng = random.Random(4)
    fragments = ["a ", "a ", "b\n", "\n", " \n", "#<", "\r"]
    rows = make_edge_case_rows() + [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 60))), "xx")
        for n in range(100, 400)
    ]
    result_df = apply_quality_rules(
        documents(spark, rows, "n_words", "kept", "common_words")
    )
    assert Counter(row[:7] for row in collect_rows(result_df)) == Counter(
        reference_counts(*row[:2]) for row in rows
    )
    assert result_df.filter("kept IS NULL OR kept AND base_failed").count() == 0
    assert apply_quality_rules(documents(spark, [])).count() == 0


def test_jensen_shannon_distance(spark):
    pairs = [([1, 3], [2, 6]), ([5, 0], [0, 1]), ([1, 0], [1, 1])]
    histograms = create_literal_df(spark, pairs, "a array<int>, b array<int>")
    distances = [
        row[0]
        for row in histograms.select(
            jensen_shannon_distance(col("a"), col("b"))
        ).collect()
    ]
    assert distances == pytest.approx(
        [0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))], abs=1e-7
    )


def test_histogram_rules_reject_independently_and_require_minimum_length(spark):
    reference_rows = [
        (n, generate_text(n, lang=lang), lang)
        for n in range(20)
        for lang in ("en", "de")
    ]
    rows = [
        (1, generate_text(100), "en"),
        (2, generate_text(101).replace(".", " ~~~~~~~~~~~~~~"), "en"),
        (3, generate_text(102, lang="de"), "en"),
        (4, generate_text(103, 12).upper(), "en"),
        (5, generate_text(104).upper(), "unknown"),
    ]
    result_df = apply_quality_rules(
        documents(spark, rows),
        build_language_references(documents(spark, reference_rows)),
    )
    flags_df = result_df.orderBy("doc_id").selectExpr(
        "kept", "char_distance > 0.2", "word_distance > 0.37"
    )
    expected_scored = [(True, False, False), (False, True, False), (False, False, True)]
    assert collect_rows(flags_df) == expected_scored + [(True, None, None)] * 2


def test_rejects_low_quality_and_keeps_clean_documents(spark, medium_dir):
    results = {row[0]: row for row in collect_rows(rule_quality(spark, medium_dir))}
    expected = [
        reference_counts(doc_id, text)
        for doc_id, text, _ in read_table_rows(medium_dir)
    ]
    assert sorted(row[:7] for row in results.values()) == sorted(expected)
    labels = read_table_rows(medium_dir, "labels", ("doc_id", "quality"))
    labeled_results = [(quality, *results[doc_id][6:8]) for doc_id, quality in labels]
    assert (
        np.mean(
            [
                kept
                for quality, base_failed, kept in labeled_results
                if quality and not base_failed
            ]
        )
        > 0.98
    )
    assert (
        np.mean(
            [
                kept
                for quality, base_failed, kept in labeled_results
                if not quality and not base_failed
            ]
        )
        < 0.1
    )


def test_long_texts_without_common_words_are_rejected(spark, medium_dir):
    # The gibberish is synthetic: clean texts encoded with ROT13.
    rows = read_table_rows(medium_dir)
    clean_ids = {
        doc_id
        for doc_id, quality in read_table_rows(
            medium_dir, "labels", ("doc_id", "quality")
        )
        if quality
    }
    long_rows = (
        row
        for row in rows
        if row[0] in clean_ids
        and len(row[1].split()) > 400
        and not reference_counts(*row[:2])[-1]
    )
    text_by_lang = {lang: text for _, text, lang in long_rows}
    gibberish_rows = [
        (-1, codecs.encode(text, "rot13"), lang) for lang, text in text_by_lang.items()
    ]
    result_df = apply_quality_rules(documents(spark, rows + gibberish_rows)).filter(
        "doc_id = -1"
    )
    assert (
        collect_rows(result_df.selectExpr("kept", "base_failed", "char_distance > 0.2"))
        == [(False, False, False)] * 4
    )
