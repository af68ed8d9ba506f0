"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import hashlib
import random
import re
from collections import Counter

from fleetloom.llm.pii import BASE_RECOGNIZERS, detect_pii, redact
from fleetloom.llm.queries import personal_data
from tests.compare import collect_rows
from tests.llm.corpus import documents, make_edge_case_rows, read_table_rows

CARD = "4111 1111 1111 1111"


def extract_digits(match: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_luhn_valid(match: str) -> bool:
    return (
        sum(
            sum(divmod(digit << i % 2, 10))
            for i, digit in enumerate(extract_digits(match)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 14 <= len(extract_digits(match)) <= 19 and is_luhn_valid(match),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def make_documents(spark, texts):
    return documents(spark, [(n, text, "en") for n, text in enumerate(texts)])


def test_spans_match_backtracking_regex_reference(spark):
    rng = random.Random(3)
    fragments = [
        *"@._ -😀é",
        "a@b.c",
        "+1",
        "1.2.3.4",
        "256",
        "00007",
        CARD,
        "(555) 0100000",
        " order ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(1500)]
    texts += ["😀 a@b.co " * 700, "a@b.c_d@e.f"]
    results = collect_rows(detect_pii(make_documents(spark, texts), BASE_RECOGNIZERS))
    for text, (_, spans) in zip(
        texts, sorted(results, key=lambda row: row[0]), strict=True
    ):
        assert [
            (span["kind"], span["start"], span["end"]) for span in spans
        ] == reference_spans(text), text


def test_redaction_applies_validators_and_context_rules(spark):
    secret = "9f8e7d6c5b4a39281706f5e4"
    cases = {
        f"😀 mail a.b@example.com, card {CARD}.": "😀 mail <EMAIL>, card <CARD>.",
        "pay DE89 3704 0044 0532 0130 00 NOW or GB82WEST12345698765432": "pay <IBAN> NOW or <IBAN>",
        "SSN: 123-45-6789": "SSN: <SSN>",
        "call 555-010-0199": "call <LOCAL_PHONE>",
        f'token = "{secret}"': 'token = "<SECRET>"',
        "+1 (555) 010-0199 4111111111111111": "<US_PHONE> <CARD_NUMBER>",
        "x 10.0.0.1@10.0.0.2 y": "x <EMAIL> y",
        "version 10.0.0.1": "version <IP>",
    }
    clean_texts = [
        "4111 1111 1111 1112 and 10.0.0.256 and DE88 3704 0044 0532 0130 00",
        "part 123-45-6789, lot 555-010-0199",
        "ssn 000-45-6789",
        f"hash {secret}",
        f"key of commit {secret}",
        "1" * 300_000 + " " + "a" * 300_000 + "@ +1" + " " * 100_000 + "1-" * 100_000,
    ]
    results = collect_rows(redact(make_documents(spark, [*cases, *clean_texts])))
    assert [text for _, text, _ in sorted(results)] == [*cases.values(), *clean_texts]


def test_context_applies_across_adjacent_matches_only_within_window(spark):
    ssns = ", ".join(["123-45-6789"] * 4)
    cases = {
        "SSN: 000-45-6789, 234-56-7890": "SSN: 000-45-6789, <SSN>",
        f"😀 SSN: {ssns}": "😀 SSN: <SSN>, <SSN>, <SSN>, 123-45-6789",
        f"{ssns} (SSN)": "123-45-6789, <SSN>, <SSN>, <SSN> (SSN)",
        "call 555-010-0199 or 555-010-0198": "call <LOCAL_PHONE> or <LOCAL_PHONE>",
    }
    assert [
        text
        for _, text, _ in sorted(collect_rows(redact(make_documents(spark, cases))))
    ] == list(cases.values())


def test_deduplicates_spans_contained_in_base_spans(spark):
    ((_, spans),) = collect_rows(
        detect_pii(
            make_documents(spark, [f"phone +1 (555) 010-0199 and so forth, {CARD}"])
        )
    )
    assert [(span["kind"], span["score"]) for span in spans] == [
        ("phone", 1.0),
        ("card", 0.8),
    ]


def test_edge_case_rows_are_unchanged(spark):
    corpus = documents(spark, make_edge_case_rows(), "spans")
    assert Counter(collect_rows(redact(corpus))) == Counter(
        (*row, "extra") for row in make_edge_case_rows()
    )
    assert [spans for _, spans in collect_rows(detect_pii(corpus))] == [[]] * len(
        make_edge_case_rows()
    )
    assert detect_pii(documents(spark, [])).count() == 0


def test_query_counts_and_hashes_base_spans(spark, medium_dir):
    results = {
        row[0]: row[1:] for row in collect_rows(personal_data(spark, medium_dir))
    }
    for doc_id, text, _ in read_table_rows(medium_dir):
        expected_spans = [":".join(map(str, span)) for span in reference_spans(text)]
        *counts, digest, spans_csv = results.pop(doc_id)
        assert counts == [
            sum(span.startswith(kind) for span in expected_spans)
            for kind in REFERENCE_DETECTORS
        ]
        assert digest == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        assert [
            span
            for span in spans_csv.split(",")
            if span.split(":")[0] in REFERENCE_DETECTORS
        ] == expected_spans
        assert not spans_csv or re.search("[0-9]", text)
    assert not results
