"""PII detection and redaction using built-in column functions, with no shuffle.

A regex finds candidate spans, a validator accepts or rejects each one, and nearby context words raise
or lower its score. The patterns use possessive quantifiers and match only at the start of a character
run, so they run in linear time and constant stack space on texts of any length.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    concat,
    concat_ws,
    conv,
    element_at,
    exists,
    explode,
    forall,
    greatest,
    isnotnull,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    translate,
    upper,
    when,
)

from fleetloom.llm.expressions import array_sum, let, prefix_scan, text_or_empty

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.35
CONTEXT_PENALTY = 0.2
# Context words that suggest a number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = (
    "checksum",
    "commit",
    "invoice",
    "isbn",
    "order",
    "serial",
    "sku",
    "version",
)

_SPANS_SCHEMA = "array<struct<start: int, rank: int, end: int, kind: string, score: double, firm: boolean>>"


def passes_luhn(match: Column) -> Column:
    """Check that a match has 14 to 19 digits and a valid Luhn check digit."""

    def luhn_value(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    reversed_digits = split(reverse(_extract_digits(match)), "")
    return length(_extract_digits(match)).between(14, 19) & (
        array_sum(transform(reversed_digits, luhn_value)) % 10 == 0
    )


def passes_mod_97(match: Column) -> Column:
    """Validate an IBAN's length and mod-97 checksum (first four characters moved to the end, A-Z mapped to 10-35)."""
    iban = replace(match, lit(" "))
    rotated = split(concat(substr(iban, lit(5)), left(iban, lit(4))), "")
    values = transform(rotated, lambda char: conv(char, 36, 10).cast("int"))
    remainder = aggregate(
        values, lit(0), lambda acc, n: (acc * when(n < 10, 10).otherwise(100) + n) % 97
    )
    return length(iban).between(15, 34) & (remainder == 1)


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one type of PII.

    Matches of `pattern` that pass the `confirm` validator get the base `score`, which is boosted if a `context`
    word appears nearby. `clue` is a cheap prefilter regex: texts that don't match it are skipped. Spans contained
    in an earlier span are dropped unless the recognizer is `firm`.
    """

    kind: str
    pattern: str
    score: float
    context: tuple[str, ...]
    confirm: Callable[[Column], Column] = isnotnull
    clue: str = "[0-9]"
    firm: bool = False


_CARD_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "carte",
    "karte",
    "tarjeta",
)
_PHONE_WORDS = (
    "phone",
    "tel",
    "call",
    "mobile",
    "fax",
    "téléphone",
    "telefon",
    "teléfono",
)

BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.8,
        ("email", "mail", "contact", "courriel", "correo"),
        clue="@",
        firm=True,
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        0.75,
        ("ip", "address", "host", "server", "client"),
        lambda match: forall(
            split(match, r"\."), lambda octet: octet.cast("double") <= 255
        ),
        firm=True,
    ),
    Recognizer(
        "card", r"[0-9](?:[ -]?[0-9])++", 0.8, _CARD_WORDS, passes_luhn, firm=True
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.75,
        _PHONE_WORDS,
        lambda match: length(_extract_digits(match)).between(10, 15),
        firm=True,
    ),
)

# The first two additions catch card and phone numbers that the base patterns miss when another number directly follows.
RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "card_number",
        r"\b[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}\b",
        0.6,
        _CARD_WORDS,
        passes_luhn,
    ),
    Recognizer(
        "us_phone", r"(?:\+1 ?)?\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}\b", 0.6, _PHONE_WORDS
    ),
    Recognizer(
        "local_phone", r"\b[0-9]{3}([ .-])[0-9]{3}\1[0-9]{4}\b", 0.3, _PHONE_WORDS
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2}(?: (?=[A-Z]{0,3}[0-9])[A-Z0-9]{1,4}){1,6})\b",
        0.8,
        ("iban", "account", "bank", "compte", "konto", "cuenta"),
        passes_mod_97,
    ),
    Recognizer(
        "ssn",
        r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        0.4,
        ("ssn", "social security", "taxpayer"),
        lambda match: ~match.rlike("^(?:000|666|9)|-00-|-0000"),
    ),
    Recognizer(
        "secret",
        r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+",
        0.3,
        ("token", "secret", "password", "key", "apikey", "bearer"),
        lambda match: match.rlike("[0-9]") & match.rlike("[A-Za-z]"),
    ),
)


def detect_pii(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return `doc_id` and the PII `spans` in each full text, as structs of `kind`, `start`, `end` and `score`.

    Offsets are zero-based code points, and `end` is exclusive. Spans are sorted by start, then by recognizer
    order. Matches of one kind are leftmost and non-overlapping, and a match that fails validation is not retried.
    Returns one row per input row, including duplicate rows and null ids. A null or empty text has no spans.
    """

    def to_output_struct(span: Column) -> Column:
        return struct(
            *(span[field].alias(field) for field in ("kind", "start", "end", "score"))
        )

    spans = transform(
        _detect_spans(text_or_empty(), recognizers, min_score), to_output_struct
    )
    # The explode generator stops downstream filters and projections from re-running detection for each reference.
    return documents.select("doc_id", explode(array(spans)).alias("spans"))


def redact(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each PII span in `text` with a placeholder for its kind, such as `<EMAIL>`.

    Overlapping spans are merged and use the first span's placeholder. Other columns, null texts and texts
    without spans are unchanged.
    """
    text = col("text")

    def redact_text(spans: Column) -> Column:
        # Indexing into a string scans it from the start, so slice a character array instead.
        redacted = let(
            split(text, ""),
            lambda chars: let(
                _running_max_end(spans),
                lambda max_ends: _mask_spans(chars, spans, max_ends),
            ),
        )
        return when(size(spans) > 0, redacted).otherwise(text)

    return documents.withColumn(
        "text", let(_detect_spans(text_or_empty(), recognizers, min_score), redact_text)
    )


def _mask_spans(chars: Column, spans: Column, max_ends: Column) -> Column:
    def substring(start: Column, end: Column) -> Column:
        return array_join(F.slice(chars, start + 1, end - start), "")

    def mask_segment(span: Column, index: Column) -> Column:
        placeholder = concat(lit("<"), upper(span["kind"]), lit(">"))
        return when(
            span["start"] >= max_ends[index],
            concat(substring(max_ends[index], span["start"]), placeholder),
        )

    return concat(
        array_join(transform(spans, mask_segment), ""),
        substring(element_at(max_ends, -1), size(chars)),
    )


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset before each sorted span, followed by the overall maximum."""
    return prefix_scan(spans["end"], greatest)


def _detect_spans(
    text: Column, recognizers: Sequence[Recognizer], min_score: float
) -> Column:
    spans_by_prefilter: dict[str, list[Column]] = {}
    for rank, recognizer in enumerate(recognizers):
        spans_by_prefilter.setdefault(recognizer.clue, []).append(
            _validated_spans(text, recognizer, rank)
        )
    candidates = concat(
        *(
            when(text.rlike(prefilter), concat(*cols)).otherwise(_empty_spans())
            for prefilter, cols in spans_by_prefilter.items()
        )
    )

    def drop_nested_spans(spans: Column) -> Column:
        return let(
            _running_max_end(spans),
            lambda max_ends: F.filter(
                spans, lambda s, i: s["firm"] | (s["end"] > max_ends[i])
            ),
        )

    return let(
        sort_array(F.filter(candidates, lambda span: span["score"] >= min_score)),
        drop_nested_spans,
    )


def _empty_spans() -> Column:
    return array().cast(_SPANS_SCHEMA)


def _validated_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return a scored span per match, or null where validation fails. Offsets come from match and gap lengths."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(match: Column, index: Column, ends: Column) -> Column:
            fields = {
                "start": ends[index + 1] - length(match),
                "rank": lit(rank),
                "end": ends[index + 1],
                "kind": lit(recognizer.kind),
                "score": _score_match(
                    recognizer, *_context_window(matches, gaps, index)
                ),
                "firm": lit(recognizer.firm),
            }
            return when(
                recognizer.confirm(match),
                struct(*(value.alias(name) for name, value in fields.items())),
            )

        lengths = transform(
            matches, lambda match, index: length(gaps[index]) + length(match)
        )
        return let(
            prefix_scan(lengths, operator.add),
            lambda ends: transform(matches, lambda m, i: build_span(m, i, ends)),
        )

    def build_if_any_valid(matches: Column) -> Column:
        spans = let(
            split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return when(
            exists(matches, lambda match: recognizer.confirm(match)), spans
        ).otherwise(_empty_spans())

    return let(regexp_extract_all(text, lit(recognizer.pattern), 0), build_if_any_valid)


def _context_window(
    matches: Column, gaps: Column, index: Column
) -> tuple[Column, Column]:
    """Return the `CONTEXT_CHARS` characters before and after a match, including any other matches in that range.

    Indexing into a string scans it from the start, so the context is built from adjacent matches and gaps.
    """
    width = lit(CONTEXT_CHARS)

    def extend_left(acc: Column, step: Column) -> Column:
        extended = concat(gaps[index - step], matches[index - step], acc)
        return when(
            (step <= index) & (length(acc) < width), right(extended, width)
        ).otherwise(acc)

    def extend_right(acc: Column, step: Column) -> Column:
        extended = concat(acc, matches[index + step], gaps[index + step + 1])
        return when(
            (index + step < size(matches)) & (length(acc) < width),
            left(extended, width),
        ).otherwise(acc)

    steps = sequence(lit(1), least(size(matches), width))
    before = right(gaps[index], width)
    after = left(gaps[index + 1], width)
    return aggregate(steps, before, extend_left), aggregate(steps, after, extend_right)


def _score_match(recognizer: Recognizer, before: Column, after: Column) -> Column:
    context = concat_ws(" ", before, after)

    def contains_any(words: Sequence[str]) -> Column:
        return context.rlike(
            rf"(?iu)(?<!\p{{L}})(?:{'|'.join(words) or '(?!)'})(?!\p{{L}})"
        ).cast("int")

    adjustment = CONTEXT_BONUS * contains_any(
        recognizer.context
    ) - CONTEXT_PENALTY * contains_any(NEGATIVE_CONTEXT_WORDS)
    return F.round(least(adjustment + recognizer.score, lit(1.0)), 2)
