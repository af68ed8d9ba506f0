"""Quality rules that compare each document with its language's reference, using only built-in functions.

Each document has two histograms: one of character classes, and one of its language's common words, with a
final bin for all other words. The most frequent words get one bin each and the rest are binned by log2 of
their rank, so even a short text populates the bins of a vocabulary of thousands. A document is rejected if
either histogram's Jensen-Shannon distance from the reference exceeds a threshold. Short texts have high
sampling noise, so each check requires a minimum length, and word thresholds come from texts of similar length.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    desc,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    percentile,
    posexplode,
    regexp_count,
    regexp_replace,
    row_number,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from fleetloom.functions.evaluation import once
from fleetloom.llm.expressions import (
    WHITESPACE,
    WORD,
    array_sum,
    let,
    text_or_empty,
    split_on_whitespace,
)
from fleetloom.operators.joins import broadcast_if_small, join_null_safe
from fleetloom.operators.skew import join_lookup, join_salted
from fleetloom.sources.scratch import materialize

_PLAIN_LETTERS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"
# Uppercase letters, digits and prose punctuation. Plain letters, spaces and other symbols are the remaining classes.
_RARER_CLASSES = (r"\p{Lu}\p{Lt}", r"\p{N}", ".,;:?'\"()\\p{Pd}\\p{Pi}\\p{Pf}¿、。，")
_CLASSES = len(_RARER_CLASSES) + 3
_MAX_BROADCAST_LANGUAGES = 50_000


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet. Distances range from 0 for identical histograms to 1 for disjoint ones."""

    min_words: int = 10
    window_words: int = 5
    max_repeat_percent: int = 20

    max_char_distance: float = 0.2
    min_chars_to_compare: int = 200

    # A word is common if its relative frequency in its language is at least 1 / common_word_one_in.
    common_word_one_in: int = 50_000
    min_common_word_uses: int = 5
    single_word_bins: int = 16
    # Tukey's outer fence, in multiples of (median - Q1), since low-quality documents would skew Q3.
    word_limit_quartile_steps: float = 7.0
    # Lower bound on the threshold, since near-duplicates can shrink (median - Q1) to zero.
    min_word_limit_to_median: float = 1.5
    min_words_to_compare: int = 50

    min_reference_documents: int = 5
    min_reference_words: int = 1000

    @property
    def word_bins(self) -> int:
        """Number of bins for the largest possible common-word vocabulary, plus one for all other words."""
        return (
            self.single_word_bins
            + ((self.common_word_one_in - 1) // self.single_word_bins).bit_length()
            + 1
        )


def apply_quality_rules(
    documents: DataFrame,
    references: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Compute metrics for each full text and check them against `references`, built from `documents` by default.

    Returns `doc_id`, `n_words`, `word_chars`, `n_symbols` (count of `#*$%&|<>`), `n_dup_lines` (non-blank lines
    that duplicate an earlier line), `n_repeat_words` (words in repeated n-grams), `base_failed` (too
    short or too repetitive), `kept`, `char_distance` and `word_distance`. The `word_distance` threshold
    comes from texts in the same language and length band, falling back to the nearest band.

    A distance is null, and its check is skipped, if the text is too short or the language has no
    reference. Documents with a null `lang` are compared with each other, by characters only. A null or empty
    text has no words and fails. Returns one row per input row, including duplicate rows and null ids.
    """
    texts = documents.select("doc_id", "lang", text_or_empty().alias("text"))
    word_refs = (
        materialize(_build_word_references(texts, rules))
        if references is None
        else references
    )
    distances = materialize(_word_distances(texts, word_refs, rules))
    thresholds = (
        materialize(_compute_word_thresholds(distances, rules))
        if references is None
        else references
    )
    with_thresholds = _with_reference(
        distances, thresholds.select("lang", "word_limits")
    )
    word_checks = with_thresholds.select(
        "text_key", "word_distance", _nearest_band_threshold().alias("word_limit")
    )

    metric_cols = inline(
        array(
            let(
                split_on_whitespace(col("text")),
                lambda words: _text_metrics(words, rules),
            )
        )
    )
    metrics = materialize(texts.select("doc_id", "lang", _text_key(), metric_cols))
    char_refs = (
        materialize(_build_char_references(metrics, rules))
        if references is None
        else references
    )

    n_words = col("n_words")
    n_chars = array_sum(col("char_counts"))
    char_distance = jensen_shannon_distance(col("char_counts"), col("char_histogram"))
    with_word_checks = join_salted(metrics, word_checks, ["text_key"], "left")
    scored = _with_reference(
        with_word_checks, char_refs.select("lang", "char_histogram")
    ).withColumns(
        {
            "word_chars": n_chars - n_words,
            "char_distance": when(n_chars >= rules.min_chars_to_compare, char_distance),
        }
    )
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    passes_char_check = zeroifnull("char_distance") <= rules.max_char_distance
    passes_word_check = coalesce(col("word_distance") <= col("word_limit"), lit(True))
    return scored.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (~base_failed & passes_char_check & passes_word_check).alias("kept"),
        *("char_distance", "word_distance"),
    )


def build_language_references(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Build `char_histogram`, `common_words`, `word_histogram` and `word_limits` for each `lang` with enough text.

    Each character class's proportion is the median across documents, making it robust to outliers. Common words
    contain only letters and are sorted by frequency, then in byte order. Each length band has its own threshold.
    """
    texts = documents.select("lang", text_or_empty().alias("text"))
    char_counts = texts.select(
        "lang",
        once(let(split_on_whitespace(col("text")), _char_counts)).alias("char_counts"),
    )
    word_refs = materialize(_build_word_references(texts, rules))
    with_thresholds = word_refs.join(
        _compute_word_thresholds(_word_distances(texts, word_refs, rules), rules),
        "lang",
        "left",
    )
    return materialize(
        _build_char_references(char_counts, rules).join(with_thresholds, "lang", "full")
    )


def jensen_shannon_distance(first: Column, second: Column) -> Column:
    """Compute the base-2 Jensen-Shannon distance between two histograms. Each must have a positive sum."""

    def normalize(counts: Column) -> Column:
        return let(
            array_sum(counts, "double"),
            lambda total: transform(counts, lambda n: try_divide(n, total)),
        )

    def kl_term(p: Column, q: Column) -> Column:
        return when(p == 0, 0.0).otherwise(p * log(2 * p / (p + q)))

    terms = zip_with(
        let(first, normalize),
        let(second, normalize),
        lambda p, q: kl_term(p, q) + kl_term(q, p),
    )
    return sqrt(F.abs(array_sum(terms, "double")) / (2 * math.log(2)))


def _with_reference(df: DataFrame, references: DataFrame) -> DataFrame:
    return join_null_safe(
        df, broadcast_if_small(references, _MAX_BROADCAST_LANGUAGES), ["lang"], "left"
    )


def _build_char_references(char_counts: DataFrame, rules: QualityRules) -> DataFrame:
    char_counts = char_counts.withColumn("chars", array_sum(col("char_counts")))
    char_counts = char_counts.filter(col("chars") >= rules.min_chars_to_compare)
    proportions = [
        try_divide(col("char_counts")[index], col("chars")) for index in range(_CLASSES)
    ]
    # Rounding limits the number of distinct values, which bounds the exact median's aggregation state.
    medians = array(*(F.median(F.round(proportion, 4)) for proportion in proportions))
    lang_stats = char_counts.groupBy("lang").agg(
        medians.alias("char_histogram"), F.count("*").alias("documents")
    )
    return lang_stats.filter(col("documents") >= rules.min_reference_documents).drop(
        "documents"
    )


def _text_key() -> Column:
    return xxhash64("lang", "text").alias("text_key")


def _explode_words(texts: DataFrame) -> DataFrame:
    keyed = texts.filter("lang IS NOT NULL").select("lang", "text", _text_key())
    return keyed.select(
        "lang",
        "text_key",
        posexplode(split_on_whitespace(col("text"))).alias("position", "word"),
    )


def _word_bin(rank: Column, rules: QualityRules) -> Column:
    """Return the histogram bin for a common word's zero-based frequency `rank`."""
    log_bin = length(F.bin(floor(rank / rules.single_word_bins)))
    return when(rank < rules.single_word_bins, rank).otherwise(
        rules.single_word_bins - 1 + log_bin
    )


def _build_word_references(texts: DataFrame, rules: QualityRules) -> DataFrame:
    counts = materialize(
        _explode_words(texts).groupBy("lang", "word").agg(F.count("*").alias("uses"))
    )
    freq, total = col("uses"), col("total")
    totals = materialize(counts.groupBy("lang").agg(F.sum(freq).alias("total")))
    is_frequent = (freq >= rules.min_common_word_uses) & (
        freq * rules.common_word_one_in >= total
    )
    frequent_words = _with_reference(counts, totals).filter(
        is_frequent & (total >= rules.min_reference_words)
    )
    rank = (
        row_number().over(Window.partitionBy("lang").orderBy(desc("uses"), "word")) - 1
    )
    ranked = frequent_words.filter(col("word").rlike(r"^[\p{L}\p{M}]+\z")).withColumn(
        "place", rank
    )
    binned = ranked.withColumn("bin", _word_bin(col("place"), rules))
    lang_stats = binned.groupBy("lang", "total").agg(
        expr("sort_array(collect_list(struct(place, word))).word AS common_words"),
        array(
            *(
                expr(f"sum(if(bin = {index}, uses, 0))")
                for index in range(rules.word_bins - 1)
            )
        ).alias("uses"),
    )
    return lang_stats.select(
        "lang",
        "common_words",
        array_append(freq, total - array_sum(freq)).alias("word_histogram"),
    )


def _word_distances(
    texts: DataFrame, references: DataFrame, rules: QualityRules
) -> DataFrame:
    """Return `lang`, `text_key`, length `band` and `word_distance` for each distinct text eligible for comparison."""
    vocabulary = references.select(
        "lang", posexplode("common_words").alias("place", "word")
    )
    bins = materialize(
        vocabulary.select("lang", "word", _word_bin(col("place"), rules).alias("bin"))
    )
    words = join_lookup(_explode_words(texts), bins, ["lang", "word"], "left")
    text_stats = words.groupBy("lang", "text_key").agg(
        array(
            *(count_if(col("bin") == index) for index in range(rules.word_bins - 1))
        ).alias("uses"),
        F.count("*").alias("total"),
        count_if(col("position") == 0).alias("copies"),
    )
    bin_counts = col("uses")
    n_words = expr("total div copies")
    histograms = references.select("lang", "word_histogram")
    joined = _with_reference(
        text_stats.filter(n_words >= rules.min_words_to_compare), histograms
    )
    distance = jensen_shannon_distance(
        array_append(bin_counts, col("total") - array_sum(bin_counts)),
        col("word_histogram"),
    )
    band = length(F.bin(floor(n_words / max(rules.min_words_to_compare, 1))))
    matched = joined.filter("word_histogram IS NOT NULL")
    return matched.select(
        "lang", "text_key", band.alias("band"), distance.alias("word_distance")
    )


def _compute_word_thresholds(distances: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute a threshold per `lang` and length band with enough distinct texts. Robust to under 50% outliers."""
    quartiles = percentile(F.round("word_distance", 4), [0.25, 0.5]).alias("quartiles")
    bands = distances.groupBy("lang", "band").agg(
        quartiles, F.count("*").alias("documents")
    )
    q1 = col("quartiles")[0]
    median = col("quartiles")[1]
    fence = median + rules.word_limit_quartile_steps * (median - q1)
    threshold = struct(
        "band", greatest(fence, rules.min_word_limit_to_median * median).alias("limit")
    )
    eligible_bands = bands.filter(col("documents") >= rules.min_reference_documents)
    return eligible_bands.groupBy("lang").agg(
        sort_array(collect_list(threshold)).alias("word_limits")
    )


def _nearest_band_threshold() -> Column:
    """Return the nearest band's threshold. A longer band's is scaled up, as noise grows by sqrt(2) when length halves."""

    def to_candidate(entry: Column) -> Column:
        band_diff = entry["band"] - col("band")
        threshold = entry["limit"] * F.pow(lit(2), greatest(band_diff, lit(0)) / 2)
        return struct(
            F.abs(band_diff).alias("gap"),
            band_diff.alias("halvings"),
            threshold.alias("limit"),
        )

    return array_min(transform("word_limits", to_candidate))["limit"]


def _text_metrics(words: Column, rules: QualityRules) -> Column:
    text = col("text")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    counts = {
        "n_words": size(words),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": let(lines, lambda arr: size(arr) - size(array_distinct(arr))),
        "n_repeat_words": _count_repeated_words(words, rules.window_words),
    }
    count_cols = (count.cast("long").alias(name) for name, count in counts.items())
    return struct(*count_cols, _char_counts(words).alias("char_counts"))


def _char_counts(words: Column) -> Column:
    """Count characters by class: spaces (one per word), plain letters, each rarer class, and other symbols.

    Classes are counted by stripping them in turn, so only one simple regex scans the full text.
    """

    def count_classes(remaining: Column, classes: tuple[str, ...]) -> Column:
        if not classes:
            return array(length(remaining))
        return let(
            regexp_replace(remaining, f"[{classes[0]}]+", ""),
            lambda stripped: concat(
                array(length(remaining) - length(stripped)),
                count_classes(stripped, classes[1:]),
            ),
        )

    def prepend_common_counts(rare_counts: Column) -> Column:
        n_plain_letters = length(array_join(words, "")) - array_sum(rare_counts, "int")
        return concat(array(size(words), n_plain_letters), rare_counts)

    rare_chars = regexp_replace(
        regexp_replace("text", "[a-z ]+", ""), f"[{WHITESPACE}{_PLAIN_LETTERS}]+", ""
    )
    return let(
        let(rare_chars, lambda remaining: count_classes(remaining, _RARER_CLASSES)),
        prepend_common_counts,
    )


def _count_repeated_words(words: Column, n: int) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Integers are much cheaper to compare than strings, so n-grams are hashed first, and only those with a duplicate
    hash are compared as strings. To find them, each hash is packed with its start index in the low bits and sorted.
    """

    def hash_ngram(first_word: Column, start: Column) -> Column:
        return xxhash64(first_word, *(words[start + offset] for offset in range(1, n)))

    def unpack_ngram(key: Column) -> Column:
        start = key.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            concat_ws(" ", F.slice(words, start + 1, n)).alias("window"),
            start.alias("start"),
        )

    def count_covered_words(starts: Column) -> Column:
        return array_sum(
            transform(
                starts, lambda start, i: least(get(starts, i + 1) - start, lit(n))
            )
        )

    def count_from_hashes(hashes: Column) -> Column:
        packed_keys = transform(
            hashes, lambda value, start: shiftleft(value, 32) + start
        )
        candidates = transform(
            _filter_duplicated(packed_keys, lambda key: shiftright(key, 32)),
            unpack_ngram,
        )
        n_repeated = let(
            sort_array(
                _filter_duplicated(candidates, lambda ngram: ngram["window"])["start"]
            ),
            count_covered_words,
        )
        return when(size(array_distinct(hashes)) < size(hashes), n_repeated).otherwise(
            0
        )

    return let(
        transform(F.slice(words, 1, greatest(size(words) - n + 1, lit(0))), hash_ngram),
        count_from_hashes,
    )


def _filter_duplicated(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return all elements with a duplicate `key`. Sorting the elements must also sort them by `key`."""

    def keep_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, index: Column) -> Column:
            return (key(value) == key(get(sorted_values, index - 1))) | (
                key(value) == key(get(sorted_values, index + 1))
            )

        return F.filter(sorted_values, is_duplicate)

    return let(sort_array(values), keep_duplicates)
