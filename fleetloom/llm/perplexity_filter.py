"""A quality classifier that rejects documents with high perplexity under a language model of trusted text."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    exp,
    expr,
    greatest,
    grouping_id,
    least,
    lit,
    percentile,
    pmod,
    struct,
    try_divide,
)

from fleetloom.llm.kneser_ney import KneserNeyModel, train
from fleetloom.llm.selection import filter_by_ids, text_hash
from fleetloom.operators.joins import broadcast_if_small, with_bloom_filter_match
from fleetloom.operators.skew import join_salted
from fleetloom.sources.scratch import materialize

QUANTILE = 0.99
# Perplexity is noisy for short texts, as is a quantile estimated from few documents.
# The threshold is raised by this factor in those cases, and the margin shrinks as texts and samples grow.
THRESHOLD_MARGIN = 4.0
SHORT_TOKENS = 32
HOLDOUT_MODULUS = 5
MIN_CALIBRATION_DOCUMENTS = 5
MIN_BAND_DOCUMENTS = 20


def get_trusted_ids(labels: DataFrame) -> DataFrame:
    """Return the ids of documents labelled as good `quality` and not labelled as `toxic`."""
    return labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1").select("doc_id")


def classify_by_perplexity(
    documents: DataFrame,
    trusted_ids: DataFrame,
    quantile: float = QUANTILE,
    slack: float = THRESHOLD_MARGIN,
    vocabulary_words: int | None = None,
) -> DataFrame:
    """Return `doc_id`, `lang`, `n_tokens`, `perplexity`, `threshold`, `kept` and `text_hash` for each full text.

    All documents whose `doc_id` is in `trusted_ids` are used, split by text hash: 80% train a Kneser-Ney
    model, and the other 20% are held out to calibrate the thresholds on unseen good text. A document's
    threshold is the `quantile` of the held-out scores for its language and length band, where bands grow by a
    factor of four. It falls back to the language's quantile if the band has too few scores, then to the global
    quantile if `lang` is null or also has too few. With no held-out scores there is no threshold. The threshold
    is multiplied by `slack` for up to `SHORT_TOKENS` tokens or `MIN_CALIBRATION_DOCUMENTS` scores, and by the
    n-th root of `slack` for n times as many.

    A document is kept if its perplexity doesn't exceed the threshold. A null, empty or blank text has no
    perplexity and is not kept. The result has one row per input row, each scored on its own text, even
    when ids are null or duplicated.
    """
    documents = documents.select("doc_id", "lang", "text", text_hash())
    is_held_out = pmod("text_hash", lit(HOLDOUT_MODULUS)) == 0
    model = train(
        filter_by_ids(
            documents.filter(~is_held_out).select("doc_id", "text"), trusted_ids
        ),
        vocabulary_words,
    )
    scored = _score_rows(model, documents).withColumn(
        "band", expr("(length(bin(n_tokens)) - 1) div 2")
    )

    calibration = filter_by_ids(
        scored.filter(is_held_out & (col("n_tokens") > 0)), trusted_ids
    )
    by_band, by_language, overall = _compute_quantiles(calibration, quantile)
    stats = coalesce("of_band", "of_language", "of_all")
    uncertainty = greatest(
        try_divide(lit(SHORT_TOKENS), "n_tokens"),
        MIN_CALIBRATION_DOCUMENTS / stats["rows"],
    )
    log_threshold = stats["quantile"] + math.log(slack) * least(uncertainty, lit(1.0))
    joined = (
        scored.join(by_band, ["lang", "band"], "left")
        .join(by_language, "lang", "left")
        .crossJoin(overall)
    )
    return joined.select(
        "doc_id",
        "lang",
        "n_tokens",
        exp("log_perplexity").alias("perplexity"),
        exp(log_threshold).alias("threshold"),
        (
            (col("n_tokens") > 0)
            & coalesce(col("log_perplexity") <= log_threshold, lit(True))
        ).alias("kept"),
        "text_hash",
    )


def _score_rows(model: KneserNeyModel, documents: DataFrame) -> DataFrame:
    """Score each row and materialize the result, replacing `text` with `n_tokens` and `log_perplexity`."""
    # Ids compress far better than hashes in the shuffle, so only potentially ambiguous ids get a hashed surrogate key.
    ambiguous_ids = materialize(
        documents.groupBy("doc_id").count().filter("count > 1 OR doc_id IS NULL")
    )
    flagged = with_bloom_filter_match(
        documents, ambiguous_ids, ["doc_id"], "is_ambiguous"
    )
    keyed = flagged.withColumn(
        "key", expr("if(is_ambiguous, xxhash64(doc_id, text_hash), bigint(doc_id))")
    )
    metadata = materialize(keyed.select("key", "doc_id", "lang", "text_hash"))
    totals = model.score(keyed.selectExpr("key AS doc_id", "text")).withColumnRenamed(
        "doc_id", "key"
    )
    scores = totals.join(metadata.groupBy("key").count(), "key").withColumn(
        "n_tokens", expr("n_tokens div count")
    )
    return materialize(
        join_salted(metadata, materialize(scores.drop("count")), ["key"]).drop("key")
    )


def _compute_quantiles(
    calibration: DataFrame, quantile: float
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Compute the `log_perplexity` quantile and row count per band and language (given enough rows), and overall."""
    # Rounding bounds the exact percentile's aggregation state by the number of distinct values, not the row count.
    quantile_col = percentile(F.round("log_perplexity", 2), quantile).alias("quantile")
    stats_col = struct(quantile_col, count("*").alias("rows")).alias("level")
    stats = materialize(
        calibration.rollup("lang", "band").agg(stats_col, grouping_id().alias("pooled"))
    )
    by_band = stats.filter(f"pooled = 0 AND level.rows >= {MIN_BAND_DOCUMENTS}")
    by_language = stats.filter(
        f"pooled = 1 AND level.rows >= {MIN_CALIBRATION_DOCUMENTS}"
    )
    return (
        broadcast_if_small(by_band.selectExpr("lang", "band", "level AS of_band")),
        broadcast_if_small(by_language.selectExpr("lang", "level AS of_language")),
        broadcast(stats.filter("pooled = 3").agg(F.max("level").alias("of_all"))),
    )
