"""Predefined queries that run each operator on a full table in a data directory and summarise its output.

The directory contains `documents.parquet` (doc_id, text, lang), `labels.parquet` (doc_id, quality, toxic) and
`pages.parquet` (page_id, url). Tokenizer files are loaded from `tokenizer_dir`, which defaults to the
TOKENIZER_DIR environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from fleetloom.llm import byte_bpe
from fleetloom.llm.exact_dedup import find_duplicates
from fleetloom.llm.expressions import text_or_empty
from fleetloom.llm.language_id import fit_centroids, identify_languages
from fleetloom.llm.packing import PackingResult, pack
from fleetloom.llm.perplexity_filter import classify_by_perplexity, get_trusted_ids
from fleetloom.llm.pii import BASE_RECOGNIZERS, detect_pii
from fleetloom.llm.quality_rules import apply_quality_rules
from fleetloom.llm.sharding import shard_documents
from fleetloom.llm.simhash import find_near_duplicates
from fleetloom.llm.tokenizing import tokenize
from fleetloom.llm.url_filter import (
    classify_urls,
    build_pattern_rules,
    build_site_rules,
)
from fleetloom.llm.word_cache import ID_TYPE
from fleetloom.sources.tables import create_literal_df

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
BYTE_BPE_RANKS = "byte_bpe_multi_50k.tiktoken"
SHARDS = 16
LANGUAGE_FOLDS = 5

SITE_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]
PATTERN_RULES = [
    ("block", "^spam^"),
    ("block", "^casino^"),
    ("block", "^porn^"),
    ("block", "^free-*-download^"),
    ("block", "/wp-login.php^"),
    ("block", "/ads/*/click^"),
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained id and size of each document's duplicate group, ignoring whitespace differences."""
    duplicates = find_duplicates(spark, f"{data_dir}/documents.parquet")
    return duplicates.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model trained on trusted documents, and whether it passes the filter."""
    trusted_ids = get_trusted_ids(read_table(spark, data_dir, "labels"))
    return classify_by_perplexity(
        read_table(spark, data_dir, "documents"), trusted_ids
    ).drop("text_hash")


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the placement of each document piece in 4,096-token training sequences."""
    return packing_report(read_table(spark, data_dir, "documents"), tokenizer_dir)


def pack_documents(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> PackingResult:
    """Tokenize documents and pack them into sequences of 4,096 tokens."""
    return pack(
        tokenize(documents, _tokenizer_file(PACKING_TOKENIZER, tokenizer_dir)),
        END_OF_DOCUMENT_ID,
    )


def packing_report(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the pieces from `pack_documents` with their placements and a checksum in place of their token ids."""
    packing = pack_documents(documents, tokenizer_dir)
    placed_pieces = packing.pieces.withColumn("ids_crc32", crc32("ids")).join(
        packing.placements, "piece_key"
    )
    return placed_pieces.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict for each page's URL, with the site `rule` or `pattern` that determined it."""
    site_rules = build_site_rules(
        create_literal_df(spark, SITE_RULES, "verdict string, host string, path string")
    )
    pattern_rules = build_pattern_rules(
        create_literal_df(spark, PATTERN_RULES, "verdict string, pattern string")
    )
    return classify_urls(
        read_table(spark, data_dir, "pages"), site_rules.union(pattern_rules)
    ).selectExpr(
        "page_id",
        "host",
        "path",
        "if(kind = 'site', rule, NULL) AS rule",
        "verdict",
        "if(kind = 'pattern', rule, NULL) AS pattern",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its connected component of near-duplicates."""
    components = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of its token ids and decoded text."""
    ranks = byte_bpe.read_ranks(_tokenizer_file(BYTE_BPE_RANKS, tokenizer_dir))
    return byte_bpe.decode(
        byte_bpe.encode(read_table(spark, data_dir, "documents"), ranks), ranks
    ).selectExpr(
        "doc_id",
        f"length(ids) div {ID_TYPE.itemsize} AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def rule_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, language reference distances, and `kept` flag."""
    return apply_quality_rules(read_table(spark, data_dir, "documents"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 size-balanced shards. Adding shards requires a full reshard, so `grown_shard` is null."""
    return shard_documents(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), shards=SHARDS
    ).select(
        "doc_id",
        "size",
        crc32(text_or_empty()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's email, IP address, card and phone counts, a digest of those spans, and all PII spans."""
    base_kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return detect_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text. The `held_out` fold (one of five) is excluded from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % LANGUAGE_FOLDS == 0
    predictions = identify_languages(
        documents, fit_centroids(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def _tokenizer_file(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
