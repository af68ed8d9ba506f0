"""Corpus pipeline that turns raw documents into packed training sequences.

Every stage takes the Spark session, the previous stage's output, and the data directory. All stages but
the last preserve the input schema, so each can also be run independently.
Empty input produces empty output. When run as a script, writes the sequences for a data directory.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from fleetloom.llm.exact_dedup import drop_exact_duplicates
from fleetloom.llm.perplexity_filter import classify_by_perplexity, get_trusted_ids
from fleetloom.llm.pii import redact
from fleetloom.llm.queries import pack_documents, packing_report, read_table
from fleetloom.llm.selection import anti_join_documents
from fleetloom.llm.simhash import drop_near_duplicates
from fleetloom.session import build_session
from fleetloom.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no tokens or high perplexity under a model trained on the trusted documents in `labels`.

    Each row is scored on its own text, even when ids are null or duplicated.
    """
    classified = classify_by_perplexity(
        docs, get_trusted_ids(read_table(spark, sf_dir, "labels"))
    )
    return anti_join_documents(docs, classified.filter("NOT kept"))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest, then the smallest id. Null is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per SimHash cluster (3-word shingles, Hamming distance of at most 3)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars` if present. Keeps all rows, including null texts."""
    redacted = redact(docs)
    return (
        redacted.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 4,096-token sequences and return each chunk's placement. Null is treated as empty."""
    return packing_report(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("pii", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    return _apply(STAGES, spark, sf_dir)


def write_sequences(spark: SparkSession, sf_dir: str, output_dir: str) -> None:
    """Like `run`, but write the token ids of the packed sequences to `output_dir`, which must not exist."""
    pack_documents(_apply(STAGES[:-1], spark, sf_dir)).sequences().write.parquet(
        output_dir
    )


def _apply(stages: list[tuple], spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, redact and pack a corpus."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder that holds documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="new folder to write the sequences to"
    )
    arguments = parser.parse_args()
    write_sequences(build_session(), arguments.data, arguments.output)
