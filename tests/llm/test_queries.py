"""Tests for behavior shared by all built-in queries."""

import pytest

from fleetloom.llm import queries

QUERIES = [
    queries.exact_duplicates,
    queries.perplexity_quality,
    queries.packed_sequences,
    queries.url_verdicts,
    queries.simhash_components,
    queries.byte_bpe_round_trip,
    queries.rule_quality,
    queries.balanced_shards,
    queries.personal_data,
    queries.predicted_languages,
]
TABLES = {
    "documents": [
        "bigint(NULL) AS doc_id",
        "string(NULL) AS text",
        "string(NULL) AS lang",
    ],
    "labels": ["bigint(NULL) AS doc_id", "int(NULL) AS quality", "int(NULL) AS toxic"],
    "pages": ["bigint(NULL) AS page_id", "string(NULL) AS url"],
}
CONFLICTING_COLUMNS = [
    "key",
    "count",
    "lane",
    "size",
    "kept",
    "ids",
    "text_hash",
    "document",
    "_metadata",
]


@pytest.fixture(scope="module", params=[0, 2], ids=["empty", "null"])
def blank_tables(spark, tmp_path_factory, request) -> tuple[str, int]:
    """Write empty or null-filled input tables and return their directory and row count per table."""
    data_dir = tmp_path_factory.mktemp("blank")
    for name, columns in TABLES.items():
        df = spark.range(request.param).selectExpr(
            *columns, *(f"'extra' AS {col_name}" for col_name in CONFLICTING_COLUMNS)
        )
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir), request.param


@pytest.mark.parametrize("query", QUERIES)
def test_preserves_row_count_for_empty_and_null_input(spark, blank_tables, query):
    data_dir, row_count = blank_tables
    assert len(query(spark, data_dir).collect()) == row_count
