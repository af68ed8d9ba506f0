from collections import Counter

import corpus_pipeline
from fleetloom.sources.scratch import materialize
from fleetloom.sources.tables import create_literal_df
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def test_each_stage_transforms_documents_and_preserves_schema(spark, tmp_path):
    clean_rows = [(n, generate_text(n), "en") for n in range(100, 160)]
    # The spam text and email address are synthetic.
    injected_rows = [
        (200, "BUY!! NOW!! " * 80, "en"),
        (201, generate_text(100).replace(" ", "  "), "en"),
        (202, generate_text(8, 30_000) + " the", "en"),
        (203, generate_text(203, 400) + " ann@example.com", None),
        (204, generate_text(204), "en"),
        (204, generate_text(204).lower(), "en"),
    ]
    labels = [(doc_id, 1, 0) for doc_id, _, _ in clean_rows] + [(200, 0, None)]
    create_literal_df(spark, labels, LABELS_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    rows = (
        clean_rows
        + injected_rows
        + [row for row in make_edge_case_rows() if row[0] in (1, 2, 3, 8, 10, 11, None)]
    )
    docs = documents(
        spark, rows, "kept", "place", "locator", "rows", "ids", "_metadata"
    )
    docs = docs.selectExpr("*", "bigint(length(text)) AS n_chars")
    schema = docs.dtypes
    expected_ids = Counter(row[0] for row in rows)

    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, ([1, 2, 3, 200], [100, 10, 11], [202, 204], [])
    ):
        docs = materialize(stage(spark, docs, str(tmp_path)))
        expected_ids -= Counter(dropped_ids)
        assert (
            docs.dtypes,
            Counter(row.doc_id for row in docs.select("doc_id").collect()),
        ) == (schema, expected_ids), name
    redacted = docs.filter("doc_id = 203").first()
    assert (redacted.text, redacted.n_chars) == (
        generate_text(203, 400) + " <EMAIL>",
        len(redacted.text),
    )

    packed_df = corpus_pipeline.pack_sequences(spark, docs, str(tmp_path))
    assert (
        Counter(row.doc_id for row in packed_df.filter("piece = 0").collect())
        == expected_ids
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    create_literal_df(spark, [], LABELS_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
