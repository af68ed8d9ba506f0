from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from fleetloom.llm.selection import (
    filter_by_ids,
    semi_join_documents,
    text_hash,
    anti_join_documents,
)
from fleetloom.session import with_settings
from fleetloom.sources.scratch import materialize
from fleetloom.sources.tables import create_literal_df
from tests.compare import collect_rows
from tests.llm.corpus import documents, make_edge_case_rows

NO_BROADCASTS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.mark.parametrize("max_broadcast", [0, 100])
def test_selects_same_rows_with_and_without_broadcast(spark, max_broadcast):
    ids = [10, 10, None, 4, 99]
    corpus = documents(spark, make_edge_case_rows())
    ids_df = create_literal_df(spark, list(zip(ids)), "doc_id long")
    expected = Counter(row for row in make_edge_case_rows() if row[0] in ids)
    assert (
        Counter(collect_rows(filter_by_ids(corpus, ids_df, max_broadcast))) == expected
    )

    rows = make_edge_case_rows() + [(10, "another text", "en"), (None, None, None)]
    corpus = documents(spark, rows)
    keys_df = documents(spark, list(expected.elements())).select("doc_id", text_hash())
    assert (
        Counter(collect_rows(semi_join_documents(corpus, keys_df, max_broadcast)))
        == expected
    )
    assert (
        Counter(collect_rows(anti_join_documents(corpus, keys_df, max_broadcast)))
        == Counter(rows) - expected
    )


def test_skewed_join_key_is_spread_across_partitions(spark):
    ids_df = spark.range(90_000, numPartitions=1).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id"
    )
    corpus = materialize(
        ids_df.selectExpr(
            "*", "string(doc_id) AS text", "1 AS key", "2 AS lane", "3 AS _metadata"
        )
    )
    with with_settings(spark, NO_BROADCASTS):
        unmatched_df = anti_join_documents(
            corpus,
            corpus.filter("doc_id = 1").select("doc_id", text_hash()),
            max_broadcast=0,
        )
        partition_sizes = [
            size
            for _, size in collect_rows(
                unmatched_df.groupBy(spark_partition_id()).count()
            )
        ]
    assert (unmatched_df.dtypes, sum(partition_sizes)) == (corpus.dtypes, 89_999)
    assert max(partition_sizes) < 2 * 90_000 / 16
