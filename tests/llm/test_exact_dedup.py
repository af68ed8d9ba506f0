import re
from collections import Counter, defaultdict

from pyspark.sql.functions import length

from fleetloom.llm.exact_dedup import ExactDeduplication
from fleetloom.llm.queries import exact_duplicates
from fleetloom.plain_sql import render_definition
from tests.compare import assert_matches_sql, collect_rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

DEDUP_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


class WeakDigest(ExactDeduplication):
    """Forces hash collisions for nearly all texts, so only the byte comparison can distinguish them."""

    def digest(self, content):
        return (length(content) % 2).cast("string").cast("binary")


def brute_force_dedup(rows) -> Counter:
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups[re.sub(r"[ \t-\r]", "", text or "")].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    ranked = map(sorted, groups.values())
    return Counter(
        (row[2], group[0][2], len(group), not rank)
        for group in ranked
        for rank, row in enumerate(group)
    )


def test_exact_duplicates_matches_reference_sql(spark, medium_dir, tables):
    assert_matches_sql(
        exact_duplicates(spark, medium_dir),
        render_definition("exact_duplicates"),
        tables,
    )


def test_state_survives_restart_and_hash_collisions_do_not_merge_groups(
    spark, tmp_path
):
    input_dir = str(tmp_path / "in box")
    job_dir = str(tmp_path / "job")
    hot_key_rows = [(100 + n, "the same" + " " * (n % 3), "en") for n in range(200)]
    late_rows = [
        (20, generate_text(10) + "\n", "en"),
        (0, "W ord", "en"),
        (21, "Wort", "en"),
        (None, "Two  WORDS\n", "en"),
    ]
    for batch in (
        make_edge_case_rows() + hot_key_rows[:150],
        late_rows + hot_key_rows[150:],
    ):
        documents(spark, batch, "digest", "locator", "_metadata").write.mode(
            "append"
        ).parquet(input_dir)
        WeakDigest(spark, job_dir).catch_up(input_dir)

    actual = WeakDigest(spark, job_dir).read().select(*DEDUP_COLUMNS)
    assert Counter(collect_rows(actual)) == brute_force_dedup(
        make_edge_case_rows() + hot_key_rows + late_rows
    )
    assert list(
        (tmp_path / "job/checkpoint/state").rglob("*.zip")
    ), "the state is kept by RocksDB"
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
