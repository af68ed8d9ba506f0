import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from fleetloom.llm.queries import balanced_shards
from fleetloom.llm.sharding import shard_documents, write_shards
from tests.compare import collect_rows
from tests.llm.corpus import documents, make_edge_case_rows, read_table_rows


def shard_sizes(rows) -> dict[int, int]:
    """Return each shard's size in bytes, asserting that its slots are contiguous from zero."""
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    assert all(
        sorted(row.slot for row in group) == list(range(len(group)))
        for group in rows_by_shard.values()
    )
    return {
        shard: sum(row["size"] for row in group)
        for shard, group in rows_by_shard.items()
    }


def test_query_creates_16_balanced_shards_and_colocates_duplicates(spark, medium_dir):
    results = balanced_shards(spark, medium_dir).collect()
    expected = [
        (n, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for n, text, _ in read_table_rows(medium_dir)
    ]
    assert sorted(row[:3] for row in results) == sorted(expected)
    sizes = shard_sizes(results)
    assert sorted(sizes) == list(range(16))
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(
        size for _, size, _ in expected
    )
    assert len({(row.text_crc32, row.shard) for row in results}) == len(
        {row.text_crc32 for row in results}
    )


def test_splits_widest_dimension_until_target_size_is_reached(spark, tmp_path):
    grid = spark.range(400).selectExpr(
        "id AS doc_id", "lpad(id, 9, '0') AS text", "id % 20 AS x", "id div 20 AS y"
    )
    write_shards(
        shard_documents(grid, ["x", "y"], target_bytes=1000), str(tmp_path / "shards")
    )
    for shard in range(4):
        files = sorted((tmp_path / f"shards/shard={shard}").glob("*.parquet"))
        rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert [row["slot"] for row in rows] == list(range(100))
        assert {(row["x"] // 10, row["y"] // 10) for row in rows} == {divmod(shard, 2)}


def test_splits_heavily_duplicated_text_to_balance_shards(spark):
    rows = [
        (n, "the same!" if n % 2 else f"{n:09}", "en" if n % 7 else None)
        for n in range(3000)
    ]
    sizes = shard_sizes(
        shard_documents(documents(spark, rows), ["lang"], shards=5).collect()
    )
    assert len(sizes) == 5 and max(sizes.values()) - min(sizes.values()) <= 20


def test_preserves_edge_case_rows_and_columns(spark):
    corpus = documents(
        spark, make_edge_case_rows(), "point", "key", "document", "shard"
    )
    result_df = shard_documents(corpus, shards=3)
    assert result_df.columns == [
        "doc_id",
        "text",
        "lang",
        "point",
        "key",
        "document",
        "size",
        "shard",
        "slot",
    ]
    rows = result_df.collect()
    assert Counter(row[:6] for row in rows) == Counter(
        (*row, "extra", "extra", "extra") for row in make_edge_case_rows()
    )
    assert sum(shard_sizes(rows).values()) == sum(
        len((text or "").encode()) + 1 for _, text, _ in make_edge_case_rows()
    )
    assert collect_rows(shard_documents(documents(spark, []), shards=4)) == []
