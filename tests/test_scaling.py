"""Scalability tests for skew handling and physical query plans."""

from fractions import Fraction

import pytest
from pyspark.sql.functions import spark_partition_id

from fleetloom.cli import discover_queries
from fleetloom.operators.set_similarity import find_similar_sets
from fleetloom.operators.skew import has_hot_key, hot_keys, join_salted
from fleetloom.tracks.positions import VEHICLE_KEYS, build_track_steps

ROWS = 120_000


@pytest.fixture
def cluster_like(spark):
    """Return a session with automatic broadcast joins and AQE disabled to simulate large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


def make_skewed_reports(spark, hot_key_interval: int):
    """Generate synthetic position reports, assigning one in every `hot_key_interval` rows to vehicle 0."""
    return spark.range(ROWS, numPartitions=32).selectExpr(
        "'org' AS organization_id",
        f"string(if(id % {hot_key_interval} = 0, 0, id % 997)) AS vehicle_id",
        "timestamp_seconds(id * 10) AS updated_at",
        "52d AS lat",
        "id / 1e6 AS lng",
    )


def max_partition_size(df) -> int:
    return max(df.groupBy(spark_partition_id()).count().toArrow()["count"].to_pylist())


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_detects_hot_keys_only_in_skewed_data(cluster_like):
    skewed_df = make_skewed_reports(cluster_like, 3)
    uniform_df = make_skewed_reports(cluster_like, 997)
    assert (
        has_hot_key(skewed_df, VEHICLE_KEYS)
        and len(hot_keys(skewed_df, VEHICLE_KEYS)) == 1
    )
    assert not has_hot_key(uniform_df, VEHICLE_KEYS) and not hot_keys(
        uniform_df, VEHICLE_KEYS
    )


def test_track_steps_distribute_hot_key_across_partitions(cluster_like):
    steps_df = build_track_steps(make_skewed_reports(cluster_like, 3)).where(
        "from_at IS NOT NULL"
    )
    assert steps_df.count() == ROWS - 997
    assert max_partition_size(steps_df) < ROWS / 10


def test_salted_join_distributes_hot_key_and_preserves_rows(cluster_like):
    lookup_df = cluster_like.range(900).selectExpr(
        "string(id) AS vehicle_id", "id AS found"
    )
    df = make_skewed_reports(cluster_like, 3)
    joined_df = join_salted(df, lookup_df, ["vehicle_id"], "left")
    assert (
        joined_df.count() == ROWS
        and joined_df.exceptAll(df.join(lookup_df, "vehicle_id", "left")).isEmpty()
    )
    assert max_partition_size(joined_df) < ROWS / 8


def test_salted_join_distributes_duplicates_from_single_file(cluster_like, tmp_path):
    df = cluster_like.range(ROWS, numPartitions=3).selectExpr(
        f"if(id < {ROWS // 3}, 0, id) AS id"
    )
    df.write.parquet(f"{tmp_path}/rows")
    joined_df = join_salted(
        cluster_like.read.parquet(f"{tmp_path}/rows"), cluster_like.range(ROWS), ["id"]
    )
    assert max_partition_size(joined_df) < 2 * ROWS / 32


def test_identical_set_pairs_are_balanced_across_partitions(cluster_like):
    cluster_like.conf.set("spark.sql.adaptive.enabled", "true")
    members_df = cluster_like.range(3000).selectExpr(
        "'g' AS group", "id div 3 AS name", "id % 3 AS item"
    )
    pairs_df = find_similar_sets(members_df, Fraction(7, 10))
    partition_sizes = (
        pairs_df.groupBy(spark_partition_id()).count().toArrow()["count"].to_pylist()
    )
    assert sum(partition_sizes) == 499_500 and max(partition_sizes) < 2 * 499_500 / 32


@pytest.mark.parametrize(
    "name",
    [
        "json_flatten_events",
        "fact_star_join",
        "period_overlaps",
        "hourly_window_audit",
        "vehicle_encounters",
    ],
)
def test_plan_has_no_cross_joins_forced_broadcasts_or_python_udfs(
    cluster_like, small_dir, capsys, name
):
    plan = get_query_plan(discover_queries()[name](cluster_like, small_dir), capsys)
    assert "Scan" in plan
    assert not any(
        node in plan
        for node in (
            "Cartesian",
            "NestedLoop",
            "Broadcast",
            "Python",
            "Pandas",
            "Arrow",
        )
    )
