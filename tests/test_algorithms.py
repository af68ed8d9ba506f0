"""Test the graph, clustering and ranking operators against brute force, on both small- and large-input code paths."""

import itertools
import math
import random
import statistics
from collections import Counter
from fractions import Fraction
from operator import itemgetter

import pytest

from fleetloom.operators.components import find_component_roots
from fleetloom.operators.graphs import MAX_TASK_EDGES, connected_components, pagerank
from fleetloom.operators.kmeans import SUMMARY_GRID_SIZE, assign_centres
from fleetloom.operators.linkage import SAMPLES_PER_BOX, cluster_within_radius
from fleetloom.operators.quantiles import (
    MAX_SORTED_VALUES,
    percentile_rank,
    values_at_ranks,
)
from fleetloom.operators.set_similarity import find_similar_sets
from fleetloom.sources.tables import create_literal_df
from tests import brute_force
from tests.brute_force import group_by_key
from tests.compare import assert_same_rows, collect_rows


@pytest.fixture
def chance():
    return random.Random(4)


@pytest.mark.parametrize("max_task_edges", [MAX_TASK_EDGES, 40])
def test_connected_components(spark, chance, max_task_edges):
    edges = [("chain", node, node + 1) for node in range(-100, 100)] + [
        ("loop", 1, 1),
        ("loop", 2, 3),
        ("loop", 3, 2),
    ]
    edges += [
        ("sparse", chance.randrange(200), chance.randrange(200)) for _ in range(120)
    ]
    components_df = connected_components(
        create_literal_df(spark, edges, "graph string, src bigint, dst bigint"),
        max_task_edges,
    )
    components = group_by_key(collect_rows(components_df), itemgetter(0, 2)).values()
    pairs = [((graph, src), (graph, dst)) for graph, src, dst in edges]
    expected = brute_force.find_components(itertools.chain(*pairs), pairs)
    assert sorted(sorted(row[:2] for row in rows) for rows in components) == sorted(
        map(sorted, expected)
    )
    assert all(rows[0][2] == min(row[1] for row in rows) for rows in components)


def test_components_are_merged_across_batches(spark, chance):
    edges = [
        *itertools.pairwise(chance.sample(range(-500, 500), 400)),
        *((1000 + n, 2000) for n in range(300)),
        (7, 7),
    ]
    roots_df = find_component_roots(
        create_literal_df(
            spark, chance.sample(edges, len(edges)), "src bigint, dst bigint"
        )
    )
    expected = brute_force.find_components(itertools.chain(*edges), edges)
    assert_same_rows(
        roots_df,
        [
            (node, min(nodes))
            for nodes in expected
            for node in nodes
            if node != min(nodes)
        ],
    )


@pytest.mark.parametrize("max_task_edges", [MAX_TASK_EDGES, 10])
def test_pagerank(spark, chance, max_task_edges):
    transitions = {
        "large": [(chance.randrange(15), chance.randrange(20)) for _ in range(90)],
        "small": [(1, 2)],
    }
    edges = [
        (graph, *edge, count)
        for graph in transitions
        for edge, count in Counter(transitions[graph]).items()
    ]
    edges_df = create_literal_df(
        spark, edges, "graph string, src bigint, dst bigint, weight bigint"
    )
    expected = [
        (graph, *node_score)
        for graph in transitions
        for node_score in brute_force.pagerank(transitions[graph], 3).items()
    ]
    assert_same_rows(pagerank(edges_df, 3, max_task_edges=max_task_edges), expected)


@pytest.mark.parametrize("witnesses", [SAMPLES_PER_BOX, 1])
def test_single_linkage_handles_pole_and_antimeridian(spark, chance, witnesses):
    coords = [
        (chance.uniform(52, 52.04), chance.uniform(13, 13.06)) for _ in range(200)
    ]
    coords += [
        (chance.uniform(0, 0.01), chance.choice([-1, 1]) * chance.uniform(179.996, 180))
        for _ in range(20)
    ]
    coords += [
        (chance.uniform(89.99, 90), chance.uniform(-180, 180)) for _ in range(20)
    ] + [(0.0, 0.0)] * 30
    rows = [("g", point_id, *coord) for point_id, coord in enumerate(coords)]
    points_df = create_literal_df(
        spark, rows, "owner string, name bigint, lat double, lng double"
    )
    clusters = group_by_key(
        collect_rows(cluster_within_radius(points_df, "owner", 0.3, witnesses)),
        itemgetter(4),
    ).values()
    assert {
        frozenset(row[1] for row in rows) for rows in clusters
    } == brute_force.find_clusters(dict(enumerate(coords)), 0.3)


@pytest.mark.parametrize("summary_grid", [SUMMARY_GRID_SIZE, 2])
def test_kmeans_converges(spark, chance, summary_grid):
    rows = [
        ("many", blob % 3 + chance.gauss(0, 0.1), blob // 3 + chance.gauss(0, 0.1))
        for blob in list(range(6)) * 20
    ]
    rows += [("two", 1.0, 1.0)] * 9 + [("two", 1.0, 1.5), ("one", -0.5, 0.0)]
    points_df = create_literal_df(spark, rows, "name string, lat double, lng double")
    assigned_df = assign_centres(points_df, ["name"], 4, 1e-6, summary_grid).select(
        "name", "lat", "lng", "centre.*"
    )
    assert_same_rows([row[:3] for row in collect_rows(assigned_df)], rows)
    for name, group_rows in group_by_key(
        collect_rows(assigned_df), itemgetter(0)
    ).items():
        clusters = group_by_key(group_rows, itemgetter(3, 4))
        assert len(clusters) == {"many": 4, "two": 2, "one": 1}[name]
        for centroid, members in clusters.items():
            assert (
                math.dist(
                    centroid,
                    [statistics.mean(row[axis] for row in members) for axis in (1, 2)],
                )
                <= 2e-6
            )
            assert all(
                centroid
                == min(clusters, key=lambda candidate: math.dist(candidate, row[1:3]))
                for row in members
            )


@pytest.mark.parametrize("max_sorted", [MAX_SORTED_VALUES, 5])
def test_values_at_ranks(spark, chance, max_sorted):
    groups = {
        "skewed": [chance.lognormvariate(0, 6) for _ in range(300)] + [-1e12],
        "tied": [1.0] * 95 + [2.0] * 5,
        None: [3.0],
    }
    df = create_literal_df(
        spark,
        [(key, value) for key in groups for value in groups[key]],
        "key string, lag double",
    )
    ranks = {"p50": percentile_rank(50), "p95": percentile_rank(95)}
    expected = [
        (
            key,
            *(
                sorted(values)[math.ceil(Fraction(percentile, 100) * len(values)) - 1]
                for percentile in (50, 95)
            ),
        )
        for key, values in groups.items()
    ]
    assert_same_rows(values_at_ranks(df, ["key"], "lag", ranks, max_sorted), expected)


def test_similar_sets(spark, chance):
    base_sets = [chance.sample(range(-150, 150), 20) for _ in range(3)]
    sets = {
        set_id: set(chance.sample(chance.choice(base_sets), chance.randint(12, 20)))
        for set_id in range(60)
    }
    rows = [
        ("g", set_id, item)
        for set_id in sets
        for item in [*sets[set_id], min(sets[set_id])]
    ]
    rows += [("other", *row[1:]) for row in rows[:9]]
    members_df = create_literal_df(spark, rows, "group string, name long, item long")
    jaccard = {
        (a, b): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a in sets
        for b in sets
        if a < b
    }
    assert Fraction(7, 10) in jaccard.values() and 1 in jaccard.values()
    expected = [
        ("g", *pair, float(score))
        for pair, score in jaccard.items()
        if score >= Fraction(7, 10)
    ]
    assert_same_rows(find_similar_sets(members_df, Fraction(7, 10)), expected)
