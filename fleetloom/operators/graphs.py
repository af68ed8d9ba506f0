"""Graph algorithms for many independent graphs with highly skewed sizes.

Edges are rows with a `graph` column and long `src` and `dst` node IDs. Each graph's edges are counted
first. Graphs with at most `MAX_TASK_EDGES` edges are solved in a single task with NumPy, which avoids a
Spark job per iteration. Larger graphs are solved with distributed joins and are never collected.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    min_by,
    xxhash64,
    zeroifnull,
)

from fleetloom.operators.components import union_find
from fleetloom.operators.skew import join_salted
from fleetloom.sources.scratch import materialize

MAX_TASK_EDGES = 1_000_000


def connected_components(
    edges: DataFrame, max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Return `graph`, `node` and `component` for each node with an edge. A component's ID is its minimum node ID.

    A large graph is contracted until it fits in one task: every node merges into the node with the lowest
    hash among itself and its neighbours. Each round removes a roughly constant fraction of the nodes, so even
    a long path takes a logarithmic number of rounds (Bögeholz, Brand and Todor, ICDE 2020).
    """
    return _compute_components(
        edges.select("graph", "src", "dst"), max_task_edges, depth=0
    )


def pagerank(
    edges: DataFrame,
    iterations: int,
    damping: float = 0.85,
    max_task_edges: int = MAX_TASK_EDGES,
) -> DataFrame:
    """Return `graph`, `node` and PageRank `score` after exactly `iterations` iterations from uniform scores.

    Each node distributes its score in proportion to the `weight` of its outgoing edges. Dangling nodes
    distribute theirs evenly over all nodes in the graph. Scores sum to 1 within each graph.
    """
    small, large = _split_by_size(
        edges.select("graph", "src", "dst", "weight"), max_task_edges
    )
    scores = small.groupBy("graph").applyInPandas(
        lambda graph: _pagerank_in_task(graph, iterations, damping),
        _result_schema(edges, "node long, score double"),
    )
    return (
        scores
        if large is None
        else scores.unionByName(_pagerank_by_joins(large, iterations, damping))
    )


def _split_by_size(
    edges: DataFrame, max_task_edges: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split `edges` into graphs that fit in one task and oversized graphs (None if there are none)."""
    edges = materialize(edges)
    oversized = edges.groupBy("graph").count().where(col("count") > max_task_edges)
    if oversized.isEmpty():
        return edges, None
    oversized = materialize(oversized)
    return edges.join(oversized, "graph", "left_anti"), edges.join(
        oversized, "graph", "left_semi"
    )


def _result_schema(edges: DataFrame, columns_ddl: str) -> str:
    return f"graph {edges.schema['graph'].dataType.simpleString()}, {columns_ddl}"


def _compute_components(edges: DataFrame, max_task_edges: int, depth: int) -> DataFrame:
    small, large = _split_by_size(edges, max_task_edges)
    solved = small.groupBy("graph").applyInPandas(
        _components_in_task, _result_schema(edges, "node long, component long")
    )
    if large is None:
        return solved

    candidates = large.selectExpr(
        "graph", "stack(4, src, dst, dst, src, src, src, dst, dst) AS (node, choice)"
    )
    min_hash_node = min_by("choice", xxhash64("choice", lit(depth)))
    leaders = materialize(
        candidates.groupBy("graph", "node").agg(min_hash_node.alias("leader"))
    )
    contracted = large
    for endpoint in ("src", "dst"):
        contracted = contracted.join(
            leaders.withColumnRenamed("node", endpoint), ["graph", endpoint]
        )
        contracted = contracted.drop(endpoint).withColumnRenamed("leader", endpoint)
    leader_components = _compute_components(
        contracted.where("src != dst").distinct(), max_task_edges, depth + 1
    )
    expanded = leaders.join(
        leader_components.withColumnRenamed("node", "leader"),
        ["graph", "leader"],
        "left",
    )
    members = materialize(
        expanded.select(
            "graph", "node", coalesce("component", "leader").alias("leader")
        )
    )
    component_ids = materialize(
        members.groupBy("graph", "leader").agg(F.min("node").alias("component"))
    )
    return materialize(
        solved.union(
            join_salted(members, component_ids, ["graph", "leader"]).drop("leader")
        )
    )


def _index_nodes(edges: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct nodes and each edge's source and destination as indices into that array."""
    nodes, indices = np.unique(
        np.concatenate([edges.src, edges.dst]), return_inverse=True
    )
    return nodes, indices[: len(edges)], indices[len(edges) :]


def _components_in_task(edges: pd.DataFrame) -> pd.DataFrame:
    nodes, roots = union_find(edges.src.to_numpy(), edges.dst.to_numpy())
    return pd.DataFrame(
        {"graph": edges.graph.iloc[0], "node": nodes, "component": roots}
    )


def _pagerank_in_task(
    edges: pd.DataFrame, iterations: int, damping: float
) -> pd.DataFrame:
    nodes, src, dst = _index_nodes(edges)
    num_nodes = len(nodes)
    weight = edges.weight.to_numpy(float)
    out_weight = np.bincount(src, weight, num_nodes)
    score = np.full(num_nodes, 1 / num_nodes)
    for _ in range(iterations):
        contribs = (
            np.bincount(dst, score[src] * weight / out_weight[src], num_nodes)
            + score[out_weight == 0].sum() / num_nodes
        )
        score = (1 - damping) / num_nodes + damping * contribs
    return pd.DataFrame({"graph": edges.graph.iloc[0], "node": nodes, "score": score})


def _pagerank_by_joins(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    endpoints = edges.selectExpr(
        "graph", "stack(2, src, weight, dst, NULL) AS (node, weight)"
    )
    degrees = endpoints.groupBy("graph", "node").agg(F.sum("weight").alias("outgoing"))
    node_counts = materialize(degrees.groupBy("graph").agg(count("*").alias("size")))
    scores = materialize(
        degrees.join(node_counts, "graph").withColumn("score", 1 / col("size"))
    )
    for _ in range(iterations):
        contribs = (
            edges.join(scores.withColumnRenamed("node", "src"), ["graph", "src"])
            .groupBy("graph", col("dst").alias("node"))
            .agg(expr("sum(score * weight / outgoing) AS passed"))
        )
        dangling = scores.groupBy("graph").agg(
            expr("sum(if(outgoing IS NULL, score / size, 0)) AS scattered")
        )
        score = (1 - damping) / col("size") + damping * (
            zeroifnull("passed") + col("scattered")
        )
        updated = scores.join(materialize(dangling), "graph").join(
            contribs, ["graph", "node"], "left"
        )
        scores = materialize(updated.withColumn("score", score).select(*scores.columns))
    return scores.select("graph", "node", "score")
