"""Distributed connected components for a single graph, without collecting the graph or any component.

Edges are rewritten until every component is a star rooted at its minimum node ID, by alternating the
large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
The small-star step runs union-find over a whole batch of edges, which eliminates most iterations.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, xxhash64

from fleetloom.operators.skew import join_salted
from fleetloom.sources.scratch import materialize

STAR_SCHEMA = "node long, component long"


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `component`, the minimum node ID it is connected to.

    `edges` has long `src` and `dst` columns. Component roots and isolated nodes are omitted from the result.
    """
    links = edges.filter("src != dst").selectExpr(
        "greatest(src, dst) AS node", "least(src, dst) AS component"
    )
    while True:
        by_node = (
            links.mapInArrow(_merge_batches, STAR_SCHEMA)
            .repartition("node")
            .sortWithinPartitions("node")
        )
        links = materialize(
            by_node.mapInArrow(
                lambda batches: _merge_batches(rebatch_by_key(batches, "node")),
                STAR_SCHEMA,
            )
        )
        if _is_star_forest(links):
            return links
        parents = links.groupBy(col("node").alias("component")).agg(
            F.min("component").alias("onward")
        )
        with_grandparents = join_salted(
            links, materialize(parents), ["component"], "left", salt=xxhash64("node")
        )
        links = with_grandparents.select(
            "node", coalesce("onward", "component").alias("component")
        )


def union_find(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of the given edges and the minimum node ID in each node's component."""
    nodes, indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = indices[: len(src)], indices[len(src) :]
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return nodes, nodes[root]


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge set with the same connectivity: one edge from each non-root node to its root."""
    nodes, roots = union_find(src, dst)
    return nodes[nodes != roots], roots[nodes != roots]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `key` so that no key spans two batches. Group sizes must be bounded."""
    remainder = None
    for batch in filter(len, batches):
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        keys = batch[key].to_numpy()
        last_key_start = int(np.searchsorted(keys, keys[-1]))
        if last_key_start:
            yield batch.slice(0, last_key_start)
        remainder = batch.slice(last_key_start)
    if remainder is not None:
        yield remainder


def _merge_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        merged = to_star_edges(batch["node"].to_numpy(), batch["component"].to_numpy())
        yield pa.record_batch(list(merged), ["node", "component"])


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    endpoints = links.selectExpr(
        "stack(2, node, 1, 0, component, 0, 1) AS (node, outgoing, incoming)"
    )
    role_counts = endpoints.groupBy("node").agg(
        expr("sum(outgoing) + max(incoming) AS roles")
    )
    return role_counts.filter("roles > 1").count() == 0
