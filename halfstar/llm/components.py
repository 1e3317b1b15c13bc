"""Connected components of a graph whose nodes are 64-bit integers.

Each iteration links every node to its smallest neighbour's smallest neighbour and rewires the remaining
edges, as in Liu and Tarjan (2019). This takes O(log^2 n) iterations at worst and never increases the edge
count. Each task also reduces its local edges to a spanning forest, which avoids most of these iterations.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from halfstar.functions.sql import aliased_exprs
from halfstar.operators.joins import HotKeys, lookup
from halfstar.sources.scratch import materialise_with_metrics, release

LINKS_PER_TASK = 1_000_000


def _spanning_forest(edges: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to the smallest node reachable from it through `edges`."""
    nodes, edges = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        edges = roots[edges]
    has_parent = nodes[roots] != nodes
    return pa.record_batch(
        {"node": nodes[has_parent], "parent": nodes[roots][has_parent]}
    )


def _reduce_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_buffer = []
    for batch in batches:
        nodes, neighbours = batch.columns
        edge_buffer.append(
            np.stack(
                [nodes.take(pc.list_parent_indices(neighbours)), neighbours.flatten()]
            )
        )
        if sum(edges.shape[1] for edges in edge_buffer) >= LINKS_PER_TASK:
            yield _spanning_forest(np.hstack(edge_buffer))
            edge_buffer = []
    if edge_buffer:
        yield _spanning_forest(np.hstack(edge_buffer))


def _materialise_edges(graph_df: DataFrame) -> tuple[DataFrame, int]:
    """Materialise edges from a `node` to a smaller `parent`, preserving connectivity, and return them with a partition count."""
    edges_df, metrics = materialise_with_metrics(
        graph_df.mapInArrow(_reduce_edges, "node BIGINT, parent BIGINT"),
        "links",
        n="count(*)",
    )
    return edges_df, max(
        graph_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(metrics["n"] / LINKS_PER_TASK),
    )


def connected_components(graph_df: DataFrame) -> DataFrame:
    """Given (`node`, `neighbours`) rows, return each non-isolated `node` with its component's smallest node as `root`."""
    edges_df, n_partitions = _materialise_edges(graph_df.select("node", "neighbours"))
    while True:
        endpoints_df = edges_df.selectExpr(
            "stack(2, node, parent, parent, NULL) AS (node, parent)"
        )
        is_root_or_leaf = "count(parent) = 0 OR count(parent) = count(*) AND min(parent) = max(parent)"
        nodes_df = endpoints_df.groupBy("node").agg(
            *aliased_exprs(
                root="coalesce(min(parent), node)", is_settled=is_root_or_leaf
            )
        )
        roots_df, metrics = materialise_with_metrics(
            nodes_df.coalesce(n_partitions), "smallest", open="count_if(NOT is_settled)"
        )
        if not metrics["open"]:
            release(edges_df)
            return roots_df.select("node", "root")
        joined_df = lookup(
            edges_df, roots_df.selectExpr("node", "root AS own"), "node", "inner"
        )
        parent_roots_df = roots_df.selectExpr("node AS parent", "root AS above")
        joined_df = lookup(
            joined_df, parent_roots_df, "parent", "inner", HotKeys(edges_df, "parent")
        )
        graph_df = (
            joined_df.selectExpr("IF(parent = own, node, own) AS node", "above")
            .filter("node != above")
            .distinct()
        )
        previous_edges_df = edges_df
        edges_df, n_partitions = _materialise_edges(
            graph_df.selectExpr("node", "array(above) AS neighbours").coalesce(
                n_partitions
            )
        )
        release(previous_edges_df, roots_df)
