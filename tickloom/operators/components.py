"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm
takes O(log^2 n) steps for any graph and never collects a component or a node's neighbours.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tickloom.operators.frames import checkpoint_frame, checkpoint_to_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of an undirected graph to ``root``, the smallest node in its component.

    ``edges`` must have two columns of the same type. Root nodes have no output row of their own.
    """
    current_edges = edges.toDF("node", "root")
    current_edges = checkpoint_frame(
        current_edges.mapInArrow(_contract_local_edges, current_edges.schema)
    ).rows
    while not _is_star_forest(current_edges):
        current_edges = checkpoint_to_parquet(
            _small_star(_large_star(current_edges))
        ).rows
    return current_edges


def _contract_local_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Contract each batch into stars with union-find, shrinking dense clusters before a shuffle."""
    for batch in batches:
        parents = {}
        for edge in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            min_root, max_root = sorted(
                _find_root(endpoint, parents) for endpoint in edge
            )
            if min_root != max_root:
                parents[max_root] = min_root
        nodes = list(parents)
        roots = [_find_root(node, parents) for node in nodes]
        yield pa.RecordBatch.from_pydict({"node": nodes, "root": roots}, batch.schema)


def _find_root(node, parents: dict):
    while node in parents:
        parent = parents[node]
        parents[node] = parents.get(parent, parent)
        node = parents[node]
    return node


def _with_min_root(edges: DataFrame, candidate_edges: DataFrame) -> DataFrame:
    min_roots = candidate_edges.groupBy("node").agg(F.min("root").alias("least"))
    # AQE splits a high-degree node's skewed partition only if both join sides are plain shuffles.
    return edges.join(min_roots.hint("rebalance"), "node", "left")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    reversed_edges = edges.selectExpr("root AS node", "node AS greater")
    return _with_min_root(reversed_edges, edges).selectExpr(
        "greater AS node", "coalesce(least, node) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest node among them."""
    return (
        _with_min_root(edges, edges)
        .selectExpr("IF(root = least, node, root) AS node", "least AS root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root appears in exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    return (
        endpoints.groupBy("node")
        .agg(expr("bool_or(points) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
