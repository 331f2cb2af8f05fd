"""Distributed union-find in Spark SQL.

Each iteration attaches every root to its smallest neighbouring root (union), flattens the trees by
pointer jumping (find, with path compression), and keeps only the edges between different trees.
Every tree merges within two iterations, so it converges in ``O(log n)`` iterations. No step
collects a whole component into one task.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from tickloom.llm.stages import settle, with_group_aggregates
from tickloom.operators.frames import MaterializedFrame, checkpoint_to_parquet


def union_find(
    pairs: DataFrame, forest: MaterializedFrame | None = None
) -> MaterializedFrame:
    """Map each ``node`` to ``root``, the smallest node in its connected component, omitting roots.

    ``pairs`` is an edge list with columns ``a`` and ``b``. Pass a previous result as ``forest`` to
    update it incrementally.
    """
    edges = _get_cross_component_edges(pairs, forest)
    while edges.count:
        parents = _compress_paths(
            checkpoint_to_parquet(
                edges.rows.groupBy("node").agg(F.min("root").alias("root"))
            )
        )
        forest = (
            checkpoint_to_parquet(
                find_roots(forest.rows, parents, "root").union(parents.rows)
            )
            if forest
            else parents
        )
        if parents.count == edges.count:
            break
        edges = _get_cross_component_edges(edges.rows.toDF("a", "b"), parents)
    return forest or edges


def find_roots(df: DataFrame, forest: MaterializedFrame, column: str) -> DataFrame:
    """Replace the nodes in ``column`` with their roots."""
    return _replace_with_parent(df, forest, column).drop("parent")


def with_canonical_positions(
    df: DataFrame, duplicates: DataFrame, forest: MaterializedFrame
) -> DataFrame:
    """Return the rows of ``df`` whose ``node`` appears in ``forest`` or ``duplicates``.

    Each row has its position, ``place``, and ``keeper``, the minimum position in its component.
    """
    root_candidates = forest.rows.select(col("root").alias("node")).union(
        duplicates.select("node")
    )
    mappings = forest.rows.union(root_candidates.selectExpr("node", "node AS root"))
    roots = settle(mappings.groupBy("node").agg(F.min("root").alias("root")))
    members = settle(df.select("node", "place").join(roots.for_join(), "node")).rows
    return with_group_aggregates(members, "root", keeper=F.min("place")).drop("root")


def _replace_with_parent(
    df: DataFrame, parents: MaterializedFrame, column: str
) -> DataFrame:
    joined_df = df.join(
        parents.for_join().toDF("child", "parent"), col(column) == col("child"), "left"
    )
    return joined_df.withColumn(column, coalesce("parent", column)).drop("child")


def _get_cross_component_edges(
    pairs: DataFrame, forest: MaterializedFrame | None
) -> MaterializedFrame:
    if forest:
        pairs = find_roots(find_roots(pairs, forest, "a"), forest, "b")
    cross_edges = pairs.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    return checkpoint_to_parquet(cross_edges.distinct())


def _compress_paths(parents: MaterializedFrame) -> MaterializedFrame:
    while True:
        observation = Observation()
        ancestors = _replace_with_parent(
            find_roots(parents.rows, parents, "root"), parents, "root"
        )
        parents = checkpoint_to_parquet(
            ancestors.observe(observation, count("parent").alias("moved")).drop(
                "parent"
            )
        )
        if not observation.get["moved"]:
            return parents
