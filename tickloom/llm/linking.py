"""Clustering of LSH buckets into connected components of exactly verified pairs, in Spark SQL.

Any two similar nodes that share a bucket end up in the same component, without enumerating all
pairs of a large bucket:

1. Each member is verified against its bucket's pivot, the member with the most bucket collisions
   overall. In a group of near-duplicates that is the original, so this resolves most groups.
2. Only buckets whose non-pivot members still span multiple components remain. In small buckets,
   pairs from different components are verified directly. Members of larger buckets go through a
   prefix filter (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008),
   which has no false negatives and skips pairs within a token's largest component.
   On both paths, a bitmap filter (Sandes et al., 2017) first prunes provably dissimilar pairs.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    desc,
    explode,
    expr,
    lead,
    least,
    struct,
    xxhash64,
)

from tickloom.functions import with_optimizer_barrier
from tickloom.llm.stages import settle, with_group_aggregates
from tickloom.llm.union_find import find_roots, union_find
from tickloom.operators.frames import MaterializedFrame

# Up to this size, direct verification is cheaper than prefix filtering. Both paths are exact.
SMALL_BUCKET_SIZE = 16

# Prevents floating-point error from rejecting a similarity exactly at the threshold.
_TOLERANCE = 1e-9

_BITMAP_WORDS = 16


@dataclass(frozen=True)
class Jaccard:
    """Defines the unweighted or weighted Jaccard similarity between two nodes' values.

    ``prepare`` converts a value to a set, ``compare`` returns the similarity of two such sets, and
    ``elements`` returns the columns that explode a set into distinct ``token`` and ``weight`` rows.
    For pairs below the threshold, ``compare`` may return any value that is also below it.
    """

    threshold: float
    prepare: Callable[[Column], Column]
    compare: Callable[[Column, Column], Column]
    elements: Callable[[Column], Sequence[Column]]


def cluster_lsh_buckets(
    signatures: DataFrame,
    fetch_values: Callable[[DataFrame], DataFrame],
    jaccard: Jaccard,
) -> MaterializedFrame:
    """Return the :func:`~tickloom.llm.union_find.union_find` forest of similar colliding nodes.

    ``signatures`` has one row per ``node`` with its array of ``buckets``; null buckets are skipped.
    ``fetch_values`` takes the nodes that share a bucket and returns their ``node`` and ``value``.
    """
    collisions = find_bucket_collisions(signatures)
    return cluster_bucket_collisions(
        collisions,
        fetch_values(settle(collisions.select("node").distinct()).for_join()),
        jaccard,
    )


def find_bucket_collisions(signatures: DataFrame) -> DataFrame:
    """Return one materialized row per ``node`` and ``bucket``, for buckets with multiple nodes."""
    members = signatures.select("node", explode("buckets").alias("bucket")).dropna()
    shared_buckets = settle(
        members.groupBy("bucket").agg(count("*").alias("crowd")).filter("crowd > 1")
    )
    total_bucket_size = F.sum("crowd").over(Window.partitionBy("node"))
    return settle(
        members.join(shared_buckets.for_join(), "bucket").withColumn(
            "reach", total_bucket_size
        )
    ).rows


def cluster_bucket_collisions(
    collisions: DataFrame, values: DataFrame, jaccard: Jaccard
) -> MaterializedFrame:
    """Like :func:`cluster_lsh_buckets`, given :func:`find_bucket_collisions` output and node values."""
    values = settle(values).rows
    pivot = F.max(struct("reach", "node"))["node"]
    non_pivots = settle(
        with_group_aggregates(collisions, "bucket", pivot=pivot).filter("node != pivot")
    ).rows
    forest = union_find(
        _verify_pairs(non_pivots.selectExpr("node AS a", "pivot AS b"), values, jaccard)
    )

    member_roots = find_roots(
        non_pivots.filter("crowd > 2").withColumn("root", col("node")), forest, "root"
    )
    bucket_status = member_roots.groupBy("bucket").agg(
        (F.min("root") != F.max("root")).alias("split")
    )
    unresolved_buckets = settle(bucket_status.filter("split").select("bucket"))
    if not unresolved_buckets.count:
        return forest
    unresolved_members = settle(
        member_roots.join(unresolved_buckets.for_join(), "bucket")
    ).rows
    max_bucket_size = F.max("crowd").alias("crowd")
    nodes = values.join(
        settle(
            unresolved_members.groupBy("node", "root").agg(max_bucket_size)
        ).for_join(),
        "node",
    )
    profiles = settle(_build_set_profiles(_tokens(nodes, jaccard))).rows.hint("merge")

    small_bucket_members = unresolved_members.filter(col("crowd") <= SMALL_BUCKET_SIZE)
    small_bucket_pairs = (
        small_bucket_members.selectExpr("bucket", "node AS a", "root")
        .join(
            small_bucket_members.selectExpr(
                "bucket", "node AS b", "root AS other_root"
            ),
            "bucket",
        )
        .filter("root < other_root")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
        .join(profiles.toDF("a", "x"), "a")
        .join(profiles.toDF("b", "y"), "b")
        .filter(_passes_bitmap_filter(jaccard))
    )
    # Repartition by node before exploding, to avoid shuffling the far more numerous tokens.
    n_partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    large_bucket_tokens = _tokens(
        nodes.filter(col("crowd") > SMALL_BUCKET_SIZE).repartition(
            n_partitions, "node"
        ),
        jaccard,
    )
    pairs = small_bucket_pairs.select("a", "b").union(
        _prefix_filter_candidates(large_bucket_tokens, profiles, jaccard)
    )
    return union_find(_verify_pairs(pairs, values, jaccard), forest)


def _verify_pairs(pairs: DataFrame, values: DataFrame, jaccard: Jaccard) -> DataFrame:
    pair_values = (
        pairs.distinct()
        .join(values.toDF("a", "x"), "a")
        .join(values.toDF("b", "y"), "b")
    )
    sets = pair_values.select(
        "a", "b", *(jaccard.prepare(col(side)).alias(side) for side in "xy")
    )
    scored = sets.select(
        "a", "b", jaccard.compare(col("x"), col("y")).alias("similarity")
    )
    is_similar = with_optimizer_barrier(
        col("similarity") >= jaccard.threshold - _TOLERANCE
    )
    return (
        scored.select("a", "b", is_similar.alias("similar"))
        .filter("similar")
        .drop("similar")
    )


def _tokens(nodes: DataFrame, jaccard: Jaccard) -> DataFrame:
    sets = nodes.select("node", "root", jaccard.prepare(col("value")).alias("set"))
    return sets.select("node", "root", *jaccard.elements(col("set")))


def _build_set_profiles(tokens: DataFrame) -> DataFrame:
    """Summarize each set by its total weight, its minimum weight and an XOR bitmap of its tokens."""
    word_exprs = ", ".join(
        f"bit_xor(IF(word = {n}, flipped, 0L)) AS word{n}" for n in range(_BITMAP_WORDS)
    )
    token_bits = tokens.selectExpr(
        "node",
        "weight",
        f"shiftright(token, 6) & {_BITMAP_WORDS - 1} AS word",
        "shiftleft(1L, int(token & 63)) AS flipped",
    )
    profile_expr = f"struct(sum(weight) AS total, min(weight) AS lightest, {word_exprs}) AS profile"
    return token_bits.groupBy("node").agg(expr(profile_expr))


def _passes_bitmap_filter(jaccard: Jaccard) -> Column:
    """Compare the profiles ``x`` and ``y``. Each differing bit implies a token in only one set."""
    hamming_distance = " + ".join(
        f"bit_count(x.word{n} ^ y.word{n})" for n in range(_BITMAP_WORDS)
    )
    max_diff_ratio = (1 - jaccard.threshold) / (1 + jaccard.threshold) + 2 * _TOLERANCE
    return (
        expr(
            f"({hamming_distance}) * least(x.lightest, y.lightest) / (x.total + y.total)"
        )
        <= max_diff_ratio
    )


def _prefix_filter_candidates(
    tokens: DataFrame, profiles: DataFrame, jaccard: Jaccard
) -> DataFrame:
    """Return a superset of the similar pairs whose nodes have different roots.

    With tokens ordered rarest first, the overlap of two sets is bounded by either set's suffix
    weight (``rest``) from their first common token. Similar sets must overlap by ``t / (1 + t)`` of
    their combined weight. A near-duplicate's unique tokens sort first, so one with many of them
    generates no candidates.

    To avoid emitting a pair once per common token, tokens that occur in the same nodes
    (``holders``) are grouped together, and pairs that also share the next ``rarer`` token are
    skipped because they already matched on it.
    """
    threshold = jaccard.threshold - 2 * _TOLERANCE
    min_overlap_ratio = threshold / (1 + threshold)
    shared_tokens = settle(
        tokens.groupBy("token", "root")
        .agg(
            count("*").alias("members"), bit_xor(xxhash64("node")).alias("fingerprint")
        )
        .groupBy("token")
        .agg(
            F.sum("members").alias("uses"),
            bit_xor("fingerprint").alias("holders"),
            F.max(struct("members", "root"))["root"].alias("main_root"),
        )
        .filter("uses > 1")
    )
    node_window = Window.partitionBy("node").orderBy(desc("uses"), desc("holders"))
    total_weight, suffix_weight = (
        F.sum("weight").over(node_window.rowsBetween(Window.unboundedPreceding, end))
        for end in (Window.unboundedFollowing, Window.currentRow)
    )
    prefixes = settle(
        tokens.join(shared_tokens.for_join(), "token", "left")
        .groupBy("node", "root", "holders", "uses", expr("root = main_root AS in_main"))
        .agg(F.sum("weight").alias("weight"))
        .withColumns(
            {
                "total": total_weight,
                "rest": suffix_weight,
                "rarer": lead("holders").over(node_window),
            }
        )
        .filter(col("uses").isNotNull() & (col("rest") >= threshold * col("total")))
        .select(
            "node",
            "holders",
            "in_main",
            struct("root", "total", "rest", "rarer").alias("p"),
        )
    ).rows.join(profiles, "node")

    # Members of a token's largest component join with all other nodes, but never with each other.
    probes = prefixes.toDF("a", "holders", "in_main", "p", "x").withColumn(
        "in_main", expr("explode(IF(in_main, array(false), array(false, true)))")
    )
    # The set with the larger total weight is the probe, so the indexed set needs a shorter prefix.
    indexed = prefixes.filter(col("p.rest") >= 2 * min_overlap_ratio * col("p.total"))
    return (
        probes.join(
            indexed.toDF("b", "holders", "in_main", "q", "y"), ["holders", "in_main"]
        )
        .filter(
            "p.root != q.root AND q.total <= p.total AND (p.rarer = q.rarer) IS NOT TRUE"
        )
        .filter(
            least("p.rest", "q.rest") >= min_overlap_ratio * expr("p.total + q.total")
        )
        .filter(_passes_bitmap_filter(jaccard))
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
    )
