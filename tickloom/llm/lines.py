"""Corpus-wide removal of near-duplicate lines, in pure Spark SQL.

Identical lines are deduplicated first, with map-side partial aggregation. Every distinct line gets
a MinHash signature over all its character shingles, split into LSH bands. Lines that match in a
band are verified by exact Jaccard similarity and clustered (see :mod:`tickloom.llm.linking`). Lines
and shingles are identified by 64-bit hashes.
"""

import random
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_min,
    array_union,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    encode,
    explode,
    expr,
    first,
    greatest,
    least,
    length,
    lit,
    posexplode,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    trim,
    when,
    xxhash64,
    zip_with,
)

from tickloom.functions import bind
from tickloom.llm.columns import WORD_PATTERN, unnest_columns, nest_columns
from tickloom.llm.linking import (
    Jaccard,
    find_bucket_collisions,
    cluster_bucket_collisions,
)
from tickloom.llm.stages import settle, materialize_columnar
from tickloom.llm.union_find import with_canonical_positions
from tickloom.session import session_settings

_MINHASH_SPARK_CONF = {
    # Each task has one group per line, which exceeds the default capacity of Spark's fast hash map.
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "20",
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "true",
    # The hash multiplications cannot overflow, so skip the ANSI overflow checks.
    "spark.sql.ansi.enabled": "false",
}

# Updating a line's minima costs more than hashing a shingle, so batch several shingles per row.
# Spark generates code for each shingle and minimum, so larger batches become slower again.
_SHINGLES_PER_ROW = 16

# Expected number of a line's shingles below the cutoff. One minimum in 160,000 misses the cutoff.
_SHINGLES_BELOW_CUTOFF = 12

_HASH_SPACE_SIZE = 2**32

# Long lines are often repetitive, so their length overestimates the number of distinct shingles.
_MIN_CUTOFF = _HASH_SPACE_SIZE // 32


@dataclass(frozen=True)
class LineDedupConfig:
    """Similarity threshold and MinHash LSH parameters for line deduplication.

    A pair with similarity ``s`` shares a band with probability ``1 - (1 - s^band_size)^bands``:
    by default 0.998 at the threshold and 0.9999 from 0.86 up. Eight-character shingles span a word
    boundary, which prevents unrelated lines in the same language from matching.
    """

    threshold: float = 0.8
    shingle_chars: int = 8
    bands: int = 12
    band_size: int = 4


def remove_similar_lines(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Deduplicate similar lines, keeping each component's first line by ``doc_id`` and position.

    Rewrites ``text`` and adds ``removed_lines``, the zero-based indices of the removed lines. Lines
    are split on ``\\n`` and compared with surrounding spaces trimmed; lines shorter than a shingle
    match only exact duplicates. Lines without a word are always kept.

    Every row is returned, with an empty text if all its lines were removed. Null and empty texts
    are unchanged, and long texts are not truncated. Null ids sort first. Different texts with the
    same id are ordered by hash; duplicate rows count as one document and all get the same result.
    Empty input returns no rows.
    """
    keyed_docs = nest_columns(
        docs, doc=struct("doc_id", xxhash64("text").alias("version")), text=col("text")
    )
    all_lines = (
        keyed_docs.select("doc", posexplode(split("text", "\n")).alias("at", "line"))
        # Fast path: most lines start with a word, which is cheaper to test by comparison than regex.
        .filter((col("line") >= "!") | col("line").rlike(WORD_PATTERN))
        .select(struct("doc", "at").alias("place"), trim("line").alias("value"))
        .withColumn("node", xxhash64("value"))
    )
    duplicate_lines = _find_duplicate_lines(all_lines, config)
    removed_indices = sort_array(collect_set("place.at")).alias("removed")
    removals = settle(
        duplicate_lines.groupBy(col("place.doc").alias("doc")).agg(removed_indices)
    )

    def rebuild_text(lines: Column) -> Column:
        kept_indices = array_except(sequence(lit(0), size(lines) - 1), col("removed"))
        return concat_ws("\n", transform(kept_indices, lambda index: lines[index]))

    deduplicated_text = bind(split("text", "\n"), rebuild_text)
    return unnest_columns(
        keyed_docs.join(removals.for_join(), "doc", "left"),
        text=when(col("removed").isNull(), col("text")).otherwise(deduplicated_text),
        removed_lines=coalesce("removed", array().cast("array<int>")),
    )


def _find_duplicate_lines(lines: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Return the position (``place``) of every line except the first in each connected component.

    The corpus is scanned twice: to compute signatures, and to fetch the lines that have an exact
    duplicate or a bucket collision.
    """
    line_counts = lines.groupBy("node").agg(
        first("value").alias("value"), count("*").alias("uses")
    )
    # The MinHash step self-joins these lines. The shuffle is reused only if both sides use the count.
    distinct_lines = line_counts.filter("uses > 0")
    with session_settings(lines.sparkSession, _MINHASH_SPARK_CONF):
        signatures = settle(_compute_lsh_buckets(distinct_lines, config)).rows
    collisions = find_bucket_collisions(signatures)
    candidates = settle(
        collisions.selectExpr("node", "true AS mated", "false AS repeated")
        .union(
            signatures.filter("uses > 1").selectExpr(
                "node", "false AS mated", "true AS repeated"
            )
        )
        .groupBy("node")
        .agg(F.max("mated").alias("mated"), F.max("repeated").alias("repeated"))
    )
    value = when(col("mated"), col("value")).alias("value")
    occurrences = materialize_columnar(
        lines.join(candidates.for_join(), "node").select("node", "place", value)
    )
    values = occurrences.rows.select("node", "value").dropna().dropDuplicates(["node"])
    forest = cluster_bucket_collisions(collisions, values, _build_jaccard(config))
    exact_duplicates = candidates.rows.filter("repeated")
    return with_canonical_positions(occurrences.rows, exact_duplicates, forest).filter(
        "place != keeper"
    )


def _compute_lsh_buckets(lines: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Replace ``value`` with its LSH ``buckets``. Input is partitioned by node, avoiding a shuffle.

    Each MinHash value uses its own permutation of all shingles, so the bands are independent even
    for short lines. Minima are first computed with a cutoff. The few that are not below it, mostly
    in repetitive lines, are then recomputed without one.
    """
    rng = random.Random(0)
    # Multiplying by an odd number permutes the 32-bit hashes.
    multipliers = [
        rng.getrandbits(31) | 1 for _ in range(config.bands * config.band_size)
    ]

    def recompute_capped_minima(hashes: Column) -> Column:
        def exact_minimum(capped: Column, multiplier: Column) -> Column:
            permuted = transform(
                hashes,
                lambda h: (shiftrightunsigned(h, 32) * multiplier).bitwiseAND(
                    _HASH_SPACE_SIZE - 1
                ),
            )
            return when(capped < col("guess"), capped).otherwise(array_min(permuted))

        return zip_with("minima", lit(multipliers), exact_minimum)

    def bucket_expr(band: int) -> str:
        band_indices = range(band * config.band_size, (band + 1) * config.band_size)
        return f"xxhash64({band}, {', '.join(f'minima[{n}]' for n in band_indices)})"

    has_capped_minima = array_contains("minima", col("guess"))
    exact_minima = bind(
        array_distinct(_shingle_hashes(col("value"), config)), recompute_capped_minima
    )
    passthrough_columns = lines.drop("value").columns
    return (
        lines.join(
            _minhash_with_cutoff(lines, multipliers, config).hint("merge"), "node"
        )
        .select(
            *passthrough_columns,
            when(has_capped_minima, exact_minima)
            .otherwise(col("minima"))
            .alias("minima"),
        )
        .selectExpr(
            *passthrough_columns,
            f"array({', '.join(map(bucket_expr, range(config.bands)))}) AS buckets",
        )
    )


def _minhash_with_cutoff(
    lines: DataFrame, multipliers: list[int], config: LineDedupConfig
) -> DataFrame:
    """Return each line's cutoff (``guess``) and its MinHash values capped at it (``minima``).

    A running minimum that starts low rarely changes, which improves CPU branch prediction.
    """

    def minhash_expr(multiplier: int) -> str:
        # Spark computes each shift once and shares it across all minima without copying it.
        permuted = (
            f"shiftrightunsigned(hash{n}, 32) * {multiplier}L & {_HASH_SPACE_SIZE - 1}"
            for n in range(_SHINGLES_PER_ROW)
        )
        return f"min(least(guess, {', '.join(permuted)}))"

    def hash_nth_shingle(n: int) -> Column:
        # Pad a line's last row with its last shingle, which does not affect the minima.
        start = least(col("start") + 4 * n, col("last"))
        return _hash_shingle(col("wide"), start, config).alias(f"hash{n}")

    cutoff = expr(
        f"least({_HASH_SPACE_SIZE}, {_SHINGLES_BELOW_CUTOFF * _HASH_SPACE_SIZE} div (last div 4 + 1))"
    )
    starts = explode(sequence(lit(1), col("last"), lit(4 * _SHINGLES_PER_ROW)))
    return (
        lines.select("node", _encode_fixed_width(col("value")).alias("wide"))
        .withColumn("last", _last_shingle_start(col("wide"), config))
        .withColumn("guess", greatest(cutoff, lit(_MIN_CUTOFF)))
        .select("*", starts.alias("start"))
        .select("node", "guess", *map(hash_nth_shingle, range(_SHINGLES_PER_ROW)))
        .groupBy("node", "guess")
        .agg(
            array(
                *(expr(minhash_expr(multiplier)) for multiplier in multipliers)
            ).alias("minima")
        )
    )


def _build_jaccard(config: LineDedupConfig) -> Jaccard:
    def compute_similarity(x: Column, y: Column) -> Column:
        union_size = size(array_union(x, y))
        # Duplicate shingles only inflate this bound, so pairs that fail it skip the intersection.
        max_overlap = size(x) + size(y) - union_size
        below_threshold = max_overlap + 1 < config.threshold * union_size
        return (
            when(below_threshold, max_overlap).otherwise(size(array_intersect(x, y)))
            / union_size
        )

    return Jaccard(
        config.threshold,
        prepare=lambda line: _shingle_hashes(line, config),
        compare=compute_similarity,
        elements=lambda x: [
            explode(array_distinct(x)).alias("token"),
            expr("1 AS weight"),
        ],
    )


def _shingle_hashes(line: Column, config: LineDedupConfig) -> Column:
    def hash_shingles(encoded: Column) -> Column:
        return transform(
            _shingle_starts(encoded, config),
            lambda start: _hash_shingle(encoded, start, config),
        )

    return bind(_encode_fixed_width(line), hash_shingles)


def _encode_fixed_width(line: Column) -> Column:
    """Encode as UTF-32 (four bytes per character), so shingles can be sliced without a scan."""
    return coalesce(encode(line, "UTF-32"), lit(b""))


def _last_shingle_start(encoded: Column, config: LineDedupConfig) -> Column:
    return greatest(length(encoded) - 4 * config.shingle_chars + 1, lit(1))


def _shingle_starts(encoded: Column, config: LineDedupConfig) -> Column:
    return sequence(lit(1), _last_shingle_start(encoded, config), lit(4))


def _hash_shingle(encoded: Column, start: Column, config: LineDedupConfig) -> Column:
    return xxhash64(substring(encoded, start, 4 * config.shingle_chars))
