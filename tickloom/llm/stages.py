"""Checkpointing and shuffle sizing for the stages of a long-running job."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession

from tickloom.operators.frames import (
    MaterializedFrame,
    checkpoint_frame,
    checkpoint_to_parquet,
)
from tickloom.session import ensure_min_shuffle_partitions, session_settings

_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # By default, Spark doesn't split a skewed join key if an aggregation on that key follows.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Stages group by mostly unique hashes, so lookups in Spark's fast hash map are wasted work.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
}


def settle(df: DataFrame) -> MaterializedFrame:
    """Materialize ``df`` to a reliable checkpoint and let Spark clean up upstream shuffle files.

    Those files are no longer needed and would otherwise use disk space until the job ends.
    """
    with session_settings(df.sparkSession, _STEP_SETTINGS):
        return checkpoint_frame(df)


def materialize_columnar(df: DataFrame) -> MaterializedFrame:
    """Like :func:`settle`, but write compressed Parquet so readers can prune text columns."""
    with session_settings(df.sparkSession, _STEP_SETTINGS):
        return checkpoint_to_parquet(df)


def with_group_aggregates(df: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Add per-``key`` aggregates to a materialized ``df`` without sending a hot key to one task.

    Most groups are tiny, so a broadcast of the aggregates would be nearly as large as the input
    and would have to be built in a single JVM heap. A sort-merge join is used instead.
    """
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    return df.join(settle(df.groupBy(key).agg(*agg_exprs)).rows.hint("merge"), key)


def scale_shuffle_partitions(
    spark: SparkSession, num_groups: int
) -> AbstractContextManager[None]:
    """Use at least ``num_groups`` shuffle partitions within the context.

    Bounding group size only bounds task size if few groups share a partition. Adaptive query
    execution still coalesces small partitions.
    """
    return ensure_min_shuffle_partitions(spark, num_groups)
