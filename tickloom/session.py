"""SparkSession configuration and the shared checkpoint directory for intermediate data."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# These settings are optional; results are the same in any session.
_RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Above this limit, the overhead of tracking shuffle blocks outweighs the benefit of smaller tasks.
_MAX_PARTITIONS = 2**17


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session tuned for the library's jobs; ``settings`` override the defaults."""
    builder = SparkSession.builder.appName("tickloom")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**_RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder named in ``spark.checkpoint.dir`` and make sure checkpoints can use it.

    Only a local session falls back to a temporary folder. On a cluster such a folder would differ
    from machine to machine and vanish with an executor, so the setting is required there.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tickloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark)}/tickloom/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    applied_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in applied_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def ensure_min_shuffle_partitions(
    spark: SparkSession, min_partitions: int
) -> AbstractContextManager[None]:
    """Temporarily raise the initial shuffle partition count to ``min_partitions`` if it is lower."""
    num_partitions = min(min_partitions, _MAX_PARTITIONS)
    meets_minimum = num_partitions <= int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    settings = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(num_partitions)
    }
    return session_settings(spark, {} if meets_minimum else settings)
