"""Utilities for creating, caching, checkpointing and sizing DataFrames."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tickloom.session import new_scratch_path, session_settings, ensure_checkpoint_dir

# Maximum size of a DataFrame that the library will hint for broadcast.
BROADCAST_LIMIT_BYTES = 64 * 2**20
_HASHED_ROW_OVERHEAD = 48

# Spark doesn't create file splits smaller than _MIN_BYTES_PER_SPLIT, but _MIN_BYTES_PER_TASK of
# compressed JSON is already enough work to justify a separate task.
_MIN_BYTES_PER_SPLIT = 4 * 2**20
_MIN_BYTES_PER_TASK = 64 * 2**10

# IDs and payloads have high cardinality, so compressing cached columns would only add overhead.
# Allow adaptive query execution (AQE) to coalesce and split the partitions of cached plans too.
_CACHE_SETTINGS = {
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer prunes from joins and unions."""
    return conform_to_schema(spark.range(0).select().limit(0), schema)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few Python rows, such as counters or coefficients."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    if not records:
        return create_empty_df(spark, schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema``, filling missing columns with null."""
    existing_columns = set(rows.columns)
    return rows.selectExpr(
        *(
            f"CAST({field.name if field.name in existing_columns else 'NULL'}"
            f" AS {field.dataType.simpleString()}) AS {field.name}"
            for field in schema
        )
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repartition_small_scan(
    scan: DataFrame, sized_like: DataFrame | None = None
) -> DataFrame:
    """Repartition a scan that is too small to use all cores, ahead of expensive parsing.

    Larger scans are returned unchanged. A stream has no size estimate, so pass a batch read of its
    files as ``sized_like``.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    size = estimate_size_bytes(scan if sized_like is None else sized_like)
    tasks = min(cores, size // _MIN_BYTES_PER_TASK)
    return (
        scan.repartition(tasks)
        if tasks > 1 and size < cores * _MIN_BYTES_PER_SPLIT
        else scan
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` until its outermost ``cached`` context exits.

    Lineage is preserved, so partitions are recomputed if an executor is lost.
    """
    if rows.is_cached:
        yield rows
        return
    with session_settings(rows.sparkSession, _CACHE_SETTINGS):
        rows.persist()
        try:
            yield rows
        finally:
            rows.unpersist()


@dataclass(frozen=True)
class MaterializedFrame:
    """A DataFrame materialized in the shared checkpoint directory, with its row count and size."""

    rows: DataFrame
    count: int
    size_bytes: int

    @property
    def is_small(self) -> bool:
        """Return whether the DataFrame is small enough to broadcast."""
        return self.size_bytes <= BROADCAST_LIMIT_BYTES

    def for_join(self) -> DataFrame:
        """Return the DataFrame with a broadcast join hint if small, otherwise a sort-merge hint."""
        return self.rows.hint("broadcast" if self.is_small else "merge")


def checkpoint_frame(rows: DataFrame) -> MaterializedFrame:
    """Write ``rows`` to a reliable checkpoint, collecting row count and size in the same pass."""
    ensure_checkpoint_dir(rows.sparkSession)
    return _materialize_with_stats(rows, lambda observed_df: observed_df.checkpoint())


def checkpoint_to_parquet(rows: DataFrame) -> MaterializedFrame:
    """Like :func:`checkpoint_frame`, but backed by Parquet, for results passed between iterations.

    A checkpoint keeps its plan's size estimate, and joins multiply estimates. After a dozen
    iterations the estimates have millions of digits and query planning stalls. Reading back from
    Parquet resets the estimate to the actual size.
    """
    spark = rows.sparkSession
    path = new_scratch_path(rows.sparkSession, "step")

    def write_and_reload(observed_df: DataFrame) -> DataFrame:
        observed_df.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    return _materialize_with_stats(rows, write_and_reload)


def _materialize_with_stats(
    rows: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> MaterializedFrame:
    column_sizes = [
        _byte_size_expr(f"`{field.name}`", field.dataType) for field in rows.schema
    ]
    total_size = expr(
        f"sum({_HASHED_ROW_OVERHEAD} + {' + '.join(column_sizes)}) AS size"
    )
    metrics = Observation()
    stored_df = materialize(
        rows.observe(metrics, expr("count(*) AS count"), total_size)
    )
    return MaterializedFrame(
        stored_df, metrics.get.get("count", 0), metrics.get.get("size") or 0
    )


def _byte_size_expr(value: str, kind: DataType) -> str:
    """Return a SQL expression for the size of ``value`` in bytes. Arrays must be numeric."""
    if isinstance(kind, StructType):
        return " + ".join(
            _byte_size_expr(f"{value}.`{field.name}`", field.dataType) for field in kind
        )
    if isinstance(kind, StringType | BinaryType):
        return f"16L + coalesce(octet_length({value}), 0)"
    if isinstance(kind, ArrayType):
        return f"16L + 8L * coalesce(array_size({value}), 0)"
    return "8L"


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a scan is based on file sizes."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
