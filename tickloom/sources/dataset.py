"""An input dataset directory with one Parquet table per pipeline component."""

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickloom import schemas
from tickloom.operators import frames
from tickloom.sources.location import Location
from tickloom.sources.tables import Table
from tickloom.sources.topic import FolderTopic

TABLE_SCHEMAS = {
    "producer_configs": schemas.PRODUCER_CONFIG_SCHEMA,
    "api_snapshots": schemas.SNAPSHOT_SCHEMA,
    "topic_messages": schemas.MESSAGE_SCHEMA,
    "consumer_offsets": schemas.CONSUMER_OFFSET_SCHEMA,
    "archive_lines": schemas.ARCHIVE_LINE_SCHEMA,
    "bronze_events": schemas.BRONZE_SCHEMA,
    "silver_prices": schemas.SILVER_SCHEMA,
}

# Bytes of Parquet read per cluster core in each micro-batch.
BATCH_BYTES_PER_CORE = 256 * 2**20


class Dataset:
    """Read-only access to ``<path>/<table>.parquet``, each a file or a directory of files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Location(spark, str(path))

    def location(self, table: str) -> Location:
        """Return the storage location of ``table``."""
        return self.folder / f"{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Scan ``table`` with its declared schema."""
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(
            self.location(table).path
        )

    def stream(
        self, table: str, *, order: Sequence[str] = (), spread: bool = False
    ) -> DataFrame:
        """Read ``table`` as a stream of micro-batches sized for the cluster.

        If ``order`` is given, batches cover ascending ranges of those columns, and rows with equal
        sort keys share a batch. ``spread`` repartitions a small table across all cores.
        """
        df = Table(self._ordered(table, order), TABLE_SCHEMAS[table]).stream(
            self._batch_bytes
        )
        return (
            frames.repartition_small_scan(df, sized_like=self.read(table))
            if spread
            else df
        )

    def topic(self, *, order: Sequence[str] = ()) -> FolderTopic:
        """Return the retained messages as a source topic; see :meth:`stream`."""
        messages_location = self._ordered("topic_messages", order)
        return FolderTopic(messages_location, max_batch_bytes=self._batch_bytes)

    @property
    def _batch_bytes(self) -> int:
        return BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism

    def _ordered(self, table: str, order: Sequence[str]) -> Location:
        """Stage a table larger than one micro-batch as files range-partitioned by ``order``."""
        size_bytes = frames.estimate_size_bytes(self.read(table)) if order else 0
        if size_bytes <= self._batch_bytes:
            return self.location(table)
        staging_dir = Location.scratch(self.spark, f"ordered-{table}")
        partitioned_df = self.read(table).repartitionByRange(
            size_bytes // BATCH_BYTES_PER_CORE + 1, *order
        )
        partitioned_df.write.option("maxRecordsPerFile", 0).parquet(staging_dir.path)
        # File streams read in modification time order, and Spark names files part-<partition>-...
        base_time_ms = time.time_ns() // 10**6
        for name in staging_dir.names():
            (staging_dir / name).set_modified(base_time_ms + int(name.split("-")[1]))
        return staging_dir
