"""Streaming sinks that pass micro-batches to a handler or upsert them into a keyed table."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickloom.session import session_settings
from tickloom.sources.location import Location
from tickloom.sources.tables import KeyedTable

# RocksDB keeps state on disk, off the heap. Changelog checkpointing uploads only per-batch changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def create_checkpointed_writer(
    df: DataFrame, checkpoint: Location, interval: timedelta | None
) -> DataStreamWriter:
    """Return a stream writer that saves progress to ``checkpoint`` after each batch is written."""
    writer = df.writeStream.option("checkpointLocation", checkpoint.path)
    if interval is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(
        processingTime=f"{interval // timedelta(milliseconds=1)} milliseconds"
    )


def for_each_batch(
    df: DataFrame,
    checkpoint: Location,
    handler: Callable[[DataFrame, str], object],
    interval: timedelta | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``handler`` with each micro-batch and its batch name.

    Batch names are stable across retries and unique across checkpoints, even though Spark
    restarts batch IDs at zero for each new checkpoint.
    """
    stream_id = checkpoint.identity()
    writer = create_checkpointed_writer(df, checkpoint, interval).outputMode(
        output_mode
    )
    writer = writer.foreachBatch(
        lambda batch_df, batch_id: handler(batch_df, f"{stream_id}-{batch_id:09d}")
    )
    with session_settings(df.sparkSession, _STATE_SETTINGS):
        return writer.start()


def start_upsert_stream(
    agg_df: DataFrame,
    table: KeyedTable,
    checkpoint: Location,
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Keep ``table`` in sync with a streaming aggregation by upserting each batch's changes."""
    return for_each_batch(
        agg_df,
        checkpoint,
        lambda updates_df, _: table.upsert(updates_df),
        interval,
        "update",
    )
