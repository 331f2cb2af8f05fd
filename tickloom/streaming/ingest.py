"""Streaming jobs for publishing and loading.

Events are deduplicated against the target tables. Unlike watermarked state, the tables never
expire, so a redelivered event adds no duplicate regardless of its age.
"""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickloom.defaults import LOOKBACK, RUN_INTERVAL
from tickloom.functions.clock import (
    interval_lit,
    timestamp_lit,
    next_time_boundary,
    utc_now,
)
from tickloom.monitoring.gate import Verdict
from tickloom.operators.frames import cached, conform_to_schema
from tickloom.plans.bronze import select_first_per_event
from tickloom.plans.ingest import check_lake_quality, load_messages
from tickloom.plans.publish import publish_snapshots
from tickloom.plans.silver import promote
from tickloom.schemas import BRONZE_SCHEMA, EVENT_SCHEMA
from tickloom.sources.lake import Lake
from tickloom.sources.location import Location
from tickloom.sources.quarantine import Quarantine
from tickloom.sources.tables import Table
from tickloom.sources.topic import Topic
from tickloom.streaming.sinks import create_checkpointed_writer, for_each_batch

Clock = Callable[[], datetime]

ORDER_BY_ARRIVAL = ("appended_at", "msg_partition", "msg_offset")
_LATE_ROW_SCHEMA = StructType([*EVENT_SCHEMA, BRONZE_SCHEMA["loaded_at"]])


def start_publishing(
    snapshots: DataFrame,
    topic: Topic,
    quarantine: Quarantine,
    checkpoint: Location,
    clock: Clock = utc_now,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Publish price events as API responses arrive."""

    def publish_batch(batch_df: DataFrame, batch_name: str) -> None:
        publish_snapshots(batch_df, topic, quarantine, clock(), batch_name)

    return for_each_batch(snapshots, checkpoint, publish_batch, every)


def start_landing(
    messages: DataFrame,
    landing: Location,
    checkpoint: Location,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Write a stream to Parquet with exactly-once semantics across restarts."""
    return (
        create_checkpointed_writer(messages, checkpoint, every)
        .format("parquet")
        .start(landing.path)
    )


def start_bronze_load(
    lake: Lake,
    messages: DataFrame,
    checkpoint: Location,
    clock: Clock = utc_now,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Merge each micro-batch of messages into Bronze. Idempotent even if ``checkpoint`` is lost."""

    def load_batch(batch_df: DataFrame, batch_name: str) -> None:
        load_messages(lake, batch_df, batch_name, clock())

    return for_each_batch(messages, checkpoint, load_batch, every)


def start_ingest(
    lake: Lake,
    messages: DataFrame,
    checkpoint: Location,
    interval: timedelta = RUN_INTERVAL,
    lookback: timedelta = LOOKBACK,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Archive, load and promote a stream using broker time rather than processing time.

    Bronze keeps the first message to arrive for each event. Its load time is the next multiple of
    ``interval``, and the lookback is measured from there. Processing a backlog therefore produces
    the same layers as real-time processing, regardless of micro-batch boundaries.
    """
    run_at = next_time_boundary("appended_at", interval)

    def ingest_batch(batch_df: DataFrame, batch_name: str) -> None:
        first_run, last_run = batch_df.agg(F.min(run_at), F.max(run_at)).first()
        if first_run is None:
            return
        load_messages(
            lake,
            batch_df,
            batch_name,
            last_run,
            run_at,
            select_first_per_event(ORDER_BY_ARRIVAL),
        )
        # Read candidates from the table so that a batch retried after its Bronze write finds them.
        promote(
            lake, lake.bronze.read(first_run - lookback).filter(_is_on_time(lookback))
        )

    return for_each_batch(messages, checkpoint, ingest_batch, every)


def ingest_available(
    lake: Lake,
    topic: Topic,
    checkpoint: Location,
    as_of: datetime,
    lookback: timedelta = LOOKBACK,
) -> Verdict:
    """Run :func:`start_ingest` until the topic is drained, then run the quality gate.

    The gate is outside the streaming query, so it runs even if there were no batches, and a failed
    check cannot trigger a batch retry.
    """
    start_ingest(lake, topic.stream(), checkpoint, lookback=lookback).awaitTermination()
    return check_lake_quality(lake, as_of, lookback)


def open_late_rows_table(lake: Lake) -> Table:
    """Open the table of rows that reached Bronze too late to be promoted."""
    return Table(lake.root / "late_rows", _LATE_ROW_SCHEMA)


def start_promotion(
    lake: Lake,
    bronze: DataFrame,
    checkpoint: Location,
    lookback: timedelta = LOOKBACK,
    clock: Clock = utc_now,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Promote a stream of Bronze rows to Silver, saving late-arriving rows for a backfill.

    A null ``loaded_at`` defaults to the current time.
    """

    def promote_batch(batch_df: DataFrame, batch_name: str) -> None:
        timestamped_df = batch_df.withColumn(
            "loaded_at", coalesce("loaded_at", timestamp_lit(clock()))
        )
        with cached(conform_to_schema(timestamped_df, _LATE_ROW_SCHEMA)) as df:
            promote(lake, df.filter(_is_on_time(lookback)))
            open_late_rows_table(lake).append_once(
                batch_name, df.filter(~_is_on_time(lookback))
            )

    return for_each_batch(
        bronze.select(*_LATE_ROW_SCHEMA.names), checkpoint, promote_batch, every
    )


def get_promotion_outcomes(lake: Lake) -> DataFrame:
    """Return each event's :func:`start_promotion` outcome: 'promoted', 'null_price' or 'late'."""
    quarantined_df = lake.quarantine.read().filter(
        "layer = 'silver' AND reason = 'null_price'"
    )
    destinations = (
        lake.silver.read()
        .selectExpr("event_id", "'silver' AS place")
        .unionByName(quarantined_df.selectExpr("event_id", "'quarantine' AS place"))
        .unionByName(
            open_late_rows_table(lake).read().selectExpr("event_id", "'late' AS place")
        )
    )
    outcome = (
        "CASE WHEN bool_or(place = 'silver') THEN 'promoted'"
        " WHEN bool_or(place = 'quarantine') THEN 'null_price' ELSE 'late' END"
    )
    return destinations.groupBy("event_id").agg(
        expr(outcome).alias("outcome"),
        expr("count_if(place = 'late') AS late_rows"),
        expr("count_if(place = 'silver') AS silver_rows"),
    )


def _is_on_time(lookback: timedelta) -> Column:
    return col("ingested_at") >= col("loaded_at") - interval_lit(lookback)
