"""Queries that publish API responses as messages and decode messages into typed events."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, octet_length

from tickloom.defaults import LOOKBACK
from tickloom.functions.strict_json import member_count
from tickloom.operators import decode, merge, snapshots
from tickloom.operators.frames import repartition_small_scan
from tickloom.plans.publish import publish_snapshots
from tickloom.queries import AS_OF, read_topic_events, create_scratch_lake
from tickloom.schemas import EVENT_COLUMNS, POSITION_COLUMNS
from tickloom.sources.dataset import Dataset
from tickloom.sources.topic import FolderTopic


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw API responses with their size and symbol count (null if the body is invalid)."""
    return repartition_small_scan(
        Dataset(spark, data_dir).read("api_snapshots")
    ).select(
        "producer_id",
        "polled_at",
        octet_length("body").cast("bigint").alias("body_bytes"),
        member_count("body").alias("symbols"),
    )


def explode_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the raw responses into one quote per producer, poll and symbol, with its event id."""
    raw_snapshots = repartition_small_scan(
        Dataset(spark, data_dir).read("api_snapshots")
    )
    return snapshots.assign_event_ids(snapshots.explode_snapshots(raw_snapshots))


def publish_price_events(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Publish the raw responses to a new topic, and return each message's key and fields."""
    dataset = Dataset(spark, data_dir)
    lake = create_scratch_lake(dataset)
    topic = FolderTopic(lake.root / "topic")
    publish_snapshots(dataset.read("api_snapshots"), topic, lake.quarantine, as_of)
    payload_schema = (
        "event_id string, symbol string, price_usd double, change_24h_pct double,"
        " source_updated_at bigint, ingested_at string"
    )
    event = from_json(col("msg_value").cast("string"), payload_schema)
    return (
        topic.read().withColumn("event", event).selectExpr("string(msg_key)", "event.*")
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every valid message as a typed event, with its unknown field count."""
    return read_topic_events(Dataset(spark, data_dir)).select(
        *POSITION_COLUMNS,
        *EVENT_COLUMNS,
        decode.unknown_field_count().alias("unknown_fields")
    )


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages, and return their partitions, offsets and rejection reasons."""
    dataset = Dataset(spark, data_dir)
    quarantine = create_scratch_lake(dataset).quarantine
    decoded = decode.decode_messages(
        repartition_small_scan(dataset.read("topic_messages"))
    )
    quarantine.add_texts(decode.filter_invalid_records(decoded))
    return quarantine.read().selectExpr(
        *POSITION_COLUMNS, "reason", "bigint(octet_length(raw)) AS value_bytes"
    )


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the topic to each event's earliest message, with its message and price counts."""
    events = read_topic_events(Dataset(spark, data_dir))
    return merge.dedupe_events(events.select(*EVENT_COLUMNS, *POSITION_COLUMNS))


def union_live_and_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the topic and archive events into one batch without deduplicating."""
    dataset = Dataset(spark, data_dir)
    batch = decode.union_batches(
        repartition_small_scan(dataset.read("topic_messages")),
        repartition_small_scan(dataset.read("archive_lines")),
    )
    return decode.filter_valid_events(batch).select("read_from", *EVENT_COLUMNS)


def recent_rows(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Return the Bronze rows in the lookback window at ``as_of``, projected to Silver's columns."""
    bronze = Dataset(spark, data_dir).read("bronze_events")
    return merge.filter_recent_rows(bronze, as_of - lookback).select(*EVENT_COLUMNS)
