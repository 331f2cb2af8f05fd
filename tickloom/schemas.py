"""Explicit schemas. The library never uses schema inference."""

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PRODUCER_CONFIG_SCHEMA = StructType(
    [
        StructField("producer_id", LongType(), nullable=False),
        StructField("symbols", StringType(), nullable=False),
        StructField("poll_interval_seconds", IntegerType()),
    ]
)

SNAPSHOT_SCHEMA = StructType(
    [
        StructField("producer_id", LongType(), nullable=False),
        StructField("polled_at", TimestampNTZType(), nullable=False),
        StructField("body", StringType(), nullable=False),
    ]
)

MESSAGE_SCHEMA = StructType(
    [
        StructField("msg_partition", LongType(), nullable=False),
        StructField("msg_offset", LongType(), nullable=False),
        StructField("msg_key", BinaryType()),
        StructField("msg_value", BinaryType()),
        StructField("appended_at", TimestampNTZType(), nullable=False),
    ]
)

CONSUMER_OFFSET_SCHEMA = StructType(
    [
        StructField("consumer_group", StringType(), nullable=False),
        StructField("msg_partition", LongType(), nullable=False),
        StructField("next_offset", LongType(), nullable=False),
        StructField("committed_at", TimestampNTZType(), nullable=False),
    ]
)

ARCHIVE_LINE_SCHEMA = StructType(
    [
        StructField("object_key", StringType(), nullable=False),
        StructField("line", StringType(), nullable=False),
    ]
)

EVENT_SCHEMA = StructType(
    [
        StructField("event_id", StringType(), nullable=False),
        StructField("symbol", StringType(), nullable=False),
        StructField("price_usd", DoubleType()),
        StructField("change_24h_pct", DoubleType()),
        StructField("source_updated_at", TimestampNTZType()),
        StructField("ingested_at", TimestampNTZType(), nullable=False),
    ]
)

# The last three columns record lineage: a topic partition and offset, or an archive object key.
BRONZE_SCHEMA = StructType(
    [
        *EVENT_SCHEMA,
        StructField("raw_payload", StringType()),
        StructField("loaded_at", TimestampNTZType()),
        StructField("msg_partition", LongType()),
        StructField("msg_offset", LongType()),
        StructField("object_key", StringType()),
    ]
)

SILVER_SCHEMA = StructType(
    [
        StructField(
            field.name, field.dataType, field.nullable and field.name != "price_usd"
        )
        for field in EVENT_SCHEMA
    ]
)

# `layer` is the stage that rejected the row. Columns that don't apply to a record type are null.
QUARANTINE_SCHEMA = StructType(
    [
        StructField("reject_id", StringType(), nullable=False),
        StructField("layer", StringType(), nullable=False),
        StructField("reason", StringType(), nullable=False),
        StructField("copies", LongType(), nullable=False),
        StructField("raw", BinaryType()),
        StructField("msg_partition", LongType()),
        StructField("msg_offset", LongType()),
        StructField("object_key", StringType()),
        StructField("producer_id", LongType()),
        StructField("event_id", StringType()),
        StructField("symbol", StringType()),
        StructField("ingested_at", TimestampNTZType()),
    ]
)

EVENT_COLUMNS = tuple(EVENT_SCHEMA.names)
POSITION_COLUMNS = ("msg_partition", "msg_offset")
