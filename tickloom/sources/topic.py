"""The message log between the producers and the loader, backed by Kafka or by Parquet files."""

import json
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    unix_micros,
    xxhash64,
)

from tickloom.functions.clock import MICROSECOND, timestamp_lit, slot_start
from tickloom.operators.frames import checkpoint_frame
from tickloom.schemas import MESSAGE_SCHEMA
from tickloom.sources.location import Location
from tickloom.sources.offsets import (
    PartitionOffsets,
    resolve_resume_points,
    get_start_offsets,
    filter_unread,
)
from tickloom.sources.tables import Table

# Directory of marker files whose names record the end offset of each FolderTopic batch.
_END_OFFSETS_NAME = "_ends"


class Topic(Protocol):
    """A replayable log whose rows conform to :data:`tickloom.schemas.MESSAGE_SCHEMA`."""

    def read(self, start_offsets: PartitionOffsets | None = None) -> DataFrame:
        """Return a snapshot of the messages from ``start_offsets`` on, excluding later arrivals."""

    def stream(self, start_offsets: PartitionOffsets | None = None) -> DataFrame:
        """Return a message stream from ``start_offsets``, defaulting to the earliest offsets."""

    def retained(self) -> dict[int, range]:
        """Discover the partitions and return the retained offset range of each."""

    def publish(
        self, messages: DataFrame, batch_name: str, published_at: datetime
    ) -> int:
        """Append rows of ``msg_key`` and ``msg_value`` and return the message count."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files. Publishing is idempotent per batch name."""

    folder: Location
    partitions: int = 8
    max_batch_bytes: int | None = None

    @property
    def _table(self) -> Table:
        return Table(self.folder, MESSAGE_SCHEMA)

    def read(self, start_offsets: PartitionOffsets | None = None) -> DataFrame:
        return filter_unread(self._table.read(), start_offsets or {})

    def stream(self, start_offsets: PartitionOffsets | None = None) -> DataFrame:
        return filter_unread(
            self._table.stream(self.max_batch_bytes), start_offsets or {}
        )

    def retained(self) -> dict[int, range]:
        bounds_df = (
            self.read()
            .groupBy("msg_partition")
            .agg(F.min("msg_offset"), F.max("msg_offset"))
        )
        return {
            partition: range(first, last + 1)
            for partition, first, last in bounds_df.collect()
        }

    def publish(
        self, messages: DataFrame, batch_name: str, published_at: datetime
    ) -> int:
        # Offsets must be unique and greater than all earlier ones, but may have gaps. Each task can
        # therefore assign its own offsets, which avoids a shuffle.
        base_offset = self._end_offset()
        observation = Observation()
        records = messages.withColumns(
            {
                "msg_partition": pmod(xxhash64("msg_key"), lit(self.partitions)),
                "msg_offset": monotonically_increasing_id() + base_offset,
                "appended_at": timestamp_lit(published_at),
            }
        )
        count = self._table.append_once(
            batch_name,
            records.observe(observation, expr("max(msg_offset) + 1 AS beyond")),
        )
        if count:
            (
                self.folder
                / _END_OFFSETS_NAME
                / f"{observation.get['beyond']}-{batch_name}"
            ).write_text("")
        return count

    def _end_offset(self) -> int:
        """Return an offset above all stored ones, scanning only batches with no marker file."""
        markers = (
            marker.partition("-")
            for marker in (self.folder / _END_OFFSETS_NAME).names()
        )
        end_offsets = {name: int(end) for end, _, name in markers}
        unmarked_paths = [
            (self.folder / name).path
            for name in self.folder.names()
            if name not in end_offsets
        ]
        max_end_offset = max(end_offsets.values(), default=0)
        if not unmarked_paths:
            return max_end_offset
        df = self.folder.spark.read.schema(MESSAGE_SCHEMA).parquet(
            *unmarked_paths, recursiveFileLookup=True
        )
        return max(max_end_offset, df.agg(expr("max(msg_offset) + 1")).first()[0] or 0)


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Requires Spark's Kafka connector on the classpath.

    Delivery is at-least-once; downstream loads deduplicate by event ID. ``options`` are passed
    through to the connector, for settings such as authentication.
    """

    spark: SparkSession
    servers: str
    name: str
    max_batch_messages: int = 50_000_000
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(
        self, start_offsets: PartitionOffsets | None = None
    ) -> dict[str, str]:
        """Return the connector options for reading the topic from ``start_offsets``.

        Partitions are discovered from the brokers. A missing or out-of-range offset falls back to
        the earliest one; the latter logs a warning instead of failing.
        """
        offsets = start_offsets and get_start_offsets(
            resolve_resume_points(start_offsets, self.retained())
        )
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": (
                json.dumps({self.name: offsets}) if start_offsets else "earliest"
            ),
            "failOnDataLoss": "false",
            # Split partitions into offset ranges so that multiple tasks can read a skewed one.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **self.options,
        }

    def writer_options(self) -> dict[str, str]:
        """Return the connector options for publishing with acks from all in-sync replicas."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            **self.options,
        }

    def read(self, start_offsets: PartitionOffsets | None = None) -> DataFrame:
        records = (
            self.spark.read.format("kafka")
            .options(**self.reader_options(start_offsets))
            .load()
        )
        # Checkpoint the batch, because the connector refetches the end offsets on every action.
        return checkpoint_frame(from_kafka_records(records)).rows

    def retained(self) -> dict[int, range]:
        kafka = self.spark._jvm.org.apache.kafka
        properties = self.spark._jvm.java.util.Properties()
        for key, value in self.reader_options().items():
            if key.startswith("kafka."):
                properties.put(key.removeprefix("kafka."), value)
        deserializer = kafka.common.serialization.ByteArrayDeserializer()
        with closing(
            kafka.clients.consumer.KafkaConsumer(properties, deserializer, deserializer)
        ) as consumer:
            partition_ids = [
                info.partition() for info in consumer.partitionsFor(self.name)
            ]
            partitions = [
                kafka.common.TopicPartition(self.name, partition_id)
                for partition_id in partition_ids
            ]
            start_offsets = consumer.beginningOffsets(partitions)
            end_offsets = consumer.endOffsets(partitions)
            return {
                tp.partition(): range(start_offsets[tp], end_offsets[tp])
                for tp in partitions
            }

    def stream(self, start_offsets: PartitionOffsets | None = None) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(
            **self.reader_options(start_offsets)
        )
        records = reader.option("maxOffsetsPerTrigger", self.max_batch_messages).load()
        return from_kafka_records(records)

    def publish(
        self, messages: DataFrame, batch_name: str, published_at: datetime
    ) -> int:
        observation = Observation()
        records = messages.selectExpr("msg_key AS key", "msg_value AS value")
        writer = records.observe(observation, expr("count(*) AS rows")).write.format(
            "kafka"
        )
        writer.options(**self.writer_options()).save()
        return observation.get.get("rows", 0)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the library's message schema."""
    return records.select(
        col("partition").cast("bigint").alias("msg_partition"),
        col("offset").alias("msg_offset"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        slot_start(unix_micros("timestamp"), MICROSECOND).alias("appended_at"),
    )
