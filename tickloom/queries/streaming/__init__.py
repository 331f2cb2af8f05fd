"""Streaming jobs that each run until all rows in the dataset are processed."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, count_distinct, expr, lit
from pyspark.sql.types import IntegerType, StructField, StructType

from tickloom.defaults import LOADER_GROUP
from tickloom.functions.clock import HOUR, floor_timestamp, timestamp_lit, utc_now
from tickloom.operators.decode import decode_messages, filter_valid_events
from tickloom.operators.frames import union_all
from tickloom.queries import AS_OF, create_scratch_lake
from tickloom.schemas import EVENT_COLUMNS, MESSAGE_SCHEMA
from tickloom.sources.dataset import Dataset
from tickloom.sources.location import Location
from tickloom.sources.tables import Table
from tickloom.sources.topic import FolderTopic
from tickloom.streaming import health, ingest, prices
from tickloom.streaming.alerts import PriceAlerts
from tickloom.streaming.live import LiveLoader


def stream_publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed API responses to a topic and count messages per symbol and hour."""
    dataset = Dataset(spark, data_dir)
    lake = create_scratch_lake(dataset)
    topic = FolderTopic(lake.root / "topic")
    ingest.start_publishing(
        dataset.stream("api_snapshots"),
        topic,
        lake.quarantine,
        lake.root / "checkpoint",
    ).awaitTermination()
    return (
        filter_valid_events(decode_messages(topic.read()))
        .groupBy("symbol", floor_timestamp("ingested_at", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("messages"),
            count_distinct("event_id").alias("events"),
            expr("count_if(price_usd IS NULL) AS null_prices"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )


def stream_ingest(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Stream the topic into an empty lake's archive, Bronze and Silver layers; return Silver."""
    dataset = Dataset(spark, data_dir)
    lake = create_scratch_lake(dataset, archive=True)
    topic = dataset.topic(order=ingest.ORDER_BY_ARRIVAL)
    ingest.ingest_available(lake, topic, lake.root / "checkpoint", as_of)
    return lake.silver.read()


def stream_resume(
    spark: SparkSession,
    data_dir: str,
    first_cutoff: datetime = datetime(2026, 3, 8, 12),
) -> DataFrame:
    """Land the topic in three runs that share a checkpoint and summarise what each run read.

    The first run reads messages appended before ``first_cutoff``, the second reads the rest, and
    the third finds no new data.
    """
    messages = Dataset(spark, data_dir).read("topic_messages")
    root = Location.scratch(spark, "resume")
    topic = Table(root / "topic", MESSAGE_SCHEMA)
    landing = root / "landing"

    def run_landing(run_number: int) -> None:
        tagged_df = topic.stream().withColumn("run_no", lit(run_number))
        ingest.start_landing(tagged_df, landing, root / "checkpoint").awaitTermination()

    is_before_cutoff = col("appended_at") < timestamp_lit(first_cutoff)
    topic.append_once("early", messages.filter(is_before_cutoff))
    run_landing(1)
    topic.append_once("late", messages.filter(~is_before_cutoff))
    run_landing(2)
    run_landing(3)
    return (
        spark.read.schema(
            StructType([*MESSAGE_SCHEMA, StructField("run_no", IntegerType())])
        )
        .parquet(landing.path)
        .groupBy("run_no", "msg_partition")
        .agg(
            count("*").alias("messages"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            expr("coalesce(sum(octet_length(msg_value)), 0) AS value_bytes"),
        )
    )


def stream_replay_safe_load(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Stream the topic into Bronze, replay it with a new checkpoint, and count rows per event."""
    dataset = Dataset(spark, data_dir)
    lake = create_scratch_lake(dataset, bronze=True)
    for checkpoint in ("checkpoint", "new-checkpoint"):
        ingest.start_bronze_load(
            lake, dataset.topic().stream(), lake.root / checkpoint, clock=lambda: as_of
        ).awaitTermination()
    bronze_df = union_all(
        lake.bronze.history.selectExpr("event_id", "ingested_at", "false AS added"),
        lake.bronze.written().selectExpr("event_id", "ingested_at", "true AS added"),
    )
    return bronze_df.groupBy("event_id").agg(
        bool_and("added").alias("added"),
        count("*").alias("row_count"),
        F.min("ingested_at").alias("ingested_at"),
    )


def stream_late_events(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Stream Bronze into an empty Silver layer and return each event's promotion outcome."""
    dataset = Dataset(spark, data_dir)
    lake = create_scratch_lake(dataset)
    ingest.start_promotion(
        lake,
        dataset.stream("bronze_events"),
        lake.root / "checkpoint",
        clock=lambda: as_of,
    ).awaitTermination()
    return ingest.get_promotion_outcomes(lake)


def stream_live_broker(
    spark: SparkSession, data_dir: str, as_of: datetime | None = AS_OF
) -> DataFrame:
    """Run the live loader from the scheduled loader's offsets until it has caught up.

    The clock is fixed at ``as_of``, or uses wall-clock time if that is None. Returns, per
    partition, the next offset and counts of stored events, events promoted to Silver, priced
    events missing from Silver, and quarantined messages. Each row includes the quality gate result.
    """
    dataset = Dataset(spark, data_dir)
    lake = create_scratch_lake(
        dataset, bronze=True, silver=True, offsets=True, archive=True
    )
    gate_result = LiveLoader(
        lake,
        dataset.topic(),
        lake.root / "checkpoint",
        every=timedelta(seconds=1),
        clock=lambda: as_of or utc_now(),
    ).run(until_caught_up=True)
    bronze_df = lake.bronze.written().select("msg_partition", *EVENT_COLUMNS)
    promoted_ids = lake.silver.stored_ids(bronze_df).withColumn("promoted", lit(True))
    quarantined_df = lake.quarantine.read().filter("msg_partition IS NOT NULL")
    return (
        union_all(
            lake.offsets.read().filter(col("consumer_group") == LOADER_GROUP),
            bronze_df.join(promoted_ids, "event_id", "left"),
            quarantined_df.select("msg_partition", "reason"),
        )
        .groupBy("msg_partition")
        .agg(
            F.max("next_offset").alias("next_offset"),
            count("ingested_at").alias("events_stored"),
            count("promoted").alias("events_promoted"),
            expr(
                "count_if(promoted IS NULL AND price_usd IS NOT NULL) AS events_stranded"
            ),
            count("reason").alias("messages_quarantined"),
            F.max("ingested_at").alias("last_ingested_at"),
            lit(gate_result.passed).alias("gate_passed"),
            lit(gate_result.failures).cast("string").alias("gate_failures"),
        )
    )


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of current prices directly from the topic and return it."""
    root = Location.scratch(spark, "current-prices")
    table = prices.open_current_prices_table(root / "table")
    messages = Dataset(spark, data_dir).stream("topic_messages", spread=True)
    prices.start_current_prices(messages, table, root / "checkpoint").awaitTermination()
    return table.read()


def stream_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the Silver stream into five-minute candles and return them."""
    root = Location.scratch(spark, "candles")
    table = prices.open_candles_table(root / "table")
    silver_df = Dataset(spark, data_dir).stream("silver_prices")
    prices.start_candles(silver_df, table, root / "checkpoint").awaitTermination()
    return table.read()


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a symbol's price has moved five percent since its last alert; return all alerts."""
    job = PriceAlerts(Location.scratch(spark, "alerts"))
    silver_df = Dataset(spark, data_dir).stream(
        "silver_prices", order=["ingested_at", "symbol"]
    )
    job.start(silver_df).awaitTermination()
    return job.alerts.read()


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the feed's data quality over a one-hour window that slides every five minutes."""
    root = Location.scratch(spark, "quality")
    table = health.open_quality_slots_table(root / "table")
    messages = Dataset(spark, data_dir).stream("topic_messages", spread=True)
    health.start_quality_slots(messages, table, root / "checkpoint").awaitTermination()
    return health.compute_quality_windows(table.read())


def stream_producer_sessions(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Track each producer's uptime sessions and report which have ended by ``as_of``."""
    dataset = Dataset(spark, data_dir)
    root = Location.scratch(spark, "sessions")
    table = health.open_sessions_table(root / "table")
    health.start_producer_sessions(
        dataset.stream("api_snapshots"),
        dataset.read("producer_configs"),
        table,
        root / "checkpoint",
    ).awaitTermination()
    return health.get_sessions_as_of(table.read(), as_of)


def stream_load_confirmation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the topic with Bronze and report whether each event was loaded within two runs."""
    dataset = Dataset(spark, data_dir)
    root = Location.scratch(spark, "confirmation")
    table = health.open_load_status_table(root / "table")
    health.start_load_confirmation(
        dataset.stream("topic_messages", spread=True),
        dataset.stream("bronze_events"),
        table,
        root / "checkpoint",
    ).awaitTermination()
    return health.get_load_confirmations(table.read())
