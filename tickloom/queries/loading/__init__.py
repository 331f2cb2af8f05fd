"""Queries that run the scheduled load, end to end or one stage at a time."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from tickloom.analytics.serving import create_latest_prices_view
from tickloom.defaults import LOADER_GROUP, LOOKBACK, RUN_INTERVAL
from tickloom.functions.clock import timestamp_lit, next_time_boundary
from tickloom.monitoring.layers import profile_layers
from tickloom.operators.decode import decode_messages, payload_field_count
from tickloom.operators.frames import (
    checkpoint_frame,
    create_small_df,
    repartition_small_scan,
    union_all,
)
from tickloom.plans import bronze, ingest, intake, silver
from tickloom.plans.setup import set_up_lake
from tickloom.queries import AS_OF, create_scratch_lake
from tickloom.schemas import EVENT_COLUMNS, MESSAGE_SCHEMA, POSITION_COLUMNS
from tickloom.sources.dataset import Dataset
from tickloom.sources.tables import Table
from tickloom.sources.topic import FolderTopic
from tickloom.streaming.sinks import for_each_batch


def ingest_run(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Run one scheduled load end to end, and return the rows inserted into each layer."""
    dataset = Dataset(spark, data_dir)
    lake = create_scratch_lake(
        dataset, bronze=True, silver=True, offsets=True, archive=True
    )
    ingest.run_ingest(lake, dataset.topic(), as_of, lookback)
    return union_all(
        lake.bronze.written().selectExpr("'bronze' AS layer", *EVENT_COLUMNS),
        lake.silver.written().selectExpr("'silver' AS layer", *EVENT_COLUMNS),
    )


def idle_run(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = (AS_OF, datetime(2026, 3, 9, 3)),
) -> DataFrame:
    """Run the load on an empty topic; return each run's promoted count and quality gate results."""
    lake = create_scratch_lake(
        Dataset(spark, data_dir), bronze=True, silver=True, archive=True
    )
    empty_topic = FolderTopic(lake.root / "topic")
    reports = [ingest.run_ingest(lake, empty_topic, as_of) for as_of in run_times]
    schema_ddl = (
        "as_of timestamp_ntz, promoted bigint, null_price_count bigint,"
        " non_positive_price_count bigint, total_recent_rows bigint, passed boolean"
    )
    rows = [
        (
            report.as_of,
            report.silver.inserted,
            report.gate.null_price_count,
            report.gate.non_positive_price_count,
            report.gate.total_recent_rows,
            report.gate.passed,
        )
        for report in reports
    ]
    return create_small_df(spark, rows, StructType.fromDDL(schema_ddl))


def snapshots_to_latest_prices(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Process all raw responses through the topic, Bronze and Silver into the latest-price view."""
    dataset = Dataset(spark, data_dir)
    lake = create_scratch_lake(dataset)
    topic = FolderTopic(lake.root / "topic")
    ingest.run_from_snapshots(
        lake, dataset.read("api_snapshots"), topic, as_of, lookback=None
    )
    prices = lake.silver.read()
    row_counts = prices.groupBy("symbol").agg(count("*").alias("silver_rows"))
    return create_latest_prices_view(prices, "latest_snapshot_prices").join(
        row_counts, "symbol"
    )


def drain_topic(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write unconsumed messages to a landing table, and return them with their size and text."""
    dataset = Dataset(spark, data_dir)
    lake = create_scratch_lake(dataset, offsets=True)
    landing_table = Table(lake.root / "landing", MESSAGE_SCHEMA)
    intake.drain_topic(dataset.topic(), lake.offsets, landing_table, as_of)
    return landing_table.read().selectExpr(
        *POSITION_COLUMNS,
        "appended_at",
        "bigint(octet_length(msg_value)) AS value_bytes",
        "try_validate_utf8(string(msg_value)) AS value_text",
    )


def archive_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic in per-run batches, and return the lines with their date and batch."""
    dataset = Dataset(spark, data_dir)
    lake = create_scratch_lake(dataset, archive=True)
    intake.archive_runs(lake, dataset.read("topic_messages"))
    return lake.archive.read().select("dt", "batch", "line")


def load_bronze(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Merge the whole topic into Bronze, and return Bronze with each payload's field count."""
    dataset = Dataset(spark, data_dir)
    lake = create_scratch_lake(dataset, bronze=True)
    bronze.merge_bronze(
        lake,
        decode_messages(repartition_small_scan(dataset.read("topic_messages"))),
        timestamp_lit(as_of),
    )
    return lake.bronze.read().select(
        *EVENT_COLUMNS, "loaded_at", payload_field_count().alias("payload_fields")
    )


def load_bronze_keep_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load unconsumed messages by run, keeping duplicates within a run; return the new rows."""
    dataset = Dataset(spark, data_dir)
    lake = create_scratch_lake(dataset, bronze=True, offsets=True)
    unconsumed_messages = dataset.topic().read(lake.offsets.positions(LOADER_GROUP))
    bronze.merge_bronze(
        lake,
        decode_messages(repartition_small_scan(unconsumed_messages)),
        loaded_at=next_time_boundary("appended_at", RUN_INTERVAL),
        select=bronze.select_first_run_per_event(RUN_INTERVAL),
    )
    return lake.bronze.written().select(*EVENT_COLUMNS, "loaded_at")


def merge_silver(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Promote recent Bronze rows, and return all of Silver with the inserted rows flagged."""
    lake = create_scratch_lake(Dataset(spark, data_dir), bronze=True, silver=True)
    silver.merge_silver(lake, as_of, lookback)
    return union_all(
        lake.silver.history.selectExpr(*EVENT_COLUMNS, "false AS inserted"),
        lake.silver.written().selectExpr(*EVENT_COLUMNS, "true AS inserted"),
    )


def clustered_silver_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Silver partitioned by date, with files sorted by symbol and time, and read it back."""
    dataset = Dataset(spark, data_dir)
    layer = create_scratch_lake(dataset).silver
    layer.replace(dataset.read("silver_prices"))
    return layer.written().select("ingest_date", *EVENT_COLUMNS)


def create_layer_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up both layers with the dataset's history, twice, and profile the catalog tables."""
    dataset = Dataset(spark, data_dir)
    lake = create_scratch_lake(dataset)
    database = lake.root.name.replace("-", "_")
    for _ in range(2):
        set_up_lake(
            lake, database, dataset.read("bronze_events"), dataset.read("silver_prices")
        )
    return profile_layers(
        spark.table(f"{database}.bronze"), spark.table(f"{database}.silver")
    )


def keep_latest_view_current(
    spark: SparkSession, data_dir: str, stream_start: datetime = datetime(2026, 3, 8)
) -> DataFrame:
    """Register Silver once, and return a dashboard query's results after each type of write.

    The four stages are a batch load, a streaming load of the later rows, a backfill and a rewrite.
    """
    dataset = Dataset(spark, data_dir)
    lake = create_scratch_lake(dataset, bronze=True)
    database = lake.root.name.replace("-", "_")
    set_up_lake(lake, database)

    def run_dashboard_query(stage: int) -> DataFrame:
        statement = f"""
            SELECT {stage} AS stage, * FROM {database}.latest_prices
            JOIN (SELECT symbol, count(*) AS silver_rows FROM {database}.silver GROUP BY symbol)
            USING (symbol)
        """
        return checkpoint_frame(spark.sql(statement)).rows

    is_before_stream = col("ingested_at") < timestamp_lit(stream_start)
    lake.silver.append(dataset.read("silver_prices").filter(is_before_stream))
    after_batch = run_dashboard_query(1)
    stream_df = dataset.stream("silver_prices").filter(~is_before_stream)
    checkpoint = lake.root / "checkpoint"
    for_each_batch(
        stream_df, checkpoint, lambda batch_df, _: lake.silver.append(batch_df)
    ).awaitTermination()
    after_stream = run_dashboard_query(2)
    silver.merge_silver(lake, AS_OF, lookback=None)
    after_backfill = run_dashboard_query(3)
    silver.deduplicate_silver(lake)
    return union_all(after_batch, after_stream, after_backfill, run_dashboard_query(4))
