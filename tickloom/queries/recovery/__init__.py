"""Recovery jobs: restart, replay, backfill and rebuild."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit
from pyspark.sql.types import StructType

from tickloom.monitoring.layers import find_null_price_rejects, with_archived_price
from tickloom.operators.decode import decode_lines, filter_valid_events
from tickloom.operators.frames import (
    checkpoint_frame,
    create_small_df,
    repartition_small_scan,
    union_all,
)
from tickloom.plans import ingest, intake, recovery, silver, summary
from tickloom.queries import AS_OF, create_scratch_lake
from tickloom.schemas import EVENT_COLUMNS, MESSAGE_SCHEMA, POSITION_COLUMNS
from tickloom.sources.dataset import Dataset
from tickloom.sources.lake import Lake
from tickloom.sources.tables import Table


def _get_inserted_with_silver_counts(lake: Lake) -> DataFrame:
    counts = lake.silver.read().groupBy("event_id").agg(count("*").alias("silver_rows"))
    return (
        lake.bronze.written()
        .join(counts, "event_id", "left")
        .fillna({"silver_rows": 0})
    )


def restart_failed_run(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    delay: timedelta = timedelta(minutes=2),
) -> DataFrame:
    """Simulate a failure after the Bronze write, rerun, and return both runs' Bronze inserts.

    The rerun is a regular ingest run that relies only on persisted state.
    """
    dataset = Dataset(spark, data_dir)
    lake = create_scratch_lake(
        dataset, bronze=True, silver=True, offsets=True, archive=True
    )
    ingest.load_unread(lake, dataset.topic(), as_of)
    ingest.run_ingest(lake, dataset.topic(), as_of + delay)
    return _get_inserted_with_silver_counts(lake).select(
        *EVENT_COLUMNS, "loaded_at", "silver_rows"
    )


def replay_archive(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Replay the archive into Bronze and return the inserted events with their object keys."""
    dataset = Dataset(spark, data_dir)
    lake = create_scratch_lake(dataset, bronze=True)
    recovery.replay_archive(lake, dataset.read("archive_lines"), as_of)
    return lake.bronze.written().select(*EVENT_COLUMNS, "loaded_at", "object_key")


def recover_lost_messages(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Load the committed messages that never reached Bronze; return them with their position."""
    dataset = Dataset(spark, data_dir)
    lake = create_scratch_lake(dataset, bronze=True, offsets=True)
    recovery.recover_lost_messages(lake, dataset.topic(), as_of)
    return lake.bronze.written().select(*EVENT_COLUMNS, *POSITION_COLUMNS)


def rebuild_layers(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Rebuild both layers from the archive and topic; return Bronze with an ``in_silver`` flag."""
    dataset = Dataset(spark, data_dir)
    lake = create_scratch_lake(dataset)
    recovery.rebuild_layers(lake, dataset.topic(), dataset.read("archive_lines"), as_of)
    return _get_inserted_with_silver_counts(lake).selectExpr(
        *EVENT_COLUMNS, "silver_rows > 0 AS in_silver"
    )


def backfill_stranded_events(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Backfill Silver with Bronze events older than the lookback window and return them."""
    lake = create_scratch_lake(Dataset(spark, data_dir), bronze=True, silver=True)
    silver.backfill_late_events(lake, as_of)
    return lake.silver.written().select(*EVENT_COLUMNS)


def reprocess_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild Silver using only the raw Bronze payloads and return it."""
    lake = create_scratch_lake(Dataset(spark, data_dir), bronze=True)
    silver.reprocess_silver(lake)
    return lake.silver.read()


def repair_silver_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate Silver and return it with the number of duplicates removed per event."""
    lake = create_scratch_lake(Dataset(spark, data_dir), silver=True)
    removed_counts = silver.deduplicate_silver(lake)
    return (
        lake.silver.read()
        .join(removed_counts, "event_id", "left")
        .fillna({"removed_rows": 0})
    )


def quarantine_null_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine events rejected from Silver for a null price and look up their archived prices."""
    dataset = Dataset(spark, data_dir)
    rejected_df = checkpoint_frame(
        find_null_price_rejects(
            dataset.read("bronze_events"), dataset.read("silver_prices")
        )
    ).rows
    create_scratch_lake(dataset).quarantine.add_unpriced(rejected_df)
    archived_df = filter_valid_events(
        decode_lines(repartition_small_scan(dataset.read("archive_lines")))
    )
    return with_archived_price(rejected_df, archived_df).withColumnRenamed(
        "copies", "rejected_rows"
    )


def release_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load quarantined events that have an archived price; return all with a ``released`` flag."""
    dataset = Dataset(spark, data_dir)
    lake = create_scratch_lake(dataset, silver=True)
    lake.quarantine.add_unpriced(
        find_null_price_rejects(dataset.read("bronze_events"), lake.silver.read())
    )
    recovery.release_quarantine(lake, dataset.read("archive_lines"))
    outcomes = lake.quarantine.unpriced().join(
        lake.silver.written(), "event_id", "left"
    )
    return outcomes.select(*EVENT_COLUMNS, "released")


def recover_expired_offsets(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Resume each consumer group and report its restart offset and landed volume per partition."""
    dataset = Dataset(spark, data_dir)
    lake = create_scratch_lake(dataset, offsets=True)
    groups = (
        dataset.read("consumer_offsets").select("consumer_group").distinct().collect()
    )
    plan_rows, landed_dfs = [], []
    for index, (group,) in enumerate(groups):
        landing = Table(lake.root / f"landing-{index}", MESSAGE_SCHEMA)
        plan = intake.resume_group(dataset.topic(), lake.offsets, landing, as_of, group)
        plan_rows += [(group, *partition_plan, None, None) for partition_plan in plan]
        landed_dfs.append(landing.read().withColumn("consumer_group", lit(group)))
    schema_ddl = (
        "consumer_group string, msg_partition bigint, status string, old_offset bigint,"
        " start_offset bigint, msg_offset bigint, msg_value binary"
    )
    plans_df = create_small_df(spark, plan_rows, StructType.fromDDL(schema_ddl))
    return (
        union_all(plans_df, lake.offsets.read(), *landed_dfs)
        .groupBy("consumer_group", "msg_partition")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("status", "old_offset", "start_offset")
            ),
            count("msg_offset").alias("messages"),
            expr("coalesce(sum(octet_length(msg_value)), 0) AS value_bytes"),
            F.max("next_offset").alias("next_offset"),
        )
    )


def evolve_silver_schema(
    spark: SparkSession,
    data_dir: str,
    field: str = "volume_24h_usd",
    data_type: str = "double",
) -> DataFrame:
    """Add a field from the raw Bronze payloads to the Silver schema and return the full table."""
    lake = create_scratch_lake(Dataset(spark, data_dir), bronze=True, silver=True)
    silver.add_silver_column(lake, field, data_type)
    return lake.silver.read()


def upsert_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate Silver by symbol and day, upsert late Bronze events, and return the summary.

    ``outcome`` indicates whether the upsert inserted a row, updated it or left it unchanged.
    """
    dataset = Dataset(spark, data_dir)
    prices = dataset.read("silver_prices")
    join_keys = summary.SUMMARY_KEYS
    table = summary.open_summary_table(
        create_scratch_lake(dataset).root / "daily_summary"
    )
    summary.build_summary(table, prices)
    previous_counts = table.read().selectExpr(*join_keys, "row_count AS rows_before")
    summary.upsert_late_events(table, prices, dataset.read("bronze_events"))
    outcome_expr = (
        "CASE WHEN rows_before IS NULL THEN 'inserted'"
        " WHEN rows_before < row_count THEN 'updated' ELSE 'unchanged' END AS outcome"
    )
    return (
        table.read()
        .join(previous_counts, join_keys, "left")
        .selectExpr(*table.schema.names, outcome_expr)
    )
