"""Queries for the quality gate and for auditing the layers, the topic and the producers."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tickloom.defaults import LOOKBACK
from tickloom.monitoring import (
    delivery,
    feed,
    gate,
    layers,
    payloads,
    prices,
    producers,
)
from tickloom.operators.decode import decode_lines, decode_messages, filter_valid_events
from tickloom.operators.frames import repartition_small_scan
from tickloom.operators.merge import filter_recent_rows
from tickloom.queries import AS_OF, read_topic_events
from tickloom.sources.dataset import Dataset


def quality_metrics(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Count the recent Silver rows, and those with a null or non-positive price."""
    silver = Dataset(spark, data_dir).read("silver_prices")
    return gate.compute_quality_metrics(filter_recent_rows(silver, as_of - lookback))


def quality_gate(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Return the quality gate's metrics and failed checks for the recent Silver rows."""
    return gate.evaluate_quality_metrics(
        quality_metrics(spark, data_dir, as_of, lookback), lookback
    )


def quality_gate_history(
    spark: SparkSession,
    data_dir: str,
    first_run: datetime = datetime(2026, 3, 5),
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Replay the quality gate's checks against Bronze for every past run."""
    return feed.replay_quality_gate(
        Dataset(spark, data_dir).read("bronze_events"), first_run, as_of
    )


def enforce_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the Bronze rows that violate a Silver not-null constraint, with the offending column."""
    return layers.find_not_null_violations(
        Dataset(spark, data_dir).read("bronze_events")
    )


def batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's messages that were rejected, inserted into Bronze or skipped as duplicates."""
    dataset = Dataset(spark, data_dir)
    decoded = decode_messages(repartition_small_scan(dataset.read("topic_messages")))
    return delivery.compute_run_counts(decoded, dataset.read("bronze_events"))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per day by their presence in the topic, archive, Bronze and Silver."""
    dataset = Dataset(spark, data_dir)
    return layers.reconcile(
        topic=read_topic_events(dataset),
        archive=filter_valid_events(
            decode_lines(repartition_small_scan(dataset.read("archive_lines")))
        ),
        bronze=dataset.read("bronze_events"),
        silver=dataset.read("silver_prices"),
    )


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate event ids in each layer, and how much their rows differ."""
    dataset = Dataset(spark, data_dir)
    return layers.find_duplicate_keys(
        dataset.read("bronze_events"), dataset.read("silver_prices")
    )


def event_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the Bronze events whose id violates the key convention and so bypasses deduplication."""
    return layers.find_nonconforming_ids(Dataset(spark, data_dir).read("bronze_events"))


def approx_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Bronze's distinct event and symbol counts per hour, per day and overall."""
    return layers.approx_distinct_counts(Dataset(spark, data_dir).read("bronze_events"))


def extract_payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the volume, origin, tags and notes, which exist only in Bronze's raw payloads."""
    return payloads.extract_added_fields(
        repartition_small_scan(Dataset(spark, data_dir).read("bronze_events"))
    )


def payload_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mismatches between Bronze's columns and its raw payloads, by day and field."""
    return payloads.count_column_mismatches(
        repartition_small_scan(Dataset(spark, data_dir).read("bronze_events"))
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each field and JSON type in API responses and stored payloads, with first-seen times."""
    dataset = Dataset(spark, data_dir)
    return payloads.detect_schema_drift(
        repartition_small_scan(dataset.read("api_snapshots")),
        repartition_small_scan(dataset.read("bronze_events")),
    )


def watchlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the symbols that each producer requests with those the API returns and prices."""
    dataset = Dataset(spark, data_dir)
    return producers.watchlist_coverage(
        dataset.read("producer_configs"),
        repartition_small_scan(dataset.read("api_snapshots")),
    )


def poll_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each producer's actual poll cadence with its configured interval."""
    dataset = Dataset(spark, data_dir)
    return producers.poll_cadence(
        dataset.read("producer_configs"),
        repartition_small_scan(dataset.read("api_snapshots")),
    )


def consumer_lag(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report each consumer group's lag per partition, and how much of the backlog is overdue."""
    dataset = Dataset(spark, data_dir)
    return delivery.compute_consumer_lag(
        dataset.read("topic_messages"), dataset.read("consumer_offsets"), as_of
    )


def out_of_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure message lateness against each partition's latest poll, to choose a safe lookback."""
    return delivery.count_out_of_order_messages(
        read_topic_events(Dataset(spark, data_dir))
    )


def approx_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate poll-to-broker latency percentiles per partition and day."""
    return delivery.approx_delivery_delay(read_topic_events(Dataset(spark, data_dir)))


def heavy_message_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the hot keys: symbols that account for at least 1% of the topic's messages."""
    return delivery.find_hot_keys(Dataset(spark, data_dir).read("topic_messages"))


def symbol_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Check freshness per symbol; the quality gate passes as long as any one symbol is fresh."""
    dataset = Dataset(spark, data_dir)
    return feed.check_symbol_freshness(
        dataset.read("silver_prices"), dataset.read("producer_configs"), as_of
    )


def stale_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the quotes that appear fresh but that the API returned unchanged for an hour or more."""
    return feed.find_stale_quotes(Dataset(spark, data_dir).read("silver_prices"))


def row_count_sanity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the hours in which Silver's event volume is far below or above its recent baseline."""
    return feed.check_hourly_volume(Dataset(spark, data_dir).read("silver_prices"))


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each symbol's gaps of over an hour in Silver, and how many events could be backfilled."""
    dataset = Dataset(spark, data_dir)
    return feed.feed_gaps(dataset.read("silver_prices"), dataset.read("bronze_events"))


def ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact hourly percentiles of the latencies between quote, poll and load."""
    return feed.compute_ingest_latency(Dataset(spark, data_dir).read("bronze_events"))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the isolated price spikes, which pass the quality gate because they are positive."""
    return prices.price_spikes(Dataset(spark, data_dir).read("silver_prices"))


def change_24h_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the 24-hour change that the API reports against the prices stored a day earlier."""
    return prices.check_reported_change(Dataset(spark, data_dir).read("silver_prices"))
