"""Test streams against batch results, feeding input incrementally and restarting each time."""

import random
import threading
import time
from dataclasses import dataclass
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_same_rows, assert_same_table, table_to_rows, run_duckdb
from tests.rows import event, make_df, make_message, make_payload, write_rows
from tickloom.defaults import LOADER_GROUP
from tickloom.operators import groups, ordered
from tickloom.plans.setup import set_up_lake
from tickloom.queries import AS_OF, load_duckdb_sql
from tickloom.queries.streaming import (
    stream_ingest,
    stream_live_broker,
    stream_price_alerts,
)
from tickloom.schemas import MESSAGE_SCHEMA, SILVER_SCHEMA
from tickloom.session import ensure_checkpoint_dir
from tickloom.sources import dataset
from tickloom.sources.dataset import TABLE_SCHEMAS, Dataset
from tickloom.sources.tables import KeyedTable, Table
from tickloom.sources.topic import FolderTopic
from tickloom.streaming import health, ingest, prices
from tickloom.streaming.alerts import PriceAlerts
from tickloom.streaming.live import LiveLoader


@pytest.fixture
def deliveries(folder, awkward_dir):
    """Write a table in three parts, split randomly or by ``order_by``; yield a stream after each."""

    def write_parts(table, order_by=None):
        rows = pq.read_table(f"{awkward_dir}/{table}.parquet").to_pylist()
        rng = random.Random(1)
        if order_by:
            ranks = {
                value: rank
                for rank, value in enumerate(sorted({row[order_by] for row in rows}))
            }
        part_ids = [
            3 * ranks[row[order_by]] // len(ranks) if order_by else rng.randrange(3)
            for row in rows
        ]
        for index in range(3):
            part_rows = [
                row for row, part_id in zip(rows, part_ids) if part_id == index
            ]
            write_rows(
                Path(folder.path) / table / f"{index}.parquet",
                part_rows,
                TABLE_SCHEMAS[table],
            )
            yield Table(folder / table, TABLE_SCHEMAS[table]).stream()

    return write_parts


@pytest.fixture
def expected(awkward_dir):
    return lambda name: run_duckdb(load_duckdb_sql(name), awkward_dir)


def fail(*_):
    raise ConnectionError("stopped for the test")


def test_current_prices(deliveries, expected, folder):
    table = prices.open_current_prices_table(folder / "table")
    for messages in deliveries("topic_messages"):
        prices.start_current_prices(
            messages, table, folder / "checkpoint"
        ).awaitTermination()
    assert_same_table(table.read(), expected("stream_latest_prices"))


def test_candles(deliveries, expected, folder):
    table = prices.open_candles_table(folder / "table")
    for silver in deliveries("silver_prices"):
        prices.start_candles(silver, table, folder / "checkpoint").awaitTermination()
    assert_same_table(table.read(), expected("stream_candles"))


def test_quality_windows(deliveries, expected, folder):
    table = health.open_quality_slots_table(folder / "table")
    for messages in deliveries("topic_messages"):
        health.start_quality_slots(
            messages, table, folder / "checkpoint"
        ).awaitTermination()
    assert_same_table(
        health.compute_quality_windows(table.read()), expected("stream_quality_windows")
    )


def test_late_polls_merge_into_sessions(
    spark, awkward_dir, deliveries, expected, folder
):
    table = health.open_sessions_table(folder / "table")
    configs = Dataset(spark, awkward_dir).read("producer_configs")
    for polls in deliveries("api_snapshots"):
        health.start_producer_sessions(
            polls, configs, table, folder / "checkpoint"
        ).awaitTermination()
    assert_same_table(
        health.get_sessions_as_of(table.read(), AS_OF),
        expected("stream_producer_sessions"),
    )


def test_load_confirmation(deliveries, expected, folder):
    table = health.open_load_status_table(folder / "table")
    for streams in zip(deliveries("topic_messages"), deliveries("bronze_events")):
        health.start_load_confirmation(
            *streams, table, folder / "checkpoint"
        ).awaitTermination()
    assert_same_table(
        health.get_load_confirmations(table.read()),
        expected("stream_load_confirmation"),
    )


def test_promotion_and_late_rows(deliveries, expected, lake, folder):
    for bronze in deliveries("bronze_events"):
        ingest.start_promotion(
            lake, bronze, folder / "checkpoint", clock=lambda: AS_OF
        ).awaitTermination()
    assert_same_table(
        ingest.get_promotion_outcomes(lake), expected("stream_late_events")
    )


def test_ingest_recovers_from_failure_between_bronze_and_silver(
    deliveries, expected, lake, folder, monkeypatch
):
    for index, messages in enumerate(
        deliveries("topic_messages", order_by="appended_at")
    ):
        if index == 1:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(ingest, "promote", fail)
                ingest.start_ingest(
                    lake, messages, folder / "checkpoint"
                ).awaitTermination()
        ingest.start_ingest(lake, messages, folder / "checkpoint").awaitTermination()
    assert_same_table(lake.silver.read(), expected("stream_ingest"))
    assert_same_table(
        lake.archive.read().select("line"), expected("archive_batches").select(["line"])
    )
    quarantined = lake.quarantine.read().where("layer = 'bronze'")
    assert quarantined.count() == len(expected("quarantine_messages"))


def test_retried_batch_is_published_once(deliveries, expected, lake, folder):
    class LostAckTopic(FolderTopic):
        def publish(self, *args):
            fail(super().publish(*args))

    def publish(polls, topic):
        ingest.start_publishing(
            polls, topic, lake.quarantine, folder / "checkpoint"
        ).awaitTermination()

    topic = FolderTopic(folder / "topic")
    for index, polls in enumerate(deliveries("api_snapshots")):
        if index == 1:
            with pytest.raises(StreamingQueryException):
                publish(polls, LostAckTopic(topic.folder))
        publish(polls, topic)
    expected_keys = expected("publish_price_events").select(["msg_key"])
    assert_same_table(topic.read().selectExpr("string(msg_key)"), expected_keys)


def test_replay_after_checkpoint_loss_is_idempotent(deliveries, expected, lake, folder):
    for messages in deliveries("topic_messages"):
        ingest.start_bronze_load(
            lake, messages, folder / "checkpoint"
        ).awaitTermination()
    before_replay = lake.bronze.read().toArrow()
    ingest.start_bronze_load(
        lake, messages, folder / "new-checkpoint"
    ).awaitTermination()
    assert_same_table(lake.bronze.read(), before_replay)
    assert_same_table(
        before_replay.select(["event_id"]),
        expected("dedupe_events").select(["event_id"]),
    )
    assert lake.quarantine.read().count() == len(expected("quarantine_messages"))


def test_alert_anchors_persist_across_restarts(
    deliveries, expected, folder, monkeypatch
):
    job = PriceAlerts(folder / "job")
    for index, silver in enumerate(deliveries("silver_prices", order_by="ingested_at")):
        if index == 1:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(KeyedTable, "replace", fail)
                job.start(silver).awaitTermination()
        job.start(silver).awaitTermination()
    job.advance(
        Table(folder / "silver_prices", SILVER_SCHEMA).read(), "all of it again"
    )
    assert_same_table(job.alerts.read(), expected("stream_price_alerts"))


@pytest.mark.parametrize("limit", [100, 100_000])
def test_alerts_match_with_and_without_hot_key_splitting(
    spark, folder, monkeypatch, limit
):
    monkeypatch.setattr(groups, "MAX_ROWS_PER_KEY", limit)
    monkeypatch.setattr(ordered, "MAX_ROWS_PER_BLOCK", 3500)
    rng = random.Random(2)
    base_price = 100.0
    rows = []
    expected_alerts = []
    for tick in range(20_000):
        base_price *= 1 + rng.gauss(0, 0.0007)
        price = (
            base_price * (1 + rng.gauss(0, 0.003)) * (3 if rng.random() < 0.002 else 1)
        )
        rows.append(event("busy", AS_OF + timedelta(milliseconds=20 * tick), price))
    anchor = rows[0]["price_usd"]
    for row in rows:
        if row["price_usd"] >= 1.05 * anchor or row["price_usd"] <= 0.95 * anchor:
            expected_alerts.append((row["ingested_at"], anchor))
            anchor = row["price_usd"]

    job = PriceAlerts(folder)
    late_event = event("busy", AS_OF + timedelta(milliseconds=1), 150.0)
    job.advance(make_df(spark, rows[:4000], SILVER_SCHEMA), "first")
    job.advance(make_df(spark, [*rows[4000:], late_event], SILVER_SCHEMA), "second")
    actual_alerts = (
        job.alerts.read().select("alert_no", "ingested_at", "anchor_price").collect()
    )
    assert_same_rows(
        actual_alerts,
        [(alert_no, *alert) for alert_no, alert in enumerate(expected_alerts, 1)],
    )
    assert [row.price_usd for row in job.late_points.read().collect()] == [150.0]


@pytest.mark.parametrize(
    ("query", "table"),
    [(stream_ingest, "topic_messages"), (stream_price_alerts, "silver_prices")],
)
def test_unordered_files_are_streamed_in_ordered_micro_batches(
    spark, deliveries, expected, folder, monkeypatch, query, table
):
    list(deliveries(table))
    table_dir = Path(folder.path, table).rename(Path(folder.path, f"{table}.parquet"))
    total_bytes = sum(file.stat().st_size for file in table_dir.iterdir())
    bytes_per_core = int(0.7 * total_bytes / spark.sparkContext.defaultParallelism)
    monkeypatch.setattr(dataset, "BATCH_BYTES_PER_CORE", bytes_per_core)
    checkpoint_dir = Path(ensure_checkpoint_dir(spark))
    commits_before = set(checkpoint_dir.glob("tickloom/*/checkpoint/commits/[0-9]*"))
    assert_same_table(query(spark, folder.path), expected(query.__name__))
    assert (
        len(
            set(checkpoint_dir.glob("tickloom/*/checkpoint/commits/[0-9]*"))
            - commits_before
        )
        > 1
    )


def test_live_loader_matches_next_scheduled_run(spark, awkward_dir, expected):
    result = stream_live_broker(spark, awkward_dir).toPandas()
    sql = "SELECT msg_partition, max(msg_offset) + 1 FROM topic_messages GROUP BY 1"
    end_offsets = run_duckdb(sql, awkward_dir)
    assert dict(zip(result.msg_partition, result.next_offset)) == dict(
        table_to_rows(end_offsets)
    ) | {1: 10**12}

    inserted = expected("ingest_run").to_pandas()
    existing_ids = set(
        run_duckdb("FROM silver_prices", awkward_dir)["event_id"].to_pylist()
    )
    bronze = inserted[inserted.layer == "bronze"]
    is_promoted = bronze.event_id.isin(
        existing_ids | set(inserted[inserted.layer == "silver"].event_id)
    )
    assert result.events_stored.sum() == len(bronze)
    assert result.events_promoted.sum() == is_promoted.sum() > 0
    assert result.events_stranded.sum() == bronze[~is_promoted].price_usd.count() > 0
    unread_offsets = {row[:2] for row in table_to_rows(expected("drain_topic"))}
    quarantined_offsets = unread_offsets & {
        row[:2] for row in table_to_rows(expected("quarantine_messages"))
    }
    assert result.messages_quarantined.sum() == len(quarantined_offsets)
    assert "no rows landed" not in str(result.gate_failures[0])


@dataclass
class FlakyTopic:
    """A topic whose first ``outages`` streams fail on read."""

    topic: FolderTopic
    outages: int
    error: str = "java.net.ConnectException: made-up outage"

    def stream(self, start_offsets):
        self.outages -= 1
        messages = self.topic.stream(start_offsets)
        error_expr = f"boolean(raise_error('{self.error}'))"
        return messages if self.outages < 0 else messages.where(error_expr)


def make_fast_retry_loader(lake, folder, outages, **loader_kwargs):
    write_rows(
        Path(folder.path) / "topic/0.parquet",
        [make_message(0, make_payload("a", AS_OF), AS_OF)],
        MESSAGE_SCHEMA,
    )
    topic = FlakyTopic(FolderTopic(folder / "topic"), outages)
    interval = timedelta(seconds=0.1)
    return LiveLoader(
        lake,
        topic,
        folder / "checkpoint",
        every=interval,
        first_pause=interval,
        **loader_kwargs,
    )


def test_live_loader_recovers_from_outage_and_refreshes_view(spark, lake, folder):
    set_up_lake(lake, "live")
    loader = make_fast_retry_loader(lake, folder, outages=2, clock=lambda: AS_OF)

    def wait_for_offset(offset):
        deadline = time.monotonic() + 180
        while lake.offsets.positions(LOADER_GROUP) != {0: offset}:
            assert worker.is_alive() and time.monotonic() < deadline
            time.sleep(0.2)

    worker = threading.Thread(target=loader.run)
    worker.start()
    try:
        wait_for_offset(1)
        next_message = make_message(
            1, make_payload("b", AS_OF - timedelta(minutes=45)), AS_OF
        )
        write_rows(
            Path(folder.path) / "topic/1.parquet", [next_message], MESSAGE_SCHEMA
        )
        wait_for_offset(2)
    finally:
        loader.stop()
        worker.join()
    assert sorted(row.symbol for row in lake.silver.read().collect()) == ["a", "b"]
    assert sorted(
        row.symbol for row in spark.table("live.latest_prices").collect()
    ) == ["a", "b"]


def test_live_loader_raises_after_max_consecutive_failures(lake, folder):
    with pytest.raises(StreamingQueryException, match="outage"):
        make_fast_retry_loader(lake, folder, outages=9, max_failures_in_a_row=1).run()


def test_live_loader_does_not_retry_non_transient_errors(lake, folder):
    loader = make_fast_retry_loader(lake, folder, outages=9)
    loader.topic.error = "made-up bug"
    with pytest.raises(StreamingQueryException, match="made-up bug"):
        loader.run()
    assert loader.topic.outages == 8


def test_quality_gate_runs_when_no_batch_is_processed(lake, folder):
    topic = FolderTopic(folder / "topic")
    topic.folder.create_folder()
    gate_result = ingest.ingest_available(
        lake, topic, folder / "checkpoint", datetime(2026, 1, 1)
    )
    assert gate_result.failures == "no rows landed in Silver in the last hour"
