"""Tests for batch job outputs: tables, archive, quarantine and consumer offsets."""

import json
import re
from datetime import datetime, timedelta
from operator import itemgetter
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows, get_physical_plan
from tests.rows import event, make_df, make_message, make_payload, write_rows
from tickloom.analytics.serving import create_latest_prices_view
from tickloom.defaults import LOADER_GROUP, LOOKBACK
from tickloom.functions.clock import timestamp_lit
from tickloom.monitoring.gate import QualityGateError, check_quality
from tickloom.operators import frames
from tickloom.operators.decode import decode_messages
from tickloom.plans import ingest, intake, recovery, setup, silver, summary
from tickloom.plans.bronze import (
    RejectedRowsError,
    select_first_per_event,
    merge_bronze,
)
from tickloom.schemas import (
    BRONZE_SCHEMA,
    EVENT_COLUMNS,
    MESSAGE_SCHEMA,
    SILVER_SCHEMA,
    SNAPSHOT_SCHEMA,
)
from tickloom.session import new_scratch_path
from tickloom.sources.lake import Lake
from tickloom.sources.layer import Layer
from tickloom.sources.offsets import ConsumerOffsets
from tickloom.sources.tables import Table
from tickloom.sources.topic import FolderTopic

NOW = datetime(2026, 8, 6, 10, 40)
MINUTE = timedelta(minutes=1)

# Synthetic polls: a same-minute duplicate, an unknown quote time, a missing price and a zero price.
POLLS = {
    "10:35:07.123456": {
        "bitcoin": {"usd": 64000, "usd_24h_change": 1.5, "last_updated_at": 1786012500},
        "ethereum": {"usd": 3100.25, "usd_24h_change": None, "last_updated_at": 0},
    },
    "10:35:37": {
        "bitcoin": {
            "usd": 64010.5,
            "usd_24h_change": 1.6,
            "last_updated_at": 1786012530,
        },
        "solana": {},
    },
    "10:36:07.5": {
        "bitcoin": {"usd": 64020, "usd_24h_change": 1.7, "last_updated_at": 1786012560},
        "cardano": {"usd": 0, "usd_24h_change": -100, "last_updated_at": 1786012560},
    },
    "10:36:37": {},
}

# Synthetic messages; the last two are intentionally malformed.
BATCH = [
    make_message(10, make_payload("a", NOW, 2.0, extra={"deep": [1]}), NOW),
    make_message(11, make_payload("a", NOW, 3.0), NOW),
    make_message(13, make_payload("b", NOW, None), NOW),
    make_message(5, make_payload("c", NOW - 61 * MINUTE), NOW, partition=1),
    make_message(6, '{"cut', NOW, partition=1),
    make_message(7, b"\xff", NOW, partition=1),
]


@pytest.fixture
def topic(folder):
    write_rows(Path(folder.path) / "topic/first.parquet", BATCH, MESSAGE_SCHEMA)
    return FolderTopic(folder / "topic")


def append_messages(topic, *messages):
    write_rows(Path(topic.folder.path) / "later.parquet", messages, MESSAGE_SCHEMA)


def symbols(layer):
    return sorted(row.symbol for row in layer.read().collect())


def get_quarantine_reasons(lake):
    return sorted(
        f"{row.layer} {row.reason}" for row in lake.quarantine.read().collect()
    )


def fail(*_, **__):
    raise ConnectionError("stopped for the test")


def test_end_to_end_from_api_snapshots_to_latest_prices(spark, lake, folder):
    polls = [
        {
            "producer_id": 1,
            "polled_at": datetime.fromisoformat(f"2026-08-06 {time}"),
            "body": json.dumps(body),
        }
        for time, body in POLLS.items()
    ]
    polls += [{"producer_id": 1, "polled_at": NOW, "body": "<html>"}] * 2
    topic = FolderTopic(folder / "topic")
    report = ingest.run_from_snapshots(
        lake, make_df(spark, polls, SNAPSHOT_SCHEMA), topic, NOW
    )

    published = {
        row.msg_key: json.loads(row.msg_value) for row in topic.read().collect()
    }
    assert published[b"solana"] == {
        "event_id": "783a9f771ab734b692698f96",
        "symbol": "solana",
        "price_usd": None,
        "change_24h_pct": None,
        "source_updated_at": None,
        "ingested_at": "2026-08-06T10:35:37+00:00",
    }
    assert (report.archive.lines, report.bronze.inserted, report.silver.inserted) == (
        6,
        5,
        4,
    )
    assert (
        report.gate.failures
        == "1 row(s) with NULL price_usd; 1 row(s) with price_usd <= 0"
    )
    assert get_quarantine_reasons(lake) == ["silver null_price", "topic not_json"]
    create_latest_prices_view(lake.silver.read())
    latest = spark.sql("SELECT symbol, price_usd FROM latest_prices").collect()
    assert dict(latest) == {"bitcoin": 64020.0, "cardano": 0.0, "ethereum": 3100.25}

    for time, expected_counts in {
        "11:35:07.123456": (1, 4),
        "11:35:07.123457": (1, 2),
        "12:00": (0, 0),
    }.items():
        result = ingest.check_lake_quality(
            lake, datetime.fromisoformat(f"2026-08-06 {time}"), LOOKBACK
        )
        assert (result.null_price_count, result.total_recent_rows) == expected_counts


def test_ingest_reports_every_stage_and_rerun_is_noop(lake, topic):
    first_run = ingest.run_ingest(lake, topic, NOW)
    bronze = first_run.bronze
    assert (bronze.consumed, bronze.offered, bronze.inserted, bronze.rejected) == (
        6,
        4,
        3,
        2,
    )
    assert (
        first_run.archive.lines,
        first_run.silver.inserted,
        first_run.silver.rejected,
    ) == (5, 1, 1)
    assert first_run.archive.place.endswith(
        "archive/dt=2026-08-06/batch=20260806T104000"
    )
    assert lake.offsets.positions(LOADER_GROUP) == {0: 14, 1: 8}

    files = lake.bronze.read().inputFiles()
    rerun = ingest.run_ingest(lake, topic, NOW + 5 * MINUTE)
    assert (rerun.archive.place, rerun.bronze.consumed, rerun.silver.inserted) == (
        "empty",
        0,
        0,
    )
    assert rerun.gate == first_run.gate
    assert lake.bronze.read().inputFiles() == files
    assert get_quarantine_reasons(lake) == [
        "bronze not_json",
        "bronze not_utf8",
        "silver null_price",
    ]

    assert [silver.backfill_late_events(lake, NOW).inserted for _ in range(2)] == [1, 0]
    assert symbols(lake.silver) == ["a", "c"]


def test_restart_after_bronze_write_causes_no_data_loss_or_duplicates(
    lake, topic, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(ingest, "merge_silver", fail)
        ingest.run_ingest(lake, topic, NOW)
    assert (symbols(lake.silver), lake.offsets.positions(LOADER_GROUP)) == ([], {})

    append_messages(topic, make_message(14, make_payload("d", NOW), NOW))
    ingest.run_ingest(lake, topic, NOW + 17 * MINUTE)
    loaded = lake.bronze.read().select("symbol", "loaded_at").collect()
    assert_same_rows(
        loaded, [("a", NOW), ("b", NOW), ("c", NOW), ("d", NOW + 17 * MINUTE)]
    )
    assert symbols(lake.silver) == ["a", "d"]
    assert [row.batch for row in lake.archive.read().collect()] == [
        "20260806T104000"
    ] * 6
    assert len(get_quarantine_reasons(lake)) == 3
    assert lake.offsets.positions(LOADER_GROUP) == {0: 15, 1: 8}


def test_ingest_recovers_from_lost_shuffle_output_and_cached_blocks(
    spark, lake, topic, monkeypatch
):
    original_append = Layer.append

    def append_after_executor_loss(layer, events):
        spark_env = spark._jsc.sc().env()
        block_manager = spark_env.blockManager()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in list(spark._jsc.getPersistentRDDs()):
            block_manager.master().removeRdd(rdd_id, True)
        return original_append(layer, events)

    monkeypatch.setattr(Layer, "append", append_after_executor_loss)
    report = ingest.run_ingest(lake, topic, NOW)
    assert (report.bronze.inserted, report.silver.inserted) == (3, 1)
    assert (symbols(lake.bronze), symbols(lake.silver)) == (["a", "b", "c"], ["a"])


def test_late_retry_preserves_archived_messages_expired_from_topic(lake, topic, folder):
    ingest.load_unread(lake, topic, NOW)
    truncated_topic = FolderTopic(folder / "trimmed")
    append_messages(truncated_topic, *BATCH[1:])
    ingest.load_unread(lake, truncated_topic, NOW + timedelta(days=7))
    assert BATCH[0]["msg_value"].decode() in [
        row.line for row in lake.archive.read().collect()
    ]


def test_retry_with_newly_active_partition_does_not_duplicate_archive_lines(
    lake, topic
):
    ingest.load_unread(lake, topic, NOW)
    append_messages(topic, make_message(0, make_payload("d", NOW), NOW, partition=5))
    ingest.load_unread(lake, topic, NOW + 2 * MINUTE)
    lines = [row.line for row in lake.archive.read().collect()]
    assert len(lines) == len(set(lines)) == 6


def test_batches_in_same_second_get_distinct_archive_timestamps(lake):
    timestamps = [
        lake.archive.reserve(name, NOW + delay * MINUTE)
        for name, delay in (("x", 0), ("y", 0), ("x", 9))
    ]
    assert timestamps == [NOW, NOW + timedelta(seconds=1), NOW]


def test_merge_bronze_preserves_existing_values_and_load_time(spark, lake):
    for price, loaded_at in ((2.0, NOW), (9.0, NOW + MINUTE)):
        batch_df = make_df(
            spark,
            [make_message(1, make_payload("a", NOW, price), loaded_at)],
            MESSAGE_SCHEMA,
        )
        merge_bronze(lake, decode_messages(batch_df), timestamp_lit(loaded_at))
    stored = (
        lake.bronze.read().select("price_usd", "loaded_at", "raw_payload").collect()
    )
    assert_same_rows(stored, [(2.0, NOW, make_payload("a", NOW, 2.0))])


def test_large_replay_shuffles_only_new_payloads_in_small_partitions(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_LIMIT_BYTES", 1_000)
    monkeypatch.setattr("tickloom.plans.bronze.ROWS_PER_PARTITION", 10)
    messages = [
        make_message(n, make_payload(f"coin{n % 40}", NOW, n), NOW) for n in range(80)
    ]
    merge_bronze(
        lake,
        decode_messages(make_df(spark, messages[2:40], MESSAGE_SCHEMA)),
        timestamp_lit(NOW),
    )
    plans = []

    def select_and_capture_plan(events, layer):
        selected_df = select_first_per_event()(events, layer)
        plans.append(get_physical_plan(selected_df))
        return selected_df

    merge_bronze(
        lake,
        decode_messages(make_df(spark, messages, MESSAGE_SCHEMA)),
        timestamp_lit(NOW),
        select_and_capture_plan,
    )
    stored = lake.bronze.read().select("symbol", "price_usd").collect()
    assert_same_rows(stored, [(f"coin{n}", float(n)) for n in range(40)])
    # Plans print in reverse execution order, so this checks that the join precedes the shuffle.
    assert plans[0].index("Exchange") < plans[0].index("BroadcastHashJoin")
    assert re.search(r"hashpartitioning\(event_id#\d+, 8\)", plans[0])


POLL = st.tuples(
    st.sampled_from(["a", "A", "a "]),
    st.integers(0, 150),
    st.sampled_from([None, 0, 2]),
)


@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(st.lists(POLL, min_size=8, max_size=20), st.integers(1, 7))
def test_overlapping_batches_deduplicate_to_first_poll_per_minute(
    spark, polls, split_index
):
    polls = sorted(
        ((s, NOW + timedelta(seconds=n), p) for s, n, p in polls), key=itemgetter(1)
    )
    messages = [
        make_message(offset, make_payload(*poll), NOW)
        for offset, poll in enumerate(polls)
    ]
    lake = Lake.at(spark, new_scratch_path(spark, "lake"))
    for batch in (messages[:split_index], messages[split_index // 2 :]):
        merge_bronze(
            lake,
            decode_messages(make_df(spark, batch, MESSAGE_SCHEMA)),
            timestamp_lit(NOW),
        )
        silver.merge_silver(lake, NOW)

    first_polls = {(poll[0], poll[1].minute): poll for poll in reversed(polls)}.values()
    priced_polls = [poll for poll in first_polls if poll[2] is not None]
    for layer, expected in ((lake.bronze, first_polls), (lake.silver, priced_polls)):
        stored_df = layer.read().select("symbol", "ingested_at", "price_usd")
        assert_same_rows(stored_df.collect(), expected)


def test_strict_mode_writes_no_rows_from_invalid_batch(lake, topic):
    with pytest.raises(RejectedRowsError, match="2 text"):
        ingest.run_ingest(lake, topic, NOW, strict=True)
    assert symbols(lake.bronze) == []
    ingest.load_unread(lake, topic, NOW)
    with pytest.raises(RejectedRowsError, match="1 row"):
        silver.merge_silver(lake, NOW, strict=True)
    assert symbols(lake.silver) == []


def test_drain_retry_after_failed_commit_writes_no_duplicates(
    lake, topic, folder, monkeypatch
):
    landing = Table(folder / "landing", MESSAGE_SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(ConsumerOffsets, "commit", fail)
        intake.drain_topic(topic, lake.offsets, landing, NOW)
    append_messages(topic, make_message(20, None, NOW))
    assert [
        intake.drain_topic(topic, lake.offsets, landing, NOW) for _ in range(2)
    ] == [1, 0]
    assert_same_rows(landing.read().collect(), topic.read().collect())
    assert lake.offsets.positions(LOADER_GROUP) == {0: 21, 1: 8}


def test_rearchiving_overwrites_only_the_matching_run(spark, lake, tmp_path):
    tomorrow = NOW + timedelta(days=1)

    def archive_messages(target_lake, *messages):
        return intake.archive_runs(
            target_lake, make_df(spark, messages, MESSAGE_SCHEMA)
        ).place

    assert (
        archive_messages(
            Lake.at(spark, str(tmp_path / "bare")), make_message(1, "x", NOW)
        )
        == "skipped"
    )
    assert archive_messages(lake, make_message(1, b"", NOW)) == "empty"
    archive_messages(
        lake, make_message(2, "old", NOW), make_message(3, "\ufeffa\r\nb", tomorrow)
    )
    assert (
        archive_messages(lake, make_message(4, "new", NOW + 4 * MINUTE))
        == lake.archive.root.path
    )
    assert [row.line for row in lake.archive.read(last_day=NOW.date()).collect()] == [
        "new"
    ]
    assert [row.line for row in lake.archive.read(tomorrow.date()).collect()] == [
        "\ufeffa  b"
    ]
    assert get_quarantine_reasons(lake) == ["bronze empty"]


def test_backlog_archiving_refuses_to_overwrite_loader_archive(lake, topic):
    lake.archive.reserve("a scheduled run", NOW)
    with pytest.raises(ValueError, match="a loader writes"):
        intake.archive_runs(lake, topic.read())


def test_archive_reads_single_file_and_directory_layouts(spark, lake):
    intake.archive_runs(
        lake, make_df(spark, [make_message(1, "in a folder", NOW)], MESSAGE_SCHEMA)
    )
    key = "dt=2026-08-06/batch_20260806T103500.jsonl"
    Path(lake.archive.root.path, key).write_text("in a file")
    assert_same_rows(
        lake.archive.read().collect(),
        [
            (NOW.date(), "20260806T103500", key, "in a file"),
            (
                NOW.date(),
                "20260806T104000",
                "dt=2026-08-06/batch=20260806T104000",
                "in a folder",
            ),
        ],
    )


def test_archive_replay_restores_bronze(spark, lake, topic, tmp_path):
    ingest.load_unread(lake, topic, NOW)
    restored_lake = Lake.at(spark, str(tmp_path / "restored"))
    reports = [
        recovery.replay_archive(restored_lake, lake.archive.read(), NOW)
        for _ in range(2)
    ]
    assert [report.inserted for report in reports] == [3, 0]
    original_df, restored_df = (
        source.bronze.read().select(*EVENT_COLUMNS, "raw_payload")
        for source in (lake, restored_lake)
    )
    assert_same_rows(restored_df.collect(), original_df.collect())
    assert get_quarantine_reasons(restored_lake) == ["bronze not_json"]


def test_recovery_reads_only_committed_messages_and_preserves_offsets(lake, topic):
    lake.offsets.commit(LOADER_GROUP, {0: 13}, NOW)
    assert [
        recovery.recover_lost_messages(lake, topic, NOW).inserted for _ in range(2)
    ] == [1, 0]
    assert lake.offsets.positions(LOADER_GROUP) == {0: 13}


def test_consumer_offset_past_partition_end_is_reset_once(lake, topic, folder):
    lake.offsets.commit(LOADER_GROUP, {0: 99, 7: 3}, NOW)
    landing = Table(folder / "landing", MESSAGE_SCHEMA)
    plans = [intake.resume_group(topic, lake.offsets, landing, NOW) for _ in range(2)]
    statuses = [[step.status for step in plan] for plan in plans]
    assert statuses == [["ahead", "new", "gone"], ["ok", "ok", "gone"]]
    assert landing.read().count() == len(BATCH)
    assert lake.offsets.positions(LOADER_GROUP) == {0: 14, 1: 8, 7: 3}


def test_quarantine_release_interrupted_after_silver_write_completes_on_retry(
    spark, lake, monkeypatch
):
    lake.quarantine.add_unpriced(
        make_df(spark, [event(s, NOW, None) for s in "ab"], BRONZE_SCHEMA)
    )
    lines_df = make_df(spark, [{"line": make_payload("a", NOW, 4.0)}], "line string")
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(type(lake.quarantine), "mark_released", fail)
        recovery.release_quarantine(lake, lines_df)
    assert [recovery.release_quarantine(lake, lines_df) for _ in range(2)] == [1, 0]
    assert symbols(lake.silver) == ["a"]
    assert sorted(row.released for row in lake.quarantine.unpriced().collect()) == [
        False,
        True,
    ]


def test_rebuild_ignores_lookback_and_commits_offsets(lake, topic):
    recovery.rebuild_layers(lake, topic, lake.archive.read(), NOW)
    assert symbols(lake.silver) == ["a", "c"]
    assert lake.offsets.positions(LOADER_GROUP) == {0: 14, 1: 8}


def test_reprocessing_uses_only_raw_payloads_and_keeps_old_silver_readable(spark, lake):
    payloads = {
        "w": make_payload("right", NOW),
        "x": make_payload("x", NOW, None),
        "y": None,
        "z": "{}",
    }
    events_df = make_df(
        spark,
        [event(s, NOW, raw_payload=payload) for s, payload in payloads.items()],
        BRONZE_SCHEMA,
    )
    lake.bronze.append(events_df)
    lake.silver.append(events_df)
    old_folder = lake.silver.folder.path
    assert silver.reprocess_silver(lake) == 1
    assert symbols(lake.silver) == ["right"]
    assert spark.read.parquet(old_folder).count() == 4
    assert get_quarantine_reasons(lake) == [
        "silver empty",
        "silver missing_required",
        "silver null_price",
    ]


def test_setup_resumes_interrupted_import_and_catalog_tracks_new_versions(
    spark, lake, tmp_path
):
    row = event("a", NOW, raw_payload=make_payload("a", NOW, origin={"site": "north"}))
    history_df = make_df(spark, [row] * 3, BRONZE_SCHEMA)
    lake.silver.append(history_df.limit(1))
    for _ in range(2):
        setup.set_up_lake(lake, "prices", history_df, history_df)
    assert [spark.table(f"prices.{name}").count() for name in ("bronze", "silver")] == [
        3,
        3,
    ]
    site_query = "SELECT variant_get(payload, '$.origin.site', 'string') FROM prices.bronze_payloads"
    assert spark.sql(site_query).first()[0] == "north"

    old_folder = lake.silver.folder.path
    silver.deduplicate_silver(lake)
    lake.silver.append(
        make_df(spark, [event("a", NOW + timedelta(days=1), 5.0)], SILVER_SCHEMA)
    )
    assert spark.table("prices.silver").count() == 2
    assert spark.table("prices.latest_prices").first().price_usd == 5.0
    assert spark.read.parquet(old_folder).count() == 3
    with pytest.raises(ValueError, match="does not belong"):
        setup.register_tables(Lake.at(spark, str(tmp_path / "other")), "prices")


def test_added_silver_column_is_queryable_and_populated_by_later_merges(spark, lake):
    def load_event(symbol, volume):
        row = event(symbol, NOW, raw_payload=make_payload(symbol, NOW, volume=volume))
        lake.bronze.append(make_df(spark, [row], BRONZE_SCHEMA))
        silver.merge_silver(lake, NOW)

    setup.set_up_lake(lake, "widened")
    load_event("old", 5)
    assert [silver.add_silver_column(lake, "volume", "double") for _ in range(2)] == [
        True,
        False,
    ]
    load_event("new", 7.5)
    volumes = spark.sql("SELECT symbol, volume FROM widened.silver").collect()
    assert dict(volumes) == {"old": 5.0, "new": 7.5}
    assert spark.table("widened.latest_prices").toArrow().shape == (2, 4)
    with pytest.raises(ValueError, match="unused column"):
        silver.add_silver_column(lake, "Symbol", "string")


def test_summary_upsert_is_idempotent(spark, folder):
    silver_df = make_df(spark, [event("a", NOW, 1.0)], SILVER_SCHEMA)
    bronze_df = make_df(
        spark, [event("a", NOW, 1.0), event("a", NOW + MINUTE, 3.0)], BRONZE_SCHEMA
    )
    table = summary.open_summary_table(folder)
    summary.build_summary(table, silver_df)
    for _ in range(2):
        summary.upsert_late_events(table, silver_df, bronze_df)
        expected = [("a", NOW.date(), 2, 1.0, 3.0, 2.0, NOW + MINUTE, 3.0)]
        assert_same_rows(table.read().collect(), expected)


@pytest.mark.parametrize(
    ("prices", "failures"),
    [
        ([None, 1.0], "1 row(s) with NULL price_usd"),
        ([0.0, -1.0], "2 row(s) with price_usd <= 0"),
        ([], "no rows landed in Silver in the last hour"),
    ],
)
def test_each_check_fails_quality_gate_independently(spark, prices, failures):
    result = check_quality(
        make_df(spark, [event("a", NOW, price) for price in prices], SILVER_SCHEMA)
    )
    with pytest.raises(QualityGateError) as exc_info:
        result.enforce()
    assert str(exc_info.value) == failures


def test_valid_prices_pass_quality_gate(spark):
    check_quality(make_df(spark, [event("a", NOW)], SILVER_SCHEMA)).enforce()
