import json
from datetime import date, datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import collect_set, lit, to_timestamp
from pyspark.sql.types import StructType

from tests.compare import assert_same_rows, get_physical_plan
from tests.rows import event, make_df, write_rows
from tickloom.schemas import MESSAGE_SCHEMA, SILVER_SCHEMA
from tickloom.session import new_scratch_path, session_settings, ensure_checkpoint_dir
from tickloom.sources import layer
from tickloom.sources.location import Location
from tickloom.sources.tables import KeyedTable, Table
from tickloom.sources.topic import FolderTopic, KafkaTopic, from_kafka_records

EVENT_TIME = datetime(2026, 3, 8, 2, 30, 40)
DAY = timedelta(days=1)


def silver_rows(spark, *rows):
    return make_df(spark, rows, SILVER_SCHEMA)


def test_silver_overwrite_is_idempotent_sorted_and_partitioned_by_date(
    spark, lake, sample_dir
):
    df = spark.read.parquet(f"{sample_dir}/silver_prices.parquet")
    assert (
        lake.silver.replace(df) == lake.silver.replace(df) == lake.silver.read().count()
    )
    files = list(Path(lake.silver.folder.path).glob("*/*.parquet"))
    assert len(files) > 1
    for file in files:
        rows = pq.ParquetFile(file).read().to_pylist()
        sort_keys = [(row["symbol"].encode(), row["ingested_at"]) for row in rows]
        assert sort_keys == sorted(sort_keys)
        assert {f"ingest_date={ts.date()}" for _, ts in sort_keys} == {file.parent.name}


def test_read_since_prunes_partitions_and_pushes_down_filter(spark, lake):
    lake.silver.append(
        silver_rows(spark, event("a", EVENT_TIME - DAY), event("a", EVENT_TIME))
    )
    recent_df = lake.silver.read(since=EVENT_TIME)
    assert [row.ingested_at for row in recent_df.collect()] == [EVENT_TIME]
    assert [Path(file).parent.name for file in recent_df.inputFiles()] == [
        "ingest_date=2026-03-08"
    ]
    assert "GreaterThanOrEqual(ingested_at" in get_physical_plan(recent_df)


@pytest.mark.parametrize("column", ["event_id", "symbol", "price_usd", "ingested_at"])
def test_null_in_required_column_aborts_append(spark, lake, column):
    with pytest.raises(Exception, match=f"required column {column} is null"):
        lake.silver.append(
            silver_rows(
                spark, event("a", EVENT_TIME), event("b", EVENT_TIME) | {column: None}
            )
        )
    assert lake.silver.read().count() == 0


def test_old_version_is_served_until_overwrite_commits(spark, lake):
    lake.bronze.append(silver_rows(spark, event("old", EVENT_TIME)))
    snapshot_df = lake.bronze.read()
    with pytest.raises(Exception, match="required column"):
        lake.bronze.replace(silver_rows(spark, event("new", EVENT_TIME, event_id=None)))
    assert lake.bronze.read().first().symbol == "old"
    lake.bronze.replace(silver_rows(spark, event("new", EVENT_TIME)))
    lake.bronze.append(silver_rows(spark, event("newer", EVENT_TIME)))
    assert sorted(row.symbol for row in lake.bronze.read().collect()) == [
        "new",
        "newer",
    ]
    assert snapshot_df.first().symbol == "old"


def test_append_does_not_commit_staged_files_from_killed_job(spark, lake):
    staging_dir = (
        Path(lake.silver.folder.path)
        / "_temporary/0/task_1_m_000000/ingest_date=2026-03-08"
    )
    write_rows(
        staging_dir / "part-00000.parquet", [event("a", EVENT_TIME)], SILVER_SCHEMA
    )
    lake.silver.append(silver_rows(spark, event("a", EVENT_TIME)))
    assert lake.silver.read().count() == 1


def test_deduplication_against_large_layer_prunes_partitions(spark, lake, monkeypatch):
    monkeypatch.setattr(layer, "MAX_SCANNED_ID_BYTES", 0)
    mismatched_id_event = event(
        "x", EVENT_TIME - 2 * DAY, event_id=event("b", EVENT_TIME)["event_id"]
    )
    lake.silver.append(
        silver_rows(
            spark,
            event("old", EVENT_TIME - DAY),
            mismatched_id_event,
            event("a", EVENT_TIME),
        )
    )

    def deduplicate(*batch):
        new_df = lake.silver.unseen(silver_rows(spark, *batch))
        scanned_days = {Path(file).parent.name[-2:] for file in new_df.inputFiles()}
        return [row.symbol for row in new_df.collect()], scanned_days

    assert deduplicate(event("a", EVENT_TIME), event("c", EVENT_TIME)) == (
        ["c"],
        {"08"},
    )
    assert deduplicate(event("b", EVENT_TIME)) == ([], {"06", "08"})
    lake.silver.append(
        silver_rows(spark, event("y", EVENT_TIME - 3 * DAY, event_id="foreign"))
    )
    assert deduplicate(event("z", EVENT_TIME, event_id="foreign")) == ([], {"05"})
    assert (
        deduplicate(
            event("z", EVENT_TIME, event_id=event("old", EVENT_TIME - DAY)["event_id"])
        )[0]
        == []
    )


def test_compaction_preserves_rows_snapshots_and_other_partitions(
    spark, lake, monkeypatch
):
    def get_files_by_date():
        return dict(
            silver.placed().groupBy("ingest_date").agg(collect_set("file")).collect()
        )

    def fail(*_):
        raise ConnectionError("stopped for the test")

    silver = lake.silver
    today = EVENT_TIME.date()
    yesterday = (EVENT_TIME - DAY).date()
    silver.serve_as("default.compacted")
    for symbol in "cab":
        silver.append(
            silver_rows(
                spark, event(symbol, EVENT_TIME), event(symbol, EVENT_TIME - DAY)
            )
        )
    files_before = get_files_by_date()
    snapshot_df = silver.read()
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Location, "write_text", fail)
        silver.compact([yesterday])
    assert len(get_files_by_date()[yesterday]) == 3

    assert (
        silver.compact([yesterday])
        == silver.compact([yesterday, date.min])
        == {yesterday: 3}
    )
    (compacted_file,) = get_files_by_date()[yesterday]
    assert [row.symbol for row in spark.read.parquet(compacted_file).collect()] == [
        "a",
        "b",
        "c",
    ]
    assert sorted(get_files_by_date()[today]) == sorted(files_before[today])
    silver.append(silver_rows(spark, event("late", EVENT_TIME - DAY)))
    counts = [
        df.count() for df in (snapshot_df, silver.read(), spark.table("compacted"))
    ]
    assert counts == [6, 7, 7]


def test_append_once_is_idempotent_per_batch_name(spark, folder):
    table = Table(folder / "table", SILVER_SCHEMA)
    df = silver_rows(spark, event("a", EVENT_TIME))
    assert [table.append_once(name, df) for name in ("one", "one", "two")] == [1, 0, 1]
    assert table.read().count() == 2


def test_upsert_rewrites_only_affected_partitions(spark, folder):
    schema = StructType.fromDDL("key string, day date, value int")
    table = KeyedTable(folder, schema, ["key", "day"], dated_by="day")
    day1, day2 = date(2026, 3, 7), date(2026, 3, 8)

    def upsert(*rows):
        table.upsert(
            make_df(spark, [dict(zip(schema.names, row)) for row in rows], schema)
        )

    upsert(("a", day1, 1), ("a", day2, 2), ("b", day2, 3))
    files_before = set(table.read().inputFiles())
    upsert(("a", day2, 4), ("c", day2, 5))
    upsert()
    expected = [("a", day1, 1), ("a", day2, 4), ("b", day2, 3), ("c", day2, 5)]
    assert_same_rows(table.read().collect(), expected)
    unchanged_files = files_before & set(table.read().inputFiles())
    assert unchanged_files and all(str(day1) in file for file in unchanged_files)
    assert table.superseded() == []
    upsert(("a", day2, 6))
    assert [version.name for version in table.superseded()] == ["v000000002"]


def test_offsets_are_monotonic_per_consumer_group(lake):
    lake.offsets.commit("loader", {0: 5, 1: 2**40}, EVENT_TIME)
    lake.offsets.commit("loader", {0: 3, 2: 1}, EVENT_TIME + DAY)
    lake.offsets.commit("Loader", {0: 9}, EVENT_TIME)
    assert lake.offsets.positions("loader") == {0: 5, 1: 2**40, 2: 1}


def test_folder_topic_partitions_by_key_with_increasing_offsets(spark, folder):
    topic = FolderTopic(folder / "topic", partitions=3)
    messages = spark.range(40).selectExpr(
        "binary(string(id % 5)) AS msg_key", "X'00' AS msg_value"
    )
    topic.publish(messages, "z", EVENT_TIME)
    topic.publish(messages, "a", EVENT_TIME + DAY)
    rows = sorted(topic.read().collect(), key=lambda row: row.msg_offset)
    assert len({row.msg_offset for row in rows}) == 80
    assert [row.appended_at for row in rows] == [EVENT_TIME] * 40 + [
        EVENT_TIME + DAY
    ] * 40
    assert len({(row.msg_key, row.msg_partition) for row in rows}) == 5


def test_kafka_resumes_from_committed_offsets_within_retained_range(
    spark, monkeypatch, caplog
):
    monkeypatch.setattr(
        KafkaTopic, "retained", lambda _: dict.fromkeys(range(4), range(5, 9))
    )
    topic = KafkaTopic(spark, "broker.invalid:9092", "prices")
    start_offsets = json.loads(
        topic.reader_options({1: 7, 2: 4, 3: 10, 8: 2})["startingOffsets"]
    )
    assert start_offsets == {"prices": {"0": 5, "1": 7, "2": 5, "3": 5}}
    assert [record.args[2] for record in caplog.records] == ["expired", "ahead", "gone"]
    assert topic.reader_options()["startingOffsets"] == "earliest"
    assert topic.writer_options()["kafka.acks"] == "all"


def test_kafka_records_convert_to_messages_in_utc(spark):
    records = spark.sql(
        "SELECT X'61' AS key, X'62' AS value, 3 AS partition, 9L AS offset"
    )
    messages = from_kafka_records(
        records.withColumn("timestamp", to_timestamp(lit(f"{EVENT_TIME}Z")))
    )
    assert messages.schema.toNullable() == MESSAGE_SCHEMA.toNullable()
    assert tuple(messages.first()) == (3, 9, b"a", b"b", EVENT_TIME)


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_session_settings_respects_and_restores_existing_config(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    original_value = spark.conf.get(configured_key)
    with session_settings(spark, {configured_key: "99", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            original_value,
            "5",
        )
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        original_value,
        None,
    )
