import json
from datetime import datetime

import pytest

from tests.rows import write_rows
from tickloom.cli import main
from tickloom.schemas import SNAPSHOT_SCHEMA
from tickloom.streaming.alerts import PriceAlerts
from tickloom.streaming.prices import open_candles_table, open_current_prices_table

AS_OF = "2026-03-08T12:05+02:00"


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Seed the topic and return a CLI runner that sets each of ``dir_options`` to ``tmp_path / name``."""

    def run_command(command, *dir_options, **options):
        all_options = {name: tmp_path / name for name in dir_options} | options
        exit_code = main(
            [command, *(f"--{k.replace('_', '-')}={v}" for k, v in all_options.items())]
        )
        captured = capsys.readouterr()
        return exit_code, json.loads(captured.out or "null"), captured.err

    snapshots = [
        {
            "producer_id": 1,
            "polled_at": datetime(2026, 3, 8, hour),
            "body": '{"a": {"usd": 2}}',
        }
        for hour in (7, 10)
    ]
    write_rows(tmp_path / "landing/polls.parquet", snapshots, SNAPSHOT_SCHEMA)
    assert run_command("publish", "landing", "topic", "lake")[1] == {
        "published": 2,
        "quarantined": 0,
    }
    return run_command


def test_batch_commands_end_to_end(run, spark, tmp_path):
    exit_code, report, _ = run(
        "ingest", "topic", "lake", "archive", as_of=AS_OF, database="served"
    )
    assert (exit_code, report["bronze"]["inserted"], report["silver"]["inserted"]) == (
        0,
        2,
        1,
    )
    assert spark.table("served.latest_prices").count() == 1

    exit_code, _, stderr = run("gate", "lake", as_of="2026-03-09")
    assert exit_code == 1 and "no rows landed" in stderr

    assert run("promote", "lake", as_of=AS_OF)[1]["inserted"] == 0
    assert run("backfill", "lake", as_of=AS_OF)[1]["inserted"] == 1
    assert run("reprocess", "lake")[1] == {"rows": 2}
    assert run("repair", "lake")[1] == {"repaired_events": 0}
    assert run("recover", "topic", "lake")[1]["offered"] == 2
    assert run("replay", "lake", "archive", first_day="2026-03-09")[1]["offered"] == 0
    assert (
        run("rebuild", "topic", "archive", lake=tmp_path / "new")[1][1]["inserted"] == 2
    )


def test_drain_archive_and_stream_commands_consume_topic(run, tmp_path):
    assert run("drain", "topic", "lake", landing=tmp_path / "drained")[1] == {
        "landed": 2
    }
    assert (
        run("archive", "topic", "lake", "archive", first_day="2026-03-08")[1]["lines"]
        == 2
    )
    exit_code, report, _ = run("stream", "topic", "lake", "checkpoint", as_of=AS_OF)
    assert (exit_code, report["total_recent_rows"]) == (1, 0)


def test_follow_commands_stream_from_topic_and_silver(run, folder, tmp_path):
    run("ingest", "topic", "lake", as_of=AS_OF, lookback=600)
    run("follow-prices", "topic", "checkpoint", table=tmp_path / "prices")
    run(
        "follow-candles",
        "lake",
        table=tmp_path / "candles",
        checkpoint=tmp_path / "position",
    )
    run("follow-alerts", "lake", table=tmp_path / "alerts")
    assert (
        open_current_prices_table(folder / "prices").read().first().ingested_at.hour
        == 10
    )
    assert open_candles_table(folder / "candles").read().count() == 2
    assert PriceAlerts(folder / "alerts").anchors.read().first().price_usd == 2


def test_query_command_writes_parquet(spark, sample_dir, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        main(
            [
                "query",
                "--name",
                "quality_gate",
                "--data",
                sample_dir,
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output_path).count() == 1
