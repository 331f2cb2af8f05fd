"""Command-line interface. Each command runs one job and prints its report as JSON."""

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict, is_dataclass
from datetime import date, datetime, timedelta
from functools import cached_property
from inspect import getdoc

from pyspark.sql import SparkSession

from tickloom import schemas
from tickloom.defaults import LOADER_GROUP, LOOKBACK
from tickloom.functions.clock import calendar_date, to_utc, utc_now
from tickloom.monitoring.gate import QualityGateError, Verdict
from tickloom.plans import bronze, ingest, intake, recovery, setup, silver
from tickloom.plans.publish import publish_snapshots
from tickloom.queries import get_all_queries
from tickloom.session import build_session
from tickloom.sources.lake import Lake
from tickloom.sources.location import Location
from tickloom.sources.tables import Table
from tickloom.sources.topic import FolderTopic, KafkaTopic, Topic
from tickloom.streaming import prices
from tickloom.streaming.alerts import PriceAlerts
from tickloom.streaming.ingest import ingest_available, start_publishing
from tickloom.streaming.live import LiveLoader


def _time(text: str) -> datetime:
    return to_utc(datetime.fromisoformat(text))


def _minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


_OPTIONS = {
    "lake": {"help": "root folder of the tables"},
    "topic": {"help": "folder of the topic, or its name if --brokers is given"},
    "brokers": {"help": "Kafka bootstrap servers"},
    "partitions": {
        "type": int,
        "default": 8,
        "help": "partitions to publish to in a folder topic",
    },
    "kafka-option": {
        "action": "append",
        "metavar": "KEY=VALUE",
        "help": "for the connector",
    },
    "group": {"default": LOADER_GROUP, "help": "consumer group"},
    "archive": {"help": "root folder of the JSON-lines archive"},
    "landing": {"help": "folder of landed Parquet files"},
    "checkpoint": {"help": "folder in which a stream keeps its position"},
    "table": {"help": "folder in which a stream keeps its result"},
    "every": {
        "type": _minutes,
        "help": "minutes between batches; without it, stop when caught up",
    },
    "database": {"help": "database in which to register the tables and views"},
    "as-of": {
        "type": _time,
        "help": "time of the run, UTC unless it names a zone; default now",
    },
    "lookback": {
        "type": _minutes,
        "default": LOOKBACK,
        "help": "in minutes; default 60",
    },
    "first-day": {"type": date.fromisoformat, "help": "first run date to read"},
    "last-day": {"type": date.fromisoformat, "help": "last run date to read"},
    "strict": {
        "action": "store_true",
        "help": "fail on a bad row instead of quarantining it",
    },
    "keep-repeats": {
        "action": "store_true",
        "help": "store all of a new event's first messages",
    },
    "date": {
        "type": date.fromisoformat,
        "action": "append",
        "help": "may be given repeatedly",
    },
    "field": {"help": "top-level name in Bronze's payloads"},
    "type": {"help": "double, bigint, string or boolean"},
    "bronze-history": {"help": "Parquet files to import into Bronze"},
    "silver-history": {"help": "Parquet files to import into Silver"},
    "name": {
        "choices": sorted(get_all_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "data": {"help": "folder with the dataset's tables"},
    "output": {
        "help": "new folder for the result as Parquet; without it, some rows are shown"
    },
}
_TOPIC_OPTIONS = ("brokers", "partitions", "kafka-option")


class _Call(argparse.Namespace):
    """Parsed command options, with helpers to open the resources they refer to."""

    @cached_property
    def spark(self) -> SparkSession:
        return SparkSession.getActiveSession() or build_session()

    @cached_property
    def now(self) -> datetime:
        return self.as_of or utc_now()

    def at(self, path: str) -> Location:
        return Location(self.spark, path)

    def open_lake(self) -> Lake:
        return Lake.at(
            self.spark, self.lake, archive_path=getattr(self, "archive", None)
        )

    def open_topic(self) -> Topic:
        if self.brokers:
            kafka_options = dict(
                option.split("=", 1) for option in self.kafka_option or ()
            )
            return KafkaTopic(
                self.spark, self.brokers, self.topic, options=kafka_options
            )
        return FolderTopic(self.at(self.topic), self.partitions)


_Job = Callable[[_Call], object]
_COMMANDS: dict[str, tuple[_Job, Sequence[str], Sequence[str]]] = {}


def _command(*required: str, optional: Sequence[str] = ()) -> Callable[[_Job], _Job]:
    def register(job: _Job) -> _Job:
        _COMMANDS[job.__name__.lstrip("_").replace("_", "-")] = (
            job,
            required,
            optional,
        )
        return job

    return register


@_command("lake", "database", optional=("bronze-history", "silver-history"))
def _setup(call: _Call):
    """Create the layers and views if they don't exist, and import historical data once."""
    history_sources = (
        (call.bronze_history, schemas.BRONZE_SCHEMA),
        (call.silver_history, schemas.SILVER_SCHEMA),
    )
    history_dfs = (
        call.spark.read.schema(schema).parquet(path) if path else None
        for path, schema in history_sources
    )
    setup.set_up_lake(call.open_lake(), call.database, *history_dfs)


@_command("landing", "topic", "lake", optional=(*_TOPIC_OPTIONS, "checkpoint", "as-of"))
def _publish(call: _Call):
    """Publish API responses from the landing table, incrementally if a checkpoint is given."""
    landing = Table(call.at(call.landing), schemas.SNAPSHOT_SCHEMA)
    topic = call.open_topic()
    quarantine = call.open_lake().quarantine
    if not call.checkpoint:
        return publish_snapshots(landing.read(), topic, quarantine, call.now)
    query = start_publishing(
        landing.stream(), topic, quarantine, call.at(call.checkpoint)
    )
    return query.awaitTermination()


@_command(
    "topic",
    "lake",
    optional=(
        *_TOPIC_OPTIONS,
        *("group", "archive", "database", "as-of", "lookback"),
        *("strict", "keep-repeats"),
    ),
)
def _ingest(call: _Call):
    """Run one scheduled load; exit with status 1 if the quality gate fails."""
    lake = call.open_lake()
    selector = bronze.select_first_run_per_event() if call.keep_repeats else None
    report = ingest.run_ingest(
        lake,
        call.open_topic(),
        call.now,
        call.lookback,
        call.group,
        selector,
        call.strict,
    )
    if call.database:
        setup.register_tables(lake, call.database)
    return report


@_command("topic", "lake", "landing", optional=(*_TOPIC_OPTIONS, "group", "as-of"))
def _drain(call: _Call):
    """Write unconsumed messages unchanged to the landing table and commit the new offsets."""
    landing = Table(call.at(call.landing), schemas.MESSAGE_SCHEMA)
    offsets = call.open_lake().offsets
    return {
        "landed": intake.drain_topic(
            call.open_topic(), offsets, landing, call.now, call.group
        )
    }


@_command("topic", "lake", "landing", optional=(*_TOPIC_OPTIONS, "group", "as-of"))
def _resume(call: _Call):
    """Reset offsets that have expired or exceed the partition's end offset, then drain the topic."""
    landing = Table(call.at(call.landing), schemas.MESSAGE_SCHEMA)
    offsets = call.open_lake().offsets
    plan = intake.resume_group(
        call.open_topic(), offsets, landing, call.now, call.group
    )
    return [step._asdict() for step in plan]


@_command("topic", "lake", "first-day", optional=(*_TOPIC_OPTIONS, "archive"))
def _archive(call: _Call):
    """Archive the topic's messages by run, starting from a day that is fully within retention."""
    messages = (
        call.open_topic().read().filter(calendar_date("appended_at") >= call.first_day)
    )
    return intake.archive_runs(call.open_lake(), messages)


@_command("lake", optional=("as-of", "lookback", "strict"))
def _promote(call: _Call):
    """Promote recent Bronze rows to Silver."""
    return silver.merge_silver(call.open_lake(), call.now, call.lookback, call.strict)


@_command("lake", optional=("as-of", "lookback"))
def _gate(call: _Call):
    """Run the quality gate; exit with status 1 if it fails."""
    return ingest.check_lake_quality(call.open_lake(), call.now, call.lookback)


@_command("lake", optional=("as-of", "lookback"))
def _backfill(call: _Call):
    """Backfill Silver with Bronze rows that are older than the lookback window."""
    return silver.backfill_late_events(call.open_lake(), call.now, call.lookback)


@_command("lake", "archive", optional=("first-day", "last-day", "as-of"))
def _replay(call: _Call):
    """Replay archived batches into Bronze, optionally limited to a range of run dates."""
    lake = call.open_lake()
    return recovery.replay_archive(
        lake, lake.archive.read(call.first_day, call.last_day), call.now
    )


@_command("lake", "archive", optional=("first-day", "last-day"))
def _release(call: _Call):
    """Load events quarantined for a missing price if the archive has a price for them."""
    lake = call.open_lake()
    archive_lines = lake.archive.read(call.first_day, call.last_day)
    return {"released": recovery.release_quarantine(lake, archive_lines)}


@_command("topic", "lake", optional=(*_TOPIC_OPTIONS, "group", "as-of"))
def _recover(call: _Call):
    """Load committed messages that are missing from Bronze."""
    return recovery.recover_lost_messages(
        call.open_lake(), call.open_topic(), call.now, call.group
    )


@_command("topic", "lake", "archive", optional=(*_TOPIC_OPTIONS, "group", "as-of"))
def _rebuild(call: _Call):
    """Populate an empty lake from the archive and the topic."""
    lake, topic = call.open_lake(), call.open_topic()
    return recovery.rebuild_layers(
        lake, topic, lake.archive.read(), call.now, call.group
    )


@_command("lake")
def _reprocess(call: _Call):
    """Reprocess Bronze payloads into a new version of Silver."""
    return {"rows": silver.reprocess_silver(call.open_lake())}


@_command("lake")
def _repair(call: _Call):
    """Write a deduplicated version of Silver with one row per event."""
    return {"repaired_events": silver.deduplicate_silver(call.open_lake()).count()}


@_command("lake", "date")
def _compact(call: _Call):
    """Compact small files in the given Silver date partitions into fewer, sorted files."""
    return {
        str(day): row_count
        for day, row_count in call.open_lake().silver.compact(call.date).items()
    }


@_command("lake", "field", "type")
def _widen(call: _Call):
    """Add a payload field to Silver as a column and backfill it from Bronze."""
    return {"added": silver.add_silver_column(call.open_lake(), call.field, call.type)}


@_command(
    "topic",
    "lake",
    "checkpoint",
    optional=(*_TOPIC_OPTIONS, "archive", "as-of", "lookback"),
)
def _stream(call: _Call):
    """Stream the topic's backlog into the lake; exit with status 1 if the quality gate fails."""
    checkpoint = call.at(call.checkpoint)
    return ingest_available(
        call.open_lake(), call.open_topic(), checkpoint, call.now, call.lookback
    )


@_command(
    "topic",
    "lake",
    "checkpoint",
    optional=(*_TOPIC_OPTIONS, "group", "archive", "lookback"),
)
def _live(call: _Call):
    """Ingest continuously until interrupted."""
    lake = call.open_lake()
    topic = call.open_topic()
    checkpoint = call.at(call.checkpoint)
    return LiveLoader(
        lake, topic, checkpoint, lookback=call.lookback, group=call.group
    ).run()


@_command("topic", "table", "checkpoint", optional=(*_TOPIC_OPTIONS, "every"))
def _follow_prices(call: _Call):
    """Maintain a table of current prices by streaming directly from the topic."""
    table = prices.open_current_prices_table(call.at(call.table))
    messages = call.open_topic().stream()
    query = prices.start_current_prices(
        messages, table, call.at(call.checkpoint), call.every
    )
    query.awaitTermination()


@_command("lake", "table", "checkpoint", optional=("every",))
def _follow_candles(call: _Call):
    """Maintain a table of five-minute candles by streaming from Silver."""
    table = prices.open_candles_table(call.at(call.table))
    silver_stream = call.open_lake().silver.stream()
    prices.start_candles(
        silver_stream, table, call.at(call.checkpoint), every=call.every
    ).awaitTermination()


@_command("lake", "table", optional=("every",))
def _follow_alerts(call: _Call):
    """Emit an alert when a symbol's price in Silver has moved five percent since its last alert."""
    silver_stream = call.open_lake().silver.stream()
    PriceAlerts(call.at(call.table)).start(silver_stream, call.every).awaitTermination()


@_command("name", "data", optional=("output",))
def _query(call: _Call):
    """Run a predefined query on a directory of tables."""
    result = get_all_queries()[call.name](call.spark, call.data)
    if call.output:
        result.write.parquet(call.output)
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (job, required, optional) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=getdoc(job), description=getdoc(job)
        )
        subparser.set_defaults(job=job)
        for option in (*required, *optional):
            subparser.add_argument(
                f"--{option}", required=option in required, **_OPTIONS[option]
            )
    return parser


def _as_json(part: object) -> object:
    return asdict(part) if is_dataclass(part) else str(part)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the command in ``argv`` and return the exit status."""
    call = _build_parser().parse_args(argv, _Call())
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    report = call.job(call)
    if report is not None:
        print(json.dumps(report, default=_as_json))
    quality_result = report.gate if isinstance(report, ingest.RunReport) else report
    try:
        if isinstance(quality_result, Verdict):
            quality_result.enforce()
    except QualityGateError as error:
        print(f"quality gate failed: {error}", file=sys.stderr)
        return 1
    return 0
