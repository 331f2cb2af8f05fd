"""Consume raw messages from the topic into the landing table and the archive."""

import logging
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from tickloom.defaults import LOADER_GROUP, RUN_INTERVAL
from tickloom.functions.clock import floor_timestamp, timestamp_lit
from tickloom.operators.decode import get_text_error, decode_utf8
from tickloom.schemas import POSITION_COLUMNS
from tickloom.sources.archive import Archive
from tickloom.sources.lake import Lake
from tickloom.sources.offsets import (
    ConsumerOffsets,
    PartitionOffsets,
    ResumePoint,
    get_end_offsets,
    resolve_resume_points,
    get_start_offsets,
    filter_unread,
)
from tickloom.sources.tables import Table
from tickloom.sources.topic import Topic

log = logging.getLogger(__name__)

SKIPPED = "skipped"
EMPTY = "empty"


@dataclass(frozen=True)
class ArchiveReport:
    """Archive result; ``place`` is the output path, 'skipped' (no archive) or 'empty' (no lines)."""

    place: str
    lines: int = 0


def drain_topic(
    topic: Topic,
    offsets: ConsumerOffsets,
    landing: Table,
    as_of: datetime,
    group: str = LOADER_GROUP,
) -> int:
    """Append unread messages for ``group`` to ``landing`` unchanged and return the number written.

    Offsets are committed only after the write. If the job fails in between, the next run rereads
    the messages and skips those already in the landing table.
    """
    return _drain_from_offsets(
        topic, offsets.positions(group), offsets, landing, as_of, group
    )


def resume_group(
    topic: Topic,
    offsets: ConsumerOffsets,
    landing: Table,
    as_of: datetime,
    group: str = LOADER_GROUP,
) -> list[ResumePoint]:
    """Reset out-of-range offsets, then drain the topic like :func:`drain_topic`.

    Returns each partition's resume point. Offsets of partitions that no longer exist are unchanged.
    """
    resume_points = resolve_resume_points(offsets.positions(group), topic.retained())
    _drain_from_offsets(
        topic, get_start_offsets(resume_points), offsets, landing, as_of, group
    )
    return resume_points


def _drain_from_offsets(
    topic: Topic,
    start_offsets: PartitionOffsets,
    offsets: ConsumerOffsets,
    landing: Table,
    as_of: datetime,
    group: str,
) -> int:
    messages = topic.read(start_offsets)
    end_offsets = get_end_offsets(messages)
    if not end_offsets:
        return 0
    # A recreated partition reuses offsets, so the key also includes the append timestamp.
    join_keys = [*POSITION_COLUMNS, "appended_at"]
    uncommitted = filter_unread(landing.read(), start_offsets).select(*join_keys)
    num_written = landing.append(messages.join(uncommitted, join_keys, "left_anti"))
    offsets.commit(group, end_offsets, as_of, rewind=True)
    log.info("landing: %d messages", num_written)
    return num_written


def archive_batch(
    archive: Archive | None, decoded: DataFrame, batch_name: str, now: datetime
) -> ArchiveReport:
    """Archive the raw payloads of a batch of decoded messages, including invalid ones.

    A repeated ``batch_name`` is treated as a retry and overwrites the previous attempt, even if
    more messages have arrived. If the topic has since dropped any of them, both attempts are kept.
    """
    if archive is None:
        return ArchiveReport(SKIPPED)
    payloads = decoded.selectExpr(*POSITION_COLUMNS, "raw_payload AS text").filter(
        "text != ''"
    )
    first_offsets = dict(payloads.groupBy("msg_partition").min("msg_offset").collect())
    if not first_offsets:
        return ArchiveReport(EMPTY)
    run_at = archive.reserve(batch_name, now, first_offsets)
    num_lines = archive.write(payloads.withColumn("run_at", timestamp_lit(run_at)))
    log.info("archive: %d lines for the run of %s", num_lines, run_at)
    return ArchiveReport(archive.folder_of(run_at).path, num_lines)


def archive_runs(
    lake: Lake, messages: DataFrame, interval: timedelta = RUN_INTERVAL
) -> ArchiveReport:
    """Archive a backlog in one pass, assigning each message to a run by its broker append time.

    ``messages`` must contain complete runs, since every run present is overwritten. Values that
    don't produce an archive line are quarantined.
    """
    if lake.archive is None:
        return ArchiveReport(SKIPPED)
    if lake.archive.has_reservations():
        raise ValueError(
            "a loader writes to this archive, and its runs hold other messages"
        )
    payloads = messages.withColumn("text", decode_utf8("msg_value"))
    lake.quarantine.add_texts(
        payloads.withColumn("reason", get_text_error("msg_value"))
        .filter("reason IS NOT NULL")
        .withColumnRenamed("msg_value", "raw")
    )
    # Rebalancing writes a small run to a single file and splits a large run across several tasks.
    runs = payloads.select(
        floor_timestamp("appended_at", interval).alias("run_at"), "text"
    )
    num_lines = lake.archive.write(runs.hint("rebalance", "run_at"))
    log.info("archive: %d lines", num_lines)
    return ArchiveReport(lake.archive.root.path if num_lines else EMPTY, num_lines)
