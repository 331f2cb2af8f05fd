"""Consumer group offset tracking for the topic."""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct
from pyspark.sql.types import StructType

from tickloom.functions.clock import to_utc
from tickloom.operators.frames import (
    create_empty_df,
    checkpoint_frame,
    create_small_df,
    union_all,
)
from tickloom.schemas import CONSUMER_OFFSET_SCHEMA
from tickloom.sources.location import Location
from tickloom.sources.tables import KeyedTable

log = logging.getLogger(__name__)

# The next offset to read in each topic partition: one entry each, regardless of data volume.
PartitionOffsets = dict[int, int]

# Up to this many partitions use a single filter, so Parquet pushdown can skip consumed messages.
MAX_FILTERED_PARTITIONS = 64

_KEYS = ("consumer_group", "msg_partition")


@dataclass(frozen=True)
class ConsumerOffsets:
    """The committed offsets of each consumer group, per partition.

    Each group has its own table, so groups can commit concurrently. ``history`` holds earlier
    commits that are stored elsewhere.
    """

    root: Location
    history: DataFrame | None = None

    def read(self) -> DataFrame:
        """Return the latest commit for each group and partition."""
        history_df = self.history
        if history_df is None:
            history_df = create_empty_df(self.root.spark, CONSUMER_OFFSET_SCHEMA)
        return _get_latest_commits(
            history_df, *(self._table(name).read() for name in self.root.names())
        )

    def positions(self, group: str) -> PartitionOffsets:
        """Return the committed offset of ``group`` for each partition that has one."""
        commits = self.read().filter(col("consumer_group") == group)
        return dict(commits.select("msg_partition", "next_offset").collect())

    def commit(
        self, group: str, offsets: PartitionOffsets, at: datetime, rewind: bool = False
    ) -> None:
        """Advance ``group`` to ``offsets``, atomically across the given partitions.

        With ``rewind``, offsets may also decrease, as required after a partition is recreated.
        """
        if offsets:
            table = self._table(f"group-{group.encode().hex()}")
            rows = [
                (group, *partition_offset, to_utc(at))
                for partition_offset in offsets.items()
            ]
            commits = create_small_df(self.root.spark, rows, CONSUMER_OFFSET_SCHEMA)
            if rewind:
                table.replace(_get_latest_commits(table.read(), commits))
            else:
                existing_commits = self.read().filter(col("consumer_group") == group)
                table.replace(
                    _get_latest_commits(existing_commits.unionByName(commits))
                )

    def _table(self, name: str) -> KeyedTable:
        return KeyedTable(self.root / name, CONSUMER_OFFSET_SCHEMA, _KEYS)


def _get_latest_commits(*commit_dfs: DataFrame) -> DataFrame:
    """Return the highest commit per group and partition, with later DataFrames taking precedence.

    The data is small enough to aggregate in a single task.
    """
    ranked_df = union_all(
        *(df.withColumn("rank", lit(rank)) for rank, df in enumerate(commit_dfs))
    )
    latest_commit = F.max(struct("rank", "next_offset", "committed_at")).alias("best")
    return (
        ranked_df.repartition(1)
        .groupBy(*_KEYS)
        .agg(latest_commit)
        .select(*_KEYS, "best.*")
        .drop("rank")
    )


class ResumePoint(NamedTuple):
    """A partition's resume offset and status: 'ok', 'new', 'expired', 'ahead' or 'gone'."""

    msg_partition: int
    status: str
    old_offset: int | None
    start_offset: int | None


def resolve_resume_points(
    committed: PartitionOffsets, retained: Mapping[int, range]
) -> list[ResumePoint]:
    """Validate ``committed`` offsets against each partition's ``retained`` offset range.

    Out-of-range offsets are reset to the earliest. Resets and missing partitions log a warning.
    """
    resume_points = []
    for partition in sorted(committed.keys() | retained.keys()):
        old_offset = committed.get(partition)
        offset_range = retained.get(partition)
        if offset_range is None:
            status, start = "gone", None
        elif old_offset is None:
            status, start = "new", offset_range.start
        elif offset_range.start <= old_offset <= offset_range.stop:
            status, start = "ok", old_offset
        else:
            status = "expired" if old_offset < offset_range.start else "ahead"
            start = offset_range.start
        if status not in ("ok", "new"):
            log.warning(
                "partition %d: offset %d is %s; start: %s",
                partition,
                old_offset,
                status,
                start,
            )
        resume_points.append(ResumePoint(partition, status, old_offset, start))
    return resume_points


def get_start_offsets(resume_points: Iterable[ResumePoint]) -> PartitionOffsets:
    """Return the starting offset of each existing partition."""
    return {
        point.msg_partition: point.start_offset
        for point in resume_points
        if point.status != "gone"
    }


def get_end_offsets(messages: DataFrame) -> PartitionOffsets:
    """Return the exclusive end offset of each partition in ``messages``."""
    return dict(
        messages.groupBy("msg_partition").agg(expr("max(msg_offset) + 1")).collect()
    )


def filter_unread(messages: DataFrame, offsets: PartitionOffsets) -> DataFrame:
    """Return the messages at or after ``offsets``. Partitions with no offset are kept in full."""
    return _filter_by_offsets(messages, offsets, keep_read=False)


def filter_consumed(messages: DataFrame, offsets: PartitionOffsets) -> DataFrame:
    """Return the messages before ``offsets``."""
    return _filter_by_offsets(messages, offsets, keep_read=True)


def _filter_by_offsets(
    messages: DataFrame, offsets: PartitionOffsets, keep_read: bool
) -> DataFrame:
    if len(offsets) <= MAX_FILTERED_PARTITIONS:
        predicates = [
            f"msg_partition = {p:d} AND msg_offset < {offset:d}"
            for p, offset in offsets.items()
        ]
        is_consumed = expr(" OR ".join(predicates) or "false")
        return messages.filter(is_consumed if keep_read else ~is_consumed)
    schema = StructType(
        [CONSUMER_OFFSET_SCHEMA["msg_partition"], CONSUMER_OFFSET_SCHEMA["next_offset"]]
    )
    offsets_df = checkpoint_frame(
        create_small_df(messages.sparkSession, offsets.items(), schema)
    ).for_join()
    return messages.join(
        offsets_df.withColumnRenamed("msg_partition", "marked_partition"),
        expr("msg_partition = marked_partition AND msg_offset < next_offset"),
        "left_semi" if keep_read else "left_anti",
    )
