"""Load Bronze, the append-only layer that stores every event with its full payload."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tickloom.defaults import RUN_INTERVAL
from tickloom.functions.clock import time_bucket_index
from tickloom.operators.decode import filter_invalid_records, filter_valid_events
from tickloom.operators.frames import cached, checkpoint_frame
from tickloom.operators.merge import ORDER_BY_POSITION, first_per_key
from tickloom.session import ensure_min_shuffle_partitions, session_settings
from tickloom.sources.lake import Lake
from tickloom.sources.layer import Layer
from tickloom.sources.offsets import PartitionOffsets

log = logging.getLogger(__name__)

# Selects which of a batch's valid rows to insert into a layer.
RowSelector = Callable[[DataFrame, Layer], DataFrame]

# Target rows per shuffle partition, so that task size doesn't grow with batch size.
ROWS_PER_PARTITION = 50_000

# ID rows are narrow, so 8 MB is about 200,000 rows, and a task may read from two such shuffles.
_ID_SHUFFLE_SETTINGS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m"}


class RejectedRowsError(ValueError):
    """Raised when a strict load encounters invalid rows. Nothing is written."""


@dataclass(frozen=True)
class LoadReport:
    """Row counts for a batch load; ``offered`` is the number of valid rows.

    ``positions`` holds the next offset to read for each topic partition in the batch.
    """

    consumed: int
    offered: int
    inserted: int
    rejected: int
    positions: PartitionOffsets


def select_first_per_event(order: Sequence[str] = ORDER_BY_POSITION) -> RowSelector:
    """Return a selector that keeps the first row by ``order`` for each new event."""

    def select(events: DataFrame, layer: Layer) -> DataFrame:
        with session_settings(events.sparkSession, _ID_SHUFFLE_SETTINGS):
            ids, how = checkpoint_frame(layer.stored_ids(events)), "left_anti"
            if not ids.count:
                return first_per_key(events, ["event_id"], order)
            if not ids.is_small:
                # In a replay or recovery most events already exist, so the set of new IDs is small.
                batch_ids = events.select("event_id").distinct()
                ids, how = (
                    checkpoint_frame(batch_ids.join(ids.for_join(), "event_id", how)),
                    "left_semi",
                )

        # Run a broadcast join first, to drop existing events before their payloads are shuffled.
        # Run a shuffle join last, once events are deduplicated and already partitioned by ID.
        if ids.is_small:
            return first_per_key(
                events.join(ids.for_join(), "event_id", how), ["event_id"], order
            )
        return first_per_key(events, ["event_id"], order).join(
            ids.for_join(), "event_id", how
        )

    return select


def select_first_run_per_event(interval: timedelta = RUN_INTERVAL) -> RowSelector:
    """Return a selector that keeps all of a new event's messages from the first run it appears in.

    This is equivalent to loading runs sequentially without deduplicating within a run, but takes a
    single pass regardless of how many runs the batch covers.
    """

    def select(events: DataFrame, layer: Layer) -> DataFrame:
        events_with_run = events.withColumn(
            "run", time_bucket_index("appended_at", interval)
        )
        keys = events_with_run.select("event_id", "run", "symbol", "ingested_at")
        first_runs = first_per_key(keys, ["event_id"], ["run"])
        return events_with_run.join(
            layer.unseen(first_runs), ["event_id", "run"], "left_semi"
        )

    return select


def merge_bronze(
    lake: Lake,
    decoded: DataFrame,
    loaded_at: Column,
    select: RowSelector | None = None,
    strict: bool = False,
) -> LoadReport:
    """Insert new events from a decoded batch into Bronze and quarantine invalid records.

    Existing rows are never updated, so the merge is idempotent. With ``strict``, a single invalid
    record fails the whole batch instead.
    """
    select = select or select_first_per_event()
    with cached(decoded):
        num_valid, num_rejected, end_offsets = _collect_batch_stats(decoded)
        if num_rejected and strict:
            raise RejectedRowsError(f"{num_rejected} text(s) hold no valid event")
        with ensure_min_shuffle_partitions(
            decoded.sparkSession, (num_valid + num_rejected) // ROWS_PER_PARTITION
        ):
            if num_rejected:
                lake.quarantine.add_texts(filter_invalid_records(decoded))
            num_inserted = 0
            if num_valid:
                new_events = select(filter_valid_events(decoded), lake.bronze)
                num_inserted = lake.bronze.append(
                    new_events.withColumn("loaded_at", loaded_at)
                )
    log.info(
        "Bronze: %d offered, %d inserted, %d rejected",
        num_valid,
        num_inserted,
        num_rejected,
    )
    return LoadReport(
        num_valid + num_rejected, num_valid, num_inserted, num_rejected, end_offsets
    )


def _collect_batch_stats(decoded: DataFrame) -> tuple[int, int, PartitionOffsets]:
    partition_expr = "msg_partition" if "msg_partition" in decoded.columns else "NULL"
    offset_expr = "msg_offset" if "msg_offset" in decoded.columns else "NULL"
    stats = (
        decoded.groupBy(expr(f"{partition_expr} AS msg_partition"))
        .agg(
            expr("count_if(reason IS NULL) AS offered"),
            expr("count(reason) AS rejected"),
            expr(f"max({offset_expr}) + 1 AS next_offset"),
        )
        .collect()
    )
    return (
        sum(row.offered for row in stats),
        sum(row.rejected for row in stats),
        {
            row.msg_partition: row.next_offset
            for row in stats
            if row.msg_partition is not None
        },
    )
