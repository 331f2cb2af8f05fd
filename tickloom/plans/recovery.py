"""Recovery jobs that restore events after an outage, a failed load or table loss."""

from datetime import datetime

from pyspark.sql import DataFrame

from tickloom.defaults import LOADER_GROUP
from tickloom.functions.clock import timestamp_lit
from tickloom.operators.decode import (
    decode_lines,
    decode_messages,
    union_batches,
    filter_valid_events,
)
from tickloom.operators.frames import checkpoint_frame, repartition_small_scan
from tickloom.operators.merge import ORDER_BY_PAYLOAD, first_per_key
from tickloom.plans.bronze import LoadReport, select_first_per_event, merge_bronze
from tickloom.plans.silver import PromotionReport, merge_silver, promote
from tickloom.schemas import EVENT_COLUMNS
from tickloom.sources.lake import Lake
from tickloom.sources.offsets import filter_consumed
from tickloom.sources.topic import Topic

_ORDER_BY_PRICE = (
    "ingested_at",
    "price_usd",
    "symbol",
    "change_24h_pct",
    "source_updated_at",
)


def replay_archive(lake: Lake, lines: DataFrame, as_of: datetime) -> LoadReport:
    """Replay archived lines into Bronze, inserting only the missing events.

    ``lines`` must have ``object_key`` and ``line`` columns. Use
    :meth:`tickloom.sources.archive.Archive.read` to load them for all run dates or a date range.
    """
    decoded = decode_lines(repartition_small_scan(lines.select("object_key", "line")))
    return merge_bronze(
        lake, decoded, timestamp_lit(as_of), select_first_per_event(ORDER_BY_PAYLOAD)
    )


def release_quarantine(lake: Lake, lines: DataFrame) -> int:
    """Promote quarantined null-price events to Silver if the archived ``lines`` have a price.

    Uses each event's earliest line with a non-null price. Events are marked as released only after
    the Silver write, so the next run completes an interrupted one. Returns the number newly marked.
    """
    quarantined_ids = checkpoint_frame(
        lake.quarantine.unpriced().filter("NOT released").select("event_id")
    )
    if not quarantined_ids.count:
        return 0
    priced_events = filter_valid_events(
        decode_lines(repartition_small_scan(lines.select("line")))
    ).filter("price_usd IS NOT NULL")
    candidates = priced_events.select(*EVENT_COLUMNS).join(
        quarantined_ids.for_join(), "event_id", "left_semi"
    )
    recovered_events = checkpoint_frame(
        first_per_key(candidates, ["event_id"], _ORDER_BY_PRICE)
    ).rows
    promote(lake, recovered_events)
    return lake.quarantine.mark_released(recovered_events)


def recover_lost_messages(
    lake: Lake, topic: Topic, as_of: datetime, group: str = LOADER_GROUP
) -> LoadReport:
    """Backfill events that are missing from Bronze although ``group`` committed their offsets.

    These gaps occur when a loader commits before it writes. Committed offsets are not modified.
    """
    consumed_messages = filter_consumed(topic.read(), lake.offsets.positions(group))
    return merge_bronze(
        lake,
        decode_messages(repartition_small_scan(consumed_messages)),
        timestamp_lit(as_of),
    )


def rebuild_layers(
    lake: Lake,
    topic: Topic,
    lines: DataFrame,
    as_of: datetime,
    group: str = LOADER_GROUP,
) -> tuple[LoadReport, PromotionReport]:
    """Populate an empty lake from archived ``lines`` and all retained topic messages.

    Commits the topic's end offsets for ``group`` so that scheduled runs can resume from there.
    """
    decoded = union_batches(
        repartition_small_scan(topic.read()), repartition_small_scan(lines)
    )
    load_report = merge_bronze(
        lake, decoded, timestamp_lit(as_of), select_first_per_event(ORDER_BY_PAYLOAD)
    )
    promotion_report = merge_silver(lake, as_of, lookback=None)
    lake.offsets.commit(group, load_report.positions, as_of)
    return load_report, promotion_report
