"""Scheduled ingestion pipeline, from consuming the topic to running the quality gate."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame

from tickloom.defaults import LOADER_GROUP, LOOKBACK
from tickloom.functions.clock import timestamp_lit
from tickloom.monitoring.gate import Verdict, check_quality
from tickloom.operators.decode import decode_messages
from tickloom.operators.frames import cached, repartition_small_scan
from tickloom.operators.merge import ORDER_BY_VALUES
from tickloom.plans.bronze import (
    LoadReport,
    RowSelector,
    select_first_per_event,
    merge_bronze,
)
from tickloom.plans.intake import ArchiveReport, archive_batch
from tickloom.plans.publish import publish_snapshots
from tickloom.plans.silver import PromotionReport, cutoff, merge_silver
from tickloom.sources.lake import Lake
from tickloom.sources.topic import Topic


@dataclass(frozen=True)
class RunReport:
    """Results of each stage of a pipeline run."""

    as_of: datetime
    archive: ArchiveReport
    bronze: LoadReport
    silver: PromotionReport
    gate: Verdict


def load_messages(
    lake: Lake,
    messages: DataFrame,
    batch_name: str,
    now: datetime,
    loaded_at: Column | None = None,
    select: RowSelector | None = None,
    strict: bool = False,
) -> tuple[ArchiveReport, LoadReport]:
    """Archive a batch of messages and then merge it into Bronze, parsing it once.

    Retries must reuse the same ``batch_name``; see :func:`tickloom.plans.intake.archive_batch`.
    """
    with cached(decode_messages(repartition_small_scan(messages))) as decoded:
        archive_report = archive_batch(lake.archive, decoded, batch_name, now)
        load_timestamp = timestamp_lit(now) if loaded_at is None else loaded_at
        return archive_report, merge_bronze(
            lake, decoded, load_timestamp, select, strict
        )


def load_unread(
    lake: Lake,
    topic: Topic,
    as_of: datetime,
    group: str = LOADER_GROUP,
    select: RowSelector | None = None,
    strict: bool = False,
) -> tuple[ArchiveReport, LoadReport]:
    """Archive the unread messages for consumer ``group`` and load them into Bronze."""
    start_offsets = lake.offsets.positions(group)
    batch_name = f"{lake.root.identity()} {group} {sorted(start_offsets.items())}"
    return load_messages(
        lake, topic.read(start_offsets), batch_name, as_of, select=select, strict=strict
    )


def run_ingest(
    lake: Lake,
    topic: Topic,
    as_of: datetime,
    lookback: timedelta | None = LOOKBACK,
    group: str = LOADER_GROUP,
    select: RowSelector | None = None,
    strict: bool = False,
) -> RunReport:
    """Drain the topic, archive, load Bronze, promote to Silver, commit offsets and check quality.

    Offsets are committed only after both layers are written, so the next run recovers from any
    earlier failure. Promotion and the quality gate run even without new messages, to detect a
    stalled feed. The gate only reports failures and does not roll back writes.
    """
    archive_report, bronze_report = load_unread(
        lake, topic, as_of, group, select, strict
    )
    silver_report = merge_silver(lake, as_of, lookback, strict)
    lake.offsets.commit(group, bronze_report.positions, as_of, rewind=True)
    return RunReport(
        as_of,
        archive_report,
        bronze_report,
        silver_report,
        check_lake_quality(lake, as_of, lookback, silver_report),
    )


def check_lake_quality(
    lake: Lake,
    as_of: datetime,
    lookback: timedelta | None,
    silver_report: PromotionReport | None = None,
) -> Verdict:
    """Run the quality gate on Silver, counting recent rows that Silver rejected as null prices.

    To avoid recounting them, pass ``silver_report`` from a promotion just run over the same window.
    """
    since = cutoff(as_of, lookback)
    if silver_report is None:
        null_price_df = lake.bronze.read(since).filter("price_usd IS NULL")
        counts = null_price_df.groupBy("event_id", "symbol", "ingested_at").count()
        num_rejected = (
            lake.silver.unseen(counts).selectExpr("coalesce(sum(count), 0)").first()[0]
        )
    else:
        num_rejected = silver_report.unresolved
    return check_quality(lake.silver.read(since), lookback, num_rejected)


def run_from_snapshots(
    lake: Lake,
    snapshots: DataFrame,
    topic: Topic,
    as_of: datetime,
    lookback: timedelta | None = LOOKBACK,
) -> RunReport:
    """Run the pipeline end to end: publish landed responses, then ingest from the topic.

    Responses published in the same batch have no arrival order, so ties on poll time are broken by
    their values.
    """
    publish_snapshots(snapshots, topic, lake.quarantine, as_of)
    return run_ingest(
        lake, topic, as_of, lookback, select=select_first_per_event(ORDER_BY_VALUES)
    )
