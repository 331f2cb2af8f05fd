"""Streaming jobs that monitor feed quality, producer uptime and load latency."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickloom.defaults import LOOKBACK, RUN_INTERVAL
from tickloom.functions.clock import (
    MICROSECOND,
    SECOND,
    interval_lit,
    epoch_micros,
    floor_timestamp,
    timestamp_lit,
)
from tickloom.functions.numbers import floor_div
from tickloom.operators.decode import decode_messages, filter_valid_events
from tickloom.operators.frames import checkpoint_frame, union_all
from tickloom.operators.groups import join_lookup_table
from tickloom.operators.watchlists import poll_interval_seconds
from tickloom.sources.location import Location
from tickloom.sources.tables import KeyedTable, Table
from tickloom.streaming.sinks import for_each_batch, start_upsert_stream

_QUALITY_COUNTS = {
    "messages": "count(*)",
    "invalid_count": "count(reason)",
    "null_price_count": "count_if(reason IS NULL AND price_usd IS NULL)",
    "non_positive_price_count": "count_if(price_usd <= 0)",
}


def open_quality_slots_table(location: Location) -> KeyedTable:
    """Open the table of data quality counts per slot (a tumbling window of broker time)."""
    columns = ", ".join(
        ["slot_start timestamp_ntz", *(f"{name} bigint" for name in _QUALITY_COUNTS)]
    )
    return KeyedTable(
        location, StructType.fromDDL(columns), ["slot_start"], dated_by="slot_start"
    )


def start_quality_slots(
    messages: DataFrame,
    table: KeyedTable,
    checkpoint: Location,
    slide: timedelta = RUN_INTERVAL,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Count messages and quality issues per ``slide`` slot, for :func:`compute_quality_windows`."""
    slot_counts = (
        decode_messages(messages)
        .groupBy(floor_timestamp("appended_at", slide).alias("slot_start"))
        .agg(
            *(
                expr(count_expr).alias(name)
                for name, count_expr in _QUALITY_COUNTS.items()
            )
        )
    )
    return start_upsert_stream(slot_counts, table, checkpoint, every)


def compute_quality_windows(
    slot_counts: DataFrame,
    window_duration: timedelta = LOOKBACK,
    slide: timedelta = RUN_INTERVAL,
) -> DataFrame:
    """Aggregate slot counts into sliding windows and flag those that pass the quality checks.

    Using pre-aggregated slots means each message is processed once, rather than once per
    overlapping window.
    """
    return (
        slot_counts.selectExpr(
            "*", f"explode(sequence(0, {window_duration // slide - 1})) AS steps"
        )
        .groupBy(
            (col("slot_start") - interval_lit(slide) * col("steps")).alias(
                "window_start"
            )
        )
        .agg(*(F.sum(name).alias(name) for name in _QUALITY_COUNTS))
        .withColumn(
            "passed",
            expr(
                "null_price_count + non_positive_price_count = 0 AND messages > invalid_count"
            ),
        )
    )


def open_sessions_table(location: Location) -> Table:
    """Open the log of producer uptime intervals observed in each micro-batch."""
    columns = (
        "producer_id bigint, session_start timestamp_ntz, session_end timestamp_ntz,"
        " snapshots bigint, expires_at timestamp_ntz"
    )
    return Table(location, StructType.fromDDL(columns))


def start_producer_sessions(
    snapshots: DataFrame,
    configs: DataFrame,
    table: Table,
    checkpoint: Location,
    max_gap_polls: int = 5,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Log each producer's sessions. A gap longer than ``max_gap_polls`` poll intervals ends one.

    Each micro-batch sessionizes only its own polls, so the query is stateless and reads no history.
    :func:`get_sessions_as_of` merges the adjacent intervals, including late-arriving ones.
    """
    poll_intervals = checkpoint_frame(
        configs.select("producer_id", "poll_interval_seconds")
    )
    max_gap_seconds = poll_interval_seconds().cast("bigint") * max_gap_polls

    def append_session_intervals(polls: DataFrame, batch_name: str) -> None:
        # Polls in a slot as wide as the maximum gap share a session, so tasks can pre-aggregate.
        slot = floor_div(
            epoch_micros("polled_at"), max_gap_seconds * (SECOND // MICROSECOND)
        )
        session_intervals = (
            join_lookup_table(polls, poll_intervals, ["producer_id"])
            .groupBy("producer_id", slot)
            .agg(
                F.min("polled_at").alias("session_start"),
                F.max("polled_at").alias("session_end"),
                count("*").alias("snapshots"),
                F.max(col("polled_at") + interval_lit(SECOND) * max_gap_seconds).alias(
                    "expires_at"
                ),
            )
        )
        table.append_once(batch_name, _merge_session_intervals(session_intervals))

    polls = snapshots.select("producer_id", "polled_at")
    return for_each_batch(polls, checkpoint, append_session_intervals, every)


def get_sessions_as_of(session_intervals: DataFrame, as_of: datetime) -> DataFrame:
    """Return the merged sessions, flagging those that expired before ``as_of`` as ``ended``."""
    sessions = _merge_session_intervals(session_intervals)
    return sessions.withColumn("ended", timestamp_lit(as_of) > col("expires_at")).drop(
        "expires_at"
    )


def _merge_session_intervals(session_intervals: DataFrame) -> DataFrame:
    producer_window = Window.partitionBy("producer_id").orderBy("session_start")
    previous_expiry = F.max("expires_at").over(
        producer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        session_intervals.withColumn("opens", col("session_start") > previous_expiry)
        .withColumn("session", count_if("opens").over(producer_window))
        .groupBy("producer_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("snapshots").alias("snapshots"),
            F.max("expires_at").alias("expires_at"),
        )
        .drop("session")
    )


def open_load_status_table(location: Location) -> Table:
    """Open the append-only changelog of each event's load status."""
    columns = (
        "event_id string, first_appended_at timestamp_ntz, first_loaded_at timestamp_ntz,"
        " status string, sightings bigint"
    )
    return Table(location, StructType.fromDDL(columns))


def start_load_confirmation(
    messages: DataFrame,
    bronze: DataFrame,
    table: Table,
    checkpoint: Location,
    deadline: timedelta = 2 * RUN_INTERVAL,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Reconcile messages with Bronze by event ID and log whether each loaded within ``deadline``.

    The streams are unioned and aggregated, which keeps one state row per event. A stream-stream
    join would keep every duplicate in state and emit every matching pair.
    """
    occurrences = union_all(
        filter_valid_events(decode_messages(messages)).selectExpr(
            "event_id", "appended_at"
        ),
        bronze.selectExpr("event_id", "loaded_at"),
    )
    status = (
        when(~col("stored"), "missing")
        .when(isnull("first_loaded_at"), "unknown")
        .when(
            expr("first_loaded_at - first_appended_at") > interval_lit(deadline), "slow"
        )
        .otherwise("on_time")
    )
    status_updates = (
        occurrences.groupBy("event_id")
        .agg(
            F.min("appended_at").alias("first_appended_at"),
            F.min("loaded_at").alias("first_loaded_at"),
            expr("bool_or(appended_at IS NULL) AS stored"),
            count("*").alias("sightings"),
        )
        .filter("first_appended_at IS NOT NULL")
        .withColumn("status", status)
    )
    return for_each_batch(
        status_updates,
        checkpoint,
        lambda batch_df, name: table.append_once(name, batch_df),
        every,
        "update",
    )


def get_load_confirmations(status_log: DataFrame) -> DataFrame:
    """Return each event's current status: its log entry with the highest ``sightings`` count."""
    entry = "struct(sightings, first_appended_at, first_loaded_at, status)"
    return (
        status_log.groupBy("event_id")
        .agg(expr(f"max({entry}) AS current"))
        .select("event_id", "current.*")
        .drop("sightings")
    )
