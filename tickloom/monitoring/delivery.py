"""Topic delivery metrics: consumer lag, message ordering, latency and load."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode_outer,
    expr,
    percentile_approx,
    row_number,
)

from tickloom.defaults import LOOKBACK, RUN_INTERVAL
from tickloom.functions import with_optimizer_barrier
from tickloom.functions.clock import (
    MICROSECOND,
    MINUTE,
    calendar_date,
    floor_timestamp,
    micros_between,
    timestamp_lit,
)
from tickloom.functions.numbers import floor_div
from tickloom.operators.decode import decode_utf8
from tickloom.operators.frames import checkpoint_frame, union_all
from tickloom.operators.ordered import with_running_totals

# Inclusive upper bound of each band, as event-time lag within a topic partition.
_LAG_BANDS = {
    "in_order": timedelta(0),
    "minute": MINUTE,
    "run": RUN_INTERVAL,
    "hour": LOOKBACK,
}


def compute_consumer_lag(
    messages: DataFrame,
    offsets: DataFrame,
    as_of: datetime,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Count unread messages per consumer group and partition.

    ``overdue`` messages are already older than the lookback, so they will not advance past Bronze.
    The topic is scanned once and aggregated into ranges bounded by the consumer groups' offsets.
    """
    committed_offsets = checkpoint_frame(
        offsets.groupBy("msg_partition").agg(collect_set("next_offset").alias("marks"))
    )
    offset_ranges = (
        messages.join(committed_offsets.for_join(), "msg_partition", "left")
        .groupBy(
            "msg_partition",
            expr("array_size(filter(marks, mark -> mark <= msg_offset))"),
        )
        .agg(
            F.max("msg_offset").alias("last_offset"),
            count("*").alias("messages"),
            F.min("appended_at").alias("oldest_at"),
            count_if(col("appended_at") < timestamp_lit(as_of - lookback)).alias(
                "overdue"
            ),
        )
    )
    consumer_groups = offsets.agg(collect_set("consumer_group")).scalar()
    unread_filter = "FILTER (WHERE next_offset IS NULL OR last_offset >= next_offset)"
    return (
        offset_ranges.withColumn("groups", consumer_groups)
        .withColumn("consumer_group", explode_outer("groups"))
        .filter("consumer_group IS NOT NULL")
        .join(offsets, ["consumer_group", "msg_partition"], "left")
        .groupBy("consumer_group", "msg_partition", "next_offset")
        .agg(
            expr("max(last_offset) + 1 AS end_offset"),
            expr(f"coalesce(sum(messages) {unread_filter}, 0) AS unread"),
            expr(f"min(oldest_at) {unread_filter} AS oldest_unread_at"),
            expr(f"coalesce(sum(overdue) {unread_filter}, 0) AS overdue"),
        )
    )


def compute_run_counts(
    decoded: DataFrame, bronze: DataFrame, interval: timedelta = RUN_INTERVAL
) -> DataFrame:
    """Compute per-run counts for a simulated load of ``decoded`` into ``bronze``, in one pass.

    An event counts as inserted in the first run that contains it, unless it is already in Bronze.
    """
    # Existing Bronze events get a null run_start, which sorts before all real runs.
    occurrences = union_all(
        decoded.select(
            "event_id", floor_timestamp("appended_at", interval).alias("run_start")
        ),
        bronze.select("event_id"),
    )
    event_window = Window.partitionBy("event_id").orderBy("run_start")
    return (
        occurrences.groupBy("event_id", "run_start")
        .agg(count("*").alias("messages"))
        .withColumn("turn", row_number().over(event_window))
        .filter("run_start IS NOT NULL")
        .groupBy("run_start")
        .agg(
            expr("sum(messages) AS consumed"),
            expr("sum(IF(event_id IS NULL, messages, 0)) AS rejected"),
            expr("sum(IF(event_id IS NULL, 0, messages)) AS offered"),
            expr("count_if(event_id IS NOT NULL AND turn = 1) AS inserted"),
        )
        .withColumn("skipped", expr("offered - inserted"))
    )


def count_out_of_order_messages(
    events: DataFrame, offsets_per_block: int = 100_000
) -> DataFrame:
    """Count messages per partition, banded by their lag behind the running maximum poll time.

    Poll times are capped at the append time, so one fast clock doesn't make all others look late.
    """
    poll_times = checkpoint_frame(
        events.selectExpr(
            "msg_partition", "msg_offset", "least(ingested_at, appended_at) AS time"
        )
    ).rows
    lags = with_running_totals(
        poll_times,
        ["msg_partition"],
        ["msg_offset"],
        floor_div("msg_offset", offsets_per_block),
        newest=(F.max, col("time")),
    ).withColumn("lag", micros_between("time", "newest"))
    band_clauses = [
        f"WHEN lag <= {max_lag // MICROSECOND} THEN '{band}'"
        for band, max_lag in _LAG_BANDS.items()
    ]
    return lags.groupBy(
        "msg_partition",
        expr(f"CASE {' '.join(band_clauses)} ELSE 'beyond' END AS band"),
    ).agg(count("*").alias("messages"), F.max("lag").alias("max_lag_us"))


def approx_delivery_delay(events: DataFrame, accuracy: int = 5_000) -> DataFrame:
    """Estimate poll-to-broker latency percentiles, with relative rank error ``1 / accuracy``."""
    delay = micros_between("ingested_at", "appended_at")
    return (
        events.groupBy(
            "msg_partition", calendar_date("appended_at").alias("append_date")
        )
        .agg(
            count("*").alias("messages"),
            percentile_approx(delay, [0.5, 0.95, 0.99], accuracy).alias("delays"),
        )
        .selectExpr(
            "*", "delays[0] AS p50_us", "delays[1] AS p95_us", "delays[2] AS p99_us"
        )
        .drop("delays")
    )


def find_hot_keys(messages: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return keys that account for at least ``min_percent`` of messages with a valid UTF-8 key.

    The counts are exact: each task partially aggregates its messages before the shuffle.
    """
    counts = (
        messages.groupBy("msg_key")
        .agg(count("*").alias("messages"))
        .select(
            with_optimizer_barrier(decode_utf8("msg_key")).alias("symbol"), "messages"
        )
        .filter("symbol IS NOT NULL")
    )
    return counts.withColumn(
        "total_messages", counts.agg(F.sum("messages")).scalar()
    ).filter(col("messages") * 100 >= col("total_messages") * min_percent)
