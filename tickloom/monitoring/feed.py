"""Price feed monitoring: freshness, volume, gaps and latency."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    create_map,
    explode,
    greatest,
    lag,
    least,
    lit,
    sequence,
    when,
)

from tickloom.defaults import LOOKBACK, RUN_INTERVAL
from tickloom.functions.clock import (
    HOUR,
    MICROSECOND,
    interval_lit,
    micros_between,
    timestamp_lit,
    seconds_between,
    time_bucket_index,
    slot_start,
)
from tickloom.functions.numbers import floor_div
from tickloom.monitoring.gate import evaluate_quality_metrics
from tickloom.operators.frames import union_all
from tickloom.operators.percentiles import exact_percentiles
from tickloom.operators.watchlists import explode_watchlists

# Number of consecutive runs per window partition when replaying the quality gate.
_RUNS_PER_BLOCK = 288


def check_symbol_freshness(
    silver: DataFrame,
    configs: DataFrame,
    as_of: datetime,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Classify each symbol in a watchlist or in Silver as 'fresh', 'stale' or 'never' seen."""
    recent_id = when(
        col("ingested_at") >= timestamp_lit(as_of - lookback), col("event_id")
    )
    status = (
        "CASE WHEN last_ingested_at IS NULL THEN 'never'"
        " WHEN recent_events > 0 THEN 'fresh' ELSE 'stale' END"
    )
    return (
        union_all(
            silver.select("symbol", "event_id", "ingested_at"),
            explode_watchlists(configs),
        )
        .groupBy("symbol")
        .agg(
            count("producer_id").alias("producers"),
            F.max("ingested_at").alias("last_ingested_at"),
            count_distinct(recent_id).alias("recent_events"),
        )
        .withColumn("status", F.expr(status))
    )


def find_stale_quotes(
    silver: DataFrame, min_span: timedelta = HOUR, min_events: int = 3
) -> DataFrame:
    """Return quotes that were repeated under new event ids for at least ``min_span``."""
    return (
        silver.filter("source_updated_at IS NOT NULL")
        .groupBy("symbol", "source_updated_at")
        .agg(
            F.min("ingested_at").alias("first_seen"),
            F.max("ingested_at").alias("last_seen"),
            count_distinct("event_id").alias("events"),
        )
        .filter(F.expr("last_seen - first_seen") >= interval_lit(min_span))
        .filter(col("events") >= min_events)
        .withColumn("age_seconds", seconds_between("source_updated_at", "last_seen"))
    )


def replay_quality_gate(
    bronze: DataFrame,
    first_run: datetime,
    last_run: datetime,
    interval: timedelta = RUN_INTERVAL,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Replay the quality gate for each run, using rows already loaded and within its lookback.

    Each row is visible to a contiguous range of runs. To avoid a range join, each range emits
    positive count deltas at its start and negative ones after its end. A running sum of the deltas
    gives the metrics for each run.
    """
    interval_us = interval // MICROSECOND
    last_run_index = (last_run - first_run) // interval
    loaded_us = micros_between(
        timestamp_lit(first_run), coalesce("loaded_at", "ingested_at")
    )
    expires_us = micros_between(timestamp_lit(first_run - lookback), "ingested_at")
    metric_exprs = {
        "null_price_count": "count_if(price_usd IS NULL)",
        "non_positive_price_count": "count_if(price_usd <= 0)",
        "total_recent_rows": "count(*)",
    }
    block_size = _RUNS_PER_BLOCK
    deltas = (
        bronze.groupBy(
            greatest(floor_div(loaded_us - 1, interval_us) + 1, lit(0)).alias("since"),
            least(floor_div(expires_us, interval_us), lit(last_run_index)).alias(
                "until"
            ),
        )
        .agg(*(F.expr(expr).alias(name) for name, expr in metric_exprs.items()))
        .filter("since <= until")
        .selectExpr(
            "*",
            f"explode(sequence(since DIV {block_size}, until DIV {block_size})) AS block",
        )
        .selectExpr(
            "*",
            f"stack(2, greatest(since, block * {block_size}), 1, until + 1, -1) AS (run, sign)",
        )
        .filter(f"run DIV {block_size} = block AND run <= {last_run_index}")
        .selectExpr("run", *(f"sign * {name} AS {name}" for name in metric_exprs))
    )
    all_runs = bronze.sparkSession.range(last_run_index + 1).toDF("run")
    running_window = Window.partitionBy(F.expr(f"run DIV {block_size}")).orderBy("run")
    metrics = (
        union_all(deltas, all_runs)
        .groupBy("run")
        .agg(*(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in metric_exprs))
        .select(
            (timestamp_lit(first_run) + interval_lit(interval) * col("run")).alias(
                "run_at"
            ),
            *(F.sum(name).over(running_window).alias(name) for name in metric_exprs),
        )
    )
    return evaluate_quality_metrics(metrics, lookback).drop("failures")


def check_hourly_volume(
    silver: DataFrame, baseline_hours: int = 6, factor: float = 2
) -> DataFrame:
    """Classify each hour's event count against the rolling median of the preceding hours."""
    counts = silver.groupBy(time_bucket_index("ingested_at", HOUR).alias("hour")).agg(
        count_distinct("event_id").alias("events")
    )
    first_hour = time_bucket_index(F.min("ingested_at"), HOUR)
    last_hour = time_bucket_index(F.max("ingested_at"), HOUR)
    # One outlier timestamp can add millions of hours, so generate them in parallel, by week.
    all_hours = (
        silver.agg(first_hour.alias("earliest"), last_hour.alias("latest"))
        .selectExpr("latest", "explode(sequence(earliest, latest, 168L)) AS week")
        .repartition(silver.sparkSession.sparkContext.defaultParallelism)
        .selectExpr(
            "explode(sequence(week, least(week + 167, latest))) AS hour", "0L AS events"
        )
    )
    events = col("events")
    baseline = col("baseline")
    status = (
        when(baseline.isNull(), "unknown")
        .when(events < baseline / factor, "low")
        .when(events > baseline * factor, "high")
        .otherwise("ok")
    )
    # Explode each hour's count onto the following hours to avoid an unpartitioned window.
    return (
        union_all(counts, all_hours)
        .groupBy("hour")
        .agg(F.sum("events").alias("count"))
        .selectExpr("*", f"explode(sequence(0, {baseline_hours:d})) AS later")
        .groupBy(slot_start(F.expr("hour + later"), HOUR).alias("hour_start"))
        .agg(
            F.expr("max(IF(later = 0, count, NULL)) AS events"),
            when(
                count("*") > baseline_hours,
                F.expr("median(IF(later > 0, count, NULL))"),
            ).alias("baseline"),
        )
        .filter(events.isNotNull())
        .withColumn("status", status)
    )


def feed_gaps(
    silver: DataFrame, bronze: DataFrame, threshold: timedelta = HOUR
) -> DataFrame:
    """Find gaps in each symbol's Silver history and count the priced Bronze events within them.

    A gap must exceed ``threshold``, so none fits inside a time bucket of that size and only each
    bucket's first and last timestamps matter. The bucket also serves as the join key between a gap
    and its candidate Bronze rows.
    """
    bucket = time_bucket_index("ingested_at", threshold).alias("slot")
    symbol_window = Window.partitionBy("symbol").orderBy("slot")
    # The join below implies this null filter. Making it explicit lets both uses share one scan.
    gaps = (
        silver.filter("symbol IS NOT NULL")
        .groupBy("symbol", bucket)
        .agg(
            F.min("ingested_at").alias("gap_end"), F.max("ingested_at").alias("last_at")
        )
        .select(
            "symbol", lag("last_at").over(symbol_window).alias("gap_start"), "gap_end"
        )
        .filter(F.expr("gap_end - gap_start") > interval_lit(threshold))
    )
    gap_buckets = sequence(
        time_bucket_index("gap_start", threshold),
        time_bucket_index("gap_end", threshold),
    )
    backfill_candidates = (
        bronze.filter("price_usd IS NOT NULL")
        .select("symbol", bucket, "event_id", "ingested_at")
        .join(gaps.withColumn("slot", explode(gap_buckets)), ["symbol", "slot"])
        .filter("ingested_at > gap_start AND ingested_at < gap_end")
    )
    return (
        union_all(gaps, backfill_candidates)
        .withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
        .groupBy("symbol", "gap_start", "gap_end", "gap_seconds")
        .agg(count_distinct("event_id").alias("fillable_events"))
    )


def compute_ingest_latency(bronze: DataFrame) -> DataFrame:
    """Compute exact hourly percentiles of quote-to-poll and poll-to-load latency."""
    stage_delays = create_map(
        lit("quote_to_poll"),
        micros_between("source_updated_at", "ingested_at"),
        lit("poll_to_load"),
        micros_between("ingested_at", "loaded_at"),
    )
    delays = bronze.select(
        time_bucket_index("ingested_at", HOUR).alias("hour"),
        explode(stage_delays).alias("stage", "delay"),
    ).filter("delay IS NOT NULL")
    return (
        exact_percentiles(delays, ["hour", "stage"], "delay", [50, 95, 99, 100])
        .withColumn("hour", slot_start("hour", HOUR))
        .toDF("hour_start", "stage", "delays", "p50_us", "p95_us", "p99_us", "max_us")
    )
