"""Time series statistics for each symbol's prices.

These functions operate on *price points*: one finite, positive price per symbol and timestamp,
taking the maximum if rows conflict. For order-dependent operations, hot symbols are partitioned
into time blocks so that the work is distributed across the cluster regardless of skew.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    expr,
    lead,
    ln,
    max_by,
    min_by,
    percentile_approx,
    struct,
    try_divide,
    var_pop,
)

from tickloom.defaults import RUN_INTERVAL, TIME_BLOCK
from tickloom.functions.clock import (
    DAY,
    HOUR,
    MICROSECOND,
    SECOND,
    epoch_micros,
    time_bucket_index,
    slot_start,
)
from tickloom.functions.numbers import clamp, floor_div, is_usable_price
from tickloom.operators.groups import HotKeys
from tickloom.operators.ordered import (
    asof_join,
    choose_block_duration,
    with_running_totals,
)
from tickloom.operators.trailing import with_trailing_totals

# A plain sliding window costs O(rows * window size), so it is only suitable for short series.
MAX_SLIDING_ROWS = 4_000


def select_price_points(silver: DataFrame) -> DataFrame:
    """Return the maximum valid ``price_usd`` per ``symbol`` and ``ingested_at``."""
    return (
        silver.filter(is_usable_price())
        .groupBy("symbol", "ingested_at")
        .agg(F.max("price_usd").alias("price_usd"))
    )


def apply_per_symbol(
    silver: DataFrame,
    transform: Callable[[DataFrame, timedelta | None], DataFrame],
    max_rows: int | None = None,
    within: timedelta = HOUR,
) -> DataFrame:
    """Apply ``transform(points, block_duration)`` to each symbol's price points.

    For hot symbols, ``block_duration`` is the time block size to partition by and evenly divides
    ``within``. For all other symbols it is None, and the points are already partitioned by symbol
    so that deduplication and sorting share one shuffle.
    """

    def apply_in_blocks(df: DataFrame) -> DataFrame:
        return transform(
            select_price_points(df),
            choose_block_duration(df, ["symbol"], "ingested_at", within),
        )

    return HotKeys.of(silver, ["symbol"], max_rows).route(
        silver,
        whole=lambda df: transform(select_price_points(df.repartition("symbol")), None),
        split=apply_in_blocks,
    )


def candles(silver: DataFrame, interval: timedelta = HOUR) -> DataFrame:
    """Return OHLC prices and the time-weighted average price per symbol and ``period_start``.

    Each price is weighted by the time until the next point in its period, or until the end of the
    period for the last point.
    """
    if interval % TIME_BLOCK:
        raise ValueError(f"the width must be a multiple of {TIME_BLOCK}")

    def build_candles(points: DataFrame, block_duration: timedelta | None) -> DataFrame:
        partials = points.withColumn("at", epoch_micros("ingested_at")).selectExpr(
            "symbol",
            "1L AS points",
            "0D AS area",
            *(f"at AS {boundary}_at" for boundary in ("open", "close")),
            *(
                f"price_usd AS {kind}_price"
                for kind in ("open", "high", "low", "close")
            ),
        )
        return _roll_up_candles(
            _roll_up_candles(partials, block_duration) if block_duration else partials,
            interval,
        )

    period_end = (col("slot") + 1) * (interval // MICROSECOND)
    area = col("area") + col("close_price") * (period_end - col("close_at"))
    twap = clamp(area / (period_end - col("open_at")), "low_price", "high_price")
    return apply_per_symbol(silver, build_candles, within=interval).select(
        "symbol",
        slot_start("slot", interval).alias("period_start"),
        "points",
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        twap.alias("time_weighted_price"),
    )


def _roll_up_candles(partials: DataFrame, interval: timedelta) -> DataFrame:
    """Aggregate candles to a longer interval. ``area`` integrates price from open to close."""
    next_open = lead("open_at").over(
        Window.partitionBy("symbol", "slot").orderBy("open_at")
    )
    return (
        partials.withColumn("slot", floor_div("open_at", interval // MICROSECOND))
        .withColumn("held", next_open - col("close_at"))
        .groupBy("symbol", "slot")
        .agg(
            F.sum("points").alias("points"),
            expr("sum(area + close_price * coalesce(held, 0)) AS area"),
            F.min("open_at").alias("open_at"),
            F.max("close_at").alias("close_at"),
            min_by("open_price", "open_at").alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            max_by("close_price", "close_at").alias("close_price"),
        )
    )


def moving_averages(silver: DataFrame) -> DataFrame:
    """Add the trailing 1-hour and 24-hour point count and mean price to each point."""
    window_durations = {"1h": HOUR, "24h": DAY}

    def add_totals(points: DataFrame, block_duration: timedelta | None) -> DataFrame:
        return with_trailing_totals(
            points,
            ["symbol"],
            "ingested_at",
            "price_usd",
            window_durations,
            block_duration,
        )

    return apply_per_symbol(silver, add_totals, MAX_SLIDING_ROWS).selectExpr(
        "symbol",
        "ingested_at",
        "price_usd",
        "count_1h AS points_1h",
        "sum_1h / count_1h AS mean_1h",
        "count_24h AS points_24h",
        "sum_24h / count_24h AS mean_24h",
    )


def max_drawdown(silver: DataFrame) -> DataFrame:
    """Return each symbol's maximum peak-to-trough drawdown, breaking ties by earliest timestamp."""
    peak_sort_key = struct(
        "price_usd", (-epoch_micros("ingested_at")).alias("earliness"), "ingested_at"
    )
    drawdown_expr = (
        "struct(price_usd / peak.price_usd AS remaining_ratio, ingested_at AS trough_at,"
        " price_usd AS trough_price, peak.ingested_at AS peak_at, peak.price_usd AS peak_price)"
    )

    def add_running_peak(
        points: DataFrame, block_duration: timedelta | None
    ) -> DataFrame:
        block_id = (
            time_bucket_index("ingested_at", block_duration) if block_duration else None
        )
        peak_agg = (F.max, peak_sort_key)
        return with_running_totals(
            points, ["symbol"], ["ingested_at"], block_id, peak=peak_agg
        )

    return (
        apply_per_symbol(silver, add_running_peak)
        .groupBy("symbol")
        .agg(expr(f"min({drawdown_expr}) AS deepest"))
        .select("symbol", "deepest.*")
        .select(
            "symbol",
            "peak_at",
            "peak_price",
            "trough_at",
            "trough_price",
            "remaining_ratio",
        )
    )


def cross_rates(
    silver: DataFrame, base: str, tolerance: timedelta = RUN_INTERVAL
) -> DataFrame:
    """Convert all other symbols' prices to units of ``base`` with a backward as-of join.

    The rate is null if the base has no point within ``tolerance``. Every symbol joins to the same
    base series, so the join is partitioned only by time, into short blocks.
    """
    points = select_price_points(silver)
    is_base = col("symbol") == base
    return asof_join(
        points.filter(~is_base),
        points.filter(is_base).drop("symbol"),
        [],
        col("ingested_at"),
        "ingested_at",
        tolerance,
        block=5 * SECOND,
    ).selectExpr(
        *points.columns,
        "match.ingested_at AS base_at",
        "match.price_usd AS base_price",
        "price_usd / match.price_usd AS price_in_base",
    )


def fit_log_linear_trend(
    silver: DataFrame, min_points: int = 10, min_span: timedelta = HOUR
) -> DataFrame:
    """Fit ``ln(price) = a + b * hours`` per symbol by least squares, using aggregated moments."""
    return (
        select_price_points(silver)
        .select(
            "symbol", epoch_micros("ingested_at").alias("t"), ln("price_usd").alias("y")
        )
        .groupBy("symbol")
        .agg(
            count("*").alias("points"),
            F.min("t").alias("first_t"),
            F.max("t").alias("last_t"),
            expr("avg(CAST(t AS decimal(19, 0))) AS mean_t"),
            avg("y").alias("mean_y"),
            var_pop("t").alias("variance_t"),
            var_pop("y").alias("variance_y"),
            covar_pop("t", "y").alias("covariance"),
        )
        .filter(col("points") >= min_points)
        .filter(expr("last_t - first_t") >= min_span // MICROSECOND)
        .withColumn("slope", try_divide("covariance", "variance_t"))
        .selectExpr(
            "symbol",
            "points",
            f"exp(slope * {HOUR // MICROSECOND}) AS hourly_factor",
            "exp(mean_y + slope * (first_t - mean_t)) AS fitted_first",
            "exp(mean_y + slope * (last_t - mean_t)) AS fitted_last",
            "exp(sqrt(greatest(variance_y - slope * covariance, 0))) AS spread_factor",
        )
    )


def approx_price_range(silver: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate each symbol's p5, p50 and p95 price with relative rank error ``1 / accuracy``."""
    return (
        silver.filter(is_usable_price())
        .groupBy("symbol")
        .agg(
            count("*").alias("row_count"),
            percentile_approx("price_usd", [0.05, 0.5, 0.95], accuracy).alias("prices"),
        )
        .selectExpr(
            "symbol",
            "row_count",
            "prices[0] AS p05",
            "prices[1] AS p50",
            "prices[2] AS p95",
        )
    )
