"""Anomaly checks for prices that pass the quality gate but are probably wrong."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from tickloom.analytics.series import apply_per_symbol, select_price_points
from tickloom.functions.clock import DAY, HOUR, interval_lit
from tickloom.functions.numbers import is_finite, is_usable_price
from tickloom.operators.groups import HotKeys, collapse_copies, expand_copies
from tickloom.operators.ordered import asof_join, choose_block_duration, with_neighbours


def price_spikes(silver: DataFrame, factor: float = 1.2) -> DataFrame:
    """Return price points above both neighbours, or below both, by a ratio exceeding ``factor``."""
    price = col("price_usd")
    previous_price = col("previous.price_usd")
    next_price = col("next.price_usd")
    is_up = (price > factor * previous_price) & (price > factor * next_price)
    is_down = (previous_price > factor * price) & (next_price > factor * price)

    def add_neighbours(
        points: DataFrame, block_duration: timedelta | None
    ) -> DataFrame:
        return with_neighbours(points, ["symbol"], "ingested_at", block_duration)

    return (
        apply_per_symbol(silver, add_neighbours)
        .filter(is_up | is_down)
        .select(
            "symbol",
            "ingested_at",
            "price_usd",
            previous_price.alias("previous_price"),
            next_price.alias("next_price"),
            when(is_up, "up").otherwise("down").alias("direction"),
        )
    )


def check_reported_change(
    silver: DataFrame, tolerance: timedelta = HOUR, max_difference: float = 2
) -> DataFrame:
    """Compare each row's reported 24-hour change with the change computed from stored prices.

    The baseline is the symbol's latest price as of 24 hours earlier, looking back at most
    ``tolerance`` from that time. Rows without a baseline are dropped.
    """
    is_comparable = is_usable_price() & is_finite("reported_pct")
    baseline_time = col("ingested_at") - interval_lit(DAY)

    def join_baseline(
        reports: DataFrame, history: DataFrame, block_duration: timedelta | None
    ) -> DataFrame:
        points = select_price_points(history)
        return asof_join(
            reports,
            points,
            ["symbol"],
            baseline_time,
            "ingested_at",
            tolerance,
            block_duration,
        ).filter("match IS NOT NULL")

    def join_baseline_in_blocks(df: DataFrame) -> DataFrame:
        block_duration = choose_block_duration(df, ["symbol"], "ingested_at")
        return expand_copies(
            join_baseline(collapse_copies(df.filter(is_comparable)), df, block_duration)
        )

    return (
        HotKeys.of(silver, ["symbol"])
        .route(
            silver.selectExpr(
                "event_id",
                "symbol",
                "ingested_at",
                "price_usd",
                "change_24h_pct AS reported_pct",
            ),
            whole=lambda df: join_baseline(df.filter(is_comparable), df, None),
            split=join_baseline_in_blocks,
        )
        .selectExpr(
            "event_id",
            "symbol",
            "ingested_at",
            "reported_pct",
            "match.ingested_at AS baseline_at",
            "match.price_usd AS baseline_price",
            "100 * (price_usd / match.price_usd - 1) AS computed_pct",
        )
        .withColumn(
            "disagrees", expr("abs(reported_pct - computed_pct)") > max_difference
        )
    )
