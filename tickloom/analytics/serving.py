"""Serving queries for dashboards: current prices, price history and rankings."""

from collections.abc import Collection
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, lead, lit

from tickloom.functions.clock import (
    HOUR,
    MICROSECOND,
    calendar_date,
    interval_lit,
    micros_between,
    timestamp_lit,
    time_bucket_index,
)
from tickloom.functions.numbers import floor_div, is_finite, is_usable_price
from tickloom.operators.groups import HotKeys, collapse_copies, expand_copies
from tickloom.operators.ordered import choose_block_duration, with_running_totals

# Selects the latest record per group. The fields after the timestamp are deterministic tiebreakers.
# Unlike a ranking window, max() is partially aggregated in each task before the shuffle.
_LATEST_RECORD_EXPR = (
    "max(struct(ingested_at, event_id, price_usd, change_24h_pct)) AS newest"
)

LATEST_PRICES_VIEW = "latest_prices"
LATEST_PRICES_SQL = f"""
    SELECT symbol, newest.price_usd, newest.change_24h_pct, newest.ingested_at
    FROM (SELECT symbol, {_LATEST_RECORD_EXPR} FROM {{silver}} GROUP BY symbol)
"""


def latest_prices(silver: DataFrame) -> DataFrame:
    """Return the latest price for each symbol, regardless of its age."""
    return silver.sparkSession.sql(LATEST_PRICES_SQL, silver=silver)


def create_latest_prices_view(
    silver: DataFrame, view_name: str = LATEST_PRICES_VIEW
) -> DataFrame:
    """Create or replace a temporary view of :func:`latest_prices` and return it as a DataFrame."""
    latest_prices(silver).createOrReplaceTempView(view_name)
    return silver.sparkSession.table(view_name)


def price_history(
    silver: DataFrame,
    start: datetime,
    end: datetime,
    symbols: Collection[str] | None = None,
) -> DataFrame:
    """Return the prices in ``[start, end)`` with a chronological row number per symbol."""
    prices = silver.select("symbol", "ingested_at", "price_usd").filter(
        (col("ingested_at") >= timestamp_lit(start))
        & (col("ingested_at") < timestamp_lit(end))
    )
    if symbols is not None:
        prices = prices.filter(col("symbol").isin(list(symbols)))
    order_cols = ["ingested_at", "price_usd"]

    def add_row_numbers(df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy("symbol").orderBy(*order_cols)
        )
        return df.select(
            "symbol", row_number.cast("bigint").alias("point_no"), *order_cols
        )

    def add_row_numbers_in_blocks(df: DataFrame) -> DataFrame:
        block_id = time_bucket_index(
            "ingested_at", choose_block_duration(df, ["symbol"], "ingested_at")
        )
        count_agg = (F.sum, col("copies"))
        running_counts = with_running_totals(
            collapse_copies(df), ["symbol"], order_cols, block_id, so_far=count_agg
        )
        row_number_expr = "so_far - copies + copy_no AS point_no"
        return expand_copies(running_counts).selectExpr(
            "symbol", row_number_expr, *order_cols
        )

    return HotKeys.of(prices, ["symbol"]).route(
        prices, whole=add_row_numbers, split=add_row_numbers_in_blocks
    )


def prices_as_of(
    silver: DataFrame, start: datetime, end: datetime, step: timedelta = HOUR
) -> DataFrame:
    """Return each symbol's latest price at every ``step`` from ``start`` to ``end``, inclusive.

    Rows are reduced to the latest record per symbol and step, then forward-filled until the
    symbol's next record.
    """
    last_step_index = (end - start) // step
    elapsed = micros_between(timestamp_lit(start), "ingested_at")
    step_index = greatest(floor_div(elapsed - 1, step // MICROSECOND) + 1, lit(0))
    symbol_window = Window.partitionBy("symbol").orderBy("tick")
    return (
        silver.filter(col("ingested_at") <= timestamp_lit(end))
        .groupBy("symbol", step_index.alias("tick"))
        .agg(expr(_LATEST_RECORD_EXPR))
        .filter(col("tick") <= last_step_index)
        .withColumn(
            "next_tick",
            coalesce(lead("tick").over(symbol_window), lit(last_step_index + 1)),
        )
        .selectExpr(
            "symbol", "newest.*", "explode(sequence(tick, next_tick - 1)) AS tick"
        )
        .withColumn("as_of", timestamp_lit(start) + interval_lit(step) * col("tick"))
        .select("as_of", "symbol", "price_usd", "change_24h_pct", "ingested_at")
    )


def top_movers(silver: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each day's top gainers and losers by their latest 24-hour change for that day."""
    rank_window = Window.partitionBy("ingest_date", "side").orderBy(
        F.abs("change_24h_pct").desc(), "symbol"
    )
    # Spark pushes the limit on `place` down into each task, before the window's shuffle.
    return (
        silver.filter(is_usable_price() & is_finite("change_24h_pct"))
        .groupBy("symbol", calendar_date("ingested_at").alias("ingest_date"))
        .agg(expr(_LATEST_RECORD_EXPR))
        .select("symbol", "ingest_date", "newest.price_usd", "newest.change_24h_pct")
        .filter("change_24h_pct != 0")
        .withColumn("side", expr("IF(change_24h_pct > 0, 'gainer', 'loser')"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("ingest_date", "side", "place", "symbol", "price_usd", "change_24h_pct")
    )
