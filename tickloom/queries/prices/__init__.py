"""Dashboard and analytics queries over the prices in Silver."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics import (
    bands,
    correlation,
    returns,
    series,
    serving,
    similarity,
    simplify,
    smoothing,
)
from tickloom.queries import LEADING_SYMBOL
from tickloom.sources.dataset import Dataset


def _read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).read("silver_prices")


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each symbol's latest price through the SQL view ``latest_prices``."""
    return serving.create_latest_prices_view(_read_silver(spark, data_dir))


def change_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 24-hour change reported with each symbol's latest price."""
    return serving.latest_prices(_read_silver(spark, data_dir)).select(
        "symbol", "change_24h_pct"
    )


def price_history(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2026, 3, 5, 12),
    end: datetime = datetime(2026, 3, 8, 23, 30),
    symbols: Collection[str] | None = None,
) -> DataFrame:
    """Return each symbol's price series for a time range, as numbered line chart points."""
    return serving.price_history(_read_silver(spark, data_dir), start, end, symbols)


def point_in_time_prices(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2026, 3, 5, 1),
    end: datetime = datetime(2026, 3, 9),
) -> DataFrame:
    """Align all symbols to an hourly time grid, using their latest price as of each hour."""
    return serving.prices_as_of(_read_silver(spark, data_dir), start, end)


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's ten biggest gainers and losers."""
    return serving.top_movers(_read_silver(spark, data_dir))


def hourly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly OHLC candles and the time-weighted average price for each symbol."""
    return series.candles(_read_silver(spark, data_dir)).withColumnRenamed(
        "period_start", "hour_start"
    )


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add trailing one-hour and 24-hour moving averages to every price point."""
    return series.moving_averages(_read_silver(spark, data_dir))


def smoothed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially smooth each symbol's irregularly sampled prices with a one-hour half-life."""
    return smoothing.smoothed_prices(_read_silver(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's maximum drawdown, with its peak and trough."""
    return series.max_drawdown(_read_silver(spark, data_dir))


def cross_rates(
    spark: SparkSession, data_dir: str, base: str = LEADING_SYMBOL
) -> DataFrame:
    """Express every price in units of the ``base`` coin at that time."""
    return series.cross_rates(_read_silver(spark, data_dir), base)


def price_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an exponential trend line to each symbol's history."""
    return series.fit_log_linear_trend(_read_silver(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's typical price range, so that outliers don't distort chart axes."""
    return series.approx_price_range(_read_silver(spark, data_dir))


def plausible_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each symbol's plausible price range per day, as bounds for an out-of-range check."""
    return bands.compute_price_bands(_read_silver(spark, data_dir))


def simplify_price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each symbol's daily price line, preserving its shape within a 1% tolerance."""
    return simplify.simplify_lines(_read_silver(spark, data_dir))


def daily_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each symbol's realised volatility per day from its hourly returns."""
    return returns.daily_volatility(
        returns.hourly_returns(_read_silver(spark, data_dir))
    )


def watchlist_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the hourly returns of symbols that share a watchlist."""
    dataset = Dataset(spark, data_dir)
    hourly_returns = returns.hourly_returns(dataset.read("silver_prices"))
    return correlation.watchlist_correlations(
        hourly_returns, dataset.read("producer_configs")
    )


def comovement_groups(
    spark: SparkSession, data_dir: str, min_correlation: float = 0.8
) -> DataFrame:
    """Group watchlist symbols into connected components linked by strongly correlated returns."""
    dataset = Dataset(spark, data_dir)
    silver = dataset.read("silver_prices")
    edges = correlation.watchlist_correlations(
        returns.hourly_returns(silver),
        dataset.read("producer_configs"),
        min_correlation=min_correlation,
    )
    return correlation.comovement_groups(silver, edges)


def similar_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all symbols for pairs with near-identical returns, e.g. one asset under two names."""
    return similarity.similar_symbols(
        returns.hourly_returns(_read_silver(spark, data_dir))
    )
