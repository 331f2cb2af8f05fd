"""Hourly closing prices and returns.

Prices are first aggregated to one row per symbol and hour, so windows partitioned by symbol stay
small and balanced regardless of input skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lag, ln, struct

from tickloom.functions import ColumnOrName
from tickloom.functions.clock import HOUR, calendar_date, time_bucket_index, slot_start
from tickloom.functions.numbers import is_usable_price

# Added to the absolute return before taking the log, so the result is defined for pegged coins too.
LOW_VOLATILITY_RETURN = 0.001


def log_return_magnitude(return_col: ColumnOrName) -> Column:
    """Return the natural log of the absolute return offset by ``LOW_VOLATILITY_RETURN``."""
    return ln(F.abs(return_col) + LOW_VOLATILITY_RETURN)


def hourly_returns(silver: DataFrame) -> DataFrame:
    """Return ``symbol``, ``hour`` (since the Unix epoch), ``close_price`` and ``log_return``.

    An hour has a return only if the previous hour also has a closing price; gaps aren't filled.
    """
    symbol_window = Window.partitionBy("symbol").orderBy("hour")
    return (
        silver.filter(is_usable_price())
        .groupBy("symbol", time_bucket_index("ingested_at", HOUR).alias("hour"))
        .agg(expr("max(struct(ingested_at, price_usd)).price_usd AS close_price"))
        .withColumn("before", lag(struct("hour", "close_price")).over(symbol_window))
        .filter("before.hour = hour - 1")
        .selectExpr(
            "symbol",
            "hour",
            "close_price",
            "ln(close_price / before.close_price) AS log_return",
        )
    )


def with_next_return(returns: DataFrame) -> DataFrame:
    """Add ``next_return``, the symbol's return in the next hour, or null if there is none."""
    next_hour_window = Window.partitionBy("symbol").orderBy("hour").rangeBetween(1, 1)
    return returns.withColumn("next_return", F.max("log_return").over(next_hour_window))


def collect_return_series(returns: DataFrame, min_hours: int) -> DataFrame:
    """Collect each symbol's returns into one row of time-ordered ``hours`` and ``returns`` arrays.

    Symbols with constant returns or fewer than ``min_hours`` returns are dropped.
    """
    return (
        returns.groupBy("symbol")
        .agg(expr("sort_array(collect_list(struct(hour, log_return))) AS series"))
        .selectExpr("symbol", "series.hour AS hours", "series.log_return AS returns")
        .filter(
            f"size(hours) >= {min_hours:d} AND array_min(returns) < array_max(returns)"
        )
    )


def daily_volatility(returns: DataFrame) -> DataFrame:
    """Return each symbol's realised volatility and largest absolute hourly return per day."""
    return returns.groupBy(
        "symbol", calendar_date(slot_start("hour", HOUR)).alias("ingest_date")
    ).agg(
        count("*").alias("return_count"),
        expr("sqrt(sum(log_return * log_return)) AS volatility"),
        expr("max(abs(log_return)) AS largest_move"),
    )
