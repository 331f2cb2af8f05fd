"""Extract watchlist symbols and poll intervals from producer configs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    explode,
    split,
    when,
)

from tickloom.defaults import POLL_INTERVAL_SECONDS


def explode_watchlists(configs: DataFrame) -> DataFrame:
    """Return one row per producer and watchlist symbol.

    Symbols aren't trimmed, because they are sent to the API exactly as configured.
    """
    symbols = array_distinct(array_remove(split("symbols", ","), ""))
    return configs.select("producer_id", explode(symbols).alias("symbol"))


def poll_interval_seconds() -> Column:
    """Return a producer's poll interval, or the default if it is missing or not positive."""
    configured = col("poll_interval_seconds")
    return when(configured > 0, configured).otherwise(POLL_INTERVAL_SECONDS)
