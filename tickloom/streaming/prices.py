"""Streaming queries that maintain the current price and OHLC candle tables."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickloom.defaults import RUN_INTERVAL
from tickloom.functions.clock import floor_timestamp
from tickloom.functions.numbers import is_usable_price
from tickloom.operators.decode import decode_messages, filter_valid_events
from tickloom.sources.location import Location
from tickloom.sources.tables import KeyedTable
from tickloom.streaming.sinks import start_upsert_stream


def open_current_prices_table(location: Location) -> KeyedTable:
    """Open the current prices table, keyed by symbol."""
    ddl = "symbol string, price_usd double, change_24h_pct double, ingested_at timestamp_ntz"
    return KeyedTable(location, StructType.fromDDL(ddl), ["symbol"])


def start_current_prices(
    messages_df: DataFrame,
    table: KeyedTable,
    checkpoint: Location,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Upsert the most recently polled price per symbol. Late data never overwrites newer prices."""
    row_expr = "struct(ingested_at, event_id, msg_partition, msg_offset, price_usd, change_24h_pct)"
    prices_df = (
        filter_valid_events(decode_messages(messages_df))
        .filter("price_usd IS NOT NULL")
        .groupBy("symbol")
        .agg(expr(f"max({row_expr}) AS newest"))
        .select("symbol", "newest.*")
    )
    return start_upsert_stream(prices_df, table, checkpoint, every)


def open_candles_table(location: Location) -> KeyedTable:
    """Open the candles table, keyed by symbol and window start."""
    ddl = (
        "symbol string, window_start timestamp_ntz, row_count bigint, open_price double,"
        " high_price double, low_price double, close_price double"
    )
    key_columns = ["symbol", "window_start"]
    return KeyedTable(
        location, StructType.fromDDL(ddl), key_columns, dated_by="window_start"
    )


def start_candles(
    silver_df: DataFrame,
    table: KeyedTable,
    checkpoint: Location,
    window_duration: timedelta = RUN_INTERVAL,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Upsert OHLC candles per symbol and tumbling window, updating them as late rows arrive."""
    candles_df = (
        silver_df.filter(is_usable_price())
        .groupBy(
            "symbol",
            floor_timestamp("ingested_at", window_duration).alias("window_start"),
        )
        .agg(
            count("*").alias("row_count"),
            expr("min_by(price_usd, struct(ingested_at, -price_usd)) AS open_price"),
            F.max("price_usd").alias("high_price"),
            F.min("price_usd").alias("low_price"),
            expr("max_by(price_usd, struct(ingested_at, price_usd)) AS close_price"),
        )
    )
    return start_upsert_stream(candles_df, table, checkpoint, every)
