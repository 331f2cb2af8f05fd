"""Transform landed API responses into keyed price events and messages without shuffling."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    struct,
    to_json,
    transform_values,
    when,
)

from tickloom.functions import bind, with_optimizer_barrier
from tickloom.functions.clock import format_iso_utc
from tickloom.functions.keys import derive_event_id
from tickloom.functions.strict_json import (
    is_json,
    json_integer,
    json_members,
    json_number,
    parse_members,
    parse_object,
)
from tickloom.schemas import EVENT_COLUMNS

# Schema of the quote that the price API returns for each symbol.
_QUOTE_SCHEMA = "struct<usd: double, usd_24h_change: double, last_updated_at: bigint>"


@cache
def _parse_quotes() -> Column:
    """Parse ``body`` with the quote schema, falling back to per-field parsing on a mismatch."""
    parsers = {
        "usd": json_number,
        "usd_24h_change": json_number,
        "last_updated_at": json_integer,
    }

    def parse_fields(fields: Column) -> Column:
        return struct(
            *(parser(fields[name]).alias(name) for name, parser in parsers.items())
        )

    fallback_quotes = transform_values(
        parse_members("body"), lambda _, quote: bind(json_members(quote), parse_fields)
    )
    return coalesce(parse_object("body", _QUOTE_SCHEMA), fallback_quotes)


def parse_snapshots(snapshots: DataFrame) -> DataFrame:
    """Add ``quotes``, a map from symbol to quote; null unless the body is a strict JSON object.

    A field that is missing or has the wrong JSON type becomes null without affecting other fields,
    so one malformed quote never invalidates the rest of the response.
    """
    return snapshots.withColumn("quotes", with_optimizer_barrier(_parse_quotes()))


def explode_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return one row per symbol in each valid response, using the event column names."""
    return explode_quotes(parse_snapshots(snapshots))


def explode_quotes(parsed: DataFrame) -> DataFrame:
    """Like :func:`explode_snapshots`, but for responses that are already parsed."""
    quotes = parsed.selectExpr(
        "producer_id", "polled_at", "explode(quotes) AS (symbol, quote)"
    )
    return quotes.selectExpr(
        "producer_id",
        "polled_at",
        "symbol",
        "quote.usd AS price_usd",
        "quote.usd_24h_change AS change_24h_pct",
        "quote.last_updated_at AS source_updated_at",
    )


def filter_invalid_snapshots(parsed: DataFrame) -> DataFrame:
    """Return the parsed responses that are not JSON objects, with a rejection ``reason``."""
    reason = (
        when(coalesce(octet_length("body"), lit(0)) == 0, "empty")
        .when(is_json("body"), "not_object")
        .otherwise("not_json")
    )
    return parsed.filter("quotes IS NULL").drop("quotes").withColumn("reason", reason)


def assign_event_ids(quotes: DataFrame) -> DataFrame:
    """Add each quote's ``event_id``, derived from its symbol and poll minute."""
    return quotes.withColumn("event_id", derive_event_id("symbol", "polled_at"))


def encode_messages(events: DataFrame) -> DataFrame:
    """Serialize each event to a message with the symbol as key and all six fields as JSON value."""
    payload = to_json(struct(*EVENT_COLUMNS), {"ignoreNullFields": "false"})
    return events.withColumn("ingested_at", format_iso_utc("polled_at")).select(
        col("symbol").cast("binary").alias("msg_key"),
        payload.cast("binary").alias("msg_value"),
    )
