"""Materialised summary table of daily price aggregates per symbol."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tickloom.functions.clock import calendar_date
from tickloom.functions.numbers import clamp, is_usable_price
from tickloom.operators.frames import checkpoint_frame
from tickloom.operators.merge import anti_join_existing
from tickloom.sources.location import Location
from tickloom.sources.tables import KeyedTable

SUMMARY_KEYS = ["symbol", "ingest_date"]
_SUMMARY_SCHEMA = (
    "symbol string, ingest_date date, row_count bigint, low_price double, high_price double,"
    " mean_price double, close_at timestamp_ntz, close_price double"
)


def open_summary_table(location: Location) -> KeyedTable:
    """Open the summary table at ``location``."""
    return KeyedTable(
        location, StructType.fromDDL(_SUMMARY_SCHEMA), SUMMARY_KEYS, "ingest_date"
    )


def build_summary(table: KeyedTable, silver: DataFrame) -> None:
    """Overwrite ``table`` with daily aggregates computed from all of Silver."""
    table.replace(_summarise(_to_partial_aggregates(silver)))


def upsert_late_events(table: KeyedTable, silver: DataFrame, bronze: DataFrame) -> None:
    """Upsert summary rows to include the Bronze events that are missing from Silver.

    Only the affected symbols and dates are updated. Their aggregates are recomputed from source
    rows rather than incremented, so the upsert is idempotent.
    """
    event_aggregates = _merge_aggregates(
        _to_partial_aggregates(bronze), ["event_id", *SUMMARY_KEYS]
    )
    late_aggregates = checkpoint_frame(
        _merge_aggregates(
            anti_join_existing(event_aggregates, silver, ["event_id"]), SUMMARY_KEYS
        )
    )
    affected_rows = (
        _to_partial_aggregates(silver)
        .drop("event_id")
        .join(late_aggregates.for_join(), SUMMARY_KEYS, "left_semi")
    )
    table.upsert(_summarise(affected_rows.unionByName(late_aggregates.rows)))


def _to_partial_aggregates(events: DataFrame) -> DataFrame:
    return events.filter(is_usable_price()).select(
        "event_id",
        "symbol",
        calendar_date("ingested_at").alias("ingest_date"),
        expr("1L AS row_count"),
        expr("price_usd AS low_price"),
        expr("price_usd AS high_price"),
        expr("price_usd AS price_sum"),
        expr("struct(ingested_at AS close_at, price_usd AS close_price) AS close"),
    )


def _merge_aggregates(partial_aggregates: DataFrame, keys: list[str]) -> DataFrame:
    return partial_aggregates.groupBy(*keys).agg(
        F.sum("row_count").alias("row_count"),
        F.min("low_price").alias("low_price"),
        F.max("high_price").alias("high_price"),
        F.sum("price_sum").alias("price_sum"),
        F.max("close").alias("close"),
    )


def _summarise(partial_aggregates: DataFrame) -> DataFrame:
    mean = clamp(expr("price_sum / row_count"), "low_price", "high_price")
    return _merge_aggregates(partial_aggregates, SUMMARY_KEYS).select(
        *SUMMARY_KEYS,
        "row_count",
        "low_price",
        "high_price",
        mean.alias("mean_price"),
        "close.*"
    )
