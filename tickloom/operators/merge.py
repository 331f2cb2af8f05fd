"""Operators for insert-only merges: deduplicate by key and filter out existing keys."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr
from pyspark.sql.types import StructType

from tickloom.functions.clock import timestamp_lit
from tickloom.operators.frames import estimate_size_bytes, checkpoint_frame

# Sort orders that determine which duplicate of an event is kept. All sort by poll time first.
ORDER_BY_POSITION = ("ingested_at", "msg_partition", "msg_offset")
ORDER_BY_PAYLOAD = ("ingested_at", "raw_payload", "object_key")
ORDER_BY_VALUES = (
    "ingested_at",
    "symbol",
    "price_usd",
    "change_24h_pct",
    "source_updated_at",
)

# Above this size, it is worth running an extra job to avoid shuffling the existing keys.
LARGE_KEY_SET_BYTES = 256 * 2**20


def build_sort_struct(
    order: Sequence[str], value_columns: Sequence[str] = ()
) -> Column:
    """Build a struct that sorts by ``order``, nulls last, and also includes ``value_columns``."""
    fields = [f"{name} IS NULL AS _no_{name}, {name}" for name in order]
    fields += [name for name in value_columns if name not in order]
    return expr(f"struct({', '.join(fields)})")


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the first row per key by ``order``, nulls last, with ``aggregates`` as extra columns.

    Uses an aggregation rather than a window, so duplicates are combined map-side and each task
    shuffles one row per key regardless of the number of duplicates.
    """
    value_columns = [name for name in rows.columns if name not in (*keys, *aggregates)]
    first_rows = rows.groupBy(*keys).agg(
        F.min(build_sort_struct(order, value_columns)).alias("_first"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return first_rows.selectExpr(
        *keys, *(f"_first.{name}" for name in value_columns), *aggregates
    )


def dedupe_events(
    events: DataFrame, order: Sequence[str] = ORDER_BY_POSITION
) -> DataFrame:
    """Return the first row per event, with ``copies`` and ``distinct_prices`` counts."""
    per_price = first_per_key(
        events.withColumn("_price", col("price_usd")),
        ["event_id", "_price"],
        order,
        copies=count("*"),
    )
    return first_per_key(
        per_price,
        ["event_id"],
        order,
        copies=F.sum("copies"),
        distinct_prices=count("_price"),
    ).drop("_price")


def get_existing_keys(target_df: DataFrame, source_keys: DataFrame) -> DataFrame:
    """Return distinct keys from ``target_df``, including at least those also in ``source_keys``.

    The columns of ``source_keys`` define the key. For a small batch and a large table, the batch's
    keys are broadcast to filter the scan, so the table is read but never shuffled.
    """
    target_keys = target_df.select(*source_keys.columns)
    if estimate_size_bytes(target_keys) > LARGE_KEY_SET_BYTES:
        batch_keys = checkpoint_frame(source_keys)
        if batch_keys.is_small:
            target_keys = target_keys.join(
                batch_keys.for_join(), source_keys.columns, "left_semi"
            )
    return target_keys.distinct()


def anti_join_existing(
    rows: DataFrame, target_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``rows`` whose key does not exist in ``target_df``."""
    return rows.join(
        get_existing_keys(target_df, rows.select(*keys)), list(keys), "left_anti"
    )


def filter_recent_rows(events: DataFrame, since: datetime) -> DataFrame:
    """Return events polled at or after ``since``, with no upper bound to allow for clock skew."""
    return events.filter(col("ingested_at") >= timestamp_lit(since))


def missing_required(schema: StructType) -> Column:
    """Return the name of the first required column that is null in each row, or null if none is."""
    cases = [
        f"WHEN {field.name} IS NULL THEN '{field.name}'"
        for field in schema
        if not field.nullable
    ]
    return expr(f"CASE {' '.join(cases)} END")


def enforce_not_null(rows: DataFrame, schema: StructType) -> DataFrame:
    """Fail the job on a null in a required column, which Parquet itself would accept."""
    return rows.selectExpr(
        *(
            (
                name
                if schema[name].nullable
                else f"coalesce({name}, raise_error('required column {name} is null')) AS {name}"
            )
            for name in schema.names
        )
    )
