"""Load and repair jobs for Silver, the cleaned layer in which every event has a price."""

import logging
import re
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, isnull

from tickloom.defaults import LOOKBACK
from tickloom.functions import with_optimizer_barrier, strict_json
from tickloom.functions.clock import timestamp_lit
from tickloom.functions.layout import has_only_canonical_fields
from tickloom.operators.decode import decode_events
from tickloom.operators.frames import (
    cached,
    conform_to_schema,
    checkpoint_frame,
    repartition_small_scan,
)
from tickloom.operators.merge import ORDER_BY_VALUES, first_per_key
from tickloom.plans.bronze import RejectedRowsError
from tickloom.schemas import SILVER_SCHEMA
from tickloom.sources.lake import Lake

log = logging.getLogger(__name__)

_FIELD_READERS = {
    "double": strict_json.json_number,
    "bigint": strict_json.json_integer,
    "string": strict_json.json_string,
    "boolean": strict_json.json_boolean,
}


@dataclass(frozen=True)
class PromotionReport:
    """Row counts for a promotion to Silver.

    ``rejected`` counts the rows that failed validation. ``unresolved`` counts the rejected rows
    whose event had no valid row to use instead.
    """

    inserted: int
    rejected: int
    unresolved: int


def promote(lake: Lake, candidates: DataFrame, strict: bool = False) -> PromotionReport:
    """Deduplicate ``candidates`` by event and insert the priced events missing from Silver.

    Zero and negative prices are accepted; the quality gate reports them. Rows with a null price
    are quarantined or, with ``strict``, fail the whole promotion.
    """
    deduplicated = first_per_key(
        conform_to_schema(candidates, SILVER_SCHEMA).withColumn(
            "unpriced", isnull("price_usd")
        ),
        ["event_id"],
        ["unpriced", *ORDER_BY_VALUES],
        copies=count_if("unpriced"),
    )
    with cached(lake.silver.unseen(deduplicated)) as new_events:
        min_ingested_at, priced_count, rejected_count, unresolved_count = (
            new_events.selectExpr(
                "min(ingested_at)",
                "count(price_usd)",
                "coalesce(sum(copies), 0)",
                "coalesce(sum(copies) FILTER (WHERE unpriced), 0)",
            ).first()
        )
        if rejected_count and strict:
            raise RejectedRowsError(f"{rejected_count} row(s) have no price")
        if rejected_count:
            lake.quarantine.add_unpriced(new_events.filter("copies > 0"))
        # Write to Silver last, because the write invalidates the cached rows.
        inserted_count = 0
        if priced_count:
            priced_events = new_events.filter("NOT unpriced")
            fields = lake.silver.added_columns
            inserted_count = lake.silver.append(
                _with_payload_fields(priced_events, lake, fields, min_ingested_at)
            )
    log.info("Silver: %d inserted, %d rejected", inserted_count, rejected_count)
    return PromotionReport(inserted_count, rejected_count, unresolved_count)


def merge_silver(
    lake: Lake,
    as_of: datetime,
    lookback: timedelta | None = LOOKBACK,
    strict: bool = False,
) -> PromotionReport:
    """Promote the Bronze rows polled within ``lookback`` of ``as_of``, or all if it is None."""
    return promote(lake, lake.bronze.read(cutoff(as_of, lookback)), strict)


def backfill_late_events(
    lake: Lake, as_of: datetime, lookback: timedelta = LOOKBACK
) -> PromotionReport:
    """Promote the Bronze rows older than the lookback window of :func:`merge_silver`."""
    return promote(
        lake,
        lake.bronze.read().filter(col("ingested_at") < timestamp_lit(as_of - lookback)),
    )


def cutoff(as_of: datetime, lookback: timedelta | None) -> datetime | None:
    """Return the earliest poll time in the lookback window, or None without a lookback."""
    return None if lookback is None else as_of - lookback


def reprocess_silver(lake: Lake) -> int:
    """Rebuild Silver using only Bronze's raw payloads, and return its row count.

    Writes a new version of the layer; the previous one stays readable in its own directory.
    """
    payloads = repartition_small_scan(
        lake.bronze.read().selectExpr("event_id AS stored_id", "raw_payload")
    )
    decoded = decode_events(payloads, "raw_payload").withColumn(
        "reason", expr("coalesce(reason, IF(price_usd IS NULL, 'null_price', NULL))")
    )
    decoded = decoded.withColumn(
        "raw", expr("IF(reason = 'null_price', binary(raw_payload), raw)")
    ).drop("raw_payload")
    with cached(decoded):
        rejected_rows = decoded.filter("reason IS NOT NULL")
        lake.quarantine.add_payloads(
            rejected_rows.selectExpr("stored_id AS event_id", "reason", "raw")
        )
        events = conform_to_schema(decoded.filter("reason IS NULL"), SILVER_SCHEMA)
        deduplicated = first_per_key(events, ["event_id"], ORDER_BY_VALUES)
        return lake.silver.replace(
            _with_payload_fields(deduplicated, lake, lake.silver.added_columns)
        )


def add_silver_column(lake: Lake, field: str, data_type: str) -> bool:
    """Add a nullable Silver column for a top-level payload field; return whether it was added.

    Values come from the Bronze rows that match on event id, symbol and poll time and have a value
    of type ``data_type``. The earliest loaded is used, with ties broken by the smallest value.
    Later promotions populate the column the same way. The table is rewritten as a new version, so
    the old one is served until the write completes.
    """
    if data_type not in _FIELD_READERS:
        raise ValueError(f"the type must be one of {', '.join(_FIELD_READERS)}")
    if lake.silver.added_columns.get(field) == data_type:
        return False
    existing_columns = {name.lower() for name in lake.silver.placed([]).columns}
    if (
        not re.fullmatch(r"[A-Za-z]\w*", field, re.ASCII)
        or field.lower() in existing_columns
    ):
        raise ValueError(f"{field!r} is not a plain, unused column name")
    new_columns = {field: data_type}
    lake.silver.replace(
        _with_payload_fields(lake.silver.read(), lake, new_columns), new_columns
    )
    return True


def _with_payload_fields(
    df: DataFrame, lake: Lake, fields: Mapping[str, str], since: datetime | None = None
) -> DataFrame:
    join_keys = ["event_id", "symbol", "ingested_at"]
    for field, data_type in fields.items():
        candidates = (
            repartition_small_scan(
                lake.bronze.read(since).filter(
                    ~has_only_canonical_fields("raw_payload")
                )
            )
            .withColumn(
                "value",
                with_optimizer_barrier(strict_json.parse_members("raw_payload")[field]),
            )
            .select(
                *join_keys,
                "loaded_at",
                _FIELD_READERS[data_type](col("value")).alias("_value"),
            )
            .filter("_value IS NOT NULL")
        )
        lookup = checkpoint_frame(
            first_per_key(candidates, join_keys, ["loaded_at", "_value"]).drop(
                "loaded_at"
            )
        )
        joined = df.join(lookup.for_join(), join_keys, "left")
        df = joined.withColumn(field, col("_value")).drop("_value")
    return df


def deduplicate_silver(lake: Lake) -> DataFrame:
    """Rewrite Silver with one row per event, as a new version of the layer.

    Returns each duplicated ``event_id`` with its ``removed_rows`` count.
    """
    previous_version = lake.silver.read()
    lake.silver.replace(first_per_key(previous_version, ["event_id"], ORDER_BY_VALUES))
    return (
        previous_version.groupBy("event_id")
        .agg(expr("count(*) - 1 AS removed_rows"))
        .filter("removed_rows > 0")
    )
