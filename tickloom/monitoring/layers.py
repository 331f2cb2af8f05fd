"""Profiling, reconciliation and integrity checks for the Bronze and Silver layers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    xxhash64,
)

from tickloom.functions.clock import DAY, HOUR, calendar_date, floor_timestamp
from tickloom.functions.keys import derive_event_id
from tickloom.operators.frames import checkpoint_frame, union_all
from tickloom.operators.merge import (
    anti_join_existing,
    first_per_key,
    missing_required,
    get_existing_keys,
)
from tickloom.schemas import EVENT_COLUMNS, SILVER_SCHEMA


def _union_layers(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    return union_all(
        bronze.selectExpr("'bronze' AS layer", *EVENT_COLUMNS),
        silver.selectExpr("'silver' AS layer", *EVENT_COLUMNS),
    )


def profile_layers(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Count rows, distinct events, distinct symbols and priced rows per layer and poll date."""
    return (
        _union_layers(bronze, silver)
        .groupBy("layer", calendar_date("ingested_at").alias("ingest_date"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("event_id").alias("events"),
            count_distinct("symbol").alias("symbols"),
            count("price_usd").alias("priced_rows"),
            F.min("ingested_at").alias("first_at"),
            F.max("ingested_at").alias("last_at"),
        )
    )


def reconcile(**stages: DataFrame) -> DataFrame:
    """Count events by first poll date and by the combination of stages that contain them.

    Each named DataFrame adds an ``in_<name>`` flag. A single aggregation replaces a chain of outer
    joins.
    """
    occurrences = union_all(
        *(
            events.selectExpr("event_id", "ingested_at", f"{index} AS stage")
            for index, events in enumerate(stages.values())
        )
    )
    flags = {
        f"in_{name}": f"bool_or(stage = {index})" for index, name in enumerate(stages)
    }
    return (
        occurrences.groupBy("event_id")
        .agg(
            calendar_date(F.min("ingested_at")).alias("ingest_date"),
            *(F.expr(expr).alias(flag) for flag, expr in flags.items()),
        )
        .groupBy("ingest_date", *flags)
        .agg(count("*").alias("events"))
    )


def find_duplicate_keys(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Return event ids duplicated within a layer; ``versions`` counts their distinct rows."""
    return (
        _union_layers(bronze, silver)
        .groupBy("layer", *EVENT_COLUMNS)
        .agg(count("*").alias("copies"))
        .groupBy("layer", "event_id")
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("versions"),
            F.min("price_usd").alias("min_price"),
            F.max("price_usd").alias("max_price"),
            F.min("ingested_at").alias("first_at"),
            F.max("ingested_at").alias("last_at"),
        )
        .filter("row_count > 1")
    )


def find_nonconforming_ids(events: DataFrame) -> DataFrame:
    """Return events whose id differs from the derived id, flagging whether that id also exists."""
    mismatches = checkpoint_frame(
        events.select("event_id", "symbol", "ingested_at")
        .withColumn("expected_id", derive_event_id("symbol", "ingested_at"))
        .filter("event_id != expected_id")
        .distinct()
    ).rows
    existing_ids = get_existing_keys(
        events.selectExpr("event_id AS expected_id"), mismatches.select("expected_id")
    )
    return mismatches.join(
        existing_ids.withColumn("found", lit(True)), "expected_id", "left"
    ).selectExpr(
        "event_id",
        "symbol",
        "ingested_at",
        "expected_id",
        "IF(translate(event_id, 'ABCDEF', 'abcdef') = expected_id, 'case', 'foreign') AS problem",
        "found IS NOT NULL AS doubled",
    )


def find_not_null_violations(bronze: DataFrame) -> DataFrame:
    """Return rows that violate a Silver NOT NULL constraint, with the ``missing_column`` name."""
    return (
        bronze.select(*EVENT_COLUMNS)
        .withColumn("missing_column", missing_required(SILVER_SCHEMA))
        .filter("missing_column IS NOT NULL")
    )


def find_null_price_rejects(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Return events that have a null-price row in Bronze and are missing from Silver.

    ``copies`` counts these rows; ``priced_in_bronze`` indicates whether another row has a price.
    """
    null_price_events = first_per_key(
        bronze.filter("price_usd IS NULL").select("event_id", "symbol", "ingested_at"),
        ["event_id"],
        ["ingested_at", "symbol"],
        copies=count("*"),
    )
    priced_ids = get_existing_keys(
        bronze.filter("price_usd IS NOT NULL"), null_price_events.select("event_id")
    )
    return (
        anti_join_existing(null_price_events, silver, ["event_id"])
        .join(priced_ids.withColumn("priced_in_bronze", lit(True)), "event_id", "left")
        .fillna({"priced_in_bronze": False})
    )


def with_archived_price(rejected: DataFrame, archived: DataFrame) -> DataFrame:
    """Add each event's earliest non-null price from ``archived`` as ``archived_price``."""
    prices = (
        archived.filter("price_usd IS NOT NULL")
        .groupBy("event_id")
        .agg(F.expr("min(struct(ingested_at, price_usd)).price_usd AS archived_price"))
    )
    return rejected.join(prices, "event_id", "left")


def approx_distinct_counts(events: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate distinct events and symbols per hour, per day and overall, with about 1% error.

    One table scan builds hourly HyperLogLog sketches, which are merged for the coarser grains.
    """
    hourly_sketches = events.groupBy(
        floor_timestamp("ingested_at", HOUR).alias("hour")
    ).agg(
        count("*").alias("row_count"),
        hll_sketch_agg(xxhash64("event_id"), precision_bits).alias("events"),
        hll_sketch_agg(xxhash64("symbol"), precision_bits).alias("symbols"),
    )
    grain = "CASE grouping_id() WHEN 0 THEN 'hour' WHEN 1 THEN 'day' ELSE 'all' END"
    return (
        hourly_sketches.withColumn("day", floor_timestamp("hour", DAY))
        .rollup("day", "hour")
        .agg(
            F.expr(grain).alias("grain"),
            coalesce("hour", F.min("day")).alias("period_start"),
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("events")).alias("events"),
            hll_sketch_estimate(hll_union_agg("symbols")).alias("symbols"),
        )
        .drop("day", "hour")
    )
