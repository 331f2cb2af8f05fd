"""Lake setup: catalog registration and historical data import."""

import re

from pyspark.sql import DataFrame

from tickloom.analytics.serving import LATEST_PRICES_SQL, LATEST_PRICES_VIEW
from tickloom.operators.frames import conform_to_schema
from tickloom.sources.catalog import to_sql_literal
from tickloom.sources.lake import Lake
from tickloom.sources.layer import Layer


def set_up_lake(
    lake: Lake,
    database: str,
    bronze: DataFrame | None = None,
    silver: DataFrame | None = None,
) -> None:
    """Create both layers if absent, import any given history once, and register the tables."""
    for layer, history in ((lake.bronze, bronze), (lake.silver, silver)):
        if history is not None:
            import_history(layer, history)
    register_tables(lake, database)


def import_history(layer: Layer, history: DataFrame) -> int:
    """Copy ``history`` into a layer as is, including duplicates, and return the copied row count.

    Idempotent: a completed import is skipped, and an interrupted one copies only the missing rows.
    """
    success_marker = layer.root / "_HISTORY_IMPORTED"
    if success_marker.exists():
        return 0
    missing_rows = conform_to_schema(history, layer.schema)
    if layer.folder.names():
        missing_rows = missing_rows.exceptAll(layer.read())
    row_count = layer.append(missing_rows)
    success_marker.write_text(str(row_count))
    return row_count


def register_tables(lake: Lake, database: str) -> None:
    """Register the lake's tables and views in the catalog under ``database``.

    Creates the external tables ``bronze`` and ``silver``, the ``bronze_payloads`` view, which
    exposes each payload as a variant, and the latest-price view. Subsequent loads, micro-batches
    and rewrites keep them up to date. No data is modified.
    """
    if not re.fullmatch(r"\w+", database, re.ASCII):
        raise ValueError(f"{database!r} is not a plain database name")
    spark = lake.root.spark
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {to_sql_literal(lake.root)}"
    )
    lake.bronze.serve_as(f"`{database}`.bronze")
    lake.silver.serve_as(f"`{database}`.silver")
    spark.sql(
        f"CREATE OR REPLACE VIEW `{database}`.bronze_payloads AS"
        " SELECT event_id, symbol, ingested_at, ingest_date, try_parse_json(raw_payload) AS payload"
        f" FROM `{database}`.bronze"
    )
    view_sql = LATEST_PRICES_SQL.format(silver=f"`{database}`.silver")
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.{LATEST_PRICES_VIEW} AS {view_sql}")
