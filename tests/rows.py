"""Builders for test data. All symbols and prices are synthetic."""

import hashlib
import json
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.operators.frames import create_small_df
from tickloom.sources.dataset import TABLE_SCHEMAS


def event_id(symbol: str, timestamp: datetime) -> str:
    return hashlib.sha256(f"{symbol}:{timestamp:%Y-%m-%dT%H:%M}".encode()).hexdigest()[
        :24
    ]


def event(
    symbol: str, timestamp: datetime, price: float | None = 1.0, **fields
) -> dict:
    """Return an event row for the Bronze or Silver table."""
    row = {
        "event_id": event_id(symbol, timestamp),
        "symbol": symbol,
        "price_usd": price,
    }
    return row | {"ingested_at": timestamp} | fields


def make_payload(
    symbol: str, timestamp: datetime, price: object = 1.0, **fields
) -> str:
    """Return an event serialized as a JSON string."""
    return json.dumps(
        event(symbol, timestamp, price, ingested_at=f"{timestamp.isoformat()}+00:00")
        | fields
    )


def make_message(
    offset: int, value: str | bytes | None, timestamp: datetime, partition: int = 0
) -> dict:
    """Return a row representing one topic message."""
    value = value.encode() if isinstance(value, str) else value
    return {
        "msg_partition": partition,
        "msg_offset": offset,
        "msg_value": value,
        "appended_at": timestamp,
    }


def make_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType | str
) -> DataFrame:
    """Return ``rows`` as a DataFrame, filling missing fields with null."""
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    return create_small_df(
        spark, ([row.get(name) for name in schema.names] for row in rows), schema
    )


def write_rows(path: Path, rows: Iterable[Mapping], schema: StructType) -> None:
    """Write one Parquet file atomically, so streaming readers never see a partial file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    staging_path = path.with_name(f"_{path.name}")
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), staging_path
    )
    staging_path.rename(path)


def write_dataset(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all tables of a dataset. Tables that are not provided are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_rows(folder / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)
