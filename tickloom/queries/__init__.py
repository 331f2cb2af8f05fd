"""Predefined queries that run each of the library's jobs against a directory of tables.

Each takes a SparkSession and the path of a :class:`tickloom.sources.dataset.Dataset`, and returns
a DataFrame. The dataset is never modified. Jobs that write use a new scratch workspace in the
session's shared directory, with tables seeded from the dataset, and their results are read back
from there.

Most queries have a ``.sql`` file of the same name alongside them with the equivalent DuckDB query.
"""

import re
from collections.abc import Callable
from datetime import datetime
from importlib import import_module
from importlib.resources import files
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.decode import decode_messages, filter_valid_events
from tickloom.operators.frames import repartition_small_scan
from tickloom.session import new_scratch_path
from tickloom.sources.dataset import Dataset
from tickloom.sources.lake import Lake

# Default run timestamp for the queries.
AS_OF = datetime(2026, 3, 9, 0, 30)

# Benchmark coin for cross-symbol comparisons; every producer polls it.
LEADING_SYMBOL = "quorvath"

QUERY_MODULES = (
    "events",
    "loading",
    "recovery",
    "monitoring",
    "prices",
    "models",
    "streaming",
)


def create_scratch_lake(
    dataset: Dataset,
    *,
    bronze: bool = False,
    silver: bool = False,
    offsets: bool = False,
    archive: bool = False,
) -> Lake:
    """Create a scratch lake. Selected tables are seeded from the dataset; the rest start empty."""
    path = new_scratch_path(dataset.spark, "lake")
    return Lake.at(
        dataset.spark,
        path,
        archive_path=f"{path}/price_raw" if archive else None,
        bronze=dataset.read("bronze_events") if bronze else None,
        silver=dataset.read("silver_prices") if silver else None,
        offsets=dataset.read("consumer_offsets") if offsets else None,
    )


def read_topic_events(dataset: Dataset) -> DataFrame:
    """Return the valid events in the dataset's messages, with their partitions and offsets."""
    return filter_valid_events(
        decode_messages(repartition_small_scan(dataset.read("topic_messages")))
    )


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    modules = [
        import_module(f"{__name__}.{module_name}") for module_name in QUERY_MODULES
    ]
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_duckdb_sql(name: str) -> str:
    """Load ``<name>.sql``, expanding each ``{{part}}`` placeholder from ``shared/``."""
    package = files(__name__)
    for folder in (*QUERY_MODULES, "shared"):
        sql_file = package / folder / f"{name}.sql"
        if sql_file.is_file():
            template = sql_file.read_text(encoding="utf-8").strip()
            return re.sub(
                r"\{\{(\w+)\}\}",
                lambda match: f"\n{load_duckdb_sql(match[1])}\n",
                template,
            )
    raise KeyError(name)
