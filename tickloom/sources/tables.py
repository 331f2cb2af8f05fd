"""Parquet tables with explicit schemas. Each table supports one writer at a time.

Files are never deleted. Rewriting a table creates a new version alongside the old one, and readers
switch only once the new version is complete.
"""

import json
import secrets
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from tickloom.functions.clock import calendar_date
from tickloom.operators.frames import (
    conform_to_schema,
    create_empty_df,
    checkpoint_frame,
)
from tickloom.operators.merge import anti_join_existing, enforce_not_null
from tickloom.sources.location import Location


def append_rows(rows: DataFrame, folder: Location, *partition_by: str) -> int:
    """Append ``rows`` to a directory and return the row count observed during the write."""
    observation = Observation()
    observed_df = rows.observe(observation, expr("count(*) AS rows"))
    # A killed job leaves its completed tasks' files in the staging directory for its attempt ID.
    # With the default ID, the next job would commit them along with its own.
    writer = observed_df.write.option(
        "mapreduce.job.application.attempt.id", secrets.randbits(31)
    )
    writer.mode("append").partitionBy(*partition_by).parquet(folder.path)
    return observation.get.get("rows", 0)


@dataclass(frozen=True)
class Table:
    """An append-only table."""

    folder: Location
    schema: StructType

    def read(self) -> DataFrame:
        """Return all rows."""
        spark = self.folder.spark
        if not self.folder.exists():
            return create_empty_df(spark, self.schema)
        return spark.read.schema(self.schema).parquet(
            self.folder.path, recursiveFileLookup=True
        )

    def stream(self, max_batch_bytes: int | None = None) -> DataFrame:
        """Return the rows as a stream, oldest files first."""
        reader = self.folder.spark.readStream.schema(self.schema)
        if max_batch_bytes:
            reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
        return reader.parquet(self.folder.path, recursiveFileLookup=True)

    def append(self, rows: DataFrame) -> int:
        """Append ``rows`` and return the row count."""
        return append_rows(
            enforce_not_null(conform_to_schema(rows, self.schema), self.schema),
            self.folder,
        )

    def append_once(self, batch_name: str, rows: DataFrame) -> int:
        """Append ``rows`` atomically, unless ``batch_name`` has already been written."""
        target = self.folder / batch_name
        if target.exists():
            return 0
        staging_dir = target.draft()
        count = Table(staging_dir, self.schema).append(rows)
        staging_dir.move_to(target)
        return count

    def insert_new(self, rows: DataFrame, keys: Sequence[str]) -> int:
        """Insert the ``rows`` whose key is not in the table and return the inserted row count."""
        return self.append(anti_join_existing(rows, self.read(), keys))


@dataclass(frozen=True)
class Versions:
    """Numbered version directories. The latest one with a ``_COMPLETE`` manifest is current."""

    root: Location

    def current(self) -> Location | None:
        folders = (self.root / name for name in reversed(self.root.names()))
        return next((folder for folder in folders if self.note(folder).exists()), None)

    def numbered(self, number: int) -> Location:
        return self.root / f"v{number:09d}"

    def fresh(self) -> Location:
        return self.numbered(
            1 + max((int(name[1:]) for name in self.root.names()), default=0)
        )

    @staticmethod
    def note(version: Location) -> Location:
        return version / "_COMPLETE"

    def current_note(self) -> dict:
        version = self.current()
        return json.loads(self.note(version).read_text()) if version else {}


@dataclass(frozen=True)
class KeyedTable:
    """A table with one current row per key.

    The table is partitioned by the date of the key column ``dated_by``, and an upsert rewrites only
    the affected partitions. Without ``dated_by``, the whole table is rewritten. Each version's
    manifest maps every partition to its current path.
    """

    root: Location
    schema: StructType
    keys: Sequence[str]
    dated_by: str | None = None

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self._scan(list(self._parts().values()))

    def upsert(self, rows: DataFrame) -> None:
        """Insert ``rows``, replacing existing rows with the same keys. Keys must be unique."""
        manifest = self._parts()
        rows = conform_to_schema(rows, self.schema)
        if not manifest:
            self.replace(rows)
            return
        updates = checkpoint_frame(rows)
        if updates.count:
            partition_values = updates.rows.select(self._part()).distinct().collect()
            affected_partitions = {f"part={value}" for (value,) in partition_values}
            existing_df = self._scan(
                [manifest[name] for name in affected_partitions & manifest.keys()]
            )
            unchanged_df = existing_df.join(
                updates.for_join(), list(self.keys), "left_anti"
            )
            self._write(unchanged_df.unionByName(updates.rows), manifest)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``. Keys must be unique."""
        self._write(conform_to_schema(rows, self.schema), {})

    def superseded(self) -> list[Location]:
        """List the older versions with no current rows, for a retention job to remove."""
        active_versions = {
            folder.partition("/")[0] for folder in self._parts().values()
        }
        latest_version = max(active_versions, default="")
        older_versions = (name for name in self.root.names() if name < latest_version)
        return [
            self.root / name for name in older_versions if name not in active_versions
        ]

    def _part(self) -> Column:
        return (
            calendar_date(self.dated_by).cast("string") if self.dated_by else lit("all")
        )

    def _parts(self) -> dict[str, str]:
        return Versions(self.root).current_note()

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        spark = self.root.spark
        if not folders:
            return create_empty_df(spark, self.schema)
        return spark.read.schema(self.schema).parquet(
            *((self.root / f).path for f in folders)
        )

    def _write(self, rows: DataFrame, manifest: dict[str, str]) -> None:
        versions = Versions(self.root)
        version = versions.fresh()
        rows.withColumn("part", self._part()).write.partitionBy("part").parquet(
            version.path
        )
        rewritten_paths = {
            partition: f"{version.name}/{partition}" for partition in version.names()
        }
        versions.note(version).write_text(json.dumps(manifest | rewritten_paths))
