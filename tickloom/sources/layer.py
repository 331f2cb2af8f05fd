"""Bronze and Silver layers: events keyed by ``event_id`` and partitioned by ingest (poll) date."""

import json
import math
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnull,
    spark_partition_id,
    when,
)
from pyspark.sql.types import DataType, StructField, StructType

from tickloom.functions.clock import calendar_date, to_utc
from tickloom.functions.keys import has_expected_event_id, has_valid_event_id_format
from tickloom.operators.frames import (
    conform_to_schema,
    create_empty_df,
    estimate_size_bytes,
    checkpoint_frame,
)
from tickloom.operators.merge import (
    enforce_not_null,
    filter_recent_rows,
    get_existing_keys,
)
from tickloom.sources.catalog import SqlTable
from tickloom.sources.location import Location
from tickloom.sources.tables import Table, Versions, append_rows

# Above this ID column size, indexing nonconforming IDs is cheaper than scanning all IDs.
MAX_SCANNED_ID_BYTES = 32 * 2**20

_NONCONFORMING_ID_SCHEMA = "event_id string, ingest_date date"


@dataclass(frozen=True)
class Layer:
    """A data lake layer. Assumes a single writer and never deletes files.

    ``history`` holds external, read-only rows that are treated as part of the layer, so it can
    start as a zero-copy clone of an existing table.

    A ``clustered`` layer range-partitions and sorts its files by symbol and time.
    """

    root: Location
    base_schema: StructType
    history: DataFrame | None = None
    clustered: bool = False

    @property
    def folder(self) -> Location:
        """The directory of the current version."""
        versions = Versions(self.root)
        return versions.current() or versions.numbered(0)

    @property
    def added_columns(self) -> dict[str, str]:
        """The names and types of columns added through schema evolution."""
        return Versions(self.root).current_note().get("added_columns", {})

    @property
    def schema(self) -> StructType:
        """The base schema followed by any added columns."""
        return self._widened(self.added_columns)

    def dates(self) -> dict[date, Location]:
        """Return the current partition directory for each date."""
        version_dir = self.folder
        partition_paths = {
            name: name for name in version_dir.names()
        } | _get_compaction_versions(version_dir).current_note()
        return {
            _parse_partition_date(name): version_dir / path
            for name, path in partition_paths.items()
        }

    def placed(self, partition_dirs: Iterable[Location] | None = None) -> DataFrame:
        """Read ``partition_dirs`` (default: all) with ``file`` and ``row_index`` metadata."""
        spark = self.root.spark
        paths = [
            location.path
            for location in (
                self.dates().values() if partition_dirs is None else partition_dirs
            )
        ]
        if paths:
            df = spark.read.schema(self.schema).parquet(
                *paths, recursiveFileLookup=True
            )
            metadata_exprs = ("_metadata.file_path AS file", "_metadata.row_index")
        else:
            df = create_empty_df(spark, self.schema)
            metadata_exprs = ("'' AS file", "0L AS row_index")
        return df.selectExpr("*", "date(ingested_at) AS ingest_date", *metadata_exprs)

    def written(self) -> DataFrame:
        """Return the rows written to the layer, with ``ingest_date``; excludes ``history``."""
        return self.placed().drop("file", "row_index")

    def read(self, since: datetime | None = None) -> DataFrame:
        """Return all rows, or those polled from ``since`` on; older partitions are not listed."""
        start_date = to_utc(since).date() if since else date.min
        rows = self._with_history(
            location for day, location in self.dates().items() if day >= start_date
        )
        return rows if since is None else filter_recent_rows(rows, since)

    def stream(self, max_batch_bytes: int | None = None) -> DataFrame:
        """Read the current version as a stream, in load order."""
        version_dir = self.folder
        version_dir.create_folder()
        return Table(version_dir, self.schema).stream(max_batch_bytes)

    def stored_ids(self, events: DataFrame) -> DataFrame:
        """Return distinct stored IDs, including at least those that also appear in ``events``.

        A conforming ID determines its date partition, and nonconforming IDs are indexed by date,
        so a large layer reads only the partitions relevant to the batch. A full scan is needed
        only for well-formed IDs that differ from the ID expected for their row.
        """
        if not self._foreign_ids.folder.exists():
            layer_df = self.read()
            if estimate_size_bytes(layer_df.select("event_id")) <= MAX_SCANNED_ID_BYTES:
                return layer_df.select("event_id").distinct()
            staging_dir = self._foreign_ids.folder.draft()
            append_rows(_get_nonconforming_ids(layer_df), staging_dir)
            staging_dir.move_to(self._foreign_ids.folder)

        partition_date = when(
            has_expected_event_id(), calendar_date("ingested_at")
        ).alias("ingest_date")
        batch_keys = checkpoint_frame(
            events.select("event_id", partition_date).distinct()
        )
        index_matches = self._foreign_ids.read().join(
            batch_keys.for_join(), "event_id", "left_semi"
        )
        candidate_dates = (
            batch_keys.rows.unionByName(index_matches)
            .select("ingest_date")
            .dropna()
            .distinct()
        )
        days = {day for (day,) in candidate_dates.collect()}
        pruned_df = self._with_history(
            location for day, location in self.dates().items() if day in days
        )
        existing_ids = pruned_df.filter(calendar_date("ingested_at").isin(days)).select(
            "event_id"
        )
        mismatched_ids = batch_keys.rows.filter(
            isnull("ingest_date") & has_valid_event_id_format()
        ).select("event_id")
        if not mismatched_ids.isEmpty():
            existing_ids = existing_ids.union(
                get_existing_keys(self.read(), mismatched_ids)
            )
        return existing_ids.join(
            batch_keys.for_join(), "event_id", "left_semi"
        ).distinct()

    def unseen(self, events: DataFrame) -> DataFrame:
        """Return ``events`` whose ID is not stored. Also requires ``symbol`` and ``ingested_at``."""
        return events.join(self.stored_ids(events), "event_id", "left_anti")

    def append(self, events: DataFrame) -> int:
        """Append ``events`` and return their number. A null in a required column stores none."""
        version_dir = self.folder
        rows = self._checked(events, self.schema)
        compacted_paths = _get_compaction_versions(version_dir).current_note()
        has_index = self._foreign_ids.folder.exists()
        if compacted_paths or has_index:
            rows = checkpoint_frame(rows).rows
        # Index first: an orphaned entry costs one partition scan; a missing one allows duplicates.
        if has_index and not _get_nonconforming_ids(rows).isEmpty():
            self._foreign_ids.append(_get_nonconforming_ids(rows))
        # Streams read the version directory, so rows for compacted partitions must go there too.
        row_count = append_rows(self._laid_out(rows), version_dir, "ingest_date")
        for (day,) in (
            rows.select("ingest_date").distinct().collect() if compacted_paths else ()
        ):
            if path := compacted_paths.get(f"ingest_date={day}"):
                late_rows = self._laid_out(rows.filter(col("ingest_date") == day))
                append_rows(late_rows.drop("ingest_date"), version_dir / path)
        self._update_sql_tables()
        return row_count

    def replace(
        self, events: DataFrame, added_columns: Mapping[str, str] | None = None
    ) -> int:
        """Overwrite the layer with ``events`` as a new version and return the row count."""
        added = self.added_columns | dict(added_columns or {})
        version_dir = Versions(self.root).fresh()
        rows = self._laid_out(self._checked(events, self._widened(added)))
        row_count = append_rows(rows, version_dir, "ingest_date")
        Versions.note(version_dir).write_text(
            json.dumps({"rows": row_count, "added_columns": added})
        )
        self._update_sql_tables(moved=self.dates())
        return row_count

    def compact(
        self, days: Collection[date], rows_per_file: int = 4_000_000
    ) -> dict[date, int]:
        """Compact the ``days`` partitions, sorted by symbol and time, and return their row counts.

        New files are staged and committed with one metadata write, so readers always see each row
        exactly once and an interrupted run has no effect. Streaming readers are unaffected.
        """
        compactions = _get_compaction_versions(self.folder)
        partition_dirs = self.dates()
        partition_stats = (
            self.placed(
                partition_dirs[day] for day in partition_dirs.keys() & set(days)
            )
            .groupBy("ingest_date")
            .agg(count("*"), count_distinct("file"))
            .collect()
        )
        compacted_paths = compactions.current_note()
        target_dir = compactions.fresh()
        for day, row_count, file_count in partition_stats:
            name = f"ingest_date={day}"
            rows = self.placed([partition_dirs[day]]).drop("file", "row_index")
            sorted_rows = _range_partition_and_sort(
                rows, min(file_count, math.ceil(row_count / rows_per_file))
            )
            append_rows(sorted_rows.drop("ingest_date"), target_dir / name)
            compacted_paths[name] = f"{compactions.root.name}/{target_dir.name}/{name}"
        if partition_stats:
            Versions.note(target_dir).write_text(json.dumps(compacted_paths))
        self._update_sql_tables(moved=[day for day, _, _ in partition_stats])
        return {day: row_count for day, row_count, _ in partition_stats}

    def serve_as(self, table: str) -> None:
        """Register the layer as the SQL table ``table``, which later writes keep in sync."""
        SqlTable(table, self.root).create(self.schema)
        marker_file = self.root / "_sql_tables" / table.encode().hex()
        if not marker_file.exists():
            marker_file.write_text(table)
        self._update_sql_tables(moved=self.dates())

    def _update_sql_tables(self, moved: Collection[date] = ()) -> None:
        for name in (self.root / "_sql_tables").names():
            table = SqlTable(bytes.fromhex(name).decode(), self.root)
            if table.exists():
                table.update(self.schema, self.dates(), moved)

    @property
    def _foreign_ids(self) -> Table:
        return Table(
            self.folder / "_foreign_ids" / "by_date",
            StructType.fromDDL(_NONCONFORMING_ID_SCHEMA),
        )

    def _widened(self, added: Mapping[str, str]) -> StructType:
        fields = (
            StructField(name, DataType.fromDDL(data_type))
            for name, data_type in added.items()
        )
        return StructType([*self.base_schema, *fields])

    def _with_history(self, partition_dirs: Iterable[Location]) -> DataFrame:
        rows = self.placed(partition_dirs).drop("ingest_date", "file", "row_index")
        if self.history is None or Versions(self.root).current():
            return rows
        return conform_to_schema(self.history, self.base_schema).unionByName(rows)

    @staticmethod
    def _checked(events: DataFrame, schema: StructType) -> DataFrame:
        rows = enforce_not_null(conform_to_schema(events, schema), schema)
        return rows.withColumn("ingest_date", calendar_date("ingested_at"))

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        return (
            _range_partition_and_sort(rows)
            if self.clustered
            else rows.hint("rebalance", "ingest_date")
        )


def _range_partition_and_sort(rows: DataFrame, *num_partitions: int) -> DataFrame:
    sort_columns = ["ingest_date", "symbol", "ingested_at"]
    # To limit skew, split hot symbols by time and identical sort keys by source partition ID.
    return (
        rows.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*num_partitions, *sort_columns, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*sort_columns)
    )


def _get_nonconforming_ids(rows: DataFrame) -> DataFrame:
    nonconforming_rows = rows.filter(~has_expected_event_id())
    return nonconforming_rows.select(
        "event_id", calendar_date("ingested_at").alias("ingest_date")
    ).distinct()


def _get_compaction_versions(version_dir: Location) -> Versions:
    return Versions(version_dir / "_compacted")


def _parse_partition_date(dir_name: str) -> date:
    return date.fromisoformat(dir_name.partition("=")[2])
