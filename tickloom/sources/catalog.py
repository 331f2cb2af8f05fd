"""External SQL tables over date-partitioned Parquet files. Only catalog metadata is modified."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql.types import StructType

from tickloom.sources.location import Location


@dataclass(frozen=True)
class SqlTable:
    """The external table ``name``, partitioned by ``ingest_date`` and stored under ``root``."""

    name: str
    root: Location

    def create(self, schema: StructType) -> None:
        """Create the table if missing; raise if it exists with a location outside ``root``."""
        self.root.create_folder()
        self.root.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({schema.toDDL()}, ingest_date DATE)"
            f" USING parquet PARTITIONED BY (ingest_date) LOCATION {to_sql_literal(self.root)}"
        )
        if not self.exists():
            raise ValueError(f"{self.name} exists and does not belong to this lake")

    def exists(self) -> bool:
        """Return whether the table is in the session catalog with a location within ``root``."""
        spark = self.root.spark
        if not spark.catalog.tableExists(self.name):
            return False
        details = spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
        location = next(
            (row.data_type for row in details if row.col_name == "Location"), "/"
        )
        return f"{Location(spark, location).uri()}/".startswith(f"{self.root.uri()}/")

    def update(
        self,
        schema: StructType,
        partition_dirs: Mapping[date, Location],
        moved_dates: Collection[date],
    ) -> None:
        """Add new columns and sync partitions to ``partition_dirs``, repointing ``moved_dates``.

        The table stays readable throughout, and each partition is updated atomically.
        """
        spark = self.root.spark
        partition_rows = spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        registered_dates = {
            date.fromisoformat(row.partition.partition("=")[2])
            for row in partition_rows
        }
        columns = spark.table(self.name).columns
        new_fields = StructType(
            [field for field in schema if field.name not in columns]
        )
        new_partitions = [
            f"{_format_partition_spec(d)} LOCATION {to_sql_literal(partition_dirs[d])}"
            for d in partition_dirs.keys() - registered_dates
        ]
        alter_clauses = [
            *([f"ADD COLUMNS ({new_fields.toDDL()})"] if new_fields else []),
            *(
                [f"ADD IF NOT EXISTS {' '.join(new_partitions)}"]
                if new_partitions
                else []
            ),
            *(
                f"{_format_partition_spec(d)} SET LOCATION {to_sql_literal(partition_dirs[d])}"
                for d in registered_dates & set(moved_dates)
            ),
            *(
                f"DROP {_format_partition_spec(day)}"
                for day in registered_dates - partition_dirs.keys()
            ),
        ]
        for clause in alter_clauses:
            spark.sql(f"ALTER TABLE {self.name} {clause}")
        spark.catalog.refreshTable(self.name)


def to_sql_literal(location: Location) -> str:
    """Return the location's URI as an escaped SQL string literal."""
    return "'" + location.uri().replace("\\", "\\\\").replace("'", "\\'") + "'"


def _format_partition_spec(day: date) -> str:
    return f"PARTITION (ingest_date = '{day}')"
