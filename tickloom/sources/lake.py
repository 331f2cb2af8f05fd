"""The data lake: the loader's tables and state under a single root."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickloom import schemas
from tickloom.sources.archive import Archive
from tickloom.sources.layer import Layer
from tickloom.sources.location import Location
from tickloom.sources.offsets import ConsumerOffsets
from tickloom.sources.quarantine import Quarantine


@dataclass(frozen=True)
class Lake:
    """The Bronze and Silver layers, quarantine, consumer offsets and an optional archive."""

    root: Location
    bronze: Layer
    silver: Layer
    quarantine: Quarantine
    offsets: ConsumerOffsets
    archive: Archive | None

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        path: str,
        *,
        archive_path: str | None = None,
        bronze: DataFrame | None = None,
        silver: DataFrame | None = None,
        offsets: DataFrame | None = None,
    ) -> "Lake":
        """Open the lake at ``path``. Nothing is created until a job writes.

        ``bronze``, ``silver`` and ``offsets`` seed the tables with existing rows. They are read in
        place and never modified, which allows test runs against production data.
        """
        root = Location(spark, path)
        return cls(
            root=root,
            bronze=Layer(root / "bronze", schemas.BRONZE_SCHEMA, bronze),
            silver=Layer(
                root / "silver", schemas.SILVER_SCHEMA, silver, clustered=True
            ),
            quarantine=Quarantine(root / "quarantine"),
            offsets=ConsumerOffsets(root / "offsets", offsets),
            archive=Archive(Location(spark, archive_path)) if archive_path else None,
        )
