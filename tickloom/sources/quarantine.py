"""A shared quarantine table that preserves rejected records without blocking the pipeline."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, sha2, struct, to_json

from tickloom.operators.frames import conform_to_schema
from tickloom.operators.merge import first_per_key
from tickloom.schemas import POSITION_COLUMNS, QUARANTINE_SCHEMA
from tickloom.sources.location import Location
from tickloom.sources.tables import Table

_IDENTITY_FORMAT = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class Quarantine:
    """Rejected records with their layer and rejection reason. Inserts are idempotent."""

    root: Location

    def read(self) -> DataFrame:
        """Return all quarantined records."""
        return Table(self.root, QUARANTINE_SCHEMA).read()

    def add_responses(self, responses: DataFrame) -> int:
        """Quarantine API responses that could not be published."""
        rejected_df = responses.selectExpr(
            "reason", "producer_id", "polled_at AS ingested_at", "body AS raw"
        )
        return self._add(rejected_df, "topic", ["producer_id", "ingested_at", "raw"])

    def add_texts(self, raw_records: DataFrame) -> int:
        """Quarantine topic messages and archived lines that contain no valid event."""
        return self._add(
            raw_records, "bronze", [*POSITION_COLUMNS, "object_key", "raw"]
        )

    def add_payloads(self, payloads: DataFrame) -> int:
        """Quarantine stored payloads that cannot be converted to Silver rows."""
        return self._add(payloads, "silver", ["event_id", "raw"])

    def add_unpriced(self, events: DataFrame) -> int:
        """Quarantine events with a null price, once per ID. Their rows remain in Bronze."""
        return self._add(
            events.withColumn("reason", lit("null_price")), "silver", ["event_id"]
        )

    def unpriced(self) -> DataFrame:
        """Return each ``event_id`` quarantined for a null price, with a ``released`` flag."""
        entries = Table(self.root / "silver", QUARANTINE_SCHEMA).read()
        return (
            entries.filter("reason IN ('null_price', 'released')")
            .groupBy("event_id")
            .agg(expr("bool_or(reason = 'released') AS released"))
        )

    def mark_released(self, events: DataFrame) -> int:
        """Mark events as released to Silver. Their earlier entries remain as an audit trail."""
        return self._add(
            events.withColumn("reason", lit("released")), "silver", ["event_id"]
        )

    def _add(
        self, rejected_df: DataFrame, layer: str, key_columns: Sequence[str]
    ) -> int:
        key_json = to_json(struct("layer", "reason", *key_columns), _IDENTITY_FORMAT)
        conformed_df = conform_to_schema(
            rejected_df.withColumn("layer", lit(layer)), QUARANTINE_SCHEMA
        )
        deduplicated_df = first_per_key(
            conformed_df.withColumn("reject_id", sha2(key_json, 256)),
            ["reject_id"],
            ["ingested_at", "symbol"],
            copies=expr("sum(coalesce(copies, 1))"),
        )
        return Table(self.root / layer, QUARANTINE_SCHEMA).insert_new(
            deduplicated_df, ["reject_id"]
        )
