"""Field extraction, consistency checks and schema drift detection for API and Bronze JSON."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    struct,
    transform_values,
)

from tickloom.functions import with_optimizer_barrier
from tickloom.functions.clock import calendar_date
from tickloom.functions.layout import (
    has_only_canonical_fields,
    get_canonical_types,
    extract_canonical_values,
)
from tickloom.functions.strict_json import (
    json_integer,
    json_length,
    json_members,
    json_number,
    json_string,
    json_type,
    parse_members,
)
from tickloom.operators.decode import decode_events
from tickloom.operators.frames import union_all
from tickloom.schemas import EVENT_COLUMNS


def extract_added_fields(bronze: DataFrame) -> DataFrame:
    """Extract the fields that producers added later, keeping rows that have at least one.

    A value with an unexpected JSON type becomes null without affecting the other fields.
    """
    members = col("members")
    origin = col("origin")
    fields = {
        "volume_24h_usd": json_number(members["volume_24h_usd"]),
        "origin_site": json_string(origin["site"]),
        "origin_attempt": json_integer(origin["attempt"]),
        "tag_count": json_length(members["tags"]),
        "note_length": length(json_string(members["note"])),
    }
    base_columns = ["event_id", "symbol", "ingested_at"]
    return (
        bronze.filter(~has_only_canonical_fields("raw_payload"))
        .withColumn("members", with_optimizer_barrier(parse_members("raw_payload")))
        .withColumn("origin", with_optimizer_barrier(json_members(members["origin"])))
        .select(*base_columns, *(value.alias(name) for name, value in fields.items()))
        .filter(" OR ".join(f"{name} IS NOT NULL" for name in fields))
    )


def count_column_mismatches(bronze: DataFrame) -> DataFrame:
    """Count mismatches between the stored columns and the raw payload, per date and field."""
    decoded = decode_events(
        bronze.select(struct(*EVENT_COLUMNS).alias("stored"), "raw_payload"),
        "raw_payload",
    )

    def build_mismatch_expr(field: str) -> str:
        is_mismatch = f"reason IS NULL AND NOT (stored.{field} <=> {field})"
        return (
            f"struct('{field}' AS field, count_if({is_mismatch}) AS mismatches,"
            f" count_if({is_mismatch} AND stored.{field} IS NULL) AS missing_in_column)"
        )

    return (
        decoded.groupBy(calendar_date("stored.ingested_at").alias("ingest_date"))
        .agg(
            expr("count_if(reason IS NULL) AS compared"),
            expr("count(reason) AS unreadable"),
            array(*(expr(build_mismatch_expr(field)) for field in EVENT_COLUMNS)).alias(
                "findings"
            ),
        )
        .selectExpr("*", "inline(findings)")
        .select(
            "ingest_date",
            "field",
            "compared",
            "unreadable",
            "mismatches",
            "missing_in_column",
        )
    )


def detect_schema_drift(snapshots: DataFrame, bronze: DataFrame) -> DataFrame:
    """Report every field and JSON type in API quotes and stored payloads, and when it was seen."""

    def get_member_types(members: Column) -> Column:
        return transform_values(members, lambda _, value: json_type(value))

    def explode_field_types(
        df: DataFrame, source: str, time_column: str, types: Column
    ) -> DataFrame:
        return df.select(
            lit(source).alias("found_in"),
            col(time_column).alias("seen_at"),
            explode(types).alias("field", "json_type"),
        )

    quotes = snapshots.select("polled_at", explode(parse_members("body")))
    payloads = bronze.withColumn(
        "values",
        with_optimizer_barrier(extract_canonical_values("raw_payload", max_extras=0)),
    )
    payload_types = coalesce(
        get_canonical_types("values"), get_member_types(parse_members("raw_payload"))
    )
    return (
        union_all(
            explode_field_types(
                quotes, "api", "polled_at", get_member_types(json_members(col("value")))
            ),
            explode_field_types(payloads, "bronze", "ingested_at", payload_types),
        )
        .groupBy("found_in", "field", "json_type")
        .agg(
            count("*").alias("occurrences"),
            F.min("seen_at").alias("first_seen"),
            F.max("seen_at").alias("last_seen"),
        )
    )
