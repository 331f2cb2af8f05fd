"""Decode JSON payloads into typed price events, with a rejection reason for each invalid one."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_size,
    coalesce,
    col,
    from_json,
    inline,
    isnotnull,
    isnull,
    json_object_keys,
    lit,
    octet_length,
    schema_of_variant,
    struct,
    substring_index,
    try_validate_utf8,
    when,
)

from tickloom.functions import ColumnOrName, as_column, bind
from tickloom.functions.clock import from_epoch_seconds, parse_iso
from tickloom.functions.layout import (
    has_only_canonical_fields,
    get_canonical_value,
    extract_canonical_values,
)
from tickloom.functions.strict_json import STRICT_OPTIONS, is_json, member_count
from tickloom.operators.frames import union_all
from tickloom.schemas import EVENT_COLUMNS

# Event wire format. String fields are read as variants because Spark would coerce any JSON value
# to a string. `unparsed` is populated when the JSON is malformed or a numeric field is invalid.
_WIRE_SCHEMA = (
    "event_id variant, symbol variant, price_usd double, change_24h_pct double,"
    " source_updated_at bigint, ingested_at variant, unparsed string"
)
_REQUIRED_FIELDS = ("event_id", "symbol", "ingested_at")


def decode_utf8(value: ColumnOrName) -> Column:
    """Decode bytes to a string, or return null if they are not valid UTF-8."""
    return try_validate_utf8(as_column(value).cast("string"))


def get_text_error(value: ColumnOrName) -> Column:
    """Return 'empty' for a null or empty value, 'not_utf8' for invalid UTF-8, otherwise null."""
    is_empty = coalesce(octet_length(value), lit(0)) == 0
    return when(is_empty, "empty").when(decode_utf8(value).isNull(), "not_utf8")


def decode_events(df: DataFrame, column: str) -> DataFrame:
    """Replace ``column``, which contains JSON as a string or bytes, with the decoded event.

    All rows are kept, with the six event columns, ``raw_payload`` (the JSON text) and ``reason``
    added. The reason is null for a valid event. Otherwise it is the first match among 'empty',
    'not_utf8', 'not_json', 'not_object', 'missing_required', 'wrong_type' and 'bad_timestamp';
    the event columns are then null and ``raw`` contains the original bytes.
    """
    passthrough_columns = [name for name in df.columns if name != column]
    return (
        df.select(*passthrough_columns, col(column).cast("string").alias("_text"))
        .withColumn("_values", extract_canonical_values("_text"))
        .withColumn(
            "_polled_at",
            get_canonical_value("_values", "ingested_at").try_cast("timestamp_ntz"),
        )
        .withColumn("_usual", _parse_event_fast_path())
        .select(*passthrough_columns, "_text", _generate_decoded_columns())
        .selectExpr(
            *passthrough_columns,
            *EVENT_COLUMNS,
            "IF(reason <=> 'not_utf8', NULL, _text) AS raw_payload",
            "reason",
            "IF(reason IS NULL, NULL, binary(_text)) AS raw",
        )
    )


def _build_event_struct(values: Sequence[Column], reason: Column) -> Column:
    fields = (
        value.alias(name) for name, value in zip(EVENT_COLUMNS, values, strict=True)
    )
    return struct(*fields, reason.cast("string").alias("reason"))


@cache
def _parse_event_fast_path() -> Column:
    """Build the event struct for a payload in the canonical layout; null for any other payload."""

    def parse_number(field: str, data_type: str) -> Column:
        raw_value = get_canonical_value("_values", field)
        return when(raw_value != "", raw_value.cast(data_type))

    values = [
        get_canonical_value("_values", "event_id"),
        get_canonical_value("_values", "symbol"),
        parse_number("price_usd", "double"),
        parse_number("change_24h_pct", "double"),
        from_epoch_seconds(parse_number("source_updated_at", "bigint")),
        col("_polled_at"),
    ]
    return when(isnotnull("_polled_at"), _build_event_struct(values, lit(None)))


@cache
def _generate_decoded_columns() -> Column:
    """Generate the event columns and ``reason``, parsing JSON only where the fast path failed.

    The columns come from a generator, so filtering on them doesn't make Spark repeat the parsing.
    """
    parsed = bind(
        from_json("_text", _WIRE_SCHEMA, STRICT_OPTIONS), _build_event_from_json
    )
    return inline(array(when(isnull("_usual"), parsed).otherwise(col("_usual"))))


def _build_event_from_json(wire: Column) -> Column:
    values = [
        wire["event_id"].cast("string"),
        wire["symbol"].cast("string"),
        wire["price_usd"],
        wire["change_24h_pct"],
        from_epoch_seconds(wire["source_updated_at"]),
        parse_iso(wire["ingested_at"].cast("string")),
    ]
    return bind(
        _get_rejection_reason(col("_text"), wire, polled_at=values[-1]),
        lambda reason: _build_event_struct(
            [when(reason.isNull(), value) for value in values], reason
        ),
    )


def _get_rejection_reason(text: Column, wire: Column, polled_at: Column) -> Column:
    """Return the payload's first validation error, or null if it is valid."""
    matches_schema = wire["unparsed"].isNull()
    # If the only closing brace is the last character, the object has no trailing content. This
    # check avoids a second parse for most payloads.
    is_flat = octet_length(substring_index(text, "}", 1)) + 1 == octet_length(text)
    required_field_types = [
        coalesce(schema_of_variant(wire[name]), lit("VOID"))
        for name in _REQUIRED_FIELDS
    ]

    def get_field_error(actual_types: Column) -> Column:
        return (
            when(array_contains(actual_types, "VOID"), "missing_required")
            .when(
                ~matches_schema
                | (actual_types != lit(["STRING"] * len(required_field_types))),
                "wrong_type",
            )
            .when(polled_at.isNull(), "bad_timestamp")
        )

    return (
        get_text_error(text)
        .when(
            ~((matches_schema & is_flat & text.startswith("{")) | is_json(text)),
            "not_json",
        )
        .when(~text.rlike(r"\A\s*\{"), "not_object")
        .otherwise(bind(array(*required_field_types), get_field_error))
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode topic messages, ignoring the message key."""
    return decode_events(messages.drop("msg_key"), "msg_value")


def decode_lines(lines: DataFrame) -> DataFrame:
    """Decode archived lines."""
    return decode_events(lines, "line")


def union_batches(messages: DataFrame, lines: DataFrame) -> DataFrame:
    """Decode live messages and archived lines as one batch; ``read_from`` identifies the source."""
    payloads = union_all(
        messages.selectExpr(
            "'topic' AS read_from", "msg_partition", "msg_offset", "msg_value"
        ),
        lines.selectExpr(
            "'archive' AS read_from", "object_key", "binary(line) AS msg_value"
        ),
    )
    return decode_events(payloads, "msg_value")


def filter_valid_events(decoded: DataFrame) -> DataFrame:
    """Return the rows that decoded to a valid event."""
    return decoded.filter("reason IS NULL").drop("reason", "raw")


def filter_invalid_records(decoded: DataFrame) -> DataFrame:
    """Return the rows that failed to decode, with their source, rejection reason and raw bytes."""
    return decoded.filter("reason IS NOT NULL").drop(*EVENT_COLUMNS, "raw_payload")


def payload_field_count(payload: ColumnOrName = "raw_payload") -> Column:
    """Count the top-level members of a stored payload; null if it is not a JSON object."""
    is_canonical = has_only_canonical_fields(payload)
    return when(is_canonical, len(EVENT_COLUMNS)).otherwise(member_count(payload))


def unknown_field_count(payload: ColumnOrName = "raw_payload") -> Column:
    """Count the top-level members of a valid payload that are not among the six event fields."""
    unknown_fields = array_except(json_object_keys(payload), lit(list(EVENT_COLUMNS)))
    return when(has_only_canonical_fields(payload), 0).otherwise(
        array_size(unknown_fields)
    )
