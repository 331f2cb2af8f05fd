"""Derivation and validation of deterministic IDs for price events."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, sha2, substring

from tickloom.functions import ColumnOrName
from tickloom.functions.clock import format_iso_minute

# An event ID is this many leading hex digits of the SHA-256 of "<symbol>:<YYYY-MM-DDTHH:MM>".
EVENT_ID_DIGITS = 24


def derive_event_id(symbol: ColumnOrName, polled_at: ColumnOrName) -> Column:
    """Derive the event ID from ``symbol`` and ``polled_at`` truncated to the minute.

    The ID is deterministic, so a restarted producer or a redelivered message yields the same ID
    and downstream loads can deduplicate on it.
    """
    digest = sha2(concat(symbol, lit(":"), format_iso_minute(polled_at)), 256)
    return substring(digest, 1, EVENT_ID_DIGITS)


def has_expected_event_id() -> Column:
    """Check whether ``event_id`` matches the ID derived from the row's symbol and poll time."""
    return col("event_id") == derive_event_id("symbol", "ingested_at")


def has_valid_event_id_format() -> Column:
    """Check whether ``event_id`` is a lowercase hex string of the expected length."""
    return col("event_id").rlike(rf"\A[0-9a-f]{{{EVENT_ID_DIGITS}}}\z")
