"""Tests for API responses and payloads with duplicate JSON keys. All test data is synthetic."""

from datetime import datetime

import pytest

from tests.compare import assert_same_rows
from tests.rows import event, make_df, write_dataset
from tickloom.plans.publish import publish_snapshots
from tickloom.queries import get_all_queries
from tickloom.schemas import SNAPSHOT_SCHEMA
from tickloom.sources.topic import FolderTopic

POLLED_AT = datetime(2026, 3, 8, 12)
BODY = '{"a":{"usd":9},"a":{"usd":1.5},"b":{"usd":"x"},"c":{"usd":2,"x":1,"x":"2"}}'
PAYLOAD = '{"origin":{"site":"n","site":"s\\"","attempt":2},"tags":[{"k":1,"k":2}],"note":"\'1"}'
PRICES = [("a", 1.5), ("b", None), ("c", 2.0)]

EXPECTED = {
    "explode_snapshots": ("symbol price_usd", PRICES),
    "publish_price_events": ("symbol price_usd", PRICES),
    "stream_publish_events": ("symbol null_prices", [("a", 0), ("b", 1), ("c", 0)]),
    "snapshots_to_latest_prices": ("symbol price_usd", [("a", 1.5), ("c", 2.0)]),
    "poll_cadence": ("polls unusable_polls", [(1, 0)]),
    "watchlist_coverage": (
        "symbol polls priced_polls",
        [("a", 1, 1), ("b", 1, 0), ("c", 1, 1)],
    ),
    "extract_payload_fields": (
        "origin_site origin_attempt tag_count note_length",
        [('s"', 2, 1, 2)],
    ),
    "schema_drift_report": (
        "field json_type occurrences",
        [("usd", "number", 2), ("usd", "string", 1), ("x", "string", 1)]
        + [("origin", "object", 1), ("tags", "array", 1), ("note", "string", 1)],
    ),
}


def make_poll(body):
    return {"producer_id": 1, "polled_at": POLLED_AT, "body": body}


@pytest.mark.parametrize("name", EXPECTED)
def test_duplicate_json_keys_use_last_value_and_preserve_other_fields(
    spark, tmp_path, name
):
    bronze_row = event("a", POLLED_AT, raw_payload=PAYLOAD)
    data_dir = write_dataset(
        tmp_path, api_snapshots=[make_poll(BODY)], bronze_events=[bronze_row]
    )
    columns, expected_rows = EXPECTED[name]
    assert_same_rows(
        get_all_queries()[name](spark, data_dir).select(*columns.split()).collect(),
        expected_rows,
    )


def test_publishes_distinct_responses_with_same_timestamp_but_skips_retries(
    spark, lake, folder
):
    topic = FolderTopic(folder / "topic")
    batches = (
        make_df(spark, [make_poll(body)], SNAPSHOT_SCHEMA)
        for body in (BODY, '{"d": {}}', BODY)
    )
    reports = [
        publish_snapshots(batch, topic, lake.quarantine, POLLED_AT) for batch in batches
    ]
    assert [report.published for report in reports] == [3, 1, 0]
