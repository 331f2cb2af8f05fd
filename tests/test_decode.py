"""Test decoding against Python's JSON parser. Payloads are synthetic, many deliberately malformed."""

import json
import re
from collections import Counter
from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.awkward import malformed_payloads
from tests.rows import make_df, make_payload
from tickloom.operators.decode import decode_events
from tickloom.operators.snapshots import explode_snapshots
from tickloom.schemas import EVENT_COLUMNS, SNAPSHOT_SCHEMA

EVENT_TIME = datetime(2026, 3, 8, 2, 30, 7, 123456)
REQUIRED_FIELDS = ("event_id", "symbol", "ingested_at")
ISO_PATTERN = (
    r"(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?)(Z|[+-]([01]\d|2[0-3])(:?[0-5]\d)?)?"
)


def decode(spark, values):
    rows = [
        {"n": n, "value": v.encode() if isinstance(v, str) else v}
        for n, v in enumerate(values)
    ]
    return sorted(
        decode_events(make_df(spark, rows, "n int, value binary"), "value").collect()
    )


def refuse(constant):
    raise ValueError(constant)


def expected_outcome(payload):
    """Return the six decoded event fields, or the rejection reason if ``payload`` is invalid."""
    if not payload:
        return "empty"
    try:
        parsed = json.loads(payload, parse_constant=refuse)
    except ValueError:
        return "not_json"
    if not isinstance(parsed, dict):
        return "not_object"
    if any(parsed.get(name) is None for name in REQUIRED_FIELDS):
        return "missing_required"
    field_types = dict.fromkeys(REQUIRED_FIELDS, (str,)) | {"source_updated_at": (int,)}
    values = [parsed.get(name) for name in EVENT_COLUMNS]
    for name, value in zip(EVENT_COLUMNS, values, strict=True):
        if value is not None and type(value) not in field_types.get(name, (int, float)):
            return "wrong_type"
    try:
        ingested_at = datetime.fromisoformat(
            re.fullmatch(ISO_PATTERN, values[5], re.ASCII)[1]
        )
    except (TypeError, ValueError):
        return "bad_timestamp"
    source_updated_at = (
        datetime(1970, 1, 1) + timedelta(seconds=values[4]) if values[4] else None
    )
    numbers = [None if number is None else float(number) for number in values[2:4]]
    return (*values[:2], *numbers, source_updated_at, ingested_at)


def assert_matches_reference_decoder(spark, payloads):
    for payload, row in zip(payloads, decode(spark, payloads), strict=True):
        outcome = row.reason or tuple(row[name] for name in EVENT_COLUMNS)
        assert outcome == expected_outcome(payload), payload


def test_malformed_payloads_have_expected_rejection_reason(spark):
    assert_matches_reference_decoder(spark, malformed_payloads(EVENT_TIME))


def single_character_edits(text):
    return sorted(
        {
            text[:pos] + character + text[pos + num_deleted :]
            for pos in range(len(text) + 1)
            for character in ["", *'"\\{}[],:.-+ 039eT\n\té']
            for num_deleted in (0, 1)
        }
    )


def test_single_character_edits_of_message_match_reference(spark):
    valid_payload = (
        '{"event_id": "0f3a", "symbol": "ab-c", "price_usd": -10.5e-3, "change_24h_pct": null,'
        ' "source_updated_at": 1772951690, "ingested_at": "2026-02-28T12:30:07.120+00:00",'
        ' "volume": 0.5, "symbol_": true}'
    )
    assert_matches_reference_decoder(spark, single_character_edits(valid_payload))


def expected_quotes(body):
    try:
        parsed = json.loads(body, parse_constant=refuse)
    except ValueError:
        return
    field_types = {
        "usd": (int, float),
        "usd_24h_change": (int, float),
        "last_updated_at": (int,),
    }
    for symbol, quote in parsed.items() if isinstance(parsed, dict) else ():
        quote = quote if isinstance(quote, dict) else {}
        yield symbol, *(
            quote[f] if type(quote.get(f)) in field_types[f] else None
            for f in field_types
        )


@pytest.mark.parametrize("odd_member", ["null", '{"usd":"1","x":[true]}', '"\\n"'])
def test_single_character_edits_of_response_match_reference(spark, odd_member):
    quote = '{"usd":1.5,"usd_24h_change":-2,"last_updated_at":17,"note":"a"}'
    bodies = single_character_edits(
        f'{{"first":{quote},"odd":{odd_member},"last":{{"usd":0}}}}'
    )
    rows = [{"producer_id": n, "body": body} for n, body in enumerate(bodies)]
    actual = (
        explode_snapshots(make_df(spark, rows, SNAPSHOT_SCHEMA))
        .drop("polled_at")
        .collect()
    )
    expected = [
        (n, *quote) for n, body in enumerate(bodies) for quote in expected_quotes(body)
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)


ANY_JSON = st.recursive(
    st.none()
    | st.booleans()
    | st.integers(-(10**9), 10**9)
    | st.floats()
    | st.text(max_size=6),
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(st.text(max_size=3), children, max_size=2),
    max_leaves=4,
)
FIELD_OVERRIDES = st.dictionaries(
    st.sampled_from([*EVENT_COLUMNS, "note", "Symbol"]), ANY_JSON, max_size=2
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(FIELD_OVERRIDES, min_size=25, max_size=25), st.booleans())
def test_arbitrary_json_field_values_match_reference(spark, overrides, ensure_ascii):
    event = json.loads(make_payload("ab", EVENT_TIME))
    assert_matches_reference_decoder(
        spark, [json.dumps(event | o, ensure_ascii=ensure_ascii) for o in overrides]
    )


def test_duplicate_json_keys_use_last_value(spark):
    assert_matches_reference_decoder(
        spark,
        [make_payload("ab", EVENT_TIME)[:-1] + ', "price_usd": 7, "x": {"a":1,"a":2}}'],
    )


def test_rejected_payloads_preserve_raw_bytes(spark):
    values = [None, b"", b"\xff\xfe{", b'{"symbol": "\xc3"}', b"ping"]
    rows = decode(spark, values)
    assert [row.reason for row in rows] == [
        "empty",
        "empty",
        "not_utf8",
        "not_utf8",
        "not_json",
    ]
    assert [row.raw for row in rows] == values


def test_out_of_range_source_timestamp_decodes_to_null(spark):
    rows = decode(
        spark,
        [
            make_payload("ab", EVENT_TIME, source_updated_at=n)
            for n in (2**63 - 1, -(10**12))
        ],
    )
    assert [(row.reason, row.source_updated_at) for row in rows] == [(None, None)] * 2


def test_large_payload_is_parsed_without_truncation(spark):
    payload = make_payload("ab", EVENT_TIME, note="x" * 3_000_000)
    valid, malformed = decode(spark, [payload, payload + "!"])
    assert (valid.raw_payload == payload, valid.reason, malformed.reason) == (
        True,
        None,
        "not_json",
    )
