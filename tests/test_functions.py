from datetime import UTC, datetime, timedelta, timezone

from tests.rows import event_id, make_df
from tickloom.functions import clock
from tickloom.functions.keys import derive_event_id

TIMES = [
    datetime(2026, 3, 8, 2, 30),
    datetime(2026, 3, 8, 2, 34, 59, 999999),
    datetime(2026, 11, 1, 1, 30, 0, 500000),
    datetime(1969, 12, 31, 23, 59, 59, 1),
]
FIVE_MINUTES = timedelta(minutes=5)


def test_time_functions_ignore_session_time_zone(spark):
    df = make_df(
        spark,
        [{"t": ts, "symbol": "café"} for ts in TIMES],
        "t timestamp_ntz, symbol string",
    )
    rows = df.select(
        clock.epoch_micros("t"),
        clock.floor_timestamp("t", FIVE_MINUTES),
        clock.next_time_boundary("t", FIVE_MINUTES),
        clock.format_iso_utc("t"),
        clock.parse_iso(clock.format_iso_utc("t")),
        clock.format_compact_timestamp("t"),
        derive_event_id("symbol", "t"),
    ).collect()
    for ts, row in zip(TIMES, rows, strict=True):
        window_start = ts - (ts - clock.EPOCH) % FIVE_MINUTES
        assert tuple(row) == (
            (ts - clock.EPOCH) // clock.MICROSECOND,
            window_start,
            window_start + FIVE_MINUTES,
            ts.replace(tzinfo=UTC).isoformat(),
            ts,
            f"{ts:%Y%m%dT%H%M%S}",
            event_id("café", ts),
        )


def test_timezone_aware_datetime_is_converted_to_utc(spark):
    aware_ts = datetime(2026, 3, 8, 4, 30, tzinfo=timezone(timedelta(hours=2)))
    assert spark.range(1).select(clock.timestamp_lit(aware_ts)).first()[0] == TIMES[0]
