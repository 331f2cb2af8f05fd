"""A small edge-case dataset with many ties, boundary values and invalid values.

All of the data, including the malformed payloads, is synthetic.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta

from tests.rows import event, make_message, make_payload

START = datetime(2026, 3, 4, 23)
END = datetime(2026, 3, 9, 2, 30)
SYMBOLS = [
    "quorvath",
    "ab",
    "AB",
    "ab ",
    "café",
    "café",
    'q"\\/=:.',
    "\U0001f315",
    "￮",
    "",
]
MICROSECOND = timedelta(microseconds=1)


def malformed_payloads(ts: datetime) -> list[str]:
    valid = make_payload("ab", ts)
    return [
        "",
        " ",
        "null",
        "12",
        f"[{valid}]",
        valid[:-9],
        valid + " x",
        valid + valid,
        valid + ",1",
        valid + "]",
        "﻿" + valid,
        valid.replace('"', "'"),
        valid.replace("}", ",}"),
        valid.replace("symbol", "Symbol"),
        make_payload("ab", ts, math.nan),
        make_payload("ab", ts, math.inf),
        make_payload("ab", ts, "1.5"),
        make_payload("ab", ts, "NaN"),
        make_payload("ab", ts, ""),
        make_payload("ab", ts, True),
        make_payload("ab", ts, {"symbol": None}),
        make_payload("ab", ts, [1], event_id=None),
        make_payload("ab", ts, event_id=7),
        make_payload("ab", ts, source_updated_at=1.0),
        make_payload("ab", ts, ingested_at=20260308),
        make_payload("ab", ts, ingested_at="2026-02-30T00:00:00"),
        make_payload("ab", ts, ingested_at="2026-03-08"),
        make_payload("ab", ts, ingested_at="2026-03-08T10:00:00\n"),
    ]


def _generate_polls(rng: random.Random) -> list[dict]:
    """Generate correlated random-walk prices, polled at or near five-minute boundaries."""
    rows = []
    prices = {symbol: 10.0 ** (n - 4) for n, symbol in enumerate(SYMBOLS)}
    for step in range((END - START) // timedelta(minutes=10)):
        trend = rng.gauss(0, 0.01)
        for symbol_idx, symbol in enumerate(SYMBOLS):
            if symbol_idx != 5:
                prices[symbol] *= math.exp(
                    trend * (symbol_idx % 3 != 2) + rng.gauss(0, 0.003)
                )
            for _ in range(
                rng.choice([1, 2, 3] if symbol_idx == 0 else [0, 0, 0, 1, 1])
            ):
                ts = (
                    START
                    + timedelta(minutes=10 * step)
                    + rng.choice(
                        [
                            timedelta(0),
                            timedelta(0),
                            MICROSECOND,
                            -MICROSECOND,
                            timedelta(seconds=20),
                        ]
                        + [timedelta(minutes=5)]
                    )
                )
                bad_prices = [None, 0.0, -1.0, math.nan, math.inf, prices[symbol] * 1e6]
                use_bad_price = symbol_idx in (0, 2, 8) and rng.random() < 0.1
                quote_ts = ts.replace(microsecond=0, second=0)
                rows.append(
                    event(
                        symbol,
                        ts,
                        rng.choice(bad_prices) if use_bad_price else prices[symbol],
                        change_24h_pct=rng.choice(
                            [None, 0.0, 1.5, -1.5, rng.gauss(0, 5)]
                        ),
                        source_updated_at=rng.choice(
                            [None, quote_ts, quote_ts.replace(hour=23, minute=0)]
                        ),
                    )
                )
    for row in rng.sample(rows, 30):
        row["event_id"] = rng.choice([row["event_id"].upper(), "foreign", ""])
    return rows + rng.sample(rows, 200)


def _text(row: dict, rng: random.Random) -> str:
    quote_ts = row["source_updated_at"]
    extra_fields = [
        {},
        {"origin": {"site": "north", "attempt": 2}, "tags": []},
        {"origin": {"site": 1, "attempt": 2.0}, "volume_24h_usd": "7", "Symbol": "x"},
        {
            "note": "\U0001f315}",
            "volume_24h_usd": 7,
            "origin": [],
            "tags": {},
            "a.b": None,
        },
        {"unparsed": "x", "": False},
    ]
    payload = (
        row
        | rng.choice(extra_fields)
        | {
            "ingested_at": row["ingested_at"].isoformat()
            + rng.choice(["", "Z", "+02:00"]),
            "source_updated_at": (
                int(quote_ts.replace(tzinfo=UTC).timestamp()) if quote_ts else 0
            ),
        }
    )
    text = json.dumps(
        payload, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )
    return rng.choice(["", "", " \r\n"]) + text + rng.choice(["", "", "\t\n"])


def _generate_snapshots(rng: random.Random) -> list[dict]:
    quotes = [
        None,
        {},
        3,
        [1],
        {"usd": "1"},
        {"usd": True},
        {"usd": 0, "last_updated_at": 0},
    ]
    quotes += [
        {"usd": 2.5, "usd_24h_change": -1, "last_updated_at": 1.0, "extra": {"a": 1}}
    ]
    quotes += [
        {"usd": 1e-7, "usd_24h_change": None, "last_updated_at": 1772951690},
        {"USD": 1},
    ]
    rows = []
    for producer_id in (1, 2, 3, 99):
        ts = (
            datetime(2026, 3, 8, 1, 50)
            if producer_id > 1
            else datetime(2026, 3, 8, 23, 50)
        )
        for _ in range(50):
            ts += timedelta(seconds=rng.choice([0, 0.5, 30, 60, 150, 150.000001, 300]))
            body = json.dumps({s: rng.choice(quotes) for s in rng.sample(SYMBOLS, 4)})
            bodies = [body] * 12 + [
                "",
                "[]",
                "{}",
                "null",
                body + "x",
                body[:-1],
                '{"a": NaN}',
            ]
            rows.append(
                {
                    "producer_id": producer_id,
                    "polled_at": ts,
                    "body": rng.choice(bodies),
                }
            )
    return rows + rows[:9]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    polls = _generate_polls(rng)
    delays = [
        timedelta(minutes=minutes) for minutes in (0, 0, 1, 5, 10, 55, 60, 600, -60)
    ]

    records = [
        (_text(row, rng), row["ingested_at"] + rng.choice(delays))
        for row in polls
        if row["ingested_at"] > datetime(2026, 3, 8)
    ]
    bad_values = [
        *malformed_payloads(END),
        None,
        b"\xff\xfe",
        b'{"symbol": "\xed\xa0\x80"}',
    ]
    records += [(value, END - timedelta(hours=n)) for n, value in enumerate(bad_values)]
    records += rng.sample(records, 80)
    records.sort(key=lambda record: record[1])
    keys = [None, b"\xff", b"", b"ab", b"ab", b"AB"]
    messages = [
        make_message(n * 1000, value, ts, rng.randrange(4))
        | {"msg_key": rng.choice(keys)}
        for n, (value, ts) in enumerate(records)
    ]

    bronze = [
        row
        | {
            "raw_payload": rng.choice(
                [_text(row, rng)] * 8
                + [
                    None,
                    rng.choice(malformed_payloads(END)),
                    _text(rng.choice(polls), rng),
                ]
            ),
            "loaded_at": rng.choice(
                [None, *(row["ingested_at"] + delay for delay in delays)]
            ),
        }
        for row in polls
        if rng.random() < 0.7
    ]
    lines = [_text(row, rng) for row in rng.sample(polls, 900)] + malformed_payloads(
        END
    ) * 2
    commits = [
        ("price-loader", 0, 400_000),
        ("price-loader", 1, 10**12),
        (
            "price-loader",
            2,
            next(m["msg_offset"] for m in messages[300:] if m["msg_partition"] == 2),
        ),
        ("Price-Loader", 3, 500_000),
        ("gone", 9, 5),
    ]
    return {
        "producer_configs": [
            {
                "producer_id": 1,
                "symbols": ",".join(SYMBOLS[:4] * 2),
                "poll_interval_seconds": None,
            },
            {
                "producer_id": 2,
                "symbols": ",".join(SYMBOLS[3:]),
                "poll_interval_seconds": 60,
            },
            {
                "producer_id": 3,
                "symbols": ",, ab,unlisted",
                "poll_interval_seconds": -5,
            },
            {"producer_id": 4, "symbols": "", "poll_interval_seconds": 2**31 - 1},
        ],
        "api_snapshots": _generate_snapshots(rng),
        "topic_messages": messages,
        "consumer_offsets": [
            {
                "consumer_group": group,
                "msg_partition": p,
                "next_offset": offset,
                "committed_at": END,
            }
            for group, p, offset in commits
        ],
        "archive_lines": [
            {"object_key": f"batch_{rng.randrange(3)}", "line": line} for line in lines
        ],
        "bronze_events": bronze,
        "silver_prices": [
            row | ({"change_24h_pct": math.nan} if rng.random() < 0.02 else {})
            for row in polls
            if row["price_usd"] is not None and rng.random() < 0.8
        ],
    }
