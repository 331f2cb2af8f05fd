import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    reference_token_ids,
    write_documents,
)
from tickloom.llm import files, queries
from tickloom.llm.records import (
    fetch_records,
    frame,
    read_index,
    read_records,
    parse_record,
    write_records,
)


def in_order(rows):
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    )
    start = 0
    for (doc_id, _), ids in zip(
        sorted_rows, reference_token_ids(text for _, text in sorted_rows), strict=True
    ):
        yield doc_id, start, len(ids) + 1, np.array([*ids, 2], "<u4").tobytes()
        start += len(ids) + 1


def test_sequential_indexed_and_shuffled_reads_return_same_records(spark, tmp_path):
    rows = [*EDGE_CASE_DOCS, *((n, f"text {n}") for n in range(60, 10, -1))]
    path = tmp_path / "a b"
    write_records(documents(spark, rows, "ids", "start"), str(path), end_id=2, shards=4)
    expected = list(in_order(rows))

    scanned_doc_ids = []
    for file_name in sorted(
        {row.file for row in read_index(spark, str(path)).collect()}
    ):
        data = (path / "data" / file_name).read_bytes()
        while data:
            record_size = struct.unpack_from("<Q", data)[0] + 16
            scanned_doc_ids.append(parse_record(data[:record_size])[0])
            data = data[record_size:]
    assert scanned_doc_ids == [row[0] for row in expected]

    # Simulate a partially written file left by a lost executor.
    (path / "data/tokens-000001-lost.rec").write_bytes(b"half a record")
    assert [tuple(row) for row in read_records(spark, str(path)).collect()] == expected
    shuffled = [
        tuple(row) for row in read_records(spark, str(path), shuffle_seed=1).collect()
    ]
    assert shuffled != expected == sorted(shuffled, key=lambda row: row[1])


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCS, []], ids=["odd", "empty"])
def test_query_returns_record_metadata_and_checksums(spark, tmp_path, rows):
    actual = queries.token_records(spark, write_documents(tmp_path, rows)).collect()
    assert [tuple(row) for row in actual] == [
        (*r[:3], zlib.crc32(r[3])) for r in in_order(rows)
    ]


@pytest.mark.parametrize("ids", [[0, 65535], [1, 65536]])
def test_detects_truncated_and_corrupted_records(ids):
    record = frame(-5, np.array(ids))
    doc_id, parsed_ids = parse_record(record)
    assert (doc_id, parsed_ids.tolist()) == (-5, ids)
    for pos in range(len(record)):
        for corrupted in (
            record[:pos],
            record[:pos] + bytes([record[pos] ^ 4]) + record[pos + 1 :],
        ):
            with pytest.raises(ValueError, match="damaged"):
                parse_record(corrupted)


def test_fetch_opens_each_file_once_and_coalesces_adjacent_reads(monkeypatch):
    doc_ids = {"a": range(5), "b": range(10, 15)}
    record_size = len(frame(0, np.array([0])))
    io_calls = []

    class SpyReader(pa.BufferReader):
        def read_at(self, length, offset):
            io_calls.append((offset // record_size, length // record_size))
            return super().read_at(length, offset)

    def fake_open_file(uri):
        io_calls.append(uri)
        return SpyReader(b"".join(frame(n, np.array([n])) for n in doc_ids[uri[-1]]))

    monkeypatch.setattr(files, "open_file", fake_open_file)
    offsets = record_size * np.array([4, 1, 1, 0, 2, 2])
    entries = pa.record_batch(
        {"file": list("abaaba"), "offset": offsets, "size": [record_size] * 6}
    )
    actual = [(doc_id, ids.tolist()) for doc_id, ids in fetch_records("data", entries)]
    assert actual == [(n, [n]) for n in (4, 11, 1, 0, 12, 2)]
    assert io_calls == ["data/a", (0, 3), (4, 1), "data/b", (1, 2)]
