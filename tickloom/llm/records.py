"""Token ids stored as length-delimited record files, with a separate offset index.

Each record is framed as follows, with all integers little-endian::

    uint64 length | uint32 masked CRC-32 of length | payload | uint32 masked CRC-32 of payload

The payload is ``int64 doc_id | uint8 has_id | uint8 bytes per token | ids``. A checksum is masked
by rotating it right by 15 bits and adding a constant, so that it stays reliable for data that
contains embedded checksums.

The output directory contains ``data/*.rec`` and the Parquet table ``index``. Only files referenced
by the index belong to the output, and Spark commits the index after all of them are complete.
"""

import struct
import zlib
from collections.abc import Iterator
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.types import StructType

from tickloom.llm import files
from tickloom.llm.arrays import SLICE_BYTES, spans_by_size
from tickloom.llm.columns import text_or_empty
from tickloom.llm.tokens import library_encoder, distribute_tokenizer
from tickloom.operators.frames import create_small_df
from tickloom.sources.location import Location

_HEADER_FORMAT = "<q?B"
_MASK_DELTA = 0xA282EAD8

_INDEX_SCHEMA = "doc_id long, shard int, file string, offset long, size long, before long, n_tokens long"
_RECORD_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write_records(
    docs: DataFrame,
    path: str,
    *,
    end_id: int,
    tokenizer: str | None = None,
    shards: int | None = None,
) -> None:
    """Tokenize each text, append ``end_id``, and write it as a record in the new directory ``path``.

    Records are sorted by ``doc_id`` within and across files. At most ``shards`` files are written;
    by default Spark sizes them like any other shuffle partitions.

    A null or empty text yields a record containing only ``end_id``, and long texts are not split.
    Null ids sort first. Rows with the same id are ordered by text, and duplicate rows are all
    written. Empty input produces an empty index. Other columns are ignored.
    """
    spark = docs.sparkSession
    data_dir = Location(spark, path) / "data"
    data_dir.create_folder()
    folder = data_dir.uri()
    get_encoder = distribute_tokenizer(spark, tokenizer, library_encoder)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start, end in spans_by_size(
                pc.binary_length(batch["text"]), SLICE_BYTES
            ):
                yield batch["doc_id"][start:end], *get_encoder()(
                    batch["text"][start:end], end_id
                )

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_id = TaskContext.get().partitionId()
        file_name = files.unique_file_name(f"tokens-{shard_id:06d}", ".rec")
        tokens_written = 0
        with files.create(f"{folder}/{file_name}") as out:
            for doc_ids, ids, offsets in encode_batches(batches):
                records = list(
                    map(frame, doc_ids.to_pylist(), np.split(ids, offsets[1:-1]))
                )
                sizes = np.array([len(record) for record in records])
                entries = {
                    "doc_id": doc_ids,
                    "shard": np.full(len(records), shard_id, np.int32),
                    "file": pa.repeat(file_name, len(records)),
                    "offset": out.tell() + np.cumsum(sizes) - sizes,
                    "size": sizes,
                    "before": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                }
                out.write(b"".join(records))
                tokens_written += len(ids)
                yield pa.record_batch(entries)

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    partitioned = texts.repartitionByRange(*([shards] if shards else []), "doc_id")
    index = partitioned.sortWithinPartitions("doc_id", "text").mapInArrow(
        write_shard, _INDEX_SCHEMA
    )
    index.write.parquet(f"{path}/index")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Return each record's ``doc_id``, ``file``, ``offset``, ``size``, ``n_tokens`` and ``start``.

    ``start`` is the global token offset: the total number of tokens in all preceding records.
    """
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")
    totals = sorted(index.groupBy("shard").sum("n_tokens").collect())
    ends = accumulate(total for _, total in totals)
    starts = [
        (shard_id, end - total)
        for (shard_id, total), end in zip(totals, ends, strict=True)
    ]
    shard_offsets = create_small_df(
        spark, starts, StructType.fromDDL("shard int, first long")
    )
    return index.join(shard_offsets, "shard").selectExpr(
        "doc_id", "file", "offset", "size", "n_tokens", "first + before AS start"
    )


def read_records(
    spark: SparkSession, path: str, *, shuffle_seed: int | None = None
) -> DataFrame:
    """Read all indexed records as ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``ids`` contains little-endian 32-bit integers. With ``shuffle_seed``, rows are returned in a
    reproducible random order; only the index is shuffled. Corrupt records raise ``ValueError``.
    """
    data_dir = Location(spark, path) / "data"
    folder = data_dir.uri()
    n_partitions = len(data_dir.names()) or 1
    sort_key = (
        col("start") if shuffle_seed is None else xxhash64("start", lit(shuffle_seed))
    )
    index = (
        read_index(spark, path)
        .repartitionByRange(n_partitions, sort_key)
        .sortWithinPartitions(sort_key)
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in spans_by_size(batch["size"].to_numpy(), SLICE_BYTES):
                doc_ids, ids = zip(
                    *fetch_records(folder, batch[start:end]), strict=True
                )
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(doc_ids, pa.int64()),
                        "start": batch["start"][start:end],
                        "n_tokens": [len(tokens) for tokens in ids],
                        "ids": [tokens.astype("<u4").tobytes() for tokens in ids],
                    }
                )

    return index.select("file", "offset", "size", "start").mapInArrow(
        read_partition, _RECORD_SCHEMA
    )


def fetch_records(
    folder: str, entries: pa.RecordBatch
) -> list[tuple[int | None, np.ndarray]]:
    """Return the records referenced by the index ``entries``, in the same order.

    Every read from an object store is a separate request, so each file is opened once and adjacent
    records are coalesced into a single range read.
    """
    columns = (entries[name].to_pylist() for name in ("file", "offset", "size"))
    locations = list(zip(*columns, strict=True))
    records = {}
    for file_name, file_entries in groupby(sorted(locations), itemgetter(0)):
        spans = np.array([(offset, offset + size) for _, offset, size in file_entries])
        gaps = np.flatnonzero(spans[1:, 0] != spans[:-1, 1]) + 1
        with files.open_file(f"{folder}/{file_name}") as source:
            for adjacent_spans in np.split(spans, gaps):
                read_start, read_end = int(adjacent_spans[0, 0]), int(
                    adjacent_spans[-1, 1]
                )
                data = source.read_at(read_end - read_start, read_start)
                for start, end in adjacent_spans.tolist():
                    records[file_name, start] = parse_record(
                        data[start - read_start : end - read_start]
                    )
    return [records[file_name, offset] for file_name, offset, _ in locations]


def frame(doc_id: int | None, ids: np.ndarray) -> bytes:
    """Serialize a document as a record, using two bytes per token id if all ids fit."""
    width = 2 if ids.max(initial=0) < 2**16 else 4
    payload = struct.pack(_HEADER_FORMAT, doc_id or 0, doc_id is not None, width)
    payload += ids.astype(f"<u{width}").tobytes()
    length = len(payload).to_bytes(8, "little")
    return b"".join((length, _masked_crc(length), payload, _masked_crc(payload)))


def parse_record(record: bytes) -> tuple[int | None, np.ndarray]:
    """Validate a record's length and checksums, and return its ``doc_id`` and token ids."""
    length = record[:8]
    length_crc = record[8:12]
    payload = record[12:-4]
    payload_crc = record[-4:]
    if length_crc != _masked_crc(length):
        raise ValueError("damaged record: its length fails the checksum")
    if int.from_bytes(length, "little") != len(payload):
        raise ValueError("damaged record: it is not as long as it says")
    if payload_crc != _masked_crc(payload):
        raise ValueError("damaged record: its payload fails the checksum")
    doc_id, has_id, width = struct.unpack_from(_HEADER_FORMAT, payload)
    ids = np.frombuffer(payload, f"<u{width}", offset=struct.calcsize(_HEADER_FORMAT))
    return doc_id if has_id else None, ids


def _masked_crc(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return (((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF).to_bytes(4, "little")
