"""Batch serialization of small records to reduce shuffle overhead.

Records are stored as columns of unsigned 64-bit integers. Records in a batch that share a routing
key are packed into one ``array<binary>`` payload, which amortizes Spark's per-row overhead.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from tickloom.llm.arrays import binary_array, list_array, lengths_to_offsets


def serialize_by_route(
    routing_keys: np.ndarray, columns: Sequence[np.ndarray], *, compressed: bool = False
) -> tuple[np.ndarray, pa.ListArray]:
    """Return the distinct ``routing_keys`` and one payload of serialized records per key.

    Set ``compressed`` for columns with repeated or small values. It compresses them better than
    the shuffle codec alone.
    """
    codes, unique_keys = pd.factorize(routing_keys.astype(np.int64))
    columns = [column.astype(np.uint64, copy=False) for column in columns]
    # Within each key, sort by the first column's high bits to improve compression.
    order = np.argsort(codes.astype(np.uint64) << 32 | columns[0] >> 32)
    offsets = lengths_to_offsets(np.bincount(codes))
    chunks = pa.concat_arrays(
        [binary_array(column[order], offsets) for column in columns]
    )
    if compressed:
        compress = zstandard.ZstdCompressor(level=3).compress
        chunks = pa.array(map(compress, chunks.to_pylist()), pa.binary())
    chunks_by_key = chunks.take(
        np.arange(len(chunks)).reshape(len(columns), -1).T.ravel()
    )
    return unique_keys, list_array(
        chunks_by_key, np.arange(len(offsets)) * len(columns)
    )


def deserialize_columns(
    payloads: pa.Array | pa.ChunkedArray, n_columns: int, *, compressed: bool = False
) -> list[np.ndarray]:
    """Deserialize and concatenate all ``payloads`` into ``n_columns`` column arrays."""
    decode = zstandard.ZstdDecompressor().decompress if compressed else bytes
    columns = (
        pc.list_element(payloads, index).to_pylist() for index in range(n_columns)
    )
    return [
        np.frombuffer(b"".join(map(decode, chunks)), np.uint64) for chunks in columns
    ]
