"""Vectorised NumPy and Arrow helpers for processing text batches within a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bytes of text a worker processes at once. Working memory is about twenty times this size.
SLICE_BYTES = 4 * 2**20

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def release_memory() -> None:
    """Release unused Arrow and NumPy memory so the allocators don't both stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_starts(*sorted_arrays: np.ndarray) -> np.ndarray:
    """Return the indices at which any of the equal-length arrays starts a new run of values."""
    is_run_start = np.zeros(len(sorted_arrays[0]), bool)
    is_run_start[:1] = True
    for values in sorted_arrays:
        is_run_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def spans_by_size(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield row ranges totalling at most ``max_size``; an oversized row gets its own range."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, end
        start = end
    release_memory()


def text_slices(
    batches: Iterable[pa.Array], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Split batches of non-null texts at row boundaries into slices of about ``max_bytes``."""
    for texts in batches:
        for start, end in spans_by_size(pc.binary_length(texts).to_numpy(), max_bytes):
            yield texts[start:end]


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the words of all texts in order, and the word count of each text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    counts = word_lists.value_lengths().to_numpy()
    non_empty = pc.binary_length(words).to_numpy() > 0
    counts = np.diff(lengths_to_offsets(non_empty)[lengths_to_offsets(counts)])
    return (
        words if non_empty.all() else words.filter(non_empty)
    ).dictionary_encode(), counts


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`split_words`, but return a 64-bit hash for each word."""
    words, counts = split_words(texts)
    distinct = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    return hashes[words.indices.to_numpy()], counts


def sequence_hash(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Combine one or more columns of 64-bit hashes into an order-sensitive hash per row."""
    combined = np.uint64(0)
    for column in columns:
        combined = (combined ^ column) * _ODD_MULTIPLIER
        combined ^= combined >> np.uint64(32)
    return combined


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from the raw bytes of ``values``, split at ``offsets``."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )
