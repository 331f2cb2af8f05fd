"""N-gram statistics tables stored as sharded, sorted hash arrays.

Each shard is one file containing the sorted 64-bit hashes of its n-grams and their exact
statistics, using about seven bytes per n-gram:

* The start offset of each hash prefix, so the leading bits are not stored per entry.
* The next 32 bits of each hash, and its remaining low bits.
* One byte per n-gram with its bit-packed statistics, or 0 if they overflow.
* The indices of the overflow entries, and their statistics in the smallest unsigned type that fits.

Workers memory-map the files and use binary search, so all workers on a machine share one copy in
the page cache and only the accessed pages are loaded.

Shards form a square grid keyed by an n-gram's last two words. This limits skew: n-grams with a very
frequent word in either position are spread over a whole row or column.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from tickloom.llm import files
from tickloom.llm.arrays import lengths_to_offsets, run_starts, sequence_hash

# Operating systems limit the number of memory mappings per process.
_MAX_MAPPED_SHARDS = 4096


@dataclass(frozen=True)
class Shard:
    """Shard metadata: file name, n-gram count and section sizes.

    ``large`` counts the entries whose statistics overflow one byte and are stored as ``dtype``.
    """

    file: str
    entries: int
    prefix_bits: int
    large: int
    dtype: str

    def layout(self, n_stats: int) -> list[tuple[str, np.dtype, int]]:
        """Return the name, dtype and length of each file section, widest first for alignment."""
        sections = [
            ("starts", np.dtype("<u4"), 2**self.prefix_bits + 1),
            ("middles", np.dtype("<u4"), self.entries),
            (
                "lows",
                np.dtype("<u2" if self.prefix_bits >= 16 else "<u4"),
                self.entries,
            ),
            ("small", np.dtype("u1"), self.entries),
            ("large", np.dtype("<u4"), self.large),
            ("values", np.dtype(self.dtype), self.large * n_stats),
        ]
        return sorted(sections, key=lambda section: -section[1].itemsize)


def get_grid_row(words: Sequence[np.ndarray], side: int) -> np.ndarray:
    """Return each n-gram's grid row from its second-to-last word, or a unigram's only word."""
    return (words[-2:][0] >> 32) * side >> 32


def get_shard_index(words: Sequence[np.ndarray], side: int) -> np.ndarray:
    """Return each n-gram's shard index, given one column of word hashes per position."""
    return get_grid_row(words, side) * side + ((words[-1] & 0xFFFFFFFF) * side >> 32)


def distinct_ngrams(words: Sequence[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Dictionary-encode n-grams, returning each row's code and the words for each code."""
    codes, keys = pd.factorize(sequence_hash(words))
    row_indices = np.empty(len(keys), np.int64)
    row_indices[codes] = np.arange(len(codes))
    return codes, [column[row_indices] for column in words]


def write_shard(
    folder: str, stem: str, words: Sequence[np.ndarray], values: np.ndarray
) -> Shard:
    """Write distinct n-grams and their ``values`` (one row per statistic) to a shard file."""
    keys = sequence_hash(words)
    order = np.argsort(keys)
    dtype = np.min_scalar_type(values.max()).newbyteorder("<")
    keys = keys[order]
    values = values.astype(dtype).take(order, axis=1)
    # Target at least 16 hashes per prefix, unless saving two bytes per hash justifies a longer one.
    prefix_bits = max(len(keys).bit_length() - 5, 16 if len(keys) > 2**17 else 1)
    prefixes, middles = _split_keys(keys, prefix_bits)

    shifts, max_value = _bit_fields(len(values))
    packed = np.bitwise_or.reduce(values.astype(np.uint8) << shifts) * (
        values <= max_value
    ).all(axis=0)
    overflow = np.flatnonzero(packed == 0)
    sections = {
        "starts": lengths_to_offsets(np.bincount(prefixes, minlength=2**prefix_bits)),
        "middles": middles,
        "lows": keys,
        "small": packed,
        "large": overflow,
        "values": values.take(overflow, axis=1),
    }
    shard = Shard(
        files.unique_file_name(stem, ".bin"),
        len(keys),
        prefix_bits,
        len(overflow),
        dtype.str,
    )
    with files.create(f"{folder}/{shard.file}") as out:
        for name, section_dtype, _ in shard.layout(len(values)):
            out.write(sections[name].astype(section_dtype).tobytes())
    return shard


def _split_keys(keys: np.ndarray, prefix_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the prefix of each key, and the 32 bits that follow it."""
    return (keys >> 64 - prefix_bits).view(np.int64), (keys >> 32 - prefix_bits).astype(
        np.uint32
    )


def _bit_fields(n_stats: int) -> tuple[np.ndarray, int]:
    """Return each statistic's bit offset, as a column vector, and the maximum value of a field."""
    bits = 8 // n_stats
    return bits * np.arange(n_stats, dtype=np.uint8)[:, None], 2**bits - 1


class _MappedShard:
    """Array views over the sections of a memory-mapped shard file."""

    def __init__(self, folder: str, shard: Shard, n_stats: int) -> None:
        with pa.memory_map(f"{folder}/{shard.file}") as mapped_file:
            data = mapped_file.read_buffer()
        self._prefix_bits = shard.prefix_bits
        self._fields = _bit_fields(n_stats)
        self._parts, offset = {}, 0
        for name, dtype, length in shard.layout(n_stats):
            self._parts[name] = np.frombuffer(data, dtype, length, offset)
            offset += dtype.itemsize * length

    def lookup(self, keys: np.ndarray, out: np.ndarray) -> None:
        """Fill ``out`` with one row per statistic and one column per key."""
        (shifts, mask), (positions, hits) = self._fields, self._search(keys)
        packed = self._parts["small"].take(positions) * hits
        out[:] = packed >> shifts & mask
        overflow = np.flatnonzero(hits & (packed == 0))
        columns = self._parts["large"].searchsorted(
            positions[overflow].astype(np.uint32)
        )
        for row, values in zip(
            out, self._parts["values"].reshape(len(out), -1), strict=True
        ):
            row[overflow] = values.take(columns)

    def _search(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Binary-search each key's prefix range, returning the final positions and a hit mask."""
        starts, middles, lows = (
            self._parts[name] for name in ("starts", "middles", "lows")
        )
        (prefixes, key_middles), key_lows = _split_keys(
            keys, self._prefix_bits
        ), keys.astype(lows.dtype)
        first = starts.take(prefixes)
        last = starts[1:].take(prefixes).astype(np.int64) - 1
        positions = np.minimum(first, last)
        for power in reversed(range(int((last - positions).max()).bit_length())):
            probes = np.minimum(positions + 2**power, last)
            positions = np.maximum(
                positions, probes * (middles.take(probes) <= key_middles)
            )
        while True:
            is_candidate = (
                (first <= positions)
                & (positions <= last)
                & (middles.take(positions) == key_middles)
            )
            hits = is_candidate & (lows.take(positions) == key_lows)
            if np.array_equal(is_candidate, hits):
                return positions, hits
            # The search ends on the last of the hashes that differ only in low bits, so scan back.
            positions -= is_candidate & ~hits


class MappedTable:
    """An n-gram lookup table backed by memory-mapped ``shards`` in a mounted ``folder``."""

    def __init__(
        self, folder: str, shards: dict[int, Shard], side: int, n_stats: int
    ) -> None:
        self._folder = folder
        self._shards = shards
        self._side = side
        self._statistics, self._mapped = n_stats, {}

    def lookup(self, words: Sequence[np.ndarray]) -> np.ndarray:
        """Return one row per statistic and one column per n-gram, with zeros for unknown n-grams."""
        keys = sequence_hash(words)
        shard_ids = get_shard_index(words, self._side)
        # Searching in sorted order improves page locality and makes duplicate keys adjacent.
        # Sorting with the row index packed into the low bits is faster than an argsort.
        shard_bits = (self._side**2).bit_length()
        index_bits = len(keys).bit_length()
        sort_keys = (
            (shard_ids << 64 - shard_bits | keys >> shard_bits)
            >> index_bits
            << index_bits
        )
        sort_keys |= np.arange(len(keys), dtype=np.uint64)
        sort_keys.sort()
        order = (sort_keys & 2**index_bits - 1).view(np.int64)
        keys = keys.take(order)
        shard_ids = sort_keys >> 64 - shard_bits
        starts = run_starts(keys, shard_ids)
        codes = np.empty_like(order)
        codes[order] = np.repeat(
            np.arange(len(starts)), np.diff(starts, append=len(keys))
        )
        keys = keys.take(starts)
        shard_ids = shard_ids.take(starts)

        stats = np.zeros((self._statistics, len(keys)))
        for start, end in pairwise([*run_starts(shard_ids), len(keys)]):
            if (shard_id := int(shard_ids[start])) in self._shards:
                self._map(shard_id).lookup(keys[start:end], stats[:, start:end])
        return stats.take(codes, axis=1)

    def _map(self, shard_id: int) -> _MappedShard:
        if shard_id not in self._mapped:
            if len(self._mapped) >= _MAX_MAPPED_SHARDS:
                self._mapped.popitem()
            shard = self._shards[shard_id]
            self._mapped[shard_id] = _MappedShard(self._folder, shard, self._statistics)
        return self._mapped[shard_id]
