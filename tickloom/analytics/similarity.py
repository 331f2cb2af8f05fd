"""Similarity search for highly correlated symbols using locality-sensitive hashing (LSH).

Densely sampled symbols are hashed per time window with random hyperplanes (Charikar, 2002). Windows
are hashed independently, so correlated symbols collide even if their histories mostly don't
overlap. Most hash tables use clipped returns, so that an outlier in only one symbol doesn't prevent
a collision. The rest use unclipped returns to find pairs correlated through a single shared shock.

Each window produces the same number of fixed-size rows, regardless of symbol count or history
length. Symbols in the same bucket become a candidate pair only if the bit sketches of their windows
are similar. The exact correlation is then computed once per distinct pair.

Hashing cannot match a symbol polled two hours a day with one polled all day, because their windows
share too few observations. A symbol with such a period anywhere in its history is treated as sparse
and is correlated exactly with all other symbols, in matrix tiles of bounded size.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from tickloom.analytics.correlation import (
    TILE_SYMBOLS,
    correlate_pairs,
    correlate_tiles,
)
from tickloom.analytics.returns import collect_return_series
from tickloom.operators.frames import checkpoint_frame

# Each hour of a window maps to one bit of a long. The four window grids start at different offsets.
_WINDOW_HOURS = 64
_GRID_OFFSETS = (0, 16, 32, 48)
_CLIPPED_TABLES = 8
_PLAIN_TABLES = 4
_BITS_PER_TABLE = 10
_CLIP_AT_MEDIANS = 4

# A symbol is dense if every return belongs to a non-constant run of this length within 24 hours.
# Such a run always fits in one window of at least one grid, so every return gets hashed.
_RUN_LENGTH = 12

# About 14% of sketch bits differ at a correlation of 0.9, versus 50% for uncorrelated series.
_MAX_DIRECTION_MISMATCH = 0.28
_MAX_SKETCH_MISMATCH = 0.2

_MEMBER_SCHEMA = (
    "symbol string, bucket bigint, moved bigint, rose bigint, sketch bigint"
)


def similar_symbols(
    returns: DataFrame, min_hours: int = 48, min_correlation: float = 0.9
) -> DataFrame:
    """Find pairs with a return correlation of at least ``min_correlation`` over ``min_hours`` hours.

    The returned correlations are exact. The LSH parameters are tuned for correlations of 0.9 and
    above, and a few pairs of dense symbols may be missed.
    """
    series = checkpoint_frame(
        collect_return_series(returns, min_hours).withColumn("dense", _is_dense())
    )
    is_dense = col("dense")
    candidates = find_candidate_pairs(
        checkpoint_frame(assign_lsh_buckets(series.rows.filter(is_dense))).rows
    )
    dense_pairs = correlate_pairs(
        candidates, series.for_join(), min_hours, min_correlation
    )

    sparse_count = series.rows.filter(~is_dense).count()
    if not sparse_count:
        return dense_pairs
    # Assign sparse symbols to the first slices and only build tiles that include a sparse slice.
    sparse_slices, dense_slices = (
        math.ceil(n / TILE_SYMBOLS) for n in (sparse_count, series.count - sparse_count)
    )
    tiles = series.rows.selectExpr(
        *series.rows.columns,
        "'all' AS group",
        f"IF(dense, {sparse_slices}, 0) + pmod(hash(symbol), IF(dense, {dense_slices}, {sparse_slices})) AS slice",
        f"explode(sequence(0, IF(dense, {sparse_slices}, {sparse_slices + dense_slices}) - 1)) AS partner",
    )
    return dense_pairs.unionByName(correlate_tiles(tiles, min_hours, min_correlation))


def assign_lsh_buckets(series: DataFrame) -> DataFrame:
    """Return one row per window and hash table, with its LSH ``bucket`` and three bit sketches.

    ``moved`` flags the hours whose return differs from the median, ``rose`` flags those above the
    median, and ``sketch`` holds the sign bits of 64 additional random projections.
    """

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in _GRID_OFFSETS:
                yield from _hash_grid(batch, offset)

    return series.mapInArrow(hash_batches, _MEMBER_SCHEMA)


def find_candidate_pairs(bucket_members: DataFrame) -> DataFrame:
    """Return distinct same-bucket pairs with a small direction or sketch Hamming distance."""
    both_moved_mask = "x.moved & y.moved"
    direction_mismatch = expr(
        f"try_divide(bit_count((x.rose ^ y.rose) & {both_moved_mask}), bit_count({both_moved_mask}))"
    )
    sketch_mismatch = expr(f"bit_count(x.sketch ^ y.sketch) / {_WINDOW_HOURS}")
    return (
        bucket_members.alias("x")
        .join(bucket_members.hint("merge").alias("y"), "bucket")
        .filter("x.symbol < y.symbol")
        .filter(
            (direction_mismatch <= _MAX_DIRECTION_MISMATCH)
            | (sketch_mismatch <= _MAX_SKETCH_MISMATCH)
        )
        .selectExpr("x.symbol AS symbol_a", "y.symbol AS symbol_b")
        .distinct()
    )


def _is_dense() -> Column:
    """Check whether a series is fully covered by non-constant runs that each fit in 24 hours."""
    run = f"slice(returns, n + 1, {_RUN_LENGTH})"
    fits_in_day = f"get(hours, n + {_RUN_LENGTH - 1}) - hours[n] < 24"
    has_variation = f"array_min({run}) < array_max({run})"
    extend_coverage = f"(covered, n) -> IF(n <= covered AND {fits_in_day} AND {has_variation}, n + {_RUN_LENGTH}, covered)"
    return expr(
        f"aggregate(sequence(0, size(hours) - 1), 0, {extend_coverage}) = size(hours)"
    )


def _hash_grid(series: pa.RecordBatch, offset: int) -> Iterator[pa.RecordBatch]:
    row_indices, window_ids, matrix = _split_into_windows(series, offset)
    centred = np.nan_to_num(matrix - np.nanmedian(matrix, axis=1, keepdims=True))
    # Skip sparse or constant windows. For a dense symbol, another grid covers their returns.
    is_informative = (
        np.count_nonzero(~np.isnan(matrix), axis=1) >= _RUN_LENGTH
    ) & centred.any(axis=1)
    if not is_informative.any():
        return
    row_indices = row_indices[is_informative]
    window_ids = window_ids[is_informative]
    unclipped = centred[is_informative]
    magnitudes = np.where(unclipped == 0, np.nan, np.abs(unclipped))
    clip_limit = _CLIP_AT_MEDIANS * np.nanmedian(magnitudes, axis=1, keepdims=True)
    rng = np.random.default_rng(offset)

    def compute_simhash(values: np.ndarray, num_bits: int) -> np.ndarray:
        hyperplanes, _ = np.linalg.qr(rng.standard_normal((_WINDOW_HOURS, num_bits)))
        return _pack_bits(values @ hyperplanes > 0)

    sketches = [
        _pack_bits(unclipped != 0),
        _pack_bits(unclipped > 0),
        compute_simhash(unclipped, _WINDOW_HOURS),
    ]
    symbols = series["symbol"].take(row_indices)
    table_inputs = [np.clip(unclipped, -clip_limit, clip_limit)] * _CLIPPED_TABLES + [
        unclipped
    ] * _PLAIN_TABLES
    for table_index, values in enumerate(table_inputs):
        bucket_prefix = (window_ids * _WINDOW_HOURS + offset) * len(
            table_inputs
        ) + table_index
        buckets = bucket_prefix << _BITS_PER_TABLE | compute_simhash(
            values, _BITS_PER_TABLE
        )
        column_names = ["symbol", "bucket", "moved", "rose", "sketch"]
        yield pa.record_batch([symbols, buckets, *sketches], column_names)


def _split_into_windows(
    series: pa.RecordBatch, offset: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the source row index, ID and returns of each non-empty window, with NaN for gaps."""
    row_indices = series["hours"].value_parent_indices().to_numpy()
    window_ids, column_indices = np.divmod(
        series["hours"].flatten().to_numpy() - offset, _WINDOW_HOURS
    )
    is_window_start = np.append(
        True, (np.diff(row_indices) != 0) | (np.diff(window_ids) != 0)
    )
    matrix = np.full((is_window_start.sum(), _WINDOW_HOURS), np.nan)
    matrix[np.cumsum(is_window_start) - 1, column_indices] = (
        series["returns"].flatten().to_numpy(False)
    )
    return row_indices[is_window_start], window_ids[is_window_start], matrix


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    return flags @ (1 << np.arange(flags.shape[1]))
