"""Pairwise correlation of hourly returns within groups of symbols."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, expr, struct

from tickloom.analytics.returns import collect_return_series
from tickloom.operators.components import connected_components
from tickloom.operators.frames import checkpoint_frame
from tickloom.operators.watchlists import explode_watchlists

# Approximate number of symbols on each side of a correlation matrix tile.
TILE_SYMBOLS = 512

_PAIR_SCHEMA = (
    "symbol_a string, symbol_b string, common_hours bigint, correlation double"
)
_PAIR_COLUMNS = ["symbol_a", "symbol_b", "common_hours", "correlation"]
_CELLS_PER_STEP = 2_000_000
_PAIRS_PER_STEP = 256
# The screening estimate loses precision, so pairs within this margin of the threshold are also
# computed exactly.
_SCREEN_MARGIN = 0.01


def correlate_within_groups(
    members: DataFrame,
    series: DataFrame,
    min_hours: int,
    min_correlation: float = -1.0,
    tile_symbols: int = TILE_SYMBOLS,
) -> DataFrame:
    """Return the Pearson correlation, over their common hours, of symbols that share a group.

    ``members`` holds distinct rows of ``group`` and ``symbol``; ``series`` comes from
    :func:`tickloom.analytics.returns.collect_return_series`.

    Candidate pairs are never materialised as rows. Each group's series go to a task, which
    correlates them as a matrix and emits only qualifying pairs. A large group is hash-partitioned
    into slices, and each pair of slices forms a tile with its own task, so task input does not grow
    with group size.
    """
    large_groups = checkpoint_frame(
        members.groupBy("group")
        .agg(ceil(count("*") / tile_symbols).alias("slices"))
        .filter("slices > 1")
    )
    tiles = (
        members.join(large_groups.for_join(), "group", "left")
        .fillna({"slices": 1})
        .selectExpr(
            "group",
            "symbol",
            "pmod(xxhash64(symbol), slices) AS slice",
            "explode(sequence(0, slices - 1)) AS partner",
        )
        .join(series, "symbol")
    )
    return correlate_tiles(tiles, min_hours, min_correlation)


def correlate_tiles(
    tiles: DataFrame, min_hours: int, min_correlation: float
) -> DataFrame:
    """Correlate the series of each ``slice`` of a ``group`` with those of its ``partner`` slice."""
    tiles = tiles.selectExpr(
        "*", "least(slice, partner) low", "greatest(slice, partner) high"
    )

    def correlate(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        _, low_slice, high_slice = (part.as_py() for part in key)
        return _correlate_tile(tile, low_slice, high_slice, min_hours, min_correlation)

    return (
        tiles.groupBy("group", "low", "high")
        .applyInArrow(correlate, _PAIR_SCHEMA)
        .groupBy("symbol_a", "symbol_b", "common_hours")
        .agg(F.max("correlation").alias("correlation"))
    )


def correlate_pairs(
    pairs: DataFrame, series: DataFrame, min_hours: int, min_correlation: float
) -> DataFrame:
    """Correlate the given (``symbol_a``, ``symbol_b``) pairs; keep those meeting both thresholds."""

    def correlate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _PAIRS_PER_STEP):
                a, b = (batch[side][start : start + _PAIRS_PER_STEP] for side in "ab")
                _, matrix = series_matrix(
                    pa.Table.from_struct_array(pa.concat_arrays([a, b]))
                )
                x, y = matrix[: len(a)], matrix[len(a) :]
                has_min_hours = np.count_nonzero(~np.isnan(x + y), axis=1) >= min_hours
                symbols = (
                    side.field("symbol").filter(has_min_hours) for side in (a, b)
                )
                yield pa.record_batch(
                    [*symbols, *_pearson(x[has_min_hours], y[has_min_hours])],
                    _PAIR_COLUMNS,
                )

    def alias_series(side: str) -> DataFrame:
        return series.select(
            col("symbol").alias(f"symbol_{side}"), struct("*").alias(side)
        )

    paired_series = (
        pairs.join(alias_series("a"), "symbol_a")
        .join(alias_series("b"), "symbol_b")
        .select("a", "b")
    )
    correlations = paired_series.mapInArrow(correlate, _PAIR_SCHEMA)
    return correlations.filter(col("correlation").between(min_correlation, 1))


def series_matrix(series: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hours and a symbol-by-hour matrix of returns with NaN for gaps."""
    hours = series["hours"].combine_chunks()
    returns = series["returns"].combine_chunks()
    unique_hours, col_idx = np.unique(hours.flatten().to_numpy(), return_inverse=True)
    row_idx = np.repeat(np.arange(len(series)), hours.value_lengths().to_numpy())
    matrix = np.full((len(series), len(unique_hours)), np.nan)
    matrix[row_idx, col_idx] = returns.flatten().to_numpy(zero_copy_only=False)
    return unique_hours, matrix


def _correlate_tile(
    tile: pa.Table,
    low_slice: int,
    high_slice: int,
    min_hours: int,
    min_correlation: float,
) -> pa.Table:
    tile = tile.sort_by("symbol")
    _, matrix = series_matrix(tile)
    slice_ids = tile["slice"].to_numpy()
    left_idx = np.flatnonzero(slice_ids == low_slice)
    right_idx = np.flatnonzero(slice_ids == high_slice)
    is_candidate = _screen_candidate_pairs(
        matrix[left_idx], matrix[right_idx], min_hours, min_correlation
    )
    row_idx, col_idx = np.nonzero(
        np.triu(is_candidate, 1) if low_slice == high_slice else is_candidate
    )
    a_idx, b_idx = np.sort([left_idx[row_idx], right_idx[col_idx]], axis=0)

    common_hours = np.empty(len(a_idx), np.int64)
    correlation = np.empty(len(a_idx))
    chunk_size = max(1, _CELLS_PER_STEP // matrix.shape[1])
    for start in range(0, len(a_idx), chunk_size):
        chunk = slice(start, start + chunk_size)
        common_hours[chunk], correlation[chunk] = _pearson(
            matrix[a_idx[chunk]], matrix[b_idx[chunk]]
        )
    meets_threshold = correlation >= min_correlation
    return pa.table(
        {
            "symbol_a": tile["symbol"].take(a_idx[meets_threshold]),
            "symbol_b": tile["symbol"].take(b_idx[meets_threshold]),
            "common_hours": common_hours[meets_threshold],
            "correlation": correlation[meets_threshold],
        }
    )


def _screen_candidate_pairs(
    x: np.ndarray, y: np.ndarray, min_hours: int, min_correlation: float
) -> np.ndarray:
    """Return a mask of the ``x`` and ``y`` row pairs that may qualify, using matrix products."""
    has_x = 1.0 - np.isnan(x)
    has_y = 1.0 - np.isnan(y).T
    x, y = np.nan_to_num(x), np.nan_to_num(y).T
    common_hours = has_x @ has_y
    sum_x = x @ has_y
    sum_y = has_x @ y
    covariance = common_hours * (x @ y) - sum_x * sum_y
    variance_product = (common_hours * (x**2 @ has_y) - sum_x**2) * (
        common_hours * (has_x @ y**2) - sum_y**2
    )
    min_covariance = (min_correlation - _SCREEN_MARGIN) * np.sqrt(
        np.maximum(variance_product, 0)
    )
    return (common_hours >= min_hours) & (
        (covariance >= min_covariance) | (min_correlation <= -1)
    )


def _pearson(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return row-wise overlap counts and Pearson correlations over pairwise-complete values.

    The correlation is NaN if either row is constant over the overlap.
    """
    overlap = ~np.isnan(x) & ~np.isnan(y)

    def subtract_mean(values: np.ndarray) -> np.ndarray:
        # Subtract the row maximum first so that constant rows give exact zeros.
        shifted = values - np.max(
            values, axis=1, where=overlap, initial=-np.inf, keepdims=True
        )
        return np.where(
            overlap, shifted - np.mean(shifted, axis=1, where=overlap, keepdims=True), 0
        )

    x, y = subtract_mean(x), subtract_mean(y)
    with np.errstate(invalid="ignore"):
        correlation = (x * y).sum(axis=1) / np.sqrt(
            (x * x).sum(axis=1) * (y * y).sum(axis=1)
        )
    return overlap.sum(axis=1), np.clip(correlation, -1, 1)


def watchlist_correlations(
    returns: DataFrame,
    configs: DataFrame,
    min_hours: int = 24,
    min_correlation: float = -1.0,
) -> DataFrame:
    """Correlate each pair of symbols on the same producer's watchlist."""
    distinct_watchlists = configs.groupBy("symbols").agg(
        F.min("producer_id").alias("producer_id")
    )
    members = explode_watchlists(distinct_watchlists).withColumnRenamed(
        "producer_id", "group"
    )
    series = checkpoint_frame(collect_return_series(returns, min_hours)).for_join()
    return correlate_within_groups(members, series, min_hours, min_correlation)


def comovement_groups(symbols: DataFrame, pairs: DataFrame) -> DataFrame:
    """Group ``symbols`` into connected components of ``pairs``, labelled by their minimum symbol."""
    edges = pairs.select("symbol_a", "symbol_b")
    components = connected_components(edges).toDF("symbol", "group_symbol")
    group_sizes = components.groupBy("group_symbol").agg(
        expr("count(*) + 1 AS group_size")
    )
    return (
        symbols.select("symbol")
        .distinct()
        .join(components, "symbol", "left")
        .withColumn("group_symbol", coalesce("group_symbol", "symbol"))
        .join(checkpoint_frame(group_sizes).for_join(), "group_symbol", "left")
        .selectExpr("symbol", "group_symbol", "coalesce(group_size, 1) AS group_size")
    )
