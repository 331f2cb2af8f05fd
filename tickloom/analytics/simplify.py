"""Price series downsampling with the Ramer-Douglas-Peucker algorithm."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, max_by, min_by, sequence

from tickloom.analytics.series import select_price_points
from tickloom.defaults import TIME_BLOCK
from tickloom.functions.clock import (
    MICROSECOND,
    calendar_date,
    epoch_micros,
    slot_start,
)
from tickloom.functions.numbers import floor_div
from tickloom.operators.frames import (
    MaterializedFrame,
    checkpoint_frame,
    checkpoint_to_parquet,
    union_all,
)
from tickloom.operators.groups import MAX_ROWS_IN_ARRAY, HotKeys

_DAY_KEYS = ["symbol", "day"]
# A segment is the part of a series between two retained points, (t0, p0) and (t1, p1).
_SEGMENT_KEYS = ["symbol", "t0", "p0", "t1", "p1"]


def simplify_lines(
    silver: DataFrame,
    tolerance: float = 0.01,
    max_points_in_task: int = MAX_ROWS_IN_ARRAY,
) -> DataFrame:
    """Downsample prices per symbol and day, keeping the relative error within ``tolerance``.

    Segments of up to ``max_points_in_task`` points are simplified in a single task. Larger ones are
    first split at their maximum-error point, using distributed aggregations, until they fit.
    Both paths produce the same splits, so the limit doesn't affect the result.
    """
    day = calendar_date("ingested_at").alias("day")
    points = select_price_points(silver).select(
        "symbol", day, epoch_micros("ingested_at").alias("at"), "price_usd"
    )
    hot_keys = HotKeys.of(silver.select("symbol", day), _DAY_KEYS, max_points_in_task)
    simplified = _simplify_in_tasks(hot_keys.without(points), _DAY_KEYS, tolerance)
    if hot_keys:
        simplified = union_all(
            simplified,
            _simplify_distributed(hot_keys.only(points), tolerance, max_points_in_task),
        )
    return simplified.select(
        "symbol", slot_start("at", MICROSECOND).alias("ingested_at"), "price_usd"
    )


def _simplify_in_tasks(
    points: DataFrame, keys: list[str], tolerance: float
) -> DataFrame:
    def simplify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_simplify_segments(batch, tolerance) for batch in batches)

    return (
        points.groupBy(*keys)
        .agg(expr("sort_array(collect_list(struct(at, price_usd))) AS points"))
        .mapInArrow(simplify_batches, "symbol string, at bigint, price_usd double")
    )


def _simplify_distributed(
    hot_key_points: DataFrame, tolerance: float, max_points: int
) -> DataFrame:
    """Split segments until each is within tolerance or fits in a task, with one scan per pass."""
    points = checkpoint_to_parquet(hot_key_points).rows
    segments = _index_segments_by_block(
        points.groupBy(*_DAY_KEYS).agg(
            F.min("at").alias("t0"),
            F.max("at").alias("t1"),
            min_by("price_usd", "at").alias("p0"),
            max_by("price_usd", "at").alias("p1"),
        )
    )
    error_expr = "abs(price_usd - (p0 + (p1 - p0) * (at - t0) / (t1 - t0))) / price_usd"
    max_error_expr = f"max(struct(IF(at IN (t0, t1), 0, {error_expr}) AS error, -at, at, price_usd)) AS worst"
    exceeds_tolerance = col("worst.error") > tolerance
    is_large = col("size") > max_points
    split_expr = (
        "stack(2, t0, p0, worst.at, worst.price_usd, worst.at, worst.price_usd, t1, p1)"
    )
    pass_stats = []
    while segments.count or not pass_stats:
        grouped_points = _join_points_to_segments(points, segments).groupBy(
            *_SEGMENT_KEYS
        )
        pass_stats.append(
            checkpoint_to_parquet(
                grouped_points.agg(expr(max_error_expr), count("*").alias("size"))
            ).rows
        )
        segments_to_split = pass_stats[-1].filter(exceeds_tolerance & is_large)
        segments = _index_segments_by_block(
            segments_to_split.selectExpr("symbol", f"{split_expr} AS (t0, p0, t1, p1)")
        )

    segment_stats = union_all(*pass_stats)
    endpoints = segment_stats.selectExpr(
        "symbol", "stack(2, t0, p0, t1, p1) AS (at, price_usd)"
    )
    remaining_points = _join_points_to_segments(
        points,
        _index_segments_by_block(segment_stats.filter(exceeds_tolerance & ~is_large)),
    )
    return union_all(
        endpoints, _simplify_in_tasks(remaining_points, _SEGMENT_KEYS, tolerance)
    ).distinct()


def _time_block_id(micros_col: str) -> Column:
    return floor_div(micros_col, TIME_BLOCK // MICROSECOND)


def _index_segments_by_block(segments: DataFrame) -> MaterializedFrame:
    """Explode each segment into one row per time block it overlaps, for use as a join key."""
    block_ids = explode(sequence(_time_block_id("t0"), _time_block_id("t1")))
    return checkpoint_frame(segments.select(*_SEGMENT_KEYS, block_ids.alias("block")))


def _join_points_to_segments(
    points: DataFrame, segments: MaterializedFrame
) -> DataFrame:
    return (
        points.withColumn("block", _time_block_id("at"))
        .join(segments.for_join(), ["symbol", "block"])
        .filter("at BETWEEN t0 AND t1")
    )


def _simplify_segments(segments: pa.RecordBatch, tolerance: float) -> pa.RecordBatch:
    """Simplify all segments in a batch with vectorized splits, one recursion level at a time."""
    sizes = segments["points"].value_lengths().to_numpy()
    times, prices = (
        field.to_numpy() for field in segments["points"].flatten().flatten()
    )
    end_offsets = np.cumsum(sizes)
    keep_mask = np.zeros(len(times), bool)
    keep_mask[end_offsets - sizes] = keep_mask[end_offsets - 1] = True

    # Track the index of each pending point and of the nearest retained point on either side.
    pending = np.flatnonzero(~keep_mask)
    left = np.repeat(end_offsets - sizes, sizes)[pending]
    right = np.repeat(end_offsets - 1, sizes)[pending]
    while len(pending):
        price_delta = (
            (prices[right] - prices[left])
            * (times[pending] - times[left])
            / (times[right] - times[left])
        )
        error = np.abs(prices[pending] - (prices[left] + price_delta)) / prices[pending]
        is_segment_start = np.diff(left, prepend=-1) != 0
        start_offsets = np.flatnonzero(is_segment_start)
        segment_ids = np.cumsum(is_segment_start) - 1
        max_error = np.maximum.reduceat(error, start_offsets)[segment_ids]
        pivot = np.minimum.reduceat(
            np.where(error == max_error, pending, len(times)), start_offsets
        )[segment_ids]
        keep_mask[pivot[max_error > tolerance]] = True
        left = np.where(pending > pivot, pivot, left)
        right = np.where(pending < pivot, pivot, right)
        is_pending = (max_error > tolerance) & (pending != pivot)
        pending = pending[is_pending]
        left = left[is_pending]
        right = right[is_pending]

    row_indices = np.repeat(np.arange(len(segments)), sizes)[keep_mask]
    return pa.record_batch(
        {
            "symbol": segments["symbol"].take(row_indices),
            "at": times[keep_mask],
            "price_usd": prices[keep_mask],
        }
    )
