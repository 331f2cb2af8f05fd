"""Compute a plausible price range per symbol and day by iterative sigma clipping."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, lit, sort_array, sqrt

from tickloom.functions.clock import calendar_date
from tickloom.functions.numbers import clamp, is_usable_price
from tickloom.operators.frames import checkpoint_frame, checkpoint_to_parquet, union_all
from tickloom.operators.groups import MAX_ROWS_IN_ARRAY, HotKeys, collapse_copies

_KEYS = ["symbol", "ingest_date"]
_BAND_SCHEMA = (
    "symbol string, ingest_date date, rounds int, kept bigint, dropped bigint,"
    " low_price double, high_price double, mean_price double"
)


def compute_price_bands(
    silver: DataFrame,
    num_stddevs: float = 3.0,
    max_rows_in_task: int = MAX_ROWS_IN_ARRAY,
) -> DataFrame:
    """Drop prices more than ``num_stddevs`` standard deviations from the mean until convergence.

    A (symbol, day) group of up to ``max_rows_in_task`` rows is clipped in a single task. Larger
    groups are never collected: each iteration is a distributed aggregation. Both paths give the
    same result.
    """
    prices = silver.filter(is_usable_price()).select(
        "symbol", calendar_date("ingested_at").alias("ingest_date"), "price_usd"
    )
    hot_keys = HotKeys.of(prices, _KEYS, max_rows_in_task)

    def clip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_sigma_clip_batch(batch, num_stddevs) for batch in batches)

    sorted_prices = sort_array(collect_list("price_usd")).alias("prices")
    bands = [
        hot_keys.without(prices)
        .groupBy(*_KEYS)
        .agg(sorted_prices)
        .mapInArrow(clip_batches, _BAND_SCHEMA)
    ]
    if hot_keys:
        bands += _sigma_clip_distributed(hot_keys.only(prices), num_stddevs)
    clamped_mean = clamp("mean_price", "low_price", "high_price")
    return union_all(*bands).withColumn("mean_price", clamped_mean)


def _sigma_clip_batch(batch: pa.RecordBatch, num_stddevs: float) -> pa.RecordBatch:
    """Sigma-clip all groups in a batch at once; ``group_ids`` maps each price to its group."""
    group_sizes = batch["prices"].value_lengths().to_numpy()
    group_ids = np.repeat(np.arange(len(batch)), group_sizes)
    prices = batch["prices"].flatten().to_numpy()
    iterations = np.zeros(len(batch), np.int32)
    while True:
        inlier_counts = np.bincount(group_ids)
        # Scaling by a power of two is exact, and keeps the squares within the range of a double.
        exponent = np.frexp(prices[np.cumsum(inlier_counts) - 1])[1]
        scaled = np.ldexp(prices, -exponent[group_ids])
        mean = np.bincount(group_ids, scaled) / inlier_counts
        abs_deviation = np.abs(scaled - mean[group_ids])
        stddev = np.sqrt(
            np.bincount(group_ids, abs_deviation**2) / np.maximum(inlier_counts - 1, 1)
        )
        is_outlier = abs_deviation > num_stddevs * stddev[group_ids]
        if not is_outlier.any():
            break
        iterations[np.unique(group_ids[is_outlier])] += 1
        group_ids = group_ids[~is_outlier]
        prices = prices[~is_outlier]
    group_ends = np.cumsum(inlier_counts)
    mean = np.ldexp(mean, exponent)
    return pa.record_batch(
        {key: batch[key] for key in _KEYS}
        | {
            "rounds": iterations,
            "kept": inlier_counts,
            "dropped": group_sizes - inlier_counts,
        }
        | {
            "low_price": prices[group_ends - inlier_counts],
            "high_price": prices[group_ends - 1],
            "mean_price": mean,
        }
    )


def _sigma_clip_distributed(
    prices: DataFrame, num_stddevs: float
) -> Iterator[DataFrame]:
    """Yield the bands of the groups that converge in each iteration.

    A group's remaining prices always form a contiguous range, so only its lower and upper limits
    are carried between aggregations and the prices are never rewritten.
    """
    price_counts = checkpoint_frame(collapse_copies(prices)).rows
    limits = checkpoint_frame(
        price_counts.groupBy(*_KEYS).agg(
            F.min("price_usd").alias("floor"),
            F.max("price_usd").alias("ceiling"),
            F.sum("copies").alias("size"),
            lit(0).alias("rounds"),
        )
    )
    # Scale prices by a power of two near their maximum before summing and squaring.
    scale = expr("pow(2, least(floor(log2(max(price_usd))), 1023)) AS unit")
    while limits.count:
        ranges = checkpoint_frame(
            _filter_within_limits(price_counts, limits.for_join())
            .groupBy(*_KEYS, "size", "rounds")
            .agg(
                F.min("price_usd").alias("floor"),
                F.max("price_usd").alias("ceiling"),
                F.sum("copies").alias("kept"),
                scale,
            )
        )
        means = checkpoint_frame(
            _filter_within_limits(price_counts, ranges.for_join())
            .groupBy(*ranges.rows.columns)
            .agg(expr("sum(price_usd / unit * copies) / kept * unit AS mean"))
        )
        variance = expr(
            "sum(copies * pow((price_usd - mean) / unit, 2)) / greatest(kept - 1, 1)"
        )
        stats = checkpoint_frame(
            _filter_within_limits(price_counts, means.for_join())
            .groupBy(*means.rows.columns)
            .agg((num_stddevs * sqrt(variance) * col("unit")).alias("reach"))
        ).rows
        has_converged = expr("floor >= mean - reach AND ceiling <= mean + reach")
        yield stats.filter(has_converged).selectExpr(
            *_KEYS,
            "rounds",
            "kept",
            "size - kept AS dropped",
            "floor AS low_price",
            "ceiling AS high_price",
            "mean AS mean_price",
        )
        limits = checkpoint_to_parquet(
            stats.filter(~has_converged).selectExpr(
                *_KEYS,
                "greatest(floor, mean - reach) AS floor",
                "least(ceiling, mean + reach) AS ceiling",
                "size",
                "rounds + 1 AS rounds",
            )
        )


def _filter_within_limits(price_counts: DataFrame, limits: DataFrame) -> DataFrame:
    return price_counts.join(limits, _KEYS).filter(
        "price_usd BETWEEN floor AND ceiling"
    )
