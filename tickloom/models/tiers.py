"""Volatility tiers from one-dimensional k-means over a histogram computed in Spark."""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, median, rint, var_pop

from tickloom.analytics.returns import log_return_magnitude
from tickloom.operators.frames import checkpoint_frame

# Approximate initial number of histogram bins, independent of the number of symbols.
_DEFAULT_NUM_BINS = 2048
# Refine the histogram until the clustering cost is provably within this factor of the optimum.
_MAX_COST_RATIO = 1.05


def assign_volatility_tiers(
    returns: DataFrame, num_tiers: int = 4, min_returns: int = 12
) -> DataFrame:
    """Return each symbol's median absolute return and ``tier``, where 1 is the least volatile."""
    symbol_stats = checkpoint_frame(
        returns.groupBy("symbol")
        .agg(
            count("*").alias("returns"),
            median(F.abs("log_return")).alias("typical_move"),
        )
        .filter(col("returns") >= min_returns)
        .withColumn("level", log_return_magnitude("typical_move"))
    ).rows
    lower_bounds = compute_natural_breaks(symbol_stats, "level", num_tiers)
    indicators = ((col("level") >= bound).cast("int") for bound in lower_bounds)
    return symbol_stats.select(
        "symbol", "typical_move", sum(indicators, lit(0)).alias("tier")
    )


def compute_natural_breaks(
    df: DataFrame, column: str, num_clusters: int
) -> list[float]:
    """Cluster a column's values, approximately minimizing the within-cluster sum of squares.

    Returns each cluster's minimum value. There are fewer than ``num_clusters`` clusters only if
    there are fewer distinct values.
    """
    low, high = df.agg(F.min(column), F.max(column)).first()
    if low is None or low == high:
        return [] if low is None else [low]
    # Division by a power of two is exact, so sufficiently narrow bins separate any two values.
    bin_width = 2.0 ** math.ceil(math.log2((high - low) / _DEFAULT_NUM_BINS))
    while True:
        bins = (
            df.groupBy(rint(col(column) / bin_width))
            .agg(F.min(column), F.max(column), count("*"), avg(column), var_pop(column))
            .collect()
        )
        _, bin_mins, bin_maxes, counts, means, variances = np.array(sorted(bins)).T
        start_bins, binned_cost = _find_optimal_split(
            means, counts, min(num_clusters, len(bins))
        )
        # Replacing each value with its bin mean changes the square root of any split's cost by at
        # most sqrt(within_bin_cost), which gives a lower bound on the optimal unbinned cost.
        within_bin_cost = float(counts @ variances)
        cost_lower_bound = (
            max(math.sqrt(binned_cost) - math.sqrt(within_bin_cost), 0) ** 2
        )
        num_splittable = np.count_nonzero(bin_mins < bin_maxes)
        if (
            binned_cost + within_bin_cost <= _MAX_COST_RATIO * cost_lower_bound
            or not num_splittable
        ):
            return bin_mins[start_bins].tolist()
        split_factor = max((2 * _DEFAULT_NUM_BINS - len(bins)) // num_splittable, 2)
        bin_width /= 2 ** math.floor(math.log2(split_factor))


def _find_optimal_split(
    means: np.ndarray, counts: np.ndarray, num_clusters: int
) -> tuple[list[int], float]:
    """Return each cluster's first bin in the optimal split of sorted bins, and the total cost."""
    num_bins = len(means)
    cost = np.full((num_clusters + 1, num_bins + 1), np.inf)
    cost[0, 0] = 0
    backpointers = np.zeros((num_clusters + 1, num_bins + 1), int)
    for end in range(1, num_bins + 1):
        weights = counts[end - 1 :: -1]
        offsets = means[end - 1 :: -1] - means[end - 1]
        sums = np.cumsum(weights * offsets)
        squared_errors = np.cumsum(weights * offsets**2) - sums**2 / np.cumsum(weights)
        split_costs = cost[:-1, :end] + np.maximum(squared_errors[::-1], 0)
        backpointers[1:, end], cost[1:, end] = split_costs.argmin(
            axis=1
        ), split_costs.min(axis=1)
    start_bins = [num_bins]
    for k in range(num_clusters, 0, -1):
        start_bins.append(backpointers[k, start_bins[-1]])
    return start_bins[:0:-1], float(cost[num_clusters, num_bins])
