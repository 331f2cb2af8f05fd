"""Order-dependent operators that stay parallel on skewed data.

A window partitioned by key processes all of a key's rows in one task. These operators split each
key's rows into ordered blocks, such as minutes, and work in three steps:

1. aggregate each block into one summary row, with partial aggregation before the shuffle;
2. run a window over the summaries to compute the state each block needs from other blocks;
3. add that state to the block as an extra row, and evaluate the window within each block.

For any key, a task processes at most one block of rows, or one summary row per block.

With ``block=None``, an operator uses a plain window. Use this for keys that
:class:`tickloom.operators.groups.HotKeys` has found not to be skewed.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    lag,
    last,
    lead,
    lit,
    struct,
    when,
)

from tickloom.defaults import TIME_BLOCK
from tickloom.functions.clock import HOUR, SECOND, interval_lit, time_bucket_index
from tickloom.functions.numbers import floor_div
from tickloom.operators.frames import union_all
from tickloom.operators.groups import HotKeys

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_BLOCKS_PER_PERIOD = 10_000

# If any key has more rows than this in a block, shorter blocks are used.
MAX_ROWS_PER_BLOCK = 100_000


def choose_block_duration(
    rows: DataFrame, keys: Sequence[str], time_col: str, within: timedelta = HOUR
) -> timedelta:
    """Return the longest block duration (hour, minute or second) that avoids oversized blocks.

    The duration evenly divides ``within``. A second has only a million distinct timestamps, so it
    bounds the block size regardless of the data.
    """
    for duration in (HOUR, TIME_BLOCK):
        bucketed = rows.select(
            *keys, time_bucket_index(time_col, duration).alias("_block")
        )
        if not within % duration and not HotKeys.of(
            bucketed, bucketed.columns, MAX_ROWS_PER_BLOCK
        ):
            return duration
    return SECOND


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column | None,
    **aggregates: tuple[Callable[[str], Column], Column],
) -> DataFrame:
    """Add cumulative aggregates per key, sorted by ``order`` and including the current row.

    Each aggregate is a pair of a function (``F.sum``, ``F.min`` or ``F.max``) and its input column.
    ``block`` must be non-decreasing in ``order``.
    """
    inputs = rows.withColumns({name: expr for name, (_, expr) in aggregates.items()})
    agg_exprs = {name: agg_func(name) for name, (agg_func, _) in aggregates.items()}
    if block is None:
        window = (
            Window.partitionBy(*keys).orderBy(*order).rowsBetween(*_CUMULATIVE_FRAME)
        )
        return inputs.withColumns(
            {name: agg.over(window) for name, agg in agg_exprs.items()}
        )

    inputs = inputs.withColumn("_block", block)
    preceding_window = (
        Window.partitionBy(*keys).orderBy("_block").rowsBetween(*_PRECEDING_FRAME)
    )
    seed_rows = (
        inputs.groupBy(*keys, "_block")
        .agg(*(agg.alias(name) for name, agg in agg_exprs.items()))
        .withColumns(
            {name: agg.over(preceding_window) for name, agg in agg_exprs.items()}
        )
        .withColumn("_seed", lit(True))
    )
    cumulative_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(asc_nulls_last("_seed"), *order)
        .rowsBetween(*_CUMULATIVE_FRAME)
    )
    return (
        union_all(inputs, seed_rows)
        .withColumns(
            {name: agg.over(cumulative_window) for name, agg in agg_exprs.items()}
        )
        .filter("_seed IS NULL")
        .drop("_block", "_seed")
    )


def with_neighbours(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    block: timedelta | None = TIME_BLOCK,
) -> DataFrame:
    """Add the key's ``previous`` and ``next`` row as structs. Timestamps must be unique per key."""
    value_columns = [name for name in rows.columns if name not in (*keys, time_col)]
    packed = rows.select(*keys, struct(time_col, *value_columns).alias("_row"))

    def add_lag_lead(df: DataFrame, *within: str) -> DataFrame:
        window = Window.partitionBy(*within).orderBy(f"_row.{time_col}")
        return df.withColumns(
            {"previous": lag("_row").over(window), "next": lead("_row").over(window)}
        )

    output_columns = [*keys, "_row.*", "previous", "next"]
    if block is None:
        return add_lag_lead(packed, *keys).select(*output_columns)

    packed = packed.withColumn("_block", time_bucket_index(f"_row.{time_col}", block))
    block_window = Window.partitionBy(*keys).orderBy("_block")
    boundaries = array(
        lag("_last").over(block_window), lead("_first").over(block_window)
    )
    boundary_rows = (
        packed.groupBy(*keys, "_block")
        .agg(F.min("_row").alias("_first"), F.max("_row").alias("_last"))
        .withColumn("_borders", boundaries)
        .selectExpr(*keys, "_block", "explode(_borders) AS _row", "true AS _guest")
        .filter("_row IS NOT NULL")
    )
    return (
        add_lag_lead(union_all(packed, boundary_rows), *keys, "_block")
        .filter("_guest IS NULL")
        .select(*output_columns)
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    at: Column,
    time_col: str,
    tolerance: timedelta,
    block: timedelta | None = TIME_BLOCK,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before ``at``.

    The right row is added as the struct ``match``, which is null if its ``time_col`` is more than
    ``tolerance`` before ``at``. Right timestamps must be unique per key; ``keys`` may be empty.
    """
    value_columns = [name for name in right.columns if name not in (*keys, time_col)]
    left_rows = left.withColumns({"_at": at, "_asks": lit(True)})
    right_rows = right.select(
        *keys,
        col(time_col).alias("_at"),
        struct(time_col, *value_columns).alias("match"),
    )
    timeline = union_all(left_rows, right_rows)
    partition_by = list(keys)
    if block is not None:
        timeline = timeline.withColumn("_block", time_bucket_index("_at", block))
        timeline = union_all(
            timeline, _forward_fill_blocks(right_rows, keys, tolerance, block)
        )
        partition_by.append("_block")
    window = (
        Window.partitionBy(*partition_by)
        .orderBy("_at", "_asks")
        .rowsBetween(*_CUMULATIVE_FRAME)
    )
    within_tolerance = col(f"match.{time_col}") >= col("_at") - interval_lit(tolerance)
    return (
        timeline.withColumn("match", last("match", ignorenulls=True).over(window))
        .filter("_asks")
        .select(*left.columns, when(within_tolerance, col("match")).alias("match"))
    )


def _forward_fill_blocks(
    right_rows: DataFrame, keys: Sequence[str], tolerance: timedelta, block: timedelta
) -> DataFrame:
    """Forward-fill each block's latest right row into the later blocks where it could match.

    Filling ends with the next block that has right rows. That block is only looked up within the
    same period, so even a join without keys avoids a global window. Any extra copies are harmless.
    """
    max_fill_blocks = tolerance // block + 1
    window = Window.partitionBy(*keys, floor_div("_block", _BLOCKS_PER_PERIOD)).orderBy(
        "_block"
    )
    later_blocks = (
        f"sequence(_block + 1, least(_next_block, _block + {max_fill_blocks}))"
    )
    return (
        right_rows.groupBy(*keys, time_bucket_index("_at", block).alias("_block"))
        .agg(F.max("_at").alias("_at"), F.max("match").alias("match"))
        .withColumn("_next_block", lead("_block").over(window))
        .selectExpr(*keys, "_at", "match", f"explode({later_blocks}) AS _block")
    )
