"""Time-decayed exponential moving average (EMA), computed without row-by-row recursion.

The EMA recurrence unrolls into a sum. Each point contributes its price weighted by
``alpha = 1 - decay``, where ``decay`` is the decay factor since the previous point. That term then
decays over time. Rescaling all terms to a common reference time reduces this to a running sum.
"""

import math
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    expm1,
    expr,
    greatest,
    least,
    lit,
    min_by,
    zeroifnull,
)

from tickloom.analytics.series import apply_per_symbol
from tickloom.defaults import TIME_BLOCK
from tickloom.functions import ColumnOrName, as_column
from tickloom.functions.clock import HOUR, MICROSECOND, epoch_micros
from tickloom.functions.numbers import clamp, floor_div

# Terms are rescaled within an era of this many half-lives, so they don't overflow a double. Terms
# more than two eras old have a decay factor below 1e-150 and are negligible at double precision.
_HALF_LIVES_PER_ERA = 256


def smoothed_prices(silver: DataFrame, half_life: timedelta = HOUR) -> DataFrame:
    """Add ``smoothed_price``, the EMA with the given ``half_life``, to each price point."""
    if half_life * _HALF_LIVES_PER_ERA < TIME_BLOCK:
        raise ValueError(
            f"the half-life must be at least {TIME_BLOCK / _HALF_LIVES_PER_ERA}"
        )
    max_block_duration = HOUR if half_life * _HALF_LIVES_PER_ERA >= HOUR else TIME_BLOCK
    return apply_per_symbol(
        silver, _Decay(half_life // MICROSECOND).smooth, within=max_block_duration
    )


@dataclass(frozen=True)
class _Decay:
    """Exponential decay for a fixed half-life. All times are in microseconds.

    ``left`` returns the decay factor between two times, and ``lost`` returns one minus that factor.
    """

    half_life: int

    def left(self, start: ColumnOrName, end: ColumnOrName) -> Column:
        return exp(self._exponent(start, end))

    def lost(self, start: ColumnOrName, end: ColumnOrName) -> Column:
        return -expm1(self._exponent(start, end))

    def _exponent(self, start: ColumnOrName, end: ColumnOrName) -> Column:
        return (as_column(start) - as_column(end)) * (math.log(2) / self.half_life)

    def smooth(self, points: DataFrame, block_duration: timedelta | None) -> DataFrame:
        """Add the EMA, clamped to the running price range to guard against floating-point error."""
        averaged = (
            self._in_blocks(points, block_duration)
            if block_duration
            else self._whole(points)
        )
        clamped_average = clamp("average", "low", "high")
        return averaged.select(*points.columns, clamped_average.alias("smoothed_price"))

    def _whole(self, points: DataFrame) -> DataFrame:
        symbol_window = Window.partitionBy("symbol").orderBy("at")
        alpha = coalesce(self.lost(F.lag("at").over(symbol_window), "at"), lit(1.0))
        terms = points.withColumn("at", epoch_micros("ingested_at")).withColumns(
            {
                "term": col("price_usd") * alpha,
                "low": F.min("price_usd").over(symbol_window),
                "high": F.max("price_usd").over(symbol_window),
            }
        )
        return self._with_average(terms)

    def _in_blocks(self, points: DataFrame, block_duration: timedelta) -> DataFrame:
        """Compute the EMA per time block from its initial EMA and a running sum of later terms."""
        block_window = Window.partitionBy("symbol", "block").orderBy("at")
        term = col("price_usd") * self.lost(F.lag("at").over(block_window), "at")
        terms = (
            points.withColumn("at", epoch_micros("ingested_at"))
            .withColumn("block", floor_div("at", block_duration // MICROSECOND))
            .withColumns({"first_at": F.min("at").over(block_window), "term": term})
            .withColumn("term", zeroifnull("term") / self.left("first_at", "at"))
        )
        running_aggs = {
            "average": F.sum("term").over(block_window),
            "low": F.min("price_usd").over(block_window),
            "high": F.max("price_usd").over(block_window),
        }
        cross_block_aggs = {
            "average": expr("start + average") * self.left("first_at", "at"),
            "low": least("low", "earlier_low"),
            "high": greatest("high", "earlier_high"),
        }
        return (
            terms.withColumns(running_aggs)
            .join(self._block_starts(terms), ["symbol", "block"])
            .withColumns(cross_block_aggs)
        )

    def _block_starts(self, terms: DataFrame) -> DataFrame:
        """Return the EMA at each block's first point and the price range of all preceding blocks.

        The first point's term combines its own contribution with the decayed sum of the previous
        block's terms, excluding that block's first point.
        """
        symbol_window = Window.partitionBy("symbol").orderBy("at")
        preceding_window = symbol_window.rowsBetween(Window.unboundedPreceding, -1)
        alpha = coalesce(
            self.lost(F.lag("last_at").over(symbol_window), "at"), lit(1.0)
        )
        carryover = F.lag("later_terms").over(symbol_window) * self.left(
            F.lag("at").over(symbol_window), "at"
        )
        block_summaries = terms.groupBy("symbol", "block").agg(
            F.min("at").alias("at"),
            F.max("at").alias("last_at"),
            min_by("price_usd", "at").alias("first_price"),
            F.sum("term").alias("later_terms"),
            F.min("price_usd").alias("low"),
            F.max("price_usd").alias("high"),
        )
        first_points = block_summaries.withColumns(
            {
                "term": col("first_price") * alpha + coalesce(carryover, lit(0.0)),
                "earlier_low": F.min("low").over(preceding_window),
                "earlier_high": F.max("high").over(preceding_window),
            }
        )
        return self._with_average(first_points).selectExpr(
            "symbol", "block", "average AS start", "earlier_low", "earlier_high"
        )

    def _with_average(self, terms: DataFrame) -> DataFrame:
        """Add ``average``, the running sum of each symbol's terms decayed to the current row."""
        era_length = self.half_life * _HALF_LIVES_PER_ERA
        era_window = Window.partitionBy("symbol").orderBy("era")
        total = F.sum("scaled").over(Window.partitionBy("symbol", "era").orderBy("at"))
        for lag in (1, 2):
            era_total = F.sum("scaled").over(era_window.rangeBetween(-lag, -lag))
            total += coalesce(era_total, lit(0.0)) * 0.5 ** (lag * _HALF_LIVES_PER_ERA)
        return (
            terms.withColumn("era", floor_div("at", era_length))
            .withColumn("scale", self.left(col("era") * era_length, "at"))
            .withColumn("scaled", expr("term / scale"))
            .withColumn("average", total * col("scale"))
        )
