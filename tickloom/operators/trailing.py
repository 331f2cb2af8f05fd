"""Counts and sums over trailing time windows, computed in linear time.

Spark's sliding window recomputes the whole frame for every row, in one task per key. For long
series, this module instead splits time into periods as long as the window span and adds a *delayed
copy* (echo) of every row one span later. The trailing window at a given timestamp then consists of

* the rows in the same period up to that timestamp, plus
* the rows whose delayed copy falls at or after that timestamp in the same period.

Both are running sums, which can be split into blocks as in :mod:`tickloom.operators.ordered`.
Nothing is subtracted, so a very large value causes no floating-point error after leaving the window.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, explode, lit, when

from tickloom.defaults import TIME_BLOCK
from tickloom.functions.clock import MICROSECOND, epoch_micros
from tickloom.functions.numbers import floor_div
from tickloom.operators.frames import union_all


class _TrailingSumSpec(NamedTuple):
    """An output column definition: the sum of ``term`` over the last ``span`` microseconds."""

    name: str
    term: Column
    span: int

    def of_rows(self) -> Column:
        return F.sum(when(F.expr("_delay = 0"), self.term))

    def of_echoes(self) -> Column:
        return F.sum(when(F.expr(f"_delay = {self.span}"), self.term))


def with_trailing_totals(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    spans: Mapping[str, timedelta],
    block: timedelta | None = TIME_BLOCK,
) -> DataFrame:
    """Add ``count_<label>`` and ``sum_<label>`` of ``value_col`` for each span, bounds inclusive.

    Every span must be a multiple of ``block``. With ``block=None``, a plain sliding window is used.
    """
    specs = [
        _TrailingSumSpec(f"{agg_name}_{label}", expr, span // MICROSECOND)
        for label, span in spans.items()
        for agg_name, expr in (("count", lit(1)), ("sum", col(value_col)))
    ]
    timestamped = rows.withColumn("_at", epoch_micros(time_col))
    if block is None:
        window = Window.partitionBy(*keys).orderBy("_at")
        totals_df = timestamped.withColumns(
            {
                name: F.sum(expr).over(window.rangeBetween(-span, 0))
                for name, expr, span in specs
            }
        )
    elif any(span < block or span % block for span in spans.values()):
        raise ValueError(f"every span must be a multiple of {block}")
    else:
        totals_df = _sum_in_blocks(timestamped, keys, specs, block // MICROSECOND)
    return totals_df.select(*rows.columns, *(spec.name for spec in specs))


def _sum_in_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    specs: Sequence[_TrailingSumSpec],
    block_micros: int,
) -> DataFrame:
    delays = sorted({0, *(spec.span for spec in specs)})
    timeline = (
        rows.withColumn("_delay", explode(lit(delays)))
        .withColumn("_at", F.expr("_at + _delay"))
        .withColumn("_block", floor_div("_at", block_micros))
    )
    block_window = Window.partitionBy(*keys, "_block")
    asc_window = block_window.orderBy("_at")
    desc_window = block_window.orderBy(desc("_at"))
    sums = {
        spec.name: _add(
            F.sum(spec.name).over(asc_window),
            spec.of_rows().over(asc_window),
            spec.of_echoes().over(desc_window),
        )
        for spec in specs
    }
    seed_rows = _compute_block_carryover(timeline, keys, specs, block_micros)
    return union_all(timeline, seed_rows).withColumns(sums).filter("_delay = 0")


def _compute_block_carryover(
    timeline: DataFrame,
    keys: Sequence[str],
    specs: Sequence[_TrailingSumSpec],
    block_micros: int,
) -> DataFrame:
    """For each block, sum earlier blocks' rows and later blocks' delayed copies in its period."""

    def build_carryover(spec: _TrailingSumSpec) -> Column:
        period_window = Window.partitionBy(*keys, f"_period_{spec.span}")
        preceding_window = period_window.rowsBetween(Window.unboundedPreceding, -1)
        return _add(
            F.sum(f"_rows_{spec.name}").over(preceding_window.orderBy("_block")),
            F.sum(f"_echoes_{spec.name}").over(
                preceding_window.orderBy(desc("_block"))
            ),
        )

    periods = {
        f"_period_{span}": floor_div("_block", span // block_micros)
        for _, _, span in specs
    }
    return (
        timeline.groupBy(*keys, "_block")
        .agg(
            F.expr("bool_or(_delay = 0) AS _has_rows"),
            *(spec.of_rows().alias(f"_rows_{spec.name}") for spec in specs),
            *(spec.of_echoes().alias(f"_echoes_{spec.name}") for spec in specs),
        )
        .withColumns(periods)
        .repartition(*keys)
        .withColumns({spec.name: build_carryover(spec) for spec in specs})
        .filter("_has_rows")
        .select(*keys, "_block", *(spec.name for spec in specs))
    )


def _add(*columns: Column) -> Column:
    return sum(coalesce(column, lit(0)) for column in columns)
