"""Data quality gate that fails on null prices, non-positive prices or no recent rows."""

import logging
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, format_string, when

from tickloom.defaults import LOOKBACK
from tickloom.functions.clock import HOUR, MINUTE

log = logging.getLogger(__name__)


class QualityGateError(RuntimeError):
    """At least one quality check failed."""


@dataclass(frozen=True)
class Verdict:
    """Quality gate metrics and outcome; ``failures`` describes every failed check."""

    null_price_count: int
    non_positive_price_count: int
    total_recent_rows: int
    passed: bool
    failures: str

    def enforce(self) -> None:
        """Raise :class:`QualityGateError`, listing all failed checks, unless the gate passed."""
        if not self.passed:
            raise QualityGateError(self.failures)


def compute_quality_metrics(recent_rows: DataFrame) -> DataFrame:
    """Count null prices, non-positive prices and total rows in one scan. Always returns one row."""
    return recent_rows.selectExpr(
        "count_if(price_usd IS NULL) AS null_price_count",
        "count_if(price_usd <= 0) AS non_positive_price_count",
        "count(*) AS total_recent_rows",
    )


def evaluate_quality_metrics(
    metrics: DataFrame, lookback: timedelta | None = LOOKBACK
) -> DataFrame:
    """Add ``passed`` and ``failures`` columns to the output of :func:`compute_quality_metrics`."""
    # Failure messages, in reporting order.
    null_price_message = "%s row(s) with NULL price_usd"
    non_positive_price_message = "%s row(s) with price_usd <= 0"
    no_rows_message = f"no rows landed in Silver{_format_lookback(lookback)}"

    def format_failure(template: str, count_column: str) -> Column:
        return when(col(count_column) > 0, format_string(template, count_column))

    failures = concat_ws(
        "; ",
        format_failure(null_price_message, "null_price_count"),
        format_failure(non_positive_price_message, "non_positive_price_count"),
        when(col("total_recent_rows") == 0, no_rows_message),
    )
    return metrics.withColumns({"passed": failures == "", "failures": failures})


def _format_lookback(lookback: timedelta | None) -> str:
    if lookback is None:
        return ""
    return " in the last " + (
        "hour" if lookback == HOUR else f"{lookback / MINUTE:g} minutes"
    )


def check_quality(
    recent_rows: DataFrame,
    lookback: timedelta | None = LOOKBACK,
    rejected_null_prices: int = 0,
) -> Verdict:
    """Run the quality checks on ``recent_rows``, the Silver rows within ``lookback``.

    Silver never contains null prices, so rows rejected for that reason are added to the null count.
    """
    metrics = compute_quality_metrics(recent_rows).withColumn(
        "null_price_count", col("null_price_count") + rejected_null_prices
    )
    result = Verdict(**evaluate_quality_metrics(metrics, lookback).first().asDict())
    level = logging.INFO if result.passed else logging.WARNING
    log.log(level, "quality gate: %s", result.failures or "passed")
    return result
