"""Per-symbol anomaly scoring for stored quotes.

Each quote has three signals: the deviation of its price from the symbol's rolling median, the
deviation of its reported change from the rolling median change, and its age when polled. The model
stores each signal's centre and spread per symbol. Both use quantiles, which are robust to the
anomalies being detected, estimated with sketches so high-volume symbols cost no more than others.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asinh,
    col,
    expr,
    ln,
    percentile,
    percentile_approx,
    when,
)
from pyspark.sql.types import StructType

from tickloom.functions.clock import HOUR, seconds_between, time_bucket_index
from tickloom.functions.numbers import is_finite, is_usable_price
from tickloom.operators.frames import checkpoint_frame
from tickloom.sources.location import Location
from tickloom.sources.tables import KeyedTable

# Minimum spread per signal, so that ordinary ticks of a pegged coin don't score as outliers.
_MIN_SPREADS = {"price_move": 0.002, "reported_change": 0.5, "quote_age": 0.5}
# The distance between a normal distribution's 10th and 90th percentile, in standard deviations.
_NORMAL_INTERDECILE_RANGE = 2.563
_NEIGHBOURING_HOURS = 2
_SKETCH_ACCURACY = 1_000

REVIEW_THRESHOLD = 6.0


def compute_quote_signals(events: DataFrame) -> DataFrame:
    """Return each event's id, symbol, time and price with its three signals (null if unknown)."""
    quotes = events.withColumns(
        {
            "hour": time_bucket_index("ingested_at", HOUR),
            "level": when(is_usable_price(), ln("price_usd")),
            "change": when(is_finite("change_24h_pct"), col("change_24h_pct")),
        }
    )
    window = (
        Window.partitionBy("symbol")
        .orderBy("hour")
        .rangeBetween(-_NEIGHBOURING_HOURS, _NEIGHBOURING_HOURS)
    )
    metrics = ("level", "change")
    rolling_medians = checkpoint_frame(
        quotes.groupBy("symbol", "hour")
        .agg(
            *(
                percentile_approx(name, 0.5, _SKETCH_ACCURACY).alias(name)
                for name in metrics
            )
        )
        .select(
            "symbol",
            "hour",
            *(
                percentile(name, 0.5).over(window).alias(f"usual_{name}")
                for name in metrics
            ),
        )
    )
    age_minutes = seconds_between("source_updated_at", "ingested_at") / 60
    return quotes.join(rolling_medians.for_join(), ["symbol", "hour"]).select(
        "event_id",
        "symbol",
        "ingested_at",
        "price_usd",
        expr("level - usual_level AS price_move"),
        expr("change - usual_change AS reported_change"),
        asinh(age_minutes).alias("quote_age"),
    )


def open_baselines_table(location: Location) -> KeyedTable:
    """Open the table that stores the model, one row per symbol."""
    columns = ", ".join(
        f"{name}_centre double, {name}_spread double" for name in _MIN_SPREADS
    )
    return KeyedTable(
        location, StructType.fromDDL(f"symbol string, {columns}"), ["symbol"]
    )


def fit_baselines(signals: DataFrame) -> DataFrame:
    """Estimate each signal's centre and spread per symbol."""
    deciles = signals.groupBy("symbol").agg(
        *(
            percentile_approx(name, [0.1, 0.5, 0.9], _SKETCH_ACCURACY).alias(name)
            for name in _MIN_SPREADS
        )
    )
    return deciles.selectExpr(
        "symbol",
        *(f"{name}[1] AS {name}_centre" for name in _MIN_SPREADS),
        *(
            f"greatest(({name}[2] - {name}[0]) / {_NORMAL_INTERDECILE_RANGE}, {min_spread}D) AS {name}_spread"
            for name, min_spread in _MIN_SPREADS.items()
        ),
    )


def score_quotes(signals: DataFrame, baselines: DataFrame) -> DataFrame:
    """Score each quote by its largest absolute robust z-score and report that signal as ``cause``.

    A missing or non-positive price gets an infinite score. Symbols without a baseline fall back
    to the minimum spreads.
    """
    score_exprs = [
        f"struct(abs({name} - coalesce({name}_centre, 0)) / coalesce({name}_spread, {min_spread}D)"
        f" AS score, '{name}' AS cause)"
        for name, min_spread in _MIN_SPREADS.items()
    ]
    unusable_price_expr = "struct(double('inf') AS score, 'unusable_price' AS cause)"
    max_score = when(is_usable_price(), expr(f"greatest({', '.join(score_exprs)})"))
    return (
        signals.join(checkpoint_frame(baselines).for_join(), "symbol", "left")
        .withColumn("worst", max_score.otherwise(expr(unusable_price_expr)))
        .selectExpr(
            "event_id",
            "symbol",
            "ingested_at",
            "price_usd",
            "worst.score",
            "worst.cause",
            f"worst.score >= {REVIEW_THRESHOLD} AS needs_review",
        )
    )
