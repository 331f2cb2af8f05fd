"""Forecast the next hourly close from the latest returns of a symbol and the market leader."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, lit

from tickloom.analytics.returns import with_next_return
from tickloom.functions.numbers import clamp
from tickloom.models.linear import LinearModel
from tickloom.operators.frames import checkpoint_frame

# The two features are treated as collinear if their squared correlation is this close to 1.
_COLLINEARITY_TOLERANCE = 1e-12


def build_forecast_examples(
    returns: DataFrame, leader: str, max_abs_return: float = 0.1
) -> DataFrame:
    """Return ``own_move``, ``leader_move`` and ``next_return`` per non-leader symbol and hour.

    Returns are clipped to ``max_abs_return`` so that a few bad ticks don't dominate the fit.
    """
    clipped_df = returns.withColumn(
        "log_return", clamp("log_return", lit(-max_abs_return), lit(max_abs_return))
    )
    is_leader = col("symbol") == leader
    leader_returns = checkpoint_frame(
        clipped_df.filter(is_leader).selectExpr("hour", "log_return AS leader_move")
    )
    return (
        with_next_return(clipped_df.filter(~is_leader))
        .withColumnRenamed("log_return", "own_move")
        .join(leader_returns.for_join(), "hour")
    )


def fit_forecast(examples: DataFrame) -> LinearModel:
    """Regress the next return on both features by ordinary least squares, in one aggregation.

    If there is no unique solution, the model predicts null.
    """
    moments = (
        examples.selectExpr("own_move AS x", "leader_move AS m", "next_return AS y")
        .filter("y IS NOT NULL")
        .selectExpr(
            "min(x) < max(x) AND min(m) < max(m) AS varies",
            *(f"avg({name}) AS {name}" for name in "xmy"),
            *(
                f"covar_pop({a}, {b}) AS {a}{b}"
                for a, b in ("xx", "mm", "xm", "xy", "my")
            ),
        )
        .first()
    )
    if not moments.varies:
        return LinearModel(None, {})
    determinant = moments.xx * moments.mm - moments.xm**2
    if determinant <= _COLLINEARITY_TOLERANCE * moments.xx * moments.mm:
        return LinearModel(None, {})
    own_weight = (moments.xy * moments.mm - moments.my * moments.xm) / determinant
    leader_weight = (moments.my * moments.xx - moments.xy * moments.xm) / determinant
    intercept = moments.y - own_weight * moments.x - leader_weight * moments.m
    return LinearModel(
        intercept, {"own_move": own_weight, "leader_move": leader_weight}
    )


def with_forecast(examples: DataFrame, model: LinearModel) -> DataFrame:
    """Add ``forecast_price``, the next hour's close as predicted by ``model``."""
    return examples.withColumn(
        "forecast_price", col("close_price") * exp(model.predict())
    )
