"""Estimate each symbol's probability of a large price move in the next hour."""

import math

import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, exp

from tickloom.analytics.returns import log_return_magnitude, with_next_return
from tickloom.models.linear import LinearModel

LARGE_MOVE_THRESHOLD = 0.02

# Minimum weight per feature, so more volatile symbols score as riskier even with little data.
_FEATURES = {"typical_level": 0.01, "mean_level": 0.0}


def build_risk_examples(returns: DataFrame) -> DataFrame:
    """Build volatility features and the ``large_move`` label for each symbol and hour.

    The features are the expanding median and mean of the symbol's absolute returns, on a log
    scale. The label is null if the next hour has no return.
    """
    expanding_window = Window.partitionBy("symbol").orderBy("hour")
    features_df = with_next_return(returns).select(
        "symbol",
        "hour",
        (F.abs("next_return") > LARGE_MOVE_THRESHOLD).alias("large_move"),
        F.abs("log_return").alias("move"),
        avg(log_return_magnitude("log_return"))
        .over(expanding_window)
        .alias("mean_level"),
    )

    # Spark has no running median. A symbol has one row per hour, so its group is small.
    def running_median(pdf: pd.DataFrame) -> pd.DataFrame:
        sorted_pdf = pdf.sort_values("hour")
        return sorted_pdf.assign(move=sorted_pdf["move"].expanding().median())

    medians_df = features_df.groupBy("symbol").applyInPandas(
        running_median, features_df.schema
    )
    return medians_df.withColumn("typical_level", log_return_magnitude("move")).drop(
        "move"
    )


def fit_risk(examples: DataFrame) -> LinearModel:
    """Fit the log-odds of a large move by logistic regression on the labelled examples.

    If either class is missing, fall back to the smoothed base rate with the minimum weights.
    """
    labelled_df = examples.where("large_move IS NOT NULL")
    positives, negatives = labelled_df.selectExpr(
        "count_if(large_move)", "count_if(NOT large_move)"
    ).first()
    if not (positives and negatives):
        return LinearModel(math.log((positives + 1) / (negatives + 1)), _FEATURES)
    training_df = labelled_df.select(
        array_to_vector(array(*_FEATURES)).alias("features"),
        col("large_move").cast("double").alias("label"),
    )
    min_weights = Matrices.dense(1, len(_FEATURES), list(_FEATURES.values()))
    estimator = LogisticRegression(
        regParam=0.001, tol=1e-4, lowerBoundsOnCoefficients=min_weights
    )
    model = estimator.fit(training_df)
    weights = dict(zip(_FEATURES, model.coefficients.toArray().tolist(), strict=True))
    return LinearModel(model.intercept, weights)


def with_risk(examples: DataFrame, model: LinearModel) -> DataFrame:
    """Add ``risk``, the predicted probability of a large move in the next hour."""
    return examples.withColumn("risk", 1 / (1 + exp(-model.predict())))
