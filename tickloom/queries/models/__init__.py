"""Queries that train, save and apply models on the dataset."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.analytics.returns import hourly_returns
from tickloom.functions.clock import HOUR, timestamp_lit, slot_start
from tickloom.models import anomalies, forecast, risk, tiers
from tickloom.operators.frames import checkpoint_frame
from tickloom.queries import LEADING_SYMBOL
from tickloom.sources.dataset import Dataset
from tickloom.sources.location import Location

# Train/test cutoff: models are trained on the hours before this time and score the rest.
TRAINING_END = datetime(2026, 3, 7, 12)


def _load_hourly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_returns(Dataset(spark, data_dir).read("silver_prices"))


def _train_test_split(
    examples: DataFrame, training_end: datetime
) -> tuple[DataFrame, DataFrame]:
    timestamped_df = examples.withColumn("hour_start", slot_start("hour", HOUR))
    is_training = col("hour_start") < timestamp_lit(training_end)
    return timestamped_df.filter(is_training), timestamped_df.filter(~is_training)


def next_hour_forecast(
    spark: SparkSession,
    data_dir: str,
    training_end: datetime = TRAINING_END,
    leading_symbol: str = LEADING_SYMBOL,
) -> DataFrame:
    """Forecast each coin's next hourly close from its own and the leading symbol's last return."""
    examples = forecast.build_forecast_examples(
        checkpoint_frame(_load_hourly_returns(spark, data_dir)).rows, leading_symbol
    )
    train_df, test_df = _train_test_split(examples, training_end)
    model = forecast.fit_forecast(train_df)
    model.save(Location.scratch(spark, "forecast-model"))
    return forecast.with_forecast(test_df, model).select(
        "symbol", "hour_start", "close_price", "forecast_price"
    )


def large_move_risk(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Model the probability of a price move above 2% in the next hour, and score the test set."""
    train_df, test_df = _train_test_split(
        checkpoint_frame(
            risk.build_risk_examples(_load_hourly_returns(spark, data_dir))
        ).rows,
        training_end,
    )
    model = risk.fit_risk(train_df)
    model.save(Location.scratch(spark, "risk-model"))
    return risk.with_risk(test_df, model).select(
        "symbol", "hour_start", "large_move", "risk"
    )


def symbol_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the symbols into four volatility tiers, from pegged to highly volatile."""
    return tiers.assign_volatility_tiers(_load_hourly_returns(spark, data_dir))


def quote_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quote baseline per symbol, and score every Bronze row by its deviation from it."""
    signals = anomalies.compute_quote_signals(
        Dataset(spark, data_dir).read("bronze_events")
    )
    baselines_table = anomalies.open_baselines_table(
        Location.scratch(spark, "quote-norms")
    )
    baselines_table.replace(anomalies.fit_baselines(signals))
    return anomalies.score_quotes(signals, baselines_table.read())
