"""Tests for the models: holdout accuracy, optimality and insufficient training data."""

import random
from datetime import datetime, timedelta
from itertools import combinations

import numpy as np
import pytest

from tests.compare import assert_same_rows, table_to_rows, run_duckdb
from tests.rows import event, make_df
from tickloom.models import anomalies, forecast, risk, tiers
from tickloom.models.linear import LinearModel
from tickloom.queries import load_duckdb_sql, models
from tickloom.schemas import BRONZE_SCHEMA

EXAMPLES_SCHEMA = "own_move double, leader_move double, next_return double"


def make_examples_df(spark, moves):
    rows = [
        {"own_move": x, "leader_move": m, "next_return": 0.01 - 0.2 * x + 0.5 * m}
        for x, m in moves
    ]
    return make_df(spark, rows, EXAMPLES_SCHEMA)


def test_forecast_recovers_and_persists_known_coefficients(spark, folder):
    forecast.fit_forecast(
        make_examples_df(spark, [(0.0, 0.1), (0.1, 0.0), (0.03, 0.02), (-0.1, 0.1)])
    ).save(folder)
    model = LinearModel.load(folder)
    assert model.intercept == pytest.approx(0.01)
    assert model.weights == pytest.approx({"own_move": -0.2, "leader_move": 0.5})


@pytest.mark.parametrize(
    "moves",
    [
        [],
        [(0.1, 0.2), (0.3, 0.1)],
        [(n / 70, 0.1) for n in range(7)],
        [(n / 70, n / 30) for n in range(7)],
    ],
)
def test_forecast_is_null_without_unique_solution(spark, moves):
    model = forecast.fit_forecast(make_examples_df(spark, moves))
    assert spark.range(1).select(model.predict()).first()[0] is None


def area_under_roc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize("dataset", ["sample_dir", "large_sample_dir"])
def test_risk_holdout_auc_is_comparable_to_median_move_baseline(
    spark, request, dataset
):
    data_dir = request.getfixturevalue(dataset)
    sql = load_duckdb_sql("median_move_baseline")
    expected = run_duckdb(sql, data_dir)
    result = models.large_move_risk(spark, data_dir).toArrow()
    assert_same_rows(
        table_to_rows(result.drop("risk")), table_to_rows(expected.drop("baseline"))
    )
    joined = result.to_pandas().merge(expected.drop("large_move").to_pandas())
    assert joined.risk.between(0, 1).all()
    labeled = joined.dropna()
    labels = labeled.large_move.astype(bool)
    assert (
        area_under_roc(labeled.risk, labels)
        >= area_under_roc(labeled.baseline, labels) - 0.02
    )
    assert labeled.risk.mean() == pytest.approx(labels.mean(), abs=0.05)


def test_risk_features_do_not_leak_future_data(spark):
    def build_features(future_return):
        returns = [0.01, -0.03, 0.0, future_return, future_return]
        rows = [
            {"symbol": "a", "hour": hour, "log_return": log_return}
            for hour, log_return in enumerate(returns)
        ]
        examples_df = risk.build_risk_examples(
            make_df(spark, rows, "symbol string, hour long, log_return double")
        )
        return examples_df.where("hour < 3").drop("large_move").collect()

    assert_same_rows(build_features(0.0), build_features(5.0))


def test_risk_model_fits_with_twenty_examples_per_class(spark):
    def fit_decision_boundary(boundary):
        levels = [boundary + (n - 19.5) / 20 for n in range(40)]
        rows = [
            {"typical_level": x, "mean_level": x, "large_move": x > boundary}
            for x in levels
        ]
        schema = "typical_level double, mean_level double, large_move boolean"
        model = risk.fit_risk(make_df(spark, rows, schema).coalesce(1))
        return -model.intercept / sum(model.weights.values())

    assert [fit_decision_boundary(-5.0), fit_decision_boundary(-3.0)] == pytest.approx(
        [-5, -3], abs=0.1
    )


def test_typical_move_uses_full_history(spark):
    returns_df = spark.range(1000).selectExpr(
        "'a' AS symbol", "id AS hour", "IF(id < 600, 0.099D, 0D) AS log_return"
    )
    last_row = risk.build_risk_examples(returns_df).where("hour = 999").first()
    assert last_row.typical_level == pytest.approx(np.log(0.1))


def split_cost(values, lower_bounds):
    clusters = np.split(values, np.searchsorted(values, lower_bounds[1:]))
    return sum(len(cluster) * cluster.var() for cluster in clusters)


@pytest.mark.parametrize(
    "values",
    [
        np.random.default_rng(1).normal(size=30),
        [0.0, 1e-9, 2e-9, 7e-9, 8e-9, 30e-9, 5.0],
        [1.0, 1.0, 1.0 + 1e-12, 3.0],
        [-7.0, 0.1, np.nextafter(0.1, 1)],
        [2.0, 2.0],
    ],
)
def test_natural_breaks_are_near_optimal(spark, values):
    values = np.sort(values)
    lower_bounds = tiers.compute_natural_breaks(
        make_df(spark, [{"v": v} for v in values], "v double"), "v", 4
    )
    distinct = np.unique(values)
    assert len(set(lower_bounds)) == min(4, len(distinct))
    candidate_breaks = combinations(distinct[1:], len(lower_bounds) - 1)
    assert split_cost(values, lower_bounds) <= 1.05 * min(
        split_cost(values, [None, *c]) for c in candidate_breaks
    )


def test_tiers_are_ordered_by_typical_move(spark, sample_dir):
    sql = load_duckdb_sql("typical_moves")
    rows = sorted(
        models.symbol_clusters(spark, sample_dir).collect(),
        key=lambda r: r.typical_move,
    )
    assert_same_rows(
        [row[:2] for row in rows], table_to_rows(run_duckdb(sql, sample_dir))
    )
    assigned_tiers = [row.tier for row in rows]
    assert assigned_tiers == sorted(assigned_tiers) and set(assigned_tiers) == {
        1,
        2,
        3,
        4,
    }


def test_injected_anomalies_are_flagged_with_cause_and_few_false_positives(spark):
    rng, rows = random.Random(4), []
    for symbol, volatility in (("pegged", 0.0), ("calm", 0.001), ("wild", 0.01)):
        price = 100.0
        for tick in range(400):
            ingested_at = datetime(2026, 3, 7) + timedelta(minutes=5 * tick)
            price *= 1 + rng.gauss(0, volatility)
            quoted_at = ingested_at - timedelta(seconds=rng.uniform(1, 90))
            rows.append(
                event(
                    symbol,
                    ingested_at,
                    price,
                    change_24h_pct=price - 100,
                    source_updated_at=quoted_at,
                )
            )
    injectors = {
        "price_move": lambda row: {"price_usd": row["price_usd"] * 3},
        "reported_change": lambda row: {"change_24h_pct": 400.0},
        "quote_age": lambda row: {
            "source_updated_at": row["ingested_at"] - timedelta(hours=5)
        },
        "unusable_price": lambda row: {"price_usd": rng.choice([None, 0.0])},
    }
    injected = {}
    for row, cause in zip(rng.sample(rows, 20), list(injectors) * 5, strict=True):
        row |= injectors[cause](row)
        injected[row["event_id"]] = cause

    signals_df = anomalies.compute_quote_signals(make_df(spark, rows, BRONZE_SCHEMA))
    training_df = signals_df.where("ingested_at < TIMESTAMP_NTZ '2026-03-08 00:00:00'")
    scores = anomalies.score_quotes(
        signals_df, anomalies.fit_baselines(training_df)
    ).collect()
    flagged = {row.event_id: row.cause for row in scores if row.needs_review}
    assert injected.items() <= flagged.items()
    assert len(flagged) - len(injected) <= 0.005 * len(rows)


def test_every_bronze_row_gets_an_anomaly_score(spark, data_dir):
    rows = models.quote_anomaly_scores(spark, data_dir).collect()
    assert len(rows) == len(run_duckdb("SELECT 1 FROM bronze_events", data_dir))
    assert all(row.score >= 0 for row in rows)
    assert all(np.isinf(row.score) == (row.cause == "unusable_price") for row in rows)
