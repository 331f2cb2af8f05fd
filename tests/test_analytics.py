"""Test iterative and approximate analytics against brute-force reference implementations."""

import math
import random
import statistics
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.compare import assert_same_rows, table_to_rows, run_duckdb
from tests.rows import event, make_df
from tickloom.analytics.bands import compute_price_bands
from tickloom.analytics.correlation import correlate_within_groups
from tickloom.analytics.returns import collect_return_series
from tickloom.analytics.serving import price_history
from tickloom.analytics.similarity import (
    assign_lsh_buckets,
    find_candidate_pairs,
    similar_symbols,
)
from tickloom.analytics.simplify import simplify_lines
from tickloom.analytics.smoothing import smoothed_prices
from tickloom.operators import groups
from tickloom.queries import load_duckdb_sql, monitoring, prices
from tickloom.schemas import SILVER_SCHEMA

START = datetime(2026, 3, 8, 22)
RETURNS_SCHEMA = "symbol string, hour bigint, log_return double"


def lines(**prices_by_symbol):
    return [
        event(symbol, START + timedelta(minutes=2 * n), price)
        for symbol, series in prices_by_symbol.items()
        for n, price in enumerate(series)
    ]


def group_by_day(rows):
    daily_points = defaultdict(list)
    for row in rows:
        if 0 < row["price_usd"] < math.inf:
            daily_points[row["symbol"], row["ingested_at"].date()].append(
                (row["ingested_at"], row["price_usd"])
            )
    return daily_points


def expected_bands(rows):
    for key, points in group_by_day(rows).items():
        retained, iterations = [price for _, price in points], 0
        while len(retained) > 1:
            mean, max_deviation = statistics.mean(retained), 3 * statistics.stdev(
                retained
            )
            inliers = [
                price for price in retained if abs(price - mean) <= max_deviation
            ]
            if len(inliers) == len(retained):
                break
            retained, iterations = inliers, iterations + 1
        yield *key, iterations, len(retained), len(points) - len(retained), min(
            retained
        ), max(retained), statistics.mean(retained)


def expected_lines(rows):
    def simplify_interior(line):
        (t0, p0), (t1, p1) = line[0], line[-1]
        errors = [
            abs(p - (p0 + (p1 - p0) * ((t - t0) / (t1 - t0)))) / p
            for t, p in line[1:-1]
        ]
        if max(errors, default=0) <= 0.01:
            return []
        split_idx = 1 + errors.index(max(errors))
        return [
            *simplify_interior(line[: split_idx + 1]),
            line[split_idx],
            *simplify_interior(line[split_idx:]),
        ]

    for (symbol, _), points in group_by_day(rows).items():
        line = list(dict(sorted(points)).items())
        yield from (
            (symbol, *point) for point in {line[0], line[-1], *simplify_interior(line)}
        )


def silver_rows(data_dir):
    return run_duckdb("SELECT * FROM silver_prices", data_dir).to_pylist()


def test_price_bands(spark, data_dir):
    actual = prices.plausible_price_bands(spark, data_dir).collect()
    assert_same_rows(actual, expected_bands(silver_rows(data_dir)))


def test_price_bands_for_days_exceeding_task_row_limit(spark):
    rows = lines(
        nested=[1 + n / 100 for n in range(40)] + [3.0, 50.0, 1e6, math.nan, -1.0],
        equal=[0.1] * 30,
        low=[5.0] * 20 + [1e-3],
        small=[1.0, 2.0],
    )
    actual = compute_price_bands(
        make_df(spark, rows, SILVER_SCHEMA), max_rows_in_task=5
    ).collect()
    assert_same_rows(actual, expected_bands(rows))


@pytest.mark.parametrize("max_rows", [5, 100])
def test_price_bands_with_extreme_prices(spark, max_rows):
    rows = lines(
        huge=[1.0] * 30 + [1e200],
        tiny=[1e-200 * (1 + n / 100) for n in range(30)] + [1],
    )
    actual = compute_price_bands(
        make_df(spark, rows, SILVER_SCHEMA), max_rows_in_task=max_rows
    ).collect()
    assert_same_rows(actual, expected_bands(rows))


def test_simplified_lines(spark, data_dir):
    actual = prices.simplify_price_lines(spark, data_dir).collect()
    assert_same_rows(actual, expected_lines(silver_rows(data_dir)))


def test_simplified_lines_for_days_exceeding_task_point_limit(spark):
    rows = lines(
        waves=[10 + math.sin(n / 4) * (1 + n / 50) for n in range(90)],
        flat=[2.0] * 40,
        tied=[1.0] * 9 + [2.0, 2.0, 2.0] + [1.0] * 9,
        lonely=[0.0] * 30 + [1.0],
    )
    actual = simplify_lines(
        make_df(spark, rows, SILVER_SCHEMA), max_points_in_task=15
    ).collect()
    assert_same_rows(actual, expected_lines(rows))


@pytest.mark.parametrize("max_rows", [10, 1_000])
def test_smoothing_multi_year_series_with_long_gaps(spark, max_rows, monkeypatch):
    monkeypatch.setattr(groups, "MAX_ROWS_PER_KEY", max_rows)
    rng = random.Random(1)
    timestamp = START
    rows = []
    expected = []
    for _ in range(600):
        gap = timedelta(hours=rng.choice([1e-9, 0.01, 1, 1, 30, 300, 5000]))
        timestamp = timestamp + gap
        price = rng.choice([1e-6, 1.0, 1e9])
        alpha = -math.expm1(-math.log(2) * (gap / timedelta(hours=1)))
        decay = 0.5 ** (gap / timedelta(hours=1))
        rows.append(event("a", timestamp, price))
        expected.append(
            (
                "a",
                timestamp,
                price,
                decay * expected[-1][3] + alpha * price if expected else price,
            )
        )
    assert_same_rows(
        smoothed_prices(make_df(spark, rows, SILVER_SCHEMA)).collect(), expected
    )


def test_price_history_filters_by_symbol_and_time_range(spark):
    silver_df = make_df(spark, lines(a=[3.0, 2.0, 1.0], b=[1.0]), SILVER_SCHEMA)
    result_df = price_history(
        silver_df, START, START + timedelta(minutes=4), symbols={"a", "c"}
    )
    assert_same_rows(
        result_df.drop("ingested_at").collect(), [("a", 1, 3.0), ("a", 2, 2.0)]
    )


def make_returns_df(spark, returns_pdf: pd.DataFrame):
    rows = [
        {"symbol": symbol, "hour": hour, "log_return": value}
        for symbol, series in returns_pdf.items()
        for hour, value in series.dropna().items()
    ]
    return make_df(spark, rows, RETURNS_SCHEMA)


def brute_force_correlations(returns_pdf: pd.DataFrame, min_hours, min_correlation):
    observed = returns_pdf.notna().astype(int)
    overlap_counts = observed.T @ observed
    correlations = returns_pdf.corr(min_periods=min_hours).stack()
    return {
        (a, b): (a, b, int(overlap_counts.at[a, b]), value)
        for (a, b), value in correlations[correlations >= min_correlation].items()
        if a < b
    }


def assert_exact_with_high_recall(actual, expected_by_pair):
    assert_same_rows(
        actual, [expected_by_pair[pair] for pair in {row[:2] for row in actual}]
    )
    assert len(actual) >= 0.95 * len(expected_by_pair) > 0


@pytest.mark.parametrize("tile_symbols", [4, 100])
def test_tiles_cover_each_pair_in_a_group_exactly_once(spark, tile_symbols):
    rng = np.random.default_rng(2)
    returns_pdf = (
        pd.DataFrame(rng.normal(size=(40, 18)))
        .add_prefix("s")
        .mask(rng.random((40, 18)) < 0.3)
    )
    returns_pdf["flat but for one hour"] = [0.1] * 39 + [9.0]
    members_df = make_df(
        spark,
        [{"group": 1, "symbol": s} for s in returns_pdf],
        "group int, symbol string",
    )
    series_df = collect_return_series(make_returns_df(spark, returns_pdf), 20)
    result_df = correlate_within_groups(
        members_df, series_df, 20, tile_symbols=tile_symbols
    )
    assert_same_rows(
        result_df.collect(), brute_force_correlations(returns_pdf, 20, -1).values()
    )


def test_similar_symbols_on_sample_data(spark, large_sample_dir):
    hourly_pdf = run_duckdb(
        load_duckdb_sql("hourly_returns"), large_sample_dir
    ).to_pandas()
    returns_pdf = hourly_pdf.pivot(
        index="hour_start", columns="symbol", values="log_return"
    )
    actual = prices.similar_symbols(spark, large_sample_dir).collect()
    assert_exact_with_high_recall(
        actual, brute_force_correlations(returns_pdf, 48, 0.9)
    )


def test_similar_symbols_at_scale_with_gaps_and_outliers(spark):
    rng = np.random.default_rng(3)
    num_hours = 96
    num_pairs = 1_500
    base_returns = np.repeat(rng.normal(size=(num_hours, num_pairs)), 2, axis=1)
    returns = base_returns + 0.3 * rng.normal(size=base_returns.shape)
    returns += 200 * (rng.random(base_returns.shape) < 0.001)
    missing = rng.random(base_returns.shape) < 0.08
    missing |= np.arange(num_hours)[:, None] > rng.integers(60, 130, 2 * num_pairs)
    returns_pdf = pd.DataFrame(returns / 100).add_prefix("s").mask(missing)
    actual = similar_symbols(make_returns_df(spark, returns_pdf)).collect()
    assert_exact_with_high_recall(
        actual, brute_force_correlations(returns_pdf, 48, 0.9)
    )


def test_similar_symbols_with_2_6_and_24_returns_per_day(spark):
    rng, num_hours = np.random.default_rng(4), 30 * 24
    returns = np.repeat(rng.normal(size=(num_hours, 20)), 6, axis=1)
    returns += 0.2 * rng.normal(size=returns.shape)
    missing = np.arange(num_hours)[:, None] % 24 >= np.tile([2, 2, 6, 6, 24, 24], 20)
    returns_pdf = pd.DataFrame(returns / 100).add_prefix("s").mask(missing)
    actual = similar_symbols(make_returns_df(spark, returns_pdf)).collect()
    assert_same_rows(actual, brute_force_correlations(returns_pdf, 48, 0.9).values())


def test_similar_symbols_overlapping_only_in_sparse_period_of_dense_series(spark):
    rng = np.random.default_rng(6)
    hours = np.arange(35 * 24)[:, None]
    returns = np.repeat(rng.normal(size=(len(hours), 20)), 2, axis=1)
    missing = np.empty(returns.shape, bool)
    missing[:, ::2] = (hours >= 10 * 24) & (hours % 24 >= np.tile([3, 3, 4, 6], 5))
    missing[:, 1::2] = hours < 14 * 24
    returns_pdf = pd.DataFrame(returns / 100).add_prefix("s").mask(missing)
    actual = similar_symbols(make_returns_df(spark, returns_pdf)).collect()
    assert len(actual) == 20
    assert_same_rows(actual, brute_force_correlations(returns_pdf, 48, 0.9).values())


def test_similar_symbols_with_constant_returns_within_each_window(spark):
    step_returns = np.repeat([0.01, np.nan, -0.02], [30, 100, 30])
    returns_pdf = pd.DataFrame({"a": step_returns, "b": 2 * step_returns})
    actual = similar_symbols(make_returns_df(spark, returns_pdf)).collect()
    assert_same_rows(actual, [("a", "b", 60, 1.0)])


def test_lsh_rows_scale_linearly_with_history_and_market_shock_does_not_skew_buckets(
    spark,
):
    def make_buckets_df(num_hours):
        returns = np.random.default_rng(5).normal(scale=0.01, size=(num_hours, 300))
        returns[50] -= 0.08
        returns_df = make_returns_df(spark, pd.DataFrame(returns).add_prefix("s"))
        return assign_lsh_buckets(collect_return_series(returns_df, 48))

    short_history_df = make_buckets_df(96)
    long_history_df = make_buckets_df(4 * 96)
    assert long_history_df.count() <= 4 * short_history_df.count()
    assert (
        short_history_df.groupBy("bucket").count().agg({"count": "max"}).first()[0]
        < 300 / 3
    )
    assert find_candidate_pairs(short_history_df).count() < 300 * 299 / 2 / 3


def assert_quantiles(actual, reference_table, quantiles, rank_error):
    values_by_key = {
        tuple(key): values for *key, values in table_to_rows(reference_table)
    }
    assert len(actual) == len(values_by_key)
    for *key, count, low, middle, high in actual:
        values = values_by_key[tuple(key)]
        assert count == len(values) and low <= middle <= high
        for quantile, estimate in zip(quantiles, (low, middle, high), strict=True):
            ranks = [rank for rank, value in enumerate(values, 1) if value == estimate]
            assert (
                min(abs(rank - quantile * count) for rank in ranks)
                <= rank_error * count + 1
            )


def test_price_quantiles_are_within_rank_error(spark, data_dir):
    sql = load_duckdb_sql("sorted_prices")
    actual = prices.approx_price_quantiles(spark, data_dir).collect()
    assert_quantiles(actual, run_duckdb(sql, data_dir), (0.05, 0.5, 0.95), 0.002)


def test_delivery_delay_quantiles_are_within_rank_error(spark, large_sample_dir):
    sql = load_duckdb_sql("sorted_delivery_delays")
    actual = monitoring.approx_delivery_delay(spark, large_sample_dir).collect()
    assert_quantiles(
        actual, run_duckdb(sql, large_sample_dir), (0.5, 0.95, 0.99), 0.001
    )


def test_approx_distinct_counts_are_within_tolerance(spark, large_sample_dir):
    sql = load_duckdb_sql("exact_distinct_events")
    expected = sorted(table_to_rows(run_duckdb(sql, large_sample_dir)))
    actual = sorted(
        monitoring.approx_distinct_events(spark, large_sample_dir).collect()
    )
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row[:3] == expected_row[:3]
        assert actual_row[3:] == pytest.approx(expected_row[3:], rel=0.03, abs=1)
