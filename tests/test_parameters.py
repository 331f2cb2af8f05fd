"""Test non-default parameters against the DuckDB queries with the same values substituted."""

from datetime import datetime, timedelta

import pytest

from tests.compare import assert_same_table, run_duckdb
from tickloom.analytics import series, serving, smoothing
from tickloom.monitoring import feed
from tickloom.queries import AS_OF, load_duckdb_sql, loading, monitoring
from tickloom.sources.dataset import Dataset

MINUTE = timedelta(minutes=1)


@pytest.fixture
def silver(spark, awkward_dir):
    return Dataset(spark, awkward_dir).read("silver_prices")


@pytest.fixture
def bronze(spark, awkward_dir):
    return Dataset(spark, awkward_dir).read("bronze_events")


@pytest.fixture
def check(awkward_dir):
    def assert_matches_duckdb(result, query_name, replacements):
        sql = load_duckdb_sql(query_name)
        for old, new in replacements.items():
            assert old in sql
            sql = sql.replace(old, new)
        assert_same_table(result, run_duckdb(sql, awkward_dir))

    return assert_matches_duckdb


def test_silver_merge_and_quality_gate_with_longer_lookback(spark, awkward_dir, check):
    replacements = {"23:30:00": "20:00:00"}
    check(
        loading.merge_silver(spark, awkward_dir, lookback=270 * MINUTE),
        "merge_silver",
        replacements,
    )
    result = monitoring.quality_gate(spark, awkward_dir, lookback=270 * MINUTE)
    check(result, "quality_gate", replacements)


def test_no_rows_failure_reports_configured_lookback(spark, awkward_dir):
    result = monitoring.quality_gate(
        spark, awkward_dir, datetime(2027, 1, 1), 90 * MINUTE
    )
    assert result.first().failures == "no rows landed in Silver in the last 90 minutes"


def test_quality_gate_history_with_shorter_run_interval(bronze, check):
    result = feed.replay_quality_gate(
        bronze, datetime(2026, 3, 5), AS_OF, MINUTE, 720 * MINUTE
    )
    check(result, "quality_gate_history", {"5 MINUTE": "1 MINUTE", "1 HOUR": "12 HOUR"})


def test_feed_gaps_with_lower_threshold(silver, bronze, check):
    check(
        feed.feed_gaps(silver, bronze, 25 * MINUTE),
        "feed_gaps",
        {"1 HOUR": "25 MINUTE"},
    )


def test_prices_as_of_with_end_time_not_aligned_to_step(silver, check):
    result = serving.prices_as_of(
        silver, datetime(2026, 3, 5, 1), datetime(2026, 3, 9), 70 * MINUTE
    )
    check(result, "point_in_time_prices", {"1 HOUR": "70 MINUTE"})


def test_daily_candles(silver, check):
    result = series.candles(silver, timedelta(days=1))
    replacements = {"'hour'": "'day'", "1 HOUR": "1 DAY", "hour_start": "period_start"}
    check(result, "hourly_candles", replacements)


def test_cross_rates_with_rarely_polled_base_symbol(silver, check):
    result = series.cross_rates(silver, "AB", 20 * MINUTE)
    check(result, "cross_rates", {"quorvath": "AB", "5 MINUTE": "20 MINUTE"})


def test_smoothed_prices_with_short_half_life(silver, check):
    result = smoothing.smoothed_prices(silver, 5 * MINUTE)
    check(result, "smoothed_prices", {"3600e6": "300e6"})
