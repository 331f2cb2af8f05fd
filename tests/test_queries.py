"""Test every query with a SQL equivalent against DuckDB on sample and edge-case data."""

import pytest

from tests.compare import assert_same_table, run_duckdb
from tests.rows import write_dataset
from tickloom.analytics import series
from tickloom.operators import frames, groups, merge, ordered
from tickloom.queries import get_all_queries, load_duckdb_sql
from tickloom.sources import layer, offsets

QUERIES = get_all_queries()

# These queries are approximate or iterative; other test modules cover them.
WITHOUT_SQL = {
    "approx_delivery_delay",
    "approx_distinct_events",
    "approx_price_quantiles",
    "large_move_risk",
    "plausible_price_bands",
    "quote_anomaly_scores",
    "similar_symbols",
    "simplify_price_lines",
    "stream_live_broker",
    "symbol_clusters",
}


def assert_matches_duckdb(spark, name, data_dir):
    assert_same_table(
        QUERIES[name](spark, data_dir), run_duckdb(load_duckdb_sql(name), data_dir)
    )


@pytest.mark.parametrize(
    "name",
    [
        "change_24h_check",
        "hourly_candles",
        "max_drawdown",
        "moving_averages",
        "price_history",
        "price_spikes",
        "smoothed_prices",
        "stream_price_alerts",
    ],
)
@pytest.mark.parametrize("rows_per_block", [1, ordered.MAX_ROWS_PER_BLOCK])
def test_splitting_skewed_symbols_into_blocks_preserves_results(
    spark, name, rows_per_block, awkward_dir, monkeypatch
):
    monkeypatch.setattr(ordered, "MAX_ROWS_PER_BLOCK", rows_per_block)
    monkeypatch.setattr(groups, "MAX_ROWS_PER_KEY", 200)
    monkeypatch.setattr(series, "MAX_SLIDING_ROWS", 200)
    monkeypatch.setattr(groups, "COPIES_PER_TASK", 2)
    assert_matches_duckdb(spark, name, awkward_dir)


@pytest.mark.parametrize("broadcast_limit", [0, frames.BROADCAST_LIMIT_BYTES])
@pytest.mark.parametrize(
    "name",
    [
        "drain_topic",
        "event_id_audit",
        "recover_lost_messages",
        "stream_producer_sessions",
    ],
)
def test_large_table_join_strategies_preserve_results(
    spark, name, broadcast_limit, awkward_dir, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    monkeypatch.setattr(merge, "LARGE_KEY_SET_BYTES", 0)
    monkeypatch.setattr(offsets, "MAX_FILTERED_PARTITIONS", 0)
    assert_matches_duckdb(spark, name, awkward_dir)


@pytest.mark.parametrize("broadcast_limit", [0, frames.BROADCAST_LIMIT_BYTES])
def test_id_lookup_by_date_preserves_results(
    spark, broadcast_limit, awkward_dir, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    monkeypatch.setattr(layer, "MAX_SCANNED_ID_BYTES", 0)
    assert_matches_duckdb(spark, "ingest_run", awkward_dir)


@pytest.mark.parametrize(
    "name",
    [
        *sorted(WITHOUT_SQL),
        *(
            "ingest_run",
            "comovement_groups",
            "next_hour_forecast",
            "stream_replay_safe_load",
        ),
    ],
)
def test_empty_input_returns_no_rows(spark, name, tmp_path):
    assert QUERIES[name](spark, write_dataset(tmp_path)).collect() == []
