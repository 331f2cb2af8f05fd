"""Tests for physical plan properties that affect performance on large inputs."""

import re

import pytest

from tests.compare import get_physical_plan
from tickloom.operators import groups
from tickloom.queries import get_all_queries, events, monitoring, prices

USES_NUMPY = {
    "plausible_price_bands",
    "similar_symbols",
    "simplify_price_lines",
    "watchlist_correlations",
}
READ_ONLY = {
    name: query
    for name, query in get_all_queries().items()
    if query.__module__ in (monitoring.__name__, prices.__name__)
}


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_avoids_cross_joins_global_windows_and_unneeded_udfs(
    spark, sample_dir, name, monkeypatch
):
    monkeypatch.setattr(groups, "MAX_ROWS_PER_KEY", 300)
    plan = get_physical_plan(READ_ONLY[name](spark, sample_dir))
    assert not re.search("CartesianProduct|BroadcastNestedLoopJoin|EvalPython", plan)
    assert not ("Window" in plan and "SinglePartition" in plan)
    assert ("InArrow" in plan) == (name in USES_NUMPY)


def test_quality_gate_pushes_down_time_filter_and_prunes_columns(spark, sample_dir):
    plan = get_physical_plan(monitoring.quality_gate(spark, sample_dir))
    assert "GreaterThanOrEqual(ingested_at,2026-03-08T23:30)" in plan
    assert "ReadSchema: struct<price_usd:double,ingested_at:timestamp_ntz>" in plan


def test_latest_prices_uses_partial_aggregation_and_single_shuffle(spark, sample_dir):
    plan = get_physical_plan(prices.latest_prices(spark, sample_dir))
    assert "partial_max" in plan and len(re.findall(r"\) Exchange", plan)) == 1


def test_top_movers_applies_window_group_limit_before_shuffle(spark, sample_dir):
    assert "row_number(), 10, Partial" in get_physical_plan(
        prices.top_movers(spark, sample_dir)
    )


def test_filtering_decoded_messages_does_not_parse_them_again(spark, sample_dir):
    assert (
        get_physical_plan(events.dedupe_events(spark, sample_dir)).count(
            "regexp_replace("
        )
        == 1
    )
