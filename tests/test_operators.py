"""Test the distributed operators against plain Python implementations on small inputs."""

import math
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from tests.compare import assert_same_rows, get_physical_plan
from tests.rows import make_df
from tickloom.operators import frames, groups
from tickloom.operators.components import connected_components
from tickloom.operators.merge import first_per_key
from tickloom.operators.ordered import asof_join, with_running_totals, with_neighbours
from tickloom.operators.percentiles import exact_percentiles
from tickloom.operators.trailing import with_trailing_totals

SECOND = timedelta(seconds=1)
SERIES_SCHEMA = "key string, at timestamp_ntz, value double"
PARAMETRIZE_BLOCKS = pytest.mark.parametrize("block", [None, SECOND, 10 * SECOND])


def generate_series_rows(seed):
    """Generate rows before and after the Unix epoch, with long gaps and widely varying magnitudes."""
    rng = random.Random(seed)
    seconds = [*range(-40, 60), *range(500, 540), 9000]
    return [
        {
            "key": key,
            "at": datetime(1970, 1, 1) + n * SECOND,
            "value": rng.choice([1e-9, 3.0, 1e18]),
        }
        for key, count in (("a", 90), ("b", 15), ("c", 1))
        for n in rng.sample(seconds, count)
    ]


def get_points_for_key(rows, row):
    return sorted(
        (other["at"], other["value"]) for other in rows if other["key"] == row["key"]
    )


@pytest.mark.parametrize("block_size", [None, 1, 7])
def test_running_totals(spark, block_size):
    df = spark.range(50).selectExpr("id % 3 AS key", "id", "id * 37 % 11 AS value")
    block = expr(f"id DIV {block_size}") if block_size else None
    value = col("value")
    result = with_running_totals(
        df, ["key"], ["id"], block, total=(F.sum, value), top=(F.max, value)
    )
    prefixes = {n: [m * 37 % 11 for m in range(n % 3, n + 1, 3)] for n in range(50)}
    assert_same_rows(
        result.collect(),
        [(n % 3, n, v[-1], sum(v), max(v)) for n, v in prefixes.items()],
    )


@PARAMETRIZE_BLOCKS
def test_neighbours(spark, block):
    rows = generate_series_rows(1)
    result = with_neighbours(make_df(spark, rows, SERIES_SCHEMA), ["key"], "at", block)
    expected = [
        (
            *row.values(),
            max(
                (ts for ts, _ in get_points_for_key(rows, row) if ts < row["at"]),
                default=None,
            ),
            min(
                (ts for ts, _ in get_points_for_key(rows, row) if ts > row["at"]),
                default=None,
            ),
        )
        for row in rows
    ]
    assert_same_rows(
        result.select("key", "at", "value", "previous.at", "next.at").collect(),
        expected,
    )


@PARAMETRIZE_BLOCKS
def test_asof_join(spark, block):
    left = generate_series_rows(2) * 2
    right = generate_series_rows(3)
    tolerance = 12 * SECOND
    result = asof_join(
        make_df(spark, left, SERIES_SCHEMA),
        make_df(spark, right, SERIES_SCHEMA),
        ["key"],
        col("at"),
        "at",
        tolerance,
        block,
    )

    def get_latest_match_time(row):
        timestamps = [
            ts
            for ts, _ in get_points_for_key(right, row)
            if row["at"] - tolerance <= ts <= row["at"]
        ]
        return max(timestamps, default=None)

    expected = [(*row.values(), get_latest_match_time(row)) for row in left]
    assert_same_rows(
        result.select("key", "at", "value", "match.at").collect(), expected
    )


@PARAMETRIZE_BLOCKS
def test_trailing_totals_preserve_precision_after_large_values(spark, block):
    rows = generate_series_rows(4)
    spans = {"short": 10 * SECOND, "long": 50 * SECOND}
    result = with_trailing_totals(
        make_df(spark, rows, SERIES_SCHEMA), ["key"], "at", "value", spans, block
    )

    def compute_totals(row, span):
        values = [
            value
            for ts, value in get_points_for_key(rows, row)
            if row["at"] - span <= ts <= row["at"]
        ]
        return len(values), math.fsum(values)

    expected = [
        (
            *row.values(),
            *compute_totals(row, spans["short"]),
            *compute_totals(row, spans["long"]),
        )
        for row in rows
    ]
    assert_same_rows(result.collect(), expected)


@pytest.mark.parametrize("bucket_bits", [0, 3, 20])
def test_exact_percentiles(spark, bucket_bits):
    rng = random.Random(5)
    values = {
        "many": [rng.randint(-40, 40) for _ in range(333)],
        "one": [7],
        "wide": [-(2**62), 0, 2**62],
    }
    rows = [
        {"key": key, "value": value} for key, group in values.items() for value in group
    ]
    percentiles = [1, 50, 99, 100]
    result = exact_percentiles(
        make_df(spark, rows, "key string, value bigint"),
        ["key"],
        "value",
        percentiles,
        bucket_bits,
    )
    expected = [
        (
            key,
            len(group),
            *(sorted(group)[-(-p * len(group) // 100) - 1] for p in percentiles),
        )
        for key, group in values.items()
    ]
    assert_same_rows(result.collect(), expected)


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = random.Random(6).sample(range(100, 400), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((50, leaf) for leaf in range(10, 40)),
        (1, 1),
        (3, 2),
        (2, 3),
    ]
    edges_df = make_df(
        spark, [{"a": a, "b": b} for a, b in edges], "a int, b int"
    ).repartition(7)
    expected = (
        {node: 100 for node in range(101, 400)}
        | dict.fromkeys([*range(11, 40), 50], 10)
        | {3: 2}
    )
    assert_same_rows(connected_components(edges_df).collect(), expected.items())


def test_first_per_key_sorts_nulls_last_and_selects_whole_row(spark):
    rows = [
        {"key": 1, "rank": None, "note": "a"},
        {"key": 1, "rank": 2.0, "note": "z"},
        {"key": 1, "rank": math.nan, "note": "b"},
        {"key": 2, "rank": None, "note": None},
    ]
    result = first_per_key(
        make_df(spark, rows, "key int, rank double, note string"),
        ["key"],
        ["rank"],
        n=F.count("*"),
    )
    assert_same_rows(result.collect(), [(1, 2.0, "z", 3), (2, None, None, 1)])


def test_expand_copies_spreads_heavily_duplicated_row_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(groups, "COPIES_PER_TASK", 100)
    expanded_df = groups.expand_copies(
        groups.collapse_copies(spark.range(950).select(lit("x")))
    )
    rows = expanded_df.select("copy_no", spark_partition_id()).collect()
    assert sorted(copy_no for copy_no, _ in rows) == list(range(1, 951))
    assert len({partition_id for _, partition_id in rows}) > 1


def test_size_estimates_stay_bounded_across_iterations(spark):
    df = spark.range(5)
    for _ in range(4):
        df = frames.checkpoint_to_parquet(df.join(df.hint("merge"), "id")).rows
    assert frames.estimate_size_bytes(df) < 10_000


def test_broadcasts_only_when_measured_size_is_within_limit(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_LIMIT_BYTES", 10_000)
    for length, expected_join in ((1, "BroadcastHashJoin"), (5_000, "SortMergeJoin")):
        checkpoint = frames.checkpoint_frame(
            spark.range(3).withColumn("text", lit("x" * length))
        )
        assert checkpoint.count == 3
        assert expected_join in get_physical_plan(
            spark.range(10).join(checkpoint.for_join(), "id")
        )
