"""Producer monitoring: watchlist coverage and polling cadence."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, count_if, expr

from tickloom.functions.clock import seconds_between
from tickloom.operators.frames import checkpoint_frame, union_all
from tickloom.operators.ordered import with_neighbours
from tickloom.operators.snapshots import parse_snapshots
from tickloom.operators.watchlists import poll_interval_seconds, explode_watchlists


def watchlist_coverage(configs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Count usable polls per producer and symbol, and how many returned the symbol and a price."""
    # An empty JSON object still counts as a poll and produces a row with a null symbol.
    responses = checkpoint_frame(
        parse_snapshots(snapshots)
        .filter("quotes IS NOT NULL")
        .selectExpr(
            "producer_id", "polled_at", "explode_outer(quotes) AS (symbol, quote)"
        )
        .groupBy("producer_id", "symbol", "polled_at")
        .agg(expr("bool_or(quote.usd IS NOT NULL) AS priced"))
    ).rows
    poll_counts = responses.groupBy("producer_id").agg(
        count_distinct("polled_at").alias("polls")
    )
    returned_symbols = responses.filter("symbol IS NOT NULL")
    return (
        union_all(returned_symbols, explode_watchlists(configs))
        .groupBy("producer_id", "symbol")
        .agg(
            expr("bool_or(polled_at IS NULL) AS requested"),
            count("polled_at").alias("returned_polls"),
            count_if("priced").alias("priced_polls"),
        )
        .join(poll_counts, "producer_id", "left")
        .selectExpr(
            "producer_id",
            "symbol",
            "requested",
            "coalesce(polls, 0) AS polls",
            "returned_polls",
            "priced_polls",
        )
    )


def poll_cadence(configs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Count each producer's total, unusable and missed polls, given its configured interval."""
    polls = checkpoint_frame(
        parse_snapshots(snapshots)
        .groupBy("producer_id", "polled_at")
        .agg(expr("bool_and(quotes IS NULL) AS unusable"))
    ).rows
    # Intervals are whole seconds, so truncating gaps to seconds doesn't change the missed count.
    # Pre-aggregating by gap length keeps a high-volume producer from skewing the join.
    gaps = (
        with_neighbours(polls, ["producer_id"], "polled_at")
        .groupBy(
            "producer_id",
            seconds_between("previous.polled_at", "polled_at").alias("gap"),
        )
        .agg(count("*").alias("polls"), count_if("unusable").alias("unusable"))
    )
    missed_polls_expr = "polls * greatest(gap DIV interval_seconds - 1, 0)"
    return (
        gaps.join(
            configs.select("producer_id", "poll_interval_seconds"),
            "producer_id",
            "full",
        )
        .withColumn("interval_seconds", poll_interval_seconds())
        .groupBy("producer_id", "interval_seconds")
        .agg(
            expr("coalesce(sum(polls), 0) AS polls"),
            expr("coalesce(sum(unusable), 0) AS unusable_polls"),
            expr("max(gap) AS longest_gap_seconds"),
            expr(f"coalesce(sum({missed_polls_expr}), 0) AS missed_polls"),
        )
    )
