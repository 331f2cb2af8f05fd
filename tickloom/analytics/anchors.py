"""Track an anchor price that resets to each price that breaches an alert threshold.

Each alert sets the anchor for the next, but no task scans a whole series row by row. Within a time
block, a vectorised search finds the next alert for every point as a candidate anchor. For any
initial anchor, a block's first alert is a new running high or low of that block. Each block of a
hot symbol is therefore summarised by these few points and the final anchor that each leads to.
Chaining the summaries gives every block's actual initial anchor, from which its alerts are
computed independently.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tickloom.functions.clock import time_bucket_index
from tickloom.operators.frames import union_all

_SUMMARY_SCHEMA = (
    "symbol string, block bigint, prices binary, exits binary, alerts binary"
)
_ENTRY_SCHEMA = "symbol string, block bigint, price_usd double, alert_no bigint"
_STEP_SCHEMA = (
    "symbol string, ingested_at timestamp_ntz, price_usd double, alert_no bigint,"
    " anchor_price double"
)


@dataclass(frozen=True)
class AlertThresholds:
    """A price of at least ``up`` times the anchor, or at most ``down`` times, raises an alert."""

    up: float
    down: float

    def steps(
        self, points: DataFrame, anchors: DataFrame, block_duration: timedelta | None
    ) -> DataFrame:
        """Return the points that reset the anchor, with ``alert_no`` and the old ``anchor_price``.

        ``anchors`` holds the prior state: ``symbol``, ``price_usd`` and ``alert_no``. The initial
        anchor of each series or block is also returned, with a null ``anchor_price``.
        """
        if block_duration is None:
            timeline = union_all(points, anchors).withColumn(
                "block", lit(0).cast("bigint")
            )
        else:
            points = points.withColumn(
                "block", time_bucket_index("ingested_at", block_duration)
            )
            summaries = points.groupBy("symbol", "block").applyInArrow(
                lambda rows: self._summarise(rows), _SUMMARY_SCHEMA
            )
            initial_anchors = (
                union_all(summaries, anchors)
                .repartition("symbol")
                .sortWithinPartitions("symbol", "block")
                .mapInArrow(lambda batches: self._chain(batches), _ENTRY_SCHEMA)
            )
            timeline = union_all(points, initial_anchors)
        return (
            timeline.repartition("symbol", "block")
            .sortWithinPartitions("symbol", "block", "ingested_at")
            .mapInArrow(lambda batches: self._follow(batches), _STEP_SCHEMA)
        )

    def _next_alerts(self, prices: np.ndarray) -> np.ndarray:
        """Return the next alert's index for each candidate anchor, or ``len(prices)`` if none."""
        # Sparse tables: level k holds the max and min of the 2^k prices starting at each index.
        # A NaN sentinel terminates every search.
        highs = [np.append(prices, np.nan)]
        lows = [np.append(prices, np.nan)]
        while (width := 2 ** (len(highs) - 1)) < len(prices):
            highs.append(np.maximum(highs[-1], np.roll(highs[-1], -width)))
            lows.append(np.minimum(lows[-1], np.roll(lows[-1], -width)))
        next_idx = np.arange(1, len(prices) + 1)
        for level in reversed(range(len(highs))):
            high = highs[level][next_idx]
            low = lows[level][next_idx]
            next_idx += (
                (high < self.up * prices) & (low > self.down * prices)
            ) * 2**level
        return next_idx

    def _summarise(self, block: pa.Table) -> pa.Table:
        prices = block.sort_by("ingested_at")["price_usd"].to_numpy()
        next_idx = self._next_alerts(prices)
        alert_counts = (next_idx < len(prices)).astype(np.int64)
        last_idx = np.where(alert_counts, next_idx, np.arange(len(prices)))
        while alert_counts[last_idx].any():
            last_idx, alert_counts = (
                last_idx[last_idx],
                alert_counts + alert_counts[last_idx],
            )
        running_extremes = np.stack(
            [np.maximum.accumulate(prices), np.minimum.accumulate(prices)]
        )
        is_new_extreme = np.append(True, np.diff(running_extremes).any(axis=0))
        columns = {"prices": prices, "exits": prices[last_idx], "alerts": alert_counts}
        serialised = {
            name: [values[is_new_extreme].tobytes()] for name, values in columns.items()
        }
        return pa.table(
            {"symbol": block["symbol"][:1], "block": block["block"][:1]} | serialised
        )

    def _chain(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Derive each block's initial anchor from the symbol's stored anchor and block summaries."""
        symbol = anchor = alert_no = None
        for batch in batches:
            initial_anchors = []
            for row in batch.to_pylist():
                if row["symbol"] != symbol:
                    symbol = row["symbol"]
                    anchor = row["price_usd"]
                    alert_no = row["alert_no"]
                if row["block"] is None:
                    continue
                prices = np.frombuffer(row["prices"])
                final_anchors = np.frombuffer(row["exits"])
                alert_counts = np.frombuffer(row["alerts"], np.int64)
                if anchor is None:
                    anchor = final_anchors[0]
                    alert_no = alert_counts[0]
                    continue
                initial_anchors.append((symbol, row["block"], anchor, alert_no))
                is_breach = (prices >= self.up * anchor) | (
                    prices <= self.down * anchor
                )
                if is_breach.any():
                    anchor = final_anchors[is_breach.argmax()]
                    alert_no = alert_no + 1 + alert_counts[is_breach.argmax()]
            if initial_anchors:
                columns = [
                    pa.array(column) for column in zip(*initial_anchors, strict=True)
                ]
                yield pa.record_batch(
                    columns, ["symbol", "block", "price_usd", "alert_no"]
                )

    def _follow(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Trace the alert chain from each block's first row using vectorised pointer jumping."""
        carryover = []
        for batch in batches:
            rows = pa.concat_batches([*carryover, batch])
            keys = [
                rows[key].dictionary_encode().indices.to_numpy()
                for key in ("symbol", "block")
            ]
            is_block_start = np.append(True, np.diff(keys).any(axis=0))
            block_ids = np.cumsum(is_block_start) - 1
            prices = rows["price_usd"].to_numpy()
            next_idx = self._next_alerts(prices)
            block_ends = np.searchsorted(block_ids, block_ids, "right")
            jumps = np.append(
                np.where(next_idx < block_ends, next_idx, len(rows)), len(rows)
            )
            visited = np.append(is_block_start, True)
            while not visited[jumps[visited]].all():
                visited[jumps[visited]] = True
                jumps = jumps[jumps]

            anchor_idx = np.flatnonzero(visited[:-1])
            chain_starts = np.flatnonzero(is_block_start[anchor_idx])[
                block_ids[anchor_idx]
            ]
            base_alert_nos = pc.fill_null(rows["alert_no"], 0).to_numpy()[
                anchor_idx[chain_starts]
            ]
            alert_nos = pa.array(
                base_alert_nos + np.arange(len(anchor_idx)) - chain_starts
            )
            field_idx = rows.schema.get_field_index("alert_no")
            steps = rows.take(anchor_idx).set_column(
                field_idx, rows.schema.field(field_idx), alert_nos
            )
            carryover = [steps[-1:]]
            previous_anchors = pa.array(
                np.roll(prices[anchor_idx], 1), mask=is_block_start[anchor_idx]
            )
            steps = steps.select(["symbol", "ingested_at", "price_usd", "alert_no"])
            yield steps.append_column("anchor_price", previous_anchors)
