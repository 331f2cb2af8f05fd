"""Sharding by consistent hashing with virtual nodes and bounded loads.

Based on Mirrokni, Thorup and Zadimoghaddam, "Consistent Hashing with Bounded Loads" (2018). A key
maps to the next virtual node clockwise, and overflows to later nodes if that node's shard is full.
Keys in the same arc share a probe sequence, so assignments are computed from per-arc counts, whose
number is fixed by the ring. Each row's shard is then looked up by its rank within its arc.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    row_number,
    xxhash64,
)
from pyspark.sql.types import StructType

from tickloom.llm.columns import unnest_columns, nest_columns
from tickloom.operators.frames import create_small_df

_SEGMENT_SCHEMA = "cell int, first_rank long, end_rank long, shard int, first_slot long"


@dataclass(frozen=True)
class Ring:
    """A hash ring: virtual node positions in clockwise order, and the shard that owns each."""

    positions: np.ndarray
    owners: list[int]

    @classmethod
    def of(cls, num_shards: int, virtual_nodes: int) -> "Ring":
        """Build a ring. A shard's node positions are independent of the number of shards."""
        names = (
            f"{shard}/{node}"
            for shard in range(num_shards)
            for node in range(virtual_nodes)
        )
        hashes = [xxhash.xxh64_intdigest(name.encode()) for name in names]
        positions = np.array(hashes, np.uint64).view(np.int64)
        order = np.argsort(positions)
        return cls(positions[order], (order // virtual_nodes).tolist())

    def arc(self, position: Column) -> Column:
        """Return the index of the first node at or after ``position``."""

        @arrow_udf("int")
        def successor(points: pa.Array) -> pa.Array:
            indices = np.searchsorted(self.positions, points.to_numpy())
            return pa.array(indices % len(self.positions), pa.int32())

        return successor(position)


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    *,
    key: str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = 256,
    lanes: int = 8,
) -> DataFrame:
    """Add ``shard`` (0 to ``num_shards`` - 1) and ``slot``, a contiguous row index per shard.

    Each shard is capped at ``1 + slack`` times the mean row count, rounded up. Without slack,
    shard sizes differ by at most one; with it, fewer rows move when shards are added.

    Each arc is salted by ``doc_id`` into ``lanes`` buckets for ranking; increase it if ``key`` is
    heavily skewed. ``num_shards * virtual_nodes * lanes`` bounds the data collected and broadcast.
    ``docs`` is read twice and must be deterministic.

    Null keys are hashed like any other, and document text is not inspected. Duplicate keys and
    duplicate rows each get their own slot and overflow as usual. An empty input returns no rows.
    """
    if min(num_shards, virtual_nodes, lanes) < 1 or slack < 0:
        raise ValueError(
            "shards, virtual_nodes and lanes must be positive, slack not negative"
        )
    ring = Ring.of(num_shards, virtual_nodes)
    df = nest_columns(
        docs, position=xxhash64(key), lane=pmod(F.hash("doc_id"), lit(lanes))
    )
    df = df.withColumn("cell", ring.arc(col("position")) * lanes + col("lane"))

    histogram = df.groupBy("cell").count().toArrow().to_pydict()
    cell_counts = dict(sorted(zip(histogram["cell"], histogram["count"], strict=True)))
    capacities = _compute_shard_capacities(sum(cell_counts.values()), num_shards, slack)
    segments = create_small_df(
        docs.sparkSession,
        _assign_ring_segments(ring, lanes, cell_counts, capacities),
        StructType.fromDDL(_SEGMENT_SCHEMA),
    )

    cell_window = Window.partitionBy("cell").orderBy("position", "row.doc_id")
    ranked_df = df.withColumn("rank", row_number().over(cell_window) - 1)
    in_segment = col("rank").between(col("first_rank"), col("end_rank") - 1)
    assigned_df = ranked_df.join(
        broadcast(segments), (ranked_df.cell == segments.cell) & in_segment, "left"
    )
    return unnest_columns(
        assigned_df, shard=col("shard"), slot=expr("first_slot + rank - first_rank")
    )


def _compute_shard_capacities(
    num_rows: int, num_shards: int, slack: float
) -> list[int]:
    if slack:
        return [math.ceil((1 + slack) * num_rows / num_shards)] * num_shards
    return [
        num_rows // num_shards + (shard < num_rows % num_shards)
        for shard in range(num_shards)
    ]


def _assign_ring_segments(
    ring: Ring, lanes: int, cell_counts: dict[int, int], capacities: list[int]
) -> Iterator[tuple]:
    """Yield rank ranges and their shards. All keys probe one node before any probes the next."""
    loads = [0] * len(capacities)
    pending, hops = dict(cell_counts), 0
    while pending:
        for cell, remaining in pending.items():
            shard = ring.owners[(cell // lanes + hops) % len(ring.owners)]
            num_assigned = min(remaining, capacities[shard] - loads[shard])
            if num_assigned:
                first_rank = cell_counts[cell] - remaining
                yield cell, first_rank, first_rank + num_assigned, shard, loads[shard]
                loads[shard] += num_assigned
                pending[cell] -= num_assigned
        pending = {cell: remaining for cell, remaining in pending.items() if remaining}
        hops += 1
