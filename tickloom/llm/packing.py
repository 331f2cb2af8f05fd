"""Bin packing of documents into as few training sequences as possible.

Documents are split only if they exceed the sequence length. The pieces are hash-partitioned into
bounded-size cohorts, each a representative sample of the length distribution. Each cohort is packed
by an island-model genetic algorithm (see :mod:`tickloom.llm.genetic`). An epoch is one Spark stage,
and the shuffle between epochs migrates every island's best packing to the next island in its ring.
That shuffle carries only the pieces' lengths, not their tokens.

A final pass pools the underfilled sequences of all cohorts by fill level and repacks them.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    raise_error,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tickloom.llm.arrays import (
    SLICE_BYTES,
    binary_array,
    positions_in_runs,
    spans_by_size,
)
from tickloom.llm.columns import text_or_empty, unnest_columns, nest_columns
from tickloom.llm.genetic import Island
from tickloom.llm.tokens import library_encoder, distribute_tokenizer
from tickloom.operators.frames import checkpoint_frame

SEQUENCE_TOKENS = 4096

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_ISLAND_SCHEMA = "cohort long, island int, sizes array<int>, packings array<binary>"
_SLOT_SCHEMA = (
    "cohort long, item int, size int, sequence_id long, offset long, fill long"
)


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm parameters. Each island produces ``children`` offspring per epoch."""

    cohort_pieces: int = 4096
    islands: int = 3
    epochs: int = 3
    population: int = 6
    children: int = 30
    seed: int = 0


def tokenize_into_pieces(
    docs: DataFrame,
    *,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer: str | None = None,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian 32-bit integers). A null or empty text yields one piece containing
    only ``end_id``. Null document ids and duplicate rows are preserved. Other columns are ignored.
    """
    get_encoder = distribute_tokenizer(docs.sparkSession, tokenizer, library_encoder)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in spans_by_size(
                pc.binary_length(batch["text"]), SLICE_BYTES
            ):
                ids, offsets = get_encoder()(batch["text"][start:end], end_id)
                counts = -(-np.diff(offsets) // capacity)
                doc_idx = np.repeat(np.arange(end - start), counts)
                piece_idx = positions_in_runs(counts)
                bounds = np.append(offsets[doc_idx] + piece_idx * capacity, len(ids))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(start + doc_idx),
                        "piece": piece_idx.astype(np.int32),
                        "start": piece_idx * capacity,
                        "length": np.diff(bounds),
                        "ids": binary_array(ids.astype("<u4"), bounds),
                    }
                )

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(tokenize_and_split, _PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    config: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Add ``sequence_id`` and a contiguous ``offset`` to rows of ``doc_id``, ``piece``, ``length``.

    Uses no more sequences than best-fit decreasing applied per cohort. The result is deterministic
    for the same rows and settings. Ties in length are broken by ``doc_id`` and ``piece``, and each
    duplicate row gets its own slot. A null length is treated as 0, and a length outside 0 to
    ``capacity`` raises an error. Empty input returns no rows.
    """
    length = coalesce(col("length"), lit(0))
    length_error = raise_error(lit(f"a piece must have 0 to {capacity} tokens"))
    size = when(length.between(0, capacity), length.cast("int")).otherwise(length_error)
    checkpointed = checkpoint_frame(nest_columns(pieces, size=size))
    n_cohorts = math.ceil(checkpointed.count / config.cohort_pieces) or 1
    hash_cols = ("row.doc_id", "row.piece", "size")
    rows = checkpointed.rows.withColumn(
        "cohort", pmod(xxhash64(*hash_cols), lit(n_cohorts))
    )

    sizes = rows.groupBy("cohort").agg(sort_array(collect_list("size")).alias("sizes"))
    slots = _evolve(sizes, n_cohorts, capacity, config)
    if n_cohorts > 1:
        slots = _repack_underfilled(
            checkpoint_frame(slots).rows, n_cohorts, capacity, config
        )
    sorted_slots = sort_array(collect_list(struct("item", "sequence_id", "offset")))
    assignments = slots.groupBy("cohort").agg(
        sorted_slots["sequence_id"].alias("sequences"),
        sorted_slots["offset"].alias("offsets"),
    )
    size_window = Window.partitionBy("cohort").orderBy(
        "size", "row.doc_id", "row.piece"
    )
    numbered = rows.withColumn("item", row_number().over(size_window) - 1)
    # Use the cohort as the only join key to reuse the window's partitioning.
    assigned = numbered.join(assignments.hint("merge"), "cohort")
    return unnest_columns(
        assigned, sequence_id=expr("sequences[item]"), offset=expr("offsets[item]")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``: ``ids``, ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def _evolve(
    sizes: DataFrame, n_cohorts: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Return each cohort's best packing as one slot per ``item``, numbered in order of size."""
    n_partitions = _num_partitions(sizes, n_cohorts, config)
    islands = sizes.select(
        "cohort",
        explode(sequence(lit(0), lit(config.islands - 1))).alias("island"),
        "sizes",
        array().cast("array<binary>").alias("packings"),
    )
    for epoch in range(config.epochs):
        grouped = islands.repartition(n_partitions, "cohort", "island").groupBy(
            "cohort", "island"
        )
        islands = grouped.applyInArrow(
            _make_epoch_fn(epoch, capacity, config), _ISLAND_SCHEMA
        )

    def select_best_packing(candidates: pa.Table) -> pa.Table:
        island, packings = _load_island(candidates, capacity, [config.seed])
        bins = max(packings, key=island.fitness)
        cohort = candidates["cohort"][0]
        items = np.arange(len(bins), dtype=np.int32)
        pieces = pa.table({"cohort": pa.repeat(cohort, len(bins)), "item": items})
        return _assign_slots(
            pieces,
            island.sizes,
            bins,
            np.arange(len(bins)) * n_cohorts + cohort.as_py(),
        )

    return islands.groupBy("cohort").applyInArrow(select_best_packing, _SLOT_SCHEMA)


def _repack_underfilled(
    slots: DataFrame, n_cohorts: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Repack the pieces of all underfilled sequences in pools of roughly cohort size."""
    underfilled = slots.filter(col("fill") < capacity)
    # There is one row per fill level, so the unpartitioned window has at most ``capacity`` rows.
    preceding_count = F.sum("count").over(Window.orderBy("fill")) - col("count")
    fill_levels = (
        underfilled.groupBy("fill").count().withColumn("before", preceding_count)
    )
    pool_id = expr(
        f"(before + pmod(xxhash64(sequence_id), count)) div {config.cohort_pieces}"
    )

    def repack(pieces: pa.Table) -> pa.Table:
        pieces = pieces.sort_by([("cohort", "ascending"), ("item", "ascending")])
        sequence_ids, current_bins = np.unique(
            pieces["sequence_id"].to_numpy(), return_inverse=True
        )
        rng = np.random.default_rng([config.seed, pieces["pool"][0].as_py()])
        island = Island(pieces["size"].to_numpy().astype(np.int64), capacity, rng)
        # Include the current packing so the result never needs more sequence ids than the pool has.
        candidates = [current_bins.astype(np.int32), *island.found(config.population)]
        best = island.evolve(
            candidates, config.population, config.children * config.epochs
        )[0]
        return _assign_slots(pieces, island.sizes, best, sequence_ids)

    pooled = underfilled.join(broadcast(fill_levels), "fill").select(
        *slots.columns, pool_id.alias("pool")
    )
    pools = pooled.repartition(
        _num_partitions(slots, n_cohorts, config), "pool"
    ).groupBy("pool")
    return slots.filter(col("fill") == capacity).unionByName(
        pools.applyInArrow(repack, _SLOT_SCHEMA)
    )


def _assign_slots(
    pieces: pa.Table, sizes: np.ndarray, bins: np.ndarray, sequence_ids: np.ndarray
) -> pa.Table:
    """Assign each piece its bin's sequence id and a contiguous offset within that sequence."""
    order = np.argsort(bins, kind="stable")
    starts = np.cumsum(sizes[order]) - sizes[order]
    offsets = np.empty_like(sizes)
    offsets[order] = starts - starts[np.searchsorted(bins[order], bins[order])]
    return pa.table(
        {
            "cohort": pieces["cohort"],
            "item": pieces["item"],
            "size": sizes.astype(np.int32),
            "sequence_id": sequence_ids[bins],
            "offset": offsets,
            "fill": np.bincount(bins, sizes).astype(np.int64)[bins],
        }
    )


def _num_partitions(df: DataFrame, n_cohorts: int, config: EvolutionConfig) -> int:
    # These rows are small but CPU-intensive, so partitions should not be sized by bytes.
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(min(n_cohorts * config.islands, 2 * cores), n_cohorts // 256)


def _make_epoch_fn(epoch: int, capacity: int, config: EvolutionConfig):
    def run_epoch(rows: pa.Table) -> pa.Table:
        cohort = rows["cohort"][0].as_py()
        island_id = rows["island"][0].as_py()
        island, packings = _load_island(
            rows, capacity, [config.seed, cohort, island_id, epoch]
        )
        packings = packings or island.found(config.population)
        survivors = [
            p.tobytes()
            for p in island.evolve(packings, config.population, config.children)
        ]
        next_epoch_rows = {
            "cohort": [cohort, cohort],
            "island": pa.array(
                [island_id, (island_id + 1) % config.islands], pa.int32()
            ),
            "sizes": pa.array([island.sizes, None], pa.list_(pa.int32())),
            "packings": [survivors, survivors[:1]],
        }
        return pa.table(next_epoch_rows)

    return run_epoch


def _load_island(
    rows: pa.Table, capacity: int, seed: list[int]
) -> tuple[Island, list[np.ndarray]]:
    """Load a cohort's sizes and packings, sorting the packings to be independent of row order."""
    sizes = rows["sizes"].drop_null()[0].values.to_numpy().astype(np.int64)
    packings = sorted(pc.list_flatten(rows["packings"]).to_pylist())
    island = Island(sizes, capacity, np.random.default_rng(seed))
    return island, [np.frombuffer(packing, np.int32) for packing in packings]
