"""Near-duplicate detection using weighted MinHash over TF-IDF word shingles.

1. Deduplicate identical texts, with map-side aggregation, and store them in bounded-size blocks.
2. Shuffle each block's shingle counts to hash buckets, which compute exact document frequencies and
   send each block its shingles that occur in multiple texts. No global shingle table is stored.
3. Compute each text's signature (see :mod:`tickloom.llm.weighted_minhash`) and its LSH bands.
4. Verify candidates that share an LSH bucket by exact weighted Jaccard similarity and cluster the
   matches (see :mod:`tickloom.llm.linking`).

Texts, words and shingles are identified by 64-bit hashes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    first,
    inline,
    octet_length,
    struct,
    xxhash64,
)

from tickloom.llm import parcels
from tickloom.llm.arrays import (
    SLICE_BYTES,
    list_array,
    lengths_to_offsets,
    positions_in_runs,
    release_memory,
    run_starts,
    sequence_hash,
    spans_by_size,
    word_hashes,
)
from tickloom.llm.columns import text_or_empty, unnest_columns, nest_columns
from tickloom.llm.linking import Jaccard, cluster_lsh_buckets
from tickloom.llm.stages import scale_shuffle_partitions, settle
from tickloom.llm.union_find import with_canonical_positions
from tickloom.llm.weighted_minhash import WeightedSampler, weighted_jaccard
from tickloom.operators.frames import MaterializedFrame
from tickloom.session import session_settings

# Bytes of text per hash bucket. A task aggregates the shingles of one bucket at a time.
_TEXT_BYTES_PER_BUCKET = 3 * 2**20

# Keep Arrow batches small: the executor and its Python worker hold several copies of each.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 * SLICE_BYTES)}

_PACKED_RECORDS_SCHEMA = "route long, parcel array<binary>"
_SIGNATURE_SCHEMA = "node long, buckets array<long>, holders array<long>"


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity and LSH parameters for near-duplicate detection.

    A shingle that occurs ``tf`` times in a text, and in ``df`` of the ``n`` distinct texts, has
    weight ``(1 + ln tf) * (idf_floor + ln(n / df) / ln n)``. Near-duplicates inflate the document
    frequency of their shared shingles, so without an IDF floor the largest clusters would be
    compared on their differences alone.

    A pair with similarity ``s`` shares a band with probability ``1 - (1 - s^band_size)^bands``,
    which by default is 0.9993 at the threshold.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    idf_floor: float = 1.0
    bands: int = 24
    band_size: int = 6

    def __post_init__(self) -> None:
        if self.idf_floor <= 0:
            raise ValueError("idf_floor must be positive")


def mark_near_duplicates(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Add ``class_id``, the minimum ``doc_id`` in each row's near-duplicate cluster.

    Texts are lowercased and split on ASCII whitespace, without truncation. A text shorter than a
    shingle becomes a single shingle, so null, empty and blank texts form one cluster. Duplicate
    rows are all retained and share a cluster. A cluster whose ids are all null has a null
    ``class_id``. Empty input returns no rows.
    """
    clustered = _with_representatives(docs, config)
    return unnest_columns(clustered, class_id=coalesce("keeper.doc_id", "row.doc_id"))


def drop_near_duplicates(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Keep exactly one row with the minimum id from each :func:`mark_near_duplicates` cluster."""
    clustered = _with_representatives(docs, config)
    canonical = clustered.where("keeper.node = node AND keeper.doc_id <=> row.doc_id")
    return unnest_columns(
        clustered.where("keeper IS NULL").union(canonical.dropDuplicates(["node"]))
    )


def _with_representatives(docs: DataFrame, config: NearDedupConfig) -> DataFrame:
    keyed = nest_columns(docs, node=xxhash64(text_or_empty()))
    with session_settings(docs.sparkSession, _SMALL_BATCH_CONF):
        representatives = _find_representatives(keyed, config)
    return keyed.join(representatives.for_join(), "node", "left")


def _find_representatives(
    keyed: DataFrame, config: NearDedupConfig
) -> MaterializedFrame:
    texts = settle(
        keyed.select("node", "row.doc_id", "row.text")
        .groupBy("node")
        .agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("copies"),
            first(text_or_empty()).alias("text"),
        )
        .withColumn("route", _assign_block_ids(octet_length("text")))
    )
    n_buckets = texts.size_bytes // _TEXT_BYTES_PER_BUCKET + 1
    with scale_shuffle_partitions(keyed.sparkSession, n_buckets):
        shared_shingles = settle(_find_shared_shingles(texts, n_buckets, config)).rows
        signatures = settle(_compute_lsh_buckets(texts, shared_shingles, config)).rows

    def lookup_values(nodes: DataFrame) -> DataFrame:
        joined = texts.rows.join(nodes, "node").join(
            signatures.join(nodes, "node"), "node"
        )
        return joined.select("node", struct("text", "holders").alias("value"))

    forest = cluster_lsh_buckets(
        signatures, lookup_values, _build_jaccard(texts.count, config)
    )
    sort_key = struct(col("doc_id").isNull().alias("nameless"), "doc_id", "node")
    positioned = texts.rows.withColumn("place", sort_key)
    return settle(
        with_canonical_positions(
            positioned, positioned.where("copies > 1"), forest
        ).drop("place")
    )


def _assign_block_ids(sizes: Column) -> Column:
    """Group consecutive rows into blocks of about ``SLICE_BYTES``, with globally unique ids."""

    @arrow_udf("long")
    def assign_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        base_id = TaskContext.get().partitionId() << 32
        total_bytes = 0
        for batch in batches:
            # Apply a minimum size to account for the per-text cost of a signature.
            offsets = total_bytes + lengths_to_offsets(
                np.maximum(batch.to_numpy(), 512)
            )
            total_bytes = offsets[-1]
            yield pa.array(base_id + offsets[:-1] // SLICE_BYTES)

    return assign_ids.asNondeterministic()(sizes)


@dataclass(frozen=True)
class _Shingles:
    """The sorted, distinct shingle hashes of each text in a batch, with their term frequencies."""

    hashes: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "_Shingles":
        words, lengths = word_hashes(pc.utf8_lower(texts))
        words = np.insert(
            words, np.repeat(np.cumsum(lengths), np.maximum(width - lengths, 0)), 0
        )
        lengths = np.maximum(lengths, width)
        windows = sequence_hash(
            words[n : len(words) - width + 1 + n] for n in range(width)
        )
        sizes = lengths - width + 1
        hashes = windows[
            np.repeat(lengths_to_offsets(lengths)[:-1], sizes)
            + positions_in_runs(sizes)
        ]
        for doc_shingles in np.split(hashes, np.cumsum(sizes)[:-1]):
            doc_shingles.sort()
        starts = run_starts(hashes, np.repeat(np.arange(len(sizes)), sizes))
        counts = np.diff(starts, append=len(hashes))
        return cls(
            hashes[starts], counts, np.searchsorted(starts, lengths_to_offsets(sizes))
        )

    def weights(
        self, holders: np.ndarray, n_texts: int, config: NearDedupConfig
    ) -> np.ndarray:
        idf = np.log(n_texts / holders) / math.log(max(n_texts, 2))
        return (1 + np.log(self.counts)) * (config.idf_floor + idf)


def _find_shared_shingles(
    texts: MaterializedFrame, buckets: int, config: NearDedupConfig
) -> DataFrame:
    """Return each block's serialized (shingle, document frequency) pairs with frequency above 1."""

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            release_memory()
            block_ids = batch["route"].to_numpy()
            starts = run_starts(block_ids)
            for start, end in zip(starts, [*starts[1:], len(block_ids)], strict=True):
                shingles = _Shingles.of(batch["text"][start:end], config.shingle_words)
                hashes, partial_counts = np.unique(shingles.hashes, return_counts=True)
                records = [
                    hashes,
                    partial_counts,
                    np.full(len(hashes), block_ids[start]),
                ]
                serialized = parcels.serialize_by_route(hashes % buckets, records)
                yield pa.record_batch([*serialized], ["route", "parcel"])

    def merge_counts(partials: pa.Table) -> pa.Table:
        release_memory()
        hashes, partial_counts, block_ids = parcels.deserialize_columns(
            partials["parcel"], 3
        )
        codes, _ = pd.factorize(hashes)
        doc_freqs = np.bincount(codes, partial_counts)[codes]
        is_shared = doc_freqs > 1
        serialized = parcels.serialize_by_route(
            block_ids[is_shared], [hashes[is_shared], doc_freqs[is_shared]]
        )
        return pa.table([*serialized], ["route", "parcel"])

    partials = texts.rows.select("route", "text").mapInArrow(
        emit_partial_counts, _PACKED_RECORDS_SCHEMA
    )
    return partials.groupBy("route").applyInArrow(merge_counts, _PACKED_RECORDS_SCHEMA)


def _compute_lsh_buckets(
    texts: MaterializedFrame, shared_shingles: DataFrame, config: NearDedupConfig
) -> DataFrame:
    """Return each text's LSH ``buckets`` and its shingles' document frequencies (``holders``)."""
    n_texts = texts.count
    sampler = WeightedSampler(config.bands * config.band_size)

    def compute_signatures(block: pa.Table, block_freqs: pa.Table) -> pa.Table:
        shingles = _Shingles.of(block["text"].combine_chunks(), config.shingle_words)
        hashes, shared_freqs = parcels.deserialize_columns(block_freqs["parcel"], 2)
        matched_freqs = pa.array(shared_freqs, pa.int64()).take(
            pc.index_in(shingles.hashes, pa.array(hashes))
        )
        doc_freqs = matched_freqs.fill_null(1).to_numpy()
        weights = shingles.weights(doc_freqs, n_texts, config)
        release_memory()
        samples = sampler.sample(shingles.hashes, weights, shingles.offsets)
        bands = samples.reshape(-1, config.bands, config.band_size).transpose(2, 0, 1)
        buckets = sequence_hash(
            [np.arange(config.bands, dtype=np.uint64), *bands]
        ).view(np.int64)
        signatures = {
            "node": block["node"],
            "buckets": list_array(
                buckets.ravel(), np.arange(len(block) + 1) * config.bands
            ),
            "holders": list_array(doc_freqs, shingles.offsets),
        }
        return pa.table(signatures)

    blocks = texts.rows.select("route", "node", "text").groupBy("route")
    return blocks.cogroup(shared_shingles.groupBy("route")).applyInArrow(
        compute_signatures, _SIGNATURE_SCHEMA
    )


def _build_jaccard(n_texts: int, config: NearDedupConfig) -> Jaccard:
    """Build the weighted Jaccard measure used to verify candidate pairs.

    Weighted sets are much larger than their texts, so they are rebuilt on demand, not shuffled.
    """

    def iter_weighted_batches(
        values: pa.StructArray,
    ) -> Iterator[tuple[_Shingles, np.ndarray]]:
        for start, end in spans_by_size(
            pc.binary_length(values.field("text")), SLICE_BYTES // 2
        ):
            texts, doc_freqs = values[start:end].flatten()
            shingles = _Shingles.of(texts, config.shingle_words)
            yield shingles, shingles.weights(
                doc_freqs.flatten().to_numpy(), n_texts, config
            )

    def iter_weighted_sets(
        values: pa.StructArray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for shingles, weights in iter_weighted_batches(values):
            bounds = shingles.offsets[1:-1]
            yield from zip(
                np.split(shingles.hashes, bounds),
                np.split(weights, bounds),
                strict=True,
            )

    @arrow_udf("double")
    def compute_similarity(x: pa.Array, y: pa.Array) -> pa.Array:
        return pa.array(
            map(weighted_jaccard, iter_weighted_sets(x), iter_weighted_sets(y)),
            pa.float64(),
        )

    @arrow_udf("array<struct<token long, weight double>>")
    def to_weighted_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for shingles, weights in iter_weighted_batches(values):
                fields = [shingles.hashes.view(np.int64), weights]
                pairs = pa.StructArray.from_arrays(fields, ["token", "weight"])
                yield list_array(pairs, shingles.offsets)

    return Jaccard(
        config.threshold,
        lambda value: value,
        compute_similarity,
        lambda value: [inline(to_weighted_tokens(value))],
    )
