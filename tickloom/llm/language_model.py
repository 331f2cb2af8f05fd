"""An interpolated modified Kneser-Ney n-gram model, following Chen and Goodman (1998).

With ``a`` the adjusted count of an n-gram and ``D`` its order's discount for counts 1, 2 or 3+::

    p(w | h) = (a(hw) - D(a(hw)) + sum_v D(a(hv)) * p(w | h without its first word)) / sum_v a(hv)

At the highest order and at the start of a text, ``a`` is the raw count. Elsewhere it is the
continuation count: the number of distinct words that precede the n-gram. Unigrams are interpolated
with the uniform distribution over the vocabulary and one unknown word. Nothing is pruned.

Each task pre-aggregates the highest-order n-grams of its partition. Each shard then merges its
partial counts, derives the lower-order n-grams that end in the same two words, writes them all (see
:mod:`tickloom.llm.ngram_store`), and emits partial sums per context and per unigram.

N-grams take much more disk space in a shuffle than in the model. The corpus is therefore read in a
few passes, each of which counts some rows of the shard grid and then deletes its shuffle files. A
context is in the same grid row as its n-grams, so only unigram sums must wait for the last pass.
"""

import json
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, octet_length

from tickloom.llm import files, parcels
from tickloom.llm.arrays import (
    SLICE_BYTES,
    lengths_to_offsets,
    positions_in_runs,
    text_slices,
    word_hashes,
)
from tickloom.llm.columns import text_or_empty, unnest_columns, nest_columns
from tickloom.llm.ngram_store import (
    MappedTable,
    Shard,
    distinct_ngrams,
    get_grid_row,
    get_shard_index,
    write_shard,
)
from tickloom.llm.stages import scale_shuffle_partitions, settle
from tickloom.operators.frames import union_all
from tickloom.sources.location import Location

# Words never contain spaces, so these markers cannot occur in the input.
_START, _END = (
    np.uint64(xxhash.xxh3_64_intdigest(name)) for name in (b" start", b" end")
)

# Discounts for counts 0, 1, 2 and 3+, used when an order has too few n-grams to estimate them.
_FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)

# Number of statistics per entry in each kind of table: a word's count; an n-gram's adjusted count;
# a context's total, and the number of words that follow it with an adjusted count of 1, 2 and 3+.
_STATISTICS_PER_TABLE = {"words": 1, "grams": 1, "contexts": 4}

# A row holds either serialized partial counts for a shard (parcel) or the JSON metadata of a
# written shard (note). Raw counts taken directly from the texts have the kind "seen".
_ROW_SCHEMA = "kind string, length long, shard long, parcel array<binary>, note string"

# Pass boundaries as fractions of the shard grid. Passes shrink as the model uses more disk space.
_PASS_BOUNDS = (0.0, 0.4, 0.7, 0.9, 1.0)


@dataclass(frozen=True)
class LanguageModel:
    """Metadata of a saved model: its shard locations and global statistics."""

    folder: str
    order: int
    side: int
    shards: dict[tuple[str, int], dict[int, Shard]]
    # Per table: the number of entries, their total count, and how many have count 1, 2, 3 and 4.
    census: dict[tuple[str, int], np.ndarray]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load the metadata of the model that :func:`train_model` saved at ``path``."""
        model_dir = Location(spark, path)
        metadata = json.loads((model_dir / "model.json").read_text())
        shards = defaultdict(dict)
        table_stats = defaultdict(lambda: np.zeros(6, np.int64))
        for kind, length, shard_index, shard, shard_stats in metadata["shards"]:
            shards[kind, length][shard_index] = Shard(*shard)
            table_stats[kind, length] += shard_stats
        folder = (model_dir / metadata["folder"]).uri()
        return cls(folder, metadata["order"], metadata["side"], shards, table_stats)

    @property
    def train_tokens(self) -> int:
        """The number of training tokens, including each text's end marker."""
        return int(self.census["words", 1][1])

    @property
    def vocabulary_size(self) -> int:
        """The number of distinct training tokens."""
        return int(self.census["words", 1][0])

    def discounts(self, length: int) -> np.ndarray:
        """Return the discounts for n-grams of the given ``length`` with count 0, 1, 2 and 3+."""
        n = self.census["grams", length][2:]
        if n.all():
            count = np.arange(1, 4)
            estimates = count - (count + 1) * n[0] / (n[0] + 2 * n[1]) * n[1:] / n[:-1]
            if (estimates > 0).all():
                return np.array([0.0, *estimates])
        return np.array(_FALLBACK_DISCOUNTS)


def train_model(
    docs: DataFrame, path: str, *, order: int, text_bytes_per_shard: int = 16 * 2**20
) -> LanguageModel:
    """Count all n-grams up to ``order`` in the full texts, and save the model to a new ``path``.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end marker appended. Null and
    empty texts contribute only the end marker, and duplicate rows count each time. Empty input
    produces a model that contains only the unknown word. Columns other than ``text`` are ignored.
    """
    if order < 1:
        raise ValueError("order must be positive")
    texts = docs.select(text_or_empty().alias("text"))
    model_dir = Location(docs.sparkSession, path)
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    grid_side = math.isqrt(total_bytes // text_bytes_per_shard) + 1
    arrays_dir = model_dir / files.unique_file_name("arrays", "")
    arrays_dir.create_folder()
    counter = _NgramCounter(arrays_dir.uri(), order, grid_side)

    def reduce_by_shard(df: DataFrame, *complete_kinds: str) -> DataFrame:
        by_shard = df.groupBy("kind", "length", "shard")
        return by_shard.applyInArrow(counter.finisher(complete_kinds), _ROW_SCHEMA)

    pass_dfs = []
    with scale_shuffle_partitions(
        docs.sparkSession, len(_STATISTICS_PER_TABLE) * grid_side**2
    ):
        for start, end in pairwise(
            sorted({round(bound * grid_side) for bound in _PASS_BOUNDS})
        ):
            raw_counts = texts.mapInArrow(
                partial(counter.count_texts, range(start, end)), _ROW_SCHEMA
            )
            pass_dfs.append(
                settle(reduce_by_shard(reduce_by_shard(raw_counts), "contexts")).rows
            )
        shard_metadata = settle(
            reduce_by_shard(union_all(*pass_dfs), "words", "grams")
        ).rows.select("note")
    shards = sorted(json.loads(row.note) for row in shard_metadata.collect())
    metadata = {
        "order": order,
        "side": grid_side,
        "folder": arrays_dir.name,
        "shards": shards,
    }
    (model_dir / "model.json").write_text(json.dumps(metadata))
    return LanguageModel.load(docs.sparkSession, path)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for full texts.

    ``score`` is the model's log10 probability, and ``base_score`` that of a unigram baseline with
    add-one smoothing. ``n_known`` counts the in-vocabulary tokens. No shuffle is needed. A model on
    a mounted file system is memory-mapped in place; otherwise Spark copies it to each executor.

    Null and empty texts are scored as a single end marker. Rows are scored independently, so
    duplicate rows are preserved and empty input returns no rows.
    """
    local_path = files.mounted_path(model.folder)
    if not local_path:
        docs.sparkSession.sparkContext.addFile(model.folder, recursive=True)
    output_names = ("n_tokens", "n_known", "base_score", "score")

    @arrow_udf("n_tokens long, n_known long, base_score double, score double")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = _Scorer(
            model, local_path or SparkFiles.get(model.folder.rpartition("/")[2])
        )
        for texts in text_slices(batches):
            yield pa.StructArray.from_arrays(scorer.score(texts), output_names)

    scored = nest_columns(docs, measured=score_batches(text_or_empty()))
    metrics = {name: col("measured")[name] for name in output_names}
    perplexity = F.pow(10.0, -metrics["score"] / metrics["n_tokens"])
    return unnest_columns(scored, **metrics, perplexity=perplexity)


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the n-gram ending at each token, padded with start markers, and per-text token counts."""
    words, counts = word_hashes(pc.ascii_lower(texts))
    tokens = np.insert(words, np.cumsum(counts), _END)
    positions = positions_in_runs(counts + 1)
    shifted = (
        np.where(positions < lag, _START, np.roll(tokens, lag)) for lag in range(order)
    )
    return list(shifted)[::-1], counts + 1


def _extract_contexts(words: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Return each n-gram's context, swapping its last two words to keep it in the same grid row."""
    return [*words[:-3], *words[-3:-1][::-1]]


def _sum_by_ngram(
    words: Sequence[np.ndarray], values: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Group by n-gram and return the word columns followed by the summed value columns."""
    codes, distinct = distinct_ngrams(words)
    return [
        *distinct,
        *(np.bincount(codes, column).astype(np.uint64) for column in values),
    ]


@dataclass(frozen=True)
class _NgramCounter:
    """Executor-side map and reduce steps for counting n-grams."""

    folder: str
    order: int
    side: int

    def count_texts(
        self, grid_rows: range, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for texts in text_slices(batch["text"] for batch in batches):
            words, _ = _extract_ngrams(texts, self.order)
            rows = get_grid_row(words, self.side)
            selected = np.flatnonzero(
                (rows >= grid_rows.start) & (rows < grid_rows.stop)
            )
            yield self._send(
                "seen", [column[selected] for column in words], [np.ones(len(selected))]
            )

    def finisher(self, complete_kinds: Sequence[str]):
        """Return a reducer that sums a shard's counts, writes ``complete_kinds`` and emits the rest."""

        def reduce_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            first = next(batches)
            if first["note"][0].is_valid:
                yield from chain([first], batches)
                return
            kind, length, shard_index = (
                first[name][0].as_py() for name in ("kind", "length", "shard")
            )
            sums = self._gather(
                chain([first], batches), length, len(first["parcel"][0])
            )
            if kind == "seen":
                yield from self._pass_down(shard_index, sums[:length], sums[length])
            elif kind in complete_kinds:
                yield self._store(
                    kind, shard_index, sums[:length], np.stack(sums[length:])
                )
            else:
                yield self._send(kind, sums[:length], sums[length:])

        return reduce_shard

    @staticmethod
    def _gather(
        batches: Iterable[pa.RecordBatch], length: int, n_columns: int
    ) -> list[np.ndarray]:
        """Merge partial counts incrementally, so memory scales with the shard's distinct n-grams."""

        def merge_parts(parts: list[list[np.ndarray]]) -> list[np.ndarray]:
            columns = [np.concatenate(column) for column in zip(*parts, strict=True)]
            parts.clear()
            return _sum_by_ngram(columns[:length], columns[length:])

        parts = []
        for batch in batches:
            payloads = batch["parcel"]
            step = max(1, len(payloads) * SLICE_BYTES // payloads.nbytes)
            for start in range(0, len(payloads), step):
                # Merge only once buffered rows outnumber aggregated rows, to keep the work linear.
                if parts and sum(len(part[0]) for part in parts[1:]) > len(parts[0][0]):
                    parts = [merge_parts(parts)]
                parts.append(
                    parcels.deserialize_columns(
                        payloads[start : start + step], n_columns, compressed=True
                    )
                )
        return merge_parts(parts)

    def _pass_down(
        self, shard_index: int, words: list[np.ndarray], counts: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        yield self._send("words", words[-1:], [counts])
        while len(words) > 1:
            yield self._store("grams", shard_index, words, counts[None])
            # An n-gram with two start markers only pads a shorter one, which inherits its count.
            is_valid = words[1] != _START
            context = [column[is_valid] for column in _extract_contexts(words)]
            valid_counts = counts[is_valid]
            yield self._send(
                "contexts",
                context,
                [valid_counts, valid_counts == 1, valid_counts == 2, valid_counts > 2],
            )
            *words, counts = _sum_by_ngram(words[1:], [np.where(is_valid, 1, counts)])
        yield self._send("grams", words, [counts])

    def _store(
        self, kind: str, shard_index: int, words: list[np.ndarray], values: np.ndarray
    ) -> pa.RecordBatch:
        length = len(words)
        shard = write_shard(self.folder, f"{kind}{length}-{shard_index}", words, values)
        counts = values[0][words[1] != _START] if length > 1 else values[0]
        shard_stats = [
            len(counts),
            int(counts.sum()),
            *(int((counts == n).sum()) for n in range(1, 5)),
        ]
        metadata = json.dumps([kind, length, shard_index, astuple(shard), shard_stats])
        return self._rows(
            kind, length, [shard_index], pa.nulls(1, pa.list_(pa.binary())), [metadata]
        )

    def _send(
        self, kind: str, words: list[np.ndarray], values: list[np.ndarray]
    ) -> pa.RecordBatch:
        sums = _sum_by_ngram(words, values)
        shard_indices = get_shard_index(sums[: len(words)], self.side)
        shards, payloads = parcels.serialize_by_route(
            shard_indices, sums, compressed=True
        )
        return self._rows(
            kind, len(words), shards, payloads, pa.nulls(len(shards), pa.string())
        )

    @staticmethod
    def _rows(kind: str, length: int, shards, payloads, metadata) -> pa.RecordBatch:
        columns = [
            pa.repeat(kind, len(shards)),
            pa.repeat(length, len(shards)),
            shards,
            payloads,
        ]
        return pa.record_batch(
            [*columns, metadata], ["kind", "length", "shard", "parcel", "note"]
        )


class _Scorer:
    """Scores texts using a model's memory-mapped tables."""

    def __init__(self, model: LanguageModel, folder: str) -> None:
        self._model = model
        self._tables = {
            (kind, length): MappedTable(
                folder, model.shards[kind, length], model.side, n_stats
            )
            for kind, n_stats in _STATISTICS_PER_TABLE.items()
            for length in range(1, model.order + 1)
        }

    def score(self, texts: pa.Array) -> list[np.ndarray]:
        model = self._model
        words, n_tokens = _extract_ngrams(texts, model.order)
        codes, vocabulary = distinct_ngrams(words[-1:])
        (word_counts,) = self._tables["words", 1].lookup(vocabulary)
        base_scores = np.log10(
            (word_counts + 1) / (model.train_tokens + model.vocabulary_size + 1)
        )
        probability = self._interpolate(vocabulary, 1 / (model.vocabulary_size + 1))[
            codes
        ]
        for length in range(2, model.order + 1):
            probability = self._interpolate(words[-length:], probability)
        per_token = (
            (word_counts > 0).astype(np.int64)[codes],
            base_scores[codes],
            np.log10(probability),
        )
        return [
            n_tokens,
            *(
                np.add.reduceat(metric, lengths_to_offsets(n_tokens)[:-1])
                for metric in per_token
            ),
        ]

    def _interpolate(
        self, words: list[np.ndarray], lower_order_prob: np.ndarray | float
    ) -> np.ndarray:
        length = len(words)
        discounts = self._model.discounts(len(words))
        (count,) = self._tables["grams", length].lookup(words)
        if length > 1:
            total, n1, n2, n3_plus = self._tables["contexts", length - 1].lookup(
                _extract_contexts(words)
            )
        else:
            n_entries, total, n1, n2, _, _ = self._model.census["grams", 1]
            n3_plus = n_entries - n1 - n2
        discounted_count = count - discounts[np.minimum(count, 3).astype(int)]
        backoff_mass = discounts[1] * n1 + discounts[2] * n2 + discounts[3] * n3_plus
        return np.where(
            total > 0,
            (discounted_count + backoff_mass * lower_order_prob) / np.maximum(total, 1),
            lower_order_prob,
        )
