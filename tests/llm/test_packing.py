import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    reference_token_ids,
    random_text,
    write_documents,
)
from tickloom.llm import queries
from tickloom.llm.genetic import Island
from tickloom.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
)


def validate_sequence_lengths(rows):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length or 0
    return list(sequence_lengths.values())


def best_fit_decreasing(lengths, capacity=64):
    free_space = []
    for length in sorted(lengths, reverse=True):
        if not any(space >= length for space in free_space):
            free_space.append(capacity)
        free_space[
            free_space.index(min(space for space in free_space if space >= length))
        ] -= length
    return len(free_space)


@pytest.fixture
def island():
    """An island whose items fill exactly 40 bins, three each; best-fit decreasing needs more."""
    rng = np.random.default_rng(0)
    pairs = rng.integers(26, 38, size=(40, 2))
    return Island(np.append(pairs, 100 - pairs.sum(axis=1)), 100, rng)


def test_offspring_assign_each_item_once_within_bin_capacity(island):
    receiver, donor = island.found(2)
    for _ in range(50):
        receiver = island.mutate(island.cross(receiver, donor))
        bin_loads = np.bincount(receiver, island.sizes)
        assert (
            bin_loads.sum() == 4000 and bin_loads.min() > 0 and bin_loads.max() <= 100
        )


def test_evolution_beats_best_fit_decreasing(island):
    population = island.found(6)
    assert island.evolve(population, 6, 200)[0].max() < min(
        packing.max() for packing in population
    )


def test_edge_case_documents_are_split_only_at_capacity(spark, tmp_path):
    rows = queries.pack_documents(
        spark, write_documents(tmp_path, EDGE_CASE_DOCS)
    ).collect()
    expected = []
    for (doc_id, _), ids in zip(
        EDGE_CASE_DOCS,
        reference_token_ids(text for _, text in EDGE_CASE_DOCS),
        strict=True,
    ):
        for piece, start in enumerate(range(0, len(ids) + 1, 4096)):
            tokens = np.array([*ids, 1], "<u4")[start : start + 4096]
            expected.append((doc_id, piece, start, len(tokens), zlib.crc32(tokens)))
    assert_same_rows([row[:5] for row in rows], expected)
    assert max(validate_sequence_lengths(rows)) == 4096


def test_cohort_packing_is_efficient_and_independent_of_partitioning(spark):
    length_expr = "CASE WHEN id = 7 THEN NULL WHEN id % 3 = 0 THEN 17 ELSE 1 + pmod(hash(id), 64) END"
    pieces_df = spark.range(1500).selectExpr(
        "id AS doc_id",
        "0 AS piece",
        f"{length_expr} AS length",
        "'mine' AS cohort",
        "'old' AS offset",
    )
    config = EvolutionConfig(cohort_pieces=400, children=5)
    rows, repartitioned_rows = (
        pack_pieces(pieces_df.repartition(n), 64, config).collect() for n in (1, 5)
    )
    assert_same_rows(rows, repartitioned_rows)
    sequence_lengths = validate_sequence_lengths(rows)
    assert len(rows) == 1500 and {row.cohort for row in rows} == {"mine"}
    cohorts = (
        [r.length or 0 for r in rows if r.sequence_id % 4 == n] for n in range(4)
    )
    assert max(sequence_lengths) <= 64 and len(sequence_lengths) <= sum(
        map(best_fit_decreasing, cohorts)
    )


def test_underfilled_sequences_are_merged_across_cohorts(spark):
    pieces_df = spark.range(640).selectExpr("id AS doc_id", "0 AS piece", "4 AS length")
    rows = pack_pieces(
        pieces_df, 64, EvolutionConfig(cohort_pieces=100, children=5)
    ).collect()
    assert sorted(row.doc_id for row in rows) == list(range(640))
    assert validate_sequence_lengths(rows) == [64] * 40


def test_document_tokens_round_trip_through_assembled_sequences(spark):
    rng = random.Random(1)
    texts = [random_text(rng, rng.randrange(12)) for _ in range(40)]
    pieces_df = tokenize_into_pieces(
        documents(spark, list(enumerate(texts))), end_id=1, capacity=128
    )
    restored = {}
    for row in assemble_sequences(pack_pieces(pieces_df, 128)).collect():
        parts = np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        restored |= dict(
            zip(row.doc_ids, (part.tolist() for part in parts), strict=True)
        )
    assert restored == {
        n: [*ids, 1] for n, ids in enumerate(reference_token_ids(texts))
    }


def test_accepts_empty_input_and_rejects_oversized_piece(spark):
    assert (
        pack_pieces(tokenize_into_pieces(documents(spark, []), end_id=1)).collect()
        == []
    )
    with pytest.raises(Exception, match="0 to 8 tokens"):
        pack_pieces(spark.sql("SELECT 1 AS doc_id, 0 AS piece, 9 AS length"), 8)
