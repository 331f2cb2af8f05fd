import math
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from tests.rows import make_df
from tickloom.llm import queries
from tickloom.llm.search import top_k


def brute_force_top_k(query_vectors, candidate_vectors, k):
    for query_id, query in query_vectors.items():
        scores = {
            vec_id: max(
                -(2**63), min(sum(a * b for a, b in zip(query, vector)), 2**63 - 1)
            )
            for vec_id, vector in candidate_vectors.items()
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        yield from ((query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, 1))


def make_vectors_df(spark, rows):
    records = [{"vec_id": n, "vector": v, "cutoff": "x", "block": "y"} for n, v in rows]
    return make_df(
        spark, records, "vec_id long, vector array<long>, cutoff string, block string"
    )


@pytest.mark.parametrize("slices", [2, 5])
def test_top_k_with_tiling_and_pruning_matches_brute_force(spark, slices):
    rng = random.Random(slices)
    vectors = {n: [rng.randint(-4, 3) for _ in range(7)] for n in range(400)}
    vectors |= dict.fromkeys(range(400, 600), vectors[0]) | {
        600: [],
        610: [9],
        620: [0] * 7,
    }
    query_vectors = {n: vector for n, vector in vectors.items() if n % 10 == 0}
    ignored_rows = [
        (None, [9] * 7),
        (700, None),
        (710, [9, None]),
        (0, vectors[0]),
        (10, [9] * 7),
    ]
    input_dfs = (
        make_vectors_df(spark, [*side.items(), *ignored_rows])
        for side in (query_vectors, vectors)
    )
    result_df = top_k(*input_dfs, 4, slices=slices, block_components=7 * 40)
    assert_same_rows(result_df.collect(), brute_force_top_k(query_vectors, vectors, 4))


def test_top_k_with_few_candidates_and_scores_exceeding_double_precision(spark):
    vectors = {
        1: [2**30 + 1, 1],
        2: [2**30 + 1, 2],
        3: [2**62, 0],
        4: [-(2**62), 0],
        5: [-1, -1],
    }
    result_df = top_k(
        make_vectors_df(spark, vectors.items()),
        make_vectors_df(spark, vectors.items()),
        10,
    )
    assert_same_rows(result_df.collect(), brute_force_top_k(vectors, vectors, 10))
    assert (
        top_k(
            make_vectors_df(spark, vectors.items()), make_vectors_df(spark, [])
        ).collect()
        == []
    )


def test_query_quantizes_and_skips_invalid_embeddings(spark, sample_dir, tmp_path):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet")
    invalid_embeddings = [None, [1.0, None], [math.nan], [math.inf], [-math.inf]]
    invalid_rows = [
        {"vec_id": -100 * n, "embedding": v}
        for n, v in enumerate(invalid_embeddings, 1)
    ]
    combined_table = pa.concat_tables(
        [table, pa.Table.from_pylist(invalid_rows, table.schema)]
    )
    pq.write_table(combined_table, tmp_path / "embeddings.parquet")
    vectors = {
        r["vec_id"]: [math.floor(1024 * x) for x in r["embedding"]]
        for r in table.to_pylist()
    }
    query_vectors = {n: vector for n, vector in vectors.items() if n % 100 == 0}
    result_df = queries.nearest_vectors(spark, str(tmp_path))
    assert_same_rows(result_df.collect(), brute_force_top_k(query_vectors, vectors, 10))
