import random
from functools import cache

import pytest
from pyspark.sql.functions import array, expr

from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_extra_columns_preserved,
    brute_force_components,
    documents,
    replace_random_words,
    random_text,
    split_on_whitespace,
)
from tests.rows import make_df
from tickloom.llm.lines import (
    LineDedupConfig,
    _minhash_with_cutoff,
    _compute_lsh_buckets,
    remove_similar_lines,
)
from tickloom.llm.union_find import union_find
from tickloom.operators import frames


@cache
def shingles(line):
    return {line[n : n + 8] for n in range(max(len(line) - 7, 1))}


def similar(a, b):
    return 5 * len(shingles(a) & shingles(b)) >= 4 * len(shingles(a) | shingles(b))


def brute_force_line_dedup(rows):
    occurrences = [
        ((doc_id is not None, doc_id, text, idx), line.strip(" "))
        for doc_id, text in rows
        for idx, line in enumerate((text or "").split("\n"))
        if split_on_whitespace(line)
    ]
    components = brute_force_components(
        {line for _, line in occurrences if len(line) < 1000}, similar
    )
    first_positions = {
        components.get(line, line): pos
        for pos, line in sorted(occurrences, reverse=True)
    }
    duplicates = {pos[1:] for pos, _ in occurrences} - {
        pos[1:] for pos in first_positions.values()
    }
    for doc_id, text in rows:
        lines = dict(enumerate((text or "").split("\n")))
        removed = [idx for idx in lines if (doc_id, text, idx) in duplicates]
        yield doc_id, text and "\n".join(
            lines[idx] for idx in lines if idx not in removed
        ), removed


def corpus():
    """Build docs with a line in a third of them, one large and many small clusters, and a chain of edits."""
    rng = random.Random(3)
    lines = [
        original := random_text(rng, 40),
        "short",
        "short ",
        "\r",
        "\r",
        "",
        "é" * 9,
        "é" * 30,
    ]
    lines += [
        replace_random_words(rng, original, rng.randint(1, 6)) for _ in range(200)
    ]
    for _ in range(25):
        base_line = random_text(rng, 30)
        lines += [
            replace_random_words(rng, base_line, rng.randint(0, 2)) for _ in range(4)
        ]
    for _ in range(30):
        lines.append(replace_random_words(rng, lines[-1], 1))
    lines += ["Accept all cookies"] * 40
    rng.shuffle(lines)
    return [
        *EDGE_CASE_DOCS,
        *((100 + n, "\n".join(lines[n : n + 3])) for n in range(0, len(lines), 3)),
    ]


@pytest.mark.parametrize("broadcast_limit", [0, frames.BROADCAST_LIMIT_BYTES])
def test_keeps_first_line_of_each_component(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(frames, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    deduped_df = remove_similar_lines(documents(spark, corpus(), "removed_lines"))
    rows = deduped_df.collect()
    assert_same_rows(
        [(r.doc_id, r.text, r.removed_lines) for r in rows],
        brute_force_line_dedup(corpus()),
    )
    assert_extra_columns_preserved(rows)
    assert "Python" not in get_physical_plan(deduped_df)


@pytest.mark.parametrize("count", [5, 15, 20, 30, 100])
def test_lsh_recall_at_threshold_is_high_for_short_and_long_lines(spark, count):
    num_pairs = 20_000
    # The second line of each pair is a prefix of the first, containing 80% of its shingles.
    length_expr = f"IF(id % 2 = 0, {count}, {count * 4 // 5}) + 7"
    value_expr = f"left(sha2(string(id div 2), 512), {length_expr}) AS value"
    buckets_df = _compute_lsh_buckets(
        spark.range(2 * num_pairs).selectExpr("id AS node", value_expr),
        LineDedupConfig(),
    )
    buckets = buckets_df.toArrow().sort_by("node")["buckets"].to_pylist()
    shared_buckets = [
        {*a} & {*b} - {None} for a, b in zip(buckets[::2], buckets[1::2], strict=True)
    ]
    assert shared_buckets.count(set()) < 0.003 * num_pairs


def test_batched_minhash_matches_per_shingle_reference(spark):
    value_expr = "left('é𝄞' || sha2(string(id), 512), int(id)) AS value"
    lines_df = spark.range(70).selectExpr("id AS node", value_expr)
    buckets_df = _compute_lsh_buckets(lines_df, LineDedupConfig())
    assert "partial_min(least(" in get_physical_plan(buckets_df)

    offsets_df = lines_df.selectExpr(
        "*", "explode(sequence(1, greatest(length(value) - 7, 1))) AS start"
    )
    hashes_df = offsets_df.selectExpr(
        "*", "xxhash64(encode(substr(value, start, 8), 'UTF-32')) AS hash"
    )
    rng = random.Random(0)
    minhash_exprs = [
        f"min((hash >>> 32) * {rng.getrandbits(31) | 1} % {2**32})" for _ in range(48)
    ]
    band_exprs = (
        f"xxhash64({n}, {', '.join(minhash_exprs[4 * n : 4 * n + 4])})"
        for n in range(12)
    )
    expected_df = hashes_df.groupBy("node").agg(array(*map(expr, band_exprs)))
    assert dict(buckets_df.collect()) == dict(expected_df.collect())


def test_minhash_uses_cutoff_and_stays_exact_when_it_is_exceeded(spark):
    # The more repetitive a line is, the more of its MinHash values exceed the estimated cutoff.
    value_expr = "repeat('é' || left(sha2(string(id), 512), int(id % 20) * 6), int(id div 20) + 1)"
    lines_df = spark.range(400).selectExpr("id AS node", f"{value_expr} AS value")
    buckets_df = _compute_lsh_buckets(lines_df, LineDedupConfig())
    assert "partial_min(least(guess" in get_physical_plan(buckets_df)

    offsets_df = lines_df.selectExpr(
        "*", "explode(sequence(1, greatest(length(value) - 7, 1))) AS start"
    )
    hashes_df = offsets_df.selectExpr(
        "*", "xxhash64(encode(substr(value, start, 8), 'UTF-32')) AS hash"
    )
    rng = random.Random(0)
    minhash_exprs = [
        f"min((hash >>> 32) * {rng.getrandbits(31) | 1} % {2**32})" for _ in range(48)
    ]
    band_exprs = (
        f"xxhash64({n}, {', '.join(minhash_exprs[4 * n : 4 * n + 4])})"
        for n in range(12)
    )
    expected_df = hashes_df.groupBy("node").agg(array(*map(expr, band_exprs)))
    assert dict(buckets_df.collect()) == dict(expected_df.collect())


def test_long_repetitive_line_needs_only_one_minhash_pass(spark):
    passage_expr = (
        "array_join(transform(sequence(1, 6), n -> sha2(id || ' ' || n, 512)), ' ')"
    )
    lines_df = spark.range(1, 30).selectExpr(
        "id AS node", f"repeat({passage_expr}, int(id)) AS value"
    )
    rng = random.Random(0)
    multipliers = [rng.getrandbits(31) | 1 for _ in range(48)]
    signatures = _minhash_with_cutoff(
        lines_df, multipliers, LineDedupConfig()
    ).collect()
    assert [max(row.minima) < row.guess for row in signatures] == [True] * 29


def test_finds_duplicate_lines_in_two_corpus_scans(spark):
    rows = [(1, "short\n" + "é" * 9), (2, "é" * 30 + "\nshort\nalone"), (3, "é" * 30)]
    docs = documents(spark, rows).select("doc_id", "text")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    deduped_df = remove_similar_lines(docs.mapInArrow(count_rows, docs.schema))
    assert rows_read.value == 2 * len(rows)
    assert_same_rows(
        deduped_df.select("doc_id", "text", "removed_lines").collect(),
        brute_force_line_dedup(rows),
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_similar_lines(documents(spark, [])).collect() == []


def test_union_find_merges_long_paths_and_star_graphs(spark):
    path = random.Random(1).sample(range(100), 100)
    edges = [*zip(path, path[1:]), *((n, n + 1) for n in range(100, 200)), (7, 7)]
    edges += [(350, n) for n in range(300, 400)] * 2
    forest = union_find(
        make_df(spark, [{"a": a, "b": b} for a, b in edges], "a long, b long")
    )
    components = [range(100), range(100, 201), range(300, 400)]
    assert_same_rows(
        forest.rows.collect(),
        [(n, nodes[0]) for nodes in components for n in nodes[1:]],
    )


def test_broadcasts_only_narrow_lookups_and_line_removals(spark, monkeypatch):
    docs = documents(spark, corpus()[len(EDGE_CASE_DOCS) :])
    broadcast_columns = set()
    original_hint = type(docs).hint

    def spy_hint(df, name, *parameters):
        broadcast_columns.update(df.columns if name == "broadcast" else [])
        return original_hint(df, name, *parameters)

    monkeypatch.setattr(type(docs), "hint", spy_hint)
    remove_similar_lines(docs)
    assert "removed" in broadcast_columns and not broadcast_columns & {
        "pivot",
        "profile",
        "keeper",
    }
