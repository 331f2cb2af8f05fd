import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_extra_columns_preserved,
    brute_force_components,
    documents,
    replace_random_words,
    random_text,
    split_on_whitespace,
)
from tickloom.llm import near_duplicates
from tickloom.llm.near_duplicates import drop_near_duplicates, mark_near_duplicates
from tickloom.llm.weighted_minhash import WeightedSampler, weighted_jaccard


def brute_force_class_ids(rows):
    term_freqs = {}
    for text in {text or "" for _, text in rows}:
        words = split_on_whitespace(text.lower())
        term_freqs[text] = Counter(
            tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))
        )
    doc_freqs = Counter(shingle for counts in term_freqs.values() for shingle in counts)
    n = len(term_freqs)
    weights = {
        text: {
            s: (1 + math.log(tf)) * (1 + math.log(n / doc_freqs[s], n))
            for s, tf in counts.items()
        }
        for text, counts in term_freqs.items()
    }
    totals = {text: sum(doc_weights.values()) for text, doc_weights in weights.items()}

    def is_similar(a, b):
        x, y = weights[a], weights[b]
        overlap = sum(min(x[s], y[s]) for s in x.keys() & y.keys())
        return overlap / (totals[a] + totals[b] - overlap) >= 0.8

    components = brute_force_components(weights, is_similar)
    for doc_id, text in rows:
        ids = [
            i
            for i, other in rows
            if (other or "") in components[text or ""] and i is not None
        ]
        yield doc_id, min(ids, default=None)


def corpus():
    """Build docs with one-third exact duplicates, near-duplicate clusters, a chain of edits and boilerplate."""
    rng = random.Random(5)
    original = random_text(rng, 200)
    boilerplate = random_text(rng, 60)
    texts = [original] * 170 + [original.upper(), *[random_text(rng, 3)] * 2]
    texts += [
        replace_random_words(rng, original, rng.randint(1, 8)) for _ in range(150)
    ]
    texts += [f"{random_text(rng, 25)} {boilerplate}" for _ in range(60)]
    for _ in range(25):
        base_text = random_text(rng, 150)
        texts += [
            replace_random_words(rng, base_text, rng.randint(0, 3)) for _ in range(4)
        ]
    for _ in range(20):
        texts.append(replace_random_words(rng, texts[-1], 2))
    rng.shuffle(texts)
    return [*EDGE_CASE_DOCS, (None, original), *enumerate(texts, 100)]


def test_minhash_collision_rate_approximates_weighted_jaccard():
    rng = np.random.default_rng(1)
    elements = np.sort(rng.integers(2**64, size=900, dtype=np.uint64))
    x = (elements[:800], rng.uniform(1, 3, 800))
    y = (elements[50:], rng.uniform(0.5, 4, 850))
    concatenated = (np.concatenate(parts) for parts in zip(x, y, strict=True))
    signature_x, signature_y = WeightedSampler(3000).sample(
        *concatenated, np.array([0, 800, 1650])
    )
    assert (signature_x == signature_y).mean() == pytest.approx(
        weighted_jaccard(x, y), abs=0.03
    )


def test_clusters_match_brute_force_reference(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SLICE_BYTES", 50_000)
    monkeypatch.setattr(near_duplicates, "_TEXT_BYTES_PER_BUCKET", 100_000)
    rows = mark_near_duplicates(documents(spark, corpus(), "class_id")).collect()
    assert_same_rows(
        [(row.doc_id, row.class_id) for row in rows], brute_force_class_ids(corpus())
    )
    assert_extra_columns_preserved(rows)


def test_keeps_one_row_per_cluster(spark):
    rows = drop_near_duplicates(documents(spark, EDGE_CASE_DOCS)).collect()
    expected = {
        (doc_id, text) for doc_id, text in EDGE_CASE_DOCS if doc_id not in (2, 3, 6)
    }
    assert_same_rows([row[:2] for row in rows], expected)
    assert_extra_columns_preserved(rows)


def test_empty_input_returns_no_rows(spark):
    assert mark_near_duplicates(documents(spark, [])).collect() == []
