import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_extra_columns_preserved,
    documents,
    split_on_whitespace,
    write_documents,
)
from tickloom.llm import language_model, ngram_store, queries
from tickloom.llm.language_model import LanguageModel, score_texts, train_model
from tickloom.llm.ngram_store import MappedTable, write_shard
from tickloom.llm.stages import settle

START, END = " start", " end"


def reference_tokens(text):
    return [*split_on_whitespace((text or "").encode().lower().decode()), END]


def reference_ngrams(text, order):
    padded = [START, *reference_tokens(text)]
    return [
        tuple(padded[max(0, end - order) : end]) for end in range(2, len(padded) + 1)
    ]


class KneserNey:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        counts = Counter(
            ngram for text in texts for ngram in reference_ngrams(text, order)
        )
        for length in range(order, 1, -1):
            counts.update([ngram[1:] for ngram in counts if len(ngram) == length])
        self.discounts = {n: self._estimate(counts, n) for n in range(1, order + 1)}
        self.totals, self.freed = Counter(), Counter()
        for ngram, count in counts.items():
            self.followers[ngram[:-1]][ngram[-1]] = count
            self.totals[ngram[:-1]] += count
            self.freed[ngram[:-1]] += self.discounts[len(ngram)][min(count, 3)]

    @staticmethod
    def _estimate(counts, length):
        n = Counter(count for ngram, count in counts.items() if len(ngram) == length)
        if all(n[k] for k in range(1, 5)):
            y = n[1] / (n[1] + 2 * n[2])
            estimates = [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
            if min(estimates) > 0:
                return [0, *estimates]
        return [0, 0.5, 1, 1.5]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        context = ngram[:-1]
        lower_order_prob = self.probability(ngram[1:])
        if not self.totals[context]:
            return lower_order_prob
        count = self.followers[context][ngram[-1]]
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        return (
            discounted_count + self.freed[context] * lower_order_prob
        ) / self.totals[context]

    def score(self, text):
        return sum(
            math.log10(self.probability(ngram))
            for ngram in reference_ngrams(text, self.order)
        )


def zipf_texts(seed, count):
    rng = random.Random(seed)
    lengths = (rng.randrange(40) for _ in range(count))
    return [
        " ".join(f"W{int(rng.paretovariate(0.5))}" for _ in range(n)) for n in lengths
    ]


def test_reference_model_probabilities_sum_to_one():
    model = KneserNey(zipf_texts(1, 200), 3)
    for context in [(START,), (START, "w1"), ("w1", "w2"), ("unseen", "w1")]:
        words = [*model.followers[()], "unseen"]
        assert sum(
            model.probability((*context, word)) for word in words
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_reference_model(spark, tmp_path, order):
    train_docs = [*EDGE_CASE_DOCS, *enumerate(zipf_texts(1, 300), 100)]
    eval_docs = [*EDGE_CASE_DOCS, *enumerate(zipf_texts(2, 40), 100)]
    train_model(
        documents(spark, train_docs),
        str(tmp_path),
        order=order,
        text_bytes_per_shard=70_000,
    )
    model = LanguageModel.load(spark, str(tmp_path))
    rows = score_texts(
        documents(spark, eval_docs, "score", "measured"), model
    ).collect()

    reference = KneserNey([text for _, text in train_docs], order)
    counts = Counter(
        token for _, text in train_docs for token in reference_tokens(text)
    )
    assert (model.side, model.train_tokens, model.vocabulary_size) == (
        3,
        counts.total(),
        len(counts),
    )
    expected = []
    smoothed_total = counts.total() + len(counts) + 1
    for doc_id, text in eval_docs:
        tokens = reference_tokens(text)
        base_score = sum(
            math.log10((counts[token] + 1) / smoothed_total) for token in tokens
        )
        n_known = sum(token in counts for token in tokens)
        score = reference.score(text)
        expected.append(
            (
                doc_id,
                len(tokens),
                n_known,
                base_score,
                score,
                10 ** (-score / len(tokens)),
            )
        )
    actual = [
        (r.doc_id, r.n_tokens, r.n_known, r.base_score, r.score, r.perplexity)
        for r in rows
    ]
    assert_same_rows(actual, expected)
    assert_extra_columns_preserved(rows)


def test_empty_training_set_gives_zero_scores(spark, tmp_path):
    model = train_model(documents(spark, []), str(tmp_path), order=3)
    row = score_texts(documents(spark, [(1, "a b")]), model).first()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (3, 0, 0, 0)
    assert score_texts(documents(spark, []), model).collect() == []


def test_model_outperforms_unigram_baseline_on_held_out_text(spark, sample_dir):
    rows = queries.language_model_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 7 == 2) for row in rows
    )
    assert {row.train_tokens for row in rows} == {
        sum(r.n_tokens for r in rows if not r.held_out)
    }
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_scores_query_uses_trigram_model(spark, tmp_path):
    texts = dict(enumerate(zipf_texts(3, 60)))
    input_dir = write_documents(tmp_path, list(texts.items()))
    rows = queries.language_model_scores(spark, input_dir).collect()
    reference = KneserNey([texts[row.doc_id] for row in rows if not row.held_out], 3)
    expected = [(doc_id, reference.score(text)) for doc_id, text in texts.items()]
    assert_same_rows([(row.doc_id, row.score) for row in rows], expected)


def test_model_is_copied_when_it_cannot_be_memory_mapped_in_place(
    spark, tmp_path, monkeypatch
):
    docs = documents(spark, EDGE_CASE_DOCS)
    model = train_model(docs, str(tmp_path / "model"), order=3)
    expected = score_texts(docs, model).collect()
    monkeypatch.setattr("tickloom.llm.files.mounted_path", lambda uri: None)
    assert sorted(score_texts(docs, model).collect(), key=repr) == sorted(
        expected, key=repr
    )


@pytest.mark.parametrize("statistics", [1, 4])
@pytest.mark.parametrize("entries", [1, 1_001, 600_001])
def test_shard_is_lossless_and_stays_compact_with_outlier_count(
    tmp_path, entries, statistics
):
    rng = np.random.default_rng(entries)
    words = rng.integers(0, 2**64, 2 * entries, np.uint64)
    values = rng.integers(0, 4, (statistics, entries), np.uint64)
    values[0] |= 1
    values[:, 1::500], values[-1, 2::500], values[0, 0] = 0, 256, 2**40
    shard = write_shard(f"file:{tmp_path}", "grams", [words[:entries]], values)
    actual = MappedTable(str(tmp_path), {0: shard}, 1, statistics).lookup([words])
    assert np.array_equal(actual, np.hstack([values, np.zeros_like(values)]))
    assert (tmp_path / shard.file).stat().st_size < 8 * entries + 2_000


def test_lookup_distinguishes_hashes_differing_by_one_bit(tmp_path, monkeypatch):
    monkeypatch.setattr(ngram_store, "sequence_hash", lambda words: words[0])
    keys = np.array(
        [0, 2**64 - 1, *(2**63 + 2**40 ^ 2**bit for bit in range(64))], np.uint64
    )
    counts = np.arange(len(keys), dtype=np.uint64) % 3 * 200
    shard = write_shard(
        f"file:{tmp_path}", "grams", [keys[counts > 0]], counts[None, counts > 0]
    )
    assert np.array_equal(
        MappedTable(str(tmp_path), {0: shard}, 1, 1).lookup([keys]), [counts]
    )


def test_ngram_counting_releases_shuffle_data_incrementally(
    spark, tmp_path, monkeypatch
):
    shard_counts = []

    def spy_settle(df):
        result = settle(df)
        shard_counts.append(len(list(tmp_path.glob("*/grams3-*"))))
        return result

    monkeypatch.setattr(language_model, "settle", spy_settle)
    texts = zipf_texts(4, 300)
    docs = documents(spark, list(enumerate(texts)))
    model = train_model(docs, str(tmp_path), order=3, text_bytes_per_shard=4_000)
    assert shard_counts == [3, 6, 9, 9]
    reference = KneserNey(texts, 3)
    actual = [(row.doc_id, row.score) for row in score_texts(docs, model).collect()]
    assert_same_rows(actual, list(enumerate(map(reference.score, texts))))
