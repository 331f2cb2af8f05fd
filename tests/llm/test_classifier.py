import random
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_extra_columns_preserved,
    documents,
    random_text,
)
from tests.rows import make_df
from tickloom.llm import classifier, queries
from tickloom.llm.classifier import score_quality, train_classifier
from tickloom.llm.convnet import FILTER_BYTES, ByteConvNet, split_into_chunks


def make_labels_df(spark, pairs):
    rows = [{"doc_id": doc_id, "quality": quality} for doc_id, quality in pairs]
    return make_df(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(1)
    texts = [
        random_text(rng, 20 + 5 * n).replace(" ", "### " if n % 2 else " ")
        for n in range(12)
    ]
    return [split_into_chunks(text.encode()) for text in texts], np.arange(1, 13) % 2


@pytest.mark.parametrize("length", [6, 255, 256, 257, 496, 497, 5000])
def test_chunks_cover_every_convolution_window(length):
    text = random.Random(length).randbytes(length)
    chunks = [bytes(chunk[chunk < 256].tolist()) for chunk in split_into_chunks(text)]
    windows = (text[n : n + FILTER_BYTES] for n in range(length - FILTER_BYTES + 1))
    assert all(any(window in chunk for chunk in chunks) for window in windows)


def test_gradients_match_finite_differences(examples):
    texts, labels = examples
    trained = ByteConvNet.fit(texts, labels, steps=5)
    net = ByteConvNet(
        **{name: w.astype(np.float64) for name, w in vars(trained).items()}
    )

    def loss(name, delta):
        p = replace(net, **{name: getattr(net, name) + delta}).probabilities(texts)
        return -np.log(np.where(labels, p, 1 - p)).mean()

    for name, gradient in net.gradients(texts, labels).items():
        step = 1e-7 * np.random.default_rng(0).standard_normal(gradient.shape)
        difference = (loss(name, step) - loss(name, -step)) / 2
        assert difference == pytest.approx(
            (gradient * step).sum(), rel=1e-3, abs=1e-15
        ), name


def test_noise_at_end_of_long_text_lowers_score(examples):
    clean_text = random_text(random.Random(2), 20_000).encode()
    texts = [
        split_into_chunks(clean_text),
        split_into_chunks(clean_text + b"### x" * 50),
    ]
    clean_score, noisy_score = ByteConvNet.fit(*examples, steps=40).probabilities(texts)
    assert noisy_score < clean_score


@pytest.fixture
def shown(monkeypatch):
    """Record the chunks of each distinct text passed to a training step."""
    seen = set()
    original_gradients = ByteConvNet.gradients

    def spy_gradients(net, texts, labels):
        seen.update(chunks.tobytes() for chunks in texts)
        return original_gradients(net, texts, labels)

    monkeypatch.setattr(ByteConvNet, "gradients", spy_gradients)
    return seen


@pytest.mark.parametrize(("bound", "count"), [({}, 6), ({"max_bytes": 35_000}, 4)])
def test_training_uses_all_chunks_of_each_sampled_text(spark, shown, bound, count):
    texts = [random.Random(n).randbytes(5000).hex() for n in range(6)]
    labels_df = make_labels_df(spark, [(n, n % 2) for n in range(6)])
    train_classifier(
        documents(spark, list(enumerate(texts))), labels_df, steps=3, **bound
    )
    assert len(shown) == count and shown <= {
        split_into_chunks(text.encode()).tobytes() for text in texts
    }


def test_sample_memory_is_released_after_training(spark, monkeypatch):
    baseline_bytes = pa.total_allocated_bytes()
    bytes_at_release = []
    monkeypatch.setattr(
        classifier,
        "release_memory",
        lambda: bytes_at_release.append(pa.total_allocated_bytes()),
    )
    docs = documents(spark, [(n, "ab"[n] * 100_000) for n in range(2)])
    train_classifier(docs, make_labels_df(spark, [(0, 0), (1, 1)]), steps=1)
    assert bytes_at_release and bytes_at_release[-1] - baseline_bytes < 100_000


def test_per_class_recall_is_high_on_held_out_documents(spark, large_sample_dir):
    scored = queries.classify_quality(spark, large_sample_dir).toPandas()
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= 0.5)).all()
    )
    labelled = scored[scored.held_out].merge(
        pd.read_parquet(f"{large_sample_dir}/labels.parquet")
    )
    assert (labelled.predicted == labelled.quality).groupby(
        labelled.quality
    ).mean().min() > 0.95


def test_training_and_scoring_handle_edge_case_rows(spark):
    docs = documents(spark, EDGE_CASE_DOCS, "score", "predicted", "label")
    labels = [
        (1, 0),
        (2, 0),
        (4, None),
        (5, 1),
        (5, 1),
        (None, 1),
        (8, 0),
        (2**62, 1),
        (99, 1),
    ]
    rows = score_quality(
        docs, train_classifier(docs, make_labels_df(spark, labels), steps=40)
    ).collect()
    scores = {row.doc_id: row.score for row in rows}
    assert (
        len(rows) == len(EDGE_CASE_DOCS)
        and scores[1] == scores[2] < 0.5 < scores[2**62]
    )
    assert_extra_columns_preserved(rows)


def test_empty_training_set_gives_neutral_scores(spark):
    model = train_classifier(documents(spark, []), make_labels_df(spark, []))
    assert score_quality(documents(spark, [(1, "x")]), model).first().score == 0.5
    assert score_quality(documents(spark, []), model).collect() == []
