"""Train a text quality classifier on labelled documents and score a corpus with it."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, octet_length, xxhash64

from tickloom.llm.arrays import release_memory, text_slices
from tickloom.llm.columns import text_or_empty
from tickloom.llm.convnet import ByteConvNet, split_into_chunks
from tickloom.operators.frames import checkpoint_frame


def train_classifier(
    docs_df: DataFrame,
    labels_df: DataFrame,
    *,
    label_col: str = "quality",
    max_examples: int = 6000,
    max_bytes: int = 64 * 2**20,
    steps: int = 500,
    seed: int = 0,
) -> ByteConvNet:
    """Train on the documents whose ``doc_id`` has a ``label_col`` of 0 or 1 in ``labels_df``.

    Labelled documents are sampled in order of their hashed ID until the sample reaches
    ``max_examples`` or ``max_bytes``. No document is truncated, even the one that crosses the byte
    limit. The text bytes are the model's only input.

    Rows with a null ID or any other label are ignored. Duplicate IDs are reduced to one example
    with the minimum text and minimum label. With no examples, every score is 0.5.
    """
    valid_labels = labels_df.filter(col(label_col).isin(0, 1)).groupBy("doc_id")
    valid_labels = valid_labels.agg(F.min(label_col).cast("int").alias("label"))
    matched_labels_df = valid_labels.join(docs_df.select("doc_id"), "doc_id", "semi")
    sort_keys = (xxhash64("doc_id", lit(seed)), "doc_id")
    examples_df = checkpoint_frame(
        docs_df.select("doc_id", text_or_empty().cast("binary").alias("text"))
        .join(
            broadcast(matched_labels_df.orderBy(*sort_keys).limit(max_examples)),
            "doc_id",
        )
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    ).rows

    sizes_df = examples_df.select("doc_id", octet_length("text").alias("size"))
    byte_offset = F.sum("size").over(Window.orderBy(*sort_keys)) - col("size")
    sampled_df = sizes_df.select("doc_id", byte_offset.alias("before")).filter(
        col("before") < max_bytes
    )
    model = _fit(examples_df.join(broadcast(sampled_df), "doc_id", "semi"), steps, seed)
    # The driver would otherwise retain the sample's memory for the rest of the job.
    release_memory()
    return model


def _fit(examples_df: DataFrame, steps: int, seed: int) -> ByteConvNet:
    sample = examples_df.toArrow().sort_by("doc_id")
    texts = [split_into_chunks(text.as_py()) for text in sample["text"]]
    return ByteConvNet.fit(texts, sample["label"].to_numpy(), steps, seed)


def score_quality(
    docs_df: DataFrame, model: ByteConvNet, threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` (probability of label 1) and ``predicted`` (1 if ``score >= threshold``).

    Texts are never truncated, and null is scored as an empty string. Rows are scored
    independently, so duplicates are preserved and empty input returns no rows.
    """

    @arrow_udf("double")
    def score_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_slices(batches):
            scores = model.probabilities(
                [split_into_chunks(text) for text in texts.to_pylist()]
            )
            yield pa.array(scores.round(9))

    scored_df = docs_df.withColumn("score", score_udf(text_or_empty().cast("binary")))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))
