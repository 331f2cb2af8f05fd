"""Predefined queries that apply each corpus operator to a full table in a data directory.

The directory contains ``documents.parquet`` (doc_id, text, lang, source, n_chars),
``labels.parquet`` (doc_id, quality) and ``embeddings.parquet`` (vec_id, embedding). Large outputs
such as token ids are reported as checksums.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, lit, octet_length, sha2, size

from tickloom.llm import (
    bpe,
    classifier,
    language_model,
    lines,
    near_duplicates,
    packing,
    records,
    rules,
    search,
    sharding,
)
from tickloom.llm.columns import text_or_empty
from tickloom.operators.frames import repartition_small_scan
from tickloom.session import new_scratch_path


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def in_fold(n_folds: int, fold: int) -> Column:
    """Return a predicate for rows in ``fold``, based on the CRC-32 of ``doc_id`` as a string."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards whose row counts differ by at most one."""
    doc_metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 16).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    return sharding.assign_shards(doc_metadata, 40).withColumn(
        "grown_shard", lit(None).cast("int")
    )


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding a third of the labels out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(3, 1)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    scored = classifier.score_quality(
        repartition_small_scan(docs), classifier.train_classifier(docs, labels)
    )
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents and pack their pieces into 4,096-token sequences."""
    pieces = packing.tokenize_into_pieces(
        repartition_small_scan(read_table(spark, data_dir, "documents")), end_id=1
    )
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line in the corpus from each document."""
    cleaned = lines.remove_similar_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "removed_lines")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the minimum ``doc_id`` among its exact and near duplicates."""
    marked = near_duplicates.mark_near_duplicates(
        read_table(spark, data_dir, "documents")
    )
    return marked.select("doc_id", "class_id")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on six of seven folds."""
    docs = repartition_small_scan(read_table(spark, data_dir, "documents"))
    held_out = in_fold(7, 2)
    model = language_model.train_model(
        docs.filter(~held_out), new_scratch_path(spark, "ngrams"), order=3
    )
    return language_model.score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records, then read back and summarize each record."""
    path = new_scratch_path(spark, "records")
    records.write_records(read_table(spark, data_dir, "documents"), path, end_id=2)
    stored = records.read_records(spark, path)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and report digests of both results."""
    return bpe.round_trip(
        repartition_small_scan(read_table(spark, data_dir, "documents"))
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, whether it fails a base rule, and whether it passes all rules."""
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = rules.apply_rules(
        repartition_small_scan(read_table(spark, data_dir, "documents")),
        report=metric_names,
    )
    metrics = {name: col(name) for name in metric_names}
    base_failed = reduce(
        operator.or_, (rule.rejects(metrics) for rule in rules.BASE_RULES)
    )
    return evaluated.select(
        "doc_id", *metric_names, base_failed.alias("base_failed"), "kept"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 matches by inner product for each embedding whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", search.quantize(col("embedding"), 1024).alias("vector")
    )
    return search.top_k(vectors.filter("vec_id % 100 = 0"), vectors, 10)
