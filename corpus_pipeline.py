"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All but the last preserve the input columns.
Null and empty texts are dropped no later than the quality rules stage, duplicate rows are removed
by the near-duplicate stage, and every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from tickloom.llm import classifier, lines, near_duplicates, packing, rules
from tickloom.llm.columns import unnest_columns, nest_columns
from tickloom.llm.queries import read_table
from tickloom.operators.frames import repartition_small_scan
from tickloom.session import new_scratch_path

END_OF_DOCUMENT = 1


def keep_predicted_quality(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a quality classifier on the labelled documents and keep all that score at least 0.5."""
    model = classifier.train_classifier(docs, read_table(spark, sf_dir, "labels"))
    scored_df = classifier.score_quality(
        nest_columns(repartition_small_scan(docs), text=col("text")), model
    )
    return unnest_columns(scored_df.filter("predicted = 1"))


def keep_rule_abiding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass every quality rule."""
    return unnest_columns(
        rules.apply_rules(nest_columns(docs, text=col("text"))).filter("kept")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates of earlier lines and recompute ``n_chars`` if present."""
    deduped_df = lines.remove_similar_lines(
        nest_columns(docs, doc_id=col("doc_id"), text=col("text"))
    )
    length_columns = (
        {"n_chars": length("text").cast("long")} if "n_chars" in docs.columns else {}
    )
    return unnest_columns(deduped_df, text=col("text"), **length_columns)


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster; texts left empty form one cluster."""
    return near_duplicates.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document's token ids into pieces and assign each piece a sequence and offset."""
    pieces_df = packing.tokenize_into_pieces(docs, end_id=END_OF_DOCUMENT)
    return packing.pack_pieces(pieces_df.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_classifier", keep_predicted_quality),
    ("quality_rules", keep_rule_abiding),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_per_class),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output to the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
