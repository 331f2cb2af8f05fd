import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, spark_partition_id

from tickloom.llm.stages import scale_shuffle_partitions, settle


@pytest.fixture
def untuned(spark):
    """A session with the library's skew join setting unset and AQE thresholds of 1 KB or less."""
    session = spark.newSession()
    session.conf.unset("spark.sql.adaptive.forceOptimizeSkewedJoin")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    return session


def test_skewed_join_key_is_split_across_tasks_before_aggregation(untuned):
    skewed_df = untuned.range(0, 20_000, 1, 4).selectExpr(
        "IF(id < 10, id, 0) AS node", "hash(id) AS x"
    )
    joined_df = skewed_df.join(untuned.range(10).toDF("node").hint("merge"), "node")
    tagged_df = joined_df.withColumn("task", spark_partition_id())
    per_node_df = tagged_df.groupBy("node").agg(
        collect_set("task").alias("tasks"), F.max("x")
    )
    assert len(settle(per_node_df).rows.filter("node = 0").first().tasks) > 1


@pytest.mark.parametrize(("groups", "partitions"), [(1, 3), (12, 12)])
def test_shuffle_partitions_scale_with_group_count(untuned, groups, partitions):
    counts_df = untuned.range(20_000).groupBy(F.hash("id").alias("key")).count()
    with scale_shuffle_partitions(untuned, groups):
        materialized_df = settle(counts_df).rows
    assert materialized_df.select(spark_partition_id()).distinct().count() == partitions
    assert not untuned.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
