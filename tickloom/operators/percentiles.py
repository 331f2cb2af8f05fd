"""Exact percentiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, lit, shiftright

from tickloom.operators.frames import checkpoint_frame


def exact_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    bucket_bits: int = 20,
) -> DataFrame:
    """Return each key's ``count`` and nearest-rank percentiles of ``value_col`` as ``p<percent>``.

    Values must be non-null integers. Two passes avoid sorting or collecting a whole group: the
    first builds a histogram with bucket width ``2 ** bucket_bits`` to locate each target rank, and
    the second counts the occurrences of each value in only the target buckets.
    """
    bucketed = rows.select(
        *keys, value_col, shiftright(value_col, bucket_bits).alias("_bucket")
    )
    key_window = Window.partitionBy(*keys)
    contains_rank = "_rank > _up_to - _rows AND _rank <= _up_to"
    target_buckets = checkpoint_frame(
        bucketed.groupBy(*keys, "_bucket")
        .agg(count("*").alias("_rows"))
        .withColumn("_up_to", F.sum("_rows").over(key_window.orderBy("_bucket")))
        .withColumn("count", F.sum("_rows").over(key_window))
        .withColumn("_percent", explode(lit(list(percentiles))))
        .withColumn("_rank", expr("(_percent * count + 99) DIV 100"))
        .filter(contains_rank)
        .selectExpr(
            *keys, "_bucket", "count", "_percent", "_rank - (_up_to - _rows) AS _rank"
        )
    )
    bucket_window = Window.partitionBy(*keys, "_percent").orderBy(value_col)
    return (
        bucketed.join(target_buckets.for_join(), [*keys, "_bucket"])
        .groupBy(*keys, "count", "_percent", "_rank", value_col)
        .agg(count("*").alias("_rows"))
        .repartition(*keys)
        .withColumn("_up_to", F.sum("_rows").over(bucket_window))
        .filter(contains_rank)
        .groupBy(*keys, "count")
        .agg(
            *(
                expr(f"max({value_col}) FILTER (WHERE _percent = {p}) AS p{p}")
                for p in percentiles
            )
        )
    )
