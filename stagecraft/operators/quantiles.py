"""Exact medians per group without gathering a group in one task.

Spark's ``median`` keeps all of a group's values in one aggregation buffer,
so one frequent group can exhaust an executor. Here the values are sorted
globally instead: the range partitioner splits a large group over many
tasks. After a checkpoint fixes that order, each row's rank within its
group is its position inside its partition plus the sizes of the group's
earlier partitions, a small table with one row per (partition, group). The
median is then the mean of the one or two middle ranks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir


def ranked_values(df: DataFrame, group: str, value: str, checkpoint: bool = True) -> DataFrame:
    """``(group, value, rank, n)``: the 1-based rank of every non-NULL value
    within its group in ascending order, and the group's size."""
    values = df.where(F.col(value).isNotNull()).select(F.col(group).alias("g"), F.col(value).alias("v"))
    ordered = values.orderBy(F.col("g").asc_nulls_first(), F.col("v").asc()).select(
        "g", "v", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("pos")
    )
    if checkpoint:
        checkpoint_dir(df.sparkSession)
    ordered = ordered.checkpoint() if checkpoint else ordered.cache()
    per_part = ordered.groupBy("part", "g").agg(F.count(F.lit(1)).alias("c"), F.min("pos").alias("first"))
    w = Window.partitionBy("g").orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = per_part.select(
        F.col("part").alias("o_part"),
        F.col("g").alias("o_g"),
        "first",
        (F.sum("c").over(w) - F.col("c")).alias("before"),
        F.sum("c").over(Window.partitionBy("g")).alias("n"),
    )
    # NULL is a group of its own, so the group key is matched NULL-safely.
    on = (F.col("part") == F.col("o_part")) & F.col("g").eqNullSafe(F.col("o_g"))
    return ordered.join(offsets, on).select(
        F.col("g").alias(group),
        F.col("v").alias(value),
        (F.col("before") + (F.col("pos") - F.col("first")) + 1).alias("rank"),
        F.col("n"),
    )


def exact_median(df: DataFrame, group: str, value: str, checkpoint: bool = True) -> DataFrame:
    """``(group, n_values, median_value)`` for every group with a non-NULL
    value: the middle value, or the mean of the two middle values."""
    ranked = ranked_values(df, group, value, checkpoint)
    lo = F.floor((F.col("n") + 1) / 2)
    hi = F.ceil((F.col("n") + 1) / 2)
    middle = ranked.where((F.col("rank") == lo) | (F.col("rank") == hi))
    return middle.groupBy(group).agg(
        F.first("n").cast("bigint").alias("n_values"), F.avg(value).alias("median_value")
    )
