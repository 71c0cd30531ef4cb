"""Frequent items in bounded memory: mergeable Misra–Gries summaries.

Every task summarises its rows with at most ``k`` counters; each counter
under-counts its item by at most ``rows_in_task / (k + 1)``. Summaries merge
by adding counters, so summing them over all tasks under-counts by at most
``n / (k + 1)`` in total (Agarwal et al., "Mergeable Summaries", 2012). The
merge is an ordinary Spark aggregation over at most ``k`` rows per task.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .names import col, dtype_of


def _reduce(counts: dict, k: int) -> dict:
    """Keep at most ``k`` counters: subtract the (k+1)-th largest count from
    all and drop those that fall to zero."""
    if len(counts) <= k:
        return counts
    cut = sorted(counts.values(), reverse=True)[k]
    return {v: c - cut for v, c in counts.items() if c > cut}


def frequent_item_summaries(df: DataFrame, column: str, k: int) -> DataFrame:
    """Per task, ``(item, count)`` counters of a Misra–Gries summary of the
    non-NULL values of ``column``, plus one row with a NULL item holding the
    task's number of non-NULL values."""
    dtype = dtype_of(df, column)
    schema = T.StructType([T.StructField("item", dtype), T.StructField("n", T.LongType())])

    def summarise(batches):
        counts: dict = {}
        total = 0
        for pdf in batches:
            values = pdf["item"].dropna()
            total += len(values)
            for value, c in values.value_counts().items():
                counts[value] = counts.get(value, 0) + int(c)
            counts = _reduce(counts, k)
        rows = list(counts.items()) + [(None, total)]
        yield pd.DataFrame(rows, columns=["item", "n"])

    return df.select(col(column).alias("item")).mapInPandas(summarise, schema)


def heavy_hitters(df: DataFrame, column: str, min_share: float = 0.01, error: float = 0.0025) -> DataFrame:
    """Values of ``column`` holding at least ``min_share`` of its non-NULL
    rows, with estimated counts.

    Estimates are at most ``error·n`` below the true count, so every value at
    or above ``min_share`` is reported and none below ``min_share − error``.
    Memory is ``1/error`` counters per task whatever the data size.
    """
    k = math.ceil(1.0 / error)
    summaries = frequent_item_summaries(df, column, k)
    merged = summaries.groupBy("item").agg(F.sum("n").alias("est"))
    # The row count arrives as one scalar subquery over the merged summaries.
    threshold = merged.where(F.col("item").isNull()).select(F.col("est") * F.lit(min_share - error)).scalar()
    found = merged.where(F.col("item").isNotNull() & (F.col("est") >= threshold))
    return found.select(F.col("item").alias(column), F.col("est").cast("bigint").alias("est_count"))
