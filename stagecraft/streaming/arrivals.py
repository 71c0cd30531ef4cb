"""Rows that a stream has not had before.

A stream stores the new rows of every micro-batch with a digest in Parquet files
beside its checkpoint, one folder for each batch. A later batch leaves out what
these files hold, so a repeat is dropped however late it comes. Nothing stays in
memory between batches, and since the query itself has no state, Spark sizes the
shuffles of each batch by its data.

A replayed batch compares itself only with the batches before it and gives the
same rows again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .sinks import BATCH_COLUMN

DIGEST = "_digest"


def digest(columns: Sequence[str]) -> Column:
    """SHA-256 of the columns' values; NULLs are alike."""
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))


def new_rows(batch: DataFrame, batch_id: int, checkpoint: str, key: Sequence[str] | None = None, within: str | None = None) -> DataFrame:
    """One row for each value of the ``key`` columns (by default the whole row)
    that no earlier batch had, read from where it is stored.

    within: a column of the key that tends to grow along the stream, such as a
    landing time. Only digests from the batch's span of it are then read.
    """
    spark, folder = batch.sparkSession, f"{checkpoint.rstrip('/')}/arrivals"
    rows = batch.withColumn(DIGEST, digest(key or batch.columns))
    # dealt by digest once, for both the repeats here and those of earlier batches
    rows = rows.dropDuplicates([DIGEST]) if key else rows.repartition(DIGEST).distinct()
    schema = rows.schema
    if batch_id > 0:
        numbered = T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.LongType())])
        seen = spark.read.schema(numbered).parquet(folder).where(F.col(BATCH_COLUMN) < batch_id)
        if within is not None:
            low, high = batch.agg(F.min(within), F.max(within)).first()
            seen = seen.where(F.col(within).isNull() | F.col(within).between(F.lit(low), F.lit(high)))
        rows = rows.join(seen.select(DIGEST), DIGEST, "left_anti")
    path = f"{folder}/{BATCH_COLUMN}={batch_id}"
    rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(schema).parquet(path).drop(DIGEST)
