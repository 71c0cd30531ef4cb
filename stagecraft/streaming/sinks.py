"""Exactly-once file sinks for ``foreachBatch``.

Every micro-batch is written to its own folder ``batch_id=<n>.<stream>`` with
overwrite, where ``<stream>`` is the id that the query keeps in its checkpoint.
So a query with a new checkpoint adds to what others wrote. If a query stops after writing a batch but before recording it in
its checkpoint, the restart replays the same batch (file and Parquet sources
replay exactly) and rewrites the same folder, so the sink never holds a batch
twice. Readers see the sink as one partitioned Parquet table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"


def batch_name(df: DataFrame, batch_id: int) -> str:
    """The batch number with the id of the stream that ``df`` is a batch of;
    unique among all streams, and the same when the batch is replayed."""
    return f"{batch_id}.{df.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing any earlier
    attempt of the same batch."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH_COLUMN}={batch_name(df, batch_id)}")


def read_appended(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """All batches written to ``path`` as one table (without the batch
    column); empty with ``schema`` when nothing was written."""
    try:
        df = spark.read.parquet(path)
    except AnalysisException as error:
        if schema is None or error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    return df.drop(BATCH_COLUMN)


def latest_per_key(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """For sinks that write updated rows per key in every batch: the row of
    each key from the batch written last."""
    df = spark.read.parquet(path)
    values = [c for c in df.columns if c not in keys and c != BATCH_COLUMN]
    number = F.substring_index(F.col(BATCH_COLUMN).cast("string"), ".", 1).cast("long")
    packed = F.struct(F.col("_metadata.file_modification_time").alias("_written"), number.alias("_number"), *values)
    best = df.groupBy(*keys).agg(F.max(packed).alias("_row"))
    return best.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def run_to_end(query) -> None:
    """Wait until an ``availableNow`` query has consumed its input."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
