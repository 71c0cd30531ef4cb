"""Streaming promotion of landed order lines to the trusted zone.

Rows arrive as a stream of raw text rows (file or table source). Whole-row
repeats are dropped however late they land: the stream stores a digest of every
row (see :mod:`stagecraft.streaming.arrivals`). A caller who knows how late a
repeat can land passes ``delay`` and gets Spark's stateful deduplication: its key
is the digest and the landing time, and a watermark lets Spark forget rows once no
repeat can still arrive, at the price of dropping rows that land more than
``delay`` behind the newest one.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timestamps import parse_space_time
from ..plans import history
from ..plans import orders as rules
from ..sources import trusted
from . import arrivals, sinks

DEFAULT_DELAY: str | None = None


def _deduplicated(stream: DataFrame, delay: str) -> DataFrame:
    hashed = stream.withColumn("_row_hash", arrivals.digest(rules.RAW_COLUMNS))
    keyed = hashed.withColumn("_landed", parse_space_time(F.col("landed_at")))
    return keyed.withWatermark("_landed", delay).dropDuplicates(["_row_hash", "_landed"]).drop("_row_hash", "_landed")


def landing_to_trusted(
    stream: DataFrame,
    trusted_path: str,
    quarantine_path: str,
    checkpoint: str,
    delay: str | None = DEFAULT_DELAY,
    trigger_once: bool = True,
):
    """Clean every new landed row and append valid typed rows to
    ``trusted_path`` and failing rows with their reason to
    ``quarantine_path``. Returns the started query."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        checked = batch.withColumn("reason", rules.failure_reason())
        if delay is None:
            checked = arrivals.new_rows(checked, batch_id, checkpoint, within="landed_at")
        else:
            checked = checked.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            valid, quarantine = rules.split_checked(checked)
            sinks.write_batch(valid.select(*rules.TRUSTED_COLUMNS), trusted_path, batch_id)
            sinks.write_batch(quarantine.select(*rules.RAW_COLUMNS, "reason"), quarantine_path, batch_id)
        finally:
            checked.unpersist()

    raw = stream.select(*rules.RAW_COLUMNS)
    rows = raw if delay is None else _deduplicated(raw, delay)
    writer = rows.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if trigger_once else writer).start()


def upsert_trusted(stream: DataFrame, table_path: str, checkpoint: str, trigger_once: bool = True):
    """Merge every micro-batch of landed rows into the versioned trusted
    table, which other streams and merges may have written to before. A
    replayed batch finds itself committed and changes nothing."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        name = sinks.batch_name(batch, batch_id)
        trusted.merge_versions(batch.sparkSession, rules.valid_versions(batch), table_path, batch_name=name)

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if trigger_once else writer).start()


def trusted_table(spark: SparkSession, table_path: str) -> DataFrame:
    return trusted.read_current(spark, table_path)


def load_history(orders: DataFrame, path: str, load: str = "bulk") -> None:
    """Add raw order rows to the status history at ``path`` in one batch job.

    ``load`` names the folder, which a rerun replaces. Streams and other loads
    write beside it.
    """
    versions = history.status_versions(rules.valid_versions(orders))
    versions.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{sinks.BATCH_COLUMN}={load}")


def maintain_history(stream: DataFrame, path: str, checkpoint: str, trigger_once: bool = True):
    """Add landed rows to the status history at ``path`` as they arrive.

    A replayed batch replaces its own folder. A stream that starts anew on the
    same rows stores them again, and reading keeps one of each. Returns the
    started query.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(history.status_versions(rules.valid_versions(batch)), path, batch_id)

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if trigger_once else writer).start()


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Every status of every order line with its span of validity."""
    return history.status_spans(sinks.read_appended(spark, path))
