"""Streaming hourly statistics over meter readings.

``window_stats`` stores the latest version of every reading as it arrives, one
folder per batch, and :func:`read_window_stats` takes the newest version of each
reading over all folders before it computes the hours. So a correction replaces
the earlier value, also when it belongs to another meter or hour, a redelivery
changes nothing, and no reading is too late. No state is kept between batches.

``closed_window_stats`` is the built-in alternative with a short lateness
bound: readings arriving after their window closed are dropped by the
watermark. ``record_arrivals`` tells how many that would be.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timestamps import as_utc_instant
from ..plans import readings as rules
from ..plans.readings import hour_of, present_value
from . import sinks


def window_stats(stream: DataFrame, path: str, checkpoint: str, trigger_once: bool = True):
    """Hourly per-meter statistics over the latest version of every reading,
    maintained as readings and corrections arrive; read them with
    :func:`read_window_stats`. Returns the started query."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(rules.latest_values(batch), path, batch_id)

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if trigger_once else writer).start()


def read_window_stats(spark: SparkSession, path: str) -> DataFrame:
    """The current statistics of every meter and hour."""
    return rules.hourly_stats(rules.latest_values(sinks.read_appended(spark, path)))


def closed_window_stats(stream: DataFrame, path: str, checkpoint: str, lateness: str = "1 hour", trigger_once: bool = True):
    """Hourly per-meter counts and value statistics with a short lateness
    bound: a reading whose window has already closed (the watermark on
    ``read_at`` passed the window's end) is dropped. Every version of a
    reading counts as delivered."""
    v = present_value(F.col("value"))
    stats = (
        stream.withColumn("event_time", as_utc_instant(F.col("read_at")))
        .withWatermark("event_time", lateness)
        .groupBy("device_ref", hour_of(F.col("read_at")).alias("hour"), F.window("event_time", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.count(v).alias("n_values"),
            F.avg(v).alias("mean_value"),
            F.min(v).alias("min_value"),
            F.max(v).alias("max_value"),
        )
        .select(
            "device_ref",
            "hour",
            "n_readings",
            "n_values",
            "mean_value",
            "min_value",
            "max_value",
        )
    )
    writer = stats.writeStream.outputMode("update").foreachBatch(lambda df, i: sinks.write_batch(df, path, i)).option(
        "checkpointLocation", checkpoint
    )
    return (writer.trigger(availableNow=True) if trigger_once else writer).start()


def record_arrivals(stream: DataFrame, path: str, checkpoint: str, trigger_once: bool = True):
    """Store when readings of each meter's hour arrived, batch by batch. Nothing is
    dropped here, so :func:`late_arrivals` can judge every reading by all that
    arrived before it, whatever the batches."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(rules.arrivals(batch), path, batch_id)

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if trigger_once else writer).start()


def late_arrivals(spark: SparkSession, path: str, lateness: str = "1 hour") -> DataFrame:
    """Per meter and hour, the stored readings that a bound on lateness drops."""
    return rules.late_counts(sinks.read_appended(spark, path), lateness)
