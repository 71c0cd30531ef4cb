"""Meter readings: keeping the latest version of each reading, and hourly
statistics over them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

READING_COLUMNS = [
    "reading_id",
    "device_ref",
    "read_at",
    "ingested_at",
    "value",
    "unit",
    "ok",
    "amount",
    "labels",
    "meta",
]


def latest_versions(readings: DataFrame) -> DataFrame:
    """One row per reading_id: the greatest ingested_at, then the greatest
    value (NaN above every number, NULL lowest).

    A ``max`` over a struct of the row: combinable, so redeliveries of one
    reading are reduced inside each task before the shuffle.
    """
    rest = [c for c in READING_COLUMNS if c not in ("reading_id", "ingested_at", "value")]
    packed = F.struct(F.col("ingested_at"), F.col("value"), *[F.col(c) for c in rest])
    best = readings.groupBy("reading_id").agg(F.max(packed).alias("best"))
    return best.select(
        *[F.col("reading_id") if c == "reading_id" else F.col("best").getField(c).alias(c) for c in READING_COLUMNS]
    )


def latest_values(readings: DataFrame) -> DataFrame:
    """:func:`latest_versions` of the columns that statistics need. Results for
    parts of the readings can be put together and reduced again."""
    best = F.max(F.struct("ingested_at", "value", "device_ref", "read_at")).alias("best")
    return readings.groupBy("reading_id").agg(best).select("reading_id", "best.*")


def present_value(value: Column) -> Column:
    """The value when present: NULL and NaN are missing, Infinity counts."""
    return F.when(~F.isnan(value), value)


def hourly_stats(readings: DataFrame) -> DataFrame:
    """Per device and hour of read_at: readings, present values and their
    mean, minimum and maximum."""
    v = present_value(F.col("value"))
    return readings.groupBy("device_ref", hour_of(F.col("read_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count(v).alias("n_values"),
        F.avg(v).alias("mean_value"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
    )


def hour_of(ts: Column) -> Column:
    """A ``timestamp_ntz`` truncated to its hour, independent of the
    session time zone."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0).cast("decimal(8,6)")
    )


def unit_key(unit: Column) -> Column:
    """Unit spelling folded: trimmed and lower-cased (NULL stays NULL)."""
    return F.lower(F.regexp_replace(unit, r"^\s+|\s+$", ""))


def daily_series(readings: DataFrame) -> DataFrame:
    """One row per meter and calendar day, from its first reading to its last.

    ``readings`` are latest versions. ``close_value`` is the last present value up
    to the end of the day, and ``is_carried`` tells that it is from an earlier day.
    Readings are reduced to one row per meter and day inside each task, so a busy
    meter holds no more rows than it has days, and each row fills the gap up to
    the next one.
    """
    value = F.struct("read_at", "reading_id", present_value(F.col("value")).alias("value"))
    closing = F.max(F.when(present_value(F.col("value")).isNotNull(), value))
    days = readings.groupBy("device_ref", F.to_date("read_at").alias("first_day")).agg(
        F.count(F.lit(1)).alias("n"), closing.alias("closing")
    )
    meter = Window.partitionBy("device_ref").orderBy("first_day")
    until = F.coalesce(F.date_sub(F.lead("first_day").over(meter), 1), F.col("first_day"))
    last = F.last("closing", ignorenulls=True).over(meter)
    spans = days.select("device_ref", "first_day", "n", until.alias("until"), last.alias("last"))
    filled = spans.withColumn("day", F.explode(F.sequence("first_day", "until", F.expr("INTERVAL 1 DAY"))))
    return filled.select(
        "device_ref",
        "day",
        F.when(F.col("day") == F.col("first_day"), F.col("n")).otherwise(0).alias("n_readings"),
        F.col("last.value").alias("close_value"),
        F.coalesce(F.to_date("last.read_at") < F.col("day"), F.lit(False)).alias("is_carried"),
    )


def arrivals(readings: DataFrame) -> DataFrame:
    """How many readings of each meter's hour arrived at each time, and the newest
    of them. Arrivals from several batches can be put together."""
    return readings.groupBy("device_ref", hour_of(F.col("read_at")).alias("hour"), "ingested_at").agg(
        F.count(F.lit(1)).alias("n"), F.max("read_at").alias("newest")
    )


def late_counts(arrived: DataFrame, lateness: str = "1 hour") -> DataFrame:
    """``(device_ref, hour, n_arrived, n_dropped)``: readings that a bound on
    lateness drops.

    A reading is dropped if its hour ended ``lateness`` or more before the newest
    reading, of any meter, that arrived earlier. That running maximum is taken in two
    steps, within each minute of arrival and over the minutes, so that no task
    orders all arrivals.
    """
    times = arrived.groupBy("ingested_at").agg(F.max("newest").alias("newest"))
    times = times.withColumn("minute", F.floor(F.unix_micros(F.col("ingested_at").cast("timestamp")) / 60_000_000))
    earlier = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = times.groupBy("minute").agg(F.max("newest").alias("newest"))
    # one row per minute in which anything arrived
    minutes = minutes.select("minute", F.max("newest").over(earlier).alias("before"))
    inside = Window.partitionBy("minute").orderBy("ingested_at").rowsBetween(Window.unboundedPreceding, -1)
    times = times.withColumn("newest", F.max("newest").over(inside)).join(minutes, "minute")
    times = times.select("ingested_at", F.greatest("newest", "before").alias("newest"))
    dropped = F.col("hour") + F.expr("INTERVAL 1 HOUR") + F.expr(f"INTERVAL {lateness}") <= F.col("times.newest")
    return arrived.alias("a").join(times.alias("times"), "ingested_at").groupBy("device_ref", "hour").agg(
        F.sum("n").alias("n_arrived"), F.sum(F.when(dropped, F.col("n")).otherwise(0)).alias("n_dropped")
    )
