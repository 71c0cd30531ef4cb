"""Jobs over the landed meter readings.

Every job reads the whole ``landed_readings`` table. ``*_SQL`` constants
state the same results in DuckDB, for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import quantiles
from ..plans import readings as rules
from ..tables import read_table


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_readings")


_LATEST_CTE = """
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY reading_id
      ORDER BY ingested_at DESC, value DESC NULLS LAST, device_ref DESC NULLS LAST, read_at DESC NULLS LAST,
               unit DESC NULLS LAST, ok DESC NULLS LAST, amount DESC NULLS LAST, labels DESC NULLS LAST,
               meta DESC NULLS LAST) AS rn
    FROM landed_readings) WHERE rn = 1)"""

LATEST_READINGS_SQL = f"WITH {_LATEST_CTE} SELECT * FROM latest"


def latest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest delivered version of every reading."""
    return rules.latest_versions(_readings(spark, tables_dir))


HOURLY_DEVICE_STATS_SQL = f"""
WITH {_LATEST_CTE}
SELECT device_ref, date_trunc('hour', read_at) AS hour, count(*) AS n_readings,
       count(CASE WHEN NOT isnan(value) THEN value END) AS n_values,
       avg(CASE WHEN NOT isnan(value) THEN value END) AS mean_value,
       min(CASE WHEN NOT isnan(value) THEN value END) AS min_value,
       max(CASE WHEN NOT isnan(value) THEN value END) AS max_value
FROM latest GROUP BY 1, 2
"""


def hourly_device_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly value statistics per meter over the latest versions."""
    return rules.hourly_stats(latest_readings(spark, tables_dir))


DAILY_SERIES_SQL = f"""
WITH {_LATEST_CTE},
r AS (SELECT device_ref, CAST(read_at AS DATE) AS day, read_at, reading_id, CASE WHEN NOT isnan(value) THEN value END AS v FROM latest),
days AS (SELECT device_ref, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM r GROUP BY 1),
counts AS (SELECT device_ref, day, count(*) AS n FROM r GROUP BY 1, 2),
closings AS (
  SELECT device_ref, day, v FROM r WHERE v IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY device_ref, day ORDER BY read_at DESC, reading_id DESC) = 1)
SELECT days.device_ref, days.day, coalesce(n, 0) AS n_readings, v AS close_value, coalesce(c.day < days.day, false) AS is_carried
FROM days LEFT JOIN counts USING (device_ref, day)
ASOF LEFT JOIN closings c ON days.device_ref = c.device_ref AND days.day >= c.day
"""


def daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each meter's closing value for every day, carried over days without one."""
    return rules.daily_series(latest_readings(spark, tables_dir))


LATE_ARRIVALS_SQL = """
WITH times AS (
  SELECT ingested_at, max(max(read_at)) OVER (ORDER BY ingested_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
  FROM landed_readings GROUP BY 1)
SELECT device_ref, date_trunc('hour', read_at) AS hour, count(*) AS n_arrived,
       count_if(coalesce(date_trunc('hour', read_at) + INTERVAL 2 HOUR <= newest, false)) AS n_dropped
FROM landed_readings JOIN times USING (ingested_at) GROUP BY 1, 2
"""


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter and hour, the readings that a one-hour bound on lateness drops."""
    return rules.late_counts(rules.arrivals(_readings(spark, tables_dir)))


BUSIEST_DEVICES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, device_ref) AS INTEGER) AS rank, device_ref, n AS n_readings
FROM (SELECT device_ref, count(DISTINCT reading_id) AS n FROM landed_readings GROUP BY 1)
ORDER BY n DESC, device_ref LIMIT 10
"""


def busiest_devices(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k meters with the most distinct readings, ranked from 1."""
    per_device = _readings(spark, tables_dir).groupBy("device_ref").agg(
        F.count_distinct("reading_id").alias("n_readings")
    )
    order = [F.col("n_readings").desc(), F.col("device_ref").asc()]
    top = per_device.orderBy(*order).limit(k)
    # The window runs over the k rows left after the limit.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "device_ref", "n_readings"
    ).orderBy("rank")


MEDIAN_BY_UNIT_SQL = f"""
WITH {_LATEST_CTE}
SELECT lower(regexp_replace(unit, '^\\s+|\\s+$', '', 'g')) AS unit_key,
       count(CASE WHEN NOT isnan(value) THEN value END) AS n_values,
       median(CASE WHEN NOT isnan(value) THEN value END) AS median_value
FROM latest GROUP BY 1
"""


def median_by_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median of present values per folded unit, over the latest
    versions; groups without values report 0 and NULL."""
    latest = latest_readings(spark, tables_dir).select(
        rules.unit_key(F.col("unit")).alias("unit_key"), rules.present_value(F.col("value")).alias("value")
    )
    keys = latest.select("unit_key").distinct()
    medians = quantiles.exact_median(latest, "unit_key", "value")
    out = keys.join(medians, keys["unit_key"].eqNullSafe(medians["unit_key"]), "left").select(
        keys["unit_key"],
        F.coalesce(medians["n_values"], F.lit(0)).cast("bigint").alias("n_values"),
        medians["median_value"],
    )
    return out


def approx_quantiles_by_unit(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of present values per
    folded unit, each an actual value within rank error ``1/accuracy``,
    from fixed-size mergeable summaries."""
    latest = latest_readings(spark, tables_dir).select(
        rules.unit_key(F.col("unit")).alias("unit_key"), rules.present_value(F.col("value")).alias("value")
    )
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    out = latest.groupBy("unit_key").agg(F.count("value").alias("n_values"), q.alias("q"))
    return out.select(
        "unit_key",
        "n_values",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )
