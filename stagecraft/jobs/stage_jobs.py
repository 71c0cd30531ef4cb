"""Preparation stages run over the landed order lines and meter readings.

Each job reads whole tables from ``tables_dir`` and returns a lazy DataFrame.
The parameters are those a tenant would send in a stage document. Where a
DuckDB statement can state the result, it sits next to the job as a
``*_SQL`` constant over views named like the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import aggregate, calculate, columns, filters, missing, ordering, split
from ..plans import profile
from ..plans.stages import apply_stages, stage
from ..tables import read_table
from .sql import num, union_all

ORDER_COLUMNS = [
    "order_ref",
    "line_no",
    "city",
    "tags",
    "qty",
    "price",
    "discount",
    "status",
    "ordered_at",
    "landed_at",
    "email",
    "url",
    "note",
    "source_file",
]


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_orders")


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_readings")


# --- frequency and grouping -------------------------------------------------

CITY_COUNTS_SQL = 'SELECT city, count(city) AS "count" FROM landed_orders GROUP BY city'


def city_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The count stage on ``city``: rows per exact city text, most first."""
    return aggregate.row_count(_orders(spark, tables_dir), "city")


STATUS_AGGREGATES_SQL = f"""
SELECT status,
       sum({num('qty')}) AS qty_sum,
       avg({num('qty')}) AS qty_mean,
       median({num('price')}) AS price_median,
       count(DISTINCT order_ref) AS order_ref_nunique,
       count(order_ref) AS order_ref_count
FROM landed_orders GROUP BY status
"""


def status_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """group_data by exact status with sums, means, a median and counts."""
    return aggregate.group_data(
        _orders(spark, tables_dir),
        ["status"],
        {"qty": ["sum", "mean"], "price": ["median"], "order_ref": ["nunique", "count"]},
    )


DISTINCT_ORDER_ROWS_SQL = "SELECT DISTINCT * FROM landed_orders"


def distinct_order_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-row deduplication of the landed order lines."""
    return aggregate.drop_duplicates(_orders(spark, tables_dir))


LATEST_ORDER_LINES_SQL = f"""
SELECT {', '.join(ORDER_COLUMNS)} FROM (
  SELECT *, row_number() OVER (
    PARTITION BY order_ref, line_no
    ORDER BY landed_at DESC, {', '.join(c + ' DESC NULLS LAST' for c in ORDER_COLUMNS if c != 'landed_at')}) AS rn
  FROM landed_orders) WHERE rn = 1
"""


def latest_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One whole row per (order_ref, line_no): greatest landed_at, then the
    greatest remaining columns left to right, NULL lowest."""
    return aggregate.drop_duplicates(
        _orders(spark, tables_dir), ["order_ref", "line_no"], order_by=[("landed_at", True)]
    )


# --- ordering ---------------------------------------------------------------

SORTED_ORDERS_SQL = "SELECT * FROM landed_orders"


def sorted_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """sort_data on [city, qty], 'ascending': text order, NULLs first."""
    return ordering.sort_data(_orders(spark, tables_dir), ["city", "qty"], "ascending")


TOP_BILLED_READINGS_SQL = """
SELECT reading_id, device_ref, ingested_at, value, amount FROM landed_readings
ORDER BY amount DESC NULLS LAST, reading_id DESC, ingested_at DESC LIMIT 1000
"""


def top_billed_readings(spark: SparkSession, tables_dir: str, k: int = 1000) -> DataFrame:
    """The k readings with the largest billed amount (a sort plus the
    preview limit, run as a fused top-k)."""
    readings = _readings(spark, tables_dir).select("reading_id", "device_ref", "ingested_at", "value", "amount")
    return ordering.top_k(
        readings,
        [F.col("amount").desc_nulls_last(), F.col("reading_id").desc(), F.col("ingested_at").desc()],
        k,
    )


# --- scalar stages ----------------------------------------------------------

URL_PARTS_SQL = """
SELECT order_ref, line_no, url,
       p[1] AS url_0, p[2] AS url_1, p[3] AS url_2, p[4] AS url_3, p[5] AS url_4, p[6] AS url_5
FROM (SELECT order_ref, line_no, url, string_split(url, '/') AS p FROM landed_orders)
"""


def url_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """split_column of url on '/', as wide as the longest url needs."""
    orders = _orders(spark, tables_dir).select("order_ref", "line_no", "url")
    return split.split_column(orders, "url", "/")


ORDER_ARITHMETIC_SQL = f"""
SELECT order_ref, line_no, landed_at,
       a + b AS v_add, a - b AS v_sub, a * b AS v_mult,
       a / nullif(b, 0) AS v_div, a % nullif(b, 0) AS v_modulo, pow(a, d) AS v_exp
FROM (SELECT order_ref, line_no, landed_at, {num('qty')} AS a, {num('price')} AS b, {num('discount')} AS d
      FROM landed_orders)
"""


def order_arithmetic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """calculate_column with each operation on qty and price (power uses
    discount as the exponent)."""
    df = _orders(spark, tables_dir)
    for op, right in [("add", "price"), ("sub", "price"), ("mult", "price"), ("div", "price"), ("modulo", "price"), ("exp", "discount")]:
        df = calculate.calculate_column(df, f"v_{op}", op, "qty", right)
    return df.select("order_ref", "line_no", "landed_at", "v_add", "v_sub", "v_mult", "v_div", "v_modulo", "v_exp")


SHIPPED_VALUE_OR_CONSTANT_SQL = f"""
SELECT order_ref, line_no, status,
       CASE WHEN status = 'shipped' THEN {num('qty')} * {num('price')} ELSE -1.0 END AS v
FROM landed_orders
"""


def shipped_value_or_constant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """qty mult price where status == 'shipped', else the fallback '-1'."""
    df = calculate.calculate_column(
        _orders(spark, tables_dir), "v", "mult", "qty", "price", when=("status", "==", "shipped"), otherwise="-1"
    )
    return df.select("order_ref", "line_no", "status", "v")


def unit_price_or_price_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """price div qty where qty >= '25' (text order), else price's own text;
    the text fallback makes the result text."""
    df = calculate.calculate_column(
        _orders(spark, tables_dir), "v", "div", "price", "qty", when=("qty", ">=", "25"), otherwise="price"
    )
    return df.select("order_ref", "line_no", "qty", "price", "v")


# --- projections --------------------------------------------------------------

SELECTED_ORDER_COLUMNS_SQL = "SELECT city, order_ref FROM landed_orders"


def selected_order_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """select_columns [city, nope, order_ref, CITY]: exact names only."""
    return columns.select_columns(_orders(spark, tables_dir), ["city", "nope", "order_ref", "CITY"])


ORDERS_WITHOUT_CONTACT_SQL = "SELECT * EXCLUDE (note, email) FROM landed_orders"


def orders_without_contact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """drop_columns [note, EMAIL, nope]: case-insensitive, unknown ignored."""
    return columns.drop_columns(_orders(spark, tables_dir), ["note", "EMAIL", "nope"])


RENAMED_ORDER_COLUMNS_SQL = (
    "SELECT order_ref, line_no, city AS y, tags, qty AS quantity, price, discount, status, "
    "ordered_at, landed_at, email, url, note, source_file FROM landed_orders"
)


def renamed_order_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cascading renames city→x, x→y, qty→quantity, nope→z."""
    return columns.rename_columns(
        _orders(spark, tables_dir), [("city", "x"), ("x", "y"), ("qty", "quantity"), ("nope", "z")]
    )


RAW_ORDERS_SQL = "SELECT * FROM landed_orders"


def raw_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The identity hand-over on the landed order lines."""
    return columns.empty_handover(_orders(spark, tables_dir))


# --- filters ------------------------------------------------------------------

TEXT_ORDER_FILTER_SQL = "SELECT * FROM landed_orders WHERE qty > '50' AND status <> 'shipped'"


def text_order_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """qty > '50' AND status != 'shipped' AND nope = '1' in text order; the
    unknown column's condition is skipped."""
    return filters.row_filter(
        _orders(spark, tables_dir), [("qty", ">", "50"), ("status", "!=", "shipped"), ("nope", "=", "1")]
    )


TYPED_READINGS_FILTER_SQL = "SELECT * FROM landed_readings WHERE value > 100.5 AND unit = 'kWh' AND ok = true"


def typed_readings_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """value > '100.5' AND unit = 'kWh' AND ok = 'true', literals read in
    each column's type."""
    return filters.row_filter(
        _readings(spark, tables_dir), [("value", ">", "100.5"), ("unit", "=", "kWh"), ("ok", "=", "true")]
    )


PATTERN_FILTER_SQL = (
    "SELECT * FROM landed_orders WHERE tags LIKE 'gift%' AND regexp_matches(url, '/sale/') "
    "AND note NOT LIKE '%O''Brien%'"
)


def pattern_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """LIKE, RLIKE and NOT LIKE conditions with literal, injection-safe values."""
    return filters.row_filter(
        _orders(spark, tables_dir),
        [("tags", " LIKE ", "gift%"), ("url", "rlike", "/sale/"), ("note", "NOT LIKE", "%O'Brien%")],
    )


# --- missing values -------------------------------------------------------------

FILLED_ORDERS_SQL = """
SELECT order_ref, line_no, coalesce(city, 'UNKNOWN') AS city, tags, coalesce(qty, '0') AS qty, price, discount,
       coalesce(status, 'open') AS status, ordered_at, landed_at, email, url, note, source_file
FROM landed_orders
"""


def filled_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill city → 'UNKNOWN', qty → 0 (as text '0'), status → 'open'."""
    return missing.fill_missing_values(_orders(spark, tables_dir), {"city": "UNKNOWN", "qty": 0, "status": "open"})


FILLED_READINGS_SQL = """
SELECT reading_id, device_ref, read_at, ingested_at,
       CASE WHEN value IS NULL OR isnan(value) THEN 0.0 ELSE value END AS value,
       coalesce(unit, 'unknown') AS unit, coalesce(ok, false) AS ok,
       coalesce(amount, CAST(0 AS DECIMAL(12,2))) AS amount, labels, meta
FROM landed_readings
"""


def filled_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill value → 0, unit → 'unknown', ok → false, amount → 0, each in the
    column's type; NaN values are filled too."""
    return missing.fill_missing_values(
        _readings(spark, tables_dir), {"value": 0, "unit": "unknown", "ok": False, "amount": 0}
    )


ORDERS_WITH_CITY_OR_EMAIL_SQL = "SELECT * FROM landed_orders WHERE city IS NOT NULL OR email IS NOT NULL"


def orders_with_city_or_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    """dropna with subset [city, email]: drop only when both are missing."""
    return missing.dropna(_orders(spark, tables_dir), ["city", "email"])


COMPLETE_READINGS_SQL = """
SELECT * FROM landed_readings
WHERE reading_id IS NOT NULL AND device_ref IS NOT NULL AND read_at IS NOT NULL AND ingested_at IS NOT NULL
  AND value IS NOT NULL AND NOT isnan(value) AND unit IS NOT NULL AND ok IS NOT NULL AND amount IS NOT NULL
  AND labels IS NOT NULL AND meta IS NOT NULL
"""


def complete_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """dropna on every column: NULL anywhere, or a NaN value, drops the row."""
    return missing.dropna(_readings(spark, tables_dir))


def readings_as_stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed readings dataset read with its stored types unchanged."""
    return _readings(spark, tables_dir)


READINGS_AS_STORED_SQL = "SELECT * FROM landed_readings"


# --- pipelines and profiles -------------------------------------------------------

SHIPPED_CITY_JOB = [
    stage("row_filter", columns=["status"], filters=["="], values=["shipped"]),
    stage("select_columns", columns=["order_ref", "city"]),
    stage("row_count", columns=["city"]),
]

SHIPPED_CITY_PROFILE_SQL = """
WITH s AS (SELECT * FROM landed_orders WHERE status = 'shipped')
SELECT 0 AS stage, 'row_filter' AS type, count(*) AS n_rows, 14 AS n_columns FROM s
UNION ALL SELECT 1, 'select_columns', count(*), 2 FROM s
UNION ALL SELECT 2, 'row_count', count(*), 2 FROM (SELECT DISTINCT city FROM s)
"""


def shipped_city_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and columns after each of three stages: filter shipped, select
    order_ref and city, count cities."""
    return profile.profile_stages(_orders(spark, tables_dir), SHIPPED_CITY_JOB)


SHIPPED_REVENUE_JOB = [
    stage("row_filter", columns=["status"], filters=["="], values=["shipped"]),
    stage("calculate_column", columns=["total"], filters=["mult"], values=["qty", "price"]),
    stage("group_data", columns=["city"], values={"total": ["sum"], "order_ref": ["count"]}),
    stage("sort_data", columns=["total_sum"], filters=["descending"]),
]

SHIPPED_REVENUE_SQL = f"""
SELECT city, sum({num('qty')} * {num('price')}) AS total_sum, count(order_ref) AS order_ref_count
FROM landed_orders WHERE status = 'shipped' GROUP BY city
"""


def shipped_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A four-stage document: filter, calculate, group and sort."""
    return apply_stages(_orders(spark, tables_dir), SHIPPED_REVENUE_JOB)


def order_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preview of at most 1,000 order lines, every cell as text."""
    return profile.preview_frame(_orders(spark, tables_dir))


ORDER_COLUMN_REPORT_SQL = union_all(
    [
        f"SELECT '{c}' AS column_name, count(*) - count({c}) AS n_null, count(DISTINCT {c}) AS n_distinct FROM landed_orders"
        for c in ORDER_COLUMNS
    ]
)


def order_column_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and distinct values per column of the landed order lines."""
    return profile.stage_report(_orders(spark, tables_dir))


def order_column_profile_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact missing counts and approximate distinct counts per column."""
    return profile.column_profile_approx(_orders(spark, tables_dir))


def sampled_orders(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A repeatable Bernoulli sample of about ``fraction`` of the rows.

    Every row occurrence is kept independently, by a hash of the seed and the
    row's place in its file. So the same seed over the same stored table gives
    the same rows, however Spark splits the files.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return _orders(spark, tables_dir).where(F.pmod(place, F.lit(1_000_000)) < round(fraction * 1_000_000))

