"""Jobs over the landed order lines: cleaning, merging, reports and audits.

Every job reads the whole ``landed_orders`` table and returns a lazy
DataFrame. ``*_SQL`` constants state the same results in DuckDB over views
named like the tables, for tests.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numbers import DIGITS_PATTERN, INTEGER_PATTERN, NUMBER_PATTERN, STRICT_INTEGER_PATTERN, STRICT_NUMBER_PATTERN
from ..functions.text import fold_distinct, trim_lower
from ..functions.timestamps import parse_order_time, parse_space_time, text_date
from ..operators import components, sketches, split
from ..plans import orders as order_rules
from ..plans.history import status_spans
from ..session import scratch_folder
from ..sources import trusted
from ..tables import read_table
from .sql import NUMBER_RE, strip, union_all

RAW = order_rules.RAW_COLUMNS


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_orders")


# --- cleaning and the trusted table ------------------------------------------

# DuckDB statement of the cleaning rules, shared by the statements below.
_CLEAN_CTE = f"""
checked AS (
  SELECT *,
    CASE
      WHEN line_no IS NULL OR NOT regexp_full_match(line_no, '\\d+') OR TRY_CAST(line_no AS INTEGER) IS NULL THEN 'line_no'
      WHEN qty IS NULL OR NOT regexp_full_match(qty, '\\s*[+-]?\\d+\\s*') OR TRY_CAST(trim(qty) AS INTEGER) IS NULL THEN 'qty'
      WHEN price IS NULL OR NOT regexp_full_match(price, '\\s*\\d+(\\.\\d{{1,2}})?\\s*') OR TRY_CAST(trim(price) AS DECIMAL(12,2)) IS NULL THEN 'price'
      WHEN ot IS NULL THEN 'ordered_at'
    END AS reason
  FROM (
    SELECT *,
      CASE
        WHEN regexp_full_match(ordered_at, '\\d{{4}}-\\d\\d-\\d\\d \\d\\d:\\d\\d:\\d\\d') THEN TRY_STRPTIME(ordered_at, '%Y-%m-%d %H:%M:%S')
        WHEN regexp_full_match(ordered_at, '\\d{{4}}-\\d\\d-\\d\\dT\\d\\d:\\d\\d:\\d\\dZ') THEN TRY_STRPTIME(ordered_at, '%Y-%m-%dT%H:%M:%SZ')
        WHEN regexp_full_match(ordered_at, '\\d\\d/\\d\\d/\\d{{4}}') THEN TRY_STRPTIME(ordered_at, '%d/%m/%Y')
      END AS ot
    FROM (SELECT DISTINCT * FROM landed_orders))
),
valid AS (
  SELECT order_ref, CAST(line_no AS INTEGER) AS line_no,
    nfc_normalize({strip('city')}) AS city,
    coalesce(list_filter(string_split(tags, '-'), lambda t: t <> ''), []) AS tags,
    CAST(trim(qty) AS INTEGER) AS qty,
    CAST(trim(price) AS DECIMAL(12,2)) AS price,
    CASE WHEN regexp_full_match(discount, '{NUMBER_RE}') THEN TRY_CAST(trim(discount) AS DECIMAL(4,2)) END AS discount,
    lower({strip('status')}) AS status,
    ot AS ordered_at,
    CAST(landed_at AS TIMESTAMP) AS landed_at,
    lower({strip('email')}) AS email, url, note, source_file,
    row_number() OVER (PARTITION BY order_ref, CAST(line_no AS INTEGER)
      ORDER BY CAST(landed_at AS TIMESTAMP) DESC, {', '.join(c + ' DESC NULLS LAST' for c in RAW)}) AS rn
  FROM checked WHERE reason IS NULL
)"""

CLEAN_ORDERS_SQL = f"WITH {_CLEAN_CTE} SELECT * EXCLUDE (rn) FROM valid"


def write_clean_orders(raw: DataFrame, trusted_path: str, quarantine_path: str, mode: str = "error") -> None:
    """Write valid typed rows to ``trusted_path`` and failing raw rows with
    their reason to ``quarantine_path``, both as Parquet.

    The deduplicated, checked rows feed both writes, so they are kept
    (memory, spilling to disk) for the second write instead of repeating the
    shuffle, and released afterwards."""
    checked = order_rules.checked_orders(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        valid, quarantine = order_rules.split_checked(checked)
        valid.select(*order_rules.TRUSTED_COLUMNS).write.mode(mode).parquet(trusted_path)
        quarantine.write.mode(mode).parquet(quarantine_path)
    finally:
        checked.unpersist()


def clean_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate and type the landed rows; quarantine the failures.

    Writes the typed rows to a trusted folder and the failures with their
    reason to a quarantine folder, both in a new run folder under the
    session's checkpoint directory, and returns the trusted rows read back.
    """
    base = scratch_folder(spark, "clean-orders")
    write_clean_orders(_orders(spark, tables_dir), f"{base}/trusted", f"{base}/quarantine")
    return spark.read.parquet(f"{base}/trusted")


ORDER_QUARANTINE_SQL = f"WITH {_CLEAN_CTE} SELECT * EXCLUDE (ot) FROM checked WHERE reason IS NOT NULL"


def order_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct raw rows that fail cleaning, with the failing column."""
    return order_rules.clean_orders(_orders(spark, tables_dir))[1]


TRUSTED_ORDER_LINES_SQL = f"WITH {_CLEAN_CTE} SELECT * EXCLUDE (rn) FROM valid WHERE rn = 1"


def trusted_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the cleaned rows into a trusted table keyed by (order_ref,
    line_no), latest landing winning, and return the table read back.

    The table lives in a new folder under the checkpoint directory; see
    :mod:`stagecraft.sources.trusted` for why reruns and replays are safe.
    """
    path = scratch_folder(spark, "trusted-orders")
    merge_landed_orders(_orders(spark, tables_dir), path, f"{path}-quarantine")
    return trusted.read_current(spark, path)


def merge_landed_orders(raw: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Merge the valid rows into the trusted table; write the others, with their
    reason, to ``quarantine_path``."""
    order_rules.clean_orders(raw)[1].write.parquet(quarantine_path)
    trusted.merge_versions(raw.sparkSession, order_rules.valid_versions(raw), table_path)


ORDER_LINE_HISTORY_SQL = f"""
WITH {_CLEAN_CTE},
ranked AS (SELECT *, row_number() OVER (PARTITION BY order_ref, line_no, landed_at ORDER BY rn) AS rank FROM valid),
versions AS (
  SELECT order_ref, line_no, status, landed_at, lag(status) OVER line AS before, row_number() OVER line AS place
  FROM ranked WHERE rank = 1 WINDOW line AS (PARTITION BY order_ref, line_no ORDER BY landed_at)),
spans AS (
  SELECT order_ref, line_no, status, landed_at AS valid_from,
         lead(landed_at) OVER (PARTITION BY order_ref, line_no ORDER BY landed_at) AS valid_to
  FROM versions WHERE place = 1 OR status IS DISTINCT FROM before)
SELECT *, valid_to IS NULL AS is_current FROM spans
"""


def order_line_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every status of every order line with its span of validity."""
    return status_spans(order_rules.valid_versions(_orders(spark, tables_dir)))


def current_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current trusted order lines, computed without writing."""
    return order_rules.current_lines(order_rules.valid_versions(_orders(spark, tables_dir))).drop("_version")


SHIPPED_REVENUE_BY_CITY_SQL = f"""
WITH {_CLEAN_CTE}
SELECT lower(city) AS city_key, count(*) AS n_lines, CAST(sum(qty) AS BIGINT) AS units,
       CAST(sum(qty * price * (1 - coalesce(discount, 0))) AS DOUBLE) AS revenue
FROM valid WHERE rn = 1 AND status = 'shipped' GROUP BY 1
"""


def shipped_revenue_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipped lines, units and revenue per case-folded city, highest
    revenue first."""
    lines = current_order_lines(spark, tables_dir).where(F.col("status") == "shipped")
    out = lines.groupBy(F.lower("city").alias("city_key")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("qty").cast("bigint").alias("units"),
        F.sum(order_rules.revenue(F.col("qty"), F.col("price"), F.col("discount"))).cast("double").alias("revenue"),
    )
    return out.orderBy(F.col("revenue").desc_nulls_last(), F.col("city_key").asc_nulls_first())


REVENUE_BY_STATUS_MONTH_SQL = f"""
WITH {_CLEAN_CTE}
SELECT status, CAST(date_trunc('month', landed_at) AS DATE) AS month, count(*) AS n_lines,
       CAST(sum(qty) AS BIGINT) AS units,
       CAST(sum(qty * price * (1 - coalesce(discount, 0))) AS DOUBLE) AS revenue
FROM valid WHERE rn = 1 GROUP BY 1, 2
"""


def revenue_by_status_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, units and revenue per cleaned status and landing month."""
    lines = current_order_lines(spark, tables_dir)
    return lines.groupBy("status", F.trunc(_utc_date(F.col("landed_at")), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("qty").cast("bigint").alias("units"),
        F.sum(order_rules.revenue(F.col("qty"), F.col("price"), F.col("discount"))).cast("double").alias("revenue"),
    )


def _utc_date(ts):
    """The UTC calendar date of a timestamp, whatever the session zone."""
    return F.to_date(F.convert_timezone(None, F.lit("UTC"), ts.cast("timestamp_ntz")))


LANDING_RECONCILIATION_SQL = f"""
WITH {_CLEAN_CTE},
landed AS (SELECT source_file, count(*) AS n_rows FROM landed_orders GROUP BY 1),
apart AS (SELECT source_file, count(*) AS n_distinct, count(reason) AS n_rejected FROM checked GROUP BY 1),
kept AS (SELECT source_file, count(*) AS n_current FROM valid WHERE rn = 1 GROUP BY 1)
SELECT source_file, n_rows, n_rows - n_distinct AS n_repeats, n_rejected,
       n_distinct - n_rejected - coalesce(n_current, 0) AS n_superseded, coalesce(n_current, 0) AS n_current
FROM landed JOIN apart USING (source_file) LEFT JOIN kept USING (source_file)
"""


def landing_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of every landed row, counted per file: an exact repeat, rejected,
    superseded by another version of its line, or current in the trusted table.

    The winning version of a line names its own file, so the merge needs no
    join back to the rows."""
    orders = _orders(spark, tables_dir)
    distinct = orders.groupBy(*RAW).agg(F.count(F.lit(1)).alias("copies")).withColumn("reason", order_rules.failure_reason())
    per_file = distinct.groupBy("source_file").agg(
        F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"), F.count("reason").alias("n_rejected")
    )
    winners = order_rules.valid_versions(orders).groupBy(*order_rules.KEY).agg(F.max("_version").alias("version"))
    kept = winners.groupBy(F.col("version.raw_source_file").alias("source_file")).agg(F.count(F.lit(1)).alias("n"))
    n_current = F.coalesce("n", F.lit(0))
    return per_file.join(kept, "source_file", "left").select(
        "source_file",
        "n_rows",
        (F.col("n_rows") - F.col("n_distinct")).alias("n_repeats"),
        "n_rejected",
        (F.col("n_distinct") - F.col("n_rejected") - n_current).alias("n_superseded"),
        n_current.alias("n_current"),
    )


BUYER_RETENTION_SQL = f"""
WITH {_CLEAN_CTE},
active AS (SELECT DISTINCT email, CAST(date_trunc('month', ordered_at) AS DATE) AS month FROM valid WHERE rn = 1 AND email <> ''),
cohorts AS (SELECT *, min(month) OVER (PARTITION BY email) AS cohort_month FROM active),
counts AS (
  SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_later, count(*) AS n_buyers
  FROM cohorts GROUP BY 1, 2)
SELECT *, max(CASE WHEN months_later = 0 THEN n_buyers END) OVER (PARTITION BY cohort_month) AS cohort_size FROM counts
"""


def buyer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyers by the month of their first order, and how many of them order in
    each later month. Order lines are reduced to a buyer's months first."""
    lines = current_order_lines(spark, tables_dir).where(F.col("email") != "")
    active = lines.select("email", F.trunc(_utc_date(F.col("ordered_at")), "month").alias("month")).distinct()
    cohorts = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("email")))
    later = F.months_between("month", "cohort_month").cast("int").alias("months_later")
    counts = cohorts.groupBy("cohort_month", later).agg(F.count(F.lit(1)).alias("n_buyers"))
    first = F.max(F.when(F.col("months_later") == 0, F.col("n_buyers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", first)


# --- text folding and token counts ------------------------------------------

CITY_SPELLINGS_SQL = f"""
SELECT lower(nfc_normalize({strip('city')})) AS city_key, count(*) AS n_rows, count(DISTINCT city) AS n_spellings
FROM landed_orders GROUP BY 1
"""


def city_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per folded city key (trimmed, NFC, lower-cased) and how many raw
    spellings fold together.

    Rows are first reduced to one count per raw spelling (combined in every
    task), the fold runs in Python once per distinct spelling, and a second
    small aggregation sums per key.
    """
    orders = _orders(spark, tables_dir)
    per_spelling = orders.groupBy("city").agg(F.count(F.lit(1)).alias("n"))
    keys = fold_distinct(orders, "city", "city_key")
    joined = per_spelling.join(keys, "city", "left")
    return joined.groupBy("city_key").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.count("city").cast("bigint").alias("n_spellings"),
    )


TAG_COUNTS_SQL = """
WITH rows AS (SELECT list_filter(string_split(tags, '-'), lambda t: t <> '') AS toks FROM landed_orders WHERE tags IS NOT NULL)
SELECT tag, count(*) AS n_occurrences, sum(CASE WHEN first THEN 1 ELSE 0 END)::BIGINT AS n_rows FROM (
  SELECT unnest(toks) AS tag, unnest(list_transform(generate_series(1, len(toks)), lambda i: list_position(toks, toks[i]) = i)) AS first
  FROM rows) GROUP BY tag
"""


def tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences and rows per tag of the dash-joined tag lists."""
    tokens = F.filter(F.split(F.col("tags"), "-", -1), lambda t: t != F.lit(""))
    rows = _orders(spark, tables_dir).select(tokens.alias("toks"))
    per_row = rows.select(F.explode("toks").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("n_occurrences"))
    distinct_per_row = (
        rows.select(F.explode(F.array_distinct("toks")).alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("n_rows"))
    )
    return per_row.join(distinct_per_row, "tag").select(
        "tag", F.col("n_occurrences").cast("bigint"), F.col("n_rows").cast("bigint")
    )


URL_HOSTS_SQL = """
SELECT lower(split_part(url, '://', 1)) AS scheme,
       lower(regexp_extract(substr(url, strpos(url, '://') + 3), '^[^/]*')) AS host,
       count(*) AS n_rows, count(DISTINCT url) AS n_urls
FROM landed_orders WHERE strpos(url, '://') > 0 GROUP BY 1, 2
"""


def url_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct URLs per (scheme, host) of product URLs."""
    url = F.col("url")
    pos = F.instr(url, "://")
    rows = _orders(spark, tables_dir).where(pos > 0).select(
        F.lower(F.substring_index(url, "://", 1)).alias("scheme"),
        F.lower(F.regexp_extract(F.expr("substr(url, instr(url, '://') + 3)"), "^[^/]*", 0)).alias("host"),
        url,
    )
    return rows.groupBy("scheme", "host").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("url").alias("n_urls")
    )


EMAIL_DOMAINS_SQL = f"""
SELECT regexp_extract(e, '@([^@]*)$', 1) AS domain, count(*) AS n_rows, count(DISTINCT e) AS n_emails
FROM (SELECT lower({strip('email')}) AS e FROM landed_orders) WHERE strpos(e, '@') > 0 GROUP BY 1
"""


def email_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct normalised addresses per mail domain."""
    emails = _orders(spark, tables_dir).select(trim_lower(F.col("email")).alias("e")).where(F.instr("e", "@") > 0)
    return emails.groupBy(F.substring_index("e", "@", -1).alias("domain")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("e").alias("n_emails")
    )


# --- audits -------------------------------------------------------------------

_AUDITED = ["line_no", "qty", "price", "discount"]

NUMERIC_TEXT_AUDIT_SQL = union_all(
    [
        f"""SELECT '{c}' AS column_name, count(*) - count({c}) AS n_null,
       count_if(regexp_full_match({c}, '{NUMBER_RE}')) AS n_number,
       count_if(regexp_full_match({c}, '\\s*[+-]?\\d+\\s*')) AS n_integer,
       count_if({c} IS NOT NULL AND NOT regexp_full_match({c}, '{NUMBER_RE}')) AS n_other,
       count_if(regexp_matches({c}, '^\\s|\\s$')) AS n_padded
FROM landed_orders"""
        for c in _AUDITED
    ]
)


def numeric_text_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each number-like text column: missing, numeric, integral, junk
    and padded values. One aggregation pass over the four columns."""
    orders = _orders(spark, tables_dir)
    aggs = []
    for c in _AUDITED:
        v = F.col(c)
        aggs += [
            F.count_if(v.isNull()).alias(f"{c}__n_null"),
            F.count_if(v.rlike(NUMBER_PATTERN)).alias(f"{c}__n_number"),
            F.count_if(v.rlike(INTEGER_PATTERN)).alias(f"{c}__n_integer"),
            F.count_if(v.isNotNull() & ~v.rlike(NUMBER_PATTERN)).alias(f"{c}__n_other"),
            F.count_if(v.rlike(r"^\s|\s$")).alias(f"{c}__n_padded"),
        ]
    wide = orders.agg(*aggs)
    metrics = ["n_null", "n_number", "n_integer", "n_other", "n_padded"]
    rows = [
        F.struct(F.lit(c).alias("column_name"), *[F.col(f"{c}__{m}").cast("bigint").alias(m) for m in metrics])
        for c in _AUDITED
    ]
    return wide.select(F.inline(F.array(*rows)))


REPEATS_BY_FILE_SQL = """
SELECT a.source_file, a.n_rows, d.n_distinct, a.n_rows - d.n_distinct AS n_repeated, a.n_keys
FROM (SELECT source_file, count(*) AS n_rows, count(DISTINCT (order_ref, line_no)) AS n_keys
      FROM landed_orders GROUP BY 1) a
JOIN (SELECT source_file, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM landed_orders) GROUP BY 1) d
USING (source_file)
"""


def repeats_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file: rows, distinct whole rows, repeats and distinct keys.

    Rows are first collapsed to ``(row, copies)`` (combined in each task), so
    the per-file counts come from one further aggregation.
    """
    orders = _orders(spark, tables_dir)
    copies = orders.groupBy(*RAW).agg(F.count(F.lit(1)).alias("copies"))
    per_file = copies.groupBy("source_file").agg(
        F.sum("copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_distinct"),
        F.count_distinct("order_ref", "line_no").cast("bigint").alias("n_keys"),
    )
    return per_file.select(
        "source_file", "n_rows", "n_distinct", (F.col("n_rows") - F.col("n_distinct")).alias("n_repeated"), "n_keys"
    )


LATE_ROWS_BY_DAY_SQL = """
WITH t AS (
  SELECT CAST(landed_at AS TIMESTAMP) AS la,
    CASE
      WHEN regexp_full_match(ordered_at, '\\d{4}-\\d\\d-\\d\\d \\d\\d:\\d\\d:\\d\\d') THEN TRY_STRPTIME(ordered_at, '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(ordered_at, '\\d{4}-\\d\\d-\\d\\dT\\d\\d:\\d\\d:\\d\\dZ') THEN TRY_STRPTIME(ordered_at, '%Y-%m-%dT%H:%M:%SZ')
      WHEN regexp_full_match(ordered_at, '\\d\\d/\\d\\d/\\d{4}') THEN TRY_STRPTIME(ordered_at, '%d/%m/%Y')
    END AS oa
  FROM landed_orders)
SELECT CAST(la AS DATE) AS day, count(*) AS n_rows, count_if(oa IS NULL) AS n_unparsed,
       count_if(epoch(la) - epoch(oa) > 72 * 3600) AS n_late,
       max((epoch(la) - epoch(oa)) / 3600.0) AS max_lag_hours
FROM t GROUP BY 1
"""


def late_rows_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing day: rows, unparsable order times, rows landing more than
    72 hours after the order, and the largest lag in hours."""
    orders = _orders(spark, tables_dir)
    landed = parse_space_time(F.col("landed_at"))
    ordered = parse_order_time(F.col("ordered_at"))
    lag = (F.unix_micros(landed) - F.unix_micros(ordered)) / F.lit(3_600_000_000.0)
    rows = orders.select(text_date(F.col("landed_at")).alias("day"), ordered.alias("o"), lag.alias("lag"))
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("o").isNull()).alias("n_unparsed"),
        F.count_if(F.col("lag") > 72).alias("n_late"),
        F.max("lag").alias("max_lag_hours"),
    )


COLUMN_TYPES_SQL = union_all(
    [
        f"""SELECT '{c}' AS column_name, count({c}) AS n_values,
  CASE
    WHEN count({c}) = 0 THEN 'string'
    WHEN bool_and(regexp_full_match({c}, '[+-]?\\d+') AND TRY_CAST({c} AS INTEGER) IS NOT NULL) THEN 'int'
    WHEN bool_and(regexp_full_match({c}, '[+-]?\\d+') AND TRY_CAST({c} AS BIGINT) IS NOT NULL) THEN 'bigint'
    WHEN bool_and(regexp_full_match({c}, '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?')) THEN 'double'
    WHEN bool_and(regexp_full_match({c}, '\\d{{4}}-\\d\\d-\\d\\d \\d\\d:\\d\\d:\\d\\d') AND TRY_STRPTIME({c}, '%Y-%m-%d %H:%M:%S') IS NOT NULL) THEN 'timestamp'
    ELSE 'string'
  END AS inferred_type
FROM landed_orders"""
        for c in RAW
    ]
)


def column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The narrowest of int, bigint, double, timestamp or string that every
    non-NULL value of each column fits, with no trimming.

    Cells are unpivoted to ``(column_name, value)`` and counted per column
    in one aggregation that combines inside each task; a column fits a type
    when no value fails it."""
    orders = _orders(spark, tables_dir)
    v = F.col("value")
    is_int_text = v.rlike(STRICT_INTEGER_PATTERN)
    fails = orders.select(F.posexplode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in RAW
    ])).alias("position", "cell")).select("position", "cell.*").groupBy("position", "column_name").agg(
        F.count(v).alias("n_values"),
        F.count_if(v.isNotNull() & ~(is_int_text & v.try_cast("int").isNotNull())).alias("not_int"),
        F.count_if(v.isNotNull() & ~(is_int_text & v.try_cast("bigint").isNotNull())).alias("not_bigint"),
        F.count_if(v.isNotNull() & ~v.rlike(STRICT_NUMBER_PATTERN)).alias("not_double"),
        F.count_if(v.isNotNull() & parse_space_time(v).isNull()).alias("not_timestamp"),
    )
    kind = (
        F.when(F.col("n_values") == 0, "string")
        .when(F.col("not_int") == 0, "int")
        .when(F.col("not_bigint") == 0, "bigint")
        .when(F.col("not_double") == 0, "double")
        .when(F.col("not_timestamp") == 0, "timestamp")
        .otherwise("string")
    )
    return fails.orderBy("position").select("column_name", F.col("n_values").cast("bigint"), kind.alias("inferred_type"))


NOTE_WORDS_SQL = """
WITH notes AS (SELECT string_split(note, ' ') AS words FROM landed_orders WHERE note IS NOT NULL),
tokens AS (SELECT unnest(words) AS word, unnest(range(len(words))) AS place FROM notes)
SELECT CAST(place AS INTEGER) AS position, 'note_' || place AS column_name, count(*) AS n_filled, count(DISTINCT word) AS n_distinct
FROM tokens GROUP BY place
"""


def note_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the notes into one column per word, store that table, and report how
    full each of its columns is."""
    orders = _orders(spark, tables_dir)
    split.write_split(orders, "note", " ", scratch_folder(spark, "note-words"))
    return split.split_report(orders, "note", " ")


TAG_WIDTH_BY_FILE_SQL = """
SELECT source_file, CAST(coalesce(max(len(string_split(tags, '-'))), 0) AS INTEGER) AS width, count(*) AS n_rows,
       coalesce(count_if(len(string_split(tags, '-')) > 20), 0) AS n_over_20
FROM landed_orders GROUP BY 1
"""


def tag_width_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file: columns a split of tags on '-' would need, rows,
    and rows with more than 20 tokens."""
    n = F.size(F.split(F.col("tags"), "-", -1))
    n = F.when(F.col("tags").isNotNull(), n)
    return _orders(spark, tables_dir).groupBy("source_file").agg(
        F.coalesce(F.max(n), F.lit(0)).cast("int").alias("width"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(n > 20).alias("n_over_20"),
    )


ORDER_ARRIVALS_SQL = """
SELECT order_ref, count(*) AS n_rows,
       count(DISTINCT CASE WHEN regexp_full_match(line_no, '\\d+') THEN CAST(line_no AS HUGEINT) END) AS n_lines,
       min(CAST(landed_at AS TIMESTAMP)) AS first_landed_at, max(CAST(landed_at AS TIMESTAMP)) AS last_landed_at
FROM landed_orders GROUP BY 1
"""


def order_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order: rows, distinct line numbers (as integers) and the first
    and last landing times."""
    # without leading zeros, equal numbers are equal texts of any length
    line = F.when(F.col("line_no").rlike(DIGITS_PATTERN), F.regexp_replace("line_no", r"^0+(?=\d)", ""))
    landed = parse_space_time(F.col("landed_at"))
    return _orders(spark, tables_dir).groupBy("order_ref").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(line).alias("n_lines"),
        F.min(landed).alias("first_landed_at"),
        F.max(landed).alias("last_landed_at"),
    )


# --- approximate summaries ----------------------------------------------------


def approx_emails_by_day(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Rows per landing day and a HyperLogLog++ estimate of distinct
    normalised buyer addresses; fixed memory per day and task."""
    orders = _orders(spark, tables_dir)
    return orders.groupBy(text_date(F.col("landed_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(trim_lower(F.col("email")), rsd).alias("n_emails_approx"),
    )


def frequent_cities(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Cities holding at least ``min_share`` of the rows, with estimated
    counts, from mergeable frequent-item summaries of fixed size."""
    return sketches.heavy_hitters(_orders(spark, tables_dir), "city", min_share=min_share)


def buyer_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders linked by a shared normalised buyer address, as connected
    groups named by their smallest order_ref."""
    orders = _orders(spark, tables_dir)
    edges = orders.select(F.col("order_ref").alias("node"), trim_lower(F.col("email")).alias("link"))
    return components.linked_components(edges, checkpoint=True).select(
        F.col("node").alias("order_ref"), "component", "component_size"
    )



def imputed_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learned prices for order lines whose price is missing or junk: a
    gradient-boosted model trained on the lines with valid prices."""
    from ..plans import imputation

    feats = imputation.features(_orders(spark, tables_dir))
    model, _ = imputation.train(feats)
    return imputation.impute(model, feats)
