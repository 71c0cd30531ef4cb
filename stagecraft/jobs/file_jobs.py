"""Jobs over the raw landing-file lines and the dataset catalogue.

``landed_files`` holds every landing file as ``(file_path, line_no, line)``.
``*_SQL`` constants state the same results in DuckDB, for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import landing_audit, paths
from ..tables import read_table

DEFAULT_ROOT = "/mnt/prep"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_files")


_FIELD = """',("(?:[^"]|"")*"|[^,]*)'"""

CSV_HEADER_NAMES_SQL = f"""
WITH h AS (
  SELECT file_path, regexp_extract_all(',' || regexp_replace(line, '\\r$', ''), {_FIELD}, 1) AS f
  FROM landed_files WHERE line_no = 1 AND suffix(file_path, '.csv')),
x AS (
  SELECT file_path, CAST(i - 1 AS INTEGER) AS position,
         CASE WHEN regexp_full_match(f[i], '".*"') THEN replace(f[i][2:-2], '""', '"') ELSE f[i] END AS name
  FROM (SELECT *, unnest(range(1, len(f) + 1)) AS i FROM h))
SELECT file_path, position,
  CASE WHEN name = '' THEN '_c' || position
       WHEN count(*) OVER (PARTITION BY file_path, lower(name)) > 1 THEN name || position
       ELSE name END AS column_name
FROM x
"""


def csv_header_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The column names a header-on CSV read derives for each landing CSV
    file, repaired duplicates and empty names included."""
    return landing_audit.header_columns(_lines(spark, tables_dir))


def _field_count(expr: str) -> str:
    unquoted = f"""regexp_replace({expr}, '"[^"]*("|$)', '', 'g')"""
    return f"(length({unquoted}) - length(replace({unquoted}, ',', '')) + 1)"


CSV_LINE_AUDIT_SQL = f"""
WITH l AS (
  SELECT file_path, line_no, regexp_replace(line, '\\r$', '') AS t FROM landed_files WHERE suffix(file_path, '.csv')),
w AS (SELECT file_path, {_field_count('t')} AS hw FROM l WHERE line_no = 1)
SELECT file_path, count(*) AS n_lines,
       count_if(line_no > 1 AND t = '') AS n_blank,
       count_if(line_no > 1 AND t <> '') AS n_data,
       count_if(line_no > 1 AND t <> '' AND {_field_count('t')} <> hw) AS n_malformed
FROM l LEFT JOIN w USING (file_path) GROUP BY 1
"""


def csv_line_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing CSV file: lines, blank lines, data lines and lines whose
    field count differs from the header's."""
    return landing_audit.csv_line_audit(_lines(spark, tables_dir))


def _resolve_sql(root: str) -> str:
    return f"""
WITH s AS (
  SELECT dataset_id, data_id,
         list_filter(string_split(data_id, '/'), lambda x: x <> '' AND x NOT IN ('mnt', 'dbfs:'))[2:] AS rest
  FROM datasets),
v AS (
  SELECT *, len(rest) > 0 AND NOT list_has_any(rest, ['.', '..']) AS valid, list_position(rest, 'landing') AS pos FROM s)
SELECT dataset_id, data_id, valid,
  CASE WHEN valid THEN '{root}/' || array_to_string(rest, '/') || '/' END AS landing_path,
  CASE WHEN valid AND pos IS NOT NULL AND pos > 0 THEN
    '{root}/' || array_to_string(list_concat(rest[1:pos - 1], ['trusted'], rest[pos + 1:]), '/') || '/' END AS trusted_path
FROM v
"""


DATASET_PATHS_SQL = _resolve_sql(DEFAULT_ROOT)


def dataset_paths(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Landing and trusted storage paths of every catalogued dataset id,
    with ids that escape their tenant marked invalid."""
    return paths.resolve_paths(read_table(spark, tables_dir, "datasets"), root)


def _dataset_of(path):
    """The dataset id of a landing file path: everything before the last '/'."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


LANDING_FORMAT_AUDIT_SQL = """
WITH f AS (
  SELECT regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS data_id, file_path,
         regexp_extract(file_path, '\\.([^./]*)$', 1) AS suffix, count(*) AS n_lines
  FROM landed_files GROUP BY file_path)
SELECT d.dataset_id, d.data_id, d.fmt,
       count(f.file_path) AS n_files, coalesce(sum(f.n_lines), 0)::BIGINT AS n_lines,
       coalesce(count_if(f.suffix = 'csv'), 0) AS n_csv, coalesce(count_if(f.suffix = 'json'), 0) AS n_json,
       count_if(f.file_path IS NOT NULL AND f.suffix NOT IN ('csv', 'json')) AS n_other,
       count_if(f.file_path IS NOT NULL AND f.suffix IS DISTINCT FROM d.fmt) AS n_mismatched
FROM datasets d LEFT JOIN f USING (data_id)
GROUP BY d.dataset_id, d.data_id, d.fmt
"""


def landing_format_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per catalogued dataset: landed files and lines, files by suffix, and
    files whose suffix disagrees with the declared format."""
    files = (
        _lines(spark, tables_dir)
        .groupBy("file_path")
        .agg(F.count(F.lit(1)).alias("n_lines"))
        .select(
            _dataset_of(F.col("file_path")).alias("data_id"),
            "file_path",
            F.regexp_extract("file_path", r"\.([^./]*)$", 1).alias("suffix"),
            "n_lines",
        )
    )
    datasets = read_table(spark, tables_dir, "datasets").select("dataset_id", "data_id", "fmt")
    present = F.col("file_path").isNotNull()
    return datasets.join(files, "data_id", "left").groupBy("dataset_id", "data_id", "fmt").agg(
        F.count("file_path").alias("n_files"),
        F.coalesce(F.sum("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
        F.count_if(F.col("suffix") == "csv").alias("n_csv"),
        F.count_if(F.col("suffix") == "json").alias("n_json"),
        F.count_if(present & ~F.col("suffix").isin("csv", "json")).alias("n_other"),
        F.count_if(present & ~F.col("suffix").eqNullSafe(F.col("fmt"))).alias("n_mismatched"),
    )


CSV_HEADER_DRIFT_SQL = """
SELECT f.file_path, regexp_extract(f.file_path, '^(.*)/[^/]*$', 1) AS data_id,
       regexp_replace(f.line, '\\r$', '') AS file_header, d.header AS catalogued_header
FROM landed_files f LEFT JOIN datasets d ON d.data_id = regexp_extract(f.file_path, '^(.*)/[^/]*$', 1)
WHERE f.line_no = 1 AND suffix(f.file_path, '.csv')
  AND d.header IS DISTINCT FROM regexp_replace(f.line, '\\r$', '')
"""


def csv_header_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing CSV files whose header line differs from the header the
    catalogue holds for their dataset (or whose dataset has none)."""
    headers = _lines(spark, tables_dir).where((F.col("line_no") == 1) & F.col("file_path").endswith(".csv")).select(
        "file_path",
        _dataset_of(F.col("file_path")).alias("data_id"),
        F.regexp_replace("line", "\r$", "").alias("file_header"),
    )
    catalogue = read_table(spark, tables_dir, "datasets").select("data_id", F.col("header").alias("catalogued_header"))
    joined = headers.join(catalogue, "data_id", "left")
    return joined.where(~F.col("catalogued_header").eqNullSafe(F.col("file_header"))).select(
        "file_path", "data_id", "file_header", "catalogued_header"
    )
