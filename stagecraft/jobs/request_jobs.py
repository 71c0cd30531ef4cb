"""Jobs over the stage-request log and the dataset catalogue.

Every job reads the whole ``stage_requests`` table (and ``datasets`` where
needed). ``*_SQL`` constants state the same results in DuckDB, for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import documents as doc
from ..functions.timestamps import as_utc_instant
from ..operators import sessions
from ..plans import requests as rules
from ..session import scratch_folder
from ..tables import read_table


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stage_requests")


# DuckDB statement of the parsed, flattened log shared by the statements below.
_STAGES_CTE = """
reqs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id) AS rn FROM stage_requests) WHERE rn = 1),
parsed AS (
  SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_object FROM reqs),
with_stages AS (
  SELECT * FROM parsed WHERE is_object AND json_type(body, '$.stages') = 'ARRAY'),
stages AS (
  SELECT request_id, received_at, tenant, i AS stage_index, json_extract(body, '$.stages[' || i || ']') AS s
  FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.stages') AS BIGINT))) AS i FROM with_stages))"""


def _len(path: str) -> str:
    return f"CASE WHEN json_type(s, '{path}') = 'ARRAY' THEN CAST(json_array_length(s, '{path}') AS INTEGER) END"


REQUEST_STAGE_ROWS_SQL = f"""
WITH {_STAGES_CTE}
SELECT request_id, CAST(stage_index AS INTEGER) AS stage_index, received_at, tenant,
       json_extract_string(s, '$.attribute.type') AS type,
       json_extract_string(s, '$.attribute.status') AS status,
       coalesce(json_type(s, '$.attribute.meta') = 'OBJECT', false) AS has_meta,
       {_len('$.attribute.params.columns')} AS n_columns,
       {_len('$.attribute.params.filters')} AS n_filters,
       {_len('$.attribute.params.values')} AS n_values
FROM stages
"""


def request_stage_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per stage of every parseable request."""
    return rules.request_stages(_log(spark, tables_dir))


STAGE_TYPE_USAGE_SQL = f"""
WITH {_STAGES_CTE}
SELECT json_extract_string(s, '$.attribute.type') AS type, count(*) AS n_stages,
       count_if(json_extract_string(s, '$.attribute.status') = 'update') AS n_update,
       count(DISTINCT request_id) AS n_requests
FROM stages GROUP BY 1
"""


def stage_type_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stages, pending stages and requests per stage type."""
    return usage_by_type(rules.request_stages(_log(spark, tables_dir)))


def usage_by_type(stages: DataFrame) -> DataFrame:
    return stages.groupBy("type").agg(
        F.count(F.lit(1)).alias("n_stages"),
        F.count_if(F.col("status") == "update").alias("n_update"),
        F.count_distinct("request_id").alias("n_requests"),
    )


_ALLOWED = ", ".join(f"'{o}'" for o in doc.FILTER_OPERATORS)

FILTER_OPERATOR_USAGE_SQL = f"""
WITH {_STAGES_CTE},
ops AS (
  SELECT request_id, json_extract(s, '$.attribute.params.filters[' || j || ']') AS e
  FROM (SELECT *, unnest(range(CAST(json_array_length(s, '$.attribute.params.filters') AS BIGINT))) AS j FROM stages
        WHERE json_extract_string(s, '$.attribute.type') = 'row_filter'
          AND json_type(s, '$.attribute.params.filters') = 'ARRAY'))
SELECT operator, count(*) AS n, count(DISTINCT request_id) AS n_requests, operator IN ({_ALLOWED}) AS allowed
FROM (SELECT request_id, regexp_replace(lower(regexp_replace(e ->> '$', '^\\s+|\\s+$', '', 'g')), ' +', ' ', 'g') AS operator
      FROM ops WHERE json_type(e) = 'VARCHAR')
GROUP BY 1
"""


def filter_operator_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences and requests per normalised row_filter operator, and
    whether it is allowed."""
    stages = (
        rules.parsed(rules.distinct_requests(_log(spark, tables_dir)))
        .where(F.col("stages").isNotNull())
        .select("request_id", F.explode("stages").alias("s"))
        .where(doc.get(F.col("s"), "$.attribute.type", "string") == "row_filter")
    )
    ops = stages.select("request_id", F.explode(doc.get(F.col("s"), "$.attribute.params.filters", "array<variant>")).alias("e"))
    ops = ops.where(doc.is_string(F.col("e"))).select(
        "request_id", doc.normalise_operator(doc.get(F.col("e"), "$", "string")).alias("operator")
    )
    return ops.groupBy("operator").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("request_id").alias("n_requests"),
        F.col("operator").isin(*doc.FILTER_OPERATORS).alias("allowed"),
    )


TENANT_DAILY_REQUESTS_SQL = """
WITH reqs AS (SELECT DISTINCT request_id, received_at, tenant, body FROM stage_requests)
SELECT tenant, CAST(received_at AS DATE) AS day, count(*) AS n_requests, count(DISTINCT body) AS n_bodies,
       count_if(NOT (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)) AS n_unparsed
FROM reqs GROUP BY 1, 2
"""


def tenant_daily_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, distinct bodies and unparsable bodies per tenant and day."""
    reqs = rules.parsed(rules.distinct_requests(_log(spark, tables_dir)))
    return reqs.groupBy("tenant", F.to_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_distinct("body").alias("n_bodies"),
        F.count_if(~F.col("is_object")).alias("n_unparsed"),
    )


REQUEST_BURSTS_SQL = """
WITH reqs AS (SELECT DISTINCT request_id, received_at, tenant, body FROM stage_requests),
flagged AS (
  SELECT *, CASE WHEN lag(received_at) OVER w >= received_at - INTERVAL 60 SECOND THEN 0 ELSE 1 END AS starts
  FROM reqs WINDOW w AS (PARTITION BY tenant, body ORDER BY received_at, request_id)),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY tenant, body ORDER BY received_at, request_id) AS burst FROM flagged)
SELECT arg_min(request_id, (received_at, request_id)) AS request_id, tenant, min(received_at) AS received_at,
       CAST(count(*) - 1 AS INTEGER) AS n_retries, max(received_at) AS last_received_at
FROM numbered GROUP BY tenant, body, burst
"""


def request_bursts(spark: SparkSession, tables_dir: str, gap_seconds: int = 60) -> DataFrame:
    """Client retries collapsed: one row per burst of identical bodies from
    one tenant, each request at most ``gap_seconds`` after the previous.

    Bursts are found with time buckets one gap wide (see
    :mod:`stagecraft.operators.sessions`), so a document retried very often
    never lands in one task."""
    reqs = rules.distinct_requests(_log(spark, tables_dir)).select(
        "request_id", "received_at", "tenant", "body", F.xxhash64("body").alias("body_hash")
    )
    t = F.unix_micros(as_utc_instant(F.col("received_at")))
    keyed = sessions.gap_sessions(reqs, ["tenant", "body_hash", "body"], t, "request_id", gap_seconds)
    bursts = keyed.groupBy("tenant", "body_hash", "body", "_session").agg(
        F.min("received_at").alias("received_at"),
        (F.count(F.lit(1)) - 1).cast("int").alias("n_retries"),
        F.max("received_at").alias("last_received_at"),
    )
    return bursts.select(
        F.col("_session.id").alias("request_id"), "tenant", "received_at", "n_retries", "last_received_at"
    )


REQUEST_VALIDATION_SQL = f"""
WITH reqs AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id) AS rn FROM stage_requests) WHERE rn = 1),
p AS (SELECT request_id, body, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_object FROM reqs),
s AS (
  SELECT request_id, json_extract(body, '$.stages[' || i || ']') AS s
  FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.stages') AS BIGINT))) AS i FROM p
        WHERE is_object AND json_type(body, '$.stages') = 'ARRAY')),
per_stage AS (
  SELECT request_id,
    coalesce(json_extract_string(s, '$.attribute.type') IN ({', '.join(f"'{t}'" for t in doc.STAGE_TYPES)}), false) AS known,
    coalesce(json_extract_string(s, '$.attribute.type') = 'row_filter', false) AS is_filter,
    coalesce(json_type(s, '$.attribute.params.columns') = 'ARRAY' AND json_type(s, '$.attribute.params.filters') = 'ARRAY'
      AND json_type(s, '$.attribute.params.values') = 'ARRAY'
      AND json_array_length(s, '$.attribute.params.columns') = json_array_length(s, '$.attribute.params.filters')
      AND json_array_length(s, '$.attribute.params.filters') = json_array_length(s, '$.attribute.params.values'), false) AS equal_lists,
    coalesce(list_bool_and(list_transform(
      CASE WHEN json_type(s, '$.attribute.params.filters') = 'ARRAY' THEN json_extract(s, '$.attribute.params.filters[*]') ELSE [] END,
      lambda e: coalesce(json_type(e) = 'VARCHAR'
        AND regexp_replace(lower(regexp_replace(e ->> '$', '^\\s+|\\s+$', '', 'g')), ' +', ' ', 'g') IN ({_ALLOWED}), false))), true) AS ops_ok
  FROM s),
agg AS (
  SELECT request_id, bool_and(known) AS all_known, bool_and(NOT is_filter OR equal_lists) AS lists_ok,
         bool_and(NOT is_filter OR ops_ok) AS ops_ok
  FROM per_stage GROUP BY 1)
SELECT p.request_id, reason = 'ok' AS is_valid, reason, n_stages FROM (
  SELECT p.request_id,
    CASE WHEN NOT p.is_object THEN 'malformed_json'
         WHEN json_type(p.body, '$.stages') IS DISTINCT FROM 'ARRAY' THEN 'missing_stages'
         WHEN NOT coalesce(a.all_known, true) THEN 'unknown_type'
         WHEN NOT coalesce(a.lists_ok, true) THEN 'unequal_lists'
         WHEN NOT coalesce(a.ops_ok, true) THEN 'bad_operator'
         ELSE 'ok' END AS reason,
    CASE WHEN p.is_object AND json_type(p.body, '$.stages') = 'ARRAY' THEN CAST(json_array_length(p.body, '$.stages') AS INTEGER) END AS n_stages
  FROM p LEFT JOIN agg a USING (request_id)) p
"""


def request_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity and the first broken rule of every distinct request, after storing
    valid requests apart from the quarantined ones."""
    checked = store_checked_requests(_log(spark, tables_dir), scratch_folder(spark, "checked-requests"))
    return checked.select("request_id", "is_valid", "reason", "n_stages")


def store_checked_requests(log: DataFrame, path: str) -> DataFrame:
    """Write every distinct request with its verdict to ``path``, in one pass, and
    read it back. Valid requests lie in ``is_valid=true`` for the next step, the
    others, with their reason, in ``is_valid=false``."""
    checked = rules.checked_requests(log)
    checked.write.partitionBy("is_valid").parquet(path)
    return log.sparkSession.read.schema(checked.schema).parquet(path)


def shared_stage_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opening stages whose result several requests could share."""
    return rules.shared_prefixes(_log(spark, tables_dir))


MISSING_DATASET_STAGES_SQL = f"""
WITH {_STAGES_CTE}
SELECT request_id, CAST(stage_index AS INTEGER) AS stage_index, json_extract_string(s, '$.attribute.type') AS type,
       'state' AS status, '{rules.NO_DATA_REPORT}' AS report
FROM stages JOIN with_stages USING (request_id)
WHERE json_extract_string(s, '$.attribute.status') = 'update'
  AND NOT coalesce(json_type(with_stages.body, '$.data_id') = 'VARCHAR'
                   AND (with_stages.body ->> '$.data_id') IN (SELECT data_id FROM datasets), false)
"""


def missing_dataset_stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending stages of requests naming no catalogued dataset, settled
    with the no-data report."""
    return rules.missing_dataset_stages(_log(spark, tables_dir), read_table(spark, tables_dir, "datasets"))


def request_schema_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every logged request, the columns and types after each stage,
    derived from its dataset's header without reading data, and the first
    stage that could not apply."""
    from ..plans import schema_chain

    log = rules.distinct_requests(_log(spark, tables_dir))
    return schema_chain.schema_chains(log, read_table(spark, tables_dir, "datasets"))
