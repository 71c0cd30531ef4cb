"""The stage-request log: parsing, flattening and validating request bodies.

Bodies are parsed once into VARIANT; every check below is a JVM-side
expression over it, including the per-stage checks, which run as
higher-order functions over the ``stages`` array inside one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import documents as doc

STAGE_SCHEMA_COLUMNS = [
    "request_id",
    "stage_index",
    "received_at",
    "tenant",
    "type",
    "status",
    "has_meta",
    "n_columns",
    "n_filters",
    "n_values",
]

NO_DATA_REPORT = "no data found with the current identifier"


def distinct_requests(log: DataFrame) -> DataFrame:
    """One row per request_id; log rows sharing an id are identical copies."""
    return log.dropDuplicates(["request_id"])


def parsed(log: DataFrame) -> DataFrame:
    """Adds ``doc`` (the body as VARIANT, NULL when not JSON), ``is_object``
    and ``stages`` (the ``stages`` array, NULL when absent or not an array)."""
    v = doc.parse(F.col("body"))
    return (
        log.withColumn("doc", v)
        .withColumn("is_object", doc.is_object(F.col("doc")))
        .withColumn("stages", F.when(F.col("is_object"), doc.stages(F.col("doc"))))
    )


def _stage_type(s: Column) -> Column:
    return doc.get(s, "$.attribute.type", "string")


def _stage_status(s: Column) -> Column:
    return doc.get(s, "$.attribute.status", "string")


def request_stages(log: DataFrame) -> DataFrame:
    """One row per stage of every parseable request (see module notes)."""
    reqs = parsed(distinct_requests(log)).where(F.col("stages").isNotNull())
    exploded = reqs.select(
        "request_id", "received_at", "tenant", F.posexplode("stages").alias("stage_index", "s")
    )
    s = F.col("s")
    return exploded.select(
        "request_id",
        F.col("stage_index").cast("int"),
        "received_at",
        "tenant",
        _stage_type(s).alias("type"),
        _stage_status(s).alias("status"),
        doc.get(s, "$.attribute.meta", "map<string,variant>").isNotNull().alias("has_meta"),
        doc.array_len(s, "$.attribute.params.columns").alias("n_columns"),
        doc.array_len(s, "$.attribute.params.filters").alias("n_filters"),
        doc.array_len(s, "$.attribute.params.values").alias("n_values"),
    )


def _operator_ok(e: Column) -> Column:
    text = F.when(doc.is_string(e), doc.get(e, "$", "string"))
    return F.coalesce(doc.normalise_operator(text).isin(*doc.FILTER_OPERATORS), F.lit(False))


def _lists_equal(s: Column) -> Column:
    n_c = doc.array_len(s, "$.attribute.params.columns")
    n_f = doc.array_len(s, "$.attribute.params.filters")
    n_v = doc.array_len(s, "$.attribute.params.values")
    return F.coalesce((n_c == n_f) & (n_f == n_v), F.lit(False))


def _is_filter(s: Column) -> Column:
    return F.coalesce(_stage_type(s) == "row_filter", F.lit(False))


def checked_requests(log: DataFrame) -> DataFrame:
    """Every distinct request with ``is_valid``, ``reason`` (the first rule that the
    body breaks, or ``ok``) and ``n_stages``."""
    reqs = parsed(distinct_requests(log))
    stages = F.col("stages")
    unknown = F.exists(stages, lambda s: ~F.coalesce(_stage_type(s).isin(*doc.STAGE_TYPES), F.lit(False)))
    unequal = F.exists(stages, lambda s: _is_filter(s) & ~_lists_equal(s))
    bad_op = F.exists(
        stages,
        lambda s: _is_filter(s)
        & F.exists(F.coalesce(doc.get(s, "$.attribute.params.filters", "array<variant>"), F.array()), lambda e: ~_operator_ok(e)),
    )
    reason = (
        F.when(~F.col("is_object"), "malformed_json")
        .when(stages.isNull(), "missing_stages")
        .when(unknown, "unknown_type")
        .when(unequal, "unequal_lists")
        .when(bad_op, "bad_operator")
        .otherwise("ok")
    )
    return reqs.select(
        *log.columns,
        (reason == "ok").alias("is_valid"),
        reason.alias("reason"),
        F.when(stages.isNotNull(), F.size(stages)).cast("int").alias("n_stages"),
    )


def validation(log: DataFrame) -> DataFrame:
    """``(request_id, is_valid, reason, n_stages)`` for every distinct request."""
    return checked_requests(log).select("request_id", "is_valid", "reason", "n_stages")


def split_valid(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantine)``: the distinct log rows that pass, and those
    that fail with their reason."""
    checked = checked_requests(log)
    valid = checked.where(F.col("is_valid")).drop("is_valid", "reason", "n_stages")
    quarantine = checked.where(~F.col("is_valid")).drop("is_valid", "n_stages")
    return valid, quarantine


def shared_prefixes(log: DataFrame) -> DataFrame:
    """Opening stages that several valid requests on one dataset have in common, one
    row ``(first_request_id, n_steps, data_id, last_type, n_requests)`` per prefix.

    Only pending stages are steps, since settled ones are skipped. A step is its
    type and parameters; VARIANT keeps the keys of objects sorted, so their order
    in the request does not matter, while that of lists does. Each prefix is known by a
    hash that continues the hash of the one before, so requests are compared by
    one combinable aggregation.
    """
    body = F.col("doc")
    data_id = F.when(doc.is_string(doc.get(body, "$.data_id", "variant")), doc.get(body, "$.data_id", "string"))
    reqs = parsed(checked_requests(log).where("is_valid").drop("is_valid", "reason", "n_stages"))
    reqs = reqs.withColumn("dataset", data_id).where("dataset is not null")
    pending = F.filter("stages", lambda s: _stage_status(s) == "update")

    def step(s: Column) -> Column:
        params = F.coalesce(F.to_json(doc.get(s, "$.attribute.params", "variant")), F.lit(""))
        return F.struct(_stage_type(s).alias("type"), F.concat_ws("\n", _stage_type(s), params).alias("text"))

    def longer(prefixes: Column, s: Column) -> Column:
        before = F.coalesce(F.get(prefixes, F.size(prefixes) - 1).getField("hash"), F.lit(""))
        return F.concat(prefixes, F.array(F.struct(s.getField("type").alias("type"), F.sha2(F.concat(before, s.getField("text")), 256).alias("hash"))))

    none = F.array().cast("array<struct<type:string,hash:string>>")
    prefixes = F.aggregate(F.transform(pending, step), none, longer)
    rows = reqs.select("request_id", "dataset", F.posexplode(prefixes).alias("at", "prefix"))
    shared = rows.groupBy(F.col("dataset").alias("data_id"), "at", "prefix.hash").agg(
        F.min("request_id").alias("first_request_id"), F.min("prefix.type").alias("last_type"), F.count(F.lit(1)).alias("n_requests")
    )
    n_steps = (F.col("at") + 1).alias("n_steps")
    return shared.where("n_requests > 1").select("first_request_id", n_steps, "data_id", "last_type", "n_requests")


def missing_dataset_stages(log: DataFrame, datasets: DataFrame) -> DataFrame:
    """Pending stages of requests whose ``data_id`` names no catalogued
    dataset, settled with the no-data report."""
    reqs = parsed(distinct_requests(log)).where(F.col("stages").isNotNull())
    data_id = F.when(doc.is_string(doc.get(F.col("doc"), "$.data_id", "variant")), doc.get(F.col("doc"), "$.data_id", "string"))
    reqs = reqs.withColumn("data_id_text", data_id)
    known = datasets.select(F.col("data_id").alias("data_id_text")).distinct()
    missing = reqs.join(known, "data_id_text", "left_anti")
    stages = missing.select("request_id", F.posexplode("stages").alias("stage_index", "s"))
    return stages.where(_stage_status(F.col("s")) == "update").select(
        "request_id",
        F.col("stage_index").cast("int"),
        _stage_type(F.col("s")).alias("type"),
        F.lit("state").alias("status"),
        F.lit(NO_DATA_REPORT).alias("report"),
    )
