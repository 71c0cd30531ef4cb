"""The service entry point: refresh a request document against its dataset.

A request is ``{"data_id": ..., "stages": [{"attribute": {...}}, ...]}``.
Stages marked ``update`` are applied in order and profiled — schema, exact
shape, per-column report and a bounded preview — then marked ``state``.
Settled stages are skipped entirely by default, as the service always did;
with ``replay=True`` they are applied too (without profiling), so later
stages see their effect. A missing dataset settles every pending stage with
a no-data report. The request is never modified; an annotated copy is
returned.
"""

from __future__ import annotations

import copy
import json
from collections.abc import Callable, Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .profile import preview, report_lines, schema_of
from .requests import NO_DATA_REPORT
from .stages import apply_stage

Reader = Callable[[str], "DataFrame | None"]


def refresh(request: Mapping, read: Reader, replay: bool = False, with_report: bool = True) -> dict:
    """Annotated copy of ``request``; ``read(data_id)`` returns the dataset
    or ``None`` when it does not exist.

    Each profiled stage runs three actions (count, report, preview). Its
    result is persisted (memory, spilling to disk) before them, so they and
    every later stage start from it instead of recomputing the earlier
    stages; everything persisted is released before returning.
    """
    out = copy.deepcopy(dict(request))
    stages = out.get("stages") or []
    df = read(out.get("data_id")) if isinstance(out.get("data_id"), str) else None
    held: list[DataFrame] = []
    try:
        for i, stage in enumerate(stages):
            attr = stage.setdefault("attribute", {})
            meta = attr.get("meta")
            if not isinstance(meta, dict):
                meta = attr["meta"] = {}
            pending = attr.get("status") == "update"
            if df is None:
                if pending:
                    meta["report"] = [NO_DATA_REPORT]
                    attr["status"] = "state"
                continue
            if not pending and not replay:
                continue
            try:
                df = apply_stage(df, stage, i)
            except Exception as exc:
                meta["report"] = [f"stage {i} ({attr.get('type')}) failed: {exc}"]
                break
            if not pending:
                continue
            df = df.persist(StorageLevel.MEMORY_AND_DISK)
            held.append(df)
            meta["schema"] = schema_of(df)
            meta["shape"] = {"rows": df.count(), "columns": len(df.columns)}
            meta["report"] = report_lines(df) if with_report else []
            attr["data"] = preview(df)
            attr["status"] = "state"
    finally:
        for frame in held:
            frame.unpersist()
    return out


RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("stage_index", T.IntegerType()),
        T.StructField("type", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("schema", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("n_columns", T.IntegerType()),
        T.StructField("report", T.ArrayType(T.StringType())),
        T.StructField("preview", T.StringType()),
    ]
)


def response_frame(spark: SparkSession, annotated: Mapping) -> DataFrame:
    """The annotated stage list as a small DataFrame, one row per stage;
    schema and preview are JSON text."""
    rows = []
    for i, stage in enumerate(annotated.get("stages") or []):
        attr = stage.get("attribute", {})
        meta = attr.get("meta") or {}
        shape = meta.get("shape") or {}
        rows.append(
            (
                i,
                attr.get("type") if isinstance(attr.get("type"), str) else None,
                attr.get("status") if isinstance(attr.get("status"), str) else None,
                json.dumps(meta["schema"]) if "schema" in meta else None,
                shape.get("rows"),
                shape.get("columns"),
                meta.get("report"),
                json.dumps(attr["data"]) if "data" in attr else None,
            )
        )
    return spark.createDataFrame(rows, RESPONSE_SCHEMA)


OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("data_id", T.StringType()),
        T.StructField("stage_index", T.IntegerType()),
        T.StructField("type", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("columns", T.ArrayType(T.StringType())),
        T.StructField("n_rows", T.LongType()),
        T.StructField("n_preview", T.IntegerType()),
        T.StructField("message", T.StringType()),
    ]
)


def outcome_frame(spark: SparkSession, responses: list[Mapping]) -> DataFrame:
    """One row per stage of several annotated requests: the columns and rows it
    gave, how many of them its preview shows, or why it gave none."""
    rows = []
    for response in responses:
        for i, stage in enumerate(response.get("stages") or []):
            attr = stage["attribute"]
            meta = attr["meta"]
            ran = "shape" in meta and "data" in attr
            shown = max((len(cells) for cells in attr["data"].values()), default=0) if ran else None
            message = None if ran else next(iter(meta.get("report") or []), None)
            columns, n_rows = (list(meta["schema"]), meta["shape"]["rows"]) if ran else (None, None)
            rows.append((response.get("data_id"), i, attr.get("type"), attr.get("status"), columns, n_rows, shown, message))
    return spark.createDataFrame(rows, OUTCOME_SCHEMA)
