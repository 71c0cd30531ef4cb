"""Output schemas of a stage document, derived without reading data.

Before a request runs, its stages can be checked against the dataset's
known columns: each stage's output columns and types follow from its
parameters alone, except the width of a split, which only the data knows
(shown as one ``{column}_*`` entry). The first stage that cannot apply stops
the chain with its reason.

The rules are plain Python over one request; :func:`schema_chains` runs them
for every request in parallel with ``mapInPandas``.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.documents import FILTER_OPERATORS, STAGE_TYPES
from ..operators.aggregate import AGGREGATE_NAMES
from ..operators.calculate import OPERATIONS

_DOUBLE_AGGS = {"sum", "mean", "avg", "median", "std", "stddev", "var", "variance"}
_COUNT_AGGS = {"count", "size", "nunique"}

CHAIN_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("stage_index", T.IntegerType()),
        T.StructField("type", T.StringType()),
        T.StructField("columns", T.ArrayType(T.StringType())),
        T.StructField("types", T.ArrayType(T.StringType())),
        T.StructField("error", T.StringType()),
    ]
)


class _Stop(Exception):
    pass


def _list(params: dict, key: str) -> list:
    value = params.get(key)
    if value is None:
        return []
    if not isinstance(value, list):
        raise _Stop(f"params.{key} is not a list")
    return value


def _find(cols, name, ignore_case=False):
    for i, (c, _) in enumerate(cols):
        if c == name or (ignore_case and c.lower() == str(name).lower()):
            return i
    return None


def _need(cols, names):
    for n in names:
        if _find(cols, str(n)) is None:
            raise _Stop(f"unknown column {n!r}")


def next_schema(cols: list[tuple[str, str]], kind, params: dict) -> list[tuple[str, str]]:
    """The ``(name, type)`` list after one stage; raises ``_Stop`` with the
    reason when the stage cannot apply."""
    if kind not in STAGE_TYPES:
        raise _Stop(f"unknown stage type {kind!r}")
    if not isinstance(params, dict):
        raise _Stop("params is not an object")
    if kind == "select_columns":
        keep = [c for c in map(str, _list(params, "columns")) if _find(cols, c) is not None]
        return [cols[_find(cols, c)] for c in keep] or cols
    if kind == "drop_columns":
        gone = {str(c).lower() for c in _list(params, "columns")}
        return [c for c in cols if c[0].lower() not in gone]
    if kind == "rename_column":
        out = list(cols)
        for old, new in zip(_list(params, "columns"), _list(params, "values")):
            out = [(str(new), t) if n.lower() == str(old).lower() else (n, t) for n, t in out]
        return out
    if kind == "row_filter":
        c, f, v = _list(params, "columns"), _list(params, "filters"), _list(params, "values")
        if not (len(c) == len(f) == len(v)):
            raise _Stop("columns, filters and values differ in length")
        for op in f:
            if " ".join(str(op).strip().lower().split()) not in FILTER_OPERATORS:
                raise _Stop(f"operator {op!r} is not allowed")
        return cols
    if kind == "row_count":
        c = _list(params, "columns")
        if not c or _find(cols, str(c[0])) is None:
            return cols
        name = str(c[0])
        return [cols[_find(cols, name)], ("count_count" if name == "count" else "count", "bigint")]
    if kind == "split_column":
        c, p = _list(params, "columns"), _list(params, "filters")
        if not c or not p:
            raise _Stop("split needs a column and a pattern")
        i = _find(cols, str(c[0]))
        if i is None:
            raise _Stop(f"unknown column {c[0]!r}")
        return cols if cols[i][1] != "string" else cols + [(f"{c[0]}_*", "string")]
    if kind == "group_data":
        keys = [str(k) for k in _list(params, "columns")]
        aggs = params.get("values")
        if not isinstance(aggs, dict) or not aggs:
            raise _Stop("group_data needs values as {column: [function, ...]}")
        _need(cols, keys)
        out = [cols[_find(cols, k)] for k in keys]
        for column, fns in aggs.items():
            _need(cols, [column])
            for fn in [fns] if isinstance(fns, str) else (fns if isinstance(fns, list) else []):
                fn_key = str(fn).lower()
                if fn_key not in AGGREGATE_NAMES:
                    raise _Stop(f"unknown aggregate {fn!r}")
                kind_type = "double" if fn_key in _DOUBLE_AGGS else "bigint" if fn_key in _COUNT_AGGS else cols[_find(cols, column)][1]
                out.append((f"{column}_{fn}", kind_type))
        return out
    if kind == "sort_data":
        keys = _list(params, "columns")
        if not keys:
            raise _Stop("sort_data needs a key")
        _need(cols, keys)
        return cols
    if kind == "fill_missing_values":
        names, values = _list(params, "columns"), _list(params, "values")
        for n, v in zip(names, values):
            _need(cols, [n])
            if v is None:
                raise _Stop(f"no fill value for {n!r}")
        return cols
    if kind == "drop_duplicates":
        keys = _list(params, "columns")
        if keys and keys[0] != "None":
            _need(cols, keys)
        return cols
    if kind == "dropna":
        return cols
    if kind == "calculate_column":
        target, op, operands = _list(params, "columns"), _list(params, "filters"), _list(params, "values")
        if not target or not op or len(operands) < 2:
            raise _Stop("calculate_column needs a target, an operation and two columns")
        if str(op[0]).strip().lower() not in OPERATIONS:
            raise _Stop(f"unknown operation {op[0]!r}")
        _need(cols, operands[:2])
        result = "double"
        lim = params.get("limitations")
        if isinstance(lim, dict) and lim:
            fb = _list(lim, "fallback")
            fb = fb[0] if fb else None
            i = _find(cols, fb) if isinstance(fb, str) else None
            if i is not None:
                result = "string" if cols[i][1] == "string" else "double"
            elif not isinstance(fb, (int, float)) or isinstance(fb, bool):
                try:
                    float(str(fb).strip())
                except ValueError:
                    result = "string"
        name = str(target[0])
        i = _find(cols, name)
        return [(n, result) if j == i else (n, t) for j, (n, t) in enumerate(cols)] if i is not None else cols + [(name, result)]
    return cols


def chain(request_id: int, body: str, start: list[tuple[str, str]] | None) -> list[dict]:
    """One row per stage of one request: the schema after it, or the reason
    it cannot apply (later stages then report that an earlier one failed)."""
    try:
        doc = json.loads(body)
    except (TypeError, ValueError):
        return []
    stages = doc.get("stages") if isinstance(doc, dict) else None
    if not isinstance(stages, list):
        return []
    rows, cols, failed = [], start, None
    for i, stage in enumerate(stages):
        attr = stage.get("attribute") if isinstance(stage, dict) else None
        attr = attr if isinstance(attr, dict) else {}
        kind = attr.get("type")
        error = None
        if failed is not None:
            error = f"stage {failed} failed"
        elif cols is None:
            error = "dataset has no known columns"
        else:
            try:
                cols = next_schema(cols, kind, attr.get("params") or {})
            except _Stop as exc:
                error, failed = str(exc), i
        ok = error is None
        rows.append(
            {
                "request_id": request_id,
                "stage_index": i,
                "type": kind if isinstance(kind, str) else None,
                "columns": [c for c, _ in cols] if ok else None,
                "types": [t for _, t in cols] if ok else None,
                "error": error,
            }
        )
    return rows


def header_schema(header: str | None) -> list[tuple[str, str]] | None:
    """Column names a header-on CSV read gives for ``header``, all text."""
    if header is None:
        return None
    import csv

    fields = next(csv.reader([header]))
    counts: dict[str, int] = {}
    for f in fields:
        counts[f.lower()] = counts.get(f.lower(), 0) + 1
    names = []
    for i, f in enumerate(fields):
        if f == "":
            names.append(f"_c{i}")
        elif counts[f.lower()] > 1:
            names.append(f"{f}{i}")
        else:
            names.append(f)
    return [(n, "string") for n in names]


def _chains(batches):
    for pdf in batches:
        rows = []
        for rid, body, header in zip(pdf["request_id"], pdf["body"], pdf["header"]):
            rows.extend(chain(int(rid), body, header_schema(header if isinstance(header, str) else None)))
        yield pd.DataFrame(rows, columns=[f.name for f in CHAIN_SCHEMA.fields])


def schema_chains(requests: DataFrame, datasets: DataFrame) -> DataFrame:
    """Per-stage output schemas of every request ``(request_id, body,
    data_id)``, starting from the CSV header of the catalogued dataset its
    ``data_id`` names exactly (no header: no known columns)."""
    headers = datasets.select("data_id", F.when(F.col("fmt") == "csv", F.col("header")).alias("header"))
    joined = requests.select("request_id", "body", "data_id").join(headers, "data_id", "left")
    return joined.select("request_id", "body", "header").mapInPandas(_chains, CHAIN_SCHEMA)
