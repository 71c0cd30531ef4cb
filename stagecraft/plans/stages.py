"""Stage documents: JSON descriptions of preparation steps, and their runner.

A stage is ``{"attribute": {"type", "status", "params", "meta"}}``. Params
use three parallel lists, ``columns``, ``filters`` and ``values``, whose
meaning depends on the type. This module is the only place that knows that
layout; it turns each stage into a call of an operator in
:mod:`stagecraft.operators`, so a pipeline is one lazy DataFrame that Catalyst
plans as a whole.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from ..operators import aggregate, calculate, columns, filters, missing, ordering, split
from ..operators.names import StageError

# Marker that selects the whole-row form of drop_duplicates and dropna.
WHOLE_ROW = "None"


def _params(stage: Mapping) -> Mapping:
    params = stage.get("params") or {}
    if not isinstance(params, Mapping):
        raise StageError("params must be an object")
    return params


def _list(params: Mapping, key: str) -> list:
    value = params.get(key)
    if value is None:
        return []
    if not isinstance(value, list):
        raise StageError(f"params.{key} must be a list")
    return value


def _as_text(value) -> str:
    """A request value as the service reads it: JSON null is ``'None'``."""
    if value is None:
        return "None"
    if isinstance(value, bool):
        return "True" if value else "False"
    return str(value)


def _select(df, p):
    return columns.select_columns(df, [str(c) for c in _list(p, "columns")])


def _filter(df, p):
    cols, ops, vals = _list(p, "columns"), _list(p, "filters"), _list(p, "values")
    if not (len(cols) == len(ops) == len(vals)):
        raise StageError("row_filter needs columns, filters and values of one length")
    return filters.row_filter(df, [(str(c), str(o), _as_text(v)) for c, o, v in zip(cols, ops, vals)])


def _rename(df, p):
    old, new = _list(p, "columns"), _list(p, "values")
    return columns.rename_columns(df, [(str(a), str(b)) for a, b in zip(old, new)])


def _count(df, p):
    cols = _list(p, "columns")
    return aggregate.row_count(df, str(cols[0]) if cols else None)


def _split(df, p):
    cols, pats = _list(p, "columns"), _list(p, "filters")
    if not cols or not pats:
        raise StageError("split_column needs a column and a pattern")
    return split.split_column(df, str(cols[0]), str(pats[0]))


def _group(df, p):
    aggs = p.get("values")
    if not isinstance(aggs, Mapping) or not aggs:
        raise StageError("group_data needs values as {column: [function, ...]}")
    return aggregate.group_data(df, [str(c) for c in _list(p, "columns")], aggs)


def _sort(df, p):
    directions = _list(p, "filters")
    return ordering.sort_data(df, [str(c) for c in _list(p, "columns")], directions[0] if directions else None)


def _drop(df, p):
    return columns.drop_columns(df, [str(c) for c in _list(p, "columns")])


def _fill(df, p):
    cols, vals = _list(p, "columns"), _list(p, "values")
    return missing.fill_missing_values(df, {str(c): v for c, v in zip(cols, vals)})


def _dedupe(df, p):
    cols = _list(p, "columns")
    if not cols or cols[0] == WHOLE_ROW:
        return aggregate.drop_duplicates(df)
    return aggregate.drop_duplicates(df, [str(c) for c in cols])


def _dropna(df, p):
    cols = _list(p, "columns")
    if not cols or cols[0] == WHOLE_ROW:
        return missing.dropna(df)
    return missing.dropna(df, [str(c) for c in cols])


def _calculate(df, p):
    target, op, operands = _list(p, "columns"), _list(p, "filters"), _list(p, "values")
    if not target or not op or len(operands) < 2:
        raise StageError("calculate_column needs a target, an operation and two columns")
    when = otherwise = None
    lim = p.get("limitations")
    if isinstance(lim, Mapping) and lim:
        lc, lf, lv = _list(lim, "columns"), _list(lim, "filters"), _list(lim, "values")
        fb = _list(lim, "fallback")
        if lc and lf and lv:
            when = (str(lc[0]), str(lf[0]), _as_text(lv[0]))
            otherwise = fb[0] if fb else None
    return calculate.calculate_column(
        df, str(target[0]), str(op[0]), str(operands[0]), str(operands[1]), when=when, otherwise=otherwise
    )


def _handover(df, p):
    return columns.empty_handover(df)


STAGES: dict[str, Callable[[DataFrame, Mapping], DataFrame]] = {
    "select_columns": _select,
    "row_filter": _filter,
    "rename_column": _rename,
    "row_count": _count,
    "split_column": _split,
    "group_data": _group,
    "sort_data": _sort,
    "drop_columns": _drop,
    "fill_missing_values": _fill,
    "drop_duplicates": _dedupe,
    "dropna": _dropna,
    "calculate_column": _calculate,
    "empty_handover": _handover,
}


def attribute(stage: Mapping) -> Mapping:
    attr = stage.get("attribute") if isinstance(stage, Mapping) else None
    if not isinstance(attr, Mapping):
        raise StageError("a stage needs an attribute object")
    return attr


def apply_stage(df: DataFrame, stage: Mapping, index: int = 0) -> DataFrame:
    """Apply one stage; errors name the stage's position and type."""
    attr = attribute(stage)
    kind = attr.get("type")
    fn = STAGES.get(kind) if isinstance(kind, str) else None
    if fn is None:
        raise StageError(f"stage {index}: unknown type {kind!r}")
    try:
        return fn(df, _params(attr))
    except StageError as exc:
        raise StageError(f"stage {index} ({kind}): {exc}") from exc


def apply_stages(df: DataFrame, stages: Sequence[Mapping]) -> DataFrame:
    """Run stages in order, each on the previous stage's output. Nothing runs
    until an action, except the width job of a split."""
    for i, stage in enumerate(stages):
        df = apply_stage(df, stage, i)
    return df


def stage(kind: str, status: str = "update", **params) -> dict:
    """Build a stage document, e.g. ``stage("row_filter", columns=[...])``."""
    return {"attribute": {"type": kind, "status": status, "params": params, "meta": {}}}
