"""Row filters: column-to-literal comparisons joined by AND.

Conditions are built as ``Column`` expressions, never as SQL text, so
operator and value strings cannot inject anything. Literals are taken in the
column's own type, so the comparison stays on the column and Catalyst can push
it into the Parquet scan.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from decimal import Decimal, InvalidOperation

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.documents import FILTER_OPERATORS
from .names import StageError, col

_COMPARE = {
    "=": lambda c, v: c == v,
    "==": lambda c, v: c == v,
    "!=": lambda c, v: c != v,
    "<>": lambda c, v: c != v,
    "<": lambda c, v: c < v,
    "<=": lambda c, v: c <= v,
    ">": lambda c, v: c > v,
    ">=": lambda c, v: c >= v,
    "<=>": lambda c, v: c.eqNullSafe(v),
}

_PATTERN = {
    "like": lambda c, v: c.like(v),
    "rlike": lambda c, v: c.rlike(v),
    "not like": lambda c, v: ~c.like(v),
    "not rlike": lambda c, v: ~c.rlike(v),
}


def normalise_operator(op: str) -> str:
    """Trim, lower-case and collapse inner spaces: ``' NOT  LIKE '`` is
    ``'not like'``."""
    return " ".join(str(op).strip().lower().split())


class _Unreadable(Exception):
    pass


def typed_literal(value, dtype: T.DataType):
    """The literal ``value`` read in the column type ``dtype``.

    Raises ``_Unreadable`` when it cannot be read; integral columns take a
    decimal literal as a double, so ``10.5`` is not truncated.
    """
    if value is None:
        return None
    if isinstance(dtype, T.StringType):
        return str(value)
    text = str(value).strip()
    if "_" in text:  # Python would read "1_000" as a number
        raise _Unreadable
    try:
        if isinstance(dtype, T.BooleanType):
            if isinstance(value, bool):
                return value
            low = text.lower()
            if low in ("true", "false"):
                return low == "true"
            raise _Unreadable
        if isinstance(dtype, T.IntegralType):
            if isinstance(value, bool):
                raise _Unreadable
            try:
                return int(text)
            except ValueError:
                return float(text)
        if isinstance(dtype, T.DecimalType):
            return Decimal(text)
        if isinstance(dtype, (T.DoubleType, T.FloatType)):
            return float(text)
        if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
            return _dt.datetime.fromisoformat(text)
        if isinstance(dtype, T.DateType):
            return _dt.date.fromisoformat(text)
    except (ValueError, InvalidOperation) as exc:
        raise _Unreadable from exc
    raise _Unreadable


def _literal_column(value, dtype: T.DataType) -> Column:
    """The literal as a constant. Times go to Spark as text, so that the session's
    time zone holds and not that of the Python process."""
    if not isinstance(value, _dt.datetime):
        return F.lit(value)
    text = F.lit(value.isoformat(sep=" "))
    return text.cast(T.TimestampType()).cast(dtype) if value.tzinfo else text.cast(dtype)


def condition(df: DataFrame, column: str, op: str, value) -> Column | None:
    """One comparison as a ``Column``; ``None`` when the column is unknown.

    Matching of the column name is exact and case-sensitive.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    if column not in fields:
        return None
    op_key = normalise_operator(op)
    c = col(column)
    if op_key in _PATTERN:
        return _PATTERN[op_key](c.cast(T.StringType()) if not isinstance(fields[column], T.StringType) else c, str(value))
    if op_key not in _COMPARE:
        raise StageError(f"operator {op!r} is not one of {', '.join(FILTER_OPERATORS)}")
    dtype = fields[column]
    try:
        lit = typed_literal(value, dtype)
    except _Unreadable:
        return F.lit(False)
    if lit is None and op_key != "<=>":
        return F.lit(None).cast(T.BooleanType())
    return _COMPARE[op_key](c, _literal_column(lit, dtype))


def row_filter(df: DataFrame, conditions: Sequence[tuple[str, str, object]] | None) -> DataFrame:
    """Keep rows that pass every ``(column, operator, value)`` condition.

    Text columns compare as text in binary order (``'9' > '10'``); other
    columns compare with the literal read in their type. Conditions on unknown
    columns are skipped; with none left the input is returned. A comparison
    with NULL fails, except for the NULL-safe ``<=>``.
    """
    if not conditions:
        return df
    preds = []
    for cond in conditions:
        if len(cond) != 3:
            raise StageError("a filter condition needs a column, an operator and a value")
        pred = condition(df, str(cond[0]), str(cond[1]), cond[2])
        if pred is not None:
            preds.append(pred)
    if not preds:
        return df
    pred = preds[0]
    for p in preds[1:]:
        pred = pred & p
    return df.where(pred)
