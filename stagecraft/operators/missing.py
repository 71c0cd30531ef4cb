"""Missing-value stages: constant fills and row drops."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .filters import _literal_column, _Unreadable, typed_literal
from .names import StageError, col


def _is_missing(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def fill_missing_values(df: DataFrame, fills: Mapping[str, object] | None) -> DataFrame:
    """Replace missing values with one constant per column.

    Each fill value is read in the column's type: ``0`` fills a text column
    with ``'0'``, a double with ``0.0`` (NaN counts as missing) and a decimal
    with ``0.00``. Only the named columns change; an unknown column, a NULL
    fill value or one the column type cannot hold is an error.
    """
    if not fills:
        return df
    types = {f.name: f.dataType for f in df.schema.fields}
    replace = {}
    for name, value in fills.items():
        name = str(name)
        if name not in types:
            raise StageError(f"cannot fill unknown column {name!r}")
        if value is None:
            raise StageError(f"fill value for {name!r} is missing")
        dtype = types[name]
        if isinstance(dtype, T.StringType):
            lit = value if isinstance(value, str) else _text_of(value)
        else:
            try:
                lit = typed_literal(value, dtype)
            except _Unreadable as exc:
                raise StageError(f"fill value {value!r} does not fit column {name!r}") from exc
            if isinstance(dtype, T.IntegralType) and isinstance(lit, float):
                lit = int(lit)
            if isinstance(dtype, T.DecimalType):
                lit = Decimal(str(lit)).quantize(Decimal(1).scaleb(-dtype.scale))
        replace[name] = F.when(_is_missing(col(name), dtype), _literal_column(lit, dtype).cast(dtype)).otherwise(col(name))
    return df.select(*[replace.get(c, col(c)).alias(c) if c in replace else col(c) for c in df.columns])


def _text_of(value) -> str:
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, float) and value.is_integer():
        return str(int(value))
    return str(value)


def dropna(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with missing values; NaN counts as missing.

    With a subset, a row is dropped only when **all** listed columns are
    missing. Without one, a row is dropped when **any** top-level column is.
    Fields inside structs and empty arrays do not count.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    if subset:
        names = [str(c) for c in subset if str(c) in types]
        if not names:
            return df
        keep = None
        for n in names:
            p = ~_is_missing(col(n), types[n])
            keep = p if keep is None else keep | p
        return df.where(keep)
    keep = None
    for n, t in types.items():
        p = ~_is_missing(col(n), t)
        keep = p if keep is None else keep & p
    return df.where(keep) if keep is not None else df
