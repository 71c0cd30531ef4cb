"""Column addressing by literal top-level name.

Landed headers contain dots, spaces and backticks. Every operator refers to
columns through :func:`col`, which quotes the name, so ``a.b`` is one column
and never a struct field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class StageError(ValueError):
    """A stage's parameters cannot be applied to its input."""


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    return F.col(quote(name))


def dtype_of(df: DataFrame, name: str):
    for field in df.schema.fields:
        if field.name == name:
            return field.dataType
    raise StageError(f"unknown column {name!r}")


def require_unique(names: list[str]) -> None:
    seen = set()
    for name in names:
        if name in seen:
            raise StageError(f"duplicate output column {name!r}")
        seen.add(name)
