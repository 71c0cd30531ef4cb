"""Sort stages: a global sort in one shared direction, and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .names import StageError, col, dtype_of


def sort_keys(columns: Sequence[str], direction: str | None) -> list[Column]:
    """Only the exact word ``ascending`` sorts ascending (NULLs first);
    anything else, even ``asc``, sorts descending with NULLs last."""
    if direction == "ascending":
        return [col(c).asc_nulls_first() for c in columns]
    return [col(c).desc_nulls_last() for c in columns]


def sort_data(df: DataFrame, columns: Sequence[str] | None, direction: str | None = "ascending") -> DataFrame:
    """Global sort on several keys in one shared direction.

    Text sorts in binary UTF-8 order (``'10' < '9'``). Rows tied on every key
    are further ordered by a hash of the whole row. That changes nothing the
    caller can rely on, but it lets the range partitioner split a key that
    holds a large share of the rows across several tasks instead of one.
    """
    if not columns:
        raise StageError("sort_data needs at least one key")
    columns = [str(c) for c in columns]
    for c in columns:
        dtype_of(df, c)
    spread = F.xxhash64(*[col(c) for c in df.columns])
    keys = sort_keys(columns, direction) + [spread.asc()]
    return df.orderBy(*keys)


def top_k(df: DataFrame, orders: Sequence[Column], k: int = 1000) -> DataFrame:
    """The first ``k`` rows in ``orders``: a sort fused with a limit, which
    Spark runs as a per-task top-k followed by one small merge."""
    if k < 0:
        raise StageError("k must not be negative")
    return df.orderBy(*orders).limit(k)
