"""Grouping stages: frequency tables, named aggregates and deduplication.

All aggregates are Spark built-ins, so every one of them runs as a partial
aggregation before the shuffle and a final one after it; a hot key costs one
partial row per task, not its full row count in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import as_double
from .names import StageError, col, dtype_of, require_unique
from .quantiles import exact_median


def row_count(df: DataFrame, column: str | None, ascending: bool = False) -> DataFrame:
    """Frequency table of one column: ``(column, count)``, most frequent first.

    ``count`` counts the non-NULL values, so the NULL group shows 0. When the
    column is itself called ``count`` the result column is ``count_count``.
    An unknown or missing column returns the input.
    """
    if not column or column not in df.columns:
        return df
    out = "count_count" if column == "count" else "count"
    counted = df.groupBy(col(column)).agg(F.count(col(column)).alias(out))
    order = F.col(out).asc() if ascending else F.col(out).desc()
    return counted.orderBy(order)


# Aggregate names a group_data stage accepts, and how each is computed.
# "numeric" aggregates read text columns as numbers (junk becomes NULL).
# group_data computes "median" through the distributed exact median instead.
_NUMERIC = {
    "sum": F.sum,
    "mean": F.avg,
    "avg": F.avg,
    "median": F.median,
    "std": F.stddev_samp,
    "stddev": F.stddev_samp,
    "var": F.var_samp,
    "variance": F.var_samp,
}
_ORDERED = {"min": F.min, "max": F.max}
_COUNTING = {
    "count": lambda c: F.count(c),
    "size": lambda c: F.count(F.lit(1)),
    "nunique": lambda c: F.count_distinct(c),
    "first": lambda c: F.first(c, ignorenulls=True),
    "last": lambda c: F.last(c, ignorenulls=True),
}

AGGREGATE_NAMES = tuple(_NUMERIC) + tuple(_ORDERED) + tuple(_COUNTING)


def aggregate_expr(df: DataFrame, column: str, function: str) -> Column:
    dtype = dtype_of(df, column)
    fn = str(function).lower()
    c = col(column)
    if fn in _NUMERIC:
        return _NUMERIC[fn](as_double(c, dtype))
    if fn in _ORDERED:
        return _ORDERED[fn](c)
    if fn in _COUNTING:
        return _COUNTING[fn](c)
    raise StageError(f"unknown aggregate {function!r}")


def group_data(
    df: DataFrame,
    keys: Sequence[str] | None,
    aggregates: Mapping[str, Sequence[str] | str],
) -> DataFrame:
    """Group by ``keys`` with several aggregates per column.

    Output: the keys, then ``{column}_{function}`` in the order given. NULL
    keys form a group, NULL inputs are ignored, and no keys means one global
    row. Numeric aggregates on text read the text as a number.

    Medians are exact but never gather a group in one task: they come from
    :func:`stagecraft.operators.quantiles.exact_median` and are joined back
    on the group key. All other aggregates combine inside each task.
    """
    keys = [str(k) for k in (keys or [])]
    for k in keys:
        dtype_of(df, k)
    plain, medians, names = [], [], []
    for column, functions in aggregates.items():
        if isinstance(functions, str):
            functions = [functions]
        for fn in functions:
            name = f"{column}_{fn}"
            names.append(name)
            if str(fn).lower() == "median":
                medians.append((str(column), name))
            else:
                plain.append(aggregate_expr(df, str(column), fn).alias(name))
    if not names:
        raise StageError("group_data needs at least one aggregate")
    require_unique(keys + names)
    if not medians:
        return df.groupBy(*[col(k) for k in keys]).agg(*plain)

    group = F.struct(*[col(k).alias(f"k{i}") for i, k in enumerate(keys)]) if keys else F.lit(0)
    base = df.withColumn("_group", group)
    key_cols = [col(k) for k in keys]
    if plain:
        result = base.groupBy("_group", *key_cols).agg(*plain)
    else:
        result = base.select("_group", *key_cols).distinct()
    for column, name in medians:
        values = base.select("_group", as_double(col(column), dtype_of(df, column)).alias("_value"))
        med = exact_median(values, "_group", "_value").select(
            F.col("_group").alias("_median_group"), F.col("median_value").alias(name)
        )
        result = result.join(med, result["_group"].eqNullSafe(med["_median_group"]), "left").drop("_median_group")
    return result.select(*key_cols, *[col(n) for n in names])


def drop_duplicates(
    df: DataFrame,
    keys: Sequence[str] | None = None,
    order_by: Sequence[tuple[str, bool]] | None = None,
) -> DataFrame:
    """Deduplicate whole rows, or keep one whole row per key.

    Without keys this is ``distinct()``. With keys and no ``order_by`` any row
    of each key survives. With ``order_by`` — ``(column, descending)`` pairs —
    the first row in that order survives; remaining ties are broken by the
    other columns in table order, in the same direction, NULL lowest.

    When every order key has one direction the survivor is found with a
    ``max``/``min`` over a struct of the row, a combinable aggregate: each task
    reduces its rows per key before the shuffle, so a key holding a third of
    the table does not land in a single task. With mixed directions each
    order key narrows the rows in turn (aggregate, then join back), and rows
    still tied are broken by the whole row, smallest first.
    """
    if not keys:
        return df.distinct()
    keys = [str(k) for k in keys]
    for k in keys:
        dtype_of(df, k)
    if not order_by:
        return df.dropDuplicates(keys)
    order_names = [str(c) for c, _ in order_by]
    directions = {bool(d) for _, d in order_by}
    if len(directions) == 1:
        descending = directions.pop()
        rest = [c for c in df.columns if c not in order_names]
        packed = F.struct(*[col(c).alias(f"_{i}") for i, c in enumerate(order_names + rest)])
        pick = F.max if descending else F.min
        best = df.groupBy(*[col(k).alias(f"_k{i}") for i, k in enumerate(keys)]).agg(pick(packed).alias("_row"))
        names = order_names + rest
        return best.select(*[F.col("_row").getField(f"_{names.index(c)}").alias(c) for c in df.columns])
    return _first_in_mixed_order(df, keys, [(c, bool(d)) for c, d in order_by])


def _first_in_mixed_order(df: DataFrame, keys: list[str], order_by: list[tuple[str, bool]]) -> DataFrame:
    # Order keys with mixed directions: narrow each key's rows one order
    # column at a time. Every step is a combinable aggregate per key and an
    # equi-join back on the keys, so a key holding a large share of the rows
    # is reduced inside every task and its side of the join can be split by
    # adaptive skew handling; no window holds a whole key in one task.
    # Descending puts NULL last, ascending puts NULL first.
    renamed = [col(k).alias(f"_k{i}") for i, k in enumerate(keys)]
    kept = df
    for c, descending in order_by:
        if descending:
            best = kept.groupBy(*renamed).agg(F.max(col(c)).alias("_best"), F.lit(False).alias("_any_null"))
        else:
            best = kept.groupBy(*renamed).agg(F.min(col(c)).alias("_best"), F.max(col(c).isNull()).alias("_any_null"))
        on = None
        for i, k in enumerate(keys):
            part = kept[k].eqNullSafe(best[f"_k{i}"])
            on = part if on is None else on & part
        hit = F.when(best["_any_null"], kept[c].isNull()).otherwise(kept[c].eqNullSafe(best["_best"]))
        kept = kept.join(best, on).where(hit).select(*[kept[n] for n in df.columns])
    # Rows still tied on every order key: the smallest by the whole row.
    packed = F.struct(*[col(n).alias(f"_{i}") for i, n in enumerate(df.columns)])
    best_row = kept.groupBy(*renamed).agg(F.min(packed).alias("_row"))
    return best_row.select(*[F.col("_row").getField(f"_{i}").alias(n) for i, n in enumerate(df.columns)])
