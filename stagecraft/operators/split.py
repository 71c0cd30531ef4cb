"""Splitting a text column into numbered columns by a regular expression."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .names import col, dtype_of

#: Values written together have at most this many times more tokens than the
#: shortest of them.
GROUP_RATIO = 8

#: Values of up to this many tokens are one group: another pass over the table
#: would cost more than their unfilled cells.
NARROW = 64


def token_count(c: Column, pattern: str) -> Column:
    """Tokens of ``c`` split at every match of ``pattern``, empty tokens
    included; NULL for NULL input."""
    return F.size(F.split(c, pattern, -1))


def split_width(df: DataFrame, column: str, pattern: str) -> int:
    """The largest token count over the column: one aggregate job, computed
    partially in every task, so only one number per task is shuffled."""
    row = df.agg(F.max(token_count(col(column), pattern)).alias("w")).first()
    width = row["w"] if row is not None else None
    return int(width) if width is not None and width > 0 else 0


def split_column(
    df: DataFrame,
    column: str,
    pattern: str,
    width: int | None = None,
) -> DataFrame:
    """Split ``column`` by the Java regular expression ``pattern`` into
    ``{column}_0`` … ``{column}_{n-1}``.

    ``n`` is ``width`` when given, else the largest token count in the table
    (one extra job). Short rows and NULL input give NULLs; the source column
    stays; existing ``{column}_{i}`` columns are overwritten in place. A
    non-text column is left alone.
    """
    dtype = dtype_of(df, column)
    if not isinstance(dtype, T.StringType):
        return df
    n = split_width(df, column, pattern) if width is None else int(width)
    if n <= 0:
        return df
    parts = F.split(col(column), pattern, -1)
    new = {f"{column}_{i}": F.get(parts, i) for i in range(n)}
    out = [new.pop(c).alias(c) if c in new else col(c) for c in df.columns]
    out += [e.alias(name) for name, e in new.items()]
    return df.select(*out)


def write_split(df: DataFrame, column: str, pattern: str, path: str) -> None:
    """Write the table that :func:`split_column` makes to a new Parquet folder.

    Parquet spends time on every cell, filled or not, and few values are nearly as
    long as the longest. So rows are written in groups of similar token counts, and
    the files of a group leave out the columns that it never fills. The table still
    has every column: the widest rows are written first, with a ``_common_metadata``
    file from which Spark takes the schema. Other readers merge the files' schemas.
    """
    width = split_width(df, column, pattern)
    wide = split_column(df, column, pattern, width)
    tokens = F.greatest(token_count(col(column), pattern), F.lit(0))
    most = width
    while most >= 0:
        least = most // GROUP_RATIO + 1 if most > NARROW else 0
        rows = wide.where(tokens.between(least, most)).drop(*[f"{column}_{i}" for i in range(most, width)])
        summary = "COMMON_ONLY" if most == width else "NONE"
        rows.write.mode("append").option("parquet.summary.metadata.level", summary).parquet(path)
        most = least - 1


def split_report(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """``(position, column_name, n_filled, n_distinct)`` for each column that
    :func:`split_column` adds.

    Counts the tokens there are instead of the cells of the wide table, most of
    which are NULL, so the work does not grow with the longest value.
    """
    tokens = df.select(F.posexplode(F.split(col(column), pattern, -1)).alias("position", "token"))
    values = tokens.groupBy("position", "token").agg(F.count(F.lit(1)).alias("n"))
    report = values.groupBy("position").agg(F.sum("n").alias("n_filled"), F.count(F.lit(1)).alias("n_distinct"))
    return report.select("position", F.concat(F.lit(f"{column}_"), "position").alias("column_name"), "n_filled", "n_distinct")
