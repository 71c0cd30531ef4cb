"""Projection stages: select, drop, rename and the identity hand-over."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from .names import col


def select_columns(df: DataFrame, columns: Sequence[str] | None) -> DataFrame:
    """Keep the listed columns that exist, in the order listed.

    Names match exactly and case-sensitively; unknown names are ignored. When
    no name matches (or none is given) the input is returned unchanged.
    """
    if not columns:
        return df
    present = set(df.columns)
    keep = [str(c) for c in columns if str(c) in present]
    if not keep:
        return df
    return df.select(*[col(c) for c in keep])


def drop_columns(df: DataFrame, columns: Sequence[str] | None) -> DataFrame:
    """Remove every column equal, ignoring case, to a listed name.

    Unknown names do nothing. The remaining columns keep their order.
    """
    if not columns:
        return df
    gone = {str(c).lower() for c in columns}
    keep = [c for c in df.columns if c.lower() not in gone]
    if len(keep) == len(df.columns):
        return df
    return df.select(*[col(c) for c in keep])


def rename_columns(df: DataFrame, pairs: Sequence[tuple[str, str]] | None) -> DataFrame:
    """Apply old-to-new renames one after another, so renames cascade.

    ``a→x, x→y`` ends at ``y``. Old names match ignoring case, as Spark's
    own rename does; one that is not a current column does nothing. All
    renames collapse into one projection.
    """
    if not pairs:
        return df
    names = list(df.columns)
    for old, new in pairs:
        old, new = str(old), str(new)
        names = [new if n.lower() == old.lower() else n for n in names]
    if names == list(df.columns):
        return df
    return df.select(*[col(c).alias(n) for c, n in zip(df.columns, names)])


def empty_handover(df: DataFrame) -> DataFrame:
    """Identity: hands the input on so a job can profile its raw source."""
    return df
