"""Profiles of stage results: shape, per-column report and bounded preview."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.names import col
from .stages import apply_stage, attribute

PREVIEW_ROWS = 1000


def _as_text(c, dtype):
    return c if isinstance(dtype, T.StringType) else c.cast(T.StringType())


def unpivot_values(df: DataFrame) -> DataFrame:
    """One ``(column_name, value)`` row per cell, values as text."""
    pairs = [
        F.struct(F.lit(f.name).alias("column_name"), _as_text(col(f.name), f.dataType).alias("value"))
        for f in df.schema.fields
    ]
    return df.select(F.inline(F.array(*pairs)))


def stage_report(df: DataFrame) -> DataFrame:
    """Per column: ``n_null`` rows and ``n_distinct`` non-NULL values, exact.

    One pass over the data: cells are unpivoted and reduced per
    ``(column, value)`` inside every task before the shuffle, so a frequent
    value costs one row per task; a second, much smaller aggregation then
    counts per column.
    """
    order = {name: i for i, name in enumerate(df.columns)}
    per_value = unpivot_values(df).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    report = per_value.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("n_null"),
        F.count("value").cast("bigint").alias("n_distinct"),
    )
    position = F.create_map(*[x for name, i in order.items() for x in (F.lit(name), F.lit(i))])
    return report.orderBy(position[F.col("column_name")])


def column_profile_approx(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per column: exact ``n_null`` and a HyperLogLog++ estimate of the
    distinct non-NULL values (relative standard deviation ``rsd``).

    Cells are unpivoted to ``(column_name, value)`` inside each task and
    reduced to one fixed-size sketch per column and task before the shuffle,
    so memory does not grow with the data and one sketch aggregate serves
    every column. The estimate is deterministic for the same input.
    """
    order = {name: i for i, name in enumerate(df.columns)}
    profile = unpivot_values(df).groupBy("column_name").agg(
        F.count_if(F.col("value").isNull()).cast("bigint").alias("n_null"),
        F.approx_count_distinct("value", rsd).cast("bigint").alias("n_distinct_approx"),
    )
    position = F.create_map(*[x for name, i in order.items() for x in (F.lit(name), F.lit(i))])
    return profile.orderBy(position[F.col("column_name")])


def preview_frame(df: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """At most ``n`` rows with every cell as text and NULL as ``'None'``.

    The limit runs first, so only ``n`` rows per task are ever formatted."""
    limited = df.limit(n)
    return limited.select(
        *[F.coalesce(_as_text(col(f.name), f.dataType), F.lit("None")).alias(f.name) for f in df.schema.fields]
    )


def preview(df: DataFrame, n: int = PREVIEW_ROWS) -> dict[str, list[str]]:
    """Column-major preview for a response document: ``{column: [text]}``.

    Only ``n`` rows reach the driver; each cell is formatted with Python's
    ``str`` so NULL reads ``None`` and booleans ``True``.
    """
    rows = df.limit(n).collect()
    return {name: [str(r[i]) for r in rows] for i, name in enumerate(df.columns)}


def profile_stages(df: DataFrame, stages: Sequence[Mapping]) -> DataFrame:
    """Row and column counts after each stage, as one lazy DataFrame.

    ``(stage, type, n_rows, n_columns)``: ``n_rows`` is the exact count of
    the stage's whole output. The per-stage counts are one union, so a single
    action computes all of them and Spark can share the common scan.
    """
    spark = df.sparkSession
    parts = []
    current = df
    for i, st in enumerate(stages):
        current = apply_stage(current, st, i)
        kind = attribute(st).get("type")
        parts.append(
            current.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(i).cast("int").alias("stage"),
                F.lit(str(kind)).alias("type"),
                F.col("n_rows").cast("bigint"),
                F.lit(len(current.columns)).cast("int").alias("n_columns"),
            )
        )
    if not parts:
        schema = "stage int, type string, n_rows bigint, n_columns int"
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def schema_of(df: DataFrame) -> dict[str, str]:
    return {name: dtype for name, dtype in df.dtypes}


def report_lines(df: DataFrame) -> list[str]:
    """The per-column report as one line of text per column."""
    rows = stage_report(df).collect()
    return [f"{r['column_name']}: {r['n_null']} missing, {r['n_distinct']} distinct" for r in rows]
