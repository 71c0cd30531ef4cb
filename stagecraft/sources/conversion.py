"""Turning CSV files into JSON Lines, each under the names of its own header.

Rows of all files are converted in one job although their columns differ: a row
is held as a map from column name to text until it is written, so names may hold
spaces and dots, and no schema has to fit every file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import csvtext
from .landing_audit import header_columns


def csv_as_json(lines: DataFrame) -> DataFrame:
    """``(file_path, json)``: one JSON object per data row of the CSV files in
    ``lines`` ``(file_path, line_no, line)``.

    Values are texts; missing and empty fields are null, fields beyond the header
    are dropped, empty lines give no row.
    """
    in_order = F.sort_array(F.collect_list(F.struct("position", "column_name")))
    names = header_columns(lines).groupBy("file_path").agg(in_order.getField("column_name").alias("names"))
    text = csvtext.drop_line_break(F.col("line"))
    rows = lines.where(F.col("file_path").endswith(".csv") & (F.col("line_no") > 1) & (text != ""))
    rows = rows.select("file_path", csvtext.fields(text).alias("fields")).join(names, "file_path")
    cells = F.transform("names", lambda name, i: F.nullif(F.get("fields", i), F.lit("")))
    json = F.to_json(F.map_from_arrays("names", cells), {"ignoreNullFields": "false"})
    return rows.select("file_path", json.alias("json"))


def write_csv_as_json(lines: DataFrame, path: str) -> None:
    """Write the converted files below ``path``, one folder ``file_path=...`` each."""
    csv_as_json(lines).write.partitionBy("file_path").text(path)


def json_column_profile(spark: SparkSession, path: str) -> DataFrame:
    """Per converted file and key: rows, rows with a value, distinct values, and the
    smallest and largest value in binary order.

    Equal values are counted inside each task first, so a frequent one costs one
    row per task.
    """
    rows = spark.read.schema("value string, file_path string").text(path)
    cells = rows.select("file_path", F.explode(F.from_json("value", "map<string,string>")).alias("column_name", "value"))
    values = cells.groupBy("file_path", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return values.groupBy("file_path", "column_name").agg(
        F.sum("n").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("n_values"),
        F.count("value").alias("n_distinct"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def converted_columns(lines: DataFrame, path: str) -> DataFrame:
    """:func:`json_column_profile` in header order, files without rows included."""
    profile = json_column_profile(lines.sparkSession, path)
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_rows", "n_values", "n_distinct")]
    return header_columns(lines).join(profile, ["file_path", "column_name"], "left").select(
        "file_path", "position", "column_name", *counts, "min_value", "max_value"
    )
