"""Audits of raw landing files held as lines ``(file_path, line_no, line)``.

These work on the line-level form of files (see
:func:`stagecraft.sources.lines.numbered_lines`), so header names, field
counts and reader yields are found for every file at once in a few
aggregations, instead of opening files one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import csvtext
from ..functions import documents as doc


def _csv_lines(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("file_path").endswith(".csv")).withColumn(
        "text", csvtext.drop_line_break(F.col("line"))
    )


def header_columns(lines: DataFrame) -> DataFrame:
    """``(file_path, position, column_name)``: the names a header-on CSV read
    gives each field of every CSV file's first line. Empty names become
    ``_c<position>``; names repeated ignoring case get their position
    appended to every occurrence."""
    headers = _csv_lines(lines).where(F.col("line_no") == 1)
    fields = headers.select("file_path", F.posexplode(csvtext.fields(F.col("text"))).alias("position", "name"))
    repeats = F.count(F.lit(1)).over(Window.partitionBy("file_path", F.lower("name")))
    named = fields.select(
        "file_path",
        F.col("position").cast("int"),
        F.when(F.col("name") == "", F.concat(F.lit("_c"), F.col("position").cast("string")))
        .when(repeats > 1, F.concat(F.col("name"), F.col("position").cast("string")))
        .otherwise(F.col("name"))
        .alias("column_name"),
    )
    return named


def _with_header_width(lines: DataFrame) -> DataFrame:
    csv = _csv_lines(lines)
    widths = csv.where(F.col("line_no") == 1).select(
        "file_path", csvtext.field_count(F.col("text")).alias("header_width")
    )
    return csv.join(widths, "file_path", "left")


def csv_line_audit(lines: DataFrame) -> DataFrame:
    """Per CSV file: all lines, blank lines after the header, data lines and
    data lines whose RFC 4180 field count differs from the header's."""
    csv = _with_header_width(lines)
    body = F.col("line_no") > 1
    blank = body & (F.col("text") == "")
    data = body & (F.col("text") != "")
    malformed = data & (csvtext.field_count(F.col("text")) != F.col("header_width"))
    return csv.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(blank).alias("n_blank"),
        F.count_if(data).alias("n_data"),
        F.count_if(malformed).alias("n_malformed"),
    )


def rows_by_reader(lines: DataFrame) -> DataFrame:
    """Per file: the reader its suffix selects and the rows that reader
    yields — CSV data lines with the header's field count, JSON lines that
    are complete objects. Files with other suffixes report reader ``none``
    and NULL rows; so do Parquet paths, which have no lines to count."""
    path = F.col("file_path")
    reader = (
        F.when(path.endswith(".csv"), "csv")
        .when(path.endswith(".json"), "json")
        .when(path.endswith("/") | path.endswith(".parquet"), "parquet")
        .otherwise("none")
    )
    text = csvtext.drop_line_break(F.col("line"))
    widths = lines.where(path.endswith(".csv") & (F.col("line_no") == 1)).select(
        "file_path", csvtext.field_count(text).alias("header_width")
    )
    tagged = lines.join(widths, "file_path", "left").withColumn("reader", reader)
    csv_row = (F.col("reader") == "csv") & (F.col("line_no") > 1) & (text != "") & (
        csvtext.field_count(text) == F.col("header_width")
    )
    json_row = (F.col("reader") == "json") & doc.is_object(doc.parse(F.col("line")))
    per_file = tagged.groupBy("file_path", "reader").agg(F.count_if(csv_row | json_row).alias("n"))
    return per_file.select(
        "file_path", "reader", F.when(F.col("reader").isin("csv", "json"), F.col("n")).cast("bigint").alias("n_rows")
    )
