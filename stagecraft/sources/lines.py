"""Reading raw files line by line, with exact line numbers.

Spark's text source splits large files into blocks and gives no line
numbers. Every line here is tagged with its file and the start of its
block; its number is its position inside the block plus the line counts of
the file's earlier blocks, which come from a small aggregate with one row per
block. No file is ever read by a single task as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified URI of ``path`` (``file:/...``, ``s3a://...``)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toString()


def numbered_lines(spark: SparkSession, root: str, names: str = "*") -> DataFrame:
    """``(location, line_no, line)`` for every line of every file below
    ``root`` whose name matches the glob ``names``; ``location`` is the file's path relative to ``root`` and
    ``line_no`` counts from 1. Line breaks (``\\n``, ``\\r\\n``) are removed."""
    prefix = qualified(spark, root).rstrip("/") + "/"
    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", names)
        .text(root)
        .select(
            F.col("_metadata.file_path").alias("uri"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("pos"),
            F.col("value").alias("line"),
        )
    )
    blocks = raw.groupBy("uri", "block").agg(F.count(F.lit(1)).alias("n"), F.min("pos").alias("first"))
    earlier = Window.partitionBy("uri").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("uri", "block", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = raw.join(offsets, ["uri", "block"]).select(
        F.url_decode(F.col("uri")).alias("path"),
        (F.col("before") + F.col("pos") - F.col("first") + 1).alias("line_no"),
        "line",
    )
    return numbered.select(
        F.when(F.col("path").startswith(prefix), F.substring(F.col("path"), len(prefix) + 1, 1 << 30))
        .otherwise(F.col("path"))
        .alias("location"),
        "line_no",
        "line",
    )
