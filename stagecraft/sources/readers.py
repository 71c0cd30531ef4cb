"""Readers for landing data: CSV, JSON Lines and Parquet, and the choice of
reader by path suffix.

All readers are Spark data sources or text scans, so files are split and
read in parallel; only the CSV header line that names the columns is read
ahead of the job.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import documents as doc
from .lines import numbered_lines
from .paths import tenant_location, trusted_location

CORRUPT = "_corrupt_record"


class UnsupportedPath(ValueError):
    """No reader handles this path's suffix."""


class DatasetNotFound(LookupError):
    """Nothing is stored under this dataset id."""


def _csv_reader(spark: SparkSession):
    """Header on; RFC 4180 quoting, where a doubled quote inside a quoted
    field stands for one quote."""
    return spark.read.option("header", True).option("quote", '"').option("escape", '"')


def scan_csv(spark: SparkSession, paths: str | list[str], schema: T.StructType | None = None, infer_schema: bool = False) -> DataFrame:
    """Headered CSV as the landing service reads it: every field a string
    (unless ``schema`` or ``infer_schema``), ragged rows kept — short rows
    padded with NULL, extra fields dropped — and empty fields NULL."""
    reader = _csv_reader(spark).option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    elif infer_schema:
        reader = reader.option("inferSchema", True)
    return reader.csv(paths)


def scan_csv_drop_malformed(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The same read, discarding rows whose field count differs from the
    header's.

    Malformed rows are found through the corrupt-record column of a
    permissive read. Spark parses every column whenever that column is
    referenced, so which rows are dropped never depends on the columns a
    later step keeps.
    """
    header = scan_csv(spark, paths).schema
    schema = T.StructType(list(header.fields) + [T.StructField(CORRUPT, T.StringType())])
    df = (
        _csv_reader(spark)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .schema(schema)
        .csv(paths)
    )
    # The filter also reads every data column. Otherwise Spark parses only the
    # columns a later step keeps, and a row's field count would be checked
    # against that subset; a bare count would even read the corrupt-record
    # column alone, which Spark refuses.
    every = F.concat_ws("", *[F.col(f"`{f.name}`") for f in header.fields])
    keep = F.col(CORRUPT).isNull() & (F.length(every) >= 0)
    return df.where(keep).drop(CORRUPT)


def _json_rows(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_doc", doc.parse(F.col("line"))).withColumn("_is_object", doc.is_object(F.col("_doc")))


def scan_json(spark: SparkSession, paths: str | list[str], schema: T.StructType) -> DataFrame:
    """JSON Lines read with a declared schema. Lines that are not one
    complete JSON object give no row; blank lines are skipped. Keys missing
    from a line are NULL and extra keys are ignored."""
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json")
    lines = reader.text(paths).select(F.col("value").alias("line"))
    parsed = _json_rows(lines).where(F.col("_is_object"))
    obj = F.try_variant_get(F.col("_doc"), "$", f"struct<{schema.toDDL()}>")
    return parsed.select(obj.alias("_obj")).select("_obj.*")


def load_json(spark: SparkSession, root: str, schema: T.StructType, quarantine_path: str) -> DataFrame:
    """:func:`scan_json` of everything below ``root``, after writing the lines it
    leaves out to ``quarantine_path`` with their file and line number."""
    json_quarantine(spark, root).write.parquet(quarantine_path)
    return scan_json(spark, root, schema)


def json_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """``(location, line_no, line)`` of every non-blank line of the ``.json``
    files below ``root`` that is not one complete JSON object."""
    lines = numbered_lines(spark, root, "*.json")
    parsed = _json_rows(lines)
    return parsed.where(~F.col("_is_object") & (F.trim(F.col("line")) != "")).select("location", "line_no", "line")


def scan_parquet(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Parquet with its stored types; filters and column choices made later
    reach the scan."""
    return spark.read.parquet(*([paths] if isinstance(paths, str) else paths))


def reader_for(path: str) -> str:
    """``csv``, ``json``, ``parquet`` or ``none``, by the path's suffix
    (case-sensitive): ``.csv``, ``.json``, ``/`` or ``.parquet``."""
    if path.endswith(".csv"):
        return "csv"
    if path.endswith(".json"):
        return "json"
    if path.endswith("/") or path.endswith(".parquet"):
        return "parquet"
    return "none"


def read_path(spark: SparkSession, path: str, json_schema: T.StructType | None = None) -> DataFrame:
    """Read one path with the reader its suffix names; CSV drops malformed
    rows. Raises :class:`UnsupportedPath` for any other suffix."""
    kind = reader_for(path)
    if kind == "csv":
        return scan_csv_drop_malformed(spark, path)
    if kind == "parquet":
        return scan_parquet(spark, path)
    if kind == "json":
        if json_schema is None:
            raise UnsupportedPath(f"{path}: a JSON read needs a declared schema")
        return scan_json(spark, path, json_schema)
    raise UnsupportedPath(f"{path}: no reader for this suffix")


def dataset_files(root: str, data_id: str, suffix: str) -> str:
    """Glob of a dataset's files with ``suffix`` in the tenant-folder layout."""
    return tenant_location(root, data_id) + "/*" + suffix


def scan_dataset(
    spark: SparkSession,
    root: str,
    data_id: str,
    zone: str = "landing",
    fmt: str = "csv",
    drop_malformed: bool = False,
    json_schema: T.StructType | None = None,
) -> DataFrame:
    """Dataset ``data_id`` stored under ``root``, as one table.

    ``zone="landing"`` reads the files that tenants landed (tenant-folder
    layout) and end in ``.`` and ``fmt``: ``csv``, ``json`` or ``parquet``.
    ``zone="trusted"`` reads what was promoted, always Parquet. Raises
    :class:`DatasetNotFound` when nothing is there; any other failure to read
    keeps its own error.
    """
    if zone not in ("landing", "trusted"):
        raise ValueError(f"unknown zone {zone!r}")
    try:
        if zone == "trusted":
            location = trusted_location(root, data_id)
            if location is None:
                raise DatasetNotFound(f"{data_id!r} has no place in the trusted zone")
            return scan_parquet(spark, location)
        files = dataset_files(root, data_id, "." + fmt)
        if fmt == "csv":
            return scan_csv_drop_malformed(spark, files) if drop_malformed else scan_csv(spark, files)
        if fmt == "json":
            if json_schema is None:
                raise UnsupportedPath(f"{data_id}: a JSON read needs a declared schema")
            return scan_json(spark, files, json_schema)
        if fmt == "parquet":
            return scan_parquet(spark, files)
    except AnalysisException as error:
        # a folder without Parquet files has no schema to infer
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        raise DatasetNotFound(f"no data for {data_id!r} in the {zone} zone") from error
    raise UnsupportedPath(f"{data_id}: no reader for format {fmt!r}")


def find_dataset(spark: SparkSession, root: str, data_id: str, **options) -> DataFrame | None:
    """:func:`scan_dataset`, or ``None`` when nothing is there."""
    try:
        return scan_dataset(spark, root, data_id, **options)
    except DatasetNotFound:
        return None
