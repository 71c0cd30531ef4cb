"""Promoting a whole catalogue of datasets from the landing to the trusted zone.

Every dataset is a table of its own, with its own columns and place, so each is
one Spark write. Several run at a time, and the cluster is shared among them. Only
the catalogue's entries pass through the calling process, never rows of data.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .paths import resolve_paths
from .readers import find_dataset, scan_dataset
from .sinks import promote_to_trusted

FORMATS = ("csv", "json", "parquet")

#: Datasets that are read or written at the same time.
AT_ONCE = 8


def catalogue_obstacles(datasets: DataFrame) -> DataFrame:
    """``(dataset_id, data_id, fmt, trusted_path, outcome)`` per catalogued dataset.

    ``outcome`` is the first obstacle that the catalogue alone shows, or NULL:
    ``invalid_path``, ``no_landing_segment`` or ``unsupported_format``.
    """
    rows = resolve_paths(datasets, "").join(datasets.select("dataset_id", "fmt"), "dataset_id")
    outcome = (
        F.when(~F.col("valid"), "invalid_path")
        .when(F.col("trusted_path").isNull(), "no_landing_segment")
        .when(~F.coalesce(F.col("fmt").isin(*FORMATS), F.lit(False)), "unsupported_format")
    )
    return rows.select("dataset_id", "data_id", "fmt", "trusted_path", outcome.alias("outcome"))


def promote_catalogue(
    datasets: DataFrame, landing_root: str, trusted_root: str, json_schema: T.StructType, mode: str = "errorifexists"
) -> DataFrame:
    """Promote every dataset that can be, and return ``(dataset_id, outcome, n_rows)``.

    Besides the obstacles above, ``outcome`` can be ``no_data``, ``target_taken``
    when a dataset with a smaller id is promoted to the same place, or
    ``promoted``. ``n_rows`` counts the rows of a promoted dataset, read back by
    its id. Nothing is written for the other datasets. A dataset that is there but
    cannot be read or written fails the call.
    """
    spark = datasets.sparkSession
    entries = catalogue_obstacles(datasets).orderBy("dataset_id").collect()

    def landed(entry) -> DataFrame | None:
        if entry["outcome"] is None:
            return find_dataset(spark, landing_root, entry["data_id"], fmt=entry["fmt"], json_schema=json_schema)
        return None

    def promoted_rows(work: tuple[str, DataFrame]) -> int:
        data_id, df = work
        promote_to_trusted(df, trusted_root, data_id, mode)
        return scan_dataset(spark, trusted_root, data_id, zone="trusted").count()

    with ThreadPoolExecutor(AT_ONCE) as pool:
        outcomes, work, taken = {}, {}, set()
        for entry, df in zip(entries, pool.map(landed, entries), strict=True):
            target = entry["trusted_path"]
            outcome = entry["outcome"] or ("no_data" if df is None else "target_taken" if target in taken else "promoted")
            outcomes[entry["dataset_id"]] = outcome
            if outcome == "promoted":
                taken.add(target)
                work[entry["dataset_id"]] = (entry["data_id"], df)
        n_rows = dict(zip(work, pool.map(promoted_rows, work.values()), strict=True))
    rows = [(dataset_id, outcome, n_rows.get(dataset_id)) for dataset_id, outcome in outcomes.items()]
    return spark.createDataFrame(rows, "dataset_id long, outcome string, n_rows long")
