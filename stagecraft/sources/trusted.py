"""A key-merged Parquet table in the trusted zone.

The merge rule is a maximum per key (see :func:`stagecraft.plans.orders.current_lines`),
so a merge never needs to rewrite what is already stored: each merge writes
only its own batch, reduced to one row per key, as a new delta folder
``version=<n>``, or ``version=<n>.<batch>`` for a named batch of a stream. The
current table is the per-key maximum over the latest
compacted copy and the deltas after it; :func:`compact` folds deltas into a
new compacted copy ``compacted=<n>``. A merge compacts by itself once
``compact_after`` deltas have piled up since the last compacted copy, so a
read never scans more than that many deltas on top of one copy, and the
O(table) rewrite is paid once per ``compact_after`` merges.

Spark writes ``_SUCCESS`` only when a write job commits, so a folder without
it is ignored by readers. A named batch is stored once, whatever else was
merged in between. One merge runs at a time on a table. Merging a batch twice, or batches in another order, gives the same
table, because the maximum is idempotent, commutative and associative.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans.orders import KEY, current_lines

VERSION_PREFIX = "version="
COMPACTED_PREFIX = "compacted="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def _committed(spark: SparkSession, table_path: str, prefix: str) -> list[tuple[int, str]]:
    """Number and folder name of each committed write, ascending."""
    fs, root, jvm = _fs(spark, table_path)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append((int(name[len(prefix) :].split(".")[0]), name))
    return sorted(out)


def committed_versions(spark: SparkSession, table_path: str) -> list[int]:
    """Delta version numbers whose write committed, ascending."""
    return [n for n, _ in _committed(spark, table_path, VERSION_PREFIX)]


def next_version(spark: SparkSession, table_path: str, batch_name: str | None = None) -> tuple[int, str | None]:
    """Number and path of the next delta. Where the named batch is already
    stored, its number and no path."""
    stored = _committed(spark, table_path, VERSION_PREFIX)
    suffix = f".{batch_name}" if batch_name else ""
    for number, name in stored:
        if suffix and name == f"{VERSION_PREFIX}{number}{suffix}":
            return number, None
    number = stored[-1][0] + 1 if stored else 1
    return number, f"{table_path.rstrip('/')}/{VERSION_PREFIX}{number}{suffix}"


def compacted_path(table_path: str, version: int) -> str:
    return f"{table_path.rstrip('/')}/{COMPACTED_PREFIX}{version}"


def table_parts(spark: SparkSession, table_path: str) -> list[str]:
    """Folders a read combines: the latest compacted copy, then every
    committed delta after it."""
    versions = _committed(spark, table_path, VERSION_PREFIX)
    latest = versions[-1][0] if versions else 0
    compacted = [c for c in _committed(spark, table_path, COMPACTED_PREFIX) if c[0] <= latest]
    base = compacted[-1][0] if compacted else 0
    names = [name for _, name in compacted[-1:]] + [name for n, name in versions if n > base]
    return [f"{table_path.rstrip('/')}/{name}" for name in names]


def read_current(spark: SparkSession, table_path: str, with_version: bool = False) -> DataFrame | None:
    """The current table (per-key maximum over the compacted copy and later
    deltas), or ``None`` when nothing committed."""
    parts = table_parts(spark, table_path)
    if not parts:
        return None
    stored = spark.read.parquet(*parts)
    # a part has each key once, so reducing its rows before the shuffle would not pay
    df = current_lines(stored.repartition(*KEY)) if len(parts) > 1 else stored
    return df if with_version else df.drop("_version")


def pending_deltas(spark: SparkSession, table_path: str) -> int:
    """How many committed deltas a read applies on top of the latest
    compacted copy."""
    versions = committed_versions(spark, table_path)
    compacted = _committed(spark, table_path, COMPACTED_PREFIX)
    base = compacted[-1][0] if compacted else 0
    return sum(1 for v in versions if v > base)


def merge_versions(
    spark: SparkSession,
    batch: DataFrame,
    table_path: str,
    batch_name: str | None = None,
    compact_after: int | None = 32,
) -> int:
    """Merge order-line versions (with ``_version``) into the table by
    writing the batch, reduced to one row per key, as the next delta.

    Costs one pass over the batch, whatever the table's size, except every
    ``compact_after`` merges, when the deltas are folded into a compacted
    copy (``None`` never compacts). A batch whose ``batch_name`` is already
    stored is left out, so replaying a stream's batch changes nothing. Returns
    the number of the batch's delta.
    """
    target, path = next_version(spark, table_path, batch_name)
    if path is None:
        return target
    # a delta is read until the next compaction only, so dictionaries do not pay
    current_lines(batch).write.mode("overwrite").option("parquet.enable.dictionary", "false").parquet(path)
    if compact_after is not None and pending_deltas(spark, table_path) >= compact_after:
        compact(spark, table_path)
    return target


def compact(spark: SparkSession, table_path: str) -> int | None:
    """Fold the committed deltas into a compacted copy at the latest
    version; returns that version (``None`` for an empty table)."""
    versions = committed_versions(spark, table_path)
    if not versions:
        return None
    latest = versions[-1]
    if latest in [n for n, _ in _committed(spark, table_path, COMPACTED_PREFIX)]:
        return latest
    current = read_current(spark, table_path, with_version=True)
    current.write.mode("overwrite").parquet(compacted_path(table_path, latest))
    return latest
