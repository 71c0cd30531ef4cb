"""Gap-based sessions without holding a whole group in one task.

A row starts a new session of its group when the previous row of the group
(in time order) is more than ``gap`` earlier. A window over the whole group
would put a busy group — one tenant with a third of all requests — into a
single task. Here time is cut into buckets one ``gap`` wide:

* a row's predecessor is the previous row in its own bucket, or else the
  latest row of the earlier buckets, found from a running maximum over a
  small per-bucket table;
* a row's session is the latest session start at or before it in its
  bucket, or else the latest start of any earlier bucket of the group, found
  with a running maximum over the small per-bucket table.

Windows therefore run over one bucket of one group at a time, and the only
group-wide step scans one row per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _on(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> Column:
    cond = None
    for a, b in pairs:
        c = left[a].eqNullSafe(right[b])
        cond = c if cond is None else cond & c
    return cond


def gap_sessions(
    df: DataFrame,
    keys: Sequence[str],
    time_micros: Column,
    tiebreak: str,
    gap_seconds: int,
    end_micros: Column | None = None,
) -> DataFrame:
    """``df`` plus ``_session``: a struct ``(t, id)`` naming the first row of
    the row's session (its time in microseconds and its ``tiebreak``). A row
    exactly ``gap_seconds`` after the previous one continues the session.

    With ``end_micros``, rows are intervals ``[time, end]`` (for example
    sessions stored earlier): a row continues the session when it starts at
    most ``gap_seconds`` after the latest end of the rows before it.
    """
    gap = int(gap_seconds) * 1_000_000
    keys = list(keys)
    rows = df.withColumn("_t", time_micros).withColumn("_e", time_micros if end_micros is None else end_micros)
    rows = rows.withColumn("_bucket", F.floor(F.col("_t") / F.lit(gap)))
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy("_t", tiebreak)
    before_bucket = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)

    # Latest end among the rows before each row: in its own bucket from a
    # running maximum, from earlier buckets through a running maximum over
    # one row per bucket.
    bucket_max = rows.groupBy(*keys, "_bucket").agg(F.max("_e").alias("_bmax"))
    bucket_max = bucket_max.select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
        F.col("_bucket").alias("_kb"),
        F.max("_bmax").over(before_bucket).alias("_prev_max"),
    )
    pairs = [(k, f"_k{i}") for i, k in enumerate(keys)] + [("_bucket", "_kb")]
    rows = rows.withColumn("_prev_in", F.max("_e").over(in_bucket.rowsBetween(Window.unboundedPreceding, -1)))
    rows = rows.join(bucket_max, _on(rows, bucket_max, pairs), "left").drop(*[b for _, b in pairs])
    prev = F.greatest(F.col("_prev_in"), F.col("_prev_max"))
    starts = prev.isNull() | (F.col("_t") - prev > F.lit(gap))
    marker = F.when(starts, F.struct(F.col("_t").alias("t"), F.col(tiebreak).alias("id")))
    rows = rows.withColumn("_start", marker)
    running = F.max("_start").over(in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("_running", running)

    last_start = rows.groupBy(*keys, "_bucket").agg(F.max("_start").alias("_last"))
    carry = last_start.select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
        F.col("_bucket").alias("_kb"),
        F.max("_last").over(before_bucket).alias("_carry"),
    )
    rows = rows.join(carry, _on(rows, carry, pairs), "left").drop(*[b for _, b in pairs])
    out = rows.withColumn("_session", F.coalesce(F.col("_running"), F.col("_carry")))
    return out.drop("_t", "_e", "_bucket", "_prev_in", "_prev_max", "_start", "_running", "_carry")
