"""The statuses that an order line has had, and when each was valid.

What is stored are versions: one row per order line and landing time, in any
number of folders and in any order. Spans are derived on reading, so a version
that lands late takes its place by landing time and can split a span, and the
spans do not depend on how the versions arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .orders import KEY


def status_versions(versions: DataFrame) -> DataFrame:
    """One row per order line and landing time: the status of the greatest
    version (see :func:`stagecraft.plans.orders.version_key`).

    A combinable maximum, so repeats are reduced inside each task, and applying
    it to its own results changes nothing.
    """
    best = F.max(F.struct("_version", "status")).alias("best")
    return versions.groupBy(*KEY, "landed_at").agg(best).select(*KEY, "landed_at", "best.status", "best._version")


def status_spans(versions: DataFrame) -> DataFrame:
    """``(order_ref, line_no, status, valid_from, valid_to, is_current)`` from
    any collection of versions.

    Equal statuses in a row are one span. A line's versions are read in order of
    landing; Spark sorts them with spilling and holds one at a time.
    """
    line = Window.partitionBy(*KEY).orderBy("landed_at")
    in_order = status_versions(versions).select(*KEY, "landed_at", "status", F.lag(F.struct("status")).over(line).alias("before"))
    starts = in_order.where(F.col("before").isNull() | ~F.col("before.status").eqNullSafe(F.col("status")))
    spans = starts.select(*KEY, "status", F.col("landed_at").alias("valid_from"), F.lead("landed_at").over(line).alias("valid_to"))
    return spans.withColumn("is_current", F.col("valid_to").isNull())
