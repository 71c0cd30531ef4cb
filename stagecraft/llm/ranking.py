"""Numbering rows within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of one group that a task numbers.
BLOCK_ROWS = 100_000


def ranked(rows: DataFrame, group: list[str], order: list[str], name: str = "rank") -> DataFrame:
    """``rows`` with ``name``, numbering each group from 0 in a fixed order.

    A large group is numbered in blocks, so that no task gathers all of it.
    ``group`` columns are not NULL; ``rows`` is read twice.
    """
    blocks = rows.count() // BLOCK_ROWS + 1
    blocked = rows.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    sizes = blocked.groupBy(*group, "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*group, "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy(*group, "_block").orderBy(*order)) - 1
    numbered = blocked.withColumn("_row", inside).join(offsets, [*group, "_block"])
    return numbered.withColumn(name, F.col("_before") + F.col("_row")).select(*rows.columns, name)
