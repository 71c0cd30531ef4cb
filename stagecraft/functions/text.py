"""Text normalisation: Unicode composition, case folding and outer spaces.

Spark has no built-in Unicode normalisation function. :func:`nfc` calls the
ICU4J library that Spark 4 ships for collations through ``reflect``, so it
stays in the JVM and can run on every row. :func:`fold_key` (trim, NFC and
Python's Unicode lower-casing) is a vectorised pandas UDF; callers apply it
to *distinct* values (after a partial aggregation) rather than to every row,
see :func:`fold_distinct`.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def nfc(c: Column) -> Column:
    """Unicode NFC composition of each value; NULL stays NULL (JVM side)."""
    composed = F.reflect(F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), c, F.lit(False))
    return F.when(c.isNotNull(), composed)


def _fold_one(value):
    if value is None:
        return None
    return unicodedata.normalize("NFC", value.strip()).lower()


@F.pandas_udf(T.StringType())
def fold_key(values: pd.Series) -> pd.Series:
    """Outer white space removed, NFC-composed, then lower-cased with
    Unicode case mapping. NULL stays NULL."""
    return values.map(_fold_one, na_action="ignore")


def trim_lower(col: Column) -> Column:
    """Outer white space removed and lower-cased (JVM side)."""
    return F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))


def fold_distinct(df: DataFrame, column: str, key: str, udf=fold_key) -> DataFrame:
    """Map every distinct value of ``column`` to ``udf(value)`` as ``key``.

    The distinct values are found with a shuffle that combines map-side, so
    the Python function sees each spelling once, not once per row. The result
    is a small lookup table to join back on the raw value.
    """
    return (
        df.select(column)
        .where(F.col(column).isNotNull())
        .distinct()
        .withColumn(key, udf(F.col(column)))
    )
