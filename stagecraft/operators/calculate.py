"""Calculated columns: arithmetic on two columns, optionally under a test."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.numbers import STRICT_NUMBER_PATTERN, as_double
from .filters import condition
from .names import StageError, col, dtype_of

# Operation names a calculate_column stage accepts. ``exp`` is left raised to
# the power of right, not e**x. Zero divisors give NULL, never an error.
OPERATIONS = {
    "add": lambda a, b: F.try_add(a, b),
    "sub": lambda a, b: F.try_subtract(a, b),
    "mult": lambda a, b: F.try_multiply(a, b),
    "div": lambda a, b: F.try_divide(a, b),
    "modulo": lambda a, b: F.try_mod(a, b),
    "exp": lambda a, b: F.pow(a, b),
}


def arithmetic(df: DataFrame, operation: str, left: str, right: str) -> Column:
    """``left <operation> right`` as a double; text operands are read as
    numbers and unreadable text is NULL, so text is never concatenated."""
    op = str(operation).strip().lower()
    if op not in OPERATIONS:
        raise StageError(f"unknown operation {operation!r}")
    a = as_double(col(left), dtype_of(df, left))
    b = as_double(col(right), dtype_of(df, right))
    return OPERATIONS[op](a, b).cast(T.DoubleType())


def _fallback(df: DataFrame, fallback) -> tuple[Column, bool]:
    """The value used where the test fails, and whether it is text.

    A fallback naming a column takes that column; otherwise a number (signs
    and decimals included) is a double literal, and anything else is text.
    """
    if isinstance(fallback, str) and fallback in df.columns:
        is_text = isinstance(dtype_of(df, fallback), T.StringType)
        return col(fallback), is_text
    if isinstance(fallback, (int, float)) and not isinstance(fallback, bool):
        return F.lit(float(fallback)), False
    text = "" if fallback is None else str(fallback)
    import re

    if re.match(STRICT_NUMBER_PATTERN, text.strip()):
        return F.lit(float(text.strip())), False
    return F.lit(text), True


def calculate_column(
    df: DataFrame,
    target: str,
    operation: str,
    left: str,
    right: str,
    when: tuple[str, str, object] | None = None,
    otherwise=None,
) -> DataFrame:
    """Add or replace ``target`` with ``left <operation> right``.

    With ``when=(column, operator, value)`` the calculation applies where the
    test holds; elsewhere (a NULL test included) the ``otherwise`` fallback
    applies: a column's value, or a constant. A text fallback or text column
    makes the whole result text, with doubles written as Spark writes them
    (``1.0E7``).
    """
    value = arithmetic(df, operation, left, right)
    if when is not None:
        test = condition(df, str(when[0]), str(when[1]), when[2])
        if test is None:
            raise StageError(f"unknown test column {when[0]!r}")
        other, is_text = _fallback(df, otherwise)
        if is_text:
            value = F.when(F.coalesce(test, F.lit(False)), value.cast(T.StringType())).otherwise(
                other.cast(T.StringType())
            )
        else:
            value = F.when(F.coalesce(test, F.lit(False)), value).otherwise(other.cast(T.DoubleType()))
    return df.withColumn(target, value)
