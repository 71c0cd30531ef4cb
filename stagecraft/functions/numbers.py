"""Reading numbers out of text columns.

Landed data arrives as strings. These helpers decide, with JVM-side regular
expressions, which strings are numbers and turn them into doubles or integers,
so that arithmetic and aggregates never fail on junk such as ``'n/a'``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# An optionally signed decimal with optional fraction and exponent, such as
# '-7', '1.5', '.5' or '1e3', with optional surrounding white space.
NUMBER_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"

# An optionally signed run of digits, with optional surrounding white space.
INTEGER_PATTERN = r"^\s*[+-]?\d+\s*$"

# The same forms without surrounding white space. "$" alone would also match
# before a final line break.
STRICT_NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$(?!\n)"
STRICT_INTEGER_PATTERN = r"^[+-]?\d+$(?!\n)"

DIGITS_PATTERN = r"^\d+$(?!\n)"

_WHITE = r"^\s+|\s+$"


def strip_white(col: Column) -> Column:
    """Remove leading and trailing white space of any kind (tabs too)."""
    return F.regexp_replace(col, _WHITE, "")


def is_number_text(col: Column) -> Column:
    """True when the text, trimmed, is a decimal number; NULL stays NULL."""
    return col.rlike(NUMBER_PATTERN)


def is_integer_text(col: Column) -> Column:
    return col.rlike(INTEGER_PATTERN)


def text_to_double(col: Column) -> Column:
    """The number a text holds, as a double, or NULL when it holds none."""
    return F.when(is_number_text(col), strip_white(col).try_cast(T.DoubleType()))


def as_double(col: Column, dtype: T.DataType) -> Column:
    """Read any column as a double: numbers by cast, text by parsing."""
    if isinstance(dtype, T.StringType):
        return text_to_double(col)
    if isinstance(dtype, (T.NumericType, T.BooleanType)):
        return col.cast(T.DoubleType())
    return col.try_cast(T.DoubleType())
