"""Reading stage-request documents held as JSON text in a column.

Bodies are parsed once into Spark's VARIANT type, which keeps JSON's own
value types, so the checks below can tell an array from an object or a
string from a number without a schema, all inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The stage types a request may name, exactly as written.
STAGE_TYPES = (
    "select_columns",
    "row_filter",
    "rename_column",
    "row_count",
    "split_column",
    "group_data",
    "sort_data",
    "drop_columns",
    "fill_missing_values",
    "drop_duplicates",
    "dropna",
    "calculate_column",
    "empty_handover",
)

# The comparison and pattern operators a row_filter stage may use, after
# trimming, lower-casing and collapsing inner spaces.
FILTER_OPERATORS = (
    "=",
    "==",
    "!=",
    "<>",
    "<",
    "<=",
    ">",
    ">=",
    "<=>",
    "like",
    "rlike",
    "not like",
    "not rlike",
)


def parse(body: Column) -> Column:
    """The body as a VARIANT, or NULL when it is not valid JSON."""
    return F.try_parse_json(body)


def get(v: Column, path: str, type_name: str) -> Column:
    """Value at ``path`` read as ``type_name``; NULL when absent, JSON null
    or of another shape."""
    return F.try_variant_get(v, path, type_name)


def is_object(v: Column) -> Column:
    """True when the variant is a JSON object (NULL-safe: false otherwise)."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def is_string(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v) == F.lit("STRING"), F.lit(False))


def array_len(v: Column, path: str) -> Column:
    """Length of the array at ``path``, or NULL when it is not an array."""
    return F.size(get(v, path, "array<variant>")).cast("int")


def stages(v: Column) -> Column:
    """The ``stages`` array of a request, or NULL when it is not an array."""
    return get(v, "$.stages", "array<variant>")


def text(v: Column, path: str) -> Column:
    """Value at ``path`` as text; scalars are rendered, containers as JSON."""
    scalar = get(v, path, "string")
    return F.coalesce(scalar, F.to_json(get(v, path, "variant")))


def normalise_operator(op: Column) -> Column:
    """Trimmed, lower-cased, with inner runs of spaces collapsed to one."""
    return F.regexp_replace(F.lower(F.trim(op)), " +", " ")
