"""RFC 4180 field handling on raw CSV lines held in a string column.

Used by file audits that look at landing files line by line (header names,
field counts) without reading them through the CSV data source.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A quoted section, doubled quotes included, or an unclosed one up to the end.
_QUOTED = r'"[^"]*("|$)'

# One field after its leading comma: quoted (with doubled quotes inside) or
# unquoted. Lines get a comma in front, so no field match is ever empty.
_FIELD = r',("(?:[^"]|"")*"|[^,]*)'


def drop_line_break(line: Column) -> Column:
    """Remove one trailing carriage return, part of a CRLF line break."""
    return F.regexp_replace(line, "\r$", "")


def field_count(line: Column) -> Column:
    """Number of fields: commas outside double quotes, plus one."""
    unquoted = F.regexp_replace(line, _QUOTED, "")
    return (F.length(unquoted) - F.length(F.regexp_replace(unquoted, ",", ""))) + 1


def fields(line: Column) -> Column:
    """The fields of a line as an array of text, quotes removed and doubled
    quotes collapsed to one."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.rlike('^".*"$'),
            F.regexp_replace(F.regexp_extract(f, '^"(.*)"$', 1), '""', '"'),
        ).otherwise(f),
    )
