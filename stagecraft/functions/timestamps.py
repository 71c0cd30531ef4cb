"""Parsing the timestamp layouts seen in landed text columns.

Texts are read as UTC instants whatever the session time zone is: each
layout is parsed with an explicit ``Z`` offset.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three order-time layouts accepted from shops, all read as UTC.
SPACE_LAYOUT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
ISO_Z_LAYOUT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"
DAY_FIRST_LAYOUT = r"^\d{2}/\d{2}/\d{4}$"


def _utc(text: Column, pattern: str) -> Column:
    return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(pattern + "X"))


def parse_space_time(col: Column) -> Column:
    """A UTC timestamp from exactly ``YYYY-MM-DD HH:MM:SS``, else NULL."""
    return F.when(col.rlike(SPACE_LAYOUT), _utc(col, "yyyy-MM-dd HH:mm:ss"))


def parse_order_time(col: Column) -> Column:
    """A UTC timestamp from ``YYYY-MM-DD HH:MM:SS``, ``YYYY-MM-DDTHH:MM:SSZ``
    or ``DD/MM/YYYY`` (midnight); NULL when the text fits none or names an
    invalid date or time."""
    return (
        F.when(col.rlike(SPACE_LAYOUT), _utc(col, "yyyy-MM-dd HH:mm:ss"))
        .when(col.rlike(ISO_Z_LAYOUT), _utc(F.regexp_replace(col, "Z$", ""), "yyyy-MM-dd'T'HH:mm:ss"))
        .when(col.rlike(DAY_FIRST_LAYOUT), _utc(col, "dd/MM/yyyy"))
    )


def text_date(col: Column) -> Column:
    """The calendar date at the start of a ``YYYY-MM-DD...`` text (UTC)."""
    return F.try_to_date(F.substring(col, 1, 10), "yyyy-MM-dd")


def as_utc_instant(ntz: Column) -> Column:
    """A ``timestamp_ntz`` read as a UTC instant (``timestamp``), whatever
    the session time zone; streaming watermarks need instants."""
    return F.make_timestamp(
        F.year(ntz),
        F.month(ntz),
        F.dayofmonth(ntz),
        F.hour(ntz),
        F.minute(ntz),
        F.date_part(F.lit("SECOND"), ntz),
        F.lit("UTC"),
    )
