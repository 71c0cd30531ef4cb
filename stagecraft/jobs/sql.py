"""Building blocks for the DuckDB statements that cross-check the jobs.

Each job module keeps, next to a job, a SQL statement stating the same result
over the same tables; tests run both and compare. These helpers write the
expressions the statements share.
"""

from __future__ import annotations

# DuckDB's form of the number test used by the jobs: an optionally signed
# decimal with optional fraction and exponent, outer white space allowed.
NUMBER_RE = r"\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*"


def num(column: str) -> str:
    """The number a text column holds, as a DOUBLE, else NULL."""
    return f"(CASE WHEN regexp_full_match({column}, '{NUMBER_RE}') THEN TRY_CAST(trim({column}, ' \t\n\r') AS DOUBLE) END)"


def strip(column: str) -> str:
    return f"regexp_replace({column}, '^\\s+|\\s+$', '', 'g')"


def union_all(selects: list[str]) -> str:
    return "\nUNION ALL\n".join(selects)
