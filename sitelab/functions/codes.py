"""Code normalisation and code-list handling.

Codes arrive in mixed case and with trailing blanks.  They are compared after
``upper(rtrim(code))``, which is applied once when a table is read, and to the
codes a caller passes in.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def norm(col: str | Column) -> Column:
    """Upper-case a code and cut its trailing blanks; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.rtrim(c))


def norm_list(col: str | Column) -> Column:
    """Normalise every element of a list of codes, keeping order and repeats."""
    c = F.col(col) if isinstance(col, str) else col
    return F.transform(c, lambda x: F.upper(F.rtrim(x)))


def code_set(codes: str | Iterable[str] | None) -> list[str] | None:
    """Turn a caller's code list into a sorted set of normalised codes.

    ``None`` stays ``None`` (meaning "no restriction"); a pipe-delimited string
    is split; an empty list stays empty (it selects nothing).
    """
    if codes is None:
        return None
    if isinstance(codes, str):
        codes = codes.split("|")
    return sorted({c.rstrip(" ").upper() for c in codes if c is not None})


def one_code(code: str | None) -> str | None:
    """Normalise a single code passed by a caller."""
    return None if code is None else code.rstrip(" ").upper()


def in_codes_or_not_null(col: str | Column, codes: list[str] | None) -> Column:
    """A list keeps listed values; no list keeps every non-NULL value."""
    c = F.col(col) if isinstance(col, str) else col
    if codes is None:
        return c.isNotNull()
    if not codes:
        return F.lit(False)
    return c.isin(codes)


def contains_any(col: str | Column, needles: Iterable[str]) -> Column:
    """Case-blind substring test against several needles, NULL when the column is NULL."""
    c = F.upper(F.col(col) if isinstance(col, str) else col)
    out = None
    for needle in needles:
        term = F.contains(c, F.lit(needle.upper()))
        out = term if out is None else (out | term)
    return out
