"""Joins against lookup tables, broadcast only when their size is checked.

Reference tables (analytes, site areas, compound-group mappings) are small,
but a job must not rely on that: ``small_lookup`` counts at most
``max_rows + 1`` rows of the lookup (a tiny job over a tiny table) and marks
it for broadcast only when it fits.  Otherwise the lookup is left unmarked
and Spark plans an ordinary shuffle join, sized by adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 200_000


def small_lookup(lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, bound: int | None = None) -> DataFrame:
    """``lookup`` marked for broadcast when it holds at most ``max_rows`` rows.

    ``bound`` is an already known upper bound on its rows (for example the
    row count of the table it was filtered from, see ``SiteData.row_bound``);
    without one, the rows are counted.
    """
    rows = bound if bound is not None else lookup.limit(max_rows + 1).count()
    return F.broadcast(lookup) if rows <= max_rows else lookup


def reference_lookup(data, name: str, lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``small_lookup`` for a filter or projection of the reference table ``name`` of ``data``."""
    return small_lookup(lookup, max_rows, data.row_bound(name, max_rows))
