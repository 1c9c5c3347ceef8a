"""Date handling: report formats, day keys, windows and sample end times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def us_date(col: str | Column) -> Column:
    """``MM/dd/yyyy`` text of a timestamp."""
    return F.date_format(_c(col), "MM/dd/yyyy")


def day_floor(col: str | Column) -> Column:
    """The timestamp at midnight of its day, still without zone."""
    return F.to_date(_c(col)).cast("timestamp_ntz")


def _as_date(value: str | dt.date | dt.datetime | None) -> dt.date | None:
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def ntz_literal(value: dt.datetime) -> Column:
    """A timestamp-without-zone literal built from text, so no time zone takes part."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def window_bounds(start, end) -> tuple[dt.datetime, dt.datetime] | None:
    """Start at midnight, end at midnight of the day after ``end``; NULL bound gives None."""
    s, e = _as_date(start), _as_date(end)
    if s is None or e is None:
        return None
    return (dt.datetime.combine(s, dt.time()), dt.datetime.combine(e + dt.timedelta(days=1), dt.time()))


def in_window(col: str | Column, start, end) -> Column:
    """``start 00:00 <= t <= (end + 1 day) 00:00``; a NULL bound selects nothing.

    A range on the raw column (not a function of it) so it reaches the scan.
    """
    bounds = window_bounds(start, end)
    if bounds is None:
        return F.lit(False)
    lo, hi = bounds
    c = _c(col)
    return (c >= ntz_literal(lo)) & (c <= ntz_literal(hi))


def year_range(col: str | Column, year: int, quarter: int | None = None) -> Column:
    """Half-open range for a calendar year, or one of its quarters."""
    if quarter is None:
        lo, hi = dt.datetime(year, 1, 1), dt.datetime(year + 1, 1, 1)
    else:
        first = 3 * (quarter - 1) + 1
        lo = dt.datetime(year, first, 1)
        hi = dt.datetime(year + 1, 1, 1) if quarter == 4 else dt.datetime(year, first + 3, 1)
    c = _c(col)
    return (c >= ntz_literal(lo)) & (c < ntz_literal(hi))


# Seconds per duration unit understood by the sample end time.
DURATION_SECONDS = {"min": 60, "hr": 3600, "day": 86400}


def sample_end_time(start: str | Column, duration: str | Column, unit: str | Column) -> Column:
    """Start plus a duration in minutes, hours or days, to the microsecond.

    Any other unit, or a NULL duration or unit, gives NULL.
    """
    u = F.lower(F.trim(_c(unit)))
    per_unit = F.when(u == "min", F.lit(60)).when(u == "hr", F.lit(3600)).when(u == "day", F.lit(86400))
    secs = (_c(duration) * per_unit).try_cast("decimal(18,6)")
    return F.when(secs.isNotNull(), _c(start) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs))
