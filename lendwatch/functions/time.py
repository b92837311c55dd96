"""Reporting windows and date labels.

A reporting window ``W(n)`` covers ``as_of - n days`` at 00:00:00 through an
end instant on ``as_of``: 23:59:59 for most metrics, 23:59:00 for the
outstanding series and 00:00:00 for contact time.  Bounds are built as
``timestamp_ntz`` literals so the comparison stays zone-free and reaches the
Parquet scan as a pushed filter.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# End-of-window times used by the dashboard metrics.
END_OF_DAY = "23:59:59"
END_OF_LAST_MINUTE = "23:59:00"
START_OF_DAY = "00:00:00"


def as_date(d: _dt.date | str) -> _dt.date:
    """Accept a date or an ISO ``yyyy-MM-dd`` string."""
    if isinstance(d, _dt.datetime):
        return d.date()
    if isinstance(d, _dt.date):
        return d
    return _dt.date.fromisoformat(str(d))


def ts_literal(text: str) -> Column:
    """A ``timestamp_ntz`` literal from ``yyyy-MM-dd HH:mm:ss`` text."""
    _dt.datetime.fromisoformat(text)  # validate before it reaches SQL text
    return F.expr(f"TIMESTAMP_NTZ'{text}'")


def day_start(d: _dt.date | str, minus_days: int = 0) -> Column:
    day = as_date(d) - _dt.timedelta(days=minus_days)
    return ts_literal(f"{day.isoformat()} {START_OF_DAY}")


def day_end(d: _dt.date | str, end_time: str = END_OF_DAY) -> Column:
    return ts_literal(f"{as_date(d).isoformat()} {end_time}")


def trailing_window(
    ts: Column | str,
    as_of: _dt.date | str,
    days: int,
    end_time: str | None = END_OF_DAY,
) -> Column:
    """``ts`` between ``as_of - days`` 00:00:00 and ``as_of`` ``end_time``,
    both inclusive.  ``end_time=None`` leaves the window open above."""
    c = F.col(ts) if isinstance(ts, str) else ts
    lower = c >= day_start(as_of, days)
    if end_time is None:
        return lower
    return lower & (c <= day_end(as_of, end_time))


def day_label(d: Column | str, month_names: list[str] | None = None) -> Column:
    """Month name, a space and the unpadded day: ``June 5``.

    English by default; ``month_names`` (twelve names, January first) gives
    the label in another language, e.g. ``marzo 14``.
    """
    c = F.col(d) if isinstance(d, str) else d
    if month_names is None:
        return F.date_format(c, "MMMM d")
    if len(month_names) != 12:
        raise ValueError("month_names needs twelve names, January first")
    names = F.array(*[F.lit(n) for n in month_names])
    return F.concat(F.element_at(names, F.month(c)), F.lit(" "), F.dayofmonth(c).cast("string"))


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month, as a date."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(F.to_date(c), "month")


def within_days(
    df,
    ts: str,
    as_of: _dt.date | str,
    days: int,
    end_time: str | None = END_OF_DAY,
    date_col: str | None = None,
):
    """Rows of ``df`` whose ``ts`` lies in ``W(days)``.

    When ``df`` also carries ``date_col`` (the calendar date of ``ts``, as
    in the date-partitioned tables the ingest jobs write), the same window
    is applied to it too, so Spark prunes whole date partitions instead of
    reading every file: zone-less timestamps get no row-group skipping.
    """
    out = df.where(trailing_window(ts, as_of, days, end_time))
    if date_col and date_col in df.columns:
        d = as_date(as_of)
        lo = F.lit(d - _dt.timedelta(days=days))
        out = out.where(F.col(date_col) >= lo)
        if end_time is not None:
            out = out.where(F.col(date_col) <= F.lit(d))
    return out
