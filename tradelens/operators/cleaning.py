"""Row filters used by cleaning and by every date-ranged report."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions.timefn import date_range_bounds, in_date_range


def all_present(columns: Iterable[str]):
    """Predicate: none of ``columns`` is null."""
    cols = list(columns)
    cond = F.col(cols[0]).isNotNull()
    for c in cols[1:]:
        cond = cond & F.col(c).isNotNull()
    return cond


def drop_incomplete(df: DataFrame, subset: Iterable[str] | None = None) -> DataFrame:
    """Drop rows with a null in any column (or in any of ``subset``).

    Written as a conjunction of ``isNotNull`` so that the optimizer can turn
    an outer join below it into an inner join and push the checks to scans.
    """
    cols = list(subset) if subset is not None else df.columns
    return df.where(all_present(cols)) if cols else df


def filter_date_range(
    df: DataFrame,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    ts_column: str = "order_purchase_timestamp",
) -> DataFrame:
    """Rows whose purchase date lies in [start, end], both inclusive.

    A missing bound means the data's own first or last date, i.e. no limit on
    that side. ``start`` after ``end`` raises ``ValueError`` before any work.
    """
    s, e = date_range_bounds(start, end)
    cond = in_date_range(ts_column, s, e)
    return df if cond is None else df.where(cond)
