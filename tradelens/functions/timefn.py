"""Column expressions over zone-less timestamps and dates.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIODS = ("Y", "Q", "M", "W")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_days(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end``: floor(elapsed seconds / 86400).

    +2 hours is 0 days and -2 hours is -1 day. The difference of two zone-less
    timestamps is an exact day-time interval, so no session time zone or
    daylight-saving shift can enter the result.
    """
    seconds = (_col(end) - _col(start)).cast("interval second").cast("decimal(24,6)")
    return F.floor(seconds / F.lit(86400)).cast("int")


def parse_timestamp_strict(c: Column | str, name: str | None = None) -> Column:
    """Parse text as a zone-less timestamp; malformed text fails the job.

    Nulls stay null. The check does not depend on the session's ANSI setting.
    """
    src = _col(c)
    parsed = src.try_cast("timestamp_ntz")
    label = name or "value"
    return F.when(
        src.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"malformed timestamp in {label}: "), src.cast("string"))),
    ).otherwise(parsed)


def parse_timestamp_lenient(c: Column | str) -> Column:
    """Parse text as a zone-less timestamp; text that is not one becomes null."""
    return _col(c).try_cast("timestamp_ntz")


def date_range_bounds(start: dt.date | str | None, end: dt.date | str | None):
    """Validate an inclusive date range; ``start`` after ``end`` is an error."""
    s = dt.date.fromisoformat(start) if isinstance(start, str) else start
    e = dt.date.fromisoformat(end) if isinstance(end, str) else end
    if s is not None and e is not None and s > e:
        raise ValueError(f"start date {s} is after end date {e}")
    return s, e


def _midnight(day: dt.date) -> Column:
    """Zone-less timestamp literal at the start of ``day``, built from text so no zone applies."""
    return F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")


def in_date_range(ts: Column | str, start: dt.date | None, end: dt.date | None) -> Column | None:
    """Predicate: the date of ``ts`` lies in [start, end], both inclusive.

    Written as a half-open timestamp range so that it is pushed down to
    Parquet row-group statistics and stored-mart partition filters.
    """
    c = _col(ts)
    conds = []
    if start is not None:
        conds.append(c >= _midnight(start))
    if end is not None:
        conds.append(c < _midnight(end + dt.timedelta(days=1)))
    if not conds:
        return None
    out = conds[0]
    for x in conds[1:]:
        out = out & x
    return out


def year_range(ts: Column | str, year: int) -> Column:
    """Predicate: ``ts`` falls in calendar ``year`` (pushdown-friendly range)."""
    return in_date_range(ts, dt.date(year, 1, 1), dt.date(year, 12, 31))


def period_end(d: Column | str, period: str) -> Column:
    """Last day of the calendar period holding date ``d``.

    ``Y`` year, ``Q`` quarter, ``M`` month, ``W`` Monday-to-Sunday week
    (a Sunday belongs to the week it ends).
    """
    c = _col(d)
    if period == "Y":
        return F.make_date(F.year(c), F.lit(12), F.lit(31))
    if period == "Q":
        return F.last_day(F.add_months(F.trunc(c, "quarter"), 2))
    if period == "M":
        return F.last_day(c)
    if period == "W":
        return F.next_day(F.date_sub(c, 1), "Sun")
    raise ValueError(f"unknown period {period!r}; expected one of {PERIODS}")


def period_start(end: Column | str, period: str) -> Column:
    """First day of the period whose last day is ``end``."""
    c = _col(end)
    if period == "Y":
        return F.trunc(c, "year")
    if period == "Q":
        return F.trunc(c, "quarter")
    if period == "M":
        return F.trunc(c, "month")
    if period == "W":
        return F.date_sub(c, 6)
    raise ValueError(f"unknown period {period!r}; expected one of {PERIODS}")


def period_step(period: str) -> Column:
    """Interval between consecutive period starts."""
    steps = {"Y": "INTERVAL 1 YEAR", "Q": "INTERVAL 3 MONTHS", "M": "INTERVAL 1 MONTH",
             "W": "INTERVAL 7 DAYS"}
    if period not in steps:
        raise ValueError(f"unknown period {period!r}; expected one of {PERIODS}")
    return F.expr(steps[period])


def month_label(d: Column | str) -> Column:
    """English three-letter month, such as ``Apr``."""
    return F.date_format(_col(d), "MMM")


def month_year_label(d: Column | str) -> Column:
    """Month and two-digit year, such as ``Apr 18``."""
    return F.date_format(_col(d), "MMM yy")


def quarter_label(d: Column | str) -> Column:
    """Quarter and year, such as ``Q2 2018``."""
    c = _col(d)
    return F.format_string("Q%d %d", F.quarter(c), F.year(c))


def year_label(d: Column | str) -> Column:
    """Four-digit year, such as ``2018``."""
    return F.format_string("%d", F.year(_col(d)))


def week_label(d: Column | str) -> Column:
    """Week of the Monday-to-Sunday week holding ``d``: ``W-nn yyyy``.

    The number is that of the week's Sunday counted with weeks starting on
    Sunday: floor((day of year of the Sunday + 6) / 7), and the year is the
    Sunday's, so 2017-12-31 is ``W-53 2017`` and 2018-12-31 is ``W-01 2019``.
    """
    sunday = period_end(d, "W")
    return F.format_string(
        "W-%02d %d", F.floor((F.dayofyear(sunday) + 6) / 7).cast("int"), F.year(sunday)
    )


def period_label(end: Column | str, period: str) -> Column:
    """Display label of the period whose last day is ``end``."""
    if period == "Y":
        return year_label(end)
    if period == "Q":
        return quarter_label(end)
    if period == "M":
        return month_year_label(end)
    if period == "W":
        return week_label(end)
    raise ValueError(f"unknown period {period!r}; expected one of {PERIODS}")
