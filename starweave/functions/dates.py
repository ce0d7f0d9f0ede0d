"""Date and time expressions on Spark columns.

The extracts hold dates as ``YYYY-MM-DD`` text. ``as_date`` reads such text
strictly: anything that is not a real calendar date in exactly that form
becomes null, so a dirty value drops out of a range filter instead of failing
the job or matching by accident.

Because a strict ``YYYY-MM-DD`` text sorts like the date it names, range
filters also compare the raw text against the bounds. That comparison is
implied by the exact date test, never changes the answer, and is a predicate
Parquet can evaluate in the scan (``PushedFilters``), so row groups outside the
range are skipped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = str | dt.date

# Text form the flat export gives an order date: the date, then midnight UTC.
ISO_MIDNIGHT_SUFFIX = "T00:00:00.000Z"

_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_pydate(d: DateLike) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def as_date(text: str | Column) -> Column:
    """Strict YYYY-MM-DD text to a date; null for null or unreadable text."""
    c = _col(text)
    return F.when(c.rlike(_DATE_TEXT), F.try_to_date(c, "yyyy-MM-dd"))


def date_of_instant_text(text: str | Column) -> Column:
    """Date part of ``YYYY-MM-DD...`` text such as the exported order date."""
    return as_date(F.substring(_col(text), 1, 10))


def add_months(d: DateLike, months: int) -> dt.date:
    """Calendar month addition that clamps to the month end (Mar 31 + 3 = Jun 30)."""
    d = to_pydate(d)
    y, m = divmod(d.month - 1 + months, 12)
    year, month = d.year + y, m + 1
    nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
    last = (nxt - dt.timedelta(days=1)).day
    return dt.date(year, month, min(d.day, last))


def add_years(d: DateLike, years: int) -> dt.date:
    return add_months(d, 12 * years)


def minus_days(d: DateLike, days: int) -> dt.date:
    return to_pydate(d) - dt.timedelta(days=days)


def text_date_in(text: str | Column, start: DateLike | None = None, end: DateLike | None = None,
                 *, start_inclusive: bool = True, end_inclusive: bool = False) -> Column:
    """Rows whose date text lies between the bounds, read strictly as dates.

    Both a pushable text comparison and the exact date test are emitted; null
    or unreadable text never passes.
    """
    c = _col(text)
    d = as_date(c)
    cond = d.isNotNull()
    if start is not None:
        s = to_pydate(start)
        cond = cond & ((c >= s.isoformat()) if start_inclusive else (c > s.isoformat()))
        cond = cond & ((d >= F.lit(s)) if start_inclusive else (d > F.lit(s)))
    if end is not None:
        e = to_pydate(end)
        cond = cond & ((c <= e.isoformat()) if end_inclusive else (c < e.isoformat()))
        cond = cond & ((d <= F.lit(e)) if end_inclusive else (d < F.lit(e)))
    return cond


def in_intervals(col: str | Column, intervals: Iterable[tuple[DateLike, DateLike]]) -> Column:
    """True when a date or timestamp lies in any half-open [start, end) interval.

    A value in two overlapping intervals still passes once: this is a
    predicate, not a join, so no row is repeated.
    """
    c = _col(col)
    cond = None
    for start, end in intervals:
        s, e = F.lit(start), F.lit(end)
        part = (c >= s) & (c < e)
        cond = part if cond is None else (cond | part)
    return cond if cond is not None else F.lit(False)


def text_in_intervals(text: str | Column, intervals: Sequence[tuple[DateLike, DateLike]]) -> Column:
    """``in_intervals`` for YYYY-MM-DD text, with pushable text bounds."""
    c = _col(text)
    cond = None
    for start, end in intervals:
        part = text_date_in(c, start, end)
        cond = part if cond is None else (cond | part)
    return cond if cond is not None else F.lit(False)


def iso_instant_text(text: str | Column) -> Column:
    """``YYYY-MM-DD`` text followed by ``T00:00:00.000Z``; null stays null."""
    return F.concat(_col(text), F.lit(ISO_MIDNIGHT_SUFFIX))


def year_text(text: str | Column) -> Column:
    """First four characters of the date text; null stays null."""
    return F.substring(_col(text), 1, 4)


GRAINS = ("all", "none", "day", "month", "year")


def time_bucket(col: str | Column, grain: str) -> Column:
    """The bucket of a date at ``grain``, as the timestamp of its UTC midnight.

    ``none`` keeps the date itself, ``all`` puts every row in one null bucket.
    The result does not depend on the session time zone.
    """
    c = _col(col)
    if grain == "all":
        return F.lit(None).cast("timestamp")
    if grain in ("none", "day"):
        return utc_midnight(c)
    if grain in ("week", "month", "quarter", "year"):
        return utc_midnight(F.trunc(c, grain))
    raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")


def month_start(col: str | Column) -> Column:
    """First day of the month of a date, as a date."""
    return F.trunc(_col(col), "month")


def month_label(col: str | Column) -> Column:
    """``yyyy-MMM`` label with the English three-letter month, e.g. 1995-Feb."""
    return F.date_format(_col(col), "yyyy-MMM")


def segment_of(col: str | Column) -> Column:
    """``yyyy-MM`` month segment name of a date."""
    return F.date_format(_col(col), "yyyy-MM")


def utc_midnight(col: str | Column) -> Column:
    """A date as the timestamp of its UTC midnight, independent of the session zone."""
    c = _col(col)
    return F.make_timestamp(F.year(c), F.month(c), F.dayofmonth(c),
                            F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


def utc_day(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / 86_400_000_000).cast("int"))


def utc_floor(ts: str | Column, seconds: int) -> Column:
    """An instant truncated to a whole number of ``seconds`` since the epoch (UTC)."""
    micros = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / micros) * micros)
