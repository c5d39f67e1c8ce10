"""Billing periods.

A period ends at 00:00 on the cut-over day of a month and starts at the same
moment one month earlier; both ends are inclusive. Periods are numbered by the
month in which they end (``year * 12 + month - 1``), so period ``k`` runs from
``cutover(k - 1)`` to ``cutover(k)`` and is billed on a run date in month ``k``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: str | dt.date | dt.datetime) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def month_number(value: str | dt.date) -> int:
    d = as_date(value)
    return d.year * 12 + d.month - 1


def cutover(k: int, day: int = 26) -> dt.datetime:
    """The cut-over moment ending period ``k``."""
    return dt.datetime(k // 12, k % 12 + 1, day)


def billing_period(run_date: str | dt.date, day: int = 26) -> tuple[dt.datetime, dt.datetime]:
    """Start and end of the period billed on ``run_date``.

    The end is the cut-over of the run date's month whatever the run day; the
    start is one month earlier, so January's period starts in December of the
    previous year.
    """
    k = month_number(run_date)
    return cutover(k - 1, day), cutover(k, day)


def period_numbers(first_run: str | dt.date, last_run: str | dt.date) -> list[int]:
    """Period numbers of every monthly run from ``first_run`` to ``last_run``."""
    return list(range(month_number(first_run), month_number(last_run) + 1))


def month_label(run_date: str | dt.date) -> str:
    return _MONTHS[as_date(run_date).month - 1]


# English month names used in file names and sentences.
_MONTHS = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]


# Column-level counterparts -------------------------------------------------

def month_index(ts: Column) -> Column:
    return F.year(ts) * 12 + F.month(ts) - 1


def cutover_col(k: Column, day: int = 26) -> Column:
    """Cut-over timestamp of period number ``k`` (a Column)."""
    return F.make_timestamp_ntz(
        F.floor(k / 12).cast("int"), (k % 12 + 1).cast("int"), F.lit(day),
        F.lit(0), F.lit(0), F.lit(0),
    )


def last_cutover_at_or_before(ts: Column, day: int = 26) -> Column:
    """Number of the latest cut-over not after ``ts``."""
    m = month_index(ts)
    return F.when(F.dayofmonth(ts) >= day, m).otherwise(m - 1)


def first_cutover_at_or_after(ts: Column, day: int = 26) -> Column:
    """Number of the earliest cut-over not before ``ts``."""
    m = month_index(ts)
    return F.when(ts <= cutover_col(m, day), m).otherwise(m + 1)


def containing_periods(start: Column, end: Column, day: int = 26) -> tuple[Column, Column]:
    """First and last number of the periods that wholly contain ``[start, end]``.

    Period ``k`` contains the interval when ``cutover(k-1) <= start`` and
    ``end <= cutover(k)``. A normal interval has one such period, one crossing a
    cut-over none (first > last), and a zero-length interval on a cut-over two.
    """
    return first_cutover_at_or_after(end, day), last_cutover_at_or_before(start, day) + 1


def period_bounds_of_date(run_date: Column, day: int = 26) -> tuple[Column, Column]:
    """Period start and end for a DATE column taken as run date."""
    k = month_index(run_date)
    return cutover_col(k - 1, day), cutover_col(k, day)
