"""Calendar arithmetic on timestamps without time zone.

Business dates are passed as literals (``as_of``) so that Catalyst folds every bound into a constant
and pushes it into the Parquet scan.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

TimeLike = str | _dt.datetime | _dt.date | Column

_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def as_timestamp(value: TimeLike) -> Column:
    """A ``timestamp_ntz`` column from a literal ('2024-01-31 18:00:00', datetime, date), a column,
    or a column name."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, str) and _IDENTIFIER.match(value):
        return F.col(value).cast("timestamp_ntz")
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    elif isinstance(value, _dt.date):
        value = value.isoformat()
    return F.lit(str(value)).cast("timestamp_ntz")


def as_date(value: TimeLike) -> Column:
    return as_timestamp(value).cast("date")


def add_months(ts: TimeLike, months: int) -> Column:
    """``ts`` moved by whole calendar months, keeping the time of day; a day missing in the target
    month becomes that month's last day (31 Aug - 6 months = 28 Feb)."""
    return F.timestamp_add("MONTH", F.lit(months), as_timestamp(ts))


def days_before(ts: TimeLike, days: int) -> Column:
    """``ts`` minus whole days, time of day kept."""
    return F.timestamp_add("DAY", F.lit(-days), as_timestamp(ts))


def day_of(ts: TimeLike) -> Column:
    """Calendar date of a timestamp."""
    return as_timestamp(ts).cast("date")


def day_start(ts: TimeLike) -> Column:
    """Midnight at the start of the timestamp's day."""
    return F.date_trunc("DAY", as_timestamp(ts)).cast("timestamp_ntz")


def next_day(ts: TimeLike) -> Column:
    """Midnight at the start of the following day."""
    return F.timestamp_add("DAY", F.lit(1), day_start(ts))


def month_start(ts: TimeLike) -> Column:
    """Midnight on the first day of the timestamp's month."""
    return F.date_trunc("MONTH", as_timestamp(ts)).cast("timestamp_ntz")


def month_index(ts: TimeLike) -> Column:
    """Months since year 0: year * 12 + month - 1."""
    col = as_timestamp(ts)
    return F.year(col) * 12 + F.month(col) - 1


def month_distance(earlier: TimeLike, later: TimeLike) -> Column:
    """Calendar-month boundaries crossed from ``earlier`` to ``later`` (31 Jan -> 1 Feb is 1)."""
    return month_index(later) - month_index(earlier)


def in_period(bank, lo: TimeLike | None = None, hi: TimeLike | None = None, hi_inclusive: bool = False) -> Column:
    """``lo <= dot < hi`` (or ``<= hi``); either bound may be open.

    When the bank's ledger is stored by ``txn_month`` (as the snapshots written by this library
    are), the same bounds are also stated on ``txn_month`` so that Spark skips whole month
    directories; Catalyst cannot derive that predicate from ``dot`` by itself."""
    dot = F.col("dot")
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (dot >= as_timestamp(lo))
    if hi is not None:
        cond = cond & ((dot <= as_timestamp(hi)) if hi_inclusive else (dot < as_timestamp(hi)))
    if getattr(bank, "month_partitioned", False):
        month = F.col("txn_month")
        if lo is not None:
            cond = cond & (month >= F.trunc(as_timestamp(lo).cast("date"), "month"))
        if hi is not None:
            first = month.cast("timestamp_ntz")
            cond = cond & ((first <= as_timestamp(hi)) if hi_inclusive else (first < as_timestamp(hi)))
    return cond
