"""Date helpers: building dates from text parts and measuring gaps."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column
from pyspark.sql import functions as F


def today() -> dt.date:
    return dt.date.today()


def dated(report: Callable) -> Callable:
    """Let a function of (spark, folder, as_of, ...) run for today unless a run date is given.

    The date is read once per call, so all steps of a report agree on it.
    """

    @wraps(report)
    def run(spark, folder, as_of: dt.date | None = None, *args, **kwargs):
        return report(spark, folder, as_of or today(), *args, **kwargs)

    return run


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_from_parts(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """Calendar date from year, month and day given as text or integers.

    Padding is ignored ('7' and '07' agree). Anything that is not an integer,
    or does not form a real calendar date (month 13, day 0, 31 April,
    30 February), gives null instead of failing the job, so callers can
    route such rows to a rejects table.
    """
    y = _as_col(year).try_cast("int")
    m = _as_col(month).try_cast("int")
    d = _as_col(day).try_cast("int")
    ts = F.try_make_timestamp_ntz(y, m, d, F.lit(0), F.lit(0), F.lit(0))
    return F.when(y.between(1, 9999), ts.cast("date"))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end`` (negative when end is earlier)."""
    return F.datediff(_as_col(end), _as_col(start))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Hours from ``start`` to ``end`` as a double, exact to the microsecond."""
    micros = F.timestamp_diff("MICROSECOND", _as_col(start), _as_col(end))
    return micros.cast("double") / F.lit(3_600_000_000.0)


def month_start(d: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(_as_col(d).cast("date"), "month")
