"""Column helpers shared by the reports.

All helpers build JVM-side expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcart.sources.schemas import DAY

TimeLike = str | dt.date | dt.datetime


def ts(value: TimeLike) -> Column:
    """A ``timestamp_ntz`` literal. A bare date means its midnight."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(value).cast("timestamp_ntz")


def before(col: str | Column, end: TimeLike) -> Column:
    """``col < end`` (strict)."""
    return F.col(col) < ts(end) if isinstance(col, str) else col < ts(end)


def after(col: str | Column, start: TimeLike) -> Column:
    """``col > start`` (strict)."""
    return F.col(col) > ts(start) if isinstance(col, str) else col > ts(start)


def between(col: str | Column, start: TimeLike | None, end: TimeLike | None, closed: str = "both") -> Column:
    """A time window on ``col``. ``closed`` is 'both', 'neither', 'left' or 'right'.

    A missing end leaves that side open. Dates mean midnight, so an inclusive end keeps only the
    first instant of its day.
    """
    c = F.col(col) if isinstance(col, str) else col
    cond = F.lit(True)
    if start is not None:
        cond = cond & ((c >= ts(start)) if closed in ("both", "left") else (c > ts(start)))
    if end is not None:
        cond = cond & ((c <= ts(end)) if closed in ("both", "right") else (c < ts(end)))
    return cond


def in_time(
    df: DataFrame,
    start: TimeLike | None = None,
    end: TimeLike | None = None,
    closed: str = "both",
    col: str = "created_at",
) -> DataFrame:
    """Rows of ``df`` whose ``col`` lies in the window, as ``between`` states it.

    Parquet keeps no statistics Spark can use for zone-less timestamps, so a time filter alone
    reads the whole column. A table stored in ``day=YYYY-MM-DD`` folders carries the date of
    ``created_at`` as its ``day`` partition column; the window's first and last dates are then
    applied to ``day`` too, and Spark reads only the partitions of the window.
    """
    cond = between(col, start, end, closed)
    if DAY in df.columns:
        if start is not None:
            cond = cond & (F.col(DAY) >= F.to_date(ts(start)))
        if end is not None:
            cond = cond & (F.col(DAY) <= F.to_date(ts(end)))
    return df.where(cond)


def year(col: str = "created_at") -> Column:
    return F.year(col).cast("int")


def month(col: str = "created_at") -> Column:
    return F.month(col).cast("int")


def quarter(col: str = "created_at") -> Column:
    return F.quarter(col).cast("int")


def month_start(col: str = "created_at") -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(F.to_date(col), "month")


def exact_ratio(num: Column, den: Column, scale: int | None) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or NULL.

    With a ``scale`` the quotient is computed in decimal arithmetic and rounded half away from
    zero once, so results do not depend on binary floating point. ``num`` may be a count or a
    money sum; ``den`` is a count.
    """
    q = F.try_divide(num.cast("decimal(22,2)"), den.cast("decimal(20,0)"))
    if scale is not None:
        q = F.round(q, scale)
    return q.cast("double")


def plain_ratio(num: Column, den: Column) -> Column:
    """Unrounded ``num / den`` as a double, NULL when ``den`` is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def count_when(cond: Column) -> Column:
    """Number of rows where ``cond`` holds; 0, never NULL, for an empty group."""
    return F.count_if(cond)


def sum_when(cond: Column, value: Column, default_zero: bool = True) -> Column:
    """Sum of ``value`` over rows where ``cond`` holds; 0 or NULL when none."""
    s = F.sum(F.when(cond, value))
    return F.coalesce(s, F.lit(0)) if default_zero else s


def money_zero(col: Column) -> Column:
    """A money sum as ``decimal(22,2)``, 0.00 when NULL."""
    return F.coalesce(col, F.lit(0)).cast("decimal(22,2)")


def flag_any(cond: Column) -> Column:
    """1 if ``cond`` holds for some row of the group, else 0. Copies do not change it."""
    return F.max(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("int")


def url_in(urls: str | Iterable[str], col: str = "pageview_url") -> Column:
    """Exact match of ``col`` against one url or a list; NULL is no match, so don't negate this.

    As a filter it reaches the Parquet scan, which a wrapped comparison would not.
    """
    return F.col(col).isin([urls] if isinstance(urls, str) else list(urls))


def wall_clock_micros(col: str) -> Column:
    """Microseconds of a zone-less time since 1970, whatever the session's time zone."""
    seconds = F.unix_date(F.to_date(col)).cast("long") * 86400 + F.hour(col) * 3600 + F.minute(col) * 60
    return seconds * 1_000_000 + (F.expr(f"extract(SECOND FROM {col})") * 1_000_000).cast("long")


def log_factorial(n: Column) -> Column:
    """The natural logarithm of ``n!``: Stirling's series eight steps on, and back by division."""
    x = n.cast("double") + 9
    series = (x - 0.5) * F.log(x) - x + F.lit(0.9189385332046727) + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5) - 1 / (1680 * x**7)
    return series - sum((F.log(n + k) for k in range(2, 9)), F.log(n + F.lit(1.0)))
