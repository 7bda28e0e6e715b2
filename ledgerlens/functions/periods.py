"""Reporting-period expressions.

Ledger periods are text, normally ``YYYYMM``. The extract slices them as text: the first four
characters are the year and the last two the month, each an integer only when all digits.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z is the very end of the text; $ would also match before a final line break.
_DIGITS = r"^[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _digits_as_int(text: Column) -> Column:
    return F.when(text.rlike(_DIGITS), text.cast("int"))


def year_look(period: Column | str = "YEARMONTH") -> Column:
    """Integer of the period's first four characters, null unless they are all digits."""
    return _digits_as_int(F.left(_col(period), F.lit(4)))


def month_look(period: Column | str = "YEARMONTH") -> Column:
    """Integer of the period's last two characters, null unless they are all digits."""
    return _digits_as_int(F.right(_col(period), F.lit(2)))


def in_years(
    period: Column | str = "YEARMONTH",
    years: Iterable[str] = ("2024", "2025"),
    null_as_false: bool = True,
) -> Column:
    """True when the period's first four characters are one of ``years``.

    A null period gives false, or null with ``null_as_false=False`` (the form for filters).

    Four-character years are tested as prefixes, which Spark pushes down to Parquet and JDBC
    scans; ``left(period, 4) IN (...)`` would not be pushed.
    """
    p = _col(period)
    years = list(years)
    if years and all(len(y) == 4 for y in years):
        test = None
        for y in years:
            test = p.startswith(y) if test is None else test | p.startswith(y)
    else:
        test = F.left(p, F.lit(4)).isin(*years)
    if test is None:
        test = F.lit(False)
    return F.coalesce(test, F.lit(False)) if null_as_false else test


def period_format(period: Column | str = "YEARMONTH") -> Column:
    """'YYYYMM', 'YYYY-MM' (month 01-12), 'NULL' for null, otherwise 'OTHER'."""
    p = _col(period)
    month = "(0[1-9]|1[0-2])"
    return (
        F.when(p.isNull(), F.lit("NULL"))
        .when(p.rlike(rf"^[0-9]{{4}}{month}\z"), F.lit("YYYYMM"))
        .when(p.rlike(rf"^[0-9]{{4}}-{month}\z"), F.lit("YYYY-MM"))
        .otherwise(F.lit("OTHER"))
    )


def month_index(year: Column | str = "YearLook", month: Column | str = "MonthLook") -> Column:
    """Months since year 0, so consecutive calendar months differ by one across year ends."""
    return _col(year) * F.lit(12) + _col(month) - F.lit(1)


def day_start_utc(day: Column | str) -> Column:
    """Instant of midnight UTC starting the given date, independent of the session time zone."""
    d = _col(day)
    return F.make_timestamp(
        F.year(d), F.month(d), F.dayofmonth(d), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")
    )


def period_start(year: Column | str, month: Column | str) -> Column:
    """Instant of midnight UTC starting the given month, independent of the session time zone."""
    return F.make_timestamp(
        _col(year), _col(month), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")
    )


def utc_day(time: str) -> Column:
    """Days from 1970-01-01 to the UTC day of a timestamp, whatever the session's time zone."""
    return F.floor(F.unix_seconds(time) / 86400)
