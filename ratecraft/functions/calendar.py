"""UTC calendar columns computed from epoch seconds.

Day arithmetic is exact for every bigint, so neither the session time zone
nor floating point can move a date.  Dates are proleptic Gregorian, as Spark's ``DATE`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
# unix_date('0001-01-01') and unix_date('9999-12-31'): the range of DATE.
FIRST_DAY = -719162
LAST_DAY = 2932896


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Below this magnitude a double quotient ts / 86400 lies closer than one ulp to
# no integer it does not equal, so its floor is exact.
FAST_LIMIT = 2**50


def epoch_day(ts: str | Column) -> Column:
    """floor(ts / 86400) as a bigint, exact for every bigint ``ts``.

    Ordinary timestamps take a double division (exact below 2**50); larger
    ones fall back to decimal division, so no value is rounded and negative
    values are floored, not truncated.
    """
    t = _col(ts)
    fast = F.floor(t / F.lit(float(SECONDS_PER_DAY)))
    exact = F.floor(t.cast("decimal(20,0)") / F.lit(SECONDS_PER_DAY))
    return F.when(t.between(-FAST_LIMIT, FAST_LIMIT), fast).otherwise(exact).cast("bigint")


def utc_date(ts: str | Column) -> Column:
    """The UTC date of ``ts``; null when it falls outside years 1 to 9999."""
    day = epoch_day(ts)
    return F.when(
        day.between(FIRST_DAY, LAST_DAY), F.date_from_unix_date(day.cast("int"))
    )


def week_of_year(date: str | Column) -> Column:
    """Seven-day blocks counted from 1 January (1 to 53); not the ISO week."""
    return (F.floor((F.dayofyear(_col(date)) - 1) / 7) + 1).cast("int")


def day_of_week(date: str | Column) -> Column:
    """0 for Sunday up to 6 for Saturday."""
    return (F.dayofweek(_col(date)) - 1).cast("int")


def weekday_from_ts(ts: str | Column) -> Column:
    """UTC weekday of ``ts`` (0 = Sunday), defined for every ``ts``.

    1970-01-01 was a Thursday, hence the offset of 4.
    """
    return F.pmod(epoch_day(ts) + 4, F.lit(7)).cast("int")


def with_calendar(df, ts: str = "ts"):
    """Add ``rating_date``, ``week`` and ``day_of_week`` computed from ``ts``."""
    return df.withColumns({"rating_date": utc_date(ts)}).withColumns(
        {
            "week": week_of_year("rating_date"),
            "day_of_week": day_of_week("rating_date"),
        }
    )
