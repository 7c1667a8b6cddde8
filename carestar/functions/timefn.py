"""Time arithmetic on ``timestamp_ntz`` columns, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Signed microseconds from ``start`` to ``end``.

    Subtracting two ``timestamp_ntz`` values gives a day-time interval that
    involves no time zone; its seconds, exact to the microsecond, are scaled
    to a long.
    """
    seconds = (_col(end) - _col(start)).cast("decimal(20,6)")
    return (seconds * F.lit(1_000_000)).cast("bigint")


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Signed fractional minutes from ``start`` to ``end`` (30.5 s gives 0.5083...)."""
    return micros_between(start, end) / F.lit(60_000_000.0)


def month_key(c: Column | str) -> Column:
    """``YYYY-MM`` of a date or timestamp."""
    return F.date_format(_col(c), "yyyy-MM")


def hour_bucket(c: Column | str) -> Column:
    """Whole hours since 1970-01-01 of a ``timestamp_ntz``, without time zone."""
    col = _col(c)
    return F.datediff(F.to_date(col), F.lit("1970-01-01").cast("date")).cast("bigint") * 24 + F.hour(col)


def ntz_literal(value) -> Column:
    """A ``timestamp_ntz`` literal from a naive datetime, built from its text so no time zone applies."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
