"""Text-to-value coercions for raw intake columns.

Every raw value arrives as text. These helpers turn it into a typed value or
null, never raising, and stay inside Spark's JVM expressions so they run in
whole-stage code generation. Each rule checks the text's shape with a regular
expression first, because Spark's own casts accept forms the intake rules
reject (``1e3``, ``NaN``, ``inf`` as numbers, ``2025`` as a date, ``12.0`` is
rejected as an integer).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Surrounding white space removed before any shape check: space, tab, newline,
# carriage return, form feed and vertical tab.
EDGE_SPACE_CHARS = " \t\n\r\f\x0b"

# An optional sign, digits, and an optional point followed by digits.
DECIMAL_TEXT = r"^([+-]?[0-9]+)(\.[0-9]+)?$"

# YYYY-MM-DD.
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# YYYY-MM-DD, a space or T, HH:MM:SS, optionally a point and 1 to 6 digits.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_edges(c: Column | str) -> Column:
    """Remove surrounding ASCII white space (tabs and newlines included), without a regular expression."""
    return F.btrim(_col(c), F.lit(EDGE_SPACE_CHARS))


def coerce_key(c: Column | str) -> Column:
    """Id text to a 64-bit integer truncated toward zero, else null.

    ``12``, ``12.0``, `` 12 `` and ``+12.9`` give 12; ``-7.5`` gives -7;
    ``1e3``, ``x`` and empty text give null. The integer part is taken from
    the text itself, so ids beyond 2^53 are exact and fractions never round up.
    """
    # One regular expression: text that does not match extracts as empty,
    # and empty text casts to null.
    return F.regexp_extract(strip_edges(c), DECIMAL_TEXT, 1).try_cast("bigint")


def coerce_number(c: Column | str) -> Column:
    """Measure text to a double when it is plain decimal notation, else null.

    Rejects ``NaN``, ``inf``, exponents, thousands separators and currency
    signs, all of which Spark's cast would otherwise accept or mangle.
    """
    t = strip_edges(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def coerce_date(c: Column | str) -> Column:
    """``YYYY-MM-DD`` text naming a real calendar date, else null."""
    t = strip_edges(c)
    return F.when(t.rlike(DATE_TEXT), t.try_cast("date"))


def coerce_timestamp(c: Column | str) -> Column:
    """Date-time text without zone to ``timestamp_ntz``, else null.

    Accepts a space or ``T`` between date and time and up to six fractional
    digits; impossible dates or times give null.
    """
    t = strip_edges(c)
    return F.when(t.rlike(TIMESTAMP_TEXT), t.try_cast("timestamp_ntz"))
