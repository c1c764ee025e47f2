"""Typing of numeric text as it arrives from CSV-born survey tables.

Only a plain signed decimal number, optionally with an exponent, counts as a
number once surrounding white space is trimmed. Everything else -- ``NA``,
``nan``, the empty string, ``12.3?``, ``~5``, ``12,3`` -- becomes NULL. The
check is a regular expression, so the cast can never raise under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_EDGE_SPACE = r"^\s+|\s+$"
_MAX_WHOLE = 9.2e18


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: str | Column) -> Column:
    """Text with leading and trailing white space of any kind removed."""
    return F.regexp_replace(_col(c).cast("string"), _EDGE_SPACE, "")


def parse_double(c: str | Column) -> Column:
    """DOUBLE from numeric text, NULL for anything that is not a plain number."""
    t = trimmed(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def parse_whole(c: str | Column) -> Column:
    """BIGINT from numeric text: '25.0' gives 25, a fraction such as '25.5' gives NULL."""
    d = parse_double(c)
    return F.when((d == F.floor(d)) & (F.abs(d) < _MAX_WHOLE), d.cast("bigint"))


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL so that averages and coalesces treat it as missing."""
    x = _col(c)
    return F.nanvl(x, F.lit(None).cast("double"))
