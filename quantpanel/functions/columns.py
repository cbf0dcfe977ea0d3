"""Null-safe numeric, text and rounding expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Under ANSI mode plain casts and divisions raise on bad
input; the helpers here use the ``try_`` forms and map NaN and infinity to
NULL instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; other values, NULL included, pass through."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def finite_or_null(c: Column | str) -> Column:
    """Keep finite values; NaN, +-infinity and NULL give NULL."""
    c = _col(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(_INF)), c)


def parse_number(c: Column | str, default: float | None = None) -> Column:
    """Broker text to a double: trimmed, with empty, NaN or unreadable text
    giving ``default``."""
    value = finite_or_null(F.trim(_col(c)).try_cast("double"))
    return value if default is None else F.coalesce(value, F.lit(float(default)))


def round_half_even(c: Column | str, places: int = 2) -> Column:
    """Round the binary value half to even, as NumPy does: ``rint(x*10^p)/10^p``.

    Spark's ``round`` and ``bround`` round the decimal text instead, so
    1.015 would become 1.02 rather than 1.01.
    """
    scale = float(10 ** places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def sector_key(sector: Column | str) -> Column:
    """Sector name trimmed and lower-cased; NULL or empty becomes ``UNK``."""
    s = F.lower(F.trim(_col(sector)))
    return F.when(s.isNull() | (s == ""), F.lit("UNK")).otherwise(s)
