"""Null-safe scalar helpers used across the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clamp(c: str | Column, lo=None, hi=None, truncate: bool = False) -> Column:
    """One- or two-sided clamp that keeps null as null.

    ``least``/``greatest`` skip nulls and would turn a null into a bound, so the
    clamp is written as a ``when`` ladder. ``truncate`` cuts toward zero.
    """
    c = col_of(c)
    out = F.when(c.isNull(), F.lit(None))
    if lo is not None:
        out = out.when(c < F.lit(lo), F.lit(lo))
    if hi is not None:
        out = out.when(c > F.lit(hi), F.lit(hi))
    out = out.otherwise(c)
    return out.cast("long") if truncate else out


def ratio(num: str | Column, den: str | Column) -> Column:
    """Real division in double; a null operand or a zero divisor gives null."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))


def strip_text(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def fold_category(c: str | Column) -> Column:
    """Canonical lookup form of a category: trimmed, lower-cased, ’ read as '."""
    return F.lower(F.replace(strip_text(c), F.lit("’"), F.lit("'")))


def safe_share(num: Column, den: Column) -> Column:
    """num / den in double, 0 when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))
