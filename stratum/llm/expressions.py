"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\u000b\f\r"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often and
    inside whatever lambda ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """The maximal runs without ASCII white space; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]"), "")


def has_word(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE)) != ""
