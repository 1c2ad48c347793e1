"""Joining a table of one row per group to the rows of the groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_group_values(rows: DataFrame, groups: DataFrame, keys: list[str], spread_by: Column,
                      spread: int = 32, how: str = "left") -> DataFrame:
    """``rows`` with the columns of ``groups``, which holds one row per value of
    ``keys`` (null counts as a value). Rows without a group get nulls, or go if ``how`` is
    ``inner``. Without keys, ``groups`` is one row for all.

    A small ``groups`` table is broadcast. A large one is joined by key and a
    part number from a hash of ``spread_by`` (any column that tells rows apart),
    so one dominant group is shared by ``spread`` tasks.
    """
    if not keys:
        return rows.crossJoin(F.broadcast(groups))
    parts = groups.select(*[F.col(k).alias(f"_group_{k}") for k in keys],
                          *[c for c in groups.columns if c not in keys],
                          F.explode(F.sequence(F.lit(0), F.lit(spread - 1))).alias("_group_part"))
    same = F.col("_row_part") == F.col("_group_part")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_group_{k}"))
    return (rows.withColumn("_row_part", F.pmod(F.xxhash64(spread_by), F.lit(spread)).cast("int"))
            .join(parts, same, how)
            .drop("_row_part", "_group_part", *[f"_group_{k}" for k in keys]))
