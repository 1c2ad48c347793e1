"""Exact stratified splits and reproducible samples.

``randomSplit`` and ``sampleBy`` give approximately sized, partition-dependent
results. Here every row gets a keyed uniform draw, class quotas are computed
exactly (largest-remainder shares of ceil(t·n)), and each class's rows are
ranked by their draw with range-bucketed row numbers, so the split is exact,
uniformly random given the seed, identical under any partitioning, and a
dominant class is ranked by many tasks at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratum.functions.groups import join_group_values
from stratum.functions.random import keyed_uniform
from stratum.functions.ranking import running_sums
from stratum.sources.storage import saved, shared_dir

ROWS_PER_BUCKET = 200_000


def class_counts(df: DataFrame, label: str) -> dict:
    """Row count per class, one row of the driver's memory for each."""
    return {r[label]: int(r["count"]) for r in df.groupBy(label).count().collect()}


def class_quotas(df: DataFrame, label: str, share: float) -> DataFrame:
    """``label``, the class's row count ``_n`` and its exact quota ``_quota``.

    T = ceil(share·n) rows in all; floor(T·n_c/n) for each class, then one more to
    the largest fractional parts, ties to the lower class value. The windows run
    over one row per class.
    """
    every = Window.partitionBy()
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n")).withColumn("_all", F.sum("_n").over(every))
    total = F.ceil(F.round(F.lit(share) * F.col("_all"), 9)).cast("decimal(19,0)")
    counts = counts.withColumn("_part", total * F.col("_n").cast("decimal(19,0)")).withColumn("_total", total)
    counts = counts.withColumns({"_base": F.expr("_part div _all"), "_rest": F.expr("_part % _all")})
    place = F.row_number().over(Window.orderBy(F.desc("_rest"), label))
    more = (place <= F.col("_total") - F.sum("_base").over(every)).cast("long")
    return counts.select(label, "_n", (F.col("_base") + more).alias("_quota"))


def stratified_flag(df: DataFrame, label: str, key: str, share: float, seed: int, tag: str) -> DataFrame:
    """Adds boolean ``_picked``: exactly the class quotas of ``share``, uniformly at
    random: the rows that come first in their class by a keyed draw (ties by key)."""
    quotas = saved(class_quotas(df, label, share), "class-quotas")
    rows = join_group_values(df.withColumn("_u", keyed_uniform(seed, tag, key)), quotas, [label], F.col(key), how="inner")
    rows = rows.withColumn("_ub", F.floor(F.col("_u") * F.ceil(F.col("_n") / ROWS_PER_BUCKET)).cast("long"))
    ranked = running_sums(rows, [label], [F.col("_u").asc(), F.col(key).asc()], {"_rank": F.lit(1)}, bucket_col="_ub")
    return ranked.withColumn("_picked", F.col("_rank") <= F.col("_quota")).drop("_u", "_ub", "_n", "_quota", "_rank")


def stratified_split(df: DataFrame, label: str, key: str, test: float = 0.2, seed: int = 42) -> DataFrame:
    """Adds ``split`` = 'test' or 'train' with exact stratified test quotas."""
    flagged = stratified_flag(df, label, key, test, seed, "test")
    return flagged.withColumn("split", F.when(F.col("_picked"), "test").otherwise("train")).drop("_picked")


def three_way_split(df: DataFrame, label: str, key: str, test: float, validation: float, seed: int = 42,
                    checkpoint: bool = True) -> DataFrame:
    """Stratified test share, then a stratified validation share of the rest.

    The first stage is materialised (``checkpoint`` to the shared folder) so the
    second stage's class counts and ranks read a stable input.
    """
    first = stratified_flag(df, label, key, test, seed, "test")
    if checkpoint:
        shared_dir(df.sparkSession)
        first = first.checkpoint()
    rest = first.where(~F.col("_picked")).drop("_picked")
    chosen = first.where(F.col("_picked")).drop("_picked").withColumn("split", F.lit("test"))
    second = stratified_flag(rest, label, key, validation, seed, "validation")
    second = second.withColumn("split", F.when(F.col("_picked"), "validation").otherwise("train")).drop("_picked")
    return chosen.unionByName(second)


def grouped_three_way_split(df: DataFrame, group: str, label: str, test: float, validation: float,
                            seed: int = 42) -> DataFrame:
    """Three-way split decided once per ``group`` (all copies of a sample together)."""
    groups = df.select(group, label).dropDuplicates([group])
    decided = three_way_split(groups, label, group, test, validation, seed)
    return df.join(decided.select(group, "split"), group)


def stratified_folds(df: DataFrame, label: str, key: str, folds: int, seed: int = 42) -> DataFrame:
    """Adds ``fold``, 1 to ``folds``, at random. Fold sizes differ by at most one, in
    every class and over all rows: classes are dealt one after the other, each row to
    the next fold."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))  # one row per class, over which the window runs
    counts = counts.withColumn("_before", F.sum("_n").over(Window.orderBy(label)) - F.col("_n"))
    rows = join_group_values(df.withColumn("_u", keyed_uniform(seed, "fold", key)), counts, [label], F.col(key))
    rows = rows.withColumn("_ub", F.floor(F.col("_u") * F.ceil(F.col("_n") / ROWS_PER_BUCKET)).cast("long"))
    ranked = running_sums(rows, [label], [F.col("_u").asc(), F.col(key).asc()], {"_rank": F.lit(1)}, bucket_col="_ub")
    fold = (F.pmod(F.col("_before") + F.col("_rank") - 1, F.lit(folds)) + 1).cast("int")
    return ranked.withColumn("fold", fold).drop("_u", "_ub", "_n", "_before", "_rank")


def sample_n(df: DataFrame, n: int, seed: int, key: str, tag: str = "sample") -> DataFrame:
    """Exactly ``n`` rows (all if fewer) uniformly without replacement.

    Ordering by a keyed draw and taking ``n`` plans as a per-partition top-n
    followed by one small merge.
    """
    return df.withColumn("_u", keyed_uniform(seed, tag, key)).orderBy("_u", key).limit(n).drop("_u")


def first_per_class(df: DataFrame, label: str, key: str, n: int) -> DataFrame:
    """The ``n`` rows of each class with the lowest key, with rank 1..n.

    A ``row_number() <= n`` filter lets Spark keep only the first n rows per
    class inside each map task before the shuffle, so a large class sends
    at most n rows per task.
    """
    w = Window.partitionBy(label).orderBy(key)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
