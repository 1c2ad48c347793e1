"""Exact quantiles from value counts and range-bucketed running sums.

``percentile`` keeps every distinct value of a group in one aggregation
buffer, and a global median would gather the whole column in one task. Here
values are first reduced to (group, value, count) with a map-side combine;
the running count then locates the rows at the wanted ranks, whatever the
group size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.functions.groups import join_group_values
from stratum.functions.ranking import DEFAULT_ROWS_PER_BUCKET, add_range_buckets, running_sums


def exact_quantiles(df: DataFrame, value: str, probs: dict[str, float], by: list[str] | None = None,
                    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Linear-interpolation quantiles (position p·(n-1)) of non-null ``value`` per group.

    Returns one row per group with ``n`` and a column per entry of ``probs``;
    without ``by`` always one row, of nulls if there is no value.
    """
    by = list(by or [])
    vc = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_c"))
    vc = running_sums(add_range_buckets(vc, by, value, rows_per_bucket), by, [F.col(value).asc()], {"_cum": F.col("_c")})
    sizes = vc.groupBy(*by).agg(F.sum("_c").alias("n"))
    targets = sizes.select(
        *by, "n",
        F.explode(F.array(*[
            F.struct(F.lit(name).alias("q"), F.lit(float(p)).alias("p"), F.lit(side).alias("side"))
            for name, p in probs.items() for side in ("lo", "hi")
        ])).alias("_t"))
    pos = F.col("_t.p") * (F.col("n") - 1)
    targets = targets.select(
        *by, "n", F.col("_t.q").alias("q"), F.col("_t.side").alias("side"), pos.alias("pos"),
        F.when(F.col("_t.side") == "lo", F.floor(pos)).otherwise(F.ceil(pos)).cast("long").alias("k"))
    hit = join_group_values(vc, targets, by, F.col(value), how="inner")
    hit = hit.where((F.col("_cum") - F.col("_c") <= F.col("k")) & (F.col("k") < F.col("_cum")))
    ends = hit.groupBy(*by, "n", "q", "pos").agg(
        F.max(F.when(F.col("side") == "lo", F.col(value))).cast("double").alias("_lo"),
        F.max(F.when(F.col("side") == "hi", F.col(value))).cast("double").alias("_hi"))
    frac = F.col("pos") - F.floor("pos")
    ends = ends.withColumn("_v", F.col("_lo") + frac * (F.col("_hi") - F.col("_lo")))
    return ends.groupBy(*by).agg(F.max("n").alias("n"),
                                 *[F.max(F.when(F.col("q") == name, F.col("_v"))).alias(name) for name in probs])
