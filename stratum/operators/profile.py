"""Data profiling: class balance, histograms, box statistics, crosstabs,
correlations and column completeness.

These are the tables behind exploratory charts. Each is one or two
aggregates with a map-side combine; per-group statistics (a class's range or
quartiles) are small tables joined back, and bin spines are generated with
``sequence`` rather than joined from a cross product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.functions.groups import join_group_values
from stratum.functions.quantiles import exact_quantiles
from stratum.functions.ranking import join_on_keys
from stratum.functions.scalar import col_of


def class_balance(df: DataFrame, label: str | Column, by: list[str] | None = None) -> DataFrame:
    """Count and share of each non-null class (within each ``by`` group)."""
    by = list(by or [])
    counts = df.select(*by, col_of(label).alias("class")).where(F.col("class").isNotNull()).groupBy(
        *by, "class").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy(*by).agg(F.sum("n").alias("_total"))
    out = join_on_keys(counts, totals, by)
    return out.withColumn("share", F.col("n") / F.col("_total")).drop("_total")


def histogram(df: DataFrame, value: str | Column, bins: int, by: list[str] | None = None) -> DataFrame:
    """Equal-width histogram of non-null values, each group over its own range.

    Bin b covers [lo + b·w, lo + (b + 1)·w), the last also holding the maximum;
    a constant group spans ±0.5. Every bin is returned, empty ones with n 0.
    """
    by = list(by or [])
    vals = df.select(*by, col_of(value).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    rng = vals.groupBy(*by).agg(F.min("_x").alias("_lo0"), F.max("_x").alias("_hi0"))
    same = F.col("_lo0") == F.col("_hi0")
    rng = rng.select(*by, F.when(same, F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
                     F.when(same, F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"))
    rng = rng.withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
    j = join_group_values(vals, rng, by, F.col("_x"))
    b0 = F.floor((F.col("_x") - F.col("_lo")) / F.col("_w"))
    j = j.withColumn("_b0", b0)
    fixed = (F.when(F.col("_x") < F.col("_lo") + F.col("_b0") * F.col("_w"), F.col("_b0") - 1)
              .when(F.col("_x") >= F.col("_lo") + (F.col("_b0") + 1) * F.col("_w"), F.col("_b0") + 1)
              .otherwise(F.col("_b0")))
    j = j.withColumn("bin", F.least(F.greatest(fixed, F.lit(0)), F.lit(bins - 1)).cast("int"))
    counts = j.groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("n"))
    spine = rng.select(*by, "_lo", "_w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    spine = spine.select(*by, "bin", (F.col("_lo") + F.col("bin") * F.col("_w")).alias("lower"),
                         (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("upper"))
    out = join_on_keys(spine, counts, by + ["bin"], "left")
    return out.withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("long"))


def _whiskers(vals: DataFrame, quart: DataFrame, by: list[str]) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    quart = quart.withColumns({"_L": F.col("q1") - F.lit(1.5) * iqr, "_U": F.col("q3") + F.lit(1.5) * iqr})
    j = join_group_values(vals, quart.select(*by, "_L", "_U"), by, F.col("_v"))
    w = j.groupBy(*by).agg(
        F.min(F.when(F.col("_v") >= F.col("_L"), F.col("_v"))).alias("lower_whisker"),
        F.max(F.when(F.col("_v") <= F.col("_U"), F.col("_v"))).alias("upper_whisker"),
        F.sum(F.when((F.col("_v") < F.col("_L")) | (F.col("_v") > F.col("_U")), 1).otherwise(0)).cast("long")
        .alias("n_outliers"))
    return join_on_keys(quart.drop("_L", "_U"), w, by)


def box_stats(df: DataFrame, value: str | Column, by: list[str], approximate: bool = False,
              accuracy: int = 100_000) -> DataFrame:
    """Quartiles (linear interpolation at p·(n−1)), whiskers at the farthest
    values within 1.5 IQR, and the outlier count, per group.

    ``approximate`` takes the quartiles from ``percentile_approx`` (rank error
    at most n/accuracy) for very large tables; whiskers and outliers stay exact
    for the returned quartiles.
    """
    vals = df.select(*by, col_of(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    if approximate:
        q = vals.groupBy(*by).agg(F.count(F.lit(1)).alias("n"),
                                  F.percentile_approx("_v", [0.25, 0.5, 0.75], accuracy).alias("_q"))
        quart = q.select(*by, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                         F.col("_q")[2].alias("q3"))
    else:
        quart = exact_quantiles(vals, "_v", {"q1": 0.25, "median": 0.5, "q3": 0.75}, by)
    return _whiskers(vals, quart, by)


def pearson_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """(col_a, col_b, r) for every ordered pair, each over rows where both are
    non-null; a pair with a constant column gives null.

    One aggregate of the table gives the moments of all unordered pairs; its one
    row is then unfolded.
    """
    x = {c: F.col(c).cast("double") for c in cols}

    def moments(a: str, b: str) -> Column:
        both = x[a].isNotNull() & x[b].isNotNull()
        u, v = F.when(both, x[a]), F.when(both, x[b])
        return F.try_divide(F.covar_pop(u, v), F.stddev_pop(u) * F.stddev_pop(v))

    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    row = df.agg(*[moments(a, b).alias(f"r{k}") for k, (a, b) in enumerate(pairs)])
    place = {pair: f"r{k}" for k, pair in enumerate(pairs)}

    def bounded(r: Column) -> Column:
        return F.when(r > 1, F.lit(1.0)).when(r < -1, F.lit(-1.0)).otherwise(r)

    cells = [F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                      bounded(F.col(place.get((a, b)) or place[b, a])).alias("r")) for a in cols for b in cols]
    return row.select(F.inline(F.array(*cells)))


def completeness(df: DataFrame, nan_as_null: tuple[str, ...] = ()) -> DataFrame:
    """Per column in schema order: null count and exact distinct non-null count.

    Values are unpivoted into (column, typed value) rows in one pass, reduced to
    distinct pairs with a map-side combine, then counted per column.
    """
    fields = df.schema.fields
    cells = []
    for pos, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        if f.name in nan_as_null:
            c = F.when(~F.isnan(c), c)
        lv = dv = sv = F.lit(None)
        if isinstance(f.dataType, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
            lv = c.cast("long")
        elif isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            lv = F.unix_micros(c.cast("timestamp"))
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            dv = c.cast("double") + F.lit(0.0)
        else:
            sv = c.cast("string")
        cells.append(F.struct(F.lit(pos).alias("pos"), F.lit(f.name).alias("column_name"),
                              lv.cast("long").alias("lv"), dv.cast("double").alias("dv"),
                              sv.cast("string").alias("sv")))
    long_form = df.select(F.explode(F.array(*cells)).alias("c")).select("c.*")
    present = F.col("lv").isNotNull() | F.col("dv").isNotNull() | F.col("sv").isNotNull()
    per_value = long_form.groupBy("pos", "column_name", "lv", "dv", "sv").agg(F.count(F.lit(1)).alias("_c"))
    return per_value.groupBy("pos", "column_name").agg(
        F.sum(F.when(~present, F.col("_c")).otherwise(0)).cast("long").alias("n_null"),
        F.sum(F.when(present, 1).otherwise(0)).cast("long").alias("n_distinct"))
