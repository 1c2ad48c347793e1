"""Exact running sums and row numbers per group without one task per group.

A window ``partitionBy(group).orderBy(x)`` sends every row of a group to one
task; with a skewed group (one model or class holding a third of the rows)
that task becomes the job. Here the order key is cut into ranges ("buckets")
first:

1. per group, the row count and approximate quantiles of the order key (tiny
   aggregate);
2. each row gets the bucket between two quantiles that its key falls into, so
   buckets hold about equally many rows however long the key's tails are; the
   number of buckets of a group is proportional to its size;
3. per (group, bucket), totals of the values (tiny aggregate), and a window
   over that small table gives each bucket the sum of all earlier buckets;
4. a window partitioned by (group, bucket) finishes the running sum, and the
   bucket offset is added.

Only the small tables of steps 1 and 3 are ever grouped by the group alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.functions.groups import join_group_values

BUCKET = "_bucket"


def join_on_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where a null key matches a null key.

    Group keys such as a missing broker form real groups, which a plain
    equality join would silently drop. ``<=>`` still plans as a hash or
    sort-merge join. With no keys, ``right`` must be a one-row table.
    """
    if not keys:
        return left.crossJoin(F.broadcast(right))
    renamed = right.select(
        *[F.col(k).alias(f"_rk_{k}") for k in keys], *[c for c in right.columns if c not in keys]
    )
    cond = [left[k].eqNullSafe(renamed[f"_rk_{k}"]) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_rk_{k}" for k in keys])


DEFAULT_ROWS_PER_BUCKET = 200_000
CUT_BITS = 8


def count_below(cuts: Column, x: Column, bits: int) -> Column:
    """How many of the fewer than 2 ** ``bits`` ascending numbers ``cuts`` are below ``x``."""
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(bits))])
    return F.aggregate(steps, F.lit(0), lambda at, step: at + F.when(F.get(cuts, at + step - 1) < x, step).otherwise(0))


def add_range_buckets(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    descending: bool = False,
) -> DataFrame:
    """Add ``_bucket``: ranges of ``order_col`` with about equally many rows within each group.

    Buckets are numbered so that ascending bucket follows the requested order.
    Rows with equal order keys always share a bucket. A group has at most
    2 ** ``CUT_BITS`` buckets.
    """
    n_cuts = (1 << CUT_BITS) - 1
    x = F.col(order_col).cast("double")
    stats = df.groupBy(*group_cols).agg(
        F.percentile_approx(x, [(i + 1) / (n_cuts + 1) for i in range(n_cuts)], 10 * n_cuts).alias("_cuts"),
        F.count(F.lit(1)).alias("_n"))
    nb = F.least(F.ceil(F.col("_n") / F.lit(rows_per_bucket)), F.lit(n_cuts + 1))
    # A group of one bucket needs no cuts.
    stats = stats.select(*group_cols, nb.alias("_nb"), F.when(nb > 1, F.col("_cuts")).alias("_cuts"))
    place = F.when(F.col("_nb") > 1, F.floor(count_below(F.col("_cuts"), x, CUT_BITS) * F.col("_nb") / (n_cuts + 1)))
    bucket = F.coalesce(place, F.lit(0)).cast("long")
    bucket = F.col("_nb") - 1 - bucket if descending else bucket
    return join_group_values(df, stats, group_cols, F.col(order_col)).withColumn(BUCKET, bucket.cast("long")).drop("_nb", "_cuts")


def running_sums(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    values: dict[str, Column],
    bucket_col: str = BUCKET,
    inclusive: bool = True,
) -> DataFrame:
    """Add running sums (named by ``values`` keys) in ``order`` within each group.

    ``df`` must carry ``bucket_col`` consistent with ``order`` (ascending bucket
    = ascending order). ``inclusive`` includes the current row.
    """
    keys = group_cols + [bucket_col]
    tmp = {name: f"_v_{name}" for name in values}
    df = df.withColumns({tmp[n]: v for n, v in values.items()})
    totals = df.groupBy(*keys).agg(*[F.sum(tmp[n]).alias(f"_t_{n}") for n in values])
    before = Window.partitionBy(*group_cols).orderBy(bucket_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, *[F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_o_{n}") for n in values]
    )
    end = 0 if inclusive else -1
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    out = join_on_keys(df, offsets, keys)
    out = out.withColumns(
        {n: F.col(f"_o_{n}") + F.coalesce(F.sum(tmp[n]).over(within), F.lit(0)) for n in values}
    )
    return out.drop(*tmp.values(), *[f"_o_{n}" for n in values])


def row_numbers(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    tie_cols: list[str],
    name: str = "rank",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    descending: bool = False,
    bucket_col: str | None = None,
) -> DataFrame:
    """Exact 1-based row number per group ordered by ``order_col`` then ``tie_cols``.

    ``bucket_col`` may name an existing column already consistent with the
    order (for example ``floor(u * k)`` of a uniform draw); otherwise range
    buckets are computed.
    """
    if bucket_col is None:
        df = add_range_buckets(df, group_cols, order_col, rows_per_bucket, descending)
        bucket_col = BUCKET
    first = F.col(order_col).desc() if descending else F.col(order_col).asc()
    order = [first] + [F.col(c).asc() for c in tie_cols]
    out = running_sums(df, group_cols, order, {name: F.lit(1)}, bucket_col=bucket_col)
    out = out.withColumn(name, F.col(name).cast("long"))
    return out.drop(BUCKET) if bucket_col == BUCKET else out
