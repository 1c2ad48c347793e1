import pandas as pd
import pytest
from pyspark.sql import functions as F

from stratum.functions.quantiles import exact_quantiles
from stratum.functions.ranking import add_range_buckets, row_numbers, running_sums


@pytest.fixture()
def skewed(spark):
    # One hot group holding most rows, a null group, and a constant-key group.
    return spark.range(3000).select(
        F.when(F.col("id") % 10 < 7, F.lit("hot")).when(F.col("id") % 10 == 7, F.lit(None))
        .otherwise(F.lit("cold")).alias("g"),
        ((F.col("id") * 7919) % 500).cast("double").alias("x"), F.col("id"))


def test_row_numbers_match_pandas_with_many_buckets(skewed):
    got = row_numbers(skewed, ["g"], "x", ["id"], rows_per_bucket=37).toPandas()
    pdf = skewed.toPandas()
    pdf["want"] = pdf.sort_values(["x", "id"]).groupby("g", dropna=False).cumcount() + 1
    m = got.merge(pdf[["id", "want"]], on="id")
    assert len(m) == 3000 and (m["rank"] == m["want"]).all()


def test_descending_running_sum(skewed):
    b = add_range_buckets(skewed, ["g"], "x", rows_per_bucket=50, descending=True)
    got = running_sums(b, ["g"], [F.col("x").desc(), F.col("id").asc()], {"s": F.col("x")}).toPandas()
    pdf = skewed.toPandas().sort_values(["x", "id"], ascending=[False, True])
    pdf["want"] = pdf.groupby("g", dropna=False)["x"].cumsum()
    m = got.merge(pdf[["id", "want"]], on="id")
    assert (abs(m["s"] - m["want"]) < 1e-9).all()


@pytest.mark.parametrize("rows_per_bucket", [5, 200_000])
def test_exact_quantiles_match_numpy(skewed, rows_per_bucket):
    qs = exact_quantiles(skewed, "x", {"q1": .25, "med": .5, "q3": .75}, ["g"], rows_per_bucket=rows_per_bucket)
    got = {r["g"]: r for r in qs.collect()}
    pdf = skewed.toPandas()
    for g, part in pdf.groupby("g", dropna=False):
        key = None if pd.isna(g) else g
        for name, p in (("q1", .25), ("med", .5), ("q3", .75)):
            assert got[key][name] == pytest.approx(part["x"].quantile(p, interpolation="linear"))


def test_one_extreme_value_leaves_the_buckets_even(spark):
    df = spark.range(2000).select(F.lit("a").alias("g"), F.when(F.col("id") == 0, 1e12).otherwise(F.col("id")).alias("x"))
    sizes = [r["count"] for r in add_range_buckets(df, ["g"], "x", rows_per_bucket=200).groupBy("_bucket").count().collect()]
    assert len(sizes) == 10 and max(sizes) < 300


def test_quantiles_of_no_values(spark):
    nothing = spark.range(5).select(F.lit(None).cast("long").alias("x"))
    assert exact_quantiles(nothing, "x", {"median": 0.5}).collect() == [(None, None)]
