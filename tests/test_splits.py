import math

import pytest
from pyspark.sql import functions as F

from stratum.operators import sampling as SA
from stratum.plans import splits as sp
from tests.sqlcheck import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stratified_split_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(sp.stratified_split(spark, data_dir), data_dir, sp.STRATIFIED_SPLIT_SQL, ["application_id"])


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_three_way_split_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(sp.three_way_split(spark, data_dir), data_dir, sp.THREE_WAY_SPLIT_SQL, ["clip_id"])


def test_quotas_largest_remainder(spark):
    def quotas(counts, share):
        rows = spark.createDataFrame([(c,) for c, n in counts.items() for _ in range(n)], "label int")
        return {r["label"]: r["_quota"] for r in SA.class_quotas(rows, "label", share).collect()}

    assert quotas({0: 5, 1: 5}, 0.2) == {0: 1, 1: 1}
    assert quotas({0: 3, 1: 2, 2: 1}, 0.5) == {0: 2, 1: 1, 2: 0}


def test_three_way_split_sizes(spark):
    for n, (test, val), want in [(960, (0.20, 0.15), (652, 116, 192)), (7188, (0.15, 0.12), (5375, 734, 1079))]:
        df = spark.range(n).withColumn("label", (F.col("id") % 8).cast("int"))
        out = SA.three_way_split(df, "label", "id", test, val, seed=3)
        got = {r["split"]: r["count"] for r in out.groupBy("split").count().collect()}
        assert (got["train"], got["validation"], got["test"]) == want


def test_split_is_exact_and_partition_free(spark):
    df = spark.range(1000).withColumn("label", F.when(F.col("id") % 10 == 0, 1).otherwise(0))
    a = SA.stratified_split(df, "label", "id", 0.25, seed=9)
    b = SA.stratified_split(df.repartition(13), "label", "id", 0.25, seed=9)
    assert sorted(a.collect()) == sorted(b.collect())
    counts = {(r["label"], r["split"]): r["count"] for r in a.groupBy("label", "split").count().collect()}
    assert counts[(1, "test")] + counts[(0, "test")] == 250
    assert counts[(1, "test")] == 25


def test_grouped_split_keeps_copies_together(spark, sf001):
    out = sp.grouped_three_way_split(spark, sf001)
    per_image = out.groupBy("image_id").agg(F.count_distinct("split").alias("k"), F.count("*").alias("n"))
    assert per_image.where((F.col("k") != 1) | (F.col("n") != 4)).count() == 0
    images = out.select("image_id", "label", "split").distinct()
    n = images.count()
    test = images.where(F.col("split") == "test").count()
    assert test == math.ceil(0.15 * n)
    assert images.where(F.col("split") == "validation").count() == math.ceil(0.12 * (n - test))


def test_sample_n_is_exact_and_reproducible(spark, sf001):
    a = sp.sample_n_rows(spark, sf001).collect()
    b = sp.sample_n_rows(spark, sf001).collect()
    assert len(a) == 16 and len({r["image_id"] for r in a}) == 16
    assert sorted(a) == sorted(b)


def test_sample_n_is_uniform(spark):
    df = spark.range(20)
    hits = [0] * 20
    for seed in range(200):
        for r in SA.sample_n(df, 5, seed, "id").collect():
            hits[r["id"]] += 1
    assert min(hits) > 20 and max(hits) < 80


def test_exemplars_and_errors(spark, sf001):
    ex = sp.class_exemplars(spark, sf001).collect()
    assert {r["rank"] for r in ex} == {1, 2}
    mis = sp.misclassified_rows(spark, sf001).orderBy("rank").collect()
    assert len(mis) <= 20 and all(r["label"] != r["predicted"] for r in mis)
    assert [r["image_id"] for r in mis] == sorted(r["image_id"] for r in mis)
    spot = sp.spot_check(spark, sf001).collect()
    assert len(spot) == 16


def test_grouped_split_sizes_of_1797_images(spark):
    images = spark.range(1797).withColumn("label", (F.col("id") % 10).cast("int")).withColumnRenamed("id", "image_id")
    rows = images.withColumn("variant", F.explode(F.sequence(F.lit(0), F.lit(3))))
    out = SA.grouped_three_way_split(rows, "image_id", "label", 0.15, 0.12, seed=11)
    got = {r["split"]: r["count"] for r in out.groupBy("split").count().collect()}
    assert (got["train"], got["validation"], got["test"]) == (5372, 736, 1080)


def test_split_is_identical_with_many_rank_buckets(spark, monkeypatch):
    df = spark.range(2000).withColumn("label", (F.col("id") % 3).cast("int"))
    one = sorted(SA.stratified_split(df, "label", "id", 0.3, seed=2).collect())
    monkeypatch.setattr(SA, "ROWS_PER_BUCKET", 7)
    many = sorted(SA.stratified_split(df, "label", "id", 0.3, seed=2).collect())
    assert one == many
