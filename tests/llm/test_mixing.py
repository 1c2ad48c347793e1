from collections import Counter
from math import comb

import pytest
from pyspark.sql import functions as F

from stratum.llm import mixing


def shared_out(sizes, weights, share, most):
    """Targets by sharing the excess again and again."""
    target, free = {}, set(sizes)
    while free:
        left = share * sum(sizes.values()) - sum(target.values())
        heavy = sum(weights[s] for s in free)
        full = {s for s in free if weights[s] * left / heavy >= most * sizes[s]}
        if not full:
            return target | {s: weights[s] * left / heavy for s in free}
        target |= {s: most * sizes[s] for s in full}
        free -= full
    return target


@pytest.mark.parametrize("sizes", [[10, 1000, 50, 7, 300, 20], [5, 5, 5], [100], [0, 40, 1], [1, 10_000, 3, 9_000]])
def test_targets_equal_repeated_sharing(spark, sizes):
    rows = [(f"s{i}", n, (3, 1, 2)[i % 3]) for i, n in enumerate(sizes)]
    got = mixing.targets(spark.createDataFrame(rows, "source string, source_size long, weight int"), 1.5, 2)
    want = shared_out({s: n for s, n, _ in rows}, {s: w for s, _, w in rows}, 1.5, 2)
    assert {r["source"]: r["target"] for r in got.collect()} == pytest.approx(want)


@pytest.mark.parametrize("marked,whole,drawn", [(5, 12, 6), (1, 2, 1), (30, 40, 25), (0, 9, 4), (7, 7, 3)])
def test_draws_follow_the_hypergeometric_distribution(spark, marked, whole, drawn):
    n = 4000
    draws = spark.range(n).select(mixing.hypergeometric(
        *[F.lit(x).cast("long") for x in (marked, whole, drawn)], (F.col("id") + 0.5) / n).alias("x"))
    found = Counter(r["x"] for r in draws.collect())
    for x in range(drawn + 1):
        assert abs(found[x] / n - comb(marked, x) * comb(whole - marked, drawn - x) / comb(whole, drawn)) < 1.5 / n


def test_every_block_goes_to_one_shard_and_shards_are_equal(spark):
    sources = spark.createDataFrame([(1, 1000), (2, 37), (3, 0), (4, 291)], "number long, blocks long")
    dealt = [tuple(r) for r in mixing.dealt_blocks(sources, 4, 1).select("number", "block", "shard").collect()]
    assert sorted((n, b) for n, b, _ in dealt) == [(n, b) for n, k in ((1, 1000), (2, 37), (4, 291)) for b in range(k)]
    assert set(Counter(s for *_, s in dealt).values()) == {1328 // 16}
    assert len({s for n, _, s in dealt if n == 2}) > 8


def test_mix_of_odd_rows(spark):
    rows = [(i, "hot" if i % 3 else None, i % 7, "x") for i in range(600)] + [(7, "hot", 5, "x")] * 40
    rows += [(1000, "none", 30, "x"), (1001, "hot", None, "x"), (1002, "hot", 900, None)]
    rows = spark.createDataFrame(rows, "doc_id long, source string, size long, target_name string")
    weights = spark.createDataFrame([("hot", 2), (None, 1), ("unused", 5)], "source string, weight int")
    mix = mixing.mixed(rows.repartition(5), weights, 1.5, 2, block=16, shard=256).toPandas()
    again = mixing.mixed(rows.repartition(3), weights, 1.5, 2, block=16, shard=256).toPandas()
    order = ["doc_id", "size", "place", "shard"]
    assert mix.sort_values(order).reset_index(drop=True).equals(again.sort_values(order).reset_index(drop=True))
    assert mix["shard"].nunique() >= 8 and set(mix["doc_id"]) == {*range(600), 1000, 1001, 1002}
    taken = mix[mix["shard"].notna()]
    for _, part in taken.groupby("source", dropna=False):
        assert abs(part["size"].sum() - part["target"].iloc[0]) <= 450
    assert taken["doc_id"].value_counts().drop(7).max() <= 2 and "none" not in set(taken["source"])


def test_document_mix_takes_words_near_the_targets(spark, tmp_path):
    texts = ["a b  c\n d", "", None, " \t"] + ["on " * (i % 9 + 1) for i in range(300)]
    documents = spark.createDataFrame([(i, t, None if i % 5 == 0 else f"s{i % 5}") for i, t in enumerate(texts)],
                                      "doc_id long, text string, source string")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    mix = mixing.document_mix(spark, str(tmp_path)).toPandas().set_index("doc_id")
    assert list(mix["size"].sort_index()) == [len((t or "").split()) for t in texts]
    assert (mix["taken"] <= 2 * mix["size"]).all()
    assert abs(mix["taken"].sum() - 1.5 * mix["size"].sum()) < 25
    documents.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert mixing.document_mix(spark, f"{tmp_path}/none").count() == 0
