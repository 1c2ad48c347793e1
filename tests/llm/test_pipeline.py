"""The stages of the corpus pipeline on small and odd tables."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_pack_what_is_left(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet").withColumn("kept", F.lit("x")).withColumn("row", F.lit(1))
    columns, n = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, data_root).checkpoint()
        assert docs.columns == columns and 0 < docs.count() <= n, name
        n = docs.count()
    assert docs.filter(F.col("text").rlike(r"[A-Za-z0-9]@[a-z0-9]+\.example")).count() == 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, data_root)
    assert packed.select("doc_id").exceptAll(docs.select("doc_id")).join(docs, "doc_id", "left_anti").count() == 0
    assert packed.filter("piece = 0").count() == n


def test_rows_are_judged_by_number_and_text(spark, data_root):
    """One number may stand for a good text, a bad one, and copies of either."""
    good = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").join(
        spark.read.parquet(f"{data_root}/sf0.001/labels.parquet").filter("quality = 1"), "doc_id", "left_semi").filter(
        "n_chars > 1500").orderBy("doc_id").limit(2).select("text").collect()
    rows = [(1, good[0][0]), (1, "too short"), (2, good[1][0]), (2, good[1][0]), (2, good[1][0]), (3, good[1][0] + " end"), (4, None)]
    docs = spark.createDataFrame([(i, t, "en", "s", None) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    stages = dict(corpus_pipeline.STAGES)
    kept = stages["quality rules"](spark, docs, data_root).checkpoint()
    assert sorted(tuple(r) for r in kept.select("doc_id", "text").collect()) == sorted((i, t) for i, t in rows if t and t != "too short")
    left = stages["near-duplicates"](spark, kept, data_root).collect()
    assert len(left) == 2 and {r["text"] for r in left} & {good[0][0]} and left[0]["text"][:99] != left[1]["text"][:99]


def test_empty_table(spark, data_root):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, data_root).count() == 0
