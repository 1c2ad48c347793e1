"""Cleaning and packing of a text corpus, stage by stage.

Each stage takes the documents that the one before it left, and what it decides
takes effect: rejected documents go, repeated passages and personal data leave
the texts. Every stage but the last returns the columns of its input. Between
stages the documents are written as Parquet and read again.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.near_duplicates import near_duplicate_groups
from stratum.llm.packing import packed_documents
from stratum.llm.personal_data import masked
from stratum.llm.quality import rated_documents
from stratum.llm.repeated_passages import without_repeated_passages
from stratum.sources.storage import saved


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a doc_id that also tells different texts under one number apart."""
    return docs.withColumn("doc_id", F.xxhash64("doc_id", "text"))


def _without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``docs`` without the rows whose key, as in ``_keyed``, is among ``keys``."""
    return docs.join(keys.select(F.col("doc_id").alias("_key")).distinct(), F.xxhash64("doc_id", "text") == F.col("_key"), "left_anti")


def _with_text(docs: DataFrame, edited: DataFrame, text: Column) -> DataFrame:
    """The rows of ``edited`` (a column ``row`` of the columns of ``docs``) with
    another text, and its length where the documents state one."""
    new = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return edited.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that pass the quality rules."""
    return _without(docs, rated_documents(_keyed(docs)).filter(~F.col("kept")))


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without passages seen before; one with nothing left goes."""
    edited = without_repeated_passages(docs)
    emptied = (F.col("n_removed") > 0) & (F.btrim("kept_text", F.lit(" \t\n\u000b\f\r")) == "")
    return _with_text(docs, edited.filter(~emptied | F.col("kept_text").isNull()), F.col("kept_text"))


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, and one of equal rows."""
    groups = near_duplicate_groups(_keyed(docs)).groupBy("doc_id").agg(F.bool_and("kept").alias("kept"), F.count("*").alias("n"))
    groups = saved(groups.filter("NOT kept OR n > 1"), "near-duplicate-keys")
    repeated = groups.filter("kept").select(F.col("doc_id").alias("_key"))
    key = F.xxhash64("doc_id", "text")
    once = (docs.join(repeated, key == F.col("_key"), "left_semi").groupBy(key.alias("_key"))
            .agg(F.min(F.struct(*docs.columns)).alias("row")).select("row.*"))
    return _without(docs, groups).union(once)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return _with_text(docs, masked(docs), F.col("masked_text"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents as token pieces in training sequences."""
    return packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-duplicates", near_dedup),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
