"""Removal of passages that repeat across a corpus.

Texts are cut into sentences, at line ends and after closing marks, so a passage
is found wherever in a paragraph it begins. Every three consecutive sentences of
a document form a window; windows overlap. Of the windows with equal sentences,
the first in the order of doc_id and position stays, and the sentences of all
later ones go. White space does not tell sentences apart. Only sentences with a
word count; blank lines go with the passage around them. Shared passages of fewer
than three whole sentences stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.expressions import WHITE_SPACE, has_word, let
from stratum.sources.storage import saved

# A mark ends a sentence only after five characters without another one, so initials in a row ("J. R. R.")
# do not count as sentences. Marks of scripts without spaces need none behind them.
SENTENCE_END = "(?=[ \\t])(?<=[^.!?]{5}[.!?][\"'”’»)\\]]{0,2})|(?<=[。！？])(?=[^。！？」』”’）])"


def _sentences(text: Column) -> Column:
    """The sentences of ``text`` in order: number of the line, place in it, and
    the text with the white space before it."""
    return F.flatten(F.transform(F.split(text, "\n"), lambda line, n: F.transform(
        F.split(line, SENTENCE_END), lambda part, i: F.struct(n.alias("line"), i.alias("place"), part.alias("text")))))


def _windows(documents: DataFrame) -> DataFrame:
    """One row per window: its first and last sentence number, and 128 bits of hash."""
    even = F.transform(_sentences(F.col("text")), lambda s: F.btrim(
        F.regexp_replace(s["text"], "[\\x09-\\x0D\\x20]+", " "), F.lit(" ")))
    marked = F.filter(F.transform(even, lambda s, i: F.struct(
        i.alias("at"), F.when(s != "", F.xxhash64(s)).alias("a"), F.xxhash64(F.lit(1), s).alias("b"))),
        lambda m: m["a"].isNotNull())
    windows = let(marked, lambda m: F.when(F.size(m) >= 3, F.transform(
        F.sequence(F.lit(0), F.size(m) - 3), lambda i: F.struct(
            F.get(m, i)["at"].alias("begin"), F.get(m, i + 2)["at"].alias("end"),
            F.xxhash64(*[F.get(m, i + k)["a"] for k in range(3)]).alias("a"),
            F.xxhash64(*[F.get(m, i + k)["b"] for k in range(3)]).alias("b")))))
    return documents.select("doc_id", F.xxhash64("text").alias("content"), F.explode(windows).alias("w")).select(
        "doc_id", "content", "w.*")


def repeated_sentences(documents: DataFrame) -> DataFrame:
    """For each document that loses sentences: doc_id, content (a hash of its text)
    and the removed sentence numbers, from 0."""
    windows = saved(_windows(documents), "sentence-windows")
    first = (windows.groupBy("a", "b")
             .agg(F.min(F.struct("doc_id", "content", "begin", "end")).alias("first"), F.count("*").alias("n"))
             .filter("n > 1").drop("n"))
    own = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("content") == F.col("first.content"))
    later = (windows.join(first, ["a", "b"])
             .filter(~(own & (F.col("begin") == F.col("first.begin"))))
             # a window that overlaps its own first occurrence leaves that one whole
             .withColumn("begin", F.when(own, F.greatest("begin", F.col("first.end") + 1)).otherwise(F.col("begin"))))
    return (later.groupBy("doc_id", "content").agg(F.collect_set(F.struct("begin", "end")).alias("covered"))
            .select("doc_id", "content", F.array_distinct(F.flatten(F.transform(
                "covered", lambda c: F.sequence(c["begin"], c["end"])))).alias("removed")))


def _joined(sentences: Column) -> Column:
    """The text of ``sentences``, each line of the original on a line of its own."""
    def with_break(s: Column, i: Column) -> Column:
        opens = (i == 0) | (F.get(sentences, i - 1)["line"] != s["line"])
        text = F.when(opens & (s["place"] > 0), F.ltrim(s["text"], F.lit(WHITE_SPACE))).otherwise(s["text"])
        return F.concat(F.when(opens & (i > 0), "\n").otherwise(""), text)

    return F.array_join(F.transform(sentences, with_break), "")


def without_repeated_passages(documents: DataFrame) -> DataFrame:
    """``documents`` (doc_id, text and any other columns) with the repeated
    sentences taken out of ``text``, as a column ``row`` of the input's columns
    beside ``kept_text`` and ``n_removed`` (sentences and blank lines).

    Every input row returns. A null text stays null; an empty one stays empty. A
    text whose sentences all repeat becomes empty. Rows that repeat both doc_id and
    text count as one document, so all of them keep a first occurrence.
    """
    removed = repeated_sentences(documents.select("doc_id", "text"))
    rows = documents.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("content"))
    same = rows["doc_id"].eqNullSafe(removed["doc_id"]) & (rows["content"] == removed["content"])
    kept = let(_sentences(F.col("row.text")), lambda all_: let(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(all_) - 1), F.col("removed")), lambda i: F.get(all_, i)), _joined))
    return rows.join(removed, same, "left").select(
        "row", F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(kept).alias("kept_text"),
        F.coalesce(F.array_size("removed"), F.lit(0)).alias("n_removed"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without repeated passages, and how many sentences went."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return without_repeated_passages(documents).select("row.doc_id", F.col("n_removed").cast("long").alias("n_removed"),
                                                       F.col("kept_text").alias("text"))
