"""Quality rules whose thresholds follow the corpus.

Two fixed rules reject very short texts and texts that mostly repeat themselves.
Every other limit is drawn from the data: quantile sketches of a few signals are
built for each language and source and merged upwards, and a document is
rejected when a signal lies far outside the usual range of its group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.groups import join_group_values
from stratum.llm.expressions import has_word, let, words
from stratum.sources.storage import saved

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
POSITION_BITS = 26  # of a 64-bit number; the rest holds a window's hash
FENCE = 3.0  # times the spread between the quartiles, beyond the outer quartile
PRIOR_ROWS = 500  # weight of the wider group's limits against a group's own


def counted(documents: DataFrame) -> DataFrame:
    """``documents`` with ``text`` replaced by the counts the rules rest on; a
    null text counts as empty.

    Repeated three-word windows are found by sorting their hashes, each packed
    into one number with its position, and comparing the words of neighbours.
    """
    rest = [c for c in documents.columns if c != "text"]
    position = (1 << POSITION_BITS) - 1
    lines = F.filter(F.split("text", "\n"), has_word)
    tokens = documents.select(
        *rest, words(F.col("text")).alias("words"),
        F.coalesce(F.size(F.split("text", f"[{SYMBOLS}]")) - 1, F.lit(0)).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.struct(F.array_size(x).alias("all"), F.array_size(F.array_distinct(x)).alias("different"))
            ).alias("lines"))
    hashes = F.transform(F.sequence(F.lit(0), F.size("words") - 3), lambda i: F.xxhash64(
        *[F.get("words", i + k) for k in range(3)]).bitwiseAND(~position).bitwiseOR(i.cast("long")))
    ordered = tokens.withColumn("windows", F.when(F.size("words") >= 3, F.sort_array(hashes)))

    def equal(a: Column, b: Column) -> Column:
        at_a, at_b = (x.bitwiseAND(position).cast("int") for x in (a, b))
        return reduce(lambda x, y: x & y, [F.get("words", at_a + k) == F.get("words", at_b + k) for k in range(3)],
                      F.shiftright(a, POSITION_BITS) == F.shiftright(b, POSITION_BITS))

    repeated = F.filter("windows", lambda x, i: equal(x, F.get("windows", i + 1)) | equal(x, F.get("windows", i - 1)))
    starts = F.array_sort(F.transform(repeated, lambda x: x.bitwiseAND(position)))
    covered = let(starts, lambda s: F.aggregate(
        F.transform(s, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(s, i + 1) - x, F.lit(3)))),
        F.lit(0).cast("long"), lambda total, x: total + x))
    return ordered.select(
        *rest, F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols",
        F.coalesce(F.col("lines.all") - F.col("lines.different"), F.lit(0)).cast("long").alias("n_dup_lines"),
        F.coalesce("lines.all", F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def _share(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(part, whole), F.lit(0.0))


# Signals, and the least spread each is granted, so that a group of near-equal texts rejects no ordinary one.
SIGNALS = {"symbol_share": (("n_symbols", "word_chars"), 0.02), "duplicate_line_share": (("n_dup_lines", "n_lines"), 0.15),
           "repeat_share": (("n_repeat_words", "n_words"), 0.12), "word_length": (("word_chars", "n_words"), 1.0)}


def _base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _limits(sketched: DataFrame, keys: list[str]) -> DataFrame:
    """Lowest and highest usual value of each signal, from the groups' sketches."""
    limits = []
    for name, (_, least) in SIGNALS.items():
        low, high = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.25, 0.75))
        reach = FENCE * F.greatest(high - low, F.lit(least))
        limits += [(low - reach).alias(f"{name}_low"), (high + reach).alias(f"{name}_high")]
    return sketched.select(*keys, "n", *limits)


def adaptive_limits(counts: DataFrame) -> DataFrame:
    """Limits for each (lang, source) of ``counts``. The limits of a language, and
    of the corpus, weigh in as ``PRIOR_ROWS`` documents."""
    by_source = saved(counts.filter(~_base_failed()).groupBy("lang", "source").agg(
        F.count("*").alias("n"),
        *[F.kll_sketch_agg_double(_share(*shares)).alias(name) for name, (shares, _) in SIGNALS.items()]),
        "quality-sketches")

    def merged(keys: list[str]) -> DataFrame:
        return _limits(by_source.groupBy(*keys or [F.lit("all")]).agg(  # no rows give no group
            F.sum("n").alias("n"), *[F.kll_merge_agg_double(name).alias(name) for name in SIGNALS]), keys)

    names = [f"{name}_{side}" for name in SIGNALS for side in ("low", "high")]

    def blended(own: DataFrame, wider: DataFrame, keys: list[str]) -> DataFrame:
        wider = wider.select(*keys, *[F.col(c).alias(f"wider_{c}") for c in names])
        both = join_group_values(own, wider, keys, F.col("n")) if keys else own.crossJoin(wider)  # of one row
        return both.select(*[c for c in own.columns if c not in names], *[
            ((F.col("n") * F.col(c) + PRIOR_ROWS * F.col(f"wider_{c}")) / (F.col("n") + PRIOR_ROWS)).alias(c)
            for c in names])

    languages = blended(merged(["lang"]), merged([]), [])
    return saved(blended(_limits(by_source, ["lang", "source"]), languages, ["lang"]).drop("n"), "quality-limits")


def rated_documents(documents: DataFrame) -> DataFrame:
    """The counts, ``base_failed`` and ``kept`` for each row of ``documents``
    (doc_id, text, lang, source; further columns are ignored).

    A null text counts as empty and is rejected as too short; a null language or
    source is a group of its own. Repeated rows get the same verdict. The
    sketches are approximate beyond a few hundred rows a group, so a text right
    at a limit may be judged differently in another run.
    """
    counts = saved(counted(documents.select("doc_id", "text", "lang", "source")), "text-counts")
    judged = join_group_values(counts, adaptive_limits(counts), ["lang", "source"], F.col("doc_id"))
    usual = reduce(lambda a, b: a & b, [
        F.coalesce(_share(*shares).between(F.col(f"{name}_low"), F.col(f"{name}_high")), F.lit(True))
        for name, (shares, _) in SIGNALS.items()])
    return judged.select(*counts.columns, _base_failed().alias("base_failed"), (~_base_failed() & usual).alias("kept"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    return rated_documents(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
