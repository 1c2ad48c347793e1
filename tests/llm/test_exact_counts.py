"""Quality counts, personal data, line dedup and near-duplicates against plain versions."""

import collections
import hashlib
import re

import pytest
from pyspark.sql import functions as F

from stratum.llm.near_duplicates import near_duplicate_groups, similarity_sketches
from stratum.llm.personal_data import masked, personal_spans
from stratum.llm.quality import counted, rated_documents
from stratum.llm.repeated_passages import without_repeated_passages

SCHEMA = "doc_id long, text string, lang string, source string, key string"
ODD = [None, "", "   \n\t ", "one", "a b c d", "a b c a b c a b c", "x\n\nx\n \nx", "É Ñandú 日本 a b\x85c\x1cd", "#$% a|b <c>",
       "word " * 3000, "w" * 5000, "A b C d E f\ng", "a B c D e F\nG"]


def rows(spark, texts, **extra):
    return spark.createDataFrame([(i, t, extra.get("lang", "en"), "s", "k") for i, t in enumerate(texts)], SCHEMA)


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = collections.Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_quality_counts_match_plain_version(spark, data_root, folder):
    documents = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "text")
    documents = documents.union(rows(spark, ODD).select((F.col("doc_id") + 10**9).alias("doc_id"), "text"))
    got = counted(documents).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    expected = collections.Counter((r[0], *plain_counts(r[1])) for r in documents.collect())
    assert collections.Counter(map(tuple, got.collect())) == expected


def test_quality_limits_follow_the_data(spark):
    ordinary = [" ".join(f"w{i}x{k}" for k in range(80)) for i in range(60)]
    noisy = [" ".join(f"w{i}x{k}$$" for k in range(80)) for i in range(3)]
    kept = {r["doc_id"]: r["kept"] for r in rated_documents(rows(spark, ordinary + noisy)).collect()}
    assert all(kept[i] for i in range(60)) and not any(kept[i] for i in range(60, 63))
    assert rated_documents(rows(spark, [])).count() == 0
    assert rated_documents(rows(spark, ODD).withColumn("lang", F.lit(None).cast("string"))).count() == len(ODD)


def test_later_copies_of_three_lines_go(spark):
    texts = ["a\nb\n\nc\nd", "x\na\nb\n\nc\ny", "a\nb", "r\nr\nr\nr\nr\nr", "a\nb\n\nc\nd", None, ""]
    got = {r["row"]["doc_id"]: (r["kept_text"], r["n_removed"]) for r in without_repeated_passages(rows(spark, texts)).collect()}
    assert got == {0: (texts[0], 0), 1: ("x\ny", 4), 2: ("a\nb", 0), 3: ("r\nr\nr", 3), 4: ("", 5), 5: (None, 0), 6: ("", 0)}


def test_passages_inside_paragraphs_go(spark):
    shared = "The ferry left late. Nobody on the quay had seen it! Was the fog to blame?"
    texts = [f"First report. {shared} So it ended.", f"  Another day.\nMore news. {shared.replace(' ', '  ')} No answer.\nEnd",
             "It was J. R. R. Hill.", "Here is J. R. R. Moor."]
    got = {r["row"]["doc_id"]: r["kept_text"] for r in without_repeated_passages(rows(spark, texts)).collect()}
    assert got == {0: texts[0], 1: "  Another day.\nMore news. No answer.\nEnd", 2: texts[2], 3: texts[3]}


def test_first_copy_of_every_sentence_survives(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/odd/documents.parquet")

    def sentences(text):
        parts = F.explode(F.split(text, r"(?<=[.!?])\s+|\n"))
        return lambda df: df.select(parts.alias("part")).select(F.btrim("part").alias("part")).filter("part != ''").distinct()

    edited = without_repeated_passages(documents)
    assert edited.count() == documents.count()
    assert sentences("text")(documents).exceptAll(sentences("kept_text")(edited)).count() == 0


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def plain_groups(texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    first = {i: i for i in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 75 * len(sets[a] | sets[b]) and first[a] != first[b]:
                low, high = sorted((first[a], first[b]))
                first = {k: low if v == high else v for k, v in first.items()}
    return {i: (len(sets[i]), first[i]) for i in sets}


def test_groups_match_all_pairs(spark):
    base = [f"w{k}" for k in range(60)]
    chain = [" ".join(base[: 60 - i] + [f"z{i}{k}" for k in range(i)]) for i in range(14)]
    spread = [" ".join(base[:k] + [f"q{k}"] + base[k + 1 :]) for k in range(5, 55, 7)]
    texts = dict(enumerate(ODD + chain + spread + chain[:3] + [" ".join(f"v{i}{k}" for k in range(40)) for i in range(20)]))
    got = near_duplicate_groups(rows(spark, list(texts.values())))
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got.collect()} == plain_groups(texts)
    assert got.filter(F.col("kept") != (F.col("doc_id") == F.col("component_id"))).count() == 0
    assert near_duplicate_groups(rows(spark, [])).count() == 0


def test_groups_on_tables(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicate_groups(documents).collect()}
    assert got == plain_groups({r["doc_id"]: r["text"] for r in documents.collect()})


def test_sketch_agreement_estimates_similarity():
    import numpy as np

    values = np.random.default_rng(1).integers(0, 2**63, 900).astype(np.uint64)
    a, b, tiny = similarity_sketches([values[:800], values[100:], values[:1]])
    assert abs((a == b).mean() - 700 / 900) < 0.12
    assert (tiny != 2**64 - 1).all()


# Addresses and numbers below are made up for the test.
PRIVATE = ["mail a.b@x.example.org, 10.0.0.1 and 300.1.1.1", "+1 (826) 555-4081 190.137.223.204", "4111 1111 1111 1111",
           "a@b", "x@y.z@w.v", "+49 30 1234567 now", None, "", "1" * 6000 + ".1.1.1"]


def plain_spans(text):
    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    checks = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s, d: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         lambda s, d: all(len(p) < 1000 and int(p) <= 255 for p in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda s, d: 12 <= len(d) <= 19 and luhn(d)),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s, d: 9 <= len(d) <= 15)]
    found = [(m.start(), k, f"{kind}:{m.start()}:{m.end()}") for k, (kind, pattern, fits) in enumerate(checks)
             for m in re.finditer(pattern, text or "") if fits(m.group(), re.sub("[^0-9]", "", m.group()))]
    return ",".join(s for _, _, s in sorted(found))


def test_exact_personal_spans(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text")
    documents = documents.union(rows(spark, PRIVATE).select((F.col("doc_id") + 10**9).alias("doc_id"), "text"))
    got = {r["doc_id"]: r["base_sha256"] for r in personal_spans(documents).collect()}
    assert got == {r["doc_id"]: hashlib.sha256(plain_spans(r["text"]).encode()).hexdigest() for r in documents.collect()}


def test_masking_takes_every_span_out(spark):
    got = {r["row"]["doc_id"]: r["masked_text"] for r in masked(rows(spark, PRIVATE)).collect()}
    assert got[0] == "mail <email>, <ip> and 300.1.1.1"
    assert got[1] == "<phone> <ip>" and got[2] == "<card>"
    assert got[6] is None and got[7] == ""
