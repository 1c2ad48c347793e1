"""Language, vector search, URL verdicts and page texts."""

import html
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from stratum.llm.language import Field, features, predicted_languages
from stratum.llm.nearest_vectors import nearest_vectors
from stratum.llm.url_templates import RULES, path_estimates, url_verdicts


def test_marginals_match_all_label_sequences():
    rng = np.random.default_rng(3)
    field = Field(["a", "b", "c"], rng.normal(size=(1 << 17, 3)), rng.normal(size=(3, 3)))
    found = features(["one Two three", "", "four", "five six"])
    assert found.line.tolist() == [0, 0, 0, 2, 3, 3]
    got, scores = field.marginals(found), field.word_scores(found)
    expected = np.zeros((3, 3))
    for path in np.ndindex(3, 3, 3):
        weight = np.exp(sum(scores[t, k] for t, k in enumerate(path)) + field.transitions[path[0], path[1]]
                        + field.transitions[path[1], path[2]])
        expected[np.arange(3), path] += weight
    assert np.allclose(got[:3], expected / expected.sum(axis=1, keepdims=True))


def test_held_out_languages(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    odd = spark.createDataFrame([(10**9, None, "en"), (10**9 + 1, "12 $%", None), (10**9 + 2, "", "fr")],
                                "doc_id long, text string, lang string")
    documents = documents.select("doc_id", "text", "lang").union(odd)
    learned = F.col("doc_id") % 3 != 0
    got = predicted_languages(documents, learned).join(documents, "doc_id").toPandas()
    assert len(got) == documents.count() and got.score.between(0, 1).all()
    assert set(got[got.doc_id >= 10**9].lang_pred) == {"und"}
    held = got[(got.doc_id % 3 == 0) & (got.doc_id < 10**9)]
    assert (held.lang == held.lang_pred).mean() > 0.98
    assert {r["lang_pred"] for r in predicted_languages(odd, F.lit(False)).collect()} == {"und"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_nearest_vectors_against_all(spark, data_root, folder):
    table = spark.read.parquet(f"{data_root}/{folder}/embeddings.parquet").select("vec_id", "embedding")
    table = table.union(spark.createDataFrame(
        [(10**6 + k, v) for k, v in enumerate([None, [0.0] * 64, [float("nan")] * 64, [None] * 64, []])], table.schema))
    good = [(r[0], np.array(r[1], float)) for r in table.collect()
            if r[0] is not None and r[1] and None not in r[1] and np.isfinite(r[1]).all() and np.any(r[1])]
    got = nearest_vectors(table, F.col("vec_id") % 20 == 0).toPandas()
    hits = total = 0
    for query_id, query in {i: v for i, v in good if i % 20 == 0}.items():
        best = sorted((-(v * query).sum(), i) for i, v in good if i != query_id)[:20]
        own = got[got.query_id == query_id].sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 21))
        hits += len({i for _, i in best} & set(own.vec_id))
        total += 20
    assert hits / total >= 0.9


def test_many_equal_vectors_tie_by_id(spark):
    vectors = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(60)] + [(60, [3.0, 3.0])], "vec_id long, embedding array<float>")
    got = nearest_vectors(vectors, F.col("vec_id") == 1, 3).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in got] == [(60, 9.0), (0, 5.0), (2, 5.0)]
    assert nearest_vectors(vectors.limit(0), F.lit(True)).count() == 0


def test_vectors_of_other_lengths_are_searched_apart(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.normal(size=5 if i in (0, 3) else 2 if i == 7 else 8)]) for i in range(103)]
    got = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") < 10, 20).collect()
    for query in range(10):
        others = {i for i, v in rows if i != query and len(v) == len(rows[query][1])}
        found = {r["vec_id"] for r in got if r["query_id"] == query}
        assert len(found) == min(20, len(others)) and found <= others


def test_url_rules_and_learned_templates(spark):
    urls = ["http://A.NET/x", "https://www.example.net/en/1?q", "http://example.com/de/", "http://b.example.com/den/", "http://x.org/fr/a#b",
            "http://net", None, "no host", "http://notexample.net", "http://s.io/good/7", "http://s.io/bad/8", "http://s.io/new/8/9/10/11"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labels = spark.createDataFrame([(f"http://s.io/{kind}/{k}", kind == "bad") for kind in ("good", "bad", "fine") for k in range(90)],
                                   "url string, unwanted boolean")
    more = spark.createDataFrame([(k, f"http://s.io/{kind}/{k}") for kind in ("good", "bad") for k in range(100, 190)], pages.schema)
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_verdicts(pages.union(more), labels, RULES).collect()}
    assert [got[i] for i in range(12)] == [
        ("a.net", "/x", "net/", "block"), ("www.example.net", "/en/1", "example.net/en/", "allow"),
        ("example.com", "/de/", "example.com/de/", "block"), ("b.example.com", "/den/", None, "allow"),
        ("x.org", "/fr/a", "org/fr/", "allow"), ("net", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("notexample.net", "", None, "allow"), ("s.io", "/good/7", None, "allow"), ("s.io", "/bad/8", None, "block"),
        ("s.io", "/new/8/9/10/11", None, "allow")]
    assert {got[i][3] for i in range(100, 190)} <= {"block", "allow"}
    assert url_verdicts(pages, labels.limit(0), RULES).count() == len(urls)


@pytest.mark.parametrize("above", ["a/b/c", "/".join("abcdefgh" * 40), ""])
def test_branches_are_told_apart_at_any_depth(spark, above):
    urls = [(k, f"http://s.io/{above}/{('good', 'bad', 'fine')[k % 3]}/{k}") for k in range(600)]
    pages = spark.createDataFrame(urls, "page_id long, url string")
    labels = spark.createDataFrame([(url, k % 3 == 1) for k, url in urls], "url string, unwanted boolean")
    verdicts = url_verdicts(pages, labels.sample(0.7, 1), {}).collect()
    assert {r["page_id"]: r["verdict"] for r in verdicts} == {k: "block" if k % 3 == 1 else "allow" for k in range(600)}


def plain_estimates(paths):
    """Estimates by walking down the tree of one host's paths: (segments, pages, labelled, unwanted)."""
    def changed(part, expected):
        n, bad = sum(p[2] for p in part), sum(p[3] for p in part)
        return (bad + 20 * expected) / (n + 20) if abs(bad - n * expected) > 2 * (n * expected * (1 - expected)) ** 0.5 else expected

    def walk(part, depth, expected):
        known = sum(p[2] for p in part)
        if known == 0 or sum(p[1] for p in part) < 10 and depth or all(len(p[0]) <= depth for p in part):
            return {p[0]: expected for p in part}
        while len({p[0][depth : depth + 1] for p in part}) == 1:
            depth += 1
        pages, groups = Counter(), defaultdict(list)
        for p in part:
            pages[p[0][depth : depth + 1]] += p[1]
        for p in part:
            own = pages[p[0][depth : depth + 1]]
            groups[p[0][depth : depth + 1] if own >= 10 and own >= 0.05 * sum(pages.values()) or len(p[0]) <= depth else "*"].append(p)
        out = {}
        for group in groups.values():
            fewer = sum(p[2] for p in group) < known
            out |= walk(group, depth + 1, changed(group, expected) if fewer else expected)
        return out

    return walk(paths, 0, changed(paths, (sum(p[3] for p in paths) + 1) / (sum(p[2] for p in paths) + 2)))


def test_estimates_equal_a_walk_down_the_tree(spark):
    rng = np.random.default_rng(6)
    paths = {}
    for _ in range(500):
        segments = tuple("xyzuvw"[int(k)] for k in rng.integers(0, 4, rng.integers(0, 6)) ** 2 // 2)
        labelled = int(rng.integers(0, 4))
        paths[segments] = (segments, int(rng.integers(labelled, 9)), labelled, labelled if "z" in segments[2:] else 0)
    rows = spark.createDataFrame([("h", list(s), *n) for s, *n in paths.values()], "host string, segments array<string>, pages long, labelled long, unwanted long")
    got = {tuple(r["segments"]): r["estimate"] for r in path_estimates(rows).collect()}
    assert got == pytest.approx(plain_estimates(list(paths.values()))) and len({round(x, 6) for x in got.values()}) > 4
