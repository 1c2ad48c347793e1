import math
import re
from collections import Counter

import pytest

from stratum.llm import lexical_search


def terms(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in found]


def plain_ranking(documents, items, k):
    """Every document against every item, straight from the formula."""
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in documents if terms(text)]
    n_all, words = len(counted), sum(sum(c.values()) for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc_id, count in counted:
            m = 100 - 50 + 50 * sum(count.values()) * n_all // words
            scores.append((-sum(math.floor(1000 * math.log((2 * n_all + 2) / (2 * holding[t] + 1)))
                                * (10**9 * count[t] // (1000 * count[t] + 20 * m)) for t in set(terms(text))), doc_id))
        out += [(item, rank, doc_id, -s) for rank, (s, doc_id) in enumerate(sorted(x for x in scores if x[0] < 0)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("k", [3, 50])
def test_equals_plain_ranking(spark, sf001, monkeypatch, k):
    monkeypatch.setattr(lexical_search, "BLOCK", 100)  # so that pruning and merging have work
    monkeypatch.setattr(lexical_search, "BUNDLE", 16)
    documents, items = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "benchmark"))
    got = lexical_search.ranked_documents(documents, items, k)
    want = plain_ranking(*[[tuple(r) for r in t.collect()] for t in (documents.select("doc_id", "text"), items.select("item_id", "text"))], k)
    assert sorted(tuple(r) for r in got.collect()) == want


def test_odd_rows(spark):
    rows = [(1, "Émile-ÉMILE eats"), (2, None), (3, ""), (4, "!?"), (5, "émile Eats tea"), (5, "émile Eats tea"), (6, "x" * 50_000 + " TEA")]
    documents = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, score int")
    items = [(1, "tea, tea"), (2, None), (3, "nothing here"), (4, "émile"), (5, "")]
    found = lexical_search.ranked_documents(documents, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(tuple(r) for r in found.collect()) == plain_ranking(rows, items, 50)
    for some in (documents.limit(0), documents):
        assert lexical_search.ranked_documents(some, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert lexical_search.ranked_documents(documents.limit(0), spark.createDataFrame(items, "item_id long, text string")).count() == 0


def test_null_numbers_and_shared_items(spark):
    documents = spark.createDataFrame([(None, "tea"), (1, "tea"), (2, "milk milk")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "tea"), (7, "tea"), (7, "milk")], "item_id long, text string")
    found = [(r["item_id"], r["rank"], r["doc_id"]) for r in lexical_search.ranked_documents(documents, items).collect()]
    assert set(found) == {(None, 1, None), (None, 2, 1), (7, 1, 2), (7, 2, None), (7, 3, 1)}
