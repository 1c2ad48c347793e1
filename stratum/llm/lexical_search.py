"""Ranked lexical search of a few thousand texts against a whole corpus.

Documents are read once, in blocks, and only the terms that a searched text
contains are kept, with their counts. The terms are then dealt to successive
owners, rare and heavy ones first, each with about as many postings as the next.
A bundle of items travels with each block from owner to owner, carrying the
scores that its documents have so far; each owner adds what its terms contribute.

Before a bundle moves on, it drops documents that cannot reach the ``k`` best of
their block any more, even if all later terms gave their most. The result is exact.
"""

from __future__ import annotations

import math
import string
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.sources.storage import saved

BLOCK = 8192  # documents, fewer at the end of a partition
BUNDLE = 256  # items whose scores for one block lie in memory together
ITEMS = 8192  # whose terms go to every task; more items take further readings of the corpus
OWNERS = 4
UNIT = 1000  # of weights, and of a document's relative length
NO_ID = np.iinfo(np.int64).min  # stands for a null doc_id

LETTERS = string.ascii_letters + string.digits
FOLD = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b) in LETTERS else 32 for b in range(256))
_BLOCKS = ("block long, documents int, words long, doc_ids binary, lengths binary, term binary, place binary, count binary, "
           "found array<int>, held array<int>")
_CARRIED = "bundle int, block long, doc_ids binary, lengths binary, item binary, place binary, score binary"


def _terms(items: DataFrame) -> dict[int | None, set[bytes]]:
    """The distinct terms of each item; items that share an item_id are one."""
    folded = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    rows = items.select("item_id", F.explode(F.split(folded, "[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+")).alias("term"))
    out = defaultdict(set)
    for item, term in rows.filter("term != ''").distinct().collect():  # of at most about ITEMS items
        out[item].add(term.encode())
    return out


def _blocks(documents: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Blocks of documents with the postings of the terms in ``numbers``, sorted by
    term. Documents without any term are left out."""

    def block(number: int, rows: list[tuple[int, int, int]], terms: array, counts: array) -> dict:
        doc_ids, lengths, sizes = np.array(rows, np.int64).T
        term, count = np.frombuffer(terms, np.int32), np.frombuffer(counts, np.int32)
        order = np.argsort(term, kind="stable")
        found, held = np.unique(term, return_counts=True)
        return {"block": number, "documents": len(rows), "words": int(lengths.sum()), "doc_ids": doc_ids.tobytes(),
                "lengths": lengths.tobytes(), "term": term[order].tobytes(), "count": count[order].tobytes(),
                "place": np.repeat(np.arange(len(rows), dtype=np.int32), sizes)[order].tobytes(), "found": found, "held": held}

    schema = pa.schema([("block", pa.int64()), ("documents", pa.int32()), ("words", pa.int64()), *[
        (name, pa.binary()) for name in ("doc_ids", "lengths", "term", "place", "count")],
        ("found", pa.list_(pa.int32())), ("held", pa.list_(pa.int32()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        rows, terms, counts = [], array("i"), array("i")
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = (text.as_py() or b"").translate(FOLD).split()
                if not words:
                    continue
                tally = Counter(map(numbers.get, words))
                tally.pop(None, None)
                terms.extend(tally.keys())
                counts.extend(tally.values())
                rows.append((NO_ID if doc_id is None else doc_id, len(words), len(tally)))
                if len(rows) == BLOCK:
                    yield pa.RecordBatch.from_pylist([block(number, rows, terms, counts)], schema)
                    number, rows, terms, counts = number + 1, [], array("i"), array("i")
        if rows:
            yield pa.RecordBatch.from_pylist([block(number, rows, terms, counts)], schema)

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, _BLOCKS)


def _owned(blocks: DataFrame, owner_of: np.ndarray, bundles: int) -> DataFrame:
    """Each block's postings, one row for each owner and bundle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                number, *parts = (c[row].as_py() for c in batch.columns)
                postings = [np.frombuffer(p, np.int32) for p in parts]
                owner = owner_of[postings[0]]
                for k in range(OWNERS):
                    own = owner == k
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([k], pa.int32()), pa.array([number]), *[pa.array([p[own].tobytes()]) for p in postings]],
                        ["owner", "block", "term", "place", "count"])

    return blocks.select("block", "term", "place", "count").mapInArrow(
        run, "owner int, block long, term binary, place binary, count binary").withColumn(
        "bundle", F.explode(F.sequence(F.lit(0), F.lit(bundles - 1))))


def _added(terms_of: list[list[int]], weights: np.ndarray, later: np.ndarray, documents: int, words: int, k: int):
    """The work of one owner on one bundle and block. ``terms_of`` has the owner's
    terms in each item, ``later`` the most that each item can still gain elsewhere."""

    def run(carried: pa.Table, postings: pa.Table) -> pa.Table:
        bundle, number, ids, lengths, *scored = (c[0].as_py() for c in carried.columns)
        item, place, score = (np.frombuffer(x, t) for x, t in zip(scored, (np.int32, np.int32, np.int64)))
        length = np.frombuffer(lengths, np.int64)
        term, at, count = (np.frombuffer(postings[name][0].as_py(), np.int32) for name in ("term", "place", "count"))
        relative = UNIT // 20 + UNIT // 20 * length * documents // words
        gain = UNIT**3 * count.astype(np.int64) // (UNIT * count + 20 * relative[at]) * weights[term]
        first = bundle * BUNDLE
        sums = np.zeros((min(BUNDLE, len(terms_of) - first), len(length)), np.int64)
        sums[item, place] = score
        for row, terms in enumerate(terms_of[first : first + BUNDLE]):
            begins, ends = np.searchsorted(term, terms), np.searchsorted(term, terms, side="right")
            for a, b in zip(begins, ends):
                sums[row, at[a:b]] += gain[a:b]
        least = np.ones(len(sums), np.int64)
        if len(length) > k:
            least = np.maximum(np.partition(sums, -k, axis=1)[:, -k] - later[first : first + len(sums)], 1)
        item, place = np.nonzero(sums >= least[:, None])
        return pa.table({"bundle": pa.array([bundle], pa.int32()), "block": [number], "doc_ids": [ids], "lengths": [lengths],
                         "item": [item.astype(np.int32).tobytes()], "place": [place.astype(np.int32).tobytes()],
                         "score": [sums[item, place].tobytes()]})

    return run


def _listed(ids: list[int | None], k: int):
    """Single rows of the k best documents of each item in each block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                bundle, doc_ids, item, place, score = (c[row].as_py() for c in batch.columns)
                item, score = np.frombuffer(item, np.int32), np.frombuffer(score, np.int64)
                doc_id = np.frombuffer(doc_ids, np.int64)[np.frombuffer(place, np.int32)]
                order = np.lexsort((doc_id, -score, item))
                item, score, doc_id = item[order], score[order], doc_id[order]
                best = np.arange(len(item)) - np.searchsorted(item, item) < k
                yield pa.RecordBatch.from_arrays([
                    pa.array([ids[bundle * BUNDLE + i] for i in item[best]], pa.int64()),
                    pa.array(doc_id[best], mask=doc_id[best] == NO_ID), pa.array(score[best])], ["item_id", "doc_id", "score"])

    return run


def _search(documents: DataFrame, terms_of: dict[int | None, set[bytes]], k: int) -> DataFrame:
    numbers = {term: n for n, term in enumerate(sorted(set().union(*terms_of.values())))}
    blocks = saved(_blocks(documents, numbers), "search-blocks")
    n_documents, n_words = blocks.agg(F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(1))).first()
    holding = np.zeros(len(numbers), np.int64)
    pairs = blocks.select(F.explode(F.arrays_zip("found", "held")).alias("pair")).groupBy("pair.found").agg(F.sum("pair.held"))
    for term, n in pairs.collect():  # one row for each searched term
        holding[term] = n
    weights = np.array([math.floor(UNIT * math.log((2 * n_documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    order = np.argsort(holding, kind="stable")
    owner_of = np.zeros(len(numbers), np.int32)
    owner_of[order] = np.minimum(np.cumsum(holding[order]) * OWNERS // max(int(holding.sum()), 1), OWNERS - 1)

    items = [np.array(sorted(numbers[t] for t in terms), int) for terms in terms_of.values()]
    bundles = -(-len(items) // BUNDLE)
    postings = _owned(blocks, owner_of, bundles)
    empty = F.lit(b"")
    carried = blocks.select(F.explode(F.sequence(F.lit(0), F.lit(bundles - 1))).alias("bundle"), "block", "doc_ids", "lengths",
                            empty.alias("item"), empty.alias("place"), empty.alias("score"))
    for owner in range(OWNERS):
        later = np.array([UNIT**2 * weights[t[owner_of[t] > owner]].sum() for t in items], np.int64)
        own = [t[owner_of[t] == owner] for t in items]
        carried = (carried.groupBy("bundle", "block").cogroup(postings.filter(F.col("owner") == owner).groupBy("bundle", "block"))
                   .applyInArrow(_added(own, weights, later, n_documents, n_words, k), _CARRIED))
    return carried.select("bundle", "doc_ids", "item", "place", "score").mapInArrow(
        _listed(list(terms_of), k), "item_id long, doc_id long, score long")


def ranked_documents(documents: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents (doc_id, text) of highest score for each of ``items``
    (item_id, text): item_id, rank from 1, doc_id and score.

    Terms are runs of ASCII letters and digits and of all other characters beyond
    ASCII; only A-Z count as a-z. A term weighs more the fewer documents hold it,
    and a document gains less from it the longer it is. Scores are whole numbers above
    0, so they add up alike in any order; equal ones are ranked by doc_id, null first.
    Repeated documents are ranked one by one. Items that share an item_id are searched
    as one. Null and empty texts find nothing and are not found."""
    parts = items.select("item_id").distinct().count() // ITEMS + 1
    found = documents.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for part in range(parts):
        terms_of = _terms(items.filter(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part))
        if terms_of:
            found = found.union(_search(documents, terms_of, k))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents nearest in wording to each benchmark item, to find copies of
    test questions in a corpus."""
    return ranked_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
