"""Groups of near-duplicate documents: fast similarity sketches, banding, and
exact verification of every link.

Two documents are linked when the Jaccard similarity of their sets of word
shingles is at least the threshold. A group is a connected component of links.

1. Each document gets a sketch of ``COORDINATES`` values. In round after round,
   all its shingles are thrown into bins by a hash of the round; a bin keeps the
   smallest value of its first round. After as many rounds as bins, every
   further round fills one bin for certain, so no coordinate stays empty, and
   the share of equal coordinates concentrates around the similarity.
2. Documents with equal shingle sets are one class from here on.
3. Classes that agree on all coordinates of one band share a bucket. Bands of
   ``ROWS`` coordinates miss a pair of similarity 0.75 about once in a million.
4. Each class is first compared with the leader it meets in most buckets. Then,
   where a bucket still holds several components, the classes that the sketches
   do not tell apart are compared across components, inside the bucket.
   Every comparison counts the whole shingle sets.

Members of a large group thus meet their component in the first pass and are
never paired with all others. Pairs without a link are never written as rows. A
bucket of any size is compared in pairs of blocks, so no task holds all of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.components import connected
from stratum.llm.wordhash import U, mix, shingle_sets, slices
from stratum.sources.storage import saved

WIDTH = 5
COORDINATES = 256
ROWS = 5
BANDS = COORDINATES // ROWS
BLOCK = 4096
# Estimates fall short of a similarity of 0.75 by more than this less than once in a million pairs:
BIT_SLACK = 0.22  # from one bit of each coordinate
BYTE_SLACK = 0.135  # from one byte of each
_SEEDS = mix(np.arange(1, 2 * COORDINATES + 1, dtype=U))
_PLACES = mix(np.arange(10_001, 10_001 + ROWS, dtype=U)) | U(1)
_FREE = U(2**64 - 1)


def similarity_sketches(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``COORDINATES`` values for each non-empty set of 64-bit hashes."""
    out = np.full(len(sets) * COORDINATES, _FREE, U)
    items = np.concatenate(sets) if sets else np.empty(0, U)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    for turn in range(2 * COORDINATES):
        if turn < COORDINATES:
            drawn = mix(items ^ _SEEDS[turn])
            place = ((drawn >> U(32)) * U(COORDINATES) >> U(32)).astype(np.int64)
        else:
            drawn, place = mix(items ^ _SEEDS[turn]), turn - COORDINATES
        np.minimum.at(out, owner * COORDINATES + place, U(turn << 32) | (drawn & U(0xFFFFFFFF)))
        unfilled = (out.reshape(-1, COORDINATES) == _FREE).any(axis=1)[owner]
        if not unfilled.all():
            items, owner = items[unfilled], owner[unfilled]
        if not len(items):
            break
    return out.reshape(-1, COORDINATES)


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch.column(0), batch.column(1).to_pylist()
        for first, data in slices(texts):
            sets = shingle_sets(data, WIDTH)
            full = [i for i, s in enumerate(sets) if len(s)]
            sketch = similarity_sketches([sets[i] for i in full])
            banded = sketch[:, : BANDS * ROWS].reshape(-1, BANDS, ROWS)
            keys, codes = [None] * len(sets), [None] * len(sets)
            for i, k, c in zip(full, mix((banded * _PLACES).sum(axis=2, dtype=U) + _SEEDS[:BANDS]).view(np.int64),
                               (mix(sketch) & U(255)).astype(np.uint8)):
                keys[i], codes[i] = k, c.tobytes()
            yield pa.RecordBatch.from_arrays([
                ids.slice(first, len(data)),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([mix(s).sum(dtype=U).tobytes() + mix(s ^ _SEEDS[0]).sum(dtype=U).tobytes() for s in sets]),
                pa.array(keys, pa.list_(pa.int64())),
                pa.array(codes, pa.binary()),
            ], ["doc_id", "n_shingles", "content", "keys", "code"])


def _similar_enough(a: np.ndarray, b: np.ndarray, threshold_pct: int) -> bool:
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common > 0 and 100 * common >= threshold_pct * (len(a) + len(b) - common)


def _linked(threshold_pct: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same = np.zeros(batch.num_rows, bool)
            sides = [batch.column(k).to_pylist() for k in (2, 3)]
            texts = [t for pair in zip(*sides) for t in pair]
            sets = (s for _, data in slices(texts) for s in shingle_sets(data, WIDTH))
            for i, (a, b) in enumerate(zip(sets, sets)):
                same[i] = _similar_enough(a, b, threshold_pct)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(same)], ["u", "v", "linked"])
    return run


def _verified(pairs: DataFrame, texts: DataFrame, threshold_pct: int) -> DataFrame:
    """Those of ``pairs`` (u, v) whose whole shingle sets are similar enough."""
    both = (pairs.join(texts.select(F.col("doc_id").alias("u"), F.col("text").alias("text_u")), "u")
            .join(texts.select(F.col("doc_id").alias("v"), F.col("text").alias("text_v")), "v")
            .select("u", "v", "text_u", "text_v"))
    return both.mapInArrow(_linked(threshold_pct), "u long, v long, linked boolean").filter("linked").drop("linked")


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The rows of one bucket block at a time, as arrays, from sorted batches."""
    held: list[np.ndarray] = []
    for batch in batches:
        new = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        held = [np.concatenate(x) for x in zip(held, new)] if held else new
        key, low, high = held[:3]
        cuts = np.flatnonzero((key[1:] != key[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])) + 1
        for a, b in zip([0, *cuts[:-1]], cuts):
            yield [c[a:b] for c in held]
        held = [c[cuts[-1]:] for c in held] if len(cuts) else held
    if held and len(held[0]):
        yield held


def _unresolved(group: list[np.ndarray], threshold_pct: int) -> Iterator[tuple[int, np.ndarray]]:
    """A row outside the largest component at a time, with the rows of other
    components that may be similar enough by size and sketch."""
    _, low, high, block, doc, root, size, code = group[:8]
    similar = threshold_pct / 100
    code = np.frombuffer(b"".join(code), np.uint8).reshape(len(doc), -1)
    bits = np.packbits(code & 1, axis=1).view(U)
    names, counts = np.unique(root, return_counts=True)
    asking = np.flatnonzero(root != names[counts.argmax()])
    step = max(1, 1_000_000 // len(doc))
    for rows in (asking[i : i + step] for i in range(0, len(asking), step)):
        fit = np.minimum(size[rows, None], size) >= similar * np.maximum(size[rows, None], size)
        fit &= root[rows, None] != root
        if low[0] != high[0]:
            fit &= block[rows, None] != block
        fit &= sum(np.bitwise_count(bits[rows, k, None] ^ bits[None, :, k]).astype(np.int16)
                   for k in range(bits.shape[1])) <= (1 - (similar - BIT_SLACK)) / 2 * COORDINATES
        for i in np.flatnonzero(fit.any(axis=1)):
            found = np.flatnonzero(fit[i])
            unequal = (code[found] != code[rows[i]]).sum(axis=1)
            found = found[unequal <= (1 - (similar - BYTE_SLACK)) * COORDINATES]
            if len(found):
                yield rows[i], found


def _in_question(threshold_pct: int):
    """Only those rows of contested buckets that the sketches leave in question."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _whole_groups(batches):
            marked = np.zeros(len(group[0]), bool)
            for i, found in _unresolved(group, threshold_pct):
                marked[i] = True
                marked[found] = True
            if marked.any():
                yield pa.RecordBatch.from_arrays([pa.array(c[marked]) for c in group], CONTESTED)
    return run


def _links_across(threshold_pct: int):
    """Links between components inside contested buckets, enough to join them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _whole_groups(batches):
            doc, root = group[4], group[5].copy()
            sets = [s for _, data in slices(group[8]) for s in shingle_sets(data, WIDTH)]
            links = []
            for i, found in _unresolved(group, threshold_pct):
                for j in found:
                    if root[i] != root[j] and _similar_enough(sets[i], sets[j], threshold_pct):
                        links.append((doc[i], doc[j]))
                        root[root == root[j]] = root[i]
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*links)], ["u", "v"])
    return run


CONTESTED = ["key", "low", "high", "block", "doc_id", "root", "n_shingles", "code"]
CONTESTED_TYPES = ("key long, low long, high long, block long, doc_id long, root long, n_shingles long, code binary")


def _contested(crowded: DataFrame, components: DataFrame, codes: DataFrame) -> DataFrame:
    """Rows of the buckets that hold more than one component, dealt into pairs
    of blocks of about ``BLOCK`` classes."""
    rows = (crowded.join(components.withColumnsRenamed({"u": "doc_id", "v": "root"}), "doc_id", "left")
            .withColumn("root", F.coalesce("root", "doc_id")))
    split = (rows.groupBy("key").agg(F.min("root").alias("a"), F.max("root").alias("b"), F.count("*").alias("n"))
             .filter("a < b").select("key", F.ceil(F.col("n") / BLOCK).alias("blocks")))
    return (rows.join(split, "key").join(codes, "doc_id")
            .withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).select(*CONTESTED))


def _by_bucket(rows: DataFrame) -> DataFrame:
    return rows.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")


def near_duplicate_groups(documents: DataFrame, threshold_pct: int = 75) -> DataFrame:
    """Near-duplicate groups of ``documents`` (doc_id, text; further columns are ignored).

    One row per input row: ``doc_id``, ``n_shingles`` (size of its set of
    five-word shingles), ``component_id`` (smallest doc_id of its group) and
    ``kept`` (whether it is that one). A null, empty or wordless text has no
    shingles and no links. Rows that repeat a doc_id count as one document with
    the links of each. A row without doc_id never stands for a group; alone, it
    has a null component and is kept.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = saved(docs.mapInArrow(
        _sketched, "doc_id long, n_shingles long, content binary, keys array<long>, code binary"), "sketches")
    classes = saved(sketches.filter("n_shingles > 0").groupBy("content", "n_shingles")
                    .agg(F.min("doc_id").alias("first_id"), F.min_by("keys", "doc_id").alias("keys"),
                         F.min_by("code", "doc_id").alias("code")), "text-classes")
    rows = classes.select(F.col("first_id").alias("doc_id"), F.explode("keys").alias("key"))
    leaders = rows.groupBy("key").agg(F.min("doc_id").alias("leader"), F.count("*").alias("n")).filter("n > 1")
    crowded = saved(rows.join(leaders.drop("n"), "key"), "crowded-buckets")
    texts = saved(docs.join(crowded.select("doc_id").distinct(), "doc_id", "left_semi"), "candidate-texts")

    first = (crowded.filter("doc_id != leader").groupBy("doc_id", "leader").count()
             .groupBy("doc_id").agg(F.max(F.struct("count", (-F.col("leader")).alias("v"))).alias("best"))
             .select(F.col("doc_id").alias("u"), (-F.col("best.v")).alias("v")))
    components = connected(_verified(first, texts, threshold_pct))
    codes = classes.select(F.col("first_id").alias("doc_id"), "n_shingles", "code")
    open_rows = _by_bucket(_contested(crowded.drop("leader"), components, codes)).mapInArrow(
        _in_question(threshold_pct), CONTESTED_TYPES)
    across = _by_bucket(open_rows.join(texts, "doc_id").select(*CONTESTED, "text")).mapInArrow(
        _links_across(threshold_pct), "u long, v long")
    components = connected(components.union(across))

    ids = classes.select("content", "n_shingles", "first_id")
    return (sketches.select("doc_id", "content", "n_shingles").join(ids, ["content", "n_shingles"], "left")
            .join(components.withColumnsRenamed({"u": "first_id", "v": "root"}), "first_id", "left")
            .withColumn("component_id", F.coalesce("root", "first_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()).alias("kept")))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
