"""Nearest neighbours by inner product over randomly rotated one-bit codes.

A vector's difference from the nearest of a few centres is rotated at random, and
only the signs are kept, with two correction scalars: the length of the
difference and how well the signs align with it. From these the inner product
with any query follows within a known error. Only vectors whose upper bound
reaches the lower bound of a query's k-th best are compared exactly, in double
precision.

The centres are fitted on a bounded sample; they make the errors small and leave
no vector out. All codes are searched for all queries, in blocks of vectors and
queries, so no task holds more than a block of either.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.sources.storage import saved

CENTRES = 64
SAMPLE = 4096
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 16_384
QUERIES_AT_ONCE = 256
ERROR_SCALE = 3.0  # standard deviations; about one estimate in 700 falls shorter
_INDEX = "vec_id long, vector binary, centre int, bits binary, reach float, align float, width int"


def _usable(vector: Column) -> Column:
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (
        F.exists(vector, lambda x: x != 0))


def _centres(sample: np.ndarray, steps: int = 12) -> np.ndarray:
    """Centres of ``sample`` by Lloyd's steps from a spread-out start."""
    centres = sample[np.linspace(0, len(sample) - 1, min(CENTRES, len(sample))).astype(int)]
    for _ in range(steps):
        nearest = _nearest_centre(sample, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        counts = np.bincount(nearest, minlength=len(centres))[:, None]
        centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
    return centres


def _nearest_centre(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * vectors @ centres.T).argmin(axis=1)


@lru_cache(8)
def _rotation(width: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(width).normal(size=(width, width)))[0]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(float)


def _of_width(centres: dict[int, np.ndarray], width: int) -> np.ndarray:
    """The centres for vectors of one length; the origin, if the sample had none such."""
    return centres.get(width, np.zeros((1, width)))


def _indexed(vectors: DataFrame, centres_of: dict[int, np.ndarray]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = pc.list_value_length(batch.column(1))
            for width in pc.unique(widths).to_pylist():
                yield encoded(batch.filter(pc.equal(widths, width)), width)

    def encoded(batch: pa.RecordBatch, width: int) -> pa.RecordBatch:
        x = _matrix(batch.column(1), width)
        centres = _of_width(centres_of, width)
        centre = _nearest_centre(x, centres)
        turned = (x - centres[centre]) @ _rotation(width).T
        reach = np.linalg.norm(turned, axis=1)
        align = np.abs(turned).sum(axis=1) / np.maximum(reach, 1e-300) / np.sqrt(width)
        bits = np.packbits(turned > 0, axis=1)
        return pa.RecordBatch.from_arrays([
            batch.column(0), pa.array([v.tobytes() for v in x]), pa.array(centre.astype(np.int32)),
            pa.array([b.tobytes() for b in bits]), pa.array(reach.astype(np.float32)),
            pa.array(np.where(reach > 0, align, 1).astype(np.float32)), pa.array([width] * len(x), pa.int32())],
            ["vec_id", "vector", "centre", "bits", "reach", "align", "width"])

    return vectors.mapInArrow(run, _INDEX)


def _best_in_block(centres_of: dict[int, np.ndarray], k: int):
    def run(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(vectors) and len(queries):
            width = int(vectors["width"].iloc[0])
            centres, rotation = _of_width(centres_of, width), _rotation(width)
            x = np.frombuffer(b"".join(vectors["vector"])).reshape(-1, width)
            q = np.frombuffer(b"".join(queries["query"])).reshape(-1, width)
            ids = vectors["vec_id"].to_numpy()
            bits = np.frombuffer(b"".join(vectors["bits"]), np.uint8).reshape(len(ids), -1)
            signs = (np.unpackbits(bits, axis=1, count=width).astype(np.float32) * 2 - 1) / np.float32(np.sqrt(width))
            reach, align = vectors["reach"].to_numpy(float), vectors["align"].to_numpy(float)
            scale = (reach / align).astype(np.float32)
            error = ERROR_SCALE * np.sqrt(np.maximum(1 - align**2, 0)) / align / np.sqrt(max(width - 1, 1)) * reach
            error = (error + 1e-5 * np.linalg.norm(x, axis=1)).astype(np.float32)  # and what single precision loses
            centre = vectors["centre"].to_numpy()
            for start in range(0, len(q), QUERIES_AT_ONCE):
                some = q[start : start + QUERIES_AT_ONCE]
                about = (some @ rotation.T).astype(np.float32) @ signs.T * scale + (some @ centres.T).astype(np.float32)[:, centre]
                for query, query_id, middle in zip(some, queries["query_id"].iloc[start:], about):
                    margin = np.float32(np.linalg.norm(query)) * error
                    other = ids != query_id
                    least = np.where(other, middle - margin, -np.inf)
                    bar = np.partition(least, -k)[-k] if len(least) > k else -np.inf
                    rerank = np.flatnonzero(other & (middle + margin >= bar))
                    score = (x[rerank] * query).sum(axis=1)
                    best = np.lexsort((ids[rerank], -score))[:k]
                    found.append((np.full(len(best), query_id), ids[rerank[best]], score[best]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [[], [], []]
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns)))

    return run


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` vectors of largest inner product for each query among ``vectors``
    (vec_id, embedding; further columns are ignored).

    Returns query_id, rank (from 1), vec_id and score, nearest first and ties to
    the smaller vec_id; fewer rows where there are fewer other vectors. Null,
    zero and non-finite vectors take no part, nor does a null vec_id. Vectors of
    different lengths have no inner product, so each length is searched by itself.
    Rows with equal vec_id are separate candidates, but never for a query of that id.
    """
    usable = vectors.filter(_usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"),
        is_query.alias("is_query"))
    sample = [row[0] for row in usable.orderBy(F.xxhash64("vec_id"), "vec_id").select("embedding").limit(SAMPLE).collect()]
    centres = {width: _centres(np.array([v for v in sample if len(v) == width])) for width in set(map(len, sample))}
    index = saved(_indexed(usable.select("vec_id", "embedding"), centres), "vector-index")
    queries = index.join(usable.filter("is_query").select("vec_id").distinct(), "vec_id", "left_semi").select(
        F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), F.col("width").alias("query_width")).dropDuplicates(["query_id"])
    vector_blocks, query_blocks = (t.count() // size + 1 for t, size in ((index, BLOCK_VECTORS), (queries, BLOCK_QUERIES)))

    def dealt(rows: DataFrame, row_id: str, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return rows.withColumn(own, F.pmod(F.xxhash64(row_id), F.lit(n_own)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))))

    keys = ["vector_block", "query_block"]
    best = (dealt(index, "vec_id", keys[0], vector_blocks, keys[1], query_blocks).groupBy(*keys, "width")
            .cogroup(dealt(queries, "query_id", keys[1], query_blocks, keys[0], vector_blocks).groupBy(*keys, "query_width"))
            .applyInPandas(_best_in_block(centres, k), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth row of ``embeddings``, among all rows."""
    return nearest_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
