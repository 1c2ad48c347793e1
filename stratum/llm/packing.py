"""Packing of token pieces into sequences of fixed capacity by length patterns.

1. Piece lengths are counted in classes of ``STEP`` tokens. Patterns are all ways
   to fill a sequence with two or three classes. Non-negative least squares fits
   to the histogram how often each pattern is used.
2. These numbers are rounded down. What remains of the histogram, among it the
   many short pieces, is packed by best fit, longest first, again as patterns
   with counts.
3. Pieces are numbered within their class, and the number tells the sequence, so
   no step but the last sees the pieces of one sequence together.

The driver handles only the histogram and the patterns, whose sizes depend on
the capacity and not on the data.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.llm.tokens import token_pieces
from stratum.sources.storage import saved

CAPACITY = 4096
STEP = 8
END_ID = 1
GROUP_ROWS = 50_000  # rows that one task orders at a time

Pattern = tuple[int, ...]


def fitted_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """How often to use each pattern (a row of classes, 0 for none) so that the
    squared distance from ``histogram`` is least and no number is negative, by
    the active-set method."""
    x = np.zeros(len(patterns))
    active = np.empty(0, int)
    columns = np.empty((len(histogram), 0))
    missing = histogram.astype(float)
    missing[0] = 0
    for _ in range(3 * len(histogram)):
        pull = missing[patterns].sum(axis=1)
        pull[active] = 0
        best = int(pull.argmax())
        if pull[best] < 0.5:
            break
        active = np.append(active, best)
        columns = np.column_stack([columns, np.bincount(patterns[best], minlength=len(histogram))])
        columns[0] = 0
        while len(active):
            solved = np.linalg.solve(columns.T @ columns + 1e-9 * np.eye(len(active)), columns.T @ histogram)
            down = solved <= 0
            if not down.any():
                x[active] = solved
                break
            old = x[active]
            shares = old[down] / np.maximum(old[down] - solved[down], 1e-300)
            x[active] = old + shares.min() * (solved - old)
            stay = ~down
            stay[np.flatnonzero(down)[shares > shares.min()]] = True
            x[active[~stay]] = 0
            active, columns = active[stay], columns[:, stay]
        missing = histogram - columns @ x[active]
        missing[0] = 0
    return x


def best_fit(counts: np.ndarray, full: int) -> list[tuple[Pattern, int]]:
    """Patterns with counts that hold ``counts[k]`` units of class k, longest
    first, each put where it leaves the least room."""
    open_by_room: dict[int, list[tuple[Pattern, int]]] = defaultdict(list)
    for size in range(full, 0, -1):
        left = int(counts[size])
        for room in range(size, full):
            while left and open_by_room[room]:
                pattern, n = open_by_room[room].pop()
                fit = min(room // size, left)
                used = min(n, left // fit)
                if n > used:
                    open_by_room[room].append((pattern, n - used))
                open_by_room[room - fit * size].append((pattern + (size,) * fit, used))
                left -= fit * used
        each = full // size
        for fit, n in ((each, left // each), (left % each, 1)):
            if fit and n:
                open_by_room[full - fit * size].append(((size,) * fit, n))
    return [item for items in open_by_room.values() for item in items]


def packing_plan(counts: np.ndarray, full: int) -> list[tuple[Pattern, int]]:
    """Patterns with counts for a histogram of classes 1 to ``full``."""
    plan = [((full,), int(counts[full]))] if counts[full] else []
    left = counts.copy()
    left[full] = 0
    present = np.flatnonzero(left)
    a, b = (x.ravel() for x in np.meshgrid(present, present, indexing="ij"))
    c = full - a - b
    fit = (a >= b) & (b >= c) & (c >= 0)
    patterns = np.column_stack([a, b, c])[fit]
    patterns = patterns[(patterns[:, 2] == 0) | (left[patterns[:, 2]] > 0)]
    if len(patterns):
        wanted = np.floor(fitted_counts(patterns, left) + 1e-6).astype(int)
        for k in np.argsort(-wanted, kind="stable"):
            sizes, times = np.unique(patterns[k][patterns[k] > 0], return_counts=True)
            n = int(min(wanted[k], (left[sizes] // times).min()))
            if n <= 0:
                continue
            left[sizes] -= n * times
            plan.append((tuple(int(size) for size in patterns[k] if size), n))
    return plan + best_fit(left, full)


def packed(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (any columns, among them length from 1 to ``capacity``) with
    ``sequence_id`` and ``offset``, its place there. Sequences hold at most
    ``capacity`` tokens and have no gaps. Equal rows are packed one by one; an
    empty table gives an empty one."""
    full = capacity // STEP
    columns = pieces.columns
    pieces = pieces.select(F.struct("*").alias("piece"), F.ceil(F.col("length") / STEP).cast("int").alias("size"))
    counts = np.zeros(full + 1, int)
    for row in pieces.groupBy("size").count().collect():  # at most one row per length class
        counts[row["size"]] = row["count"]
    places: dict[int, list[tuple[int, int]]] = defaultdict(list)
    numbered, sequences = defaultdict(int), 0
    for pattern, n in packing_plan(counts, full):
        for size in pattern:
            places[size].append((numbered[size], sequences))
            numbered[size] += n
        sequences += n
    tables = {size: np.array(rows).T for size, rows in places.items()}

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ranks = (batch.column(k).to_numpy() for k in (0, 1))
            out = np.zeros(len(sizes), np.int64)
            for size in np.unique(sizes):
                first_rank, first_sequence = tables[int(size)]
                here = sizes == size
                at = np.searchsorted(first_rank, ranks[here], side="right") - 1
                out[here] = first_sequence[at] + ranks[here] - first_rank[at]
            yield pa.RecordBatch.from_arrays([pa.array(out), batch.column(2)], ["sequence_id", "piece"])

    # Ranks within a class: a class of any size is numbered in parts, each after those before it.
    parts = int(counts.sum()) // GROUP_ROWS + 1
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("piece"), F.lit(parts)))
    before = (dealt.groupBy("size", "part").count().withColumn("before", F.sum("count").over(
        Window.partitionBy("size").orderBy("part")) - F.col("count")).drop("count"))
    ranked = dealt.withColumn("rank", F.row_number().over(Window.partitionBy("size", "part").orderBy("piece")) - 1)
    ranked = ranked.join(before, ["size", "part"]).select("size", (F.col("rank") + F.col("before")).alias("rank"), "piece")
    kind = pieces.schema["piece"].dataType.simpleString()
    rows = ranked.mapInArrow(placed, f"sequence_id long, piece {kind}")
    so_far = F.sum("piece.length").over(Window.partitionBy("sequence_id").orderBy("piece")
                                        .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return rows.select(*[F.col("piece")[c].alias(c) for c in columns], "sequence_id",
                       (so_far - F.col("piece.length")).alias("offset"))


def packed_documents(documents: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Every document (doc_id, text) as token pieces packed into sequences."""
    return packed(saved(token_pieces(documents, tokenizer_path, END_ID, capacity), "token-pieces"), capacity)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ``documents`` table packed for training, with the vocabulary in ``TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), path).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
