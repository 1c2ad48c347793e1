"""Scoring sequences with a recurrent network trained elsewhere.

The network has two bidirectional LSTM layers, a dense layer with ReLU and a
softmax layer, without biases. Its owner passes ten matrices, each multiplied by
a row vector from the left:

1, 2    first layer, forward: input and recurrent weights
3, 4    first layer, backward
5 - 8   second layer likewise
9, 10   dense and softmax layer

The column blocks of the LSTM matrices are input gate, forget gate, candidate and
output gate. The matrices are sent to each executor once, and each Python worker
keeps them for all its batches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

CLIPS_AT_ONCE = 64
MATRICES = 10


def matrix_shapes(inputs: int, first: int, second: int, dense: int, classes: int) -> list[tuple[int, int]]:
    """Shapes of the ten matrices for a number of inputs a frame and of units a layer (and direction)."""
    one, two = [(inputs, 4 * first), (first, 4 * first)], [(2 * first, 4 * second), (second, 4 * second)]
    return [*one, *one, *two, *two, (2 * second, dense), (dense, classes)]


def checked_matrices(matrices: Sequence[np.ndarray], shapes: list[tuple[int, int]]) -> list[np.ndarray]:
    """``matrices`` in double precision; an error names the first of a wrong shape or with a number that is not finite."""
    if len(matrices) != len(shapes):
        raise ValueError(f"{len(shapes)} matrices are needed, not {len(matrices)}")
    out = [np.asarray(m, dtype=np.float64) for m in matrices]
    for k, (matrix, shape) in enumerate(zip(out, shapes), 1):
        if matrix.shape != shape or not np.isfinite(matrix).all():
            raise ValueError(f"matrix {k} must have shape {shape} and finite numbers; its shape is {matrix.shape}")
    return out


def save_matrices(spark: SparkSession, matrices: Sequence[np.ndarray], path: str) -> None:
    """Write matrices to a new folder on any storage that Spark reaches."""
    rows = [(k, r, [float(x) for x in row]) for k, matrix in enumerate(matrices, 1) for r, row in enumerate(matrix)]
    spark.createDataFrame(rows, "matrix int, row int, weights array<double>").coalesce(1).write.parquet(path)


def load_matrices(spark: SparkSession, path: str) -> list[np.ndarray]:
    """The matrices in a folder written by ``save_matrices``, as small as a model."""
    rows = spark.read.parquet(path).orderBy("matrix", "row").collect()
    return [np.array([r["weights"] for r in rows if r["matrix"] == k]) for k in sorted({r["matrix"] for r in rows})]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * x))  # never overflows


def lstm_states(frames: np.ndarray, weights: np.ndarray, recurrent: np.ndarray, backward: bool = False) -> np.ndarray:
    """The state after each frame of (clips, frames, inputs), at the frame's place; ``backward`` starts at the last one."""
    units = recurrent.shape[0]
    inputs = frames @ weights  # of all frames at once; only the recurrent part must go step by step
    state = cell = np.zeros((len(frames), units))
    out = np.empty((*frames.shape[:2], units))
    steps = range(frames.shape[1])
    for t in reversed(steps) if backward else steps:
        gates = inputs[:, t] + state @ recurrent
        take, keep, candidate, show = (gates[:, k * units : (k + 1) * units] for k in range(4))
        cell = _sigmoid(keep) * cell + _sigmoid(take) * np.tanh(candidate)
        state = out[:, t] = _sigmoid(show) * np.tanh(cell)
    return out


def class_probabilities(frames: np.ndarray, m: Sequence[np.ndarray]) -> np.ndarray:
    """Class probabilities of each clip of (clips, frames, inputs) under the network with matrices ``m``."""
    both = np.concatenate([lstm_states(frames, m[0], m[1]), lstm_states(frames, m[2], m[3], backward=True)], axis=2)
    last = np.concatenate([lstm_states(both, m[4], m[5])[:, -1], lstm_states(both, m[6], m[7], backward=True)[:, 0]], axis=1)
    scores = np.maximum(last @ m[8], 0) @ m[9]
    powers = np.exp(scores - scores.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def classify_sequences(clips: DataFrame, features: str, shape: tuple[int, int], matrices: Sequence[np.ndarray]) -> DataFrame:
    """``clips`` with ``probabilities`` and ``predicted``, the first class of highest
    probability. ``features`` holds shape[0] numbers for each of shape[1] frames, number by frame."""
    shared = clips.sparkSession.sparkContext.broadcast(list(matrices))

    def network() -> Callable[[np.ndarray], np.ndarray]:
        m = shared.value

        def run(batch: np.ndarray) -> np.ndarray:
            return class_probabilities(batch.reshape(-1, *shape).transpose(0, 2, 1).astype(np.float64), m)

        return run

    classify = predict_batch_udf(network, return_type=ArrayType(DoubleType()), batch_size=CLIPS_AT_ONCE,
                                 input_tensor_shapes=[[shape[0] * shape[1]]])
    scored = clips.withColumn("probabilities", classify(features))
    return scored.withColumn("predicted", (F.array_position("probabilities", F.array_max("probabilities")) - 1).cast("int"))
