"""Speech emotion classification: validate clips, encode labels, split three
ways, train a filter-bank model on the matrix and a sequence model on the
frames in rounds with early stopping, report and save both."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml.classification import MultilayerPerceptronClassificationModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.operators import metrics as M
from stratum.operators import neural as NN
from stratum.operators import recurrent as RN
from stratum.operators import sampling as SA
from stratum.operators import tensors as TN
from stratum.sources import ingest as IN
from stratum.sources.storage import last_run, read_text, remember_run, run_dir, shared_dir, write_csv, write_text
from stratum.sources.tables import emotion_names, read_table

SEED = 42
N_CLASSES = 8
SHAPE = (132, 100)
BANDS = [(0, 40), (40, 80), (80, 120), (120, 132)]
SEGMENTS = 5
KEEP = ["clip_id", "label_id", "split"]


def split_clips(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Valid clips with a stratified 20% test and 15%-of-the-rest validation split."""
    clips = IN.valid_clips(read_table(spark, data_dir, "speech_clips"))
    shared_dir(spark)
    return SA.three_way_split(clips, "label_id", "clip_id", 0.20, 0.15, seed).checkpoint()


def _sequence_features(clips: DataFrame, keep: list[str]) -> DataFrame:
    """The clip read as 100 frames of 132 coefficients, summarised per track."""
    return TN.sequence_features(clips, keep, "features", SHAPE, "f")


def _matrix_features(clips: DataFrame, keep: list[str]) -> DataFrame:
    """Filter-bank region means of each clip's matrix."""
    return NN.matrix_features(clips, keep, "features", SHAPE, BANDS, SEGMENTS)


def scaled_inputs(split: DataFrame, features: Callable[[DataFrame, list[str]], DataFrame]
                  ) -> tuple[DataFrame, tuple[list[float], list[float]]]:
    """Features standardised with the training part's means and spreads, and those."""
    feats = features(split, KEEP).checkpoint()
    scaling = NN.vector_scaling(feats.where(F.col("split") == "train"), "f")
    return NN.to_vectors(NN.scale_vectors(feats, "f", *scaling), "f", "label_id").checkpoint(), scaling


def _fit(inputs: DataFrame, hidden: int, seed: int, rate: float) -> NN.TrainingResult:
    width = inputs.select(F.size("f")).first()[0]
    return NN.fit_with_early_stopping(inputs.where(F.col("split") == "train"),
                                      inputs.where(F.col("split") == "validation"), [width, hidden, N_CLASSES],
                                      seed=seed, rate=rate)


# Initial gradient step of each input kind: the 1,188 sequence-summary inputs
# overshoot at a full step (validation loss rises after the first round), so
# that model starts smaller; the plateau rule halves either from there.
SEQUENCE_RATE = 0.2
MATRIX_RATE = 1.0


def train_sequence_classifier(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Emotion classifier on each clip's frame sequence; test-clip class and probabilities."""
    inputs, _ = scaled_inputs(split_clips(spark, data_dir, seed), _sequence_features)
    result = _fit(inputs, 64, seed, SEQUENCE_RATE)
    test = NN.predict_classes(result.model, inputs.where(F.col("split") == "test"))
    return test.select("clip_id", "label_id", "predicted", "probabilities")


def fit_with_early_stopping(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Per-round training and validation loss and accuracy of the sequence model, best round flagged."""
    inputs, _ = scaled_inputs(split_clips(spark, data_dir, seed), _sequence_features)
    result = _fit(inputs, 64, seed, SEQUENCE_RATE)
    return spark.createDataFrame(
        [(h["epoch"], h["loss"], h["accuracy"], h["val_loss"], h["val_accuracy"], h["is_best"]) for h in result.history],
        "epoch int, loss double, accuracy double, val_loss double, val_accuracy double, is_best boolean")


# Emotion models in declaration order: (features, hidden units, initial step).
EMOTION_MODELS = {"emotion_conv": (_matrix_features, 256, MATRIX_RATE),
                  "emotion_recurrent": (_sequence_features, 64, SEQUENCE_RATE)}


def emotion_recognition_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            seed: int = SEED) -> DataFrame:
    """Both emotion models; writes the quarantine with reasons, each model's
    history, report and confusion matrix, both models and the results CSV."""
    out_dir = out_dir or run_dir(spark, "emotion_recognition_job")
    checked = IN.validate_speech(read_table(spark, data_dir, "speech_clips"))
    checked.where(~F.col("valid")).write.parquet(os.path.join(out_dir, "quarantine"))
    split = split_clips(spark, data_dir, seed)
    names = F.array(*[F.lit(n) for n in emotion_names()])

    def train(item):
        features, hidden, rate = item
        inputs, scaling = scaled_inputs(split, features)
        return inputs, scaling, _fit(inputs, hidden, seed, rate)

    # The two models train side by side from separate threads.
    with ThreadPoolExecutor(max_workers=len(EMOTION_MODELS)) as pool:
        trained = dict(zip(EMOTION_MODELS, pool.map(train, EMOTION_MODELS.values())))
    rows = []
    for name in EMOTION_MODELS:
        inputs, scaling, result = trained[name]
        spark.createDataFrame([(name, h["epoch"], h["loss"], h["accuracy"], h["val_loss"], h["val_accuracy"])
                               for h in result.history],
                              "model string, epoch int, loss double, accuracy double, val_loss double, "
                              "val_accuracy double").write.parquet(os.path.join(out_dir, "history", name))
        test = NN.predict_classes(result.model, inputs.where(F.col("split") == "test")).select(
            F.lit(name).alias("model_name"), F.lit("emotion").alias("task"),
            F.col("label_id").alias("label"), "predicted").checkpoint()
        counts = M.confusion_counts(test)
        stats = M.class_stats(counts)
        M.classification_report(stats, class_names=F.get(names, F.col("cls"))).drop("_order").write.parquet(
            os.path.join(out_dir, "report", name))
        M.confusion_matrix(counts, stats).write.parquet(os.path.join(out_dir, "confusion", name))
        result.model.write().save(os.path.join(out_dir, "models", name))
        write_text(spark, os.path.join(out_dir, "scaling", name), json.dumps(scaling))
        acc = M.accuracy(counts).first()["accuracy"]
        wf1 = M.weighted_f1(stats).first()["weighted_f1"]
        rows.append((name, float(acc), float(wf1), float(result.best_val_accuracy), int(result.best_epoch),
                     int(result.epochs_run)))
    results = spark.createDataFrame(rows, "model string, test_accuracy double, weighted_f1 double, "
                                          "best_val_accuracy double, best_epoch int, epochs_run int")
    write_csv(results, os.path.join(out_dir, "results"), single_file=True)
    remember_run(spark, "emotion_recognition_job", data_dir, out_dir)
    return results


def score_clips(clips: DataFrame, name: str, model: MultilayerPerceptronClassificationModel,
                scaling: tuple[list[float], list[float]]) -> DataFrame:
    """Emotion and probabilities of raw feature matrices under a fitted model."""
    feats = NN.scale_vectors(EMOTION_MODELS[name][0](clips, ["clip_id"]), "f", *scaling)
    scored = NN.predict_classes(model, feats.select("clip_id", array_to_vector("f").alias("features")))
    names = F.array(*[F.lit(n) for n in emotion_names()])
    return scored.select(F.lit(name).alias("model"), "clip_id", "predicted", F.get(names, F.col("predicted")).alias("emotion"),
                         "probabilities")


def emotion_batch_scoring_job(spark: SparkSession, data_dir: str, model_path: str | None = None,
                              out_dir: str | None = None) -> DataFrame:
    """Classify every usable clip, labelled or not, with both saved models
    (``model_path`` is an output folder of the emotion workflow, which runs first if
    there is none yet); write the predictions and the rejected clips with a reason."""
    model_path = model_path or last_run(spark, "emotion_recognition_job", data_dir)
    if model_path is None:
        emotion_recognition_job(spark, data_dir, model_path := run_dir(spark, "emotion_recognition_job"))
    out_dir = out_dir or run_dir(spark, "emotion_batch_scoring_job")
    clips = read_table(spark, data_dir, "speech_clips").withColumn("reason", IN.speech_reason())
    clips.where("reason IS NOT NULL").select("clip_id", "reason").write.parquet(os.path.join(out_dir, "rejected"))
    for name in EMOTION_MODELS:
        model = MultilayerPerceptronClassificationModel.load(os.path.join(model_path, "models", name))
        scaling = json.loads(read_text(spark, os.path.join(model_path, "scaling", name)))
        score_clips(clips.where("reason IS NULL"), name, model, scaling).write.mode("append").parquet(
            os.path.join(out_dir, "predictions"))
    return spark.read.parquet(os.path.join(out_dir, "predictions"))


# Units of the recurrent network that a caller may bring: first and second LSTM layer (a direction), dense layer.
NETWORK_UNITS = (64, 32, 64)


def stand_in_network() -> list[np.ndarray]:
    """Matrices that need no training: row r, column c of matrix k, counted from 1, is 0.3 sin(rc + k)."""
    shapes = RN.matrix_shapes(SHAPE[0], *NETWORK_UNITS, N_CLASSES)
    return [0.3 * np.sin(np.outer(np.arange(1, rows + 1), np.arange(1, columns + 1)) + k) for k, (rows, columns) in enumerate(shapes, 1)]


def score_with_own_network(spark: SparkSession, data_dir: str, weights: Sequence[np.ndarray] | str | None = None) -> DataFrame:
    """Emotion of every usable clip, labelled or not, under a recurrent network trained
    elsewhere. ``weights`` are its ten matrices or a folder that holds them
    (``operators.recurrent`` tells their layout); without them a stand-in is used."""
    if isinstance(weights, str):
        weights = RN.load_matrices(spark, weights)
    matrices = RN.checked_matrices(stand_in_network() if weights is None else weights,
                                   RN.matrix_shapes(SHAPE[0], *NETWORK_UNITS, N_CLASSES))
    clips = read_table(spark, data_dir, "speech_clips").where(IN.speech_reason().isNull()).select("clip_id", "features")
    return RN.classify_sequences(clips, "features", SHAPE, matrices).select("clip_id", "predicted", "probabilities")
