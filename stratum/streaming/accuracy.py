"""Per-model accuracy kept current while predictions stream in.

A later score of the same (model, record) replaces the earlier one, even when it
arrives in a later micro-batch. The stream is aggregated by (model, record) in
Spark's own checkpointed state: the largest (scored_at, prediction_id) with
whether it was right. Copies of a prediction change nothing. Each micro-batch
writes the pairs it changed under its batch id (a replayed batch overwrites its
own part), and the accuracy table takes the latest state of every pair.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.operators.predictions import truth_table
from stratum.sources.storage import exists
from stratum.sources.tables import read_table
from stratum.streaming.sources import stream_table

PAIR = ["model_name", "record_id", "task"]


def latest_outcomes(predictions: DataFrame, truth: DataFrame) -> DataFrame:
    """Each pair's current prediction, as a struct led by its scoring time, from a
    stream or table of predictions."""
    correct = (F.col("predicted") == F.col("label")).cast("int").alias("correct")
    return predictions.join(truth, ["task", "record_id"]).groupBy(*PAIR).agg(
        F.max(F.struct("scored_at", "prediction_id", correct)).alias("last"))


def accuracy_table(spark: SparkSession, changes_path: str) -> DataFrame:
    pairs = spark.read.parquet(changes_path).groupBy(*PAIR).agg(F.max("last").alias("last"))
    out = pairs.groupBy("model_name", "task").agg(F.count(F.lit(1)).alias("n"), F.sum("last.correct").alias("n_correct"))
    return out.select("model_name", "task", "n", "n_correct", (F.col("n_correct") / F.col("n")).alias("accuracy"))


def run_accuracy_stream(spark: SparkSession, source_dir: str, data_dir: str, work_dir: str,
                        pattern: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every available prediction file, then return the accuracy table.

    Calling it again with the same ``work_dir`` resumes from the checkpoint.
    """
    truth = truth_table(read_table(spark, data_dir, "credit_applications"),
                        read_table(spark, data_dir, "speech_clips"), read_table(spark, data_dir, "digit_images"))
    stream = stream_table(spark, source_dir, "prediction_log", pattern, max_files_per_trigger)
    changes_path = os.path.join(work_dir, "changes")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            os.path.join(changes_path, f"batch_id={batch_id}"))

    q = (latest_outcomes(stream, truth).writeStream.outputMode("update").foreachBatch(sink)
         .option("checkpointLocation", os.path.join(work_dir, "checkpoint")).trigger(availableNow=True).start())
    q.awaitTermination()
    if not exists(spark, changes_path):
        return spark.createDataFrame([], "model_name string, task string, n long, n_correct long, accuracy double")
    return accuracy_table(spark, changes_path)
