"""Current predictions and their ground truth.

A deployed model may write the same prediction twice and may re-score a record
later with a new prediction. The *current* prediction of a (model, record)
pair is its row with the latest ``scored_at``, ties going to the larger
``prediction_id``; repeated deliveries of one prediction are identical copies
and collapse in the same step.

Truth comes from the scored record's own table: ``creditworthy`` of the
application, the alphabetical code of the clip's emotion, or the digit label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.sources.tables import emotion_code

PREDICTION_FIELDS = ["scored_at", "prediction_id", "predicted", "score", "probabilities"]


def current_predictions(log: DataFrame, partition_keys: tuple[str, ...] = (),
                        fields: tuple[str, ...] | None = None) -> DataFrame:
    """One row per (model_name, record_id): the latest score, ties to the larger id.

    The pair's rows are reduced with ``max`` of a struct led by (scored_at,
    prediction_id), with a map-side partial step, so repeated deliveries
    collapse before the shuffle however many copies one prediction has.
    ``partition_keys`` may name keys to hash-partition the log on first (saving
    the later join a shuffle when copies are known to be rare). ``fields``
    limits the carried columns (the ordering keys are always kept) so the scan
    reads only those.
    """
    wanted = PREDICTION_FIELDS if fields is None else ["scored_at", "prediction_id", *fields]
    fields = [c for c in PREDICTION_FIELDS if c in log.columns and c in wanted]
    keyed = log.repartition(*partition_keys) if partition_keys else log
    latest = keyed.groupBy("task", "record_id", "model_name").agg(F.max(F.struct(*fields)).alias("_p"))
    return latest.select("model_name", "task", "record_id", *[F.col(f"_p.{c}").alias(c) for c in fields])


def truth_table(applications: DataFrame | None, clips: DataFrame | None, images: DataFrame | None) -> DataFrame:
    """(task, record_id, label) for every record with a known class.

    Raw application deliveries may repeat; the union is reduced per key with a
    map-side combine, which also leaves it partitioned for the join.
    """
    parts = []
    if applications is not None:
        parts.append(applications.select(F.lit("credit").alias("task"), F.col("application_id").alias("record_id"),
                                         F.col("creditworthy").cast("int").alias("label")))
    if clips is not None:
        parts.append(clips.select(F.lit("emotion").alias("task"), F.col("clip_id").alias("record_id"),
                                  emotion_code("emotion").alias("label")))
    if images is not None:
        parts.append(images.select(F.lit("digits").alias("task"), F.col("image_id").alias("record_id"),
                                   F.col("label").cast("int").alias("label")))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.where(F.col("label").isNotNull()).groupBy("task", "record_id").agg(F.max("label").alias("label"))


def align_predictions(current: DataFrame, truth: DataFrame) -> DataFrame:
    """Pair each current prediction with its record's truth; unknown truth is left out."""
    out = current.join(truth, on=["task", "record_id"], how="inner")
    return out.withColumn("correct", F.col("predicted") == F.col("label"))
