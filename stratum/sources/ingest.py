"""Validation of tensor tables on ingest: every row gets the first failing
check as its reason, or none; valid rows and the quarantine are written as
separate tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.sources.tables import canonical_emotion, emotion_code

SPEECH_SHAPE = (132, 100)
DIGIT_SHAPE = (8, 8)


def first_failure(checks: list[tuple[str, Column]]) -> Column:
    """The name of the first check whose failure condition holds, else null."""
    out = None
    for name, failed in checks:
        cond = F.coalesce(failed, F.lit(True))
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out.otherwise(F.lit(None).cast("string"))


def speech_checks(coeffs: int = SPEECH_SHAPE[0], frames: int = SPEECH_SHAPE[1]) -> list[tuple[str, Column]]:
    feats = F.col("features")
    return [
        ("missing_features", feats.isNull()),
        ("wrong_shape", (F.col("n_coeffs") != coeffs) | (F.col("n_frames") != frames)
         | (F.size(feats) != F.col("n_coeffs") * F.col("n_frames"))),
        ("nan_values", F.exists(feats, lambda x: F.isnan(x))),
        ("bad_label", canonical_emotion("emotion").isNull()),
    ]


def validate_speech(clips: DataFrame) -> DataFrame:
    reason = first_failure(speech_checks())
    return clips.select(
        "clip_id", "speaker_id", canonical_emotion("emotion").alias("label"), emotion_code("emotion").alias("label_id"),
        reason.isNull().alias("valid"), reason.alias("reason"), "features")


def whole(x: Column) -> Column:
    return x == F.floor(x)


def digit_checks(height: int = DIGIT_SHAPE[0], width: int = DIGIT_SHAPE[1], max_value: float = 16.0):
    px = F.col("pixels")
    return [
        ("missing_pixels", px.isNull()),
        ("wrong_shape", (F.col("height") != height) | (F.col("width") != width) | (F.size(px) != height * width)),
        ("out_of_range", F.exists(px, lambda x: x.isNull() | F.isnan(x) | (x < 0) | (x > max_value) | ~whole(x))),
        ("bad_label", F.col("label").isNull() | ~F.col("label").between(0, 9)),
    ]


def validate_digits(images: DataFrame) -> DataFrame:
    reason = first_failure(digit_checks())
    return images.select("image_id", "writer_id", "label", reason.isNull().alias("valid"), reason.alias("reason"),
                         "pixels")


def write_split(checked: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write valid rows to ``out_dir/valid`` and the quarantine to ``out_dir/quarantine``."""
    checked = checked.persist()
    valid_path, quarantine_path = os.path.join(out_dir, "valid"), os.path.join(out_dir, "quarantine")
    checked.where(F.col("valid")).drop("reason").write.mode("errorifexists").parquet(valid_path)
    checked.where(~F.col("valid")).write.mode("errorifexists").parquet(quarantine_path)
    checked.unpersist()
    return valid_path, quarantine_path


def valid_clips(clips: DataFrame) -> DataFrame:
    """Clean speech clips with ``label`` and ``label_id``."""
    return validate_speech(clips).where(F.col("valid")).drop("valid", "reason")


def readable_digits(images: DataFrame) -> DataFrame:
    """Digit images with clean pixels, labelled or not."""
    return images.where(first_failure(digit_checks()[:-1]).isNull())


def unreadable_digits(images: DataFrame) -> DataFrame:
    """image_id and the first failing check of each image that is not readable."""
    return images.select("image_id", first_failure(digit_checks()[:-1]).alias("reason")).where("reason IS NOT NULL")


def speech_reason() -> Column:
    """Why a clip's matrix cannot be used, whatever its label; null for a usable one."""
    finite = F.exists("features", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return first_failure([*speech_checks()[:2], ("not_finite", finite)])


def valid_digits(images: DataFrame) -> DataFrame:
    """Clean digit images: 64 whole-number pixels in 0-16 and a label 0-9."""
    return validate_digits(images).where(F.col("valid")).drop("valid", "reason")
