"""Declared schemas and readers for the classification tables.

Every table is read with its declared schema rather than an inferred one, so a
file with a drifted column type fails loudly instead of silently changing the
meaning of a query, and Parquet column pruning and filter push-down apply.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.functions.scalar import strip_text

L, I, D, S, TS = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The 13 numeric credit inputs, in schema order.
CREDIT_NUMERIC = [
    "age", "income", "employment_years", "num_credit_lines", "credit_utilisation",
    "num_late_payments", "num_defaults", "total_debt", "monthly_expenses", "savings",
    "loan_amount", "loan_duration_months", "credit_score",
]
# The three credit category columns, in schema order.
CREDIT_CATEGORIES = ["education", "employment_status", "marital_status"]
# The 16 credit inputs, age through marital_status.
CREDIT_INPUTS = CREDIT_NUMERIC + CREDIT_CATEGORIES

SCHEMAS: dict[str, T.StructType] = {
    "credit_applications": _schema(
        ("application_id", L), ("applicant_id", L), ("broker_id", L),
        ("submitted_at", TS), ("received_at", TS),
        ("age", L), ("income", L), ("employment_years", L), ("num_credit_lines", L),
        ("credit_utilisation", D), ("num_late_payments", L), ("num_defaults", L),
        ("total_debt", L), ("monthly_expenses", L), ("savings", L), ("loan_amount", L),
        ("loan_duration_months", L), ("credit_score", L),
        ("education", S), ("employment_status", S), ("marital_status", S),
        ("creditworthy", I), ("notes", S),
    ),
    "speech_clips": _schema(
        ("clip_id", L), ("speaker_id", L), ("recorded_at", TS), ("emotion", S),
        ("sample_rate_hz", I), ("n_coeffs", I), ("n_frames", I),
        ("features", T.ArrayType(T.FloatType(), True)), ("source_path", S),
    ),
    "digit_images": _schema(
        ("image_id", L), ("writer_id", L), ("captured_at", TS), ("label", I),
        ("height", I), ("width", I), ("pixels", T.ArrayType(T.FloatType(), True)),
    ),
    "training_epochs": _schema(
        ("log_id", L), ("run_id", L), ("model_name", S), ("epoch", I),
        ("loss", D), ("accuracy", D), ("val_loss", D), ("val_accuracy", D),
        ("logged_at", TS),
    ),
    "prediction_log": _schema(
        ("prediction_id", L), ("model_name", S), ("task", S), ("record_id", L),
        ("scored_at", TS), ("predicted", I), ("score", D),
        ("probabilities", T.ArrayType(D, True)),
    ),
    "model_catalog": _schema(
        ("model_name", S), ("task", S), ("declared_order", I), ("family", S),
        ("max_depth", I), ("n_estimators", I), ("max_epochs", I), ("batch_size", I),
        ("learning_rate", D),
    ),
    "category_ranks": _schema(("attribute", S), ("category", S), ("rank", I)),
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def distinct_by_key(df: DataFrame, key: str | list[str]) -> DataFrame:
    """One row per key, for tables whose rows equal in the key are identical copies.

    ``dropDuplicates`` plans as a hash aggregate with a map-side partial step, so
    copies collapse before the shuffle.
    """
    return df.dropDuplicates([key] if isinstance(key, str) else list(key))


def applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit applications, one row per application_id."""
    return distinct_by_key(read_table(spark, data_dir, "credit_applications"), "application_id")


def training_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training epochs, one row per log_id."""
    return distinct_by_key(read_table(spark, data_dir, "training_epochs"), "log_id")


def emotion_names() -> list[str]:
    # The eight emotion classes, in their alphabetical code order 0-7.
    return ["angry", "calm", "disgust", "fearful", "happy", "neutral", "sad", "surprised"]


def canonical_emotion(col: str = "emotion") -> F.Column:
    """Emotion trimmed and lower-cased when it is one of the eight names, else null."""
    c = F.lower(strip_text(col))
    return F.when(c.isin(emotion_names()), c)


def emotion_code(col: str = "emotion") -> F.Column:
    """0-based alphabetical code of the canonical emotion, null when unknown."""
    names = F.array(*[F.lit(n) for n in emotion_names()])
    c = canonical_emotion(col)
    return F.when(c.isNotNull(), (F.array_position(names, c) - 1).cast("int"))
