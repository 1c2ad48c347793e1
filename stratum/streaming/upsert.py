"""A keyed table of each model's current prediction per record, merged by upsert.

The table holds one row per (model_name, record_id): the prediction with the
latest scored_at (ties to the larger prediction_id) and the distinct prediction
ids seen for the pair. A merge reduces its increment to such rows for each month
of scoring and appends them as Parquet; it reads and rewrites nothing else. Readers
combine them by one keyed aggregate. Reducing and combining are idempotent and
order-free, so re-running an increment, or merging increments in any order or
grouping, gives the same table. Spark commits an append as a whole, so one that
died half-way is never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEY = ["model_name", "record_id"]
SCHEMA = ("model_name string, record_id long, p struct<scored_at: timestamp, prediction_id: long, task: string, predicted: int, "
          "score: double, probabilities: array<double>>, ids array<long>")


def _combine(rows: DataFrame, *by: str) -> DataFrame:
    # collect_set merges equal id lists inside the map-side step, so repeated
    # deliveries of one prediction never pile up in one task.
    return rows.groupBy(*KEY, *by).agg(F.max("p").alias("p"), F.array_distinct(F.flatten(F.collect_set("ids"))).alias("ids"))


def merge(table_path: str, increment: DataFrame) -> None:
    """Upsert ``increment`` (prediction_log rows) into the table."""
    rows = increment.select(*KEY, F.date_format("scored_at", "yyyy-MM").alias("month"), F.struct(
        "scored_at", "prediction_id", "task", "predicted", "score", "probabilities").alias("p"), F.array("prediction_id").alias("ids"))
    _combine(rows, "month").write.mode("append").partitionBy("month").parquet(table_path)


def read_latest(spark: SparkSession, table_path: str) -> DataFrame:
    return _combine(spark.read.schema(SCHEMA).parquet(table_path)).select(
        *KEY, "p.task", "p.prediction_id", "p.scored_at", "p.predicted", "p.score", "p.probabilities",
        F.size("ids").cast("long").alias("times_scored"))
