"""Early-stopping points of training runs, watched as the epoch log streams in.

Records of a run can arrive hours after later epochs of the same run, so the
decision is recomputed from the run's epochs in epoch order whenever a record
arrives. State per run (its epochs and validation losses, kept in Spark's
checkpointed state store) expires 72 hours of log time after the run's last
record, bounding state to recent runs. Every micro-batch writes the runs it
changed under its batch id; the result table keeps each run's latest row.
"""

from __future__ import annotations

import json
import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from stratum.sources.storage import exists
from stratum.streaming.sources import stream_table

STATE_SCHEMA = "model_name string, epochs string, last_logged long"
OUT_SCHEMA = "run_id long, model_name string, stop_epoch int, best_epoch int, best_val_loss double"
LATENESS_HOURS = 72


def early_stop_of(epochs: dict[int, float | None], patience: int = 8) -> tuple:
    """(stop_epoch, best_epoch, best_val_loss) for one run's epochs."""
    best_val, last = None, None
    for e in sorted(epochs):
        v = epochs[e]
        if v is not None and (best_val is None or v < best_val):
            best_val, last = v, e
        if last is not None and e - last >= patience:
            return e, last, epochs[last]
    return None, last, (epochs[last] if last is not None else None)


def _update(key, batches, state):
    (run_id,) = key
    if state.hasTimedOut:
        state.remove()
        return
    model, epochs, last_logged = None, {}, 0
    if state.exists:
        model, raw, last_logged = state.get
        epochs = {int(k): v for k, v in json.loads(raw).items()}
    for pdf in batches:
        for row in pdf.itertuples(index=False):
            model = row.model_name
            v = None if pd.isna(row.val_loss) else float(row.val_loss)
            epochs[int(row.epoch)] = v
            last_logged = max(last_logged, int(row.logged_ms))
    state.update((model, json.dumps(epochs), last_logged))
    expiry = last_logged + LATENESS_HOURS * 3600 * 1000
    state.setTimeoutTimestamp(max(expiry, state.getCurrentWatermarkMs() + 1))
    stop, best, best_val = early_stop_of(epochs)
    yield pd.DataFrame([(run_id, model, stop, best, best_val)],
                       columns=["run_id", "model_name", "stop_epoch", "best_epoch", "best_val_loss"])


def early_stop_updates(log: DataFrame) -> DataFrame:
    # Copies of a record are identical, logged_at included, so de-duplicating on
    # (log_id, logged_at) under the watermark lets the seen-key state expire.
    rows = log.withWatermark("logged_at", f"{LATENESS_HOURS} hours").dropDuplicates(["log_id", "logged_at"]).select(
        "run_id", "model_name", "epoch", "val_loss", "logged_at",
        (F.unix_micros("logged_at") / 1000).cast("long").alias("logged_ms"))
    return rows.groupBy("run_id").applyInPandasWithState(
        _update, OUT_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.EventTimeTimeout)


def run_early_stop_stream(spark: SparkSession, source_dir: str, work_dir: str, pattern: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    stream = stream_table(spark, source_dir, "training_epochs", pattern, max_files_per_trigger)
    out_path = os.path.join(work_dir, "updates")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            os.path.join(out_path, f"batch_id={batch_id}"))

    q = (early_stop_updates(stream).writeStream.foreachBatch(sink).outputMode("update")
         .option("checkpointLocation", os.path.join(work_dir, "checkpoint")).trigger(availableNow=True).start())
    q.awaitTermination()
    if not exists(spark, out_path):
        return spark.createDataFrame([], OUT_SCHEMA)
    updates = spark.read.parquet(out_path)
    latest = updates.groupBy("run_id").agg(F.max_by(F.struct(*[c for c in updates.columns if c != "run_id"]),
                                                    F.col("batch_id")).alias("r"))
    return latest.select("run_id", "r.model_name", F.col("r.stop_epoch").cast("int").alias("stop_epoch"),
                         F.col("r.best_epoch").cast("int").alias("best_epoch"), "r.best_val_loss")
