"""Training-log analysis: run summaries, long-form curves, early-stopping
points and the learning-rate schedule of a plateau rule.

A run's epochs are ordered by epoch number, never by arrival time, so late
records give the same answer. Summaries are single aggregates with
``max_by``/``min_by``; the early-stopping rule is a running minimum over each
run's epochs; the plateau rule carries state from epoch to epoch (best value,
wait counter, rate), so it folds each run's ordered epochs with ``aggregate``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["loss", "accuracy", "val_loss", "val_accuracy"]


def run_summary(log: DataFrame) -> DataFrame:
    """Per run: epochs logged, last epoch, best validation accuracy and its first
    epoch, and the loss and validation loss of the last epoch."""
    best_key = F.when(F.col("val_accuracy").isNotNull(), F.struct(-F.col("val_accuracy"), F.col("epoch")))
    return log.groupBy("run_id").agg(
        F.first("model_name").alias("model_name"),
        F.count_distinct("epoch").cast("int").alias("epochs_logged"),
        F.max("epoch").cast("int").alias("last_epoch"),
        F.max("val_accuracy").alias("best_val_accuracy"),
        F.min_by("epoch", best_key).cast("int").alias("best_epoch"),
        F.max_by(F.struct("loss", "val_loss"), F.col("epoch")).alias("_final"),
    ).select("run_id", "model_name", "epochs_logged", "last_epoch", "best_val_accuracy", "best_epoch",
             F.col("_final.loss").alias("final_loss"), F.col("_final.val_loss").alias("final_val_loss"))


def curves_long(log: DataFrame) -> DataFrame:
    """One row per (run, epoch, series) with a non-null value."""
    cells = F.array(*[F.struct(F.lit(s).alias("series"), F.col(s).cast("double").alias("value")) for s in SERIES])
    return log.select("run_id", "epoch", "model_name", F.explode(cells).alias("c")).select(
        "run_id", "epoch", F.col("c.series").alias("series"), "model_name", F.col("c.value").alias("value")
    ).where(F.col("value").isNotNull())


def early_stop_points(log: DataFrame, patience: int = 8, metric: str = "val_loss") -> DataFrame:
    """Per run: the first epoch at least ``patience`` epochs past the last strict
    improvement of ``metric`` (lower is better), and the best epoch before it."""
    ordered = Window.partitionBy("run_id").orderBy("epoch")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    v = F.col(metric)
    prev_min = F.min(v).over(before)
    rows = log.withColumn("_improves", v.isNotNull() & (prev_min.isNull() | (v < prev_min)))
    rows = rows.withColumn("_last", F.max(F.when(F.col("_improves"), F.struct("epoch", metric))).over(upto))
    stop_cond = F.col("_last").isNotNull() & (F.col("epoch") - F.col("_last.epoch") >= patience)
    per_run = rows.groupBy("run_id").agg(
        F.first("model_name").alias("model_name"),
        F.min_by(F.struct("epoch", "_last"), F.when(stop_cond, F.col("epoch"))).alias("_stop"),
        F.max(F.when(F.col("_improves"), F.struct("epoch", metric))).alias("_best_all"),
    )
    best = F.coalesce(F.col("_stop._last"), F.col("_best_all"))
    return per_run.select(
        "run_id", "model_name", F.col("_stop.epoch").cast("int").alias("stop_epoch"),
        best["epoch"].cast("int").alias("best_epoch"), best[metric].alias(f"best_{metric}"))


def plateau_schedule(log: DataFrame, initial_rate: float = 0.001, patience: int = 4, factor: float = 0.5,
                     min_delta: float = 1e-4, metric: str = "val_loss") -> DataFrame:
    """Per (run, epoch): the rate after the epoch under halving on a plateau.

    State (best, wait, rate) starts at (+inf, 0, initial_rate). An epoch whose
    metric is below best − min_delta resets wait and becomes best; otherwise
    wait grows, and reaching ``patience`` multiplies the rate by ``factor`` and
    resets wait.
    """
    runs = log.groupBy("run_id").agg(F.array_sort(F.collect_list(F.struct("epoch", metric))).alias("_e"))
    init = F.struct(F.lit(float("inf")).alias("best"), F.lit(0).alias("wait"),
                    F.lit(float(initial_rate)).alias("rate"),
                    F.array().cast(f"array<struct<epoch:int,{metric}:double,rate_after:double>>").alias("out"))

    def step(acc, e):
        v = e[metric]
        better = v.isNotNull() & (v < acc["best"] - F.lit(min_delta))
        wait = F.when(better, F.lit(0)).otherwise(acc["wait"] + 1)
        halve = ~better & (wait >= patience)
        rate = F.when(halve, acc["rate"] * F.lit(factor)).otherwise(acc["rate"])
        wait = F.when(halve, F.lit(0)).otherwise(wait)
        best = F.when(better, v).otherwise(acc["best"])
        row = F.struct(e["epoch"].alias("epoch"), v.alias(metric), rate.alias("rate_after"))
        return F.struct(best.alias("best"), wait.alias("wait"), rate.alias("rate"),
                        F.concat(acc["out"], F.array(row)).alias("out"))

    folded = runs.select("run_id", F.aggregate("_e", init, step)["out"].alias("_out"))
    return folded.select("run_id", F.explode("_out").alias("r")).select(
        "run_id", F.col("r.epoch").cast("int").alias("epoch"), F.col(f"r.{metric}").alias(metric),
        F.col("r.rate_after").alias("rate_after"))
