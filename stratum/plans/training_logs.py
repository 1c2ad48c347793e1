"""Jobs over the training-epoch log (records counted once per log_id)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratum.operators import history as H
from stratum.sources.tables import training_log


def training_history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: epochs logged, best validation accuracy and its epoch, final losses."""
    return H.run_summary(training_log(spark, data_dir))


def training_curves_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four learning curves of every run, one value per row."""
    return H.curves_long(training_log(spark, data_dir))


def early_stop_points(spark: SparkSession, data_dir: str, patience: int = 8) -> DataFrame:
    """Per run: the epoch early stopping with patience 8 would stop at, and the best epoch before it."""
    return H.early_stop_points(training_log(spark, data_dir), patience)


def plateau_lr_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and epoch: the learning rate after halving on four-epoch validation plateaus."""
    return H.plateau_schedule(training_log(spark, data_dir))


LOG_SQL = "WITH log AS (SELECT DISTINCT ON (log_id) * FROM training_epochs)\n"

TRAINING_HISTORY_SUMMARY_SQL = LOG_SQL + """
SELECT run_id, any_value(model_name) AS model_name, count(DISTINCT epoch)::INT AS epochs_logged,
       max(epoch)::INT AS last_epoch, max(val_accuracy) AS best_val_accuracy,
       min(epoch) FILTER (WHERE val_accuracy = (SELECT max(val_accuracy) FROM log l2 WHERE l2.run_id = log.run_id))::INT
         AS best_epoch,
       arg_max({'l': loss, 'v': val_loss}, epoch).l AS final_loss,
       arg_max({'l': loss, 'v': val_loss}, epoch).v AS final_val_loss
FROM log GROUP BY run_id"""

TRAINING_CURVES_LONG_SQL = LOG_SQL + """
SELECT run_id, epoch, series, model_name, value FROM (
  SELECT run_id, epoch, model_name, 'loss' AS series, loss AS value FROM log
  UNION ALL SELECT run_id, epoch, model_name, 'accuracy', accuracy FROM log
  UNION ALL SELECT run_id, epoch, model_name, 'val_loss', val_loss FROM log
  UNION ALL SELECT run_id, epoch, model_name, 'val_accuracy', val_accuracy FROM log)
WHERE value IS NOT NULL"""

EARLY_STOP_POINTS_SQL = LOG_SQL + """
, m AS (SELECT *, min(val_loss) OVER (PARTITION BY run_id ORDER BY epoch
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_min FROM log)
, i AS (SELECT *, val_loss IS NOT NULL AND (prev_min IS NULL OR val_loss < prev_min) AS improves FROM m)
, l AS (SELECT *, max(CASE WHEN improves THEN epoch END) OVER (PARTITION BY run_id ORDER BY epoch
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_imp FROM i)
, s AS (SELECT run_id, any_value(model_name) AS model_name,
               min(epoch) FILTER (WHERE last_imp IS NOT NULL AND epoch - last_imp >= 8) AS stop_epoch FROM l
        GROUP BY run_id)
, b AS (SELECT s.run_id, any_value(s.model_name) AS model_name, any_value(s.stop_epoch) AS stop_epoch,
               max(l.epoch) FILTER (WHERE l.improves AND (s.stop_epoch IS NULL OR l.epoch <= s.stop_epoch))
                 AS best_epoch
        FROM s JOIN l USING (run_id) GROUP BY s.run_id)
SELECT b.run_id, b.model_name, b.stop_epoch::INT AS stop_epoch, b.best_epoch::INT AS best_epoch,
       l.val_loss AS best_val_loss
FROM b LEFT JOIN l ON l.run_id = b.run_id AND l.epoch = b.best_epoch"""

PLATEAU_LR_SCHEDULE_SQL = LOG_SQL.replace("WITH ", "WITH RECURSIVE ", 1) + """
, o AS (SELECT run_id, epoch, val_loss, row_number() OVER (PARTITION BY run_id ORDER BY epoch) AS k FROM log)
, r AS (
  SELECT run_id, k, epoch, val_loss,
         CASE WHEN val_loss IS NOT NULL AND val_loss < 'inf'::DOUBLE - 0.0001 THEN val_loss ELSE 'inf'::DOUBLE END AS best,
         CASE WHEN val_loss IS NOT NULL THEN 0 ELSE 1 END AS wait, 0.001::DOUBLE AS rate
  FROM o WHERE k = 1
  UNION ALL
  SELECT o.run_id, o.k, o.epoch, o.val_loss,
         CASE WHEN o.val_loss IS NOT NULL AND o.val_loss < r.best - 0.0001 THEN o.val_loss ELSE r.best END,
         CASE WHEN o.val_loss IS NOT NULL AND o.val_loss < r.best - 0.0001 THEN 0
              WHEN r.wait + 1 >= 4 THEN 0 ELSE r.wait + 1 END,
         CASE WHEN NOT (o.val_loss IS NOT NULL AND o.val_loss < r.best - 0.0001) AND r.wait + 1 >= 4
              THEN r.rate * 0.5 ELSE r.rate END
  FROM r JOIN o ON o.run_id = r.run_id AND o.k = r.k + 1
)
SELECT run_id, epoch, val_loss, rate AS rate_after FROM r"""
