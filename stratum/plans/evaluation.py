"""Evaluation jobs over the prediction log.

Each job reads the prediction log and the scored records' tables from a data
folder, keeps each (model, record) pair's current prediction, attaches the
record's true class and reports one family of metrics for every deployed
model. SQL twins of the exact metrics sit beside the jobs; they state the
same results over the same tables for engines such as DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.operators import metrics as M
from stratum.operators.predictions import align_predictions, current_predictions, truth_table
from stratum.sources.tables import emotion_names, read_table

TASKS = ("credit", "emotion", "digits")


COUNTS = ("predicted",)
SCORES = ("predicted", "score")
PROBS = ("predicted", "probabilities")


def aligned_predictions(spark: SparkSession, data_dir: str, tasks: tuple[str, ...] = TASKS,
                        fields: tuple[str, ...] | None = None) -> DataFrame:
    """Current predictions of the given tasks with the true class of each record.

    ``fields`` names the prediction columns a job needs, so the scan of the log
    reads only those (counting metrics never read the probability arrays)."""
    log = read_table(spark, data_dir, "prediction_log")
    if set(tasks) != set(TASKS):
        log = log.where(F.col("task").isin(list(tasks)))
    apps = read_table(spark, data_dir, "credit_applications") if "credit" in tasks else None
    clips = read_table(spark, data_dir, "speech_clips") if "emotion" in tasks else None
    images = read_table(spark, data_dir, "digit_images") if "digits" in tasks else None
    return align_predictions(current_predictions(log, fields=fields), truth_table(apps, clips, images))


def align_predictions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current prediction with its record's true class and a right-or-wrong flag."""
    a = aligned_predictions(spark, data_dir, fields=COUNTS)
    return a.select("prediction_id", "model_name", "task", "record_id", "label", "predicted", "correct")


def accuracy_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of correct current predictions of every deployed model."""
    counts = M.confusion_counts(aligned_predictions(spark, data_dir, fields=COUNTS))
    return M.accuracy(counts).select("model_name", "task", "n", "n_correct", "accuracy")


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, precision, recall and F1 of class 1 for every credit model."""
    counts = M.confusion_counts(aligned_predictions(spark, data_dir, ("credit",), COUNTS), ["model_name"])
    return M.binary_metrics(counts, ["model_name"]).select(
        "model_name", "tp", "fp", "fn", "tn", "precision", "recall", "f1")


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support-weighted and macro F1 of every deployed model."""
    stats = M.class_stats(M.confusion_counts(aligned_predictions(spark, data_dir, fields=COUNTS)))
    return M.weighted_f1(stats).select("model_name", "task", "weighted_f1", "macro_f1")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense confusion counts of every deployed model over the classes it has seen, zeros included."""
    counts = M.confusion_counts(aligned_predictions(spark, data_dir, fields=COUNTS), ["model_name"])
    stats = M.class_stats(counts, ["model_name"])
    return M.confusion_matrix(counts, stats, ["model_name"]).select(
        "model_name", F.col("actual").cast("int"), F.col("predicted").cast("int"), "n")


def _class_name() -> F.Column:
    names = F.array(*[F.lit(n) for n in emotion_names()])
    return F.when(F.col("task") == "emotion", F.get(names, F.col("cls")))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with accuracy, macro and weighted rows."""
    stats = M.class_stats(M.confusion_counts(aligned_predictions(spark, data_dir, fields=COUNTS)))
    rep = M.classification_report(stats, class_names=_class_name())
    return rep.select("model_name", "row_label", "precision", "recall", "f1", "support")


def per_class_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall of every true class of every deployed model."""
    stats = M.class_stats(M.confusion_counts(aligned_predictions(spark, data_dir, fields=COUNTS)))
    return M.per_class_accuracy(stats).select(
        "model_name", F.col("label").cast("int"), "n", "n_correct", "accuracy")


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean negative log probability of the true class of every deployed model."""
    return M.log_loss(aligned_predictions(spark, data_dir, fields=PROBS), ["model_name"]).select("model_name", "n", "log_loss")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of every credit model: the origin and one point per distinct score, collinear points dropped."""
    return M.roc_curve(aligned_predictions(spark, data_dir, ("credit",), SCORES), ["model_name"]).select(
        "model_name", "point", "threshold", "fpr", "tpr")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of every credit model, ties counting half."""
    return M.roc_auc(aligned_predictions(spark, data_dir, ("credit",), SCORES), ["model_name"]).select(
        "model_name", "n_pos", "n_neg", "roc_auc")


def approximate_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of every credit model within 0.002, from bounded score bins."""
    return M.approximate_roc_auc(aligned_predictions(spark, data_dir, ("credit",), SCORES), ["model_name"]).select(
        "model_name", "n_pos", "n_neg", "roc_auc")


def model_metrics(aligned: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per model: task, declared order, n, accuracy, weighted F1 and, for
    binary-scored models, precision, recall, F1 of class 1 and ROC AUC."""
    counts = M.confusion_counts(aligned).cache()
    acc = M.accuracy(counts)
    wf1 = M.weighted_f1(M.class_stats(counts))
    binary = M.binary_metrics(counts.where(F.col("task") == "credit")).select(
        "model_name", "precision", "recall", "f1")
    auc = M.roc_auc(aligned.where(F.col("task") == "credit"), ["model_name"]).select("model_name", "roc_auc")
    out = (acc.join(wf1.select("model_name", "weighted_f1"), "model_name", "left")
              .join(binary, "model_name", "left").join(auc, "model_name", "left")
              .join(catalog.select("model_name", "declared_order"), "model_name", "left"))
    return out


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline metrics of every deployed model with its declared order."""
    board = model_metrics(aligned_predictions(spark, data_dir, fields=SCORES), read_table(spark, data_dir, "model_catalog"))
    return board.select("model_name", "task", F.col("declared_order").cast("int"), "n", "accuracy", "weighted_f1",
                        "precision", "recall", "f1", "roc_auc")


def pick_best(board: DataFrame, group: str = "task", name: str = "model_name") -> DataFrame:
    """Winner per task: credit by AUC rounded half-to-even to 4 places, others by
    accuracy; equal values go to the lower declared order."""
    value = F.when(F.col("task") == "credit", F.bround("roc_auc", 4)).otherwise(F.col("accuracy"))
    metric = F.when(F.col("task") == "credit", F.lit("roc_auc")).otherwise(F.lit("accuracy"))
    ranked = board.withColumns({"value": value, "metric": metric})
    # One row per model: a window per task over this small table is cheap.
    w = Window.partitionBy(group).orderBy(F.col("value").desc_nulls_last(), F.col("declared_order").asc_nulls_last(),
                                          F.col(name))
    return ranked.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each task's winner: credit by AUC rounded to 4 places, others by accuracy, ties to the first declared."""
    board = model_metrics(aligned_predictions(spark, data_dir, fields=SCORES), read_table(spark, data_dir, "model_catalog"))
    return pick_best(board).select("task", "model_name", "metric", "value")


def utc_day(ts: F.Column) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def daily_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of every deployed model for each UTC day it scored."""
    a = aligned_predictions(spark, data_dir, fields=COUNTS).withColumn("day", utc_day(F.col("scored_at")))
    return M.accuracy(M.confusion_counts(a, ["model_name", "day"]), ["model_name", "day"]).select(
        "model_name", "day", "n", "n_correct", "accuracy")


def writer_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error rate per (digit model, writer). The grouping is skewed (one writer
    holds a tenth of the images) but is an aggregate with a map-side combine,
    so the hot writer never gathers raw rows in one task."""
    log = read_table(spark, data_dir, "prediction_log").where(F.col("task") == "digits")
    images = read_table(spark, data_dir, "digit_images").where(F.col("label").isNotNull())
    cur = current_predictions(log, fields=COUNTS)
    j = cur.join(images.select(F.col("image_id").alias("record_id"), "writer_id", "label"), "record_id")
    out = j.groupBy("model_name", "writer_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("predicted") != F.col("label"), 1).otherwise(0)).cast("long").alias("n_wrong"))
    return out.withColumn("error_rate", F.col("n_wrong") / F.col("n"))


def roc_auc_by_broker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC per (credit model, broker); a missing broker is one group. The
    dominant broker is handled by the range-bucketed running sums."""
    log = read_table(spark, data_dir, "prediction_log").where(F.col("task") == "credit")
    apps = read_table(spark, data_dir, "credit_applications").select(
        F.col("application_id").alias("record_id"), "broker_id", F.col("creditworthy").alias("label")
    ).dropDuplicates(["record_id"]).where(F.col("label").isNotNull())
    cur = current_predictions(log, fields=SCORES).where(F.col("score").isNotNull())
    a = cur.join(apps, "record_id")
    return M.roc_auc(a, ["model_name", "broker_id"]).select("model_name", "broker_id", "n_pos", "n_neg", "roc_auc")


def calibration_by_model(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Reliability of each credit model's current scores: per score tenth, the
    mean score against the observed share of class 1."""
    a = aligned_predictions(spark, data_dir, ("credit",), SCORES)
    return M.calibration_bins(a, ["model_name"], bins).select("model_name", "bin", "n", "mean_score", "observed_rate")


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operating points of each credit model: confusion counts, precision, recall
    and F1 when every score at or above a threshold is called class 1."""
    a = aligned_predictions(spark, data_dir, ("credit",), SCORES)
    return M.threshold_sweep(a, ["model_name"]).select(
        "model_name", "threshold", "tp", "fp", "fn", "tn", "precision", "recall", "f1")


def score_drift_by_month(spark: SparkSession, data_dir: str, bins: int = 10, floor: float = 1e-4) -> DataFrame:
    """Population stability index of each credit model's current scores between
    each UTC calendar month and the month before it (null for a model's first
    month and after a month without scores). Shares per score tenth are
    floored at ``floor`` so an empty bin does not make the index infinite."""
    a = aligned_predictions(spark, data_dir, ("credit",), SCORES).where(F.col("score").isNotNull())
    month = F.trunc(utc_day(F.col("scored_at")), "month")
    b = F.least(F.greatest(F.floor(F.col("score") * bins), F.lit(0)), F.lit(bins - 1)).cast("int")
    counts = a.select("model_name", month.alias("month"), b.alias("bin")).groupBy("model_name", "month", "bin").count()
    totals = counts.groupBy("model_name", "month").agg(F.sum("count").alias("n"))
    # The spine (model x month x bin) is small: one row per bin of every scored month.
    spine = totals.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    shares = spine.join(counts, ["model_name", "month", "bin"], "left").select(
        "model_name", "month", "bin", "n",
        F.greatest(F.coalesce(F.col("count"), F.lit(0)) / F.col("n"), F.lit(floor)).alias("p"))
    prev = shares.select("model_name", F.add_months("month", 1).alias("month"), "bin", F.col("p").alias("q"))
    joined = shares.join(prev, ["model_name", "month", "bin"], "left")
    psi = joined.groupBy("model_name", "month").agg(
        F.first("n").alias("n"),
        F.when(F.count("q") == bins, F.sum((F.col("p") - F.col("q")) * F.log(F.col("p") / F.col("q")))).alias("psi"))
    return psi.select("model_name", "month", "n", "psi")


# SQL twins, over views named after the tables.

CURRENT_ALIGNED_SQL = """
WITH cur AS (
  SELECT * FROM (
    SELECT DISTINCT * EXCLUDE (probabilities), probabilities FROM prediction_log
  ) QUALIFY row_number() OVER (PARTITION BY model_name, record_id
                               ORDER BY scored_at DESC, prediction_id DESC) = 1
), truth AS (
  SELECT DISTINCT 'credit' AS task, application_id AS record_id, creditworthy AS label
  FROM credit_applications WHERE creditworthy IS NOT NULL
  UNION ALL
  SELECT 'emotion', clip_id,
         list_position(['angry','calm','disgust','fearful','happy','neutral','sad','surprised'],
                       lower(trim(emotion))) - 1
  FROM speech_clips
  WHERE lower(trim(emotion)) IN ('angry','calm','disgust','fearful','happy','neutral','sad','surprised')
  UNION ALL
  SELECT 'digits', image_id, label FROM digit_images WHERE label IS NOT NULL
)
SELECT cur.*, truth.label, cur.predicted = truth.label AS correct
FROM cur JOIN truth USING (task, record_id)
"""


def _with_aligned(body: str) -> str:
    return "WITH aligned AS (" + CURRENT_ALIGNED_SQL + ")\n" + body


ALIGN_PREDICTIONS_SQL = _with_aligned(
    "SELECT prediction_id, model_name, task, record_id, label, predicted, correct FROM aligned")

ACCURACY_BY_MODEL_SQL = _with_aligned("""
SELECT model_name, any_value(task) AS task, count(*) AS n, count(*) FILTER (WHERE correct) AS n_correct,
       (count(*) FILTER (WHERE correct))::DOUBLE / count(*) AS accuracy
FROM aligned GROUP BY model_name""")

BINARY_METRICS_SQL = _with_aligned("""
, c AS (
  SELECT model_name,
         count(*) FILTER (WHERE label = 1 AND predicted = 1) AS tp,
         count(*) FILTER (WHERE label <> 1 AND predicted = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND predicted <> 1) AS fn,
         count(*) FILTER (WHERE label <> 1 AND predicted <> 1) AS tn
  FROM aligned WHERE task = 'credit' GROUP BY model_name
), pr AS (
  SELECT *, coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0) AS precision,
            coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0) AS recall FROM c
)
SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1 FROM pr""")

CLASS_STATS_SQL = """
, classes AS (
  SELECT DISTINCT model_name, task, label AS cls FROM aligned
  UNION SELECT DISTINCT model_name, task, predicted FROM aligned
), s AS (
  SELECT k.model_name, k.task, k.cls,
         (SELECT count(*) FROM aligned a WHERE a.model_name = k.model_name AND a.label = k.cls) AS n_true,
         (SELECT count(*) FROM aligned a WHERE a.model_name = k.model_name AND a.predicted = k.cls) AS n_pred,
         (SELECT count(*) FROM aligned a WHERE a.model_name = k.model_name AND a.label = k.cls
                                           AND a.predicted = k.cls) AS tp
  FROM classes k
), pr AS (
  SELECT *, coalesce(tp::DOUBLE / nullif(n_pred, 0), 0) AS precision,
            coalesce(tp::DOUBLE / nullif(n_true, 0), 0) AS recall FROM s
), st AS (
  SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1 FROM pr
)"""

WEIGHTED_F1_SQL = _with_aligned(CLASS_STATS_SQL + """
SELECT model_name, any_value(task) AS task, sum(f1 * n_true) / sum(n_true) AS weighted_f1, avg(f1) AS macro_f1
FROM st GROUP BY model_name""")

CONFUSION_MATRIX_SQL = _with_aligned(CLASS_STATS_SQL + """
SELECT a.model_name, a.cls AS actual, p.cls AS predicted,
       (SELECT count(*) FROM aligned x WHERE x.model_name = a.model_name AND x.label = a.cls
                                         AND x.predicted = p.cls) AS n
FROM st a JOIN st p USING (model_name)""")

CLASSIFICATION_REPORT_SQL = _with_aligned(CLASS_STATS_SQL + """
SELECT model_name,
       CASE WHEN task = 'emotion' THEN ['angry','calm','disgust','fearful','happy','neutral','sad','surprised'][cls + 1]
            ELSE cls::VARCHAR END AS row_label,
       precision, recall, f1, n_true AS support FROM st
UNION ALL
SELECT model_name, 'accuracy', NULL, NULL, sum(tp)::DOUBLE / sum(n_true), sum(n_true) FROM st GROUP BY model_name
UNION ALL
SELECT model_name, 'macro avg', avg(precision), avg(recall), avg(f1), sum(n_true) FROM st GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted avg', sum(precision * n_true) / sum(n_true), sum(recall * n_true) / sum(n_true),
       sum(f1 * n_true) / sum(n_true), sum(n_true) FROM st GROUP BY model_name""")

PER_CLASS_ACCURACY_SQL = _with_aligned("""
SELECT model_name, label, count(*) AS n, count(*) FILTER (WHERE correct) AS n_correct,
       (count(*) FILTER (WHERE correct))::DOUBLE / count(*) AS accuracy
FROM aligned GROUP BY model_name, label""")

LOG_LOSS_SQL = _with_aligned("""
SELECT model_name, count(*) AS n, avg(-ln(greatest(probabilities[label + 1], 1e-7))) AS log_loss
FROM aligned WHERE probabilities IS NOT NULL AND len(probabilities) > label GROUP BY model_name""")

ROC_AUC_SQL = _with_aligned("""
, r AS (SELECT * FROM aligned WHERE task = 'credit' AND score IS NOT NULL)
SELECT model_name, count(*) FILTER (WHERE label = 1) AS n_pos, count(*) FILTER (WHERE label = 0) AS n_neg,
       CASE WHEN count(*) FILTER (WHERE label = 1) > 0 AND count(*) FILTER (WHERE label = 0) > 0 THEN
         (SELECT sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END)
          FROM r p JOIN r n USING (model_name) WHERE p.model_name = o.model_name AND p.label = 1 AND n.label = 0)
         / (count(*) FILTER (WHERE label = 1) * count(*) FILTER (WHERE label = 0)) END AS roc_auc
FROM r o GROUP BY model_name""")

ROC_CURVE_SQL = _with_aligned("""
, r AS (SELECT * FROM aligned WHERE task = 'credit' AND score IS NOT NULL)
, t AS (SELECT model_name, count(*) FILTER (WHERE label = 1) AS P, count(*) FILTER (WHERE label = 0) AS N
        FROM r GROUP BY model_name HAVING P > 0 AND N > 0)
, s AS (SELECT model_name, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
        FROM r GROUP BY model_name, score)
, c AS (SELECT s.*, t.P, t.N,
               sum(pos) OVER (PARTITION BY model_name ORDER BY score DESC) AS tp,
               sum(neg) OVER (PARTITION BY model_name ORDER BY score DESC) AS fp,
               lead(pos) OVER (PARTITION BY model_name ORDER BY score DESC) AS npos,
               lead(neg) OVER (PARTITION BY model_name ORDER BY score DESC) AS nneg
        FROM s JOIN t USING (model_name))
, k AS (SELECT * FROM c WHERE NOT (nneg IS NOT NULL AND neg = nneg AND pos = npos AND (tp > pos OR fp > neg)))
SELECT model_name, 0 AS point, NULL::DOUBLE AS threshold, 0.0 AS fpr, 0.0 AS tpr FROM t
UNION ALL
SELECT model_name, row_number() OVER (PARTITION BY model_name ORDER BY score DESC) AS point, score,
       fp::DOUBLE / N, tp::DOUBLE / P FROM k""")

MODEL_LEADERBOARD_SQL = _with_aligned(CLASS_STATS_SQL + """
, w AS (SELECT model_name, sum(f1 * n_true) / sum(n_true) AS weighted_f1 FROM st GROUP BY model_name)
, b AS (SELECT model_name,
               coalesce((count(*) FILTER (WHERE label = 1 AND predicted = 1))::DOUBLE
                        / nullif(count(*) FILTER (WHERE predicted = 1), 0), 0) AS precision,
               coalesce((count(*) FILTER (WHERE label = 1 AND predicted = 1))::DOUBLE
                        / nullif(count(*) FILTER (WHERE label = 1), 0), 0) AS recall
        FROM aligned WHERE task = 'credit' GROUP BY model_name)
, r AS (SELECT * FROM aligned WHERE task = 'credit' AND score IS NOT NULL)
, auc AS (SELECT p.model_name,
                 sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END)
                 / (count(DISTINCT p.prediction_id) * count(DISTINCT n.prediction_id)) AS roc_auc
          FROM r p JOIN r n ON p.model_name = n.model_name AND p.label = 1 AND n.label = 0 GROUP BY p.model_name)
SELECT a.model_name, any_value(a.task) AS task, any_value(m.declared_order) AS declared_order, count(*) AS n,
       (count(*) FILTER (WHERE a.correct))::DOUBLE / count(*) AS accuracy,
       any_value(w.weighted_f1) AS weighted_f1, any_value(b.precision) AS precision, any_value(b.recall) AS recall,
       any_value(coalesce(2 * b.precision * b.recall / nullif(b.precision + b.recall, 0),
                          CASE WHEN b.model_name IS NOT NULL THEN 0 END)) AS f1,
       any_value(auc.roc_auc) AS roc_auc
FROM aligned a LEFT JOIN model_catalog m USING (model_name) LEFT JOIN w USING (model_name)
LEFT JOIN b USING (model_name) LEFT JOIN auc USING (model_name)
GROUP BY a.model_name""")

DAILY_MODEL_ACCURACY_SQL = _with_aligned("""
SELECT model_name, (scored_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS n,
       count(*) FILTER (WHERE correct) AS n_correct, (count(*) FILTER (WHERE correct))::DOUBLE / count(*) AS accuracy
FROM aligned GROUP BY ALL""")

WRITER_ERROR_RATES_SQL = _with_aligned("""
SELECT a.model_name, d.writer_id, count(*) AS n, count(*) FILTER (WHERE NOT a.correct) AS n_wrong,
       (count(*) FILTER (WHERE NOT a.correct))::DOUBLE / count(*) AS error_rate
FROM aligned a JOIN digit_images d ON a.task = 'digits' AND a.record_id = d.image_id
GROUP BY ALL""")

CALIBRATION_BY_MODEL_SQL = _with_aligned("""
SELECT model_name, greatest(0, least(9, floor(score * 10)))::INT AS bin, count(*) AS n, avg(score) AS mean_score,
       avg(CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END) AS observed_rate
FROM aligned WHERE task = 'credit' AND score IS NOT NULL GROUP BY ALL""")

THRESHOLD_SWEEP_SQL = _with_aligned("""
, s AS (SELECT model_name, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
        FROM aligned WHERE task = 'credit' AND score IS NOT NULL GROUP BY ALL)
, c AS (SELECT model_name, score AS threshold,
               sum(pos) OVER (PARTITION BY model_name ORDER BY score DESC) AS tp,
               sum(neg) OVER (PARTITION BY model_name ORDER BY score DESC) AS fp,
               sum(pos) OVER (PARTITION BY model_name) - sum(pos) OVER (PARTITION BY model_name ORDER BY score DESC) AS fn,
               sum(neg) OVER (PARTITION BY model_name) - sum(neg) OVER (PARTITION BY model_name ORDER BY score DESC) AS tn
        FROM s)
, p AS (SELECT *, coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0) AS precision,
                  coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0) AS recall FROM c)
SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1 FROM p""")

SCORE_DRIFT_BY_MONTH_SQL = _with_aligned("""
, c AS (SELECT model_name, date_trunc('month', scored_at AT TIME ZONE 'UTC')::DATE AS month,
               greatest(0, least(9, floor(score * 10)))::INT AS bin, count(*) AS k
        FROM aligned WHERE task = 'credit' AND score IS NOT NULL GROUP BY ALL)
, t AS (SELECT model_name, month, sum(k) AS n FROM c GROUP BY ALL)
, sp AS (SELECT t.*, unnest(range(10))::INT AS bin FROM t)
, sh AS (SELECT sp.model_name, sp.month, sp.bin, sp.n, greatest(coalesce(c.k, 0)::DOUBLE / sp.n, 1e-4) AS p
         FROM sp LEFT JOIN c USING (model_name, month, bin))
SELECT a.model_name, a.month, any_value(a.n) AS n,
       CASE WHEN count(b.p) = 10 THEN sum((a.p - b.p) * ln(a.p / b.p)) END AS psi
FROM sh a LEFT JOIN sh b ON a.model_name = b.model_name AND a.bin = b.bin AND b.month = a.month - INTERVAL 1 MONTH
GROUP BY a.model_name, a.month""")
