import pytest

from stratum.plans import evaluation as ev
from tests.sqlcheck import assert_matches_sql

CASES = [
    (ev.align_predictions_job, ev.ALIGN_PREDICTIONS_SQL, ["prediction_id"]),
    (ev.accuracy_by_model, ev.ACCURACY_BY_MODEL_SQL, ["model_name"]),
    (ev.binary_metrics, ev.BINARY_METRICS_SQL, ["model_name"]),
    (ev.weighted_f1, ev.WEIGHTED_F1_SQL, ["model_name"]),
    (ev.confusion_matrix, ev.CONFUSION_MATRIX_SQL, ["model_name", "actual", "predicted"]),
    (ev.classification_report, ev.CLASSIFICATION_REPORT_SQL, ["model_name", "row_label"]),
    (ev.per_class_accuracy, ev.PER_CLASS_ACCURACY_SQL, ["model_name", "label"]),
    (ev.log_loss, ev.LOG_LOSS_SQL, ["model_name"]),
    (ev.roc_auc, ev.ROC_AUC_SQL, ["model_name"]),
    (ev.roc_curve, ev.ROC_CURVE_SQL, ["model_name", "point"]),
    (ev.model_leaderboard, ev.MODEL_LEADERBOARD_SQL, ["model_name"]),
    (ev.daily_model_accuracy, ev.DAILY_MODEL_ACCURACY_SQL, ["model_name", "day"]),
    (ev.writer_error_rates, ev.WRITER_ERROR_RATES_SQL, ["model_name", "writer_id"]),
    (ev.calibration_by_model, ev.CALIBRATION_BY_MODEL_SQL, ["model_name", "bin"]),
    (ev.threshold_sweep, ev.THRESHOLD_SWEEP_SQL, ["model_name", "threshold"]),
    (ev.score_drift_by_month, ev.SCORE_DRIFT_BY_MONTH_SQL, ["model_name", "month"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql, keys):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), data_dir, sql, keys, tol=1e-9)


def test_metric_examples(spark):
    from stratum.operators import metrics as M
    labels = [1, 1, 0, 1, 0, 0, 1, 0, 0, 0]
    scores = [.9, .8, .8, .6, .55, .3, .3, .2, .1, .1]
    rows = [("m", "credit", l, int(s > 0.5), s) for l, s in zip(labels, scores)]
    df = spark.createDataFrame(rows, "model_name string, task string, label int, predicted int, score double")
    counts = M.confusion_counts(df)
    acc = M.accuracy(counts).first()
    b = M.binary_metrics(counts).first()
    auc = M.roc_auc(df).first()
    assert acc["accuracy"] == 0.7
    assert (b["precision"], b["recall"]) == (0.6, 0.75) and abs(b["f1"] - 2 / 3) < 1e-12
    assert abs(auc["roc_auc"] - 5 / 6) < 1e-12
    approx = M.approximate_roc_auc(df).first()
    assert abs(approx["roc_auc"] - 5 / 6) < 0.002

    rows = [("m", "digits", l, p, None) for l, p in zip([0, 0, 0, 1, 1, 2], [0, 0, 1, 1, 0, 1])]
    df = spark.createDataFrame(rows, "model_name string, task string, label int, predicted int, score double")
    counts = M.confusion_counts(df)
    stats = M.class_stats(counts)
    f1 = {r["cls"]: r["f1"] for r in stats.collect()}
    assert abs(f1[0] - 2 / 3) < 1e-12 and abs(f1[1] - 0.4) < 1e-12 and f1[2] == 0
    w = M.weighted_f1(stats).first()
    assert abs(w["weighted_f1"] - 7 / 15) < 1e-12 and abs(w["macro_f1"] - 16 / 45) < 1e-12
    cm = {(r["actual"], r["predicted"]): r["n"] for r in M.confusion_matrix(counts, stats).collect()}
    assert [[cm[(a, p)] for p in range(3)] for a in range(3)] == [[2, 1, 0], [1, 1, 0], [0, 1, 0]]


def test_auc_survives_repartition_and_skew(spark):
    from stratum.operators import metrics as M
    from pyspark.sql import functions as F
    df = spark.range(5000).select(
        F.when(F.col("id") % 3 == 0, "big").otherwise(F.concat(F.lit("m"), (F.col("id") % 7).cast("string"))).alias("model_name"),
        F.lit("credit").alias("task"), (F.col("id") % 2).cast("int").alias("label"),
        F.round((F.col("id") * 7919 % 1000) / 1000.0, 2).alias("score"))
    a = {r["model_name"]: r["roc_auc"] for r in M.roc_auc(df).collect()}
    b = {r["model_name"]: r["roc_auc"] for r in M.roc_auc(df.repartition(11)).collect()}
    pdf = df.toPandas()
    for m, g in pdf.groupby("model_name"):
        pos, neg = g[g.label == 1].score.to_numpy(), g[g.label == 0].score.to_numpy()
        want = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
        assert abs(a[m] - want) < 1e-12 and abs(b[m] - want) < 1e-12


def test_roc_curve_keeps_the_highest_and_lowest_score(spark):
    from stratum.operators import metrics as M
    rows = [("m", label, score) for score in (.9, .8, .7, .6) for label in (0, 1)]
    df = spark.createDataFrame(rows, "model_name string, label int, score double")
    points = M.roc_curve(df, ["model_name"]).orderBy("point").collect()
    assert [(r["point"], r["threshold"], r["fpr"]) for r in points] == [(0, None, 0.0), (1, .9, .25), (2, .6, 1.0)]


def _brute_roc(labels, scores):
    pts = [(None, 0.0, 0.0)]
    P, N = sum(labels), len(labels) - sum(labels)
    steps = []
    for s in sorted(set(scores), reverse=True):
        pos = sum(1 for l, x in zip(labels, scores) if x == s and l == 1)
        neg = sum(1 for l, x in zip(labels, scores) if x == s and l == 0)
        steps.append((s, pos, neg))
    kept, tp, fp = [], 0, 0
    for i, (s, pos, neg) in enumerate(steps):
        tp, fp = tp + pos, fp + neg
        inner = 0 < i < len(steps) - 1
        if inner and (neg, pos) == (steps[i + 1][2], steps[i + 1][1]):
            continue
        kept.append((s, fp / N, tp / P))
    return pts + kept


def test_roc_curve_across_many_buckets(spark):
    import random
    from stratum.operators import metrics as M
    rnd = random.Random(4)
    rows = []
    for model in ("a", "b"):
        for _ in range(300):
            s = round(rnd.random(), 2)
            rows.append((model, "credit", int(rnd.random() < s), 0, s))
    # Runs of equal steps so that collinear points fall on bucket edges too.
    for i in range(40):
        rows += [("c", "credit", 1, 0, 1.0 - i / 100), ("c", "credit", 0, 0, 1.0 - i / 100)]
    df = spark.createDataFrame(rows, "model_name string, task string, label int, predicted int, score double")
    for rpb in (3, 7, 1000):
        got = M.roc_curve(df, ["model_name"], rows_per_bucket=rpb).collect()
        for model in ("a", "b", "c"):
            want = _brute_roc([r[2] for r in rows if r[0] == model], [r[4] for r in rows if r[0] == model])
            mine = sorted((r["point"], r["threshold"], r["fpr"], r["tpr"]) for r in got if r["model_name"] == model)
            assert [p for p, *_ in mine] == list(range(len(want)))
            for (p, t, f, tt), (wt, wf, wtt) in zip(mine, want):
                assert t == wt and abs(f - wf) < 1e-12 and abs(tt - wtt) < 1e-12
        auc = {r["model_name"]: r["roc_auc"] for r in M.roc_auc(df, ["model_name"], rows_per_bucket=rpb).collect()}
        base = {r["model_name"]: r["roc_auc"] for r in M.roc_auc(df, ["model_name"]).collect()}
        assert all(abs(auc[m] - base[m]) < 1e-12 for m in base)
