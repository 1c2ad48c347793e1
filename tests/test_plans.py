"""Plan checks: no row-at-a-time Python UDFs, no single-partition stages in
grouped jobs (whole-table aggregates legitimately end in one partition after
their map-side step), and scans that read only the needed columns."""

import pytest

from stratum.plans import evaluation, profiling, splits, tensors, training_logs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


HEAVY = [
    evaluation.align_predictions_job, evaluation.roc_auc, evaluation.roc_curve, evaluation.roc_auc_by_broker,
    evaluation.model_leaderboard, profiling.debt_to_income_box_stats, profiling.score_histogram_by_class, splits.stratified_split,
    training_logs.early_stop_points, tensors.augment_noisy_copies,
]


@pytest.mark.parametrize("job", HEAVY, ids=[j.__name__ for j in HEAVY])
def test_no_python_rows_and_no_single_partition(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "BatchEvalPython" not in plan
    assert "SinglePartition" not in plan


def test_counting_metrics_do_not_read_probabilities(spark, sf001):
    plan = _plan(evaluation.accuracy_by_model(spark, sf001))
    scans = [line for line in plan.splitlines() if "prediction_log" in line and "FileScan" in line]
    assert scans and all("probabilities" not in s for s in scans)


def test_filters_reach_the_scan(spark, sf001):
    plan = _plan(evaluation.binary_metrics(spark, sf001))
    scan = [line for line in plan.splitlines() if "prediction_log" in line and "FileScan" in line][0]
    assert "PushedFilters: [IsNotNull(task), EqualTo(task,credit)" in scan or "EqualTo(task,credit)" in scan
