import pytest

from stratum.operators import history as H
from stratum.plans import training_logs as tl
from tests.sqlcheck import assert_matches_sql

CASES = [
    (tl.training_history_summary, tl.TRAINING_HISTORY_SUMMARY_SQL, ["run_id"]),
    (tl.training_curves_long, tl.TRAINING_CURVES_LONG_SQL, ["run_id", "epoch", "series"]),
    (tl.early_stop_points, tl.EARLY_STOP_POINTS_SQL, ["run_id"]),
    (tl.plateau_lr_schedule, tl.PLATEAU_LR_SCHEDULE_SQL, ["run_id", "epoch"]),
]

EXAMPLE = [1, .8, .7, .72, .71, .73, .74, .75, .76, .77, .78, .6]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql, keys):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), data_dir, sql, keys, tol=1e-9)


def _log(spark, losses, run_id=1):
    rows = [(run_id, "m", i + 1, float(v)) for i, v in enumerate(losses)]
    return spark.createDataFrame(rows, "run_id long, model_name string, epoch int, val_loss double")


def test_early_stop_example(spark):
    r = H.early_stop_points(_log(spark, EXAMPLE)).first()
    assert (r["stop_epoch"], r["best_epoch"], r["best_val_loss"]) == (11, 3, 0.7)


def test_early_stop_with_nulls_and_gaps(spark):
    rows = [(1, "m", 1, None), (1, "m", 2, 0.5), (1, "m", 5, 0.6), (1, "m", 10, 0.7), (2, "m", 1, None)]
    df = spark.createDataFrame(rows, "run_id long, model_name string, epoch int, val_loss double")
    got = {r["run_id"]: r for r in H.early_stop_points(df).collect()}
    assert (got[1]["stop_epoch"], got[1]["best_epoch"]) == (10, 2)
    assert got[2]["stop_epoch"] is None and got[2]["best_epoch"] is None


def test_plateau_example(spark):
    got = {r["epoch"]: r["rate_after"] for r in H.plateau_schedule(_log(spark, EXAMPLE)).collect()}
    assert [got[e] for e in range(1, 13)] == [0.001] * 6 + [0.0005] * 4 + [0.00025] * 2
