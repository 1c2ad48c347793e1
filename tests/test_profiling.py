import pytest

from stratum.operators import profile as PR
from stratum.plans import profiling as pf
from tests.sqlcheck import assert_matches_sql

CASES = [
    (pf.class_balance, pf.CLASS_BALANCE_SQL, ["task", "class"]),
    (pf.dataset_summary, pf.DATASET_SUMMARY_SQL, ["task"]),
    (pf.income_histogram, pf.INCOME_HISTOGRAM_SQL, ["bin"]),
    (pf.score_histogram_by_class, pf.SCORE_HISTOGRAM_BY_CLASS_SQL, ["creditworthy", "bin"]),
    (pf.debt_to_income_box_stats, pf.DEBT_TO_INCOME_BOX_STATS_SQL, ["creditworthy"]),
    (pf.late_payments_crosstab, pf.LATE_PAYMENTS_CROSSTAB_SQL, ["num_late_payments"]),
    (pf.feature_correlation_matrix, pf.FEATURE_CORRELATION_MATRIX_SQL, ["col_a", "col_b"]),
    (pf.broker_class_balance, pf.BROKER_CLASS_BALANCE_SQL, ["broker_id"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql, keys):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), data_dir, sql, keys, tol=1e-9)


def test_box_stats_example(spark):
    df = spark.createDataFrame([(1, float(v)) for v in (1, 2, 3, 4, 100)], "g int, v double")
    r = PR.box_stats(df, "v", ["g"]).first()
    assert (r["q1"], r["median"], r["q3"]) == (2.0, 3.0, 4.0)
    assert (r["lower_whisker"], r["upper_whisker"], r["n_outliers"]) == (1.0, 4.0, 1)


def test_histogram_example(spark):
    df = spark.createDataFrame([(float(v),) for v in range(5)], "x double")
    got = [r["n"] for r in PR.histogram(df, "x", 2).orderBy("bin").collect()]
    assert got == [2, 3]


def test_approximate_box_stats_within_rank_error(spark, sf001):
    exact = {r["creditworthy"]: r for r in pf.debt_to_income_box_stats(spark, sf001).collect()}
    approx = {r["creditworthy"]: r for r in pf.approximate_box_stats(spark, sf001).collect()}
    vals = pf._clamped_dti(spark, sf001).toPandas()
    for c, r in approx.items():
        v = vals[vals.creditworthy == c]["v"].sort_values().to_numpy()
        n = len(v)
        assert r["n"] == exact[c]["n"] == n
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            lo = (v < r[name]).sum()
            hi = (v <= r[name]).sum() - 1
            target = p * (n - 1)
            assert lo - 0.001 * n <= target <= hi + 0.001 * n


def test_quality_report(spark, sf001):
    import duckdb, os
    out = pf.application_quality_report(spark, sf001).toPandas()
    assert len(out) == 23
    path = os.path.join(sf001, "credit_applications.parquet")
    con = duckdb.connect()
    n = con.execute(f"select count(distinct application_id), count(*) from '{path}'").fetchone()
    assert (out["n_rows"] == n[0]).all() and (out["repeated_deliveries"] == n[1] - n[0]).all()
    for name in ("broker_id", "notes", "education", "credit_utilisation", "received_at"):
        row = out[out.column_name == name].iloc[0]
        extra = " or isnan(credit_utilisation)" if name == "credit_utilisation" else ""
        nn, nd = con.execute(
            f"select count(*) filter (where {name} is null{extra}), count(distinct {name}) filter (where not ({name} is null{extra})) "
            f"from (select distinct on (application_id) * from '{path}')").fetchone()
        assert (row["n_null"], row["n_distinct"]) == (nn, nd), name
