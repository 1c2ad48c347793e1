import pytest

from stratum.operators import features as FE
from stratum.plans import credit_features as cf
from tests.sqlcheck import assert_matches_sql

CASES = [
    (cf.credit_ratio_features, cf.CREDIT_RATIO_FEATURES_SQL, ["application_id"]),
    (cf.ordinal_encode_categories, cf.ORDINAL_ENCODE_CATEGORIES_SQL, ["application_id"]),
    (cf.emotion_label_codes, cf.EMOTION_LABEL_CODES_SQL, ["clip_id"]),
    (cf.clamp_credit_values, cf.CLAMP_CREDIT_VALUES_SQL, ["application_id"]),
    (cf.standardize_features, cf.STANDARDIZE_FEATURES_SQL, ["application_id"]),
    (cf.assemble_feature_matrix, cf.ASSEMBLE_FEATURE_MATRIX_SQL, ["application_id"]),
    (cf.class_slice, cf.CLASS_SLICE_SQL, ["application_id"]),
    (cf.global_stats_broadcast, cf.GLOBAL_STATS_BROADCAST_SQL, ["application_id"]),
    (cf.score_with_fixed_weights, cf.SCORE_WITH_FIXED_WEIGHTS_SQL, ["application_id"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql, keys):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), data_dir, sql, keys, tol=1e-9)


def test_ratio_example(spark):
    df = spark.createDataFrame([(1, 59999, 30000, 2500, 15000, 12000, 24), (2, None, 1, 1, 1, 1, 0)],
                               "application_id long, income long, total_debt long, monthly_expenses long, "
                               "savings long, loan_amount long, loan_duration_months long")
    rows = {r["application_id"]: r for r in FE.ratio_features(df).collect()}
    r = rows[1]
    assert r["debt_to_income"] == pytest.approx(0.5)
    assert r["expense_to_income"] == pytest.approx(0.499908, abs=1e-6)
    assert r["savings_to_debt"] == pytest.approx(0.499983, abs=1e-6)
    assert r["loan_to_income"] == pytest.approx(0.2)
    assert r["monthly_loan_payment"] == pytest.approx(500.0)
    assert rows[2]["debt_to_income"] is None and rows[2]["monthly_loan_payment"] is None


def test_clamp_keeps_null(spark):
    from stratum.functions.scalar import clamp
    df = spark.createDataFrame([(None,), (-1.0,), (0.5,), (2.0,)], "x double")
    got = [r[0] for r in df.select(clamp("x", 0.0, 1.0)).collect()]
    assert got == [None, 0.0, 0.5, 1.0]


def test_category_codes_ignore_case_and_spaces(spark):
    ranks = spark.createDataFrame([("education", "None", 0), ("education", "Bachelor's", 2)],
                                  "attribute string, category string, rank int")
    d = FE.category_dictionary(ranks)
    df = spark.createDataFrame([(" none ",), ("BACHELOR’S",), ("Other",), (None,)], "education string")
    got = [r[0] for r in df.select(FE.category_rank(d, "education")).collect()]
    assert got == [0, 2, None, None]


def test_scorecard_noise_statistics(spark, data_root):
    import os
    out = cf.credit_scorecard(spark, os.path.join(data_root, "sf0.1")).toPandas()
    assert len(out) >= 10_000
    base = (2 * out["raw"] + 500).clip(300, 850)
    diff = out["score"] - base
    assert (diff.abs() <= 60).all()
    inner = (base > 360) & (base < 790)
    assert -1.5 <= diff[inner].mean() <= 0.5
    assert 13 <= diff[inner].std(ddof=0) <= 17


def test_label_draw_calibrated(spark, data_root):
    import os
    out = cf.logistic_label_draw(spark, os.path.join(data_root, "sf0.1")).toPandas()
    assert len(out) >= 10_000
    assert abs((out["label"] - out["p"]).mean()) <= 0.02
    out["decile"] = (out["p"].rank(method="first") * 10 / (len(out) + 1)).astype(int)
    for _, g in out.groupby("decile"):
        assert abs((g["label"] - g["p"]).mean()) <= 0.02


def test_draws_do_not_depend_on_partitioning(spark, sf001):
    from stratum.sources.tables import applications
    apps = applications(spark, sf001)
    a = FE.logistic_label(apps).select("application_id", "p", "label").orderBy("application_id").collect()
    b = FE.logistic_label(apps.repartition(17)).select("application_id", "p", "label").orderBy("application_id").collect()
    assert a == b
