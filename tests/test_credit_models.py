import os

import numpy as np
from pyspark.sql import functions as F
from stratum.plans import credit_models as cm
from tests.sqlcheck import duck


def _auc(labels, scores):
    labels, scores = np.asarray(labels), np.asarray(scores)
    pos, neg = scores[labels == 1], scores[labels == 0]
    greater = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    return greater / (len(pos) * len(neg))


def _floor_check(df, data_dir, ratio):
    out = df.toPandas()
    apps = duck(data_dir, "SELECT DISTINCT ON (application_id) application_id, credit_score FROM credit_applications")
    m = out.merge(apps, on="application_id")
    model_auc = _auc(m["creditworthy"], m["score"])
    base = _auc(m["creditworthy"], m["credit_score"])
    assert model_auc >= ratio * base, (model_auc, base)
    assert ((m["score"] > 0.5).astype(int) == m["predicted"]).all()
    return model_auc


def test_logistic_floor(spark, sf001):
    assert _floor_check(cm.train_logistic(spark, sf001), sf001, 0.9) > 0.75


def test_tree_floor(spark, sf001):
    _floor_check(cm.train_decision_tree(spark, sf001), sf001, 0.8)


def test_compare_models(spark, sf001):
    out = cm.compare_models(spark, sf001).toPandas()
    ids = {m: set(g["application_id"]) for m, g in out.groupby("model")}
    assert len(ids) == 5 and len({frozenset(v) for v in ids.values()}) == 1
    split = cm.split_rows(cm.labelled_rows(spark, sf001)).toPandas()
    train = set(split[split.split == "train"].application_id)
    assert not (train & next(iter(ids.values())))
    apps = duck(sf001, "SELECT DISTINCT ON (application_id) application_id, credit_score FROM credit_applications")
    for model, own in out.merge(apps, on="application_id").groupby("model"):
        floor = (0.8 if model == "tree" else 0.9) * _auc(own["creditworthy"], own["credit_score"])
        assert _auc(own["creditworthy"], own["score"]) >= floor, model
        assert ((own["score"] > 0.5).astype(int) == own["predicted"]).all()


def test_save_and_reload_is_identical(spark, sf001):
    out = cm.model_save_and_reload(spark, sf001)
    assert out.where(~F.col("same")).count() == 0 and out.count() > 0


def test_leaderboard_export_matches_sql(spark, sf001):
    from stratum.plans import evaluation as ev
    got = cm.leaderboard_export(spark, sf001)
    sql = ev.MODEL_LEADERBOARD_SQL.replace("SELECT a.model_name,", "SELECT a.model_name AS model,", 1)
    want = duck(sf001, sql)
    want = want[want.task == "credit"][["model", "accuracy", "precision", "recall", "f1", "roc_auc"]]
    for c in ("accuracy", "precision", "recall", "f1", "roc_auc"):
        want[c] = want[c].round(4)
    g = got.toPandas().sort_values("model").reset_index(drop=True)
    w = want.sort_values("model").reset_index(drop=True)
    assert list(g["model"]) == list(w["model"])
    assert np.allclose(g.drop(columns="model").to_numpy(float), w.drop(columns="model").to_numpy(float), atol=1e-12)


def test_dataset_export_round_trip(spark, odd):
    back = cm.credit_dataset_export(spark, odd)
    direct = cm.credit_dataset(spark, odd)
    assert back.count() == direct.count()
    key = lambda r: r["application_id"]
    assert sorted(back.collect(), key=key) == sorted(direct.collect(), key=key)
    cats = {r[0] for r in back.select("education").distinct().collect()}
    assert cats <= {None, "None", "High School", "Bachelor's", "Master's", "PhD"}


def test_credit_workflow_and_batch_scoring(spark, sf001, scratch):
    board = cm.credit_scoring_job(spark, sf001, scratch).toPandas()
    assert set(board["model"]) == set(cm.MODEL_ORDER) and board["is_winner"].sum() == 1
    rows, _ = cm.usable_feature_rows(spark, sf001)
    test = cm.split_rows(rows).where(F.col("split") == "test").select("creditworthy", "credit_score").toPandas()
    winner_auc = board[board.is_winner]["roc_auc"].iloc[0]
    assert winner_auc >= 0.9 * _auc(test["creditworthy"], test["credit_score"])
    best = board.assign(r=board["roc_auc"].round(4)).sort_values("r", ascending=False)
    assert best["r"].iloc[0] == round(winner_auc, 4)
    for name in ("dataset", "leaderboard", "winner_report", "winner_importances", "winner_model", "winner_name"):
        assert os.path.exists(os.path.join(scratch, name))
    scored = cm.batch_scoring_job(spark, sf001, scratch, os.path.join(scratch, "b"))
    out = scored.toPandas()
    assert out["application_id"].is_unique
    assert ((out["score"] > 0.5).astype(int) == out["predicted"]).all()
    apps = duck(sf001, "SELECT DISTINCT ON (application_id) application_id, credit_score, creditworthy "
                       "FROM credit_applications WHERE creditworthy IS NOT NULL")
    m = out.merge(apps, on="application_id")
    assert _auc(m["creditworthy"], m["score"]) >= 0.9 * _auc(m["creditworthy"], m["credit_score"])
