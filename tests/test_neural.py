import numpy as np
from pyspark.sql import functions as F
from stratum.plans import emotion
from stratum.sources.tables import read_table


def test_early_stopping_history_laws(spark, sf001):
    h = emotion.fit_with_early_stopping(spark, sf001).toPandas().sort_values("epoch")
    assert 1 <= len(h) <= 40 and h["is_best"].sum() == 1
    best = h[h["is_best"]].iloc[0]
    assert best["val_loss"] == h["val_loss"].min()
    assert best["epoch"] == h[h["val_loss"] == h["val_loss"].min()]["epoch"].min()
    if len(h) < 40:
        assert h["epoch"].max() == best["epoch"] + 8


def test_sequence_classifier_scores_test_clips(spark, sf001):
    out = emotion.train_sequence_classifier(spark, sf001).toPandas()
    split = emotion.split_clips(spark, sf001).where(F.col("split") == "test").count()
    assert len(out) == split
    assert all(len(p) == 8 for p in out["probabilities"])
