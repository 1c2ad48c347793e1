import os

from pyspark.sql import functions as F

from stratum.plans import emotion
from stratum.sources import ingest as IN
from stratum.sources.tables import emotion_code, read_table


def test_emotion_workflow_and_scoring(spark, sf001, scratch):
    out = emotion.emotion_recognition_job(spark, sf001, scratch).toPandas()
    assert set(out["model"]) == set(emotion.EMOTION_MODELS)
    assert (out["epochs_run"] <= 40).all() and (out["best_epoch"] <= out["epochs_run"]).all()
    for name in ("quarantine", "results", "history", "report", "confusion", "models"):
        assert os.path.exists(os.path.join(scratch, name)), name
    clips = read_table(spark, sf001, "speech_clips")
    scored = emotion.emotion_batch_scoring_job(spark, sf001, scratch)
    assert scored.count() == 2 * clips.where(IN.speech_reason().isNull()).count()
    known = scored.join(clips.select("clip_id", emotion_code("emotion").alias("code")), "clip_id").where("code IS NOT NULL")
    assert known.agg(F.avg((F.col("predicted") == F.col("code")).cast("int"))).first()[0] >= 0.5
