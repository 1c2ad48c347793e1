import os
import time

import pyarrow.parquet as pq
from stratum.plans import evaluation as ev
from stratum.plans import training_logs as tl
from stratum.plans.credit_models import labelled_rows
from stratum.sources.tables import  read_table
from stratum.streaming import accuracy, early_stop, upsert


def _split_files(src, out_dir, name, cuts):
    """Write the table's rows, in file order, as several files named like the table."""
    table = pq.read_table(src)
    os.makedirs(out_dir, exist_ok=True)
    bounds = [0] + [int(len(table) * c) for c in cuts] + [len(table)]
    paths = []
    for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
        path = os.path.join(out_dir, f"part{i:03d}_{name}.parquet")
        pq.write_table(table.slice(a, b - a), path)
        os.utime(path, (time.time() + i, time.time() + i))
        paths.append(path)
    return paths


def _rows(df, key):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple(str(x) for x in t[:len(key)]))


def test_streaming_accuracy_equals_batch(spark, odd, scratch):
    src = os.path.join(scratch, "in")
    _split_files(os.path.join(odd, "prediction_log.parquet"), src, "prediction_log", [0.3, 0.6])
    late = os.path.join(src, "part002_prediction_log.parquet")
    hold = late + ".hold"
    os.rename(late, hold)
    work = os.path.join(scratch, "work")
    accuracy.run_accuracy_stream(spark, src, odd, work, pattern="*prediction_log.parquet", max_files_per_trigger=1)
    os.rename(hold, late)
    os.utime(late, (time.time() + 10, time.time() + 10))
    got = accuracy.run_accuracy_stream(spark, src, odd, work, pattern="*prediction_log.parquet",
                                       max_files_per_trigger=1)
    want = ev.accuracy_by_model(spark, odd)
    assert _rows(got.select(*want.columns), ["model_name"]) == _rows(want, ["model_name"])


def test_streaming_early_stop_equals_batch(spark, odd, scratch):
    src = os.path.join(scratch, "in")
    _split_files(os.path.join(odd, "training_epochs.parquet"), src, "training_epochs", [0.25, 0.5, 0.75])
    work = os.path.join(scratch, "work")
    got = early_stop.run_early_stop_stream(spark, src, work, pattern="*training_epochs.parquet",
                                           max_files_per_trigger=2)
    want = tl.early_stop_points(spark, odd)
    assert _rows(got.select(*want.columns), ["run_id"]) == _rows(want, ["run_id"])


UPSERT_SQL = """
WITH d AS (SELECT DISTINCT * FROM prediction_log)
SELECT model_name, record_id, arg_max(task, (scored_at, prediction_id)) AS task,
       max(prediction_id) FILTER (WHERE 1 = 1) AS dummy,
       arg_max(prediction_id, (scored_at, prediction_id)) AS prediction_id,
       count(DISTINCT prediction_id) AS times_scored
FROM d GROUP BY model_name, record_id"""


def test_upsert_is_idempotent_and_order_free(spark, odd, scratch):
    log = read_table(spark, odd, "prediction_log")
    parts = log.randomSplit([0.3, 0.3, 0.4], seed=5)
    a, b = os.path.join(scratch, "a"), os.path.join(scratch, "b")
    for p in parts:
        upsert.merge(a, p)
    upsert.merge(a, parts[0])
    upsert.merge(a, log.limit(0))
    upsert.merge(b, log)
    ta, tb = upsert.read_latest(spark, a), upsert.read_latest(spark, b)
    key = ["model_name", "record_id"]
    assert _rows(ta, key) == _rows(tb, key)
    from tests.sqlcheck import duck
    want = duck(odd, UPSERT_SQL)
    got = ta.select(*key, "prediction_id", "times_scored").toPandas()
    m = got.merge(want, on=key)
    assert len(m) == len(got) == len(want)
    assert (m["prediction_id_x"] == m["prediction_id_y"]).all()
    assert (m["times_scored_x"] == m["times_scored_y"]).all()


def test_upsert_of_nothing(spark, odd, scratch):
    upsert.merge(f"{scratch}/none", read_table(spark, odd, "prediction_log").limit(0))
    assert upsert.read_latest(spark, f"{scratch}/none").count() == 0
