import numpy as np
import pytest
from pyspark.sql import functions as F
from stratum.plans import credit_models as cm


def _brute(rows, k):
    out = {}
    by_cls = {}
    for i, c, x in rows:
        by_cls.setdefault(c, []).append((i, np.array(x)))
    for c, items in by_cls.items():
        for i, x in items:
            d = sorted((float(np.sqrt(((x - y) ** 2).sum())), j) for j, y in items if j != i)
            out[i] = d[:k]
    return out


def _frame(spark, rows):
    return spark.createDataFrame(rows, "id long, cls int, x array<double>")


def test_approximate_knn_recall(spark, sf001):
    exact = cm.knn_within_class_job(spark, sf001).select("application_id", "neighbour_id").collect()
    approx = cm.approximate_knn_within_class(spark, sf001)
    counts = approx.groupBy("application_id").count()
    assert counts.where(F.col("count") != 5).count() == 0
    found = {(r[0], r[1]) for r in approx.select("application_id", "neighbour_id").collect()}
    hits = sum((r[0], r[1]) in found for r in exact)
    assert hits / len(exact) >= 0.9
