import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratum.functions import arrays as AR
from stratum.functions.random import  keyed_uniform
from stratum.plans import tensors as tj
from tests.sqlcheck import assert_matches_sql

CASES = [
    (tj.reshape_digit_images, tj.RESHAPE_DIGIT_IMAGES_SQL, ["image_id"]),
    (tj.transpose_speech_matrix, tj.TRANSPOSE_SPEECH_MATRIX_SQL, ["clip_id"]),
    (tj.normalize_pixels_by_max, tj.NORMALIZE_PIXELS_BY_MAX_SQL, ["image_id"]),
    (tj.argmax_class, tj.ARGMAX_CLASS_SQL, ["prediction_id"]),
    (tj.pool_digit_images, tj.POOL_DIGIT_IMAGES_SQL, ["image_id"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql, keys):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), data_dir, sql, keys, tol=1e-6)


def test_argmax_first_wins(spark):
    df = spark.createDataFrame([([0.2, 0.4, 0.4],)], "p array<double>")
    assert df.select(AR.argmax("p")).first()[0] == 1


def _spline_eval(values, x):
    """Direct cubic B-spline interpolation of 1-D samples at x (mirror boundary)."""
    n = len(values)
    # Solve the interpolation condition by fixed-point iteration on the tridiagonal system.
    c = np.array(values, dtype=float)
    def ext(k):
        while k < 0 or k > n - 1:
            k = -k if k < 0 else 2 * (n - 1) - k
        return k
    for _ in range(200):
        c = np.array([(values[i] - (c[ext(i - 1)] + c[ext(i + 1)]) / 6) * 1.5 for i in range(n)])
    def b3(t):
        t = abs(t)
        return 2 / 3 - t * t + t ** 3 / 2 if t < 1 else ((2 - t) ** 3 / 6 if t < 2 else 0.0)
    base = int(np.floor(x))
    return sum(c[ext(k)] * b3(x - k) for k in range(base - 2, base + 3))


def test_resize_against_direct_evaluation(spark, sf001):
    out = tj.resize_digit_images(spark, sf001).limit(3).toPandas()
    src = {r["image_id"]: np.array(r["pixels"]).reshape(8, 8) for r in
           spark.read.parquet(os.path.join(sf001, "digit_images.parquet")).where(
               F.col("image_id").isin([int(i) for i in out["image_id"]])).collect()}
    for _, row in out.iterrows():
        x = src[row["image_id"]]
        got = np.array(row["pixels28"]).reshape(28, 28)
        # Separable: interpolate the rows, then the columns.
        pos = [7 * i / 27 for i in range(28)]
        tmp = np.array([[_spline_eval(x[r], p) for p in pos] for r in range(8)])
        want = np.array([[_spline_eval(tmp[:, j], p) for j in range(28)] for p in pos])
        assert np.allclose(got, want, atol=1e-4)
        assert np.allclose(got[[0, 0, -1, -1], [0, -1, 0, -1]], x[[0, 0, -1, -1], [0, -1, 0, -1]], atol=1e-4)


def test_sequence_summary_against_loops(spark, sf001):
    row = tj.sequence_summary_features(spark, sf001).first()
    feats = np.array(spark.read.parquet(os.path.join(sf001, "speech_clips.parquet")).where(
        F.col("clip_id") == row["clip_id"]).first()["features"], dtype=float)
    for f in (0, 77, 131):
        x = feats[100 * f:100 * f + 100]
        fwd = 0.0
        for v in x:
            fwd = 0.9 * fwd + 0.1 * v
        bwd = 0.0
        for v in x[::-1]:
            bwd = 0.9 * bwd + 0.1 * v
        want = [x.mean(), x.std(), np.abs(np.diff(x)).mean(), x[:25].mean(), x[25:50].mean(), x[50:75].mean(),
                x[75:].mean(), fwd, bwd]
        assert row["summary"][9 * f:9 * f + 9] == pytest.approx(want, rel=1e-9, abs=1e-9)


def test_channel_standardize_bands_have_mean_zero(spark, sf001):
    out = np.array([r["features"] for r in tj.channel_standardize(spark, sf001).collect()], dtype=float)
    for s, e in tj.SPEECH_BANDS:
        assert abs(out[:, s:e].mean()) < 1e-4


def test_noise_statistics(spark, data_root):
    out = tj.augment_noisy_copies(spark, os.path.join(data_root, "sf0.1")).toPandas()
    clean = {r.image_id: np.array(r.pixels) for r in out[out.variant == 0].itertuples()}
    for v, sigma in ((1, 0.05), (2, 0.08), (3, 0.03)):
        part = out[out.variant == v]
        got = np.concatenate(part["pixels"].to_numpy())
        base = np.concatenate([clean[i] for i in part["image_id"]])
        assert got.min() >= 0 and got.max() <= 1
        mid = (base >= 0.25) & (base <= 0.75)
        assert mid.sum() >= 100_000
        d = got[mid] - base[mid]
        assert abs(d.mean()) <= 0.001
        assert abs(d.std() - sigma) <= 0.03 * sigma


def test_band_gain_draw(spark):
    df = spark.range(5000).select(keyed_uniform(42, "band_gain", "id").alias("u"))
    g = np.array([1 + 0.3 * r[0] for r in df.collect()])
    assert g.min() >= 1 and g.max() < 1.3 and abs(g.mean() - 1.15) < 0.01


def test_band_gain_exact(spark, sf001):
    out = tj.speech_band_gain(spark, sf001).first()
    src = np.array(spark.read.parquet(os.path.join(sf001, "speech_clips.parquet")).where(
        F.col("clip_id") == out["clip_id"]).first()["features"], dtype=float)
    got = np.array(out["features"], dtype=float)
    assert np.allclose(got[:4000], src[:4000] * out["gain_low"], rtol=1e-6)
    assert np.allclose(got[4000:8000], src[4000:8000] * out["gain_delta"], rtol=1e-6)
    assert np.array_equal(got[8000:], src[8000:])


def test_ingest_reasons(spark, odd):
    out = tj.digit_image_ingest(spark, odd).toPandas()
    src = spark.read.parquet(os.path.join(odd, "digit_images.parquet")).toPandas()
    assert len(out) == len(src) and out["image_id"].is_unique
    assert set(out["reason"].dropna()) <= {"missing_pixels", "wrong_shape", "out_of_range", "bad_label"}
    assert (out["valid"] == out["reason"].isna()).all()
    clips = tj.speech_clip_ingest(spark, odd).toPandas()
    assert set(clips["reason"].dropna()) <= {"missing_features", "wrong_shape", "nan_values", "bad_label"}
