import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratum.operators import recurrent as RN
from stratum.plans import emotion
from stratum.sources.tables import read_table


def plain_lstm(frames, w, u):
    """One clip, unit by unit; the state after each frame."""
    n, sigmoid = len(u), lambda x: 1 / (1 + math.exp(-x))
    state, cell, out = [0.0] * n, [0.0] * n, []
    for x in frames:
        z = [sum(a * b for a, b in zip(x, w[:, k])) + sum(a * b for a, b in zip(state, u[:, k])) for k in range(4 * n)]
        cell = [sigmoid(z[n + j]) * cell[j] + sigmoid(z[j]) * math.tanh(z[2 * n + j]) for j in range(n)]
        state = [sigmoid(z[3 * n + j]) * math.tanh(cell[j]) for j in range(n)]
        out.append(state)
    return out


def plain_probabilities(frames, m):
    both = [f + b for f, b in zip(plain_lstm(frames, m[0], m[1]), plain_lstm(frames[::-1], m[2], m[3])[::-1])]
    last = plain_lstm(both, m[4], m[5])[-1] + plain_lstm(both[::-1], m[6], m[7])[-1]
    scores = np.maximum(np.array(last) @ m[8], 0) @ m[9]
    return np.exp(scores) / np.exp(scores).sum()


def test_network_equals_plain_version():
    draw = np.random.default_rng(3)
    m = [draw.normal(size=s) for s in RN.matrix_shapes(5, 4, 3, 6, 2)]
    clips = draw.normal(size=(7, 9, 5))
    want = [plain_probabilities(clip.tolist(), m) for clip in clips]
    assert np.allclose(RN.class_probabilities(clips, m), want, atol=1e-12)


@pytest.fixture(scope="module")
def clips(spark, sf001):
    """Usable clips by the job's rule, checked here in Python."""
    rows = read_table(spark, sf001, "speech_clips").select("clip_id", "n_coeffs", "n_frames", "features").collect()
    return {r[0]: np.array(r[3]).reshape(132, 100).T for r in rows if r[3] is not None and (r[1], r[2], len(r[3])) == (132, 100, 13_200)
            and None not in r[3] and np.isfinite(r[3]).all()}


def test_job_scores_every_usable_clip(spark, sf001, clips):
    got = {r["clip_id"]: r for r in emotion.score_with_own_network(spark, sf001).collect()}
    assert got.keys() == clips.keys() and len(got) > 5
    matrices = [np.array([[0.3 * math.sin(r * c + k) for c in range(1, columns + 1)] for r in range(1, rows + 1)]) for k, (rows, columns) in
                enumerate([(132, 256), (64, 256)] * 2 + [(128, 128), (32, 128)] * 2 + [(64, 64), (64, 8)], 1)]
    for clip_id in sorted(clips)[:2]:
        assert np.allclose(got[clip_id]["probabilities"], plain_probabilities(clips[clip_id].tolist(), matrices), atol=1e-9)
    for r in got.values():
        assert r["predicted"] == r["probabilities"].index(max(r["probabilities"])) and abs(sum(r["probabilities"]) - 1) < 1e-12


def test_weights_of_the_caller(spark, sf001, clips, scratch):
    draw = np.random.default_rng(8)
    own = [draw.normal(size=m.shape) / 9 for m in emotion.stand_in_network()]
    RN.save_matrices(spark, own, f"{scratch}/network")
    passed, stored = ({r["clip_id"]: r["probabilities"] for r in emotion.score_with_own_network(spark, sf001, w).collect()}
                      for w in (own, f"{scratch}/network"))
    assert passed == stored
    order = sorted(clips)
    assert np.allclose([passed[c] for c in order], RN.class_probabilities(np.array([clips[c] for c in order], float), own), atol=1e-9)
    with pytest.raises(ValueError, match="matrix 2"):
        emotion.score_with_own_network(spark, sf001, [own[0], own[0], *own[2:]])


def test_equal_probabilities_give_the_first_class(spark, sf001):
    silent = [m * 0 for m in emotion.stand_in_network()]
    assert emotion.score_with_own_network(spark, sf001, silent).agg(F.max("predicted")).first()[0] == 0
