"""Network gradients, scoring and data-parallel sums against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from wardline.operators import networks as nn
from wardline.operators import training as tr
from wardline.plans import networks as plan
from wardline.workspace import run_dir


def _numeric(loss_of, params):
    out = {}
    for k, v in params.items():
        g = np.zeros_like(v)
        for i in np.ndindex(v.shape):
            up = {a: b.copy() for a, b in params.items()}
            down = {a: b.copy() for a, b in params.items()}
            up[k][i] += 1e-6
            down[k][i] -= 1e-6
            g[i] = (loss_of(up) - loss_of(down)) / 2e-6
        out[k] = g
    return out


def test_visit_rnn_gradient_matches_finite_differences():
    p = nn.visit_rnn_init(7, 4, 3, seed=1)
    visits = [[[0, 2, 2], [1]], [[3]], [[4, 5], [], [6, 0]]]  # repeats, an empty visit, uneven lengths
    y = np.array([1.0, 0.0, 1.0])
    _, grads, _ = nn.visit_rnn_loss_grad(p, visits, y)
    numeric = _numeric(lambda q: nn.visit_rnn_loss_grad(q, visits, y)[0], p)
    for k in p:
        assert np.allclose(grads[k], numeric[k], atol=1e-6), k


def test_mlp_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    p = nn.mlp_init(6, 4, 3, seed=2)
    x, y = rng.normal(size=(5, 6)), np.array([0, 1, 2, 1, 0])
    _, grads, _ = nn.mlp_loss_grad(p, x, y)
    numeric = _numeric(lambda q: nn.mlp_loss_grad(q, x, y)[0], p)
    for k in p:
        assert np.allclose(grads[k], numeric[k], atol=1e-6), k


def test_last_real_visit_is_read():
    p = nn.visit_rnn_init(5, 3, 2, seed=3)
    alone = nn.visit_rnn_forward(p, [[[1], [2]]])
    padded = nn.visit_rnn_forward(p, [[[1], [2]], [[0], [3], [4], [1]]])
    assert padded[0] == pytest.approx(alone[0])


def test_conv_forward_matches_loops():
    rng = np.random.default_rng(4)
    p = {"K0": rng.normal(size=(2, 1, 3)), "c0": rng.normal(size=2), "W1": rng.normal(size=(2 * 4, 3)),
         "b1": rng.normal(size=3), "W2": rng.normal(size=(3, 5)), "b2": rng.normal(size=5)}
    x = rng.normal(size=(2, 10))
    want = []
    for row in x:
        conv = np.array([[max(sum(p["K0"][o, 0, j] * row[t + j] for j in range(3)) + p["c0"][o], 0.0)
                          for t in range(8)] for o in range(2)])
        pooled = conv.reshape(2, 4, 2).max(axis=2).ravel()
        h = np.maximum(pooled @ p["W1"] + p["b1"], 0)
        z = h @ p["W2"] + p["b2"]
        want.append(np.exp(z - z.max()) / np.exp(z - z.max()).sum())
    assert np.allclose(nn.conv_forward(p, x, layers=1), np.array(want))


def test_partition_sums_equal_local_sums(spark, sf_dir):
    data, n_codes = plan._sequence_data(spark, sf_dir, run_dir(spark, "test_nets"))
    p = nn.visit_rnn_init(n_codes, 8, 4, seed=5)
    shapes = {k: v.shape for k, v in p.items()}
    got = tr._partition_sums(data.repartition(5), tr.visit_task(), shapes, p, with_grad=True)
    rows = data.select("visits", "label").collect()
    visits = [[list(v) for v in r.visits] for r in rows]
    y = np.array([r.label for r in rows], dtype=float)
    loss, grads, prob = nn.visit_rnn_loss_grad(p, visits, y)
    assert np.allclose(got[:-3], nn.flatten(grads), atol=1e-8)
    assert got[-3] == pytest.approx(loss) and got[-2] == len(rows)
    assert got[-1] == ((prob > 0.5).astype(int) == y).sum()
    scored = {r.patient_id: r.probability for r in plan.score_sequences(data, p).collect()}
    ids = [r.patient_id for r in data.select("patient_id").collect()]
    local = dict(zip(ids, nn.visit_rnn_forward(p, [[list(v) for v in r.visits] for r in data.select("visits").collect()])))
    for k, v in local.items():
        assert scored[k] == pytest.approx(v)


def test_best_epoch_is_first_highest():
    curve = [(1, "valid", 1.0, 0.5), (2, "valid", 0.9, 0.7), (3, "valid", 0.8, 0.7), (3, "train", 0.1, 0.99)]
    assert tr.best_epoch(curve) == 2


def test_one_pass_split_evaluation_equals_per_split(spark, sf_dir):
    data, n_codes = plan._sequence_data(spark, sf_dir, run_dir(spark, "test_eval"))
    p = nn.visit_rnn_init(n_codes, 8, 4, seed=6)
    together = tr.evaluate_splits(data, tr.visit_task(), p)
    for split in ("train", "valid", "test"):
        loss, acc = tr.evaluate(data.where(f"split = '{split}'"), tr.visit_task(), p)
        assert together[split][0] == pytest.approx(loss) and together[split][1] == pytest.approx(acc)
