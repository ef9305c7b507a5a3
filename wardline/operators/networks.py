"""Small neural networks evaluated inside Spark tasks with numpy.

A network is a dict of numpy arrays plus pure functions for its forward pass
and, for trainable ones, its gradient.  Spark partitions the samples; each task
runs the network on the rows it holds, so only parameters (model-sized) are
shipped.  Networks:

* ``mlp``: one sigmoid hidden layer and a softmax output over signal samples;
* ``visit_rnn``: per-visit tanh embedding of the visit's codes (repeats count),
  a tanh recurrent layer over visits, and a sigmoid output read at each
  patient's last real visit;
* ``conv`` and ``signal_rnn`` (scoring only): 1-D convolutions with max pooling,
  and a tanh recurrent layer over the samples of a segment.
"""

from __future__ import annotations

import numpy as np


def _sigmoid(z):
    return 0.5 * (1.0 + np.tanh(0.5 * z))


def _softmax(z):
    z = z - z.max(axis=1, keepdims=True)
    e = np.exp(z)
    return e / e.sum(axis=1, keepdims=True)


def flatten(params: dict) -> np.ndarray:
    return np.concatenate([params[k].ravel() for k in sorted(params)])


def unflatten(vector: np.ndarray, shapes: dict) -> dict:
    out, at = {}, 0
    for k in sorted(shapes):
        size = int(np.prod(shapes[k]))
        out[k] = vector[at: at + size].reshape(shapes[k])
        at += size
    return out


# -- perceptron over signal samples -----------------------------------------------

def mlp_init(n_in: int, hidden: int, n_out: int, seed: int) -> dict:
    rng = np.random.default_rng(seed)
    return {
        "W1": rng.normal(0, 1 / np.sqrt(n_in), (n_in, hidden)), "b1": np.zeros(hidden),
        "W2": rng.normal(0, 1 / np.sqrt(hidden), (hidden, n_out)), "b2": np.zeros(n_out),
    }


def mlp_forward(p: dict, x: np.ndarray) -> np.ndarray:
    """Class probabilities (n x classes)."""
    return _softmax(_sigmoid(x @ p["W1"] + p["b1"]) @ p["W2"] + p["b2"])


def mlp_loss_grad(p: dict, x: np.ndarray, y: np.ndarray) -> tuple[float, dict, np.ndarray]:
    """(summed cross-entropy, summed gradients, probabilities)."""
    h = _sigmoid(x @ p["W1"] + p["b1"])
    prob = _softmax(h @ p["W2"] + p["b2"])
    n = len(y)
    loss = float(-np.log(np.clip(prob[np.arange(n), y], 1e-300, None)).sum())
    d2 = prob.copy()
    d2[np.arange(n), y] -= 1.0
    dh = (d2 @ p["W2"].T) * h * (1 - h)
    grads = {"W2": h.T @ d2, "b2": d2.sum(0), "W1": x.T @ dh, "b1": dh.sum(0)}
    return loss, grads, prob


# -- recurrent network over visit sequences -----------------------------------------

def visit_rnn_init(n_codes: int, embed: int, hidden: int, seed: int) -> dict:
    rng = np.random.default_rng(seed)
    return {
        "We": rng.normal(0, 0.1, (n_codes, embed)), "be": np.zeros(embed),
        "Wx": rng.normal(0, 1 / np.sqrt(embed), (embed, hidden)),
        "Wh": rng.normal(0, 1 / np.sqrt(hidden), (hidden, hidden)), "bh": np.zeros(hidden),
        "wo": rng.normal(0, 1 / np.sqrt(hidden), hidden), "bo": np.zeros(1),
    }


def _visit_codes(visits: list, n: int, steps: int):
    """Flat (row, code) pairs, where row = patient * steps + visit."""
    rows, codes = [], []
    for i, seq in enumerate(visits):
        for t, visit in enumerate(seq):
            for c in visit:
                rows.append(i * steps + t)
                codes.append(int(c))
    return np.asarray(rows, dtype=np.int64), np.asarray(codes, dtype=np.int64)


def _visit_forward(p: dict, visits: list):
    lengths = np.array([len(v) for v in visits])
    n, steps = len(visits), max(int(lengths.max()), 1)
    rows, codes = _visit_codes(visits, n, steps)
    pre = np.tile(p["be"], (n * steps, 1))
    np.add.at(pre, rows, p["We"][codes])
    e = np.tanh(pre).reshape(n, steps, -1)
    s = np.zeros((n, p["Wh"].shape[0]))
    states = [s]
    for t in range(steps):
        live = (t < lengths)[:, None]
        s = np.where(live, np.tanh(e[:, t] @ p["Wx"] + s @ p["Wh"] + p["bh"]), s)
        states.append(s)
    z = s @ p["wo"] + p["bo"][0]
    return lengths, steps, rows, codes, e, states, z


def visit_rnn_forward(p: dict, visits: list) -> np.ndarray:
    """Probability of class 1 read at each patient's last real visit."""
    return _sigmoid(_visit_forward(p, visits)[-1])


def visit_rnn_loss_grad(p: dict, visits: list, y: np.ndarray) -> tuple[float, dict, np.ndarray]:
    lengths, steps, rows, codes, e, states, z = _visit_forward(p, visits)
    prob = _sigmoid(z)
    eps = 1e-12
    loss = float(-(y * np.log(prob + eps) + (1 - y) * np.log(1 - prob + eps)).sum())
    g = {k: np.zeros_like(v) for k, v in p.items()}
    dz = prob - y
    g["wo"] = states[-1].T @ dz
    g["bo"] = np.array([dz.sum()])
    ds = np.outer(dz, p["wo"])
    dpre = np.zeros_like(e)
    for t in range(steps - 1, -1, -1):
        live = (t < lengths)[:, None]
        s_t, s_prev = states[t + 1], states[t]
        da = np.where(live, ds * (1 - s_t ** 2), 0.0)
        g["Wx"] += e[:, t].T @ da
        g["Wh"] += s_prev.T @ da
        g["bh"] += da.sum(0)
        dpre[:, t] = (da @ p["Wx"].T) * (1 - e[:, t] ** 2)
        ds = da @ p["Wh"].T + np.where(live, 0.0, ds)
    flat = dpre.reshape(len(visits) * steps, -1)
    g["be"] = flat.sum(0)
    np.add.at(g["We"], codes, flat[rows])
    return loss, g, prob


# -- scoring-only signal networks --------------------------------------------------

def conv_forward(p: dict, x: np.ndarray, layers: int) -> np.ndarray:
    """Class probabilities of a 1-D convolutional network.

    Layer i has kernels ``K{i}`` (out_ch x in_ch x width) and biases ``c{i}``,
    followed by ReLU and max pooling by 2; then dense ``W1``/``b1`` (ReLU) and
    ``W2``/``b2`` (softmax).
    """
    h = x[:, None, :]
    for i in range(layers):
        k, b = p[f"K{i}"], p[f"c{i}"]
        width = k.shape[2]
        windows = np.lib.stride_tricks.sliding_window_view(h, width, axis=2)
        h = np.maximum(np.einsum("nctw,octw->not", windows, k[:, :, None, :]) + b[None, :, None], 0.0)
        t = h.shape[2] // 2 * 2
        h = h[:, :, :t].reshape(h.shape[0], h.shape[1], t // 2, 2).max(axis=3)
    flat = h.reshape(h.shape[0], -1)
    return _softmax(np.maximum(flat @ p["W1"] + p["b1"], 0.0) @ p["W2"] + p["b2"])


def signal_rnn_forward(p: dict, x: np.ndarray) -> np.ndarray:
    """Class probabilities of a tanh recurrent layer over the samples, read at the last one."""
    s = np.zeros((x.shape[0], p["Wh"].shape[0]))
    for t in range(x.shape[1]):
        s = np.tanh(x[:, t: t + 1] @ p["Wx"] + s @ p["Wh"] + p["bh"])
    return _softmax(s @ p["Wo"] + p["bo"])
