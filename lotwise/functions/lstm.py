"""The arithmetic of a one-layer LSTM regressor, for use inside Spark tasks.

A model maps a window of T draws (T x 6 ball values) to the next draw's six
values: an LSTM layer of H units (gates in the order input, forget, cell,
output; sigmoid gates, tanh activations) whose last hidden state feeds a
linear layer.  Initialisation follows common practice for this layer:
Glorot-uniform input and output kernels, an orthogonal recurrent kernel,
zero biases except a forget-gate bias of 1.  Training uses Adam.

Spark does the data-parallel part (see `lotwise.plans.forecast`): each task
trains on its own share of the windows and the weights are averaged once per
epoch.
"""

from __future__ import annotations

import copy

import numpy as np

PARAMS = ("kernel", "recurrent", "bias", "dense", "dense_bias")


def init_params(n_in: int, hidden: int, n_out: int, seed: int) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    lim = np.sqrt(6.0 / (n_in + 4 * hidden))
    kernel = rng.uniform(-lim, lim, size=(n_in, 4 * hidden))
    a = rng.normal(size=(4 * hidden, hidden))
    q, r = np.linalg.qr(a)
    q = q * np.sign(np.diag(r))
    recurrent = q.T[:hidden, :4 * hidden]
    bias = np.zeros(4 * hidden)
    bias[hidden:2 * hidden] = 1.0
    lim_d = np.sqrt(6.0 / (hidden + n_out))
    dense = rng.uniform(-lim_d, lim_d, size=(hidden, n_out))
    return {"kernel": kernel, "recurrent": recurrent, "bias": bias, "dense": dense,
            "dense_bias": np.zeros(n_out)}


def n_params(p: dict[str, np.ndarray]) -> int:
    return int(sum(p[k].size for k in PARAMS))


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-z))


def predict(p: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    """x: (B, T, D) -> (B, n_out)."""
    h_units = p["recurrent"].shape[0]
    b = x.shape[0]
    h = np.zeros((b, h_units))
    c = np.zeros((b, h_units))
    for t in range(x.shape[1]):
        z = x[:, t, :] @ p["kernel"] + h @ p["recurrent"] + p["bias"]
        i = _sigmoid(z[:, :h_units])
        f = _sigmoid(z[:, h_units:2 * h_units])
        g = np.tanh(z[:, 2 * h_units:3 * h_units])
        o = _sigmoid(z[:, 3 * h_units:])
        c = f * c + i * g
        h = o * np.tanh(c)
    return h @ p["dense"] + p["dense_bias"]


def gradients(p: dict[str, np.ndarray], x: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
    """Sum of squared errors over the batch and its gradient (back-propagation through time)."""
    hu = p["recurrent"].shape[0]
    b, steps, _ = x.shape
    h = np.zeros((b, hu))
    c = np.zeros((b, hu))
    cache = []
    for t in range(steps):
        z = x[:, t, :] @ p["kernel"] + h @ p["recurrent"] + p["bias"]
        i = _sigmoid(z[:, :hu])
        f = _sigmoid(z[:, hu:2 * hu])
        g = np.tanh(z[:, 2 * hu:3 * hu])
        o = _sigmoid(z[:, 3 * hu:])
        c_prev, h_prev = c, h
        c = f * c_prev + i * g
        tc = np.tanh(c)
        h = o * tc
        cache.append((x[:, t, :], h_prev, c_prev, i, f, g, o, tc))
    out = h @ p["dense"] + p["dense_bias"]
    err = out - y
    sse = float(np.sum(err * err))
    d_out = 2.0 * err
    grads = {k: np.zeros_like(v) for k, v in p.items()}
    grads["dense"] = h.T @ d_out
    grads["dense_bias"] = d_out.sum(axis=0)
    dh = d_out @ p["dense"].T
    dc = np.zeros((b, hu))
    for t in reversed(range(steps)):
        xt, h_prev, c_prev, i, f, g, o, tc = cache[t]
        do = dh * tc
        dc = dc + dh * o * (1.0 - tc * tc)
        di = dc * g
        dg = dc * i
        df = dc * c_prev
        dz = np.concatenate([
            di * i * (1.0 - i), df * f * (1.0 - f), dg * (1.0 - g * g), do * o * (1.0 - o),
        ], axis=1)
        grads["kernel"] += xt.T @ dz
        grads["recurrent"] += h_prev.T @ dz
        grads["bias"] += dz.sum(axis=0)
        dh = dz @ p["recurrent"].T
        dc = dc * f
    return sse, grads


class Adam:
    """Adam optimiser and its state (rate 0.001, betas 0.9/0.999, eps 1e-7)."""

    def __init__(self, params: dict[str, np.ndarray], rate: float = 0.001,
                 beta1: float = 0.9, beta2: float = 0.999, eps: float = 1e-7):
        self.rate, self.beta1, self.beta2, self.eps = rate, beta1, beta2, eps
        self.m = {k: np.zeros_like(v) for k, v in params.items()}
        self.v = {k: np.zeros_like(v) for k, v in params.items()}
        self.t = 0

    def copy(self) -> "Adam":
        other = copy.copy(self)
        other.m, other.v = dict(self.m), dict(self.v)
        return other

    def step(self, params: dict[str, np.ndarray], grads: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        self.t += 1
        lr = self.rate * np.sqrt(1 - self.beta2 ** self.t) / (1 - self.beta1 ** self.t)
        out = {}
        for k, g in grads.items():
            self.m[k] = self.beta1 * self.m[k] + (1 - self.beta1) * g
            self.v[k] = self.beta2 * self.v[k] + (1 - self.beta2) * g * g
            out[k] = params[k] - lr * self.m[k] / (np.sqrt(self.v[k]) + self.eps)
        return out
