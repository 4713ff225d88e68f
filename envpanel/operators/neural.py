"""Neural and kernel regressors trained by distributed full-batch L-BFGS.

MLlib has no neural regressor and no kernel SVR, so these are trained the way
MLlib trains its own linear models: every iteration is one Spark pass in which
each partition sums the loss and gradient of its rows, and only those sums
(one small vector per model and partition) reach the driver, where L-BFGS
updates the weights. Rows never leave their partitions.

Many models train at once: the weights of ``K`` models are one ``(K, P)``
array, each model has its own L-BFGS history, step and stopping point, and each
pass evaluates all of them on the partition's rows. A row can be left out of
some models (its fold is their held-out fold), which is how cross-validation
trains every fold and setting in the same passes.

Families:

* :class:`MLP` - fully connected ReLU network with two equal hidden layers
  (per-model width up to a maximum; unused units are masked), identity
  output, squared loss with an L2 penalty on the weights.
* :class:`FourierSVR` - RBF support-vector regression approximated with random
  Fourier features (Rahimi and Recht, 2007) and a smoothed epsilon-insensitive
  loss; approximate, not an exact kernel solver.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import RDD
from pyspark.sql import DataFrame

from envpanel.session import ensure_package_on_workers

ROWS_A_TASK = 20_000


# ------------------------------------------------------------------ families

@dataclass
class MLP:
    """Two equal hidden ReLU layers; ``widths[k]`` units for model ``k`` (masked up to ``max_width``)."""

    n_features: int
    widths: np.ndarray
    alphas: np.ndarray
    seeds: np.ndarray

    def __post_init__(self):
        self.widths = np.asarray(self.widths, dtype=int)
        self.alphas = np.asarray(self.alphas, dtype=float)
        self.seeds = np.asarray(self.seeds, dtype=int)
        self.h = int(self.widths.max())
        d, h = self.n_features, self.h
        self.shapes = [(d, h), (h,), (h, h), (h,), (h,), (1,)]
        self.sizes = [int(np.prod(s)) for s in self.shapes]
        self.n_params = sum(self.sizes)
        unit = (np.arange(h)[None, :] < self.widths[:, None]).astype(float)
        self.unit_mask = unit
        k = len(self.widths)
        masks = [unit[:, None, :].repeat(d, 1), unit, unit[:, :, None] * unit[:, None, :], unit, unit, np.ones((k, 1))]
        self.param_mask = np.concatenate([m.reshape(k, -1) for m in masks], axis=1)
        self.weight_mask = np.concatenate([
            np.ones((k, self.sizes[0])), np.zeros((k, self.sizes[1])), np.ones((k, self.sizes[2])),
            np.zeros((k, self.sizes[3])), np.ones((k, self.sizes[4])), np.zeros((k, 1)),
        ], axis=1) * self.param_mask

    @property
    def k(self) -> int:
        return len(self.widths)

    def unpack(self, theta: np.ndarray):
        out, pos = [], 0
        for shape, size in zip(self.shapes, self.sizes):
            out.append(theta[:, pos:pos + size].reshape((theta.shape[0], *shape)))
            pos += size
        return out

    def init(self) -> np.ndarray:
        """Glorot-uniform weights and biases per model, from the model's own seed."""
        theta = np.zeros((self.k, self.n_params))
        d = self.n_features
        for i in range(self.k):
            rng = np.random.default_rng(int(self.seeds[i]))
            w = int(self.widths[i])
            parts = []
            for fan_in, fan_out, shape in [(d, w, (d, self.h)), (d, w, (self.h,)), (w, w, (self.h, self.h)),
                                           (w, w, (self.h,)), (w, 1, (self.h,)), (w, 1, (1,))]:
                bound = np.sqrt(6.0 / (fan_in + fan_out))
                parts.append(rng.uniform(-bound, bound, size=shape).ravel())
            theta[i] = np.concatenate(parts)
        return theta * self.param_mask

    def forward(self, theta: np.ndarray, x: np.ndarray):
        w1, b1, w2, b2, w3, b3 = self.unpack(theta)
        z1 = np.einsum("nd,kdh->knh", x, w1) + b1[:, None, :]
        a1 = np.maximum(z1, 0) * self.unit_mask[:, None, :]
        z2 = np.einsum("knh,khj->knj", a1, w2) + b2[:, None, :]
        a2 = np.maximum(z2, 0) * self.unit_mask[:, None, :]
        out = np.einsum("knh,kh->kn", a2, w3) + b3
        return out, (z1, a1, z2, a2)

    def predict(self, theta: np.ndarray, x: np.ndarray) -> np.ndarray:
        return self.forward(theta, x)[0]

    def rows_loss_grad(self, theta, x, y, weight):
        """Sum over rows of ``0.5 * weight * (pred - y)^2`` and its gradient, per model."""
        w1, b1, w2, b2, w3, b3 = self.unpack(theta)
        out, (z1, a1, z2, a2) = self.forward(theta, x)
        r = out - y[None, :]
        loss = 0.5 * np.sum(weight * r * r, axis=1)
        dout = weight * r
        g_w3 = np.einsum("kn,knh->kh", dout, a2)
        g_b3 = dout.sum(axis=1, keepdims=True)
        dz2 = dout[:, :, None] * w3[:, None, :] * (z2 > 0) * self.unit_mask[:, None, :]
        g_w2 = np.einsum("knh,knj->khj", a1, dz2)
        g_b2 = dz2.sum(axis=1)
        dz1 = np.einsum("knj,khj->knh", dz2, w2) * (z1 > 0) * self.unit_mask[:, None, :]
        g_w1 = np.einsum("nd,knh->kdh", x, dz1)
        g_b1 = dz1.sum(axis=1)
        grad = np.concatenate([g.reshape(self.k, -1) for g in (g_w1, g_b1, g_w2, g_b2, g_w3, g_b3)], axis=1)
        return loss, grad * self.param_mask

    def objective(self, row_loss, row_grad, theta, n):
        """Mean squared loss over each model's ``n`` rows plus ``alpha / (2n) * ||W||^2``."""
        wt = theta * self.weight_mask
        n = np.maximum(n, 1.0)
        f = (row_loss + 0.5 * self.alphas * np.sum(wt * wt, axis=1)) / n
        g = (row_grad + self.alphas[:, None] * wt) / n[:, None]
        return f, g * self.param_mask


@dataclass
class FourierSVR:
    """Linear epsilon-insensitive regression on ``n_components`` random Fourier features of an RBF kernel."""

    n_features: int
    gamma: float
    epsilon: float = 1.0
    c: float = 1.0
    n_components: int = 200
    smoothing: float = 0.1
    seed: int = 0

    def __post_init__(self):
        rng = np.random.default_rng(self.seed)
        self.w = rng.normal(scale=np.sqrt(2 * self.gamma), size=(self.n_features, self.n_components))
        self.b = rng.uniform(0, 2 * np.pi, size=self.n_components)
        self.n_params = self.n_components + 1

    @property
    def k(self) -> int:
        return 1

    def init(self) -> np.ndarray:
        return np.zeros((1, self.n_params))

    def features(self, x):
        return np.sqrt(2.0 / self.n_components) * np.cos(x @ self.w + self.b)

    def predict(self, theta, x):
        return (self.features(x) @ theta[:, :-1].T + theta[:, -1]).T

    def rows_loss_grad(self, theta, x, y, weight):
        phi = self.features(x)
        r = (phi @ theta[0, :-1] + theta[0, -1]) - y
        excess = np.abs(r) - self.epsilon
        d = self.smoothing
        loss_i = np.where(excess <= 0, 0.0, np.where(excess < d, excess ** 2 / (2 * d), excess - d / 2))
        dl = np.where(excess <= 0, 0.0, np.where(excess < d, excess / d, 1.0)) * np.sign(r)
        w = weight[0]
        loss = np.array([self.c * np.sum(w * loss_i)])
        grad = np.concatenate([self.c * (phi.T @ (w * dl)), [self.c * np.sum(w * dl)]])[None, :]
        return loss, grad

    def objective(self, row_loss, row_grad, theta, n):
        wt = theta[:, :-1]
        f = row_loss + 0.5 * np.sum(wt * wt, axis=1)
        g = row_grad + np.concatenate([wt, np.zeros((1, 1))], axis=1)
        return f, g


# ------------------------------------------------------------ distributed pass

def packed(data: DataFrame, features: list[str], label: str, fold_col: str | None) -> RDD:
    """The rows as blocks of numbers: features, label and, if there is one, the fold. So a pass needn't convert each value again.

    Few rows are few partitions, as starting a task takes longer than adding up some thousand rows.
    """
    ensure_package_on_workers(data.sparkSession)
    cols = [*features, label] + ([fold_col] if fold_col else [])

    def pack(batches):
        for pdf in batches:
            if len(pdf):
                yield pd.DataFrame({"block": [pdf[cols].to_numpy(dtype=float).tobytes()]})

    tasks = max(1, -(-data.count() // ROWS_A_TASK))
    # As an RDD: a pass over a table would be planned anew every time.
    return data.select(*cols).coalesce(tasks).mapInPandas(pack, "block binary").rdd.map(lambda r: bytes(r.block))


def _evaluate(blocks: RDD, n_features: int, family, theta: np.ndarray, held_out: np.ndarray | None):
    """One Spark pass over :func:`packed` rows: per model, the summed row loss and gradient over its training rows, and their count."""
    width = n_features + 1 + (held_out is not None)

    def partial_sums(part):
        loss, grad, count = np.zeros(theta.shape[0]), np.zeros_like(theta), np.zeros(theta.shape[0])
        for block in part:
            rows = np.frombuffer(block).reshape(-1, width)
            x, y = rows[:, :n_features], rows[:, n_features]
            if held_out is None:
                weight = np.ones((theta.shape[0], len(y)))
            else:
                weight = (rows[:, -1][None, :] != held_out[:, None]).astype(float)
            l, g = family.rows_loss_grad(theta, x, y, weight)
            loss += l
            grad += g
            count += weight.sum(axis=1)
        yield loss, grad, count

    loss, grad, count = np.zeros(theta.shape[0]), np.zeros_like(theta), np.zeros(theta.shape[0])
    for l, g, c in blocks.mapPartitions(partial_sums).collect():
        loss += l
        grad += g
        count += c
    return loss, grad, count


def train(data: DataFrame, features: list[str], label: str, family, max_iter, gtol: float = 1e-4,
          ftol: float = 2.2e-9, memory: int = 7, held_out: np.ndarray | None = None,
          fold_col: str | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Batched L-BFGS with backtracking line search; returns the weights and the iterations used per model.

    ``max_iter`` is one cap or a cap per model. ``data`` is read once
    and kept as blocks of numbers, which every iteration reads.
    """
    k = family.k
    caps = np.broadcast_to(np.asarray(max_iter), (k,)).astype(int)
    theta = family.init()
    blocks = packed(data, features, label, fold_col if held_out is not None else None).persist()

    def objective(th):
        rl, rg, n = _evaluate(blocks, len(features), family, th, held_out)
        return family.objective(rl, rg, th, n)

    f, g = objective(theta)
    s_hist: list[np.ndarray] = []
    y_hist: list[np.ndarray] = []
    iters = np.zeros(k, dtype=int)
    active = np.ones(k, dtype=bool)
    while active.any():
        q = g.copy()
        alphas = []
        for s, yv in reversed(list(zip(s_hist, y_hist))):
            rho = 1.0 / np.maximum(np.sum(s * yv, axis=1), 1e-300)
            a = rho * np.sum(s * q, axis=1)
            q -= a[:, None] * yv
            alphas.append((rho, a))
        if s_hist:
            s, yv = s_hist[-1], y_hist[-1]
            scale = np.sum(s * yv, axis=1) / np.maximum(np.sum(yv * yv, axis=1), 1e-300)
            q *= scale[:, None]
        else:
            q /= np.maximum(np.linalg.norm(g, axis=1), 1e-12)[:, None]
        for (rho, a), (s, yv) in zip(reversed(alphas), zip(s_hist, y_hist)):
            b = rho * np.sum(yv * q, axis=1)
            q += (a - b)[:, None] * s
        direction = -q
        slope = np.sum(direction * g, axis=1)
        bad = slope >= 0
        direction[bad] = -g[bad]
        slope[bad] = -np.sum(g[bad] * g[bad], axis=1)
        direction[~active] = 0.0
        step = np.ones(k)
        pending = active.copy()
        new_theta, new_f, new_g = theta.copy(), f.copy(), g.copy()
        for _ in range(20):
            trial = theta + step[:, None] * direction
            tf, tg = objective(trial)
            ok = pending & np.isfinite(tf) & (tf <= f + 1e-4 * step * slope)
            new_theta[ok], new_f[ok], new_g[ok] = trial[ok], tf[ok], tg[ok]
            pending &= ~ok
            if not pending.any():
                break
            step[pending] *= 0.5
        stalled = pending
        s_new, y_new = new_theta - theta, new_g - g
        curvature = np.sum(s_new * y_new, axis=1)
        keep = curvature > 1e-12
        s_new[~keep] = 0.0
        y_new[~keep] = 0.0
        if keep.any():
            s_hist.append(np.where(keep[:, None], s_new, s_hist[-1] if s_hist else s_new))
            y_hist.append(np.where(keep[:, None], y_new, y_hist[-1] if y_hist else y_new))
            s_hist, y_hist = s_hist[-memory:], y_hist[-memory:]
        improvement = f - new_f
        theta, f, g = new_theta, new_f, new_g
        iters[active] += 1
        done = (
            (np.max(np.abs(g), axis=1) < gtol)
            | (improvement <= ftol * np.maximum(1.0, np.abs(f)))
            | stalled
            | (iters >= caps)
        )
        active &= ~done
    blocks.unpersist()
    return theta, iters


def predict(data: DataFrame, features: list[str], family, theta: np.ndarray, keys: list[str]) -> DataFrame:
    """Predictions of model 0 for every row of ``data`` (keys kept), computed inside the partitions."""
    ensure_package_on_workers(data.sparkSession)
    payload = pickle.dumps((family, theta))

    def score(batches):
        fam, th = pickle.loads(payload)
        for pdf in batches:
            x = pdf[features].to_numpy(dtype=float)
            out = pdf[keys].copy()
            out["prediction"] = fam.predict(th, x)[0] if len(pdf) else np.zeros(0)
            yield out

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data.select(*keys).schema.fields) + ", prediction double"
    return data.select(*keys, *features).mapInPandas(score, schema)
