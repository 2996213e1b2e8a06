"""Linear, lasso and ridge regression on moment sums.

Full-batch gradient descent on least squares only ever needs ``G = XᵀX / n`` and
``c = Xᵀy / n`` (with a constant 1 appended to every feature row for the intercept). Those
are sums, so one distributed aggregation replaces a pass over the data per iteration; the
fixed recurrence then runs on a 15×15 matrix on the driver. Cross-validation needs one
aggregation grouped by fold: a fold's training moments are the total minus its own.

The recurrence (step ``s = 1/sqrt(t)``, gradient ``g = G w - c``, start ``w = (0, ..., 0, 1)``):

* linear: ``w <- w - s g``
* ridge:  ``w <- (1 - s λ) w - s g``            (the intercept is penalised too)
* lasso:  ``w <- soft(w - s g, s λ)``            (the intercept is penalised too)

It stops after the iteration limit, or at ``t >= 2`` once ``|Δw| < tol · max(|w|, 1)``, or as
soon as any entry is not finite (large ridge penalties diverge).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LIN_REG, LASSO_REG, RIDGE_REG = "LIN_REG", "LASSO_REG", "RIDGE_REG"
MODEL_KINDS = (LIN_REG, LASSO_REG, RIDGE_REG)


@dataclass
class Moments:
    """Sums over rows of ``x`` (with a trailing 1), ``x xᵀ``, ``x y`` and ``y²``."""

    n: float
    xx: np.ndarray  # (d+1, d+1); the last row and column hold the plain sums and n
    xy: np.ndarray  # (d+1,)
    yy: float

    def __sub__(self, other: "Moments") -> "Moments":
        return Moments(self.n - other.n, self.xx - other.xx, self.xy - other.xy, self.yy - other.yy)

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(self.n + other.n, self.xx + other.xx, self.xy + other.xy, self.yy + other.yy)

    @property
    def G(self) -> np.ndarray:
        return self.xx / self.n

    @property
    def c(self) -> np.ndarray:
        return self.xy / self.n


def moment_columns(features: str, label: str, d: int) -> list[Column]:
    """Aggregate expressions for the upper triangle of ``x xᵀ`` and for ``x y``, ``y²``, n."""
    x = [F.col(features)[i] for i in range(d)] + [F.lit(1.0)]
    y = F.col(label)
    out = []
    for i in range(d + 1):
        for j in range(i, d + 1):
            if i == d and j == d:
                continue
            out.append(F.sum(x[i] * x[j]).alias(f"xx_{i}_{j}"))
    out += [F.sum(x[i] * y).alias(f"xy_{i}") for i in range(d)]
    out += [F.sum(y).alias(f"xy_{d}"), F.sum(y * y).alias("yy"), F.count(F.lit(1)).cast("double").alias("n")]
    return out


def moments_from_row(row, d: int) -> Moments:
    xx = np.zeros((d + 1, d + 1))
    for i in range(d + 1):
        for j in range(i, d + 1):
            v = row["n"] if (i == d and j == d) else row[f"xx_{i}_{j}"]
            xx[i, j] = xx[j, i] = 0.0 if v is None else v
    xy = np.array([row[f"xy_{i}"] or 0.0 for i in range(d + 1)])
    return Moments(float(row["n"]), xx, xy, float(row["yy"] or 0.0))


def collect_moments(df: DataFrame, features: str, label: str, d: int, by: str | None = None) -> dict:
    """One aggregation pass; returns ``{group: Moments}`` (``{None: Moments}`` without ``by``).

    Only (d+1)² numbers per group reach the driver, whatever the row count.
    """
    cols = moment_columns(features, label, d)
    rows = (df.groupBy(by).agg(*cols) if by else df.agg(*cols)).collect()
    return {(r[by] if by else None): moments_from_row(r, d) for r in rows if r["n"]}


@dataclass
class Fit:
    kind: str
    reg_param: float
    weights: np.ndarray  # d entries
    intercept: float
    iterations: int
    diverged: bool


def descend(
    G: np.ndarray,
    c: np.ndarray,
    kinds: Sequence[str],
    regs: Sequence[float],
    iterations: int = 10000,
    tol: float = 0.001,
    step: float = 1.0,
    intercept: bool = True,
) -> list[Fit]:
    """Run the recurrence for many problems at once.

    ``G`` is (m, p, p) or (p, p) and ``c`` (m, p) or (p,), the last entry belonging to the
    constant column; ``kinds[i]`` and ``regs[i]`` give problem i its update rule and penalty.
    Problems stop independently. Without ``intercept`` the constant column is dropped and the
    weights start at zero.
    """
    m = len(kinds)
    G = np.broadcast_to(G, (m, *G.shape[-2:])) if G.ndim == 2 else G
    c = np.broadcast_to(c, (m, c.shape[-1])) if c.ndim == 1 else c
    if not intercept:
        G, c = G[:, :-1, :-1], c[:, :-1]
    p = G.shape[-1]
    lam = np.array([0.0 if k == LIN_REG else float(r) for k, r in zip(kinds, regs)])
    is_l1 = np.array([k == LASSO_REG for k in kinds])
    is_l2 = np.array([k == RIDGE_REG for k in kinds])
    w = np.zeros((m, p))
    if intercept:
        w[:, -1] = 1.0
    active = np.ones(m, dtype=bool)
    done_at = np.full(m, iterations)
    diverged = np.zeros(m, dtype=bool)
    with np.errstate(all="ignore"):
        for t in range(1, iterations + 1):
            if not active.any():
                break
            s = step / np.sqrt(t)
            idx = np.flatnonzero(active)
            wa = w[idx]
            g = np.einsum("mij,mj->mi", G[idx], wa) - c[idx]
            new = wa - s * g
            l2 = is_l2[idx]
            if l2.any():
                new[l2] = (1.0 - s * lam[idx][l2])[:, None] * wa[l2] - s * g[l2]
            l1 = is_l1[idx]
            if l1.any():
                shrink = (s * lam[idx][l1])[:, None]
                v = new[l1]
                new[l1] = np.sign(v) * np.maximum(np.abs(v) - shrink, 0.0) + 0.0
            bad = ~np.isfinite(new).all(axis=1)
            if t >= 2:
                delta = np.linalg.norm(new - wa, axis=1)
                conv = delta < tol * np.maximum(np.linalg.norm(new, axis=1), 1.0)
            else:
                conv = np.zeros(len(idx), dtype=bool)
            w[idx] = new
            stop = bad | conv
            diverged[idx[bad]] = True
            done_at[idx[stop]] = t
            active[idx[stop]] = False
    def split(i: int) -> tuple[np.ndarray, float]:
        return (w[i, :-1].copy(), float(w[i, -1])) if intercept else (w[i].copy(), 0.0)

    return [
        Fit(kinds[i], 0.0 if kinds[i] == LIN_REG else float(regs[i]), *split(i), int(done_at[i]), bool(diverged[i]))
        for i in range(m)
    ]


def fit(
    df: DataFrame,
    kind: str = LIN_REG,
    reg_param: float = 0.1,
    iterations: int = 10000,
    intercept: bool = True,
    solver: str = "gd",
    features: str = "features",
    label: str = "label",
) -> Fit:
    """Fit one model on ``df`` with one aggregation pass.

    ``solver="gd"`` runs the fixed descent recurrence (intercept penalised like the weights);
    ``solver="exact"`` returns the exact minimiser with an unpenalised intercept.
    """
    d = len(df.select(features).first()[0])
    mom = collect_moments(df, features, label, d)[None]
    reg = 0.0 if kind == LIN_REG else float(reg_param)
    if solver == "gd":
        return descend(mom.G, mom.c, [kind], [reg], iterations, intercept=intercept)[0]
    if solver == "exact":
        w, b, _, _ = converged_fit(mom, kind, reg)
        return Fit(kind, reg, w, b if intercept else 0.0, 0, False)
    raise ValueError(f"unknown solver {solver!r}")


def prediction(features: str, weights: Sequence[float], intercept: float) -> Column:
    """``w·x + b`` as a column expression (unclipped)."""
    expr = F.lit(float(intercept))
    for i, w in enumerate(weights):
        expr = expr + F.col(features)[i] * F.lit(float(w))
    return expr


def converged_fit(mom: Moments, kind: str, reg: float, max_sweeps: int = 200000, tol: float = 1e-14):
    """Exact minimiser of (1/2n)Σ(y - w·x - b)² + λP(w) with an unpenalised intercept.

    Works on centred moments: ridge and linear by a linear solve (least-norm for a singular
    design), lasso by coordinate descent. Returns (weights, intercept, objective, train_rmse).
    """
    d = mom.xx.shape[0] - 1
    n = mom.n
    mx = mom.xx[:d, d] / n
    my = mom.xy[d] / n
    cxx = mom.xx[:d, :d] / n - np.outer(mx, mx)
    cxy = mom.xy[:d] / n - mx * my
    vy = mom.yy / n - my * my
    if kind == LIN_REG or reg == 0:
        w = np.linalg.lstsq(cxx, cxy, rcond=None)[0]
        penalty = 0.0
    elif kind == RIDGE_REG:
        w = np.linalg.solve(cxx + reg * np.eye(d), cxy)
        penalty = reg * float(w @ w) / 2.0
    elif kind == LASSO_REG:
        w = np.zeros(d)
        for _ in range(max_sweeps):
            biggest = 0.0
            for j in range(d):
                if cxx[j, j] <= 0:
                    continue
                rho = cxy[j] - cxx[j] @ w + cxx[j, j] * w[j]
                new = np.sign(rho) * max(abs(rho) - reg, 0.0) / cxx[j, j]
                biggest = max(biggest, abs(new - w[j]))
                w[j] = new
            if biggest < tol:
                break
        penalty = reg * float(np.abs(w).sum())
    else:
        raise ValueError(f"unknown model kind {kind!r}")
    mse = max(vy - 2 * float(w @ cxy) + float(w @ cxx @ w), 0.0)
    return w, my - float(w @ mx), 0.5 * mse + penalty, float(np.sqrt(mse))
