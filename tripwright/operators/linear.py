"""Linear least squares, ridge and lasso from sufficient statistics.

A linear fit needs only n, the feature sums, the label sum and the cross
products X'X and X'y. Spark computes these in one grouped aggregate (per fold
when cross-validating), each task adding its partial sums, so the data is read
once whatever the number of penalties tried; the driver then solves a system
whose size is the number of features (about a dozen). Training folds combine
by adding their statistics.

Features are shifted by fixed centres before squaring so the centred cross
products keep their precision.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Moments:
    """Sufficient statistics of (z, y): n, sums, cross products."""

    n: float
    sz: np.ndarray
    szz: np.ndarray
    sy: float
    szy: np.ndarray
    syy: float

    def __add__(self, o: "Moments") -> "Moments":
        return Moments(self.n + o.n, self.sz + o.sz, self.szz + o.szz, self.sy + o.sy, self.szy + o.szy,
                       self.syy + o.syy)

    def centred(self):
        """(mean z, mean y, centred z'z, centred z'y, centred y'y)."""
        mz, my = self.sz / self.n, self.sy / self.n
        czz = self.szz - self.n * np.outer(mz, mz)
        czy = self.szy - self.n * mz * my
        cyy = self.syy - self.n * my * my
        return mz, my, czz, czy, cyy


def moments_by(df: DataFrame, z: list[Column], y: Column, group: str | None = None) -> dict:
    """Moments of the columns ``z`` and label ``y``, per value of ``group`` (or one key None)."""
    d = len(z)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(y).alias("sy"), F.sum(y * y).alias("syy")]
    aggs += [F.sum(z[i]).alias(f"s{i}") for i in range(d)]
    aggs += [F.sum(z[i] * y).alias(f"sy{i}") for i in range(d)]
    aggs += [F.sum(z[i] * z[j]).alias(f"p{i}_{j}") for i in range(d) for j in range(i, d)]
    rows = (df.groupBy(group).agg(*aggs) if group else df.agg(*aggs)).collect()
    out = {}
    for r in rows:
        szz = np.zeros((d, d))
        for i in range(d):
            for j in range(i, d):
                szz[i, j] = szz[j, i] = r[f"p{i}_{j}"] or 0.0
        m = Moments(float(r["n"]), np.array([r[f"s{i}"] or 0.0 for i in range(d)]), szz, float(r["sy"] or 0.0),
                    np.array([r[f"sy{i}"] or 0.0 for i in range(d)]), float(r["syy"] or 0.0))
        out[r[group] if group else None] = m
    return out


def transform_moments(m: Moments, M: np.ndarray, t: np.ndarray):
    """Centred statistics of x = M z + t: (mean x, mean y, Sxx, Sxy, Syy); t cancels when centred."""
    mz, my, czz, czy, cyy = m.centred()
    return M @ mz + t, my, M @ czz @ M.T, M @ czy, cyy


def solve_ols(sxx: np.ndarray, sxy: np.ndarray, rcond: float = 1e-10) -> np.ndarray:
    """Minimum-norm least squares on centred statistics (collinear columns allowed)."""
    if sxx.size == 0:
        return np.zeros(0)
    return np.linalg.pinv(sxx, rcond=rcond, hermitian=True) @ sxy


def solve_ridge(sxx: np.ndarray, sxy: np.ndarray, alpha: float) -> np.ndarray:
    """argmin ||y - Xw||^2 + alpha ||w||^2 on centred statistics (intercept unpenalized)."""
    if sxx.size == 0:
        return np.zeros(0)
    return np.linalg.solve(sxx + alpha * np.eye(sxx.shape[0]), sxy)


def solve_lasso(sxx: np.ndarray, sxy: np.ndarray, n: float, alpha: float, tol: float = 1e-11,
                max_sweeps: int = 20000, start: np.ndarray | None = None) -> np.ndarray:
    """argmin ||y - Xw||^2 / (2n) + alpha ||w||_1 by cyclic coordinate descent on centred statistics.

    ``start`` warm-starts the descent (the solution for a nearby penalty);
    sweeps stop when no weight moves by more than tol relative to the largest.
    ArithmeticError if that isn't so after max_sweeps.
    """
    d = sxx.shape[0]
    if not d:
        return np.zeros(0)
    w = np.zeros(d) if start is None else np.array(start, dtype=float)
    diag = np.diag(sxx) / n
    g = (sxy - sxx @ w) / n
    for _ in range(max_sweeps):
        delta = 0.0
        for j in range(d):
            if diag[j] <= 0:
                continue
            old = w[j]
            rho = g[j] + diag[j] * old
            new = np.sign(rho) * max(abs(rho) - alpha, 0.0) / diag[j]
            if new != old:
                g -= sxx[:, j] * (new - old) / n
                w[j] = new
                delta = max(delta, abs(new - old))
        if delta <= tol * max(1.0, float(np.abs(w).max())):
            return w
    raise ArithmeticError(f"the lasso for alpha={alpha} still moves by {delta:g} after {max_sweeps} sweeps")


def lasso_objective(sxx, sxy, syy, n, w, alpha) -> float:
    """J(w) = ||y - b - Xw||^2 / (2n) + alpha ||w||_1 with the optimal intercept."""
    rss = syy - 2 * w @ sxy + w @ sxx @ w
    return float(rss / (2 * n) + alpha * np.abs(w).sum())


@dataclass
class LinearFit:
    """Intercept and weights in the encoded feature space."""

    intercept: float
    weights: np.ndarray

    def predict(self, features: list[Column]) -> Column:
        expr = F.lit(float(self.intercept))
        for w, c in zip(self.weights, features):
            expr = expr + F.lit(float(w)) * c
        return expr


def fit_from_centred(mx, my, sxx, sxy, kind: str, alpha: float = 0.0, n: float = 1.0,
                     start: np.ndarray | None = None) -> LinearFit:
    if kind == "ols":
        w = solve_ols(sxx, sxy)
    elif kind == "ridge":
        w = solve_ridge(sxx, sxy, alpha)
    elif kind == "lasso":
        w = solve_lasso(sxx, sxy, n, alpha, start=start)
    else:
        raise ValueError(kind)
    return LinearFit(float(my - mx @ w), w)
