"""Least squares with a panel Newey-West covariance for one small series (NumPy only).

This is the per-group helper behind ``models.fit_models``: Spark partitions the panel rows
by side of a series and calls it once per side through ``applyInPandas``, where it builds
the design of every candidate knot set and fits it. A group holds one side of one series,
at most three arms times the days of a season, so it always fits in a task's memory. The
module imports nothing from the package, and is pickled by value, so Python workers need not
have the package installed.

``spline_basis`` and ``interaction_design`` give the same columns, in the same order, as the
Spark expressions ``functions.splines.basis_expr`` and ``operators.models.design_expr`` that
the predictions use.
"""

from __future__ import annotations

import numpy as np


def spline_basis(x: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Restricted cubic spline basis: ``x`` then ``m - 2`` terms for ``m`` sorted knots."""
    x = np.asarray(x, dtype=float)
    m = len(knots)
    cols = [x]
    if m >= 3:
        first, prev, last = knots[0], knots[m - 2], knots[m - 1]
        scale = (last - first) ** 2
        gap = last - prev

        def cube(u: np.ndarray) -> np.ndarray:
            return np.maximum(u, 0.0) ** 3

        for tj in knots[: m - 2]:
            cols.append((cube(x - tj) - cube(x - prev) * (last - tj) / gap + cube(x - last) * (prev - tj) / gap) / scale)
    return np.column_stack(cols)


def interaction_design(basis: np.ndarray, arm: np.ndarray, intercept: bool) -> np.ndarray:
    """Full arm x spline interaction ``[1 or No, Yes, Diff, B, Yes*B, Diff*B]``.

    ``arm`` holds 0, 1 and 2 for the control, treated and difference arms.
    """
    yes = (arm == 1).astype(float)[:, None]
    diff = (arm == 2).astype(float)[:, None]
    first = np.ones_like(yes) if intercept else (arm == 0).astype(float)[:, None]
    return np.hstack([first, yes, diff, basis, yes * basis, diff * basis])


def kept_columns(x: np.ndarray, tol: float) -> list[int]:
    """Indices of columns that are not linear combinations of the columns kept before them.

    Each column is projected off the orthonormal basis of the kept columns (classical
    Gram-Schmidt applied twice, which is as accurate as the modified form); it is kept when
    what remains is more than ``tol`` times its own norm. An all-zero column is dropped.
    """
    n, p = x.shape
    norms = np.linalg.norm(x, axis=0)
    q = np.empty((n, p))
    k = 0
    kept = []
    for j in range(p):
        if norms[j] == 0.0:
            continue
        v = x[:, j].astype(float)
        if k:
            basis = q[:, :k]
            v = v - basis @ (basis.T @ v)
            v = v - basis @ (basis.T @ v)
        r = np.linalg.norm(v)
        if r > tol * norms[j]:
            q[:, k] = v / r
            k += 1
            kept.append(j)
    return kept


def newey_west_meat(scores: np.ndarray, unit: np.ndarray, t: np.ndarray, n_times: int, lag: int) -> np.ndarray:
    """Panel HAC middle matrix with Bartlett weights; lags pair rows of the same unit only."""
    p = scores.shape[1]
    meat = scores.T @ scores
    if lag <= 0:
        return meat
    for u in np.unique(unit):
        rows = unit == u
        dense = np.zeros((n_times, p))
        dense[t[rows]] = scores[rows]
        for l in range(1, min(lag, n_times - 1) + 1):  # longer lags have no pairs of rows
            gamma = dense[l:].T @ dense[:-l]
            meat += (1.0 - l / (lag + 1.0)) * (gamma + gamma.T)
    return meat


def chosen_lag(scores: np.ndarray, t: np.ndarray, n_times: int) -> int:
    """Lag that the data call for, by the rule of Newey and West (1994) for Bartlett weights.

    Scores are added up over the units of a time and over all columns that aren't constant. The slower
    their correlation fades with distance in time, the longer the lag.
    """
    total = np.bincount(t, scores.sum(1), n_times)
    few = min(int(4 * (n_times / 100) ** (2 / 9)), n_times - 1)
    together = np.array([total[j:] @ total[: n_times - j] for j in range(few + 1)])
    level = together[0] + 2 * together[1:].sum()
    if level == 0:
        return 0
    slope = 2 * np.arange(1, few + 1) @ together[1:]
    return min(int(1.1447 * ((slope / level) ** 2 * n_times) ** (1 / 3)), n_times - 1)


def lowest_aic(fits: list[dict]) -> list[int]:
    """Which fits have the lowest AIC, with those that rounding alone may tell apart."""
    aic = np.full(len(fits), np.inf)
    for i, f in enumerate(fits):
        if f["status"] == "ok":
            with np.errstate(divide="ignore"):
                aic[i] = f["nobs"] * (np.log(2 * np.pi * f["rss"] / f["nobs"]) + 1) + 2 * f["p"]
    least = aic.min(initial=np.inf)
    near = 1e-9 * max(1.0, abs(least)) if np.isfinite(least) else 0.0
    return np.flatnonzero((aic <= least + near) & (aic < np.inf)).tolist()


def fit_series(
    x: np.ndarray,
    y: np.ndarray,
    unit: np.ndarray,
    time: np.ndarray,
    tol: float = 1e-7,
    lag: int | str | None = None,
    small_sample: bool = True,
    covariance: bool = True,
) -> dict:
    """Least squares of ``y`` on ``x`` with the panel Newey-West covariance of the coefficients.

    ``unit`` identifies the panel unit of each row (the arm) and ``time`` its time value (the
    event day). Returns the kept column indices, coefficients, residual and total sums of
    squares, the number of time periods ``T``, the lag (``floor(T ** 0.25)`` if none is given, that of ``chosen_lag`` for
    ``"data"``) and the covariance ``f (X'X)^-1 M (X'X)^-1`` with
    ``f = (n - 1)/(n - p) * T/(T - 1)``, or 1 without ``small_sample``.
    """
    n = x.shape[0]
    out = {"nobs": n, "p": 0, "status": "ok", "kept": [], "beta": None, "rss": None, "tss": None,
           "n_times": None, "lag": None, "vcov": None}
    if n == 0:
        out["status"] = "no rows"
        return out
    kept = kept_columns(x, tol)
    p = len(kept)
    out["kept"] = kept
    out["p"] = p
    if p == 0:
        out["status"] = "no columns"
        return out
    if n <= p:
        out["status"] = "too few rows"
        return out
    xk = x[:, kept]
    q, r = np.linalg.qr(xk)
    beta = np.linalg.solve(r, q.T @ y)
    resid = y - xk @ beta
    rss = float(resid @ resid)
    tss = float(((y - y.mean()) ** 2).sum())
    times, t_index = np.unique(time, return_inverse=True)
    n_times = len(times)
    if lag == "data":
        lag = chosen_lag((xk * resid[:, None])[:, np.ptp(xk, axis=0) > 0], t_index, n_times)
    lag = int(np.floor(n_times ** 0.25)) if lag is None else lag
    out.update(beta=beta.tolist(), rss=rss, tss=tss, n_times=n_times, lag=lag)
    if n_times > 1 and covariance:
        r_inv = np.linalg.solve(r, np.eye(p))
        bread = r_inv @ r_inv.T  # (X'X)^-1 from the QR factor
        meat = newey_west_meat(xk * resid[:, None], unit, t_index, n_times, lag)
        factor = (n - 1) / (n - p) * n_times / (n_times - 1) if small_sample else 1.0
        vcov = factor * bread @ meat @ bread
        vcov = (vcov + vcov.T) / 2.0
        out["vcov"] = vcov.tolist()
    return out
