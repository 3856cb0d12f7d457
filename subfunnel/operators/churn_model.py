"""Shifted-beta-geometric (sBG) churn model fitted to funnel counts.

The model (Fader and Hardie, 2007) treats each member's weekly renewal
probability as drawn from a beta distribution.  Its likelihood depends on the
data only through the stage counts n0..nK, so the data work is the funnel
aggregation; the fit itself runs on that single row inside one Arrow batch.
"""

import math

import numpy as np
import pandas as pd


def churn_probabilities(alpha: float, beta: float, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """P(churn at t) and S(t) for t = 1..steps.

    P(1) = alpha / (alpha + beta), P(t) = P(t-1) (beta + t - 2) / (alpha + beta + t - 1),
    S(t) = S(t-1) - P(t); these equal B(alpha+1, beta+t-1)/B(alpha, beta) and
    B(alpha, beta+t)/B(alpha, beta).
    """
    p = np.empty(steps)
    s = np.empty(steps)
    p[0] = alpha / (alpha + beta)
    s[0] = 1.0 - p[0]
    for t in range(2, steps + 1):
        p[t - 1] = p[t - 2] * (beta + t - 2) / (alpha + beta + t - 1)
        s[t - 1] = s[t - 2] - p[t - 1]
    return p, s


def survival(alpha: float, beta: float, steps: int) -> np.ndarray:
    """S(1..steps) = B(alpha, beta + t) / B(alpha, beta), via log-gamma (stable for long horizons)."""
    base = math.lgamma(alpha + beta) - math.lgamma(beta)
    return np.array([math.exp(base + math.lgamma(beta + t) - math.lgamma(alpha + beta + t)) for t in range(1, steps + 1)])


def log_likelihood(alpha: float, beta: float, counts: list[int]) -> float:
    """sum_t d_t log P(t) + n_K log S(K) with d_t = n(t-1) - n(t)."""
    k = len(counts) - 1
    p, s = churn_probabilities(alpha, beta, k)
    ll = 0.0
    for t in range(1, k + 1):
        d = counts[t - 1] - counts[t]
        if d:
            ll += d * math.log(p[t - 1])
    if counts[k]:
        ll += counts[k] * math.log(s[k - 1])
    return ll


def _nelder_mead(f, x0, step=0.5, tol=1e-13, max_iter=20_000):
    pts = [np.array(x0, dtype=float)]
    for i in range(len(x0)):
        x = np.array(x0, dtype=float)
        x[i] += step
        pts.append(x)
    vals = [f(x) for x in pts]
    for _ in range(max_iter):
        order = np.argsort(vals)
        pts = [pts[i] for i in order]
        vals = [vals[i] for i in order]
        if abs(vals[-1] - vals[0]) <= tol * (1.0 + abs(vals[0])) and np.max(np.abs(pts[-1] - pts[0])) < 1e-10:
            break
        centroid = np.mean(pts[:-1], axis=0)
        xr = centroid + (centroid - pts[-1])
        fr = f(xr)
        if fr < vals[0]:
            xe = centroid + 2.0 * (centroid - pts[-1])
            fe = f(xe)
            pts[-1], vals[-1] = (xe, fe) if fe < fr else (xr, fr)
        elif fr < vals[-2]:
            pts[-1], vals[-1] = xr, fr
        else:
            xc = centroid + 0.5 * (pts[-1] - centroid)
            fc = f(xc)
            if fc < vals[-1]:
                pts[-1], vals[-1] = xc, fc
            else:
                for i in range(1, len(pts)):
                    pts[i] = pts[0] + 0.5 * (pts[i] - pts[0])
                    vals[i] = f(pts[i])
    i = int(np.argmin(vals))
    return pts[i], vals[i]


def fit(counts: list[int]) -> tuple[float, float, float]:
    """Maximum-likelihood (alpha, beta, log_likelihood) for stage counts n0..nK.

    Fails when no finite maximum exists: an empty cohort, nobody churning
    (nK = n0) or nobody paying (n1 = 0).
    """
    n0, nk = counts[0], counts[-1]
    if n0 == 0 or nk == n0 or counts[1] == 0:
        raise ValueError(f"sBG churn model has no finite maximum for funnel {counts}")

    def neg(x):
        a, b = math.exp(x[0]), math.exp(x[1])
        try:
            return -log_likelihood(a, b, counts)
        except (ValueError, OverflowError):
            return float("inf")

    best = None
    for start in ((0.0, 0.0), (-1.0, 1.0), (1.0, 2.0)):
        x, v = _nelder_mead(neg, start)
        x, v = _nelder_mead(neg, x, step=0.05)
        if best is None or v < best[1]:
            best = (x, v)
    a, b = math.exp(best[0][0]), math.exp(best[0][1])
    return a, b, log_likelihood(a, b, counts)


def fit_batches(stage_columns: list[str]):
    """mapInPandas function: funnel rows in, (trials, alpha, beta, log_likelihood) out."""

    def run(batches):
        for pdf in batches:
            rows = []
            for _, r in pdf.iterrows():
                counts = [int(r[c]) for c in stage_columns]
                a, b, ll = fit(counts)
                rows.append((counts[0], a, b, ll))
            yield pd.DataFrame(rows, columns=["trials", "alpha", "beta", "log_likelihood"])

    return run
