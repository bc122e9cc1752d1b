"""Small vectorised statistics helpers used inside Arrow-batched pandas UDFs.

Spark SQL has no log-gamma, so tail probabilities that need it run here, one Arrow batch at a
time, on gene- or term-level rows (never on cells).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def _log_choose(n: int, k: np.ndarray) -> np.ndarray:
    return (math.lgamma(n + 1) - np.array([math.lgamma(v + 1) for v in k])
            - np.array([math.lgamma(n - v + 1) for v in k]))


def hypergeom_sf(k: int, total: int, successes: int, draws: int) -> float:
    """P(X >= k) for X hypergeometric: ``draws`` from ``total`` items holding ``successes``."""
    lo = max(k, 0, draws - (total - successes))
    hi = min(successes, draws)
    if lo > hi:
        return 0.0 if k > hi else 1.0
    x = np.arange(lo, hi + 1)
    logp = (_log_choose(successes, x) + _log_choose(total - successes, draws - x) - _log_choose(total, np.array([draws]))[0])
    top = logp.max()
    return float(min(1.0, math.exp(top) * np.exp(logp - top).sum()))


def hypergeom_sf_series(k: pd.Series, total: pd.Series, successes: pd.Series, draws: pd.Series) -> pd.Series:
    return pd.Series([hypergeom_sf(int(a), int(b), int(c), int(d)) for a, b, c, d in zip(k, total, successes, draws)],
                     dtype="float64")


def digamma(x: np.ndarray) -> np.ndarray:
    """psi(x) for x > 0: recurrence up to x >= 6, then the asymptotic series."""
    x = np.asarray(x, dtype=float).copy()
    out = np.zeros_like(x)
    while np.any(x < 6):
        small = x < 6
        out[small] -= 1.0 / x[small]
        x[small] += 1.0
    inv2 = 1.0 / (x * x)
    return out + np.log(x) - 0.5 / x - inv2 * (1 / 12 - inv2 * (1 / 120 - inv2 * (1 / 252 - inv2 * (1 / 240 - inv2 / 132))))


def trigamma(x: np.ndarray) -> np.ndarray:
    """psi'(x) for x > 0: recurrence up to x >= 6, then the asymptotic series."""
    x = np.asarray(x, dtype=float).copy()
    out = np.zeros_like(x)
    while np.any(x < 6):
        small = x < 6
        out[small] += 1.0 / (x[small] ** 2)
        x[small] += 1.0
    inv = 1.0 / x
    inv2 = inv * inv
    return out + inv + inv2 / 2 + inv * inv2 * (1 / 6 - inv2 * (1 / 30 - inv2 * (1 / 42 - inv2 / 30)))


def trigamma_inverse(y: float) -> float:
    """x with trigamma(x) = y (Newton's method as in Smyth 2004)."""
    if y > 1e7:
        return 1.0 / math.sqrt(y)
    if y < 1e-6:
        return 1.0 / y
    x = 0.5 + 1.0 / y
    for _ in range(50):
        tri = float(trigamma(np.array([x]))[0])
        dif = tri * (1 - tri / y) / float(_tetragamma(x))
        x += dif
        if -dif / x < 1e-8:
            break
    return x


def _tetragamma(x: float) -> float:
    h = 1e-5 * max(1.0, x)
    return float((trigamma(np.array([x + h]))[0] - trigamma(np.array([x - h]))[0]) / (2 * h))


def _betacf(a, b, x, iters: int = 300):
    """Continued fraction of the incomplete beta function (modified Lentz), vectorised."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c = np.ones_like(x)
    d = 1.0 - qab * x / qap
    d = np.where(np.abs(d) < tiny, tiny, d)
    d = 1.0 / d
    h = d.copy()
    for m in range(1, iters + 1):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < tiny, tiny, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < tiny, tiny, c)
        d = 1.0 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < tiny, tiny, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < tiny, tiny, c)
        d = 1.0 / d
        delta = d * c
        h *= delta
        if np.all(np.abs(delta - 1.0) < 3e-16):
            break
    return h


def betainc(a, b, x) -> np.ndarray:
    """Regularised incomplete beta I_x(a, b), vectorised over arrays."""
    a, b, x = (np.broadcast_to(np.asarray(v, dtype=float), np.broadcast(a, b, x).shape).copy() for v in (a, b, x))
    out = np.zeros_like(x)
    out[x >= 1] = 1.0
    inside = (x > 0) & (x < 1)
    if not inside.any():
        return out
    ai, bi, xi = a[inside], b[inside], x[inside]
    lbeta = np.array([math.lgamma(p) + math.lgamma(q) - math.lgamma(p + q) for p, q in zip(ai, bi)])
    front = np.exp(ai * np.log(xi) + bi * np.log1p(-xi) - lbeta)
    direct = xi < (ai + 1) / (ai + bi + 2)
    res = np.empty_like(xi)
    if direct.any():
        res[direct] = front[direct] * _betacf(ai[direct], bi[direct], xi[direct]) / ai[direct]
    if (~direct).any():
        nd = ~direct
        res[nd] = 1.0 - front[nd] * _betacf(bi[nd], ai[nd], 1.0 - xi[nd]) / bi[nd]
    out[inside] = res
    return out


def t_two_sided(t, df) -> np.ndarray:
    """Two-sided p-value of Student's t with ``df`` degrees of freedom (df may be inf)."""
    t = np.abs(np.asarray(t, dtype=float))
    df = np.broadcast_to(np.asarray(df, dtype=float), t.shape)
    out = np.full(t.shape, np.nan)
    normal = np.isinf(df)
    if normal.any():
        out[normal] = np.array([math.erfc(v / math.sqrt(2)) for v in t[normal]])
    finite = ~normal & np.isfinite(t) & (df > 0)
    if finite.any():
        d = df[finite]
        out[finite] = betainc(d / 2, 0.5, d / (d + t[finite] ** 2))
    return out
