"""Clamped cubic B-spline basis on [0, 1] as Spark column expressions.

The basis has ``n_basis`` functions on evenly spaced interior knots. Each function is a cubic
polynomial on every knot interval; the coefficients are worked out once on the driver (a handful of
numbers) and the basis is then evaluated inside whole-stage codegen as ``CASE`` + Horner form,
so fitting never needs a Python UDF.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from numpy.polynomial import polynomial as P
from pyspark.sql import Column
from pyspark.sql import functions as F

DEGREE = 3


def knots(n_basis: int) -> np.ndarray:
    """Clamped knot vector: 4 zeros, ``n_basis - 4`` even interior knots, 4 ones."""
    inner = np.linspace(0.0, 1.0, n_basis - DEGREE + 1)[1:-1]
    return np.concatenate([np.zeros(DEGREE + 1), inner, np.ones(DEGREE + 1)])


@lru_cache(maxsize=None)
def piecewise_coefficients(n_basis: int) -> tuple[tuple[float, ...], tuple[tuple[tuple[float, ...], ...], ...]]:
    """(breakpoints, coef[k][s]): basis k on interval s as a polynomial in (t - breakpoint_s).

    Built with the Cox-de Boor recursion on polynomial coefficients.
    """
    t = knots(n_basis)
    breaks = np.unique(t)
    intervals = len(breaks) - 1
    out = []
    for k in range(n_basis):
        pieces = []
        for s in range(intervals):
            lo = breaks[s]
            # Recursion in the global variable x, then shift to (x - lo).
            def basis(i, d):
                if d == 0:
                    return np.array([1.0]) if (t[i] <= lo < t[i + 1]) else np.array([0.0])
                res = np.array([0.0])
                den1 = t[i + d] - t[i]
                if den1 > 0:
                    res = P.polyadd(res, P.polymul(np.array([-t[i], 1.0]) / den1, basis(i, d - 1)))
                den2 = t[i + d + 1] - t[i + 1]
                if den2 > 0:
                    res = P.polyadd(res, P.polymul(np.array([t[i + d + 1], -1.0]) / den2, basis(i + 1, d - 1)))
                return res
            glob = basis(k, DEGREE)
            # Re-expand around lo: p(x) = sum c_j x^j -> q(u) with x = u + lo.
            shifted = np.zeros(DEGREE + 1)
            for j, c in enumerate(np.pad(glob, (0, DEGREE + 1 - len(glob)))):
                term = P.polypow(np.array([lo, 1.0]), j) * c
                shifted[: len(term)] += term
            pieces.append(tuple(float(v) for v in shifted))
        out.append(tuple(pieces))
    return tuple(float(b) for b in breaks), tuple(out)


def evaluate(t: np.ndarray, n_basis: int) -> np.ndarray:
    """Basis matrix (len(t) x n_basis) in NumPy, with the same right-end convention as the columns."""
    breaks, coef = piecewise_coefficients(n_basis)
    t = np.asarray(t, dtype=float)
    seg = np.clip(np.searchsorted(np.asarray(breaks[1:-1]), t, side="right"), 0, len(breaks) - 2)
    out = np.zeros((len(t), n_basis))
    for k in range(n_basis):
        for s in range(len(breaks) - 1):
            mask = seg == s
            u = t[mask] - breaks[s]
            c = coef[k][s]
            out[mask, k] = c[0] + u * (c[1] + u * (c[2] + u * c[3]))
    return out


def basis_columns(t: Column, n_basis: int) -> list[Column]:
    """The ``n_basis`` basis values at ``t`` (expected in [0, 1]) as column expressions.

    The last interval is closed, so t = 1 gives the right-end limit (only the last function is 1).
    """
    breaks, coef = piecewise_coefficients(n_basis)
    cols = []
    for k in range(n_basis):
        pieces = []
        for s in range(len(breaks) - 1):
            c = coef[k][s]
            u = t - F.lit(breaks[s])
            pieces.append(F.lit(0.0) if all(v == 0 for v in c)
                          else F.lit(c[0]) + u * (F.lit(c[1]) + u * (F.lit(c[2]) + u * F.lit(c[3]))))
        if len(pieces) == 1:
            cols.append(pieces[0])
            continue
        expr = F.when(t < F.lit(breaks[1]), pieces[0])
        for s in range(1, len(pieces) - 1):
            expr = expr.when(t < F.lit(breaks[s + 1]), pieces[s])
        cols.append(expr.otherwise(pieces[-1]))
    return cols


def second_difference(n_basis: int) -> np.ndarray:
    """The (n_basis - 2) x n_basis second-difference matrix."""
    return np.diff(np.eye(n_basis), n=2, axis=0)
