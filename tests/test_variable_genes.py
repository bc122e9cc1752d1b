"""Variable-gene operators: SQL statements, and the trend against an exact local fit in NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from pseudotrail.plans import jobs


def exact_loess(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Degree-2 local fit with tricube weights and span 1, evaluated at every point."""
    out = np.empty_like(x)
    for i, x0 in enumerate(x):
        d = np.abs(x - x0)
        dmax = d.max()
        w = (1 - (d / dmax) ** 3) ** 3 if dmax > 0 else np.ones_like(d)
        X = np.vstack([np.ones_like(x), x - x0, (x - x0) ** 2]).T
        beta = np.linalg.lstsq(X * np.sqrt(w)[:, None], y * np.sqrt(w), rcond=None)[0]
        out[i] = beta[0]
    return out


def test_variance_trend_matches_exact_fit(spark, sf01):
    moments = jobs.gene_moments(spark, sf01).toPandas()
    trend = jobs.variance_trend(spark, sf01).toPandas()
    merged = moments[moments.variance > 0].merge(trend, on=["trajectory", "subject", "gene"])
    assert len(merged) == (moments.variance > 0).sum()
    worst = 0.0
    for _, grp in merged.groupby(["trajectory", "subject"]):
        if len(grp) < 4:
            continue
        x, y = np.log10(grp["mean"].to_numpy()), np.log10(grp["variance"].to_numpy())
        sigma = np.sqrt(10 ** exact_loess(x, y))
        worst = max(worst, float(np.max(np.abs(grp["sigma"].to_numpy() / sigma - 1))))
    assert worst < 0.02


def test_standardized_variance_bounds(spark, sf001):
    out = jobs.standardized_variance(spark, sf001).toPandas()
    assert len(out) > 0
    assert (out["std_var"].dropna() >= 0).all()
