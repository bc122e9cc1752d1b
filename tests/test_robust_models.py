"""Trends, variance priors and term densities on made-up values with a few outliers."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pseudotrail.operators import diffexpr


def direct_lowess(x, y, span, passes):
    """The trend at every point itself, without anchors."""
    trust = np.ones(len(x))
    for _ in range(passes + 1):
        fit = np.empty(len(x))
        for k, at in enumerate(x):
            far = np.abs(x - at)
            root = np.sqrt(trust * np.clip(1 - (far / np.quantile(far, span)) ** 3, 0, None) ** 3)
            fit[k] = np.linalg.lstsq(np.column_stack([root, root * (x - at)]), root * y, rcond=None)[0][0]
        off = np.abs(y - fit)
        trust = np.clip(1 - (off / (6 * np.median(off))) ** 2, 0, None) ** 2
    return fit


def test_precision_weights_ignore_outlying_genes(spark):
    draw, rows = np.random.default_rng(4), []
    for gene in range(400):
        level = draw.uniform(3, 12)
        noise = 2 ** (-level / 6) * (30 if gene % 20 == 0 else 1)
        rows += [("T", f"G{gene}", f"S{k}", 1 + k % 2, 1, float(level + draw.normal(0, noise)), level) for k in range(10)]
    grid = pd.DataFrame(rows, columns=["trajectory", "gene", "subject", "stage_idx", "count", "log_cpm", "level"])
    factors = pd.DataFrame([("T", f"S{k}", 1 + k % 2, 1_000_000, 1.0) for k in range(10)],
                           columns=["trajectory", "subject", "stage_idx", "lib_size", "norm_factor"])
    stages = spark.createDataFrame([("T", 2)], "trajectory string, n_stages int")
    found = diffexpr.precision_weights(spark.createDataFrame(grid), spark.createDataFrame(factors), stages).toPandas()
    found = found.merge(grid, on=["gene", "subject"]).query("4 < level < 11 and gene.str.slice(1).astype('int') % 20 != 0")
    # A weight is one over the variance of the usual genes at that level.
    assert np.abs(np.log(found.weight * 2 ** (-found.level / 3))).median() < 0.15
