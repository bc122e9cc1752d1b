"""Cell-level analyses and variance shares against direct computations on small made-up cohorts."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from pseudotrail.operators import variance_parts

GENES = [f"G{k}" for k in range(7)]
SUBJECTS = ["PT1", "PT2", "PT3", "PT4"]


@pytest.fixture(scope="module")
def cells():
    """Counts by cell with stage and score: PT3 lacks stage one, PT4 has three cells, one cell has no counts."""
    draw, rows = np.random.default_rng(7), []
    for subject, number in zip(SUBJECTS, (14, 11, 9, 3)):
        for k in range(number):
            stage = 1 + (k % 3 if subject != "PT3" else 1 + k % 2)
            counts = draw.poisson(np.array([stage, 2, 0.4, 0.3, 3, 4 - stage, 1]))
            rows.append((subject, f"c{k}", stage, float(draw.random()), *(counts * (k != 5))))
    table = pd.DataFrame(rows, columns=["subject", "cell_id", "stage_idx", "score", *GENES])
    table.loc[table.subject == "PT2", "G3"] = 0
    return table


def two_sided(z):
    return math.erfc(abs(z) / math.sqrt(2))


def adjusted(p):
    order = np.argsort(p)[::-1]
    out = np.empty(len(p))
    out[order] = np.minimum.accumulate(np.minimum(1, np.array(p)[order] * len(p) / np.arange(len(p), 0, -1)))
    return out


def shares(cells):
    counts = cells[GENES].to_numpy(float)
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def test_variance_shares_equal_a_dense_search(spark):
    draw, rows = np.random.default_rng(9), []
    for gene in range(8):
        for subject in range(9):
            shared = draw.normal()
            rows += [("T", f"G{gene}", f"PT{subject}", stage, float(9 + gene * stage / 4 + shared + draw.normal()))
                     for stage in (1, 2, 3) if (subject + stage) % 5]
    rows += [("T", "flat", f"PT{k}", 1 + k % 2, 4.1) for k in range(6)] + [("T", "few", "PT1", k, float(k)) for k in (1, 2)]
    rows += [("T", "single", f"PT{k}", 1 + k % 2, float(k * k)) for k in range(6)]
    cpm = spark.createDataFrame(rows, "trajectory string, gene string, subject string, stage_idx int, log_cpm double")
    stages = spark.createDataFrame([("T", 3)], "trajectory string, n_stages int")
    found = {r.gene: r for r in variance_parts.variance_sources(cpm, stages).collect()}
    assert len(found) == 11
    assert all(found[gene][name] is None for gene in ("flat", "few") for name in ("rho", "stage_share", "subject_share", "rest_share"))
    assert found["single"].rho == 0.0 and found["few"].n_samples == 2
    for gene in (*(f"G{k}" for k in range(8)), "single"):
        own = pd.DataFrame([row[2:] for row in rows if row[1] == gene], columns=["subject", "stage", "y"])
        x = np.column_stack([np.ones(len(own)), *(own.stage == j for j in (2, 3) if (own.stage == j).any())]).astype(float)
        n, p = x.shape
        best = None
        for rho in np.arange(100) / 100:
            c = np.where(own.subject.to_numpy()[:, None] == own.subject.to_numpy(), rho, 0.0)
            np.fill_diagonal(c, 1.0)
            inverse = np.linalg.inv(c)
            b = np.linalg.solve(x.T @ inverse @ x, x.T @ inverse @ own.y)
            e = own.y - x @ b
            rss = e @ inverse @ e
            likelihood = -((n - p) * np.log(rss) + np.linalg.slogdet(c)[1] + np.linalg.slogdet(x.T @ inverse @ x)[1]) / 2
            if best is None or likelihood > best[0] + 1e-9:
                best = likelihood, rho, (x @ b).var(), rss / (n - p)
        _, rho, v, s = best
        row = found[gene]
        assert (row.n_samples, row.rho) == (n, pytest.approx(rho))
        assert (row.stage_share, row.subject_share, row.rest_share) == pytest.approx((v / (v + s), rho * s / (v + s), (1 - rho) * s / (v + s)), abs=1e-8)
