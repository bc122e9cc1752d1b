"""Within-subject correlation against a dense search of the restricted likelihood, on made-up samples."""

from __future__ import annotations

import numpy as np
import pytest

from pseudotrail.operators.diffexpr import block_correlation


def dense_misfit(rho, y, x, w, subject):
    same = subject[:, None] == subject
    v = np.where(same, rho, 0.0)
    np.fill_diagonal(v, 1.0)
    v = v / np.sqrt(w[:, None] * w)
    inverse = np.linalg.inv(v)
    xvx = x.T @ inverse @ x
    residual = y - x @ np.linalg.solve(xvx, x.T @ inverse @ y)
    return ((len(y) - x.shape[1]) * np.log(residual @ inverse @ residual) + np.linalg.slogdet(v)[1] + np.linalg.slogdet(xvx)[1])


def samples(spark, seed, genes, subjects, stages, true=0.3, missing=0.0, weights=True):
    draw = np.random.default_rng(seed)
    rows = []
    for gene in range(genes):
        for subject in range(subjects):
            shared = draw.normal() * np.sqrt(true)
            for stage in range(1, stages + 1):
                if draw.random() >= missing:
                    w = draw.uniform(0.5, 2) if weights else 1.0
                    noise = (shared + draw.normal() * np.sqrt(1 - true)) / np.sqrt(w)
                    rows.append(("T", f"G{gene:03}", f"PT{subject}", stage, float(stage + noise), float(w)))
    table = spark.createDataFrame(rows, "trajectory string, gene string, subject string, stage_idx int, y double, weight double")
    return rows, table, spark.createDataFrame([("T", stages)], "trajectory string, n_stages int")


def test_each_gene_equals_a_dense_search(spark):
    rows, table, stages = samples(spark, 1, genes=12, subjects=9, stages=3, missing=0.25)
    for found in block_correlation(table, stages).collect():
        own = [row for row in rows if row[1] == found.gene]
        stage, y, w = (np.array([row[k] for row in own], float) for k in (3, 4, 5))
        subject = np.array([row[2] for row in own])
        x = np.column_stack([np.ones(len(own)), stage == 2, stage == 3]).astype(float)
        grid = np.linspace(-0.49, 0.99, 1481)
        best = min(dense_misfit(rho, y, x, w, subject) for rho in grid)
        assert dense_misfit(found.rho, y, x, w, subject) <= best + 1e-6


def test_balanced_blocks_equal_the_analysis_of_variance(spark):
    rows, table, stages = samples(spark, 2, genes=6, subjects=8, stages=3, true=0.5, weights=False)
    for found in block_correlation(table, stages).collect():
        y = np.array([row[4] for row in rows if row[1] == found.gene]).reshape(8, 3)
        rest = y - y.mean(axis=0)
        between = 3 * (rest.mean(axis=1) ** 2).sum() / 7
        within = ((rest - rest.mean(axis=1, keepdims=True)) ** 2).sum() / 14
        assert found.rho == pytest.approx((between - within) / (between + 2 * within), abs=1e-4)


def test_few_subjects_do_not_bias_the_consensus(spark):
    _, table, stages = samples(spark, 3, genes=1500, subjects=4, stages=2, weights=False)
    values = np.array([row.rho for row in block_correlation(table, stages).collect()])
    assert abs(np.median(values) - 0.3) < 0.08


def test_single_samples_have_no_correlation(spark):
    _, table, stages = samples(spark, 4, genes=2, subjects=5, stages=1)
    assert {(row.rho, row.consensus) for row in block_correlation(table, stages).collect()} == {(None, 0.0)}
