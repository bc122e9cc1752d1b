"""Subject selection, cell quality, leave-one-out contrasts and adjusted effects. Hand-made rows are made up."""

from __future__ import annotations

import numpy as np
import pytest

from pseudotrail import session
from pseudotrail.functions import joins
from pseudotrail.operators import adjusted, cohort, contrasts
from pseudotrail.plans import jobs
from pseudotrail.sources.tables import UMI_COUNTS
from tests.compare import assert_same, duck


def test_leaving_out_each_subject_matches_sql(spark, sf001):
    found = jobs.subject_influence(spark, sf001).persist()
    columns = ["trajectory", "coef", "gene", "n_subjects", "log_fc", "lowest", "highest", "furthest"]
    assert assert_same(found.selectExpr("*", "abs(shift) AS furthest").select(columns), duck(sf001, contrasts.SUBJECT_INFLUENCE_SQL)) > 0
    for row in found.where("n_subjects > 0").limit(500).collect():
        values = (row.log_fc, row.lowest, row.highest)
        assert row.same_sign == (min(values) > 0 or max(values) < 0)
        assert min(abs(row.log_fc + row.shift - end) for end in values[1:]) < 1e-9


def test_join_beyond_the_broadcast_limit(spark):
    large, small = spark.range(500).selectExpr("id % 2 AS k", "id"), spark.range(6).selectExpr("id % 3 AS k", "id AS other")
    same = lambda rows: sorted(map(tuple, rows.select("k", "id", "other").collect()))
    assert same(joins.spread_join(large, small, "k", max_rows=5)) == same(large.join(small, "k"))


def test_adjusted_effects_equal_dense_least_squares(spark):
    draw = np.random.default_rng(3)
    samples, expression, covariates = [], [], []
    for subject in range(14):
        for stage in (1, 2, 3):
            traits = draw.integers(0, 2, 8).astype(float)
            traits[2] = traits[0]                       # depends on an earlier covariate
            traits[4] = 1.0                             # and on the intercept
            lacking = subject == 0
            samples.append((traits, stage, lacking))
            covariates.append(("T", f"PT{subject}", stage, *[None if lacking and k == 5 else float(x) for k, x in enumerate(traits)]))
            expression += [("T", gene, f"PT{subject}", stage, float(draw.normal())) for gene in ("G1", "G2")]
    kinds = ", ".join(f"{name} double" for name in adjusted.COVARIATES)
    grid = spark.createDataFrame(expression, "trajectory string, gene string, subject string, stage_idx int, log_cpm double")
    table = spark.createDataFrame(covariates, f"trajectory string, subject string, stage_idx int, {kinds}")
    stages = spark.createDataFrame([("T", 4)], "trajectory string, n_stages int")
    found = {(row.gene, row.coef): row for row in adjusted.adjusted_stage_effects(grid, table, stages).collect()}
    assert len(found) == 6

    kept = [k for k, (_, _, lacking) in enumerate(samples) if not lacking]
    dummies = np.array([[1, stage == 2, stage == 3] for _, stage, _ in samples], float)
    full = np.column_stack([dummies, np.array([traits for traits, _, _ in samples])[:, [0, 1, 3, 5, 6, 7]]])
    for gene in ("G1", "G2"):
        y = np.array([value for _, name, _, _, value in expression if name == gene])
        for j in (1, 2):
            row = found[gene, f"stage_{j + 1}"]
            assert (row.n_samples, row.n_covariates) == (39, 6)
            assert row.beta == pytest.approx(np.linalg.lstsq(dummies[kept], y[kept])[0][j], abs=1e-9)
            assert row.adjusted_beta == pytest.approx(np.linalg.lstsq(full[kept], y[kept])[0][j], abs=1e-9)
        assert found[gene, "stage_4"].beta is None and found[gene, "stage_4"].adjusted_beta is None     # no sample there
    assert {row.subject for row in adjusted.left_out(grid, table).collect()} == {"PT0"}


def test_adjusted_effects_without_enough_samples(spark):
    grid = spark.createDataFrame([("T", "G", "PT1", 1, 1.0), ("T", "G", "PT1", 2, 2.0)],
                                 "trajectory string, gene string, subject string, stage_idx int, log_cpm double")
    kinds = ", ".join(f"{name} double" for name in adjusted.COVARIATES)
    table = spark.createDataFrame([("T", "PT1", 1, *[None] * 8)], f"trajectory string, subject string, stage_idx int, {kinds}")
    stages = spark.createDataFrame([("T", 2)], "trajectory string, n_stages int")
    assert [tuple(row) for row in adjusted.adjusted_stage_effects(grid, table, stages).collect()] == [("T", "G", "stage_2", 0, 0, None, None)]


COUNTS = [("PT1", "a", "G1", 3), ("PT1", "a", "G1", 3), ("PT1", "b", "G1", 3), ("PT1", "b", "G2", 1)]
PLACED = "trajectory string, subject string, cell_id string, cell_type string, stage_idx int"


def test_entries_are_not_repeated_for_each_trajectory(spark):
    placed = spark.createDataFrame([(name, "PT1", cell, "x", 1) for name in "TU" for cell in "ab"], PLACED)
    counts = spark.createDataFrame(COUNTS, UMI_COUNTS)
    assert cohort.typed_entries(counts, placed).count() == 3
    before = spark.conf.get(session.ALL_KEYS)
    bulk = session.cut_lineage(cohort.pseudobulk(counts, placed), dealt=True)
    assert spark.conf.get(session.ALL_KEYS) == before
    assert sorted((row.trajectory, row.gene, row.value, row.n_cells) for row in bulk.collect()) == [
        ("T", "G1", 6, 2), ("T", "G2", 1, 1), ("U", "G1", 6, 2), ("U", "G2", 1, 1)]
