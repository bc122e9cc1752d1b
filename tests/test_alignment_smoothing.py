"""Alignment and smoothing: SQL statements, brute-force DTW and a dense NumPy spline fit."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from pseudotrail.operators import alignment as al
from pseudotrail.operators import smoothing as smo
from pseudotrail.plans import derived as d
from pseudotrail.plans import jobs
from pseudotrail.sources.tables import Cohort
from tests.compare import assert_same, duck


def test_downsample_with_small_cap_matches_sql(spark, sf01):
    c = Cohort(spark, sf01)
    got = al.stratified_downsample(d.scored(c), n=60)
    expected = duck(sf01, f"WITH {al.sampled_ctes(60)}\nSELECT * FROM sampled")
    assert assert_same(got, expected) > 0
    counts = got.groupBy("trajectory", "subject").count().toPandas()
    totals = d.scored(c).groupBy("trajectory", "subject").count().toPandas()
    merged = counts.merge(totals, on=["trajectory", "subject"], suffixes=("_kept", "_all"))
    assert (merged["count_kept"] == np.minimum(60, merged["count_all"])).all()


def test_default_downsample_and_sequences_match_sql(spark, sf01):
    assert assert_same(jobs.stratified_downsample(spark, sf01), duck(sf01, al.STRATIFIED_DOWNSAMPLE_SQL)) > 0
    assert assert_same(jobs.subject_sequences(spark, sf01), duck(sf01, al.SUBJECT_SEQUENCES_SQL),
                       rel=1e-9, abs_=1e-12) > 0


def brute_force_cost(a, b):
    """Least total cost over every monotone warping path (small inputs only)."""
    n, m = len(a), len(b)
    cost = ((a[:, None, :] - b[None, :, :]) ** 2).sum(axis=2)
    best = np.inf

    def walk(i, j, total):
        nonlocal best
        total += cost[i, j]
        if (i, j) == (n - 1, m - 1):
            best = min(best, total)
            return
        for di, dj in ((1, 1), (1, 0), (0, 1)):
            if i + di < n and j + dj < m:
                walk(i + di, j + dj, total)

    walk(0, 0, 0.0)
    return best


@pytest.mark.parametrize("n,m", list(itertools.product([1, 2, 4, 5], [1, 3, 5])))
def test_dtw_matches_brute_force(n, m):
    rng = np.random.default_rng(n * 10 + m)
    a, b = rng.random((n, 2)), rng.random((m, 2))
    path, total = al.dtw_path(a, b)
    assert np.isclose(total, brute_force_cost(a, b))
    assert path[0] == (0, 0) and path[-1] == (n - 1, m - 1)
    steps = np.diff(np.array(path), axis=0)
    assert ((steps >= 0) & (steps <= 1)).all() and (steps.sum(axis=1) >= 1).all()
    assert np.isclose(sum(((a[i] - b[j]) ** 2).sum() for i, j in path), total)


def test_dtw_prefers_diagonal_on_ties():
    a = np.zeros((3, 2))
    path, total = al.dtw_path(a, a.copy())
    assert total == 0 and path == [(0, 0), (1, 1), (2, 2)]


def test_consensus_and_pseudotime(spark, sf001):
    cons = jobs.consensus_sequence(spark, sf001).toPandas()
    assert len(cons) > 0 and cons["rounds"].between(1, 10).all()
    pt = jobs.aligned_pseudotime(spark, sf001).toPandas()
    sampled = jobs.stratified_downsample(spark, sf001).count()
    assert len(pt) == sampled
    assert pt["pseudotime"].between(0, 1).all()


def test_spline_fit_matches_dense_fit(spark, sf001):
    c = Cohort(spark, sf001)
    fits = d.fits(c).toPandas()
    cells = d.score_time(c).toPandas()
    entries = d.usable_entries(c).toPandas()
    entries = entries[entries.value > 0]
    for traj, grp in list(fits.groupby("trajectory"))[:3]:
        tc = cells[cells.trajectory == traj].sort_values(["subject", "cell_id"]).reset_index(drop=True)
        for gene in grp.sort_values("gene")["gene"].head(5):
            ev = entries[entries.gene == gene].set_index(["subject", "cell_id"])["value"]
            vals = np.array([ev.get((s, cid), 0) for s, cid in zip(tc.subject, tc.cell_id)], dtype=float)
            coef, gcv, edf = smo.dense_reference_fit(tc.t.to_numpy(), tc.subject.to_numpy(), np.log1p(vals))
            row = grp[grp.gene == gene].iloc[0]
            assert np.allclose(np.asarray(row["coef"]), coef, atol=1e-8)
            assert np.isclose(row["edf"], edf)
            if np.isnan(gcv):
                assert row["gcv"] is None or np.isnan(row["gcv"])
            else:
                assert np.isclose(row["gcv"], gcv, rtol=1e-8)


def test_curve_summary_and_mi_match_sql(spark, sf001):
    assert assert_same(jobs.curve_summary(spark, sf001), duck(sf001, smo.CURVE_SUMMARY_SQL), rel=1e-9, abs_=1e-7) > 0
    assert assert_same(jobs.mutual_information(spark, sf001), duck(sf001, smo.MUTUAL_INFORMATION_SQL),
                       rel=1e-9, abs_=1e-9) > 0


def test_gene_curves_grid(spark, sf001):
    curves = jobs.gene_curves(spark, sf001)
    pdf = curves.groupBy("trajectory", "gene").count().toPandas()
    assert (pdf["count"] == 100).all()


def test_repeated_counts_are_smoothed_once(spark):
    counts = spark.createDataFrame([("PT1", cell, "G1", 2) for cell in "aab"], "subject string, cell_id string, gene string, value long")
    cells = spark.createDataFrame([("T", "PT1", cell, t) for cell, t in (("a", 0.1), ("b", 0.9), ("c", 0.9))],
                                  "trajectory string, subject string, cell_id string, t double")
    genes = spark.createDataFrame([("T", "G1")], "trajectory string, gene string")
    rows = smo.curve_summary(cells, counts, genes, bins=2).orderBy("bin").collect()
    assert [(row.n, round(row["mean"], 6)) for row in rows] == [(1, 1.098612), (2, 0.549306)]
