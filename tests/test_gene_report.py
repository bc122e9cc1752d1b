"""Curves on aligned pseudotime and the report over published tables, against dense fits gene by gene."""

from __future__ import annotations

import numpy as np
import pytest

from pseudotrail.functions.bspline import evaluate
from pseudotrail.operators.alignment import dtw_path
from pseudotrail.operators.smoothing import dense_reference_fit
from pseudotrail.plans import derived, jobs
from pseudotrail.plans.stages import gene_report
from pseudotrail.sources.tables import Cohort
from tests.compare import duck


@pytest.fixture(scope="module")
def cohort(spark, sf001):
    return Cohort(spark, sf001)


def dense_fits(cohort, root, genes):
    """(trajectory, gene) -> coefficients and score, from the cells and counts as they are."""
    cells = derived.aligned_time(cohort).toPandas()
    counts = duck(root, "SELECT DISTINCT subject, cell_id, gene, value FROM umi_counts")
    fits = {}
    for trajectory, gene in genes:
        own = cells[cells.trajectory == trajectory].merge(counts[counts.gene == gene], "left", on=["subject", "cell_id"])
        if len(own):
            fits[trajectory, gene] = dense_reference_fit(own.t.to_numpy(), own.subject.to_numpy(), np.log1p(own.value.fillna(0).to_numpy()))
    return fits


def test_curves_on_aligned_time_equal_dense_fits(spark, sf001, cohort):
    found = jobs.aligned_spline_fit(spark, sf001).toPandas()
    universe = derived.universe(cohort).toPandas()
    with_cells = set(derived.aligned_time(cohort).select("trajectory").distinct().toPandas().trajectory)
    assert len(found) == 6 * universe.trajectory.isin(with_cells).sum() > 0
    coefficients = found.sort_values("basis_idx").groupby(["trajectory", "gene"]).coef.apply(np.array)
    some = list(coefficients.index)[::max(1, len(coefficients) // 40)]
    for key, (coef, _, _) in dense_fits(cohort, sf001, some).items():
        assert np.allclose(coefficients[key], coef, atol=1e-8)


def test_report_is_put_together_from_all_stages(spark, sf001, cohort, tmp_path):
    report = gene_report(spark, sf001, str(tmp_path)).toPandas()
    key = ["trajectory", "gene"]
    variable = jobs.recurrent_genes(spark, sf001).toPandas().set_index(key)
    tests = jobs.bh_adjust(spark, sf001).toPandas()
    hits = set(map(tuple, jobs.significant_genes(spark, sf001).toPandas()[key].itertuples(index=False)))
    found = report.set_index(key)
    assert found.index.is_unique and set(found.index) == set(variable.index) | hits and len(found)
    assert found["rank"].dropna().to_dict() == variable["rank"].to_dict()

    tests = tests[tests.log_fc.notna()].assign(size=lambda t: -t.log_fc.abs(), stage=lambda t: t.coef.str[6:].astype(int))
    largest = tests.sort_values(["size", "stage"]).drop_duplicates(key).set_index(key).loc[found.index.intersection(tests.set_index(key).index)]
    assert (found.loc[largest.index, "coef"] == largest.coef).all() and np.allclose(found.loc[largest.index, "log_fc"], largest.log_fc)

    grid = evaluate(np.linspace(0, 1, 100), 6)
    some = list(found.index)[::max(1, len(found) // 30)]
    for place, (coef, gcv, _) in dense_fits(cohort, sf001, some).items():
        row = found.loc[place]
        if np.isnan(row.gcv):
            assert np.isnan(row.peak_x) and row.peak_stage is None
            continue
        curve, stages = grid @ coef, place[0].split("_")
        peak = round(row.peak_x * 99)
        assert row.gcv == pytest.approx(gcv, rel=1e-6) and curve[peak] == pytest.approx(curve.max(), abs=1e-9)
        assert row.peak_stage == stages[min(len(stages) - 1, peak * len(stages) // 99)]


def test_costs_that_differ_by_rounding_are_ties():
    a, b = np.array([[0.0, 0.0], [0.1, 0.0], [0.3, 0.0]]), np.array([[0.0, 0.0], [0.1, 0.0], [0.3, 0.0]])
    noisy = b + np.array([[0, 0], [1e-12, 0], [0, 0]])
    assert dtw_path(a, b, 1e-9)[0] == dtw_path(a, noisy, 1e-9)[0] == [(0, 0), (1, 1), (2, 2)]
