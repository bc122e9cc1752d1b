"""Stage contrasts, summaries and gene lists against their SQL statements."""

from __future__ import annotations

import pytest
from pseudotrail.plans import jobs
from tests.compare import duck


def test_library_size_quantiles_within_rank_tolerance(spark, sf01):
    import numpy as np
    exact = duck(sf01, """
        WITH dc AS (SELECT DISTINCT subject, cell_id FROM cells),
        e AS (SELECT DISTINCT subject, cell_id, gene, value FROM umi_counts)
        SELECT dc.subject, coalesce(sum(e.value), 0) AS size FROM dc LEFT JOIN e USING (subject, cell_id)
        GROUP BY dc.subject, dc.cell_id""")
    got = jobs.library_size_quantiles(spark, sf01).toPandas().set_index("subject")
    for subject, grp in exact.groupby("subject"):
        sizes = np.sort(grp["size"].to_numpy())
        n = len(sizes)
        assert got.loc[subject, "n_cells"] == n
        for p, col in ((0.1, "q10"), (0.5, "q50"), (0.9, "q90")):
            target = int(np.ceil(p * n))
            slack = max(1, int(0.01 * n))
            ranks = np.nonzero(sizes == got.loc[subject, col])[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - target)) <= slack, (subject, col)


def test_genes_detected_within_five_percent(spark, sf01):
    exact = duck(sf01, """
        WITH dc AS (SELECT DISTINCT subject, cell_id, cell_type FROM cells)
        SELECT dc.subject, dc.cell_type, count(DISTINCT u.gene) FILTER (WHERE u.value > 0) AS n
        FROM dc LEFT JOIN umi_counts u USING (subject, cell_id) GROUP BY 1, 2""")
    got = jobs.genes_detected_approx(spark, sf01).toPandas()
    merged = got.merge(exact, on=["subject", "cell_type"], how="outer")
    assert len(merged) == len(exact) == len(got) - 0
    assert ((merged["n_genes"] - merged["n"]).abs() <= 0.05 * merged["n"]).all()
