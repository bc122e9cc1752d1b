"""Cohort jobs against their SQL statements, on the small cohort and on the copy with odd rows."""

from __future__ import annotations

import pytest

from pseudotrail.operators import cohort as co
from pseudotrail.plans import jobs
from tests.compare import assert_same, duck

CASES = [
    (jobs.manifest_stages, co.MANIFEST_STAGES_SQL),
    (jobs.protein_coding_genes, co.PROTEIN_CODING_GENES_SQL),
    (jobs.usable_genes, co.USABLE_GENES_SQL),
    (jobs.trajectory_cells, co.TRAJECTORY_CELLS_SQL),
    (jobs.restrict_genes, co.RESTRICT_GENES_SQL),
    (jobs.stage_segments, co.STAGE_SEGMENTS_SQL),
    (jobs.label_fates, co.LABEL_FATES_SQL),
    (jobs.transition_score, co.TRANSITION_SCORE_SQL),
    (jobs.pseudobulk, co.PSEUDOBULK_SQL),
    (jobs.library_sizes, co.LIBRARY_SIZES_SQL),
    (jobs.gene_universe, co.GENE_UNIVERSE_SQL),
    (jobs.clinical_patients, co.CLINICAL_PATIENTS_SQL),
    (jobs.cell_covariates, co.CELL_COVARIATES_SQL),
    (jobs.sample_covariates, co.SAMPLE_COVARIATES_SQL),
    (jobs.annotate_pseudobulk, co.ANNOTATE_PSEUDOBULK_SQL),
    (jobs.encode_covariates, co.ENCODE_COVARIATES_SQL),
    (jobs.design_matrix, co.DESIGN_MATRIX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    n = assert_same(job(spark, root), duck(root, sql))
    assert n > 0


def test_prepare_trajectory_sql(spark, sf001):
    from pseudotrail.plans import derived
    from pseudotrail.sources.tables import Cohort
    got = derived.bulk(Cohort(spark, sf001)).select("trajectory", "subject", "stage_idx", "cell_type", "gene", "value")
    assert assert_same(got, duck(sf001, co.PREPARE_TRAJECTORY_SQL)) > 0
