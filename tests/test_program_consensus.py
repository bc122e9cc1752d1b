"""Programs across published runs against a direct count over the same curves."""

from __future__ import annotations

from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest

from pseudotrail.plans.run_reports import program_consensus

LABELS = ("Early", "Middle", "Late")


def usable(curve) -> bool:
    values = np.ma.filled(np.ma.asarray(curve, float), np.nan) if isinstance(curve, np.ndarray) else np.empty(0)
    return len(values) == 100 and bool(np.isfinite(values).all())


@pytest.fixture
def several(sf001, tmp_path) -> str:
    """Three runs of each trajectory, made up from one: the second reads all curves backwards, the third holds fewer genes."""
    duckdb.sql(f"""COPY (
        WITH f AS (SELECT * FROM read_parquet('{sf001}/fitted_curves.parquet'))
        SELECT * FROM f UNION ALL SELECT * REPLACE (run_id + 1000 AS run_id, list_reverse(curve) AS curve) FROM f
        UNION ALL SELECT * REPLACE (run_id + 2000 AS run_id) FROM f WHERE length(gene) <> 5
    ) TO '{tmp_path}/fitted_curves.parquet' (FORMAT parquet)""")
    return str(tmp_path)


@pytest.mark.parametrize("folder", ["several", "odd"])
def test_consensus_equals_a_direct_count(spark, request, folder):
    root = request.getfixturevalue(folder)
    fitted = duckdb.sql(f"SELECT DISTINCT * FROM read_parquet('{root}/fitted_curves.parquet')").df()
    runs, members = Counter(), defaultdict(list)
    for (_, trajectory), genes in fitted.groupby(["run_id", "trajectory"]):
        peaks = {}
        for row in genes.itertuples():
            runs[trajectory, row.gene] += 1
            if row.mi > 0.1 and row.gcv < 0.98 and usable(row.curve):
                peaks[row.gene] = int(np.argmax(row.curve))
        groups = sorted({(peak >= 33) + (peak >= 66) for peak in peaks.values()})
        for gene, peak in peaks.items():
            members[trajectory, gene].append((groups.index((peak >= 33) + (peak >= 66)), peak / 99))
    category = {key: min(Counter(k for k, _ in found).items(), key=lambda pair: (-pair[1], pair[0])) for key, found in members.items()}
    shared = Counter((gene, label) for (_, gene), (label, _) in category.items())
    rows = program_consensus(spark, root).collect()
    assert len(rows) == len(runs) > 0
    for row in rows:
        key = row.trajectory, row.gene
        found = members.get(key, [])
        assert (row.n_runs, row.n_program) == (runs[key], len(found))
        if not found:
            assert (row.category, row.agreement, row.peak_x, row.n_trajectories) == (None, None, None, 0)
            continue
        label, times = category[key]
        assert (row.category, row.n_trajectories) == (LABELS[label], shared[row.gene, label])
        assert (row.agreement, row.peak_x) == pytest.approx((times / len(found), np.median([peak for _, peak in found])))
