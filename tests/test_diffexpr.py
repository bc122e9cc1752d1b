"""Differential expression: SQL statements and dense NumPy versions of TMM and the blocked fit."""

from __future__ import annotations

import numpy as np
import pytest

from pseudotrail.operators import diffexpr as dx
from pseudotrail.plans import jobs
from tests.compare import assert_same, duck


@pytest.mark.parametrize("job,sql", [(jobs.filter_by_expression, dx.FILTER_BY_EXPRESSION_SQL),
                                     (jobs.drop_empty_margins, dx.DROP_EMPTY_MARGINS_SQL)],
                         ids=["filter_by_expression", "drop_empty_margins"])
def test_matches_sql(spark, sf01, job, sql):
    assert assert_same(job(spark, sf01), duck(sf01, sql)) > 0


def dense_tmm(counts: np.ndarray) -> np.ndarray:
    """TMM factors of a genes x samples matrix, written directly from the method's definition."""
    lib = counts.sum(axis=0)
    uq = np.quantile(counts / lib, 0.75, axis=0)
    ref = int(np.argmin(np.abs(uq - uq.mean())))
    out = []
    for s in range(counts.shape[1]):
        y, yr, big_l, lr = counts[:, s], counts[:, ref], lib[s], lib[ref]
        ok = (y > 0) & (yr > 0)
        m = np.log2((y[ok] * lr) / (yr[ok] * big_l))
        a = 0.5 * np.log2((y[ok] * yr[ok]) / (big_l * lr))
        v = (big_l - y[ok]) / (big_l * y[ok]) + (lr - yr[ok]) / (lr * yr[ok])
        if len(m) == 0 or np.max(np.abs(m)) < 1e-6:
            out.append(1.0)
            continue
        n = len(m)

        def avg_rank(x):
            order = np.argsort(x, kind="mergesort")
            ranks = np.empty(n)
            ranks[order] = np.arange(1, n + 1)
            for val in np.unique(x):
                idx = x == val
                ranks[idx] = ranks[idx].mean()
            return ranks

        lo_m, lo_a = np.floor(n * 0.3) + 1, np.floor(n * 0.05) + 1
        rm, ra = avg_rank(m), avg_rank(a)
        keep = (rm >= lo_m) & (rm <= n + 1 - lo_m) & (ra >= lo_a) & (ra <= n + 1 - lo_a)
        out.append(2 ** (np.sum(m[keep] / v[keep]) / np.sum(1 / v[keep])) if keep.any() else 1.0)
    out = np.array(out)
    return out / np.exp(np.mean(np.log(out)))


def test_tmm_and_fit_match_dense(spark, sf01):
    factors = jobs.tmm_factors(spark, sf01).toPandas()
    cpm = jobs.log_cpm(spark, sf01).toPandas()
    fit = jobs.linear_fit(spark, sf01).toPandas()
    for traj, grp in cpm.groupby("trajectory"):
        wide = grp.pivot_table(index="gene", columns=["subject", "stage_idx"], values="count", fill_value=0)
        f = factors[factors.trajectory == traj].set_index(["subject", "stage_idx"]).loc[wide.columns]
        assert np.allclose(f["norm_factor"].to_numpy(), dense_tmm(wide.to_numpy().astype(float)), rtol=1e-9)
        stages = sorted({s for _, s in wide.columns})
        k = int(traj.count("_") + 1)
        for gene in sorted(grp.gene.unique())[:5]:
            g = grp[grp.gene == gene].sort_values(["subject", "stage_idx"])
            x = np.column_stack([np.ones(len(g))] + [(g.stage_idx == j).astype(float) for j in range(2, k + 1)])
            est = x.any(axis=0)
            x = x[:, est]
            w = 1 + np.log1p(g["count"].to_numpy())
            subj = g.subject.to_numpy()
            c = np.where(subj[:, None] == subj[None, :], 0.2, 0.0)
            np.fill_diagonal(c, 1.0)
            v = np.diag(w ** -0.5) @ c @ np.diag(w ** -0.5)
            vi = np.linalg.inv(v)
            xtx = x.T @ vi @ x
            beta = np.linalg.solve(xtx, x.T @ vi @ g.log_cpm.to_numpy())
            got = fit[(fit.trajectory == traj) & (fit.gene == gene)].set_index("coef")
            names = [n for n, e in zip(dx.coefficient_names(k), est) if e]
            assert np.allclose(got.loc[names, "beta"].to_numpy(dtype=float), beta, atol=1e-8)
            assert np.allclose(got.loc[names, "stdev_unscaled"].to_numpy(dtype=float),
                               np.sqrt(np.diag(np.linalg.inv(xtx))), atol=1e-8)
        del stages
