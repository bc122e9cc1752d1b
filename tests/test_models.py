"""Models, wide files and published tables on small inputs made up for these tests."""

from __future__ import annotations

import tempfile

import numpy as np
import pandas as pd

from pseudotrail.operators import cohort as co
from pseudotrail.operators import diffexpr as dx
from pseudotrail.plans.stages import publish, read_published


def test_rerun_replaces_trajectories_that_become_empty(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    rows = spark.createDataFrame([("A_B", 1), ("B_C", 2)], "trajectory string, n long")
    for kept in (rows, rows.where("n = 2"), rows.where("n = 3")):
        publish(kept, path)
        assert sorted(read_published(spark, path).collect()) == sorted(kept.collect())


def test_dependent_stage_column_is_left_out(spark):
    stages = co.manifest_stages(spark.createDataFrame([("A_B_C",)], "trajectory string"))
    rows = [("A_B_C", "G", f"S{k}", stage, y, 1.0) for k, (stage, y) in enumerate([(2, 1.0), (2, 3.0), (3, 5.0), (3, 7.0)])]
    data = spark.createDataFrame(rows, "trajectory string, gene string, subject string, stage_idx int, y double, w double")
    fit = {row.coef: row for row in dx.linear_fit(data, stages).collect()}
    # Without samples of stage one, the intercept is the mean of stage three.
    assert np.isclose(fit["intercept"].beta, 6) and np.isclose(fit["stage_2"].beta, -4)
    assert fit["stage_3"].beta is None and fit["stage_3"].stdev_unscaled is None
    assert fit["intercept"].df == 2 and np.isclose(fit["intercept"].sigma, np.sqrt(2))


def test_moderated_t_follows_the_expression_trend(spark):
    draw, n, d, d0 = np.random.default_rng(3), 6000, 6, 8
    amean = draw.uniform(0, 10, n)
    variance = np.exp(-1 + 0.4 * amean) * d0 / draw.chisquare(d0, n)
    genes = [f"G{k}" for k in range(n)]
    fit = pd.DataFrame({"trajectory": "A_B", "gene": genes, "coef": "stage_2", "beta": draw.normal(0, 0.5 * np.sqrt(variance)),
                        "stdev_unscaled": 0.5, "df": d, "sigma": np.sqrt(variance * draw.chisquare(d, n) / d)})
    means = pd.DataFrame({"trajectory": "A_B", "gene": genes, "amean": amean})
    got = dx.moderated_t(spark.createDataFrame(fit), spark.createDataFrame(means)).toPandas()
    assert len(got) == n and abs(got.df_total.iloc[0] - (d + d0)) < 2.5
    # No gene changes, so a twentieth of the p-values lies below 0.05 at every expression level.
    for part in (got[got.ave_expr < 3], got[got.ave_expr > 7]):
        assert abs((part.p_value < 0.05).mean() - 0.05) < 0.02
