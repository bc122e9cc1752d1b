"""How much of each gene's variation between samples comes from the stage, the subject, or neither."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pseudotrail.operators.diffexpr import block_products, restricted_misfit, solve_equations, unpack_products

#: Correlations within subjects that are tried.
GRID = np.arange(100) / 100


def variance_sources(cpm: DataFrame, stages: DataFrame) -> DataFrame:
    """Shares of each gene's variance by stage effects, by subject, and left over.

    The correlation between a subject's samples is the value of ``GRID`` with the highest restricted likelihood, the
    lowest of equally good ones. Correlation and shares are null without a degree of freedom or for an exact fit.
    Columns: trajectory, gene, n_samples, rho, stage_share, subject_share, rest_share.
    """
    n_coef = stages.agg(F.max("n_stages")).first()[0]
    # Taking off the mean changes no share, but keeps the sums accurate.
    centred = F.col("log_cpm") - F.avg("log_cpm").over(Window.partitionBy("trajectory", "gene"))
    data = cpm.select("trajectory", "gene", "subject", "stage_idx", centred.alias("y"), F.lit(1.0).alias("w"))

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            total, by_size, blocks = unpack_products(pdf, n_coef)
            estimable = solve_equations(total.copy(), np.ones((len(pdf), n_coef), bool))
            n, p = total[:, 0, 0], estimable.sum(axis=1)
            tried = np.array([restricted_misfit(total, by_size, blocks, estimable, np.full(len(pdf), rho))[0] for rho in GRID])
            rho = GRID[np.argmax(tried <= tried.min(axis=0) + 2e-9, axis=0)]
            _, rest, beta = restricted_misfit(total, by_size, blocks, estimable, rho)
            design = total[:, :-1, :-1]
            stage = np.einsum("gi,gij,gj->g", beta, design, beta) / n - (np.einsum("gi,gi->g", design[:, 0], beta) / n) ** 2
            stage = np.where(p > 1, np.maximum(stage, 0), 0)
            known = (n > p) & (rest > 1e-18 * n + 1e-12 * total[:, -1, -1])
            noise = rest / np.where(known, n - p, 1)
            whole = np.where(known, stage + noise, np.nan)
            yield pdf[["trajectory", "gene"]].assign(
                n_samples=n.round().astype("int32"), rho=np.where(known, rho, np.nan), stage_share=stage / whole,
                subject_share=rho * noise / whole, rest_share=(1 - rho) * noise / whole)

    kinds = "trajectory string, gene string, n_samples int, rho double, stage_share double, subject_share double, rest_share double"
    found = block_products(data, n_coef).mapInPandas(run, kinds)
    return found.select("trajectory", "gene", "n_samples", *(
        F.nanvl(name, F.lit(None)).alias(name) for name in ("rho", "stage_share", "subject_share", "rest_share")))
