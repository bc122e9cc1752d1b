"""Stage effects with and without other traits of the samples.

The design of a trajectory has one row per sample and a dozen columns. One factorisation of it gives the
weight of every sample in every coefficient; a gene's coefficient is then a weighted sum of its expression,
so all genes are fitted by one grouped aggregate.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pseudotrail.operators.cohort import COVARIATE_CODES

SAMPLE = ["trajectory", "subject", "stage_idx"]

#: The covariates in the order in which they enter the design.
COVARIATES = ("v3_flag", "chemo_flag", "io_flag", "tki_flag", "egfr_flag", "smoker_flag", "male_flag", "nonwhite_flag")


def covariate_means(tcells: DataFrame, patients: DataFrame) -> DataFrame:
    """Each sample's covariates as the mean code over its cells; null where no cell has one.

    ``tcells`` has one row per distinct cell with the cell-level fields; ``patients`` one row per subject.
    """
    codes = {name: ((F.col(field) == value) if equal else (F.col(field) != value)).cast("double")
             for name, field, value, equal in COVARIATE_CODES}
    return (tcells.join(patients.drop("patient_no"), "subject", "left").groupBy(*SAMPLE)
            .agg(*(F.avg(codes[name]).alias(name) for name in COVARIATES)))


def independent_columns(x: np.ndarray, tolerance: float = 1e-9) -> list[int]:
    """Columns that are no linear combination of the kept columns before them."""
    kept, basis = [], np.empty((len(x), 0))
    for place, column in enumerate(x.T):
        rest = column
        for _ in range(2):      # the second pass removes what rounding left in the first
            rest = rest - basis @ (basis.T @ rest)
        size = np.linalg.norm(rest)
        if size > tolerance * max(np.linalg.norm(column), 1e-300):
            kept.append(place)
            basis = np.column_stack([basis, rest / size])
    return kept


def _sample_weights(rows: pd.DataFrame) -> pd.DataFrame:
    """Weight of each complete sample in each stage coefficient of both fits.

    A row without a subject tells, for each coefficient, the sizes of the fit.
    """
    n_stages = int(rows["n_stages"].iloc[0])
    complete = rows.dropna(subset=list(COVARIATES)).sort_values(["subject", "stage_idx"])
    stages = np.column_stack([np.ones(len(complete)), *(complete["stage_idx"] == j for j in range(2, n_stages + 1))])
    full = np.column_stack([stages, complete[list(COVARIATES)]])
    weights = {}
    for name, x in (("weight", stages), ("adjusted", full)):
        kept = independent_columns(x.astype(float))
        inverse = np.linalg.pinv(x[:, kept].astype(float)) if len(complete) > len(kept) else None
        for j in range(1, n_stages):
            weights[name, j] = inverse[kept.index(j)] if inverse is not None and j in kept else np.full(len(complete), np.nan)
    covariates = sum(place >= n_stages for place in kept)
    head = {"trajectory": rows["trajectory"].iloc[0], "n_samples": len(complete), "n_covariates": covariates}
    parts = [pd.DataFrame([head | {"coef": f"stage_{j + 1}"} for j in range(1, n_stages)])]
    parts += [complete[SAMPLE].assign(**head, coef=f"stage_{j + 1}", weight=weights["weight", j], adjusted=weights["adjusted", j])
              for j in range(1, n_stages)]
    columns = [*SAMPLE, "coef", "n_samples", "n_covariates", "weight", "adjusted"]
    table = pd.concat(parts).reindex(columns=columns)
    return table.astype({"stage_idx": "Int32", "n_samples": "int32", "n_covariates": "int32", "subject": object}).replace({np.nan: None})


def adjusted_stage_effects(expression: DataFrame, covariates: DataFrame, stages: DataFrame) -> DataFrame:
    """Each gene's stage coefficients by least squares, on the stages alone and with the covariates.

    ``expression``: trajectory, gene, subject, stage_idx, log_cpm on the full grid of genes and samples. Samples that
    lack a covariate are left out. A coefficient is null when its column depends on those before it, or when there
    are no more samples than columns.
    Columns: trajectory, gene, coef, n_samples, n_covariates, beta, adjusted_beta.
    """
    samples = expression.select(*SAMPLE).distinct().join(covariates, SAMPLE, "left").join(
        F.broadcast(stages.select("trajectory", "n_stages").distinct()), "trajectory")
    # One row per sample: a few numbers for each subject and stage, however many cells these have.
    weights = samples.groupBy("trajectory").applyInPandas(
        _sample_weights, "trajectory string, subject string, stage_idx int, coef string, n_samples int, n_covariates int, "
                         "weight double, adjusted double").persist()
    fits = weights.where("subject IS NULL").select("trajectory", "coef", "n_samples", "n_covariates")
    product = lambda weight: F.sum(F.col(weight) * F.col("log_cpm"))
    sums = (expression.join(weights.where("subject IS NOT NULL").select(*SAMPLE, "coef", "weight", "adjusted"), SAMPLE)
            .groupBy("trajectory", "gene", "coef").agg(product("weight").alias("beta"), product("adjusted").alias("adjusted_beta")))
    return (expression.select("trajectory", "gene").distinct().join(F.broadcast(fits), "trajectory")
            .join(sums, ["trajectory", "gene", "coef"], "left")
            .select("trajectory", "gene", "coef", "n_samples", "n_covariates", "beta", "adjusted_beta"))


def left_out(expression: DataFrame, covariates: DataFrame) -> DataFrame:
    """Samples left out of the fit, with the covariates they lack. Columns: trajectory, subject, stage_idx, lacking."""
    missing = F.filter(F.array(*(F.when(F.col(name).isNull(), name) for name in COVARIATES)), lambda name: name.isNotNull())
    return (expression.select(*SAMPLE).distinct().join(covariates, SAMPLE, "left").select(*SAMPLE, missing.alias("lacking"))
            .where(F.size("lacking") > 0))
