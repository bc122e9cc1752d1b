"""Differential expression between stages on pseudobulk samples, with subjects as blocks.

The steps follow the edgeR/limma-voom workflow (Chen, Lun and Smyth 2016; Robinson and Oshlack
2010; Law et al. 2014; Smyth 2004): filter by expression, TMM scale factors, log-CPM, precision
weights from the mean-variance trend, within-subject correlation, generalised least squares per
gene and moderated t-statistics. Everything is written on long tables keyed by
(trajectory, gene, subject, stage):

* the GLS normal equations X'V^-1X, X'V^-1y and y'V^-1y are sums per (gene, subject) block and
  then per gene, using the closed-form inverse of an equicorrelated block, so no samples x samples
  matrix is ever formed;
* only the final small solves (a few coefficients per gene) and the special functions of the
  moderated t run in NumPy, one Arrow batch of genes at a time.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pseudotrail.functions.joins import spread_join
from pseudotrail.functions.variance_prior import variance_prior
from pseudotrail.operators.contrasts import bh_adjust
from pseudotrail.operators.trend import interpolate, local_polynomial
from pseudotrail.session import cut_lineage

TOL = 1e-14
SAMPLE = ["trajectory", "subject", "stage_idx"]


def drop_empty_margins(bulk: DataFrame) -> DataFrame:
    """Samples and genes whose total count is above zero, with their totals.

    Rows: kind 'sample' (gene null) and kind 'gene' (subject and stage null).
    """
    samples = (bulk.groupBy(*SAMPLE).agg(F.sum("value").alias("total")).where(F.col("total") > 0)
               .select("trajectory", F.lit("sample").alias("kind"), "subject", "stage_idx",
                       F.lit(None).cast("string").alias("gene"), "total"))
    genes = (bulk.groupBy("trajectory", "gene").agg(F.sum("value").alias("total")).where(F.col("total") > 0)
             .select("trajectory", F.lit("gene").alias("kind"), F.lit(None).cast("string").alias("subject"),
                     F.lit(None).cast("int").alias("stage_idx"), "gene", "total"))
    return samples.unionByName(genes)


def filter_by_expression(bulk: DataFrame, lib_sizes: DataFrame, universe: DataFrame,
                         min_count: float = 10, min_total: float = 15, large_n: int = 10,
                         min_prop: float = 0.7) -> DataFrame:
    """Keep genes with at least ``min_total`` counts and enough CPM in enough samples.

    m = smallest number of samples in a stage (shrunk above ``large_n``); cutoff = min_count * 1e6 /
    median library size. Columns: trajectory, gene, total, n_above, kept.
    """
    per_stage = lib_sizes.groupBy("trajectory", "stage_idx").agg(F.count(F.lit(1)).alias("_c"))
    m = per_stage.groupBy("trajectory").agg(F.min("_c").alias("_m"))
    m = m.select("trajectory", F.when(F.col("_m") > large_n, large_n + min_prop * (F.col("_m") - large_n))
                 .otherwise(F.col("_m")).alias("m"))
    cutoff = lib_sizes.groupBy("trajectory").agg((min_count * 1e6 / F.median("lib_size")).alias("cutoff"))
    params = m.join(cutoff, "trajectory")
    cpm = (bulk.join(lib_sizes.select(*SAMPLE, "lib_size"), SAMPLE)
           .join(F.broadcast(params), "trajectory")
           .groupBy("trajectory", "gene")
           .agg(F.sum("value").alias("total"),
                F.count(F.when(F.col("value") * 1e6 / F.col("lib_size") >= F.col("cutoff"), 1)).alias("n_above"),
                F.first("m").alias("m")))
    out = universe.select("trajectory", "gene").join(cpm, ["trajectory", "gene"], "left")
    return (out.join(F.broadcast(params.select("trajectory", F.col("m").alias("_m2"))), "trajectory", "left")
            .select("trajectory", "gene", F.coalesce("total", F.lit(0)).cast("long").alias("total"),
                    F.coalesce("n_above", F.lit(0)).cast("long").alias("n_above"),
                    F.coalesce((F.coalesce("total", F.lit(0)) >= min_total - TOL)
                               & (F.coalesce("n_above", F.lit(0)) >= F.col("_m2") - TOL), F.lit(False))
                    .alias("kept")))


def _quantile_from_sparse(pos: DataFrame, n_genes: str, p: float) -> DataFrame:
    """Interpolated p-quantile (type 7) of each sample's value vector including its zeros.

    ``pos`` holds the positive values (trajectory, subject, stage_idx, v) and ``n_genes`` names the
    column with the full vector length; zeros come first in ascending order.
    """
    order = Window.partitionBy(*SAMPLE).orderBy("v")
    ranked = pos.withColumn("_j", F.row_number().over(order) - 1)
    zeros = F.col(n_genes) - F.col("_npos")
    h = (F.col(n_genes) - 1) * p
    lo, hi = F.floor(h), F.ceil(h)
    with_counts = ranked.withColumn("_npos", F.count(F.lit(1)).over(Window.partitionBy(*SAMPLE)))
    at = with_counts.select(*SAMPLE, "v", (F.col("_j") + zeros).alias("_idx"), h.alias("_h"), lo.alias("_lo"),
                            hi.alias("_hi"))
    picks = at.groupBy(*SAMPLE).agg(
        F.max(F.when(F.col("_idx") == F.col("_lo"), F.col("v"))).alias("_vlo"),
        F.max(F.when(F.col("_idx") == F.col("_hi"), F.col("v"))).alias("_vhi"),
        F.first("_h").alias("_h"), F.first("_lo").alias("_lo"))
    vlo, vhi = F.coalesce("_vlo", F.lit(0.0)), F.coalesce("_vhi", F.lit(0.0))
    return picks.select(*SAMPLE, (vlo + (F.col("_h") - F.col("_lo")) * (vhi - vlo)).alias("quantile"))


def tmm_factors(bulk: DataFrame, lib_sizes: DataFrame, kept: DataFrame, log_ratio_trim: float = 0.3,
                sum_trim: float = 0.05) -> DataFrame:
    """TMM normalisation factor per trajectory sample (Robinson and Oshlack 2010).

    Over the kept genes, the reference sample has the upper quartile of count/L nearest the mean of
    that quartile; each sample's factor is the weighted mean of trimmed log ratios against it.
    Factors are divided by their geometric mean. Columns: trajectory, subject, stage_idx, lib_size,
    norm_factor (lib_size is the total over kept genes).
    """
    genes = kept.where("kept").select("trajectory", "gene")
    vals = bulk.join(genes, ["trajectory", "gene"]).select(*SAMPLE, "gene", "value")
    samples = lib_sizes.select(*SAMPLE)
    lib = (samples.join(vals.groupBy(*SAMPLE).agg(F.sum("value").alias("L")), SAMPLE, "left")
           .select(*SAMPLE, F.coalesce("L", F.lit(0)).alias("L")))
    n_genes = genes.groupBy("trajectory").agg(F.count(F.lit(1)).alias("_g"))
    pos = (vals.where(F.col("value") > 0).join(lib, SAMPLE)
           .select(*SAMPLE, (F.col("value") / F.col("L")).alias("v")).join(F.broadcast(n_genes), "trajectory"))
    uq = _quantile_from_sparse(pos, "_g", 0.75)
    uq = samples.join(uq, SAMPLE, "left").select(*SAMPLE, F.coalesce("quantile", F.lit(0.0)).alias("uq"))
    mean_uq = uq.groupBy("trajectory").agg(F.avg("uq").alias("_mu"))
    pick = Window.partitionBy("trajectory").orderBy(F.abs(F.col("uq") - F.col("_mu")), "subject", "stage_idx")
    ref = (uq.join(mean_uq, "trajectory").withColumn("_r", F.row_number().over(pick)).where(F.col("_r") == 1)
           .select("trajectory", F.col("subject").alias("ref_subject"), F.col("stage_idx").alias("ref_stage")))
    ref_vals = (vals.join(F.broadcast(ref), (vals.trajectory == ref.trajectory) & (vals.subject == ref.ref_subject)
                          & (vals.stage_idx == ref.ref_stage))
                .select(vals.trajectory, "gene", F.col("value").alias("yr")))
    ref_lib = lib.join(F.broadcast(ref), (lib.trajectory == ref.trajectory) & (lib.subject == ref.ref_subject)
                       & (lib.stage_idx == ref.ref_stage)).select(lib.trajectory, F.col("L").alias("Lr"))
    pairs = (vals.where(F.col("value") > 0).join(lib, SAMPLE).join(ref_vals.where(F.col("yr") > 0), ["trajectory", "gene"])
             .join(F.broadcast(ref_lib), "trajectory"))
    y, big_l, yr, lr = (F.col("value").cast("double"), F.col("L").cast("double"), F.col("yr").cast("double"),
                        F.col("Lr").cast("double"))
    # M and A from exact integer products, so genes with equal ratios tie exactly.
    stats = pairs.select(*SAMPLE, "gene",
                         F.log2((y * lr) / (yr * big_l)).alias("M"),
                         (0.5 * F.log2((y * yr) / (big_l * lr))).alias("A"),
                         (1.0 / ((big_l - y) / (big_l * y) + (lr - yr) / (lr * yr))).alias("w"))
    by_sample = Window.partitionBy(*SAMPLE)
    stats = stats.withColumn("_n", F.count(F.lit(1)).over(by_sample))

    def avg_rank(col: str):
        w = Window.partitionBy(*SAMPLE).orderBy(col)
        ties = F.count(F.lit(1)).over(Window.partitionBy(*SAMPLE, col))
        return F.rank().over(w) + (ties - 1) / 2.0

    stats = stats.withColumn("_rm", avg_rank("M")).withColumn("_ra", avg_rank("A"))
    lo_m = F.floor(F.col("_n") * log_ratio_trim) + 1
    lo_a = F.floor(F.col("_n") * sum_trim) + 1
    keep = ((F.col("_rm") >= lo_m) & (F.col("_rm") <= F.col("_n") + 1 - lo_m)
            & (F.col("_ra") >= lo_a) & (F.col("_ra") <= F.col("_n") + 1 - lo_a))
    fac = stats.groupBy(*SAMPLE).agg(
        F.max(F.abs("M")).alias("_maxm"),
        F.sum(F.when(keep, F.col("w") * F.col("M"))).alias("_swm"), F.sum(F.when(keep, F.col("w"))).alias("_sw"))
    raw = F.when((F.col("_maxm").isNull()) | (F.col("_maxm") < 1e-6) | F.col("_sw").isNull(), F.lit(1.0)) \
        .otherwise(F.pow(F.lit(2.0), F.col("_swm") / F.col("_sw")))
    factors = samples.join(fac, SAMPLE, "left").select(*SAMPLE, raw.alias("_f"))
    geo = factors.groupBy("trajectory").agg(F.exp(F.avg(F.log("_f"))).alias("_geo"))
    return (factors.join(F.broadcast(geo), "trajectory").join(lib, SAMPLE)
            .select(*SAMPLE, F.col("L").cast("long").alias("lib_size"), (F.col("_f") / F.col("_geo")).alias("norm_factor")))


def log_cpm(bulk: DataFrame, kept: DataFrame, factors: DataFrame) -> DataFrame:
    """log2((count + 0.5) / (L * factor + 1) * 1e6) on the full kept-gene by sample grid.

    The sample list of a trajectory is the broadcast side of the grid expansion, after a size
    check. Columns: trajectory, gene, subject, stage_idx, count, log_cpm.
    """
    genes = kept.where("kept").select("trajectory", "gene")
    grid = spread_join(genes, factors, "trajectory")
    values = bulk.select(*SAMPLE, "gene", "value")
    out = grid.join(values, [*SAMPLE, "gene"], "left").withColumn("count", F.coalesce("value", F.lit(0)).cast("long"))
    eff = F.col("lib_size") * F.col("norm_factor")
    return out.select("trajectory", "gene", "subject", "stage_idx", "count",
                      F.log2((F.col("count") + 0.5) / (eff + 1) * 1e6).alias("log_cpm"))


# ---------------------------------------------------------------------------------------------
# Generalised least squares with subject blocks
# ---------------------------------------------------------------------------------------------


def coefficient_names(n_coef: int) -> list[str]:
    return ["intercept"] + [f"stage_{j}" for j in range(2, n_coef + 1)]


def block_sums(data: DataFrame, n_coef: int, rho) -> DataFrame:
    """Per (trajectory, gene): X'V^-1X, X'V^-1y, y'V^-1y and n for a stage design.

    ``data`` has trajectory, gene, subject, stage_idx, y, w (precision weight) and optionally a
    per-trajectory column ``rho``. V = W^-1/2 C W^-1/2 with C equicorrelated (rho) within a subject;
    a block of m samples adds (sum a'b' - k sum a' sum b')/(1 - rho) with k = rho/(1 + (m-1) rho)
    to a'V^-1 b, where a' = sqrt(w) a.
    """
    rho = F.col("rho") if isinstance(rho, str) else F.lit(float(rho))
    sw = F.sqrt(F.col("w"))
    xs = [sw] + [F.when(F.col("stage_idx") == j, sw).otherwise(F.lit(0.0)) for j in range(2, n_coef + 1)]
    d = data.select("trajectory", "gene", "subject", rho.alias("rho"), (sw * F.col("y")).alias("yy"),
                    *[x.alias(f"x{i}") for i, x in enumerate(xs)])
    aggs = [F.count(F.lit(1)).alias("m"), F.first("rho").alias("rho"), F.sum("yy").alias("sy"),
            F.sum(F.col("yy") * F.col("yy")).alias("syy")]
    for i in range(n_coef):
        aggs += [F.sum(f"x{i}").alias(f"sx{i}"), F.sum(F.col(f"x{i}") * F.col("yy")).alias(f"sxy{i}")]
        for j in range(i, n_coef):
            aggs.append(F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"sxx{i}_{j}"))
    blocks = d.groupBy("trajectory", "gene", "subject").agg(*aggs)
    kappa = F.col("rho") / (1 + (F.col("m") - 1) * F.col("rho"))
    scale = 1 / (1 - F.col("rho"))
    gene_aggs = [F.sum("m").alias("n"), F.sum(scale * (F.col("syy") - kappa * F.col("sy") * F.col("sy"))).alias("yvy")]
    for i in range(n_coef):
        gene_aggs.append(F.sum(scale * (F.col(f"sxy{i}") - kappa * F.col(f"sx{i}") * F.col("sy"))).alias(f"xvy{i}"))
        for j in range(i, n_coef):
            gene_aggs.append(F.sum(scale * (F.col(f"sxx{i}_{j}") - kappa * F.col(f"sx{i}") * F.col(f"sx{j}")))
                             .alias(f"xvx{i}_{j}"))
    return blocks.groupBy("trajectory", "gene").agg(*gene_aggs)


def solve_equations(m: np.ndarray, used: np.ndarray) -> np.ndarray:
    """Solve many small systems of normal equations in place; returns which coefficients can be estimated.

    ``m`` holds X'VX bordered by X'Vy and y'Vy for each gene. Eliminating one coefficient after the other
    turns it into the inverse, the estimates (last column) and the residual sum of squares (corner). A
    column that earlier ones determine, or that is all zero, is left out.
    """
    before = np.einsum("gii->gi", m).copy()
    estimable = np.zeros_like(used)
    for k in range(used.shape[1]):
        ok = used[:, k] & (before[:, k] > 1e-12) & (m[:, k, k] > 1e-9 * before[:, k])
        estimable[:, k] = ok
        part = m[ok]
        pivot, column = part[:, k, k, None], part[:, :, k]
        row = part[:, k] / pivot
        solved = part - column[:, :, None] * row[:, None, :]
        solved[:, :, k] = -column / pivot
        solved[:, k] = row
        solved[:, k, k] = 1 / pivot[:, 0]
        m[ok] = solved
    return estimable


def _solve_batch(n_coef: int):
    names = np.array(coefficient_names(n_coef), dtype=object)

    def run(batches):
        for pdf in batches:
            m = np.zeros((len(pdf), n_coef + 1, n_coef + 1))
            m[:, -1, -1] = pdf["yvy"]
            for i in range(n_coef):
                m[:, i, -1] = m[:, -1, i] = pdf[f"xvy{i}"]
                for j in range(i, n_coef):
                    m[:, i, j] = m[:, j, i] = pdf[f"xvx{i}_{j}"]
            used = np.arange(n_coef) < pdf["n_coef"].to_numpy()[:, None]
            estimable = solve_equations(m, used)
            df = pdf["n"].to_numpy() - estimable.sum(axis=1)
            fitted = estimable.any(axis=1) & (df > 0)
            sigma = np.where(fitted, np.sqrt(np.maximum(m[:, -1, -1], 0) / np.maximum(df, 1)), np.nan)
            variances = np.einsum("gii->gi", m)[:, :n_coef]
            gene, coef = np.nonzero(used)
            kept = estimable[gene, coef]
            yield pd.DataFrame({
                "trajectory": pdf["trajectory"].to_numpy()[gene], "gene": pdf["gene"].to_numpy()[gene], "coef": names[coef],
                "beta": np.where(kept, m[gene, coef, -1], np.nan),
                "stdev_unscaled": np.where(kept, np.sqrt(np.maximum(variances[gene, coef], 0)), np.nan),
                "df": df[gene].astype(np.int32), "sigma": sigma[gene]})
    return run


FIT_SCHEMA = "trajectory string, gene string, coef string, beta double, stdev_unscaled double, df int, sigma double"


def linear_fit(data: DataFrame, stages: DataFrame, rho=0.0) -> DataFrame:
    """GLS fit of y on the stage design per trajectory and gene, subjects as correlated blocks.

    ``data``: trajectory, gene, subject, stage_idx, y, w. Coefficients whose column is all zero
    among the gene's samples are null; df = samples - estimable coefficients; sigma is null when
    df = 0. Columns: trajectory, gene, coef, beta, stdev_unscaled, df, sigma.
    """
    n_coef = stages.agg(F.max("n_stages")).collect()[0][0]
    k = stages.select("trajectory", F.col("n_stages").alias("n_coef")).distinct()
    sums = block_sums(data, n_coef, rho).join(F.broadcast(k), "trajectory")
    return sums.mapInPandas(_solve_batch(n_coef), FIT_SCHEMA)


_DE_CTES = """{bulk},
lib AS (SELECT trajectory, subject, stage_idx, sum(value) AS lib_size FROM bulk GROUP BY 1, 2, 3 HAVING sum(value) > 0),
universe AS (SELECT DISTINCT trajectory, gene FROM bulk WHERE value > 0),
per_stage AS (SELECT trajectory, stage_idx, count(*) AS c FROM lib GROUP BY 1, 2),
mm AS (SELECT trajectory, CASE WHEN min(c) > 10 THEN 10 + 0.7 * (min(c) - 10) ELSE min(c) END AS m
       FROM per_stage GROUP BY 1),
cut AS (SELECT trajectory, 10 * 1e6 / median(lib_size) AS cutoff FROM lib GROUP BY 1),
cpm AS (SELECT b.trajectory, b.gene, sum(b.value) AS total,
               count(*) FILTER (WHERE b.value * 1e6 / l.lib_size >= c.cutoff) AS n_above
        FROM bulk b JOIN lib l USING (trajectory, subject, stage_idx) JOIN cut c USING (trajectory)
        GROUP BY 1, 2),
filtered AS (
  SELECT u.trajectory, u.gene, CAST(coalesce(c.total, 0) AS BIGINT) AS total, coalesce(c.n_above, 0) AS n_above,
         coalesce(c.total, 0) >= 15 - 1e-14 AND coalesce(c.n_above, 0) >= mm.m - 1e-14 AS kept
  FROM universe u LEFT JOIN cpm c USING (trajectory, gene) LEFT JOIN mm USING (trajectory))"""


def _de_ctes() -> str:
    from pseudotrail.operators.cohort import USABLE_BULK_CTES
    return _DE_CTES.format(bulk=USABLE_BULK_CTES)


FILTER_BY_EXPRESSION_SQL = f"WITH {_de_ctes()}\nSELECT * FROM filtered"

DROP_EMPTY_MARGINS_SQL = f"""WITH {_de_ctes()}
SELECT trajectory, 'sample' AS kind, subject, stage_idx, NULL AS gene, CAST(sum(value) AS BIGINT) AS total
FROM bulk GROUP BY 1, 3, 4 HAVING sum(value) > 0
UNION ALL
SELECT trajectory, 'gene' AS kind, NULL, NULL, gene, CAST(sum(value) AS BIGINT) FROM bulk GROUP BY 1, 5
HAVING sum(value) > 0"""


# ---------------------------------------------------------------------------------------------
# Precision weights, within-subject correlation, moderated t
# ---------------------------------------------------------------------------------------------


def fitted_values(data: DataFrame, fit: DataFrame) -> DataFrame:
    """mu = X beta per sample for the stage design: intercept plus the sample's own stage effect."""
    beta = fit.groupBy("trajectory", "gene").agg(F.map_from_entries(F.collect_list(
        F.struct("coef", F.coalesce("beta", F.lit(0.0))))).alias("_b"))
    own = F.when(F.col("stage_idx") > 1, F.coalesce(F.element_at("_b", F.concat(F.lit("stage_"), F.col("stage_idx")
                                                                                 .cast("string"))), F.lit(0.0))) \
        .otherwise(F.lit(0.0))
    return data.join(beta, ["trajectory", "gene"]).withColumn(
        "mu", F.coalesce(F.element_at("_b", F.lit("intercept")), F.lit(0.0)) + own).drop("_b")


def precision_weights(cpm: DataFrame, factors: DataFrame, stages: DataFrame, span: float = 0.5,
                      rho: DataFrame | None = None) -> DataFrame:
    """voom precision weights per gene and sample (Law et al. 2014).

    Fit each gene with unit weights; smooth sqrt(residual sd) on the mean log count
    (mean log-CPM + mean log2(effective library + 1) - log2(1e6)) by a local linear trend with
    ``span``; each weight is trend(fitted log count)^-4, the trend held flat beyond its ends.
    Three further passes keep outlying genes from bending the trend. ``rho`` (trajectory, rho)
    makes the fit block-correlated, as in the second pass of stage two.
    Columns: trajectory, gene, subject, stage_idx, y, count, weight.
    """
    data = cpm.select("trajectory", "gene", "subject", "stage_idx", "count", F.col("log_cpm").alias("y"),
                      F.lit(1.0).alias("w"))
    if rho is None:
        fit = linear_fit(data, stages, rho=0.0)
    else:
        fit = linear_fit(data.join(F.broadcast(rho), "trajectory"), stages, rho="rho")
    fit = cut_lineage(fit)
    sigma = fit.groupBy("trajectory", "gene").agg(F.first("sigma", ignorenulls=True).alias("sigma"))
    eff = factors.select(*SAMPLE, F.log2(F.col("lib_size") * F.col("norm_factor") + 1).alias("log_lib"))
    mean_lib = eff.groupBy("trajectory").agg(F.avg("log_lib").alias("mean_log_lib"))
    amean = data.groupBy("trajectory", "gene").agg(F.avg("y").alias("amean"))
    pts = cut_lineage(amean.join(sigma, ["trajectory", "gene"]).join(F.broadcast(mean_lib), "trajectory")
                      .where(F.col("sigma").isNotNull())
                      .select("trajectory", "gene", (F.col("amean") + F.col("mean_log_lib") - math.log2(1e6))
                              .alias("x"), F.sqrt("sigma").alias("y")))
    trends = cut_lineage(local_polynomial(pts, ["trajectory"], degree=1, span=span, passes=3))
    mu = fitted_values(data, fit).join(eff, SAMPLE).withColumn(
        "x", F.col("mu") + F.col("log_lib") - math.log2(1e6))
    located = interpolate(mu, ["trajectory"], "x", trends, out="trend")
    return located.select("trajectory", "gene", "subject", "stage_idx", "y", "count",
                          (1.0 / F.pow(F.greatest(F.col("trend"), F.lit(1e-8)), 4)).alias("weight"))


def block_products(data: DataFrame, n_coef: int) -> DataFrame:
    """Sums from which each gene's likelihood follows for any correlation.

    With v the weighted design columns and y: ``products`` holds sum v_i v_j for i <= j, then for each block size
    from 1 the sum over blocks of (sum v_i)(sum v_j); ``blocks`` the number of blocks of each size.
    """
    weight = F.sqrt("w")
    columns = [weight, *(F.when(F.col("stage_idx") == j, weight).otherwise(0.0) for j in range(2, n_coef + 1)), weight * F.col("y")]
    pairs = [(i, j) for i in range(n_coef + 1) for j in range(i, n_coef + 1)]
    blocks = (data.select("trajectory", "gene", "subject", *(column.alias(f"v{i}") for i, column in enumerate(columns)))
              .groupBy("trajectory", "gene", "subject").agg(
                  F.count("*").alias("m"), *(F.sum(f"v{i}").alias(f"s{i}") for i in range(n_coef + 1)),
                  *(F.sum(F.col(f"v{i}") * F.col(f"v{j}")).alias(f"q{i}_{j}") for i, j in pairs)))
    # A subject has one sample of each stage at most, so there are no more block sizes than stages.
    of_size = lambda value: [F.sum(F.when(F.col("m") == size, value).otherwise(0.0)) for size in range(1, n_coef + 1)]
    return blocks.groupBy("trajectory", "gene").agg(
        F.array(*(entry for i, j in pairs for entry in (F.sum(f"q{i}_{j}"), *of_size(F.col(f"s{i}") * F.col(f"s{j}"))))).alias("products"),
        F.array(*of_size(F.lit(1.0))).alias("blocks"))


def unpack_products(pdf: pd.DataFrame, n_coef: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whole cross products, those of block sums by block size, and the numbers of blocks."""
    upper = np.triu_indices(n_coef + 1)
    products = np.array(pdf["products"].tolist()).reshape(len(pdf), len(upper[0]), n_coef + 1)
    full = np.zeros((len(pdf), n_coef + 1, n_coef + 1, n_coef + 1))
    full[:, :, upper[0], upper[1]] = full[:, :, upper[1], upper[0]] = products.transpose(0, 2, 1)
    return full[:, 0], full[:, 1:], np.array(pdf["blocks"].tolist())


def restricted_misfit(total: np.ndarray, by_size: np.ndarray, blocks: np.ndarray, estimable: np.ndarray,
                      rho: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minus twice each gene's restricted log-likelihood at ``rho``, the variance profiled out.

    Also returns the residual sum of squares and the coefficients, 0 for those that can't be estimated.
    """
    sizes = np.arange(1, blocks.shape[1] + 1)
    both = estimable[:, :, None] & estimable[:, None, :]
    scale = np.where(blocks > 0, 1 + (sizes - 1) * rho[:, None], 1.0)
    m = (total - np.einsum("gs,gsij->gij", rho[:, None] / scale, by_size)) / (1 - rho)[:, None, None]
    design = np.where(both, m[:, :-1, :-1], 0) + np.eye(estimable.shape[1]) * ~estimable[:, :, None]
    with_y = np.where(estimable, m[:, :-1, -1], 0)
    beta = np.linalg.solve(design, with_y[:, :, None])[:, :, 0]
    rest = m[:, -1, -1] - (with_y * beta).sum(axis=1)
    spread = (blocks * ((sizes - 1) * np.log(1 - rho)[:, None] + np.log(scale))).sum(axis=1)
    free = (blocks * sizes).sum(axis=1) - estimable.sum(axis=1)
    return free * np.log(np.maximum(rest, 1e-300)) + spread + np.linalg.slogdet(design)[1], rest, beta


def restricted_correlation(total: np.ndarray, by_size: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """The within-block correlation that maximises each gene's restricted likelihood.

    ``total``: cross products of design and y (gene, column, column); ``by_size``: products of block sums for each
    block size; ``blocks``: their number. NaN where no block has two samples or no degree of freedom is left.
    """
    genes, sizes = np.arange(len(total)), np.arange(1, blocks.shape[1] + 1)
    estimable = solve_equations(total.copy(), np.ones((len(total), total.shape[1] - 1), bool))
    free = (blocks * sizes).sum(axis=1) - estimable.sum(axis=1)
    misfit = lambda rho: restricted_misfit(total, by_size, blocks, estimable, rho)[0]
    largest = np.where(blocks > 0, sizes, 1).max(axis=1)
    known = (largest > 1) & (free > 0) & (blocks.sum(axis=1) > 1)
    low, high = np.where(known, -0.99 / np.maximum(largest - 1, 1), -0.5), np.full(len(total), 0.99)
    for points in (41, *[9] * 8):       # ever narrower grids around the best point
        grid = np.linspace(low, high, points)
        best = np.argmin([misfit(rho) for rho in grid], axis=0)
        low, high = grid[np.maximum(best - 1, 0), genes], grid[np.minimum(best + 1, points - 1), genes]
    return np.where(known, grid[best, genes], np.nan)


def block_correlation(weighted: DataFrame, stages: DataFrame, trim: float = 0.15) -> DataFrame:
    """Within-subject correlation per gene and a consensus per trajectory.

    Per gene, the correlation between samples of a subject that maximises the restricted likelihood of the
    weighted stage model, which allows for the fitted stage effects; the consensus is tanh of the
    ``trim``-trimmed mean of atanh(rho) over genes, 0 when every subject has one sample.
    Columns: trajectory, gene, rho, consensus.
    """
    n_coef = stages.agg(F.max("n_stages")).first()[0]

    def search(batches):
        for pdf in batches:
            rho = restricted_correlation(*unpack_products(pdf, n_coef)) if len(pdf) else []
            yield pdf[["trajectory", "gene"]].assign(rho=rho)

    data = weighted.select("trajectory", "gene", "subject", "stage_idx", "y", F.col("weight").alias("w"))
    rho = cut_lineage(block_products(data, n_coef).mapInPandas(search, "trajectory string, gene string, rho double")
                      .withColumn("rho", F.nanvl("rho", F.lit(None))))
    z = rho.where(F.col("rho").isNotNull()).withColumn("z", F.atanh("rho"))
    bounds = z.groupBy("trajectory").agg(F.percentile_approx("z", [trim, 1 - trim], 10_000).alias("_q"))
    cons = (z.join(F.broadcast(bounds), "trajectory")
            .where((F.col("z") >= F.col("_q")[0]) & (F.col("z") <= F.col("_q")[1]))
            .groupBy("trajectory").agg(F.tanh(F.avg("z")).alias("consensus")))
    return rho.join(F.broadcast(cons), "trajectory", "left").select(
        "trajectory", "gene", "rho", F.coalesce("consensus", F.lit(0.0)).alias("consensus"))


def _prior(pdf: pd.DataFrame) -> pd.DataFrame:
    """Prior degrees of freedom and prior variance of each gene around a cubic trend on expression."""
    x = pdf["amean"].astype(float)
    x = ((x - x.mean()) / (x.std() or 1.0)).fillna(0.0).to_numpy()
    s2, d = pdf["sigma"].to_numpy(float) ** 2, pdf["d"].to_numpy(float)
    good = (s2 > 0) & (d > 0)
    n = int(good.sum())
    d0, s0 = variance_prior(s2, d, np.vander(x, 1 + (n >= 3) + (n >= 6) + (n >= 30)))
    return pdf[["trajectory", "gene"]].assign(d0=d0, s0_sq=s0, sum_d=float(d[good].sum()))


@F.pandas_udf(T.DoubleType())
def _two_sided_p(t: pd.Series, df: pd.Series) -> pd.Series:
    from pseudotrail.functions.stats import t_two_sided
    return pd.Series(t_two_sided(t.to_numpy(dtype=float), df.to_numpy(dtype=float)))


def moderated_t(fit: DataFrame, amean: DataFrame, proportion: float = 0.01) -> DataFrame:
    """Empirical Bayes moderated t-statistics (Smyth 2004) per gene and coefficient.

    The prior (d0, s0^2) is estimated per trajectory from the residual variances by matching the
    winsorised moments of log s^2 around a cubic trend on average expression, so s0^2 differs by gene;
    genes that vary far more than the others get a smaller d0. One task fits a trajectory: it gets one
    short row for each gene of the genome. s~^2 = (d0 s0^2 + d s^2)/(d0 + d), t = beta / (u s~), two-sided p on
    min(d + d0, sum of d) degrees of freedom. The log-odds use ``proportion`` of genes differing and a
    prior coefficient variance estimated from the genes with the largest |t|.
    Columns: trajectory, gene, coef, log_fc, ave_expr, t, p_value, log_odds, df_total.
    """
    genes = (fit.groupBy("trajectory", "gene")
             .agg(F.first("sigma", ignorenulls=True).alias("sigma"), F.first("df").alias("d"))
             .join(amean, ["trajectory", "gene"], "left"))
    prior = cut_lineage(genes.groupBy("trajectory").applyInPandas(
        _prior, "trajectory string, gene string, d0 double, s0_sq double, sum_d double"))
    j = (fit.where(F.col("beta").isNotNull()).join(prior, ["trajectory", "gene"])
         .join(amean, ["trajectory", "gene"], "left"))
    s2 = F.col("sigma") * F.col("sigma")
    finite = ~F.isnan("d0") & (F.col("d0") < F.lit(float("inf")))
    post = F.when(finite, (F.col("d0") * F.col("s0_sq") + F.col("df") * s2) / (F.col("d0") + F.col("df"))) \
        .otherwise(F.col("s0_sq"))
    df_total = F.when(finite, F.least(F.col("df") + F.col("d0"), F.col("sum_d"))).otherwise(F.col("sum_d"))
    j = j.withColumn("s2_post", post).withColumn("df_total", df_total.cast("double"))
    j = cut_lineage(j.withColumn("t", F.col("beta") / (F.col("stdev_unscaled") * F.sqrt("s2_post"))))
    top = Window.partitionBy("trajectory", "coef").orderBy(F.abs("t").desc())
    v0 = (j.withColumn("_r", F.row_number().over(top))
          .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("trajectory", "coef")))
          .where(F.col("_r") <= F.greatest(F.lit(1), F.ceil(F.col("_n") * proportion)))
          .groupBy("trajectory", "coef")
          .agg(F.avg(F.col("beta") * F.col("beta") - F.col("stdev_unscaled") * F.col("stdev_unscaled")
                     * F.col("s2_post")).alias("_v0raw")))
    v0 = v0.select("trajectory", "coef", F.least(F.greatest(F.col("_v0raw"), F.lit(0.01)), F.lit(16.0)).alias("v0"))
    j = j.join(F.broadcast(v0), ["trajectory", "coef"])
    u2 = F.col("stdev_unscaled") * F.col("stdev_unscaled")
    r = (u2 + F.col("v0")) / u2
    t2 = F.col("t") * F.col("t")
    dft = F.col("df_total")
    log_odds = (math.log(proportion / (1 - proportion)) - F.log(r) / 2
                + (dft + 1) / 2 * F.log((t2 + dft) / (t2 / r + dft)))
    return j.select("trajectory", "gene", "coef", F.col("beta").alias("log_fc"), F.col("amean").alias("ave_expr"),
                    "t", _two_sided_p(F.col("t"), F.col("df_total")).alias("p_value"), log_odds.alias("log_odds"),
                    "df_total")


def top_table(moderated: DataFrame, fold: float = 1.5, alpha: float = 0.1) -> DataFrame:
    """One row per gene and non-intercept coefficient, BH-adjusted per (trajectory, coef), with hits.

    ``hit`` marks abs(log_fc) > log2(fold) and adj_p < alpha.
    """
    rows = moderated.where(F.col("coef") != "intercept")
    adjusted = bh_adjust(rows, ["trajectory", "coef"])
    hit = (F.abs("log_fc") > math.log2(fold)) & (F.col("adj_p") < alpha)
    return adjusted.select("trajectory", "coef", "gene", "log_fc", "ave_expr", "t", "p_value", "adj_p", "log_odds",
                           F.coalesce(hit, F.lit(False)).alias("hit"))


def differential_expression(cpm: DataFrame, factors: DataFrame, stages: DataFrame) -> dict[str, DataFrame]:
    """Stage two: weights and correlation estimated twice, then the blocked weighted fit and tests."""
    first = cut_lineage(precision_weights(cpm, factors, stages))
    rho1 = block_correlation(first, stages).select("trajectory", F.col("consensus").alias("rho")).distinct()
    weights = cut_lineage(precision_weights(cpm, factors, stages, rho=cut_lineage(rho1)))
    corr2 = block_correlation(weights, stages)
    rho = corr2.select("trajectory", F.col("consensus").alias("rho")).distinct()
    data = weights.select("trajectory", "gene", "subject", "stage_idx", "y", "count", F.col("weight").alias("w"))
    fit = cut_lineage(linear_fit(data.join(F.broadcast(cut_lineage(rho)), "trajectory"), stages, rho="rho"))
    amean = data.groupBy("trajectory", "gene").agg(F.avg("y").alias("amean"))
    moderated = cut_lineage(moderated_t(fit, amean))
    table = top_table(moderated)
    return {"weights": weights, "correlation": corr2, "fit": fit, "moderated": moderated, "table": table,
            "hits": table.where("hit")}
