"""Smooth each gene's expression along pseudotime and score the fits.

The model is a penalised cubic B-spline (P-spline, Eilers and Marx 1996) of standardised
expression z on pseudotime t, fitted for every gene of a trajectory at once:

    coef = (B'B + lambda D'D)^-1 B'z

B'B depends only on the cells' t, so it is one small matrix per trajectory, inverted once. B'z is
a sum over cells that only needs the non-zero counts: per subject and gene,
sum_c B(t_c) z_c = (sum_{c: y>0} B(t_c) y_c - mu * sum_c B(t_c)) / sigma. Every step is therefore a
grouped aggregate over the sparse entries, and no gene ever gathers its cells in one task.
Scores (generalised cross-validation, Craven and Wahba 1979; mutual information) and summaries
follow from the same sums.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pseudotrail.functions.bspline import basis_columns, evaluate, second_difference
from pseudotrail.functions.joins import spread_join
from pseudotrail.operators.cohort import placed_entries
from pseudotrail.session import cut_lineage

N_SPLINES = 6
LAMBDA = 4.0
GRID_POINTS = 100
#: Variances below this fraction of the squared mean count as zero (a constant gene).
VAR_TOL = 1e-12


def _b(k: int) -> str:
    return f"_b{k}"


def with_basis(cells: DataFrame, t: str = "t", n_splines: int = N_SPLINES) -> DataFrame:
    """Add basis columns _b0.._b{n-1} evaluated at ``t``."""
    cols = basis_columns(F.col(t), n_splines)
    return cells.select("*", *[c.alias(_b(k)) for k, c in enumerate(cols)])


def _expression(cells: DataFrame, entries: DataFrame, universe: DataFrame) -> DataFrame:
    """Distinct non-zero entries of the given cells and the universe's genes with y = ln(1 + value)."""
    return placed_entries(entries, cells, universe).withColumn("y", F.log(F.lit(1.0) + F.col("value").cast("double")))


def _solve_penalised(n_splines: int, lam: float):
    pen = second_difference(n_splines)
    penalty = lam * pen.T @ pen

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for rec in pdf.itertuples(index=False):
            btb = np.asarray(rec.btb, dtype=float).reshape(n_splines, n_splines)
            inv = np.linalg.pinv(btb + penalty)
            edf = float(np.trace(inv @ btb))
            # RSS = z'z - b'(2M - M B'B M) b with b = B'z and M the inverse.
            quad = 2 * inv - inv @ btb @ inv
            out.append((rec.trajectory, int(rec.n), inv.ravel().tolist(), quad.ravel().tolist(), edf))
        return pd.DataFrame(out, columns=["trajectory", "n", "minv", "quad", "edf"])
    return solve


def penalised_system(cells_b: DataFrame, n_splines: int = N_SPLINES, lam: float = LAMBDA) -> DataFrame:
    """Per trajectory: n cells, M = (B'B + lambda D'D)^-1, Q = 2M - M B'B M (flat arrays), and edf.

    B'B is a sum over cells (map-side combined); the 6 x 6 inversion runs once per trajectory.
    """
    sums = [F.sum(F.col(_b(i)) * F.col(_b(j))).alias(f"_g{i}_{j}") for i in range(n_splines) for j in range(n_splines)]
    gram = cells_b.groupBy("trajectory").agg(F.count(F.lit(1)).alias("n"), *sums)
    flat = gram.select("trajectory", "n", F.array(*[F.col(f"_g{i}_{j}") for i in range(n_splines)
                                                    for j in range(n_splines)]).alias("btb"))
    schema = "trajectory string, n long, minv array<double>, quad array<double>, edf double"
    return flat.groupBy("trajectory").applyInPandas(_solve_penalised(n_splines, lam), schema)


def spline_sums(cells_t: DataFrame, entries: DataFrame, universe: DataFrame, n_splines: int = N_SPLINES,
                lam: float = LAMBDA) -> tuple[DataFrame, DataFrame]:
    """B'z and z'z per trajectory and gene, plus the per-trajectory penalised system.

    ``cells_t`` is (trajectory, subject, cell_id, t); z standardises y = ln(1 + count) per subject
    and gene over the subject's cells (population sd; 0 where constant).
    """
    cells_b = with_basis(cells_t.select("trajectory", "subject", "cell_id", "t"), "t", n_splines)
    system = penalised_system(cells_b, n_splines, lam)
    per_subject = cells_b.groupBy("trajectory", "subject").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(_b(k)).alias(f"_sb{k}") for k in range(n_splines)])
    expr = _expression(cells_b, entries, universe)
    per_gene = cut_lineage(expr.groupBy("trajectory", "subject", "gene").agg(
        F.sum("y").alias("_s1"), F.sum(F.col("y") * F.col("y")).alias("_s2"),
        *[F.sum(F.col(_b(k)) * F.col("y")).alias(f"_sby{k}") for k in range(n_splines)]), dealt=True)
    j = per_gene.join(per_subject, ["trajectory", "subject"])
    mu = F.col("_s1") / F.col("_n")
    var = F.col("_s2") / F.col("_n") - mu * mu
    sd = F.when(var > VAR_TOL * (1 + mu * mu), F.sqrt(var))
    contrib = j.select("trajectory", "gene", sd.alias("_sd"), mu.alias("_mu"), "_n",
                       *[f"_sby{k}" for k in range(n_splines)], *[f"_sb{k}" for k in range(n_splines)])
    parts = [F.sum(F.when(F.col("_sd").isNotNull(),
                          (F.col(f"_sby{k}") - F.col("_mu") * F.col(f"_sb{k}")) / F.col("_sd")).otherwise(0.0))
             .alias(f"_btz{k}") for k in range(n_splines)]
    zz = F.sum(F.when(F.col("_sd").isNotNull(), F.col("_n")).otherwise(0)).cast("double").alias("zz")
    sums = contrib.groupBy("trajectory", "gene").agg(*parts, zz)
    full = universe.select("trajectory", "gene").join(sums, ["trajectory", "gene"], "left")
    btz = F.array(*[F.coalesce(F.col(f"_btz{k}"), F.lit(0.0)) for k in range(n_splines)])
    return full.select("trajectory", "gene", btz.alias("btz"), F.coalesce("zz", F.lit(0.0)).alias("zz")), system


def _matvec(mat: str, vec, n: int):
    """Row-major n x n array column times a length-n array column, unrolled."""
    vec = F.col(vec) if isinstance(vec, str) else vec
    rows = []
    for i in range(n):
        acc = F.lit(0.0)
        for k in range(n):
            acc = acc + F.element_at(mat, i * n + k + 1) * F.element_at(vec, k + 1)
        rows.append(acc)
    return F.array(*rows)


def fit_genes(sums: DataFrame, system: DataFrame, n_splines: int = N_SPLINES) -> DataFrame:
    """Coefficients, GCV and edf per trajectory and gene from :func:`spline_sums`.

    coef = M B'z; RSS = z'z - 2 coef'B'z + coef'B'B coef = z'z - (B'z)' Q (B'z), so both are flat
    sums of products of two small arrays. gcv = (RSS / z'z) (n / (n - edf))^2, null when z'z = 0.
    Columns: trajectory, gene, coef (array), gcv, edf, zz.
    """
    j = sums.join(F.broadcast(system), "trajectory")
    quad = F.lit(0.0)
    for i in range(n_splines):
        for k in range(n_splines):
            quad = quad + F.element_at("btz", i + 1) * F.element_at("quad", i * n_splines + k + 1) * F.element_at("btz", k + 1)
    rss = F.col("zz") - quad
    gcv = F.when(F.col("zz") > 0, (rss / F.col("zz")) * F.pow(F.col("n") / (F.col("n") - F.col("edf")), 2))
    return j.select("trajectory", "gene", _matvec("minv", "btz", n_splines).alias("coef"), gcv.alias("gcv"), "edf", "zz")


def spline_coefficients(fits: DataFrame) -> DataFrame:
    """One row per trajectory, gene and basis_idx (from 1)."""
    return fits.select("trajectory", "gene", F.posexplode("coef").alias("pos", "coef")).select(
        "trajectory", "gene", (F.col("pos") + 1).cast("int").alias("basis_idx"), "coef")


def gene_curves(fits: DataFrame, points: int = GRID_POINTS, n_splines: int = N_SPLINES) -> DataFrame:
    """Each fit evaluated on an even grid x = i/(points - 1): one row per gene and grid point."""
    grid = fits.select("trajectory", "gene", "coef",
                       F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("grid_idx"))
    grid = grid.withColumn("x", F.col("grid_idx") / F.lit(float(points - 1)))
    basis = basis_columns(F.col("x"), n_splines)
    y = F.lit(0.0)
    for k, b in enumerate(basis):
        y = y + b * F.element_at("coef", k + 1)
    return grid.select("trajectory", "gene", F.col("grid_idx").cast("int"), "x", y.alias("y"))


def curve_summary(cells_t: DataFrame, entries: DataFrame, universe: DataFrame, bins: int = 20) -> DataFrame:
    """Cells, mean and population sd of y = ln(1 + count) per gene, subject and pseudotime bin.

    bin = min(floor(bins * t), bins - 1). Every universe gene gets a row for every (subject, bin)
    holding cells; absent entries count as 0. The (subject, bin) list is the broadcast side of
    that expansion, after a size check.
    """
    b = F.least(F.floor(F.col("t") * bins), F.lit(bins - 1)).cast("int")
    cells = cells_t.select("trajectory", "subject", "cell_id", b.alias("bin"))
    sizes = cells.groupBy("trajectory", "subject", "bin").agg(F.count(F.lit(1)).alias("n"))
    expr = _expression(cells, entries, universe)
    sums = cut_lineage(expr.groupBy("trajectory", "gene", "subject", "bin").agg(
        F.sum("y").alias("_s1"), F.sum(F.col("y") * F.col("y")).alias("_s2")), dealt=True)
    dense = spread_join(universe.select("trajectory", "gene"), sizes, "trajectory")
    out = dense.join(sums, ["trajectory", "gene", "subject", "bin"], "left")
    mean = F.coalesce("_s1", F.lit(0.0)) / F.col("n")
    var = F.greatest(F.coalesce("_s2", F.lit(0.0)) / F.col("n") - mean * mean, F.lit(0.0))
    return out.select("trajectory", "gene", "subject", "bin", F.col("n").cast("long"), mean.alias("mean"),
                      F.sqrt(var).alias("sd"))


def mutual_information(cells_t: DataFrame, entries: DataFrame, universe: DataFrame, bins: int = 10) -> DataFrame:
    """Mutual information (bits) between binned pseudotime and binned expression, per gene.

    Time bin a = min(floor(bins t), bins - 1); expression bin b = min(floor(bins (y - lo)/(hi - lo)),
    bins - 1) with lo, hi the gene's range over the trajectory's cells; 0 when hi = lo. Cells without
    an entry have y = 0 and fall in the lowest bin; they are counted, not materialised.
    """
    a = F.least(F.floor(F.col("t") * bins), F.lit(bins - 1)).cast("int")
    cells = cells_t.select("trajectory", "subject", "cell_id", a.alias("a"))
    n_a = cells.groupBy("trajectory", "a").agg(F.count(F.lit(1)).alias("n_a"))
    n = cells.groupBy("trajectory").agg(F.count(F.lit(1)).alias("n"))
    # Equal counts fall in the same bin, so the cells are counted by count first.
    expr = cut_lineage(_expression(cells, entries, universe).groupBy("trajectory", "gene", "a", "y").agg(F.count("*").alias("_c")),
                       dealt=True)
    rng = (expr.groupBy("trajectory", "gene").agg(F.min("y").alias("_min"), F.max("y").alias("hi"), F.sum("_c").alias("_k"))
           .join(F.broadcast(n), "trajectory")
           .select("trajectory", "gene", "n", "hi",
                   F.when(F.col("_k") < F.col("n"), F.lit(0.0)).otherwise(F.col("_min")).alias("lo")))
    width = F.col("hi") - F.col("lo")
    bcol = F.least(F.floor(F.lit(float(bins)) * (F.col("y") - F.col("lo")) / width), F.lit(bins - 1)).cast("int")
    pos = (expr.join(rng.where(width > 0), ["trajectory", "gene"])
           .groupBy("trajectory", "gene", "a", bcol.alias("b")).agg(F.sum("_c").alias("c")))
    per_a = pos.groupBy("trajectory", "gene", "a").agg(F.sum("c").alias("_pa"))
    # Cells without an entry of the gene go to the lowest bin of their time bin.
    genes_a = spread_join(rng.where(width > 0).select("trajectory", "gene"), n_a, "trajectory")
    zeros = (genes_a.join(per_a, ["trajectory", "gene", "a"], "left")
             .select("trajectory", "gene", "a", F.lit(0).alias("b"),
                     (F.col("n_a") - F.coalesce("_pa", F.lit(0))).alias("c"))
             .where(F.col("c") > 0))
    joint = pos.unionByName(zeros).groupBy("trajectory", "gene", "a", "b").agg(F.sum("c").alias("c"))
    joint = (joint.join(F.broadcast(n_a), ["trajectory", "a"]).join(F.broadcast(n), "trajectory")
             .withColumn("_nb", F.sum("c").over(Window.partitionBy("trajectory", "gene", "b"))))
    p = F.col("c") / F.col("n")
    term = p * F.log2(p / ((F.col("n_a") / F.col("n")) * (F.col("_nb") / F.col("n"))))
    mi = joint.groupBy("trajectory", "gene").agg(F.sum(term).alias("mi"))
    return (universe.select("trajectory", "gene").join(mi, ["trajectory", "gene"], "left")
            .select("trajectory", "gene", F.coalesce("mi", F.lit(0.0)).alias("mi")))


def dynamic_genes(gcv: DataFrame, mi: DataFrame, mi_min: float = 0.5, gcv_max: float = 0.98) -> DataFrame:
    """Genes with mi > ``mi_min`` and gcv < ``gcv_max`` (strict; null gcv fails)."""
    return (gcv.select("trajectory", "gene", "gcv").join(mi, ["trajectory", "gene"])
            .where((F.col("mi") > mi_min) & (F.col("gcv") < gcv_max)))


def best_fitted_genes(gcv: DataFrame, variable: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` lowest-GCV variable genes per trajectory (null last, ties by gene); the limit
    applies after the join. Columns: trajectory, gene, gcv, rank, batches, position."""
    j = gcv.select("trajectory", "gene", "gcv").join(variable.select("trajectory", "gene", "rank", "batches"),
                                                     ["trajectory", "gene"])
    order = Window.partitionBy("trajectory").orderBy(F.col("gcv").asc_nulls_last(), "gene")
    return (j.withColumn("position", F.row_number().over(order).cast("int")).where(F.col("position") <= k)
            .select("trajectory", "gene", "gcv", "rank", "batches", "position"))


def dense_reference_fit(t: np.ndarray, subjects: np.ndarray, y: np.ndarray, n_splines: int = N_SPLINES,
                        lam: float = LAMBDA) -> tuple[np.ndarray, float, float]:
    """Dense NumPy version of one gene's fit (coef, gcv, edf), for checking the Spark result."""
    z = np.zeros_like(y, dtype=float)
    for s in np.unique(subjects):
        m = subjects == s
        sd = y[m].std()
        if sd > 0 and y[m].var() > VAR_TOL * (1 + y[m].mean() ** 2):
            z[m] = (y[m] - y[m].mean()) / sd
    B = evaluate(t, n_splines)
    D = second_difference(n_splines)
    btb = B.T @ B
    inv = np.linalg.pinv(btb + lam * D.T @ D)
    coef = inv @ B.T @ z
    edf = float(np.trace(inv @ btb))
    zz = float(z @ z)
    rss = float(((z - B @ coef) ** 2).sum())
    n = len(t)
    gcv = (rss / zz) * (n / (n - edf)) ** 2 if zz > 0 else float("nan")
    return coef, gcv, edf


_SMOOTH_CTES = """,
{usable},
t AS (SELECT trajectory, subject, cell_id, least(greatest(score, 0), 1) AS t FROM sampled),
universe AS (
  SELECT DISTINCT tc.trajectory, e.gene
  FROM (SELECT DISTINCT subject, cell_id, gene, value FROM umi_counts) e
  JOIN usable g ON e.gene = g.gene JOIN tcells tc ON e.subject = tc.subject AND e.cell_id = tc.cell_id
  WHERE e.value > 0),
ent AS (SELECT DISTINCT u.subject, u.cell_id, u.gene, u.value FROM umi_counts u JOIN usable g ON u.gene = g.gene
        WHERE u.value > 0),
dense AS (
  SELECT t.trajectory, t.subject, t.cell_id, t.t, un.gene, ln(1 + coalesce(e.value, 0)) AS y
  FROM t JOIN universe un USING (trajectory)
  LEFT JOIN ent e ON e.subject = t.subject AND e.cell_id = t.cell_id AND e.gene = un.gene)"""


def smoothing_ctes(n: int = 1500) -> str:
    """SQL common table expressions ending in ``dense``: every sampled cell x universe gene with y."""
    from pseudotrail.operators.alignment import sampled_ctes
    from pseudotrail.operators.cohort import USABLE_CTES
    return sampled_ctes(n) + _SMOOTH_CTES.format(usable=USABLE_CTES.strip())


CURVE_SUMMARY_SQL = f"""WITH {smoothing_ctes()}
SELECT trajectory, gene, subject, CAST(least(floor(20 * t), 19) AS INTEGER) AS bin, count(*) AS n,
       avg(y) AS mean, stddev_pop(y) AS sd
FROM dense GROUP BY 1, 2, 3, 4"""

MUTUAL_INFORMATION_SQL = f"""WITH {smoothing_ctes()},
rng AS (SELECT trajectory, gene, min(y) AS lo, max(y) AS hi, count(*) AS n FROM dense GROUP BY 1, 2),
b AS (SELECT d.trajectory, d.gene, least(floor(10 * d.t), 9) AS a,
             least(floor(10 * (d.y - r.lo) / (r.hi - r.lo)), 9) AS b, r.n
      FROM dense d JOIN rng r USING (trajectory, gene) WHERE r.hi > r.lo),
j AS (SELECT trajectory, gene, a, b, count(*) AS c, any_value(n) AS n FROM b GROUP BY 1, 2, 3, 4),
m AS (SELECT *, sum(c) OVER (PARTITION BY trajectory, gene, a) AS ca,
             sum(c) OVER (PARTITION BY trajectory, gene, b) AS cb FROM j),
mi AS (SELECT trajectory, gene, sum(c / n * log2((c / n) / ((ca / n) * (cb / n)))) AS mi FROM m GROUP BY 1, 2)
SELECT r.trajectory, r.gene, coalesce(mi.mi, 0.0) AS mi FROM rng r LEFT JOIN mi USING (trajectory, gene)"""
