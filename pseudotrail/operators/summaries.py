"""Cohort overview tables: per subject and cell type, per subject library sizes.

All three are plain grouped aggregates over the joined cells and entries; the approximate ones
use mergeable sketches (HyperLogLog++ and a quantile summary), so a subject holding a large share
of all cells is combined map-side like any other instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pseudotrail.operators.cohort import cell_entries, distinct_cells

#: Relative standard deviation of the distinct-gene sketch; keeps estimates well inside 5%.
DISTINCT_GENES_RSD = 0.01
#: Accuracy of the percentile summary (relative rank error 1/accuracy).
QUANTILE_ACCURACY = 10_000


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    cond = [left[k].eqNullSafe(right[k]) for k in keys]
    others = [c for c in right.columns if c not in keys]
    return left.join(right, cond, how).select(*[left[k] for k in keys],
                                              *[left[c] for c in left.columns if c not in keys],
                                              *[right[c] for c in others])


def subject_cell_type_summary(cells: DataFrame, umi_counts: DataFrame) -> DataFrame:
    """Cells, stored entries above 0, total count and detected genes per subject and cell type.

    A null cell type is its own group. Columns: subject, cell_type, n_cells, n_entries,
    total_count, n_genes, mean_count_per_cell.
    """
    dc = distinct_cells(cells, ("cell_type",))
    n_cells = dc.groupBy("subject", "cell_type").agg(F.count(F.lit(1)).alias("n_cells"))
    joined = cell_entries(umi_counts).join(dc, ["subject", "cell_id"])
    per_gene = (joined.groupBy("subject", "cell_type", "gene")
                .agg(F.count(F.when(F.col("value") > 0, 1)).alias("pos"), F.sum("value").alias("tot")))
    per_group = (per_gene.groupBy("subject", "cell_type")
                 .agg(F.sum("pos").alias("n_entries"), F.sum("tot").alias("total_count"),
                      F.count(F.when(F.col("pos") > 0, 1)).alias("n_genes")))
    out = _null_safe_join(n_cells, per_group, ["subject", "cell_type"])
    total = F.coalesce("total_count", F.lit(0)).cast("long")
    return out.select("subject", "cell_type", "n_cells", F.coalesce("n_entries", F.lit(0)).cast("long").alias("n_entries"),
                      total.alias("total_count"), F.coalesce("n_genes", F.lit(0)).cast("long").alias("n_genes"),
                      (total / F.col("n_cells")).alias("mean_count_per_cell"))


SUBJECT_CELL_TYPE_SUMMARY_SQL = """
WITH dc AS (SELECT DISTINCT subject, cell_id, cell_type FROM cells),
e AS (SELECT DISTINCT subject, cell_id, gene, value FROM umi_counts),
j AS (SELECT dc.subject, dc.cell_type, e.gene, e.value FROM e JOIN dc USING (subject, cell_id)),
g AS (SELECT subject, cell_type, count(*) FILTER (WHERE value > 0) AS n_entries,
             CAST(coalesce(sum(value), 0) AS BIGINT) AS total_count,
             count(DISTINCT gene) FILTER (WHERE value > 0) AS n_genes FROM j GROUP BY 1, 2),
n AS (SELECT subject, cell_type, count(*) AS n_cells FROM dc GROUP BY 1, 2)
SELECT n.subject, n.cell_type, n.n_cells, coalesce(g.n_entries, 0) AS n_entries,
       coalesce(g.total_count, 0) AS total_count, coalesce(g.n_genes, 0) AS n_genes,
       coalesce(g.total_count, 0) / n.n_cells AS mean_count_per_cell
FROM n LEFT JOIN g ON n.subject = g.subject AND n.cell_type IS NOT DISTINCT FROM g.cell_type
"""


def library_size_quantiles(cells: DataFrame, umi_counts: DataFrame, probs=(0.1, 0.5, 0.9)) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of per-cell total counts per subject.

    Cells without entries have size 0. Columns: subject, n_cells, q10, q50, q90.
    """
    dc = distinct_cells(cells, ())
    sizes = cell_entries(umi_counts).groupBy("subject", "cell_id").agg(F.sum("value").alias("size"))
    per_cell = dc.join(sizes, ["subject", "cell_id"], "left").select(
        "subject", F.coalesce("size", F.lit(0)).cast("long").alias("size"))
    q = F.percentile_approx("size", list(probs), QUANTILE_ACCURACY)
    out = per_cell.groupBy("subject").agg(F.count(F.lit(1)).alias("n_cells"), q.alias("q"))
    names = [f"q{int(round(p * 100))}" for p in probs]
    return out.select("subject", "n_cells", *[F.col("q")[i].cast("long").alias(n) for i, n in enumerate(names)])


def genes_detected_approx(cells: DataFrame, umi_counts: DataFrame) -> DataFrame:
    """Approximate distinct genes with a count above 0 per subject and cell type; exact cell count."""
    dc = distinct_cells(cells, ("cell_type",))
    n_cells = dc.groupBy("subject", "cell_type").agg(F.count(F.lit(1)).alias("n_cells"))
    detected = (umi_counts.where(F.col("value") > 0).select("subject", "cell_id", "gene")
                .join(dc, ["subject", "cell_id"])
                .groupBy("subject", "cell_type")
                .agg(F.approx_count_distinct("gene", DISTINCT_GENES_RSD).alias("n_genes")))
    out = _null_safe_join(n_cells, detected, ["subject", "cell_type"])
    return out.select("subject", "cell_type", "n_cells", F.coalesce("n_genes", F.lit(0)).cast("long").alias("n_genes"))
