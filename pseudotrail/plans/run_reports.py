"""Report tables of earlier runs, from the gene curves that they published.

A run is one (run_id, trajectory); the operators see it as a trajectory of its own, named by both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pseudotrail.operators import cohort as co
from pseudotrail.operators import enrichment as en
from pseudotrail.operators import programs as pg
from pseudotrail.operators import smoothing as smo
from pseudotrail.plans.stages import output_dir, publish
from pseudotrail.session import cut_lineage
from pseudotrail.sources.tables import Cohort

#: Points of a published curve.
POINTS = 100


def run_genes(fitted: DataFrame) -> DataFrame:
    """One row per run and gene, with ``usable``: whether its curve has all its points and each is a finite number."""
    finite = F.forall("curve", lambda y: y.isNotNull() & ~F.isnan(y) & (F.abs(y) < float("inf")))
    return (fitted.dropDuplicates(["run_id", "trajectory", "gene"])
            .withColumn("trajectory", F.concat_ws(":", "run_id", "trajectory")).drop("run_id")
            .withColumn("usable", F.coalesce((F.size("curve") == POINTS) & finite, F.lit(False))))


def program_genes(genes: DataFrame, mi_min: float = 0.1, gcv_max: float = 0.98) -> DataFrame:
    """Genes with a usable curve that tells about pseudotime and fits well."""
    return genes.where(F.col("usable") & (F.col("mi") > mi_min) & ~F.isnan("mi") & (F.col("gcv") < gcv_max))


def run_programs(kept: DataFrame) -> DataFrame:
    """The program of each of ``kept``, by when its curve peaks, in display order."""
    peaks = kept.select("trajectory", "gene", ((F.array_position("curve", F.array_max("curve")) - 1) / (POINTS - 1)).alias("peak_x"))
    return cut_lineage(pg.order_programs(pg.tercile_clusters(peaks)))


def of_runs(table: DataFrame) -> DataFrame:
    """A result with its runs' own columns in front."""
    run = F.substring_index("trajectory", ":", 1).cast("long").alias("run_id")
    trajectory = F.expr("substring(trajectory, instr(trajectory, ':') + 1)").alias("trajectory")
    return table.select(run, trajectory, *(name for name in table.columns if name != "trajectory"))


def report_fitted_curves(spark: SparkSession, root: str) -> DataFrame:
    """Name each run's early, middle and late programs, test them against the gene sets and publish all tables.

    Returns the ordered term table.
    """
    c = Cohort(spark, root)
    genes = cut_lineage(run_genes(c.table("fitted_curves")))
    kept = program_genes(genes)
    programs = run_programs(kept)
    terms = cut_lineage(en.dedup_terms(en.significant_terms(en.enrich(programs, c.gene_sets, genes))))
    ordered = cut_lineage(en.order_terms(terms))
    curves = kept.select("trajectory", "gene", F.posexplode("curve").alias("grid_idx", "y")).withColumn("x", F.col("grid_idx") / (POINTS - 1))
    variable = genes.where("rank IS NOT NULL")
    segments = co.stage_segments(co.manifest_stages(c.table("fitted_curves")))
    published = {
        "programs": en.annotate_curves(programs, curves, en.gene_terms(ordered)),
        "best_fitted": smo.best_fitted_genes(genes, variable),
        "top_terms": en.top_terms(terms),
        "term_density": en.term_density(ordered, programs),
        "unusable": genes.where("NOT usable").drop("usable"),
    }
    out = output_dir(spark, "report_fitted_curves", root)
    for name, table in published.items():
        publish(of_runs(table), f"{out}/{name}", "run_id")
    publish(segments, f"{out}/segments")
    rows = terms.join(ordered.select("trajectory", "position", "category", "library", "term"),
                      ["trajectory", "category", "library", "term"])
    return of_runs(rows.select("trajectory", "position", *en.TERM_COLUMNS[1:]))


def cluster_fitted_curves(spark: SparkSession, root: str) -> DataFrame:
    """Three groups of each run's program genes by the shape of their curves."""
    genes = program_genes(run_genes(Cohort(spark, root).table("fitted_curves")))
    return of_runs(pg.shape_clusters(genes).drop("peak_x"))


def program_consensus(spark: SparkSession, root: str) -> DataFrame:
    """Which genes keep their program from run to run, and in how many trajectories a gene has the same one.

    A gene's category is its most frequent one, the earlier of equally frequent ones; it is null, like agreement and
    peak, where no run has the gene in a program.
    Columns: trajectory, gene, n_runs, n_program, category, agreement, peak_x, n_trajectories.
    """
    genes = cut_lineage(run_genes(Cohort(spark, root).table("fitted_curves")))
    programs = run_programs(program_genes(genes)).select("trajectory", "gene", "category", "peak_x")
    runs = of_runs(genes.select("trajectory", "gene").join(programs, ["trajectory", "gene"], "left"))
    counted = runs.groupBy("trajectory", "gene").agg(
        F.count("*").alias("n_runs"), F.count("category").alias("n_program"), F.median("peak_x").alias("peak_x"),
        *(F.count_if(F.col("category") == label).alias(label) for label in pg.LABELS))
    most = F.greatest(*pg.LABELS)
    category = F.when(F.col("n_program") > 0, F.coalesce(*(F.when(F.col(label) == most, F.lit(label)) for label in pg.LABELS)))
    same = F.count("category").over(Window.partitionBy("gene", "category"))
    return counted.withColumn("category", category).select(
        "trajectory", "gene", "n_runs", "n_program", "category",
        F.when(F.col("n_program") > 0, most / F.col("n_program")).alias("agreement"), "peak_x", same.alias("n_trajectories"))
