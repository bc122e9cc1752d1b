"""The four pipeline stages and the whole run, for every trajectory of the manifest at once.

Each stage is a function of DataFrames and parameters; the ``*_job`` wrappers read a cohort folder
and publish their tables below a folder given by the caller. Each run publishes a new version of a
table and readers take the latest complete one, so a rerun also replaces what it leaves empty.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pseudotrail.operators import cohort as co
from pseudotrail.plans import derived as d
from pseudotrail.session import work_dir
from pseudotrail.sources.tables import Cohort

VERSIONS = "version string, published_at long, kind string"


def publish(df: DataFrame, path: str, partition: str = "trajectory") -> None:
    """Write ``df`` as a new version of the table at ``path``, partitioned by ``partition``.

    The version is listed with its schema once its files are complete. Earlier versions stay, so running readers can
    finish; the owner of the folder decides when to delete them.
    """
    version = uuid.uuid4().hex
    df.write.partitionBy(partition).parquet(f"{path}/{version}")
    (df.sparkSession.createDataFrame([(version, time.time_ns(), df.schema.json())], VERSIONS).coalesce(1)
     .write.mode("append").parquet(f"{path}/versions"))


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The latest version written by :func:`publish`, also when it has no rows and so no data files."""
    latest = spark.read.schema(VERSIONS).parquet(f"{path}/versions").orderBy(F.desc("published_at")).first()
    schema = T.StructType.fromJson(json.loads(latest.kind))
    return spark.read.schema(schema).parquet(f"{path}/{latest.version}").select(*schema.names)


def output_dir(spark: SparkSession, job: str, root: str) -> str:
    """A stable folder per job and cohort below the shared root, so reruns overwrite in place."""
    return work_dir(spark, job, run_id=hashlib.sha1(root.encode()).hexdigest()[:16])


def prepare(c: Cohort, n_top: int = 5000) -> dict[str, DataFrame]:
    """Stage one: scored cells, usable-gene pseudobulk with covariates, and variable genes."""
    return {
        "scored": d.scored(c),
        "pseudobulk": co.annotate_pseudobulk(d.bulk(c), d.covariates(c)),
        "hvg": d.variable_genes(c, n_top),
        "bulk": d.bulk(c),
    }


def prepare_trajectory(spark: SparkSession, root: str, out: str | None = None, n_top: int = 5000) -> DataFrame:
    """Run stage one for every manifest trajectory and publish its three tables.

    Returns the published usable-gene pseudobulk (one row per trajectory, subject, stage and gene),
    read back from storage.
    """
    c = Cohort(spark, root)
    out = out or output_dir(spark, "prepare_trajectory", root)
    tables = prepare(c, n_top=n_top)
    publish(tables["scored"], f"{out}/scored")
    publish(tables["pseudobulk"], f"{out}/pseudobulk")
    publish(tables["hvg"], f"{out}/hvg")
    publish(tables["bulk"], f"{out}/bulk")
    return read_published(spark, f"{out}/bulk").select(
        "trajectory", "subject", "stage_idx", "cell_type", "gene", "value")


# ---------------------------------------------------------------------------------------------
# Stage two: differential expression
# ---------------------------------------------------------------------------------------------


def differential_expression_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stage two for every trajectory: publish the full table and the hits, return the table."""
    c = Cohort(spark, root)
    out = out or output_dir(spark, "differential_expression", root)
    tables = d.expression_tests(c)
    publish(tables["table"], f"{out}/table")
    publish(tables["hits"], f"{out}/hits")
    return read_published(spark, f"{out}/table")


# ---------------------------------------------------------------------------------------------
# Stage three: align and smooth
# ---------------------------------------------------------------------------------------------


def smoothing_panel(c: Cohort, gene_source: str = "all", n_top: int = 5000, markers=(), variable: DataFrame | None = None,
                    hits: DataFrame | None = None) -> DataFrame:
    """The genes to smooth per trajectory: all genes, stage one's variable genes, stage two's hits or listed genes.

    ``variable`` and ``hits``: tables that those stages have published; worked out anew when not given.
    """
    from pseudotrail.sources import gene_lists as gl
    if gene_source == "all":
        return d.universe(c).select("trajectory", "gene")
    if gene_source == "hvg":
        return (variable or d.variable_genes(c, n_top)).select("trajectory", "gene")
    if gene_source == "de":
        return (hits or d.expression_tests(c)["hits"]).select("trajectory", "gene").distinct()
    if gene_source == "list":
        measured = d.bulk_all(c).select("trajectory", "gene").distinct()
        return gl.gene_panel(c.trajectories, gl.gene_list_genes(c.list_lines), measured, markers)
    raise ValueError(f"unknown gene source: {gene_source}")


def align_and_smooth(c: Cohort, panel: DataFrame, n: int = 1500, length: int = 100, usable: bool = True) -> dict[str, DataFrame]:
    """Stage three: downsample, align subjects, then smooth the panel genes on aligned pseudotime.

    ``usable``: all panel genes are usable ones, whose counts other stages have stored. Otherwise counts are read anew.
    """
    from pseudotrail.operators import smoothing as smo
    from pseudotrail.session import cut_lineage
    cells_t = d.aligned_time(c, n, length)
    genes = cut_lineage(panel.select("trajectory", "gene").distinct())
    entries = d.usable_counts(c) if usable else d.packed(c, genes)
    sums, system = smo.spline_sums(cells_t, entries, genes)
    fits = cut_lineage(smo.fit_genes(sums, system))
    return {
        "aligned": d.aligned(c, n, length),
        "template": d.template(c, n, length),
        "curves": smo.gene_curves(fits),
        "summary": smo.curve_summary(cells_t, entries, genes),
        "scores": fits.select("trajectory", "gene", "gcv", "edf").join(
            smo.mutual_information(cells_t, entries, genes), ["trajectory", "gene"]),
    }


def align_and_smooth_job(spark: SparkSession, root: str, gene_source: str = "all", out: str | None = None) -> DataFrame:
    """Stage three for every trajectory; publishes aligned cells, curves, summaries and scores."""
    c = Cohort(spark, root)
    out = out or output_dir(spark, "align_and_smooth", root)
    tables = align_and_smooth(c, smoothing_panel(c, gene_source), usable=gene_source != "list")
    for name in ("aligned", "template", "curves", "summary", "scores"):
        publish(tables[name], f"{out}/{name}")
    return read_published(spark, f"{out}/scores")


# ---------------------------------------------------------------------------------------------
# Stage four: report tables
# ---------------------------------------------------------------------------------------------


def report(c: Cohort, curves: DataFrame, scores: DataFrame, variable: DataFrame, mi_min: float = 0.5, gcv_max: float = 0.98,
           k: int = 3) -> dict[str, DataFrame]:
    """Stage four: cluster dynamic genes' curves, name programs, test them and build the tables."""
    from pseudotrail.operators import enrichment as en
    from pseudotrail.operators import programs as pg
    from pseudotrail.operators import smoothing as smo
    from pseudotrail.session import cut_lineage
    dynamic = scores.where((F.col("mi") > mi_min) & (F.col("gcv") < gcv_max)).select("trajectory", "gene")
    kept_curves = cut_lineage(curves.join(dynamic, ["trajectory", "gene"], "left_semi"))
    clusters = pg.shape_clusters(pg.gathered(kept_curves), k=k)
    programs = cut_lineage(pg.order_programs(clusters))
    enrichment = cut_lineage(en.enrich(programs, c.gene_sets, d.universe(c)))
    ordered = cut_lineage(en.order_terms(en.dedup_terms(en.significant_terms(enrichment))))
    terms = en.gene_terms(ordered)
    return {
        "programs": programs,
        "enrichment": enrichment,
        "terms": ordered,
        "top_terms": en.top_terms(en.dedup_terms(en.significant_terms(enrichment))),
        "annotated_curves": en.annotate_curves(programs, kept_curves, terms),
        "term_density": en.term_density(ordered, programs),
        "best_fitted": smo.best_fitted_genes(scores, variable),
        "segments": co.stage_segments(d.stages(c)),
    }


def report_tables_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stage four on stage three's outputs; returns the ordered programs."""
    c = Cohort(spark, root)
    out = out or output_dir(spark, "report_tables", root)
    smooth = align_and_smooth(c, smoothing_panel(c))
    tables = report(c, smooth["curves"], smooth["scores"], d.variable_genes(c))
    for name, df in tables.items():
        publish(df, f"{out}/{name}")
    return read_published(spark, f"{out}/programs")


# ---------------------------------------------------------------------------------------------
# The whole run
# ---------------------------------------------------------------------------------------------


def run_all(spark: SparkSession, root: str, gene_source: str = "all", out: str | None = None,
            n_top: int = 5000) -> DataFrame:
    """All four stages for every manifest trajectory in one job.

    Every table is published below ``out``, and later stages read what earlier ones published; the
    result lists each published table's row count per trajectory.
    """
    c = Cohort(spark, root)
    out = out or output_dir(spark, "run_all_trajectories", root)
    published = {}

    def store(stage: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        stored = {}
        for name, df in tables.items():
            publish(df, f"{out}/{stage}/{name}")
            stored[name] = published[f"{stage}/{name}"] = read_published(spark, f"{out}/{stage}/{name}")
        return stored

    first = prepare(c, n_top=n_top)
    prepared = store("prepare", {name: first[name] for name in ("scored", "pseudobulk", "hvg")})
    tests = d.expression_tests(c)
    tested = store("test", {name: tests[name] for name in ("table", "hits")})
    panel = smoothing_panel(c, gene_source, variable=prepared["hvg"], hits=tested["hits"])
    smooth = store("smooth", align_and_smooth(c, panel, usable=gene_source != "list"))
    store("report", report(c, smooth["curves"], smooth["scores"], prepared["hvg"]))
    counts = [df.groupBy("trajectory").count().select("trajectory", F.lit(name).alias("table"), F.col("count").alias("rows"))
              for name, df in published.items()]
    result = counts[0]
    for df in counts[1:]:
        result = result.unionByName(df)
    return result


def gene_report(spark: SparkSession, root: str, out: str | None = None, n_top: int = 300) -> DataFrame:
    """Per variable or changing gene: how much it changes, at which stage it peaks and how well its curve fits.

    Stages one and two publish variable genes and stage contrasts; stage three takes its panel from those tables
    and publishes aligned cells, curves and scores; the report is put together from what was published.
    """
    from pseudotrail.operators import contrasts as ct
    from pseudotrail.operators import smoothing as smo
    from pseudotrail.operators import variable_genes as vg
    from pseudotrail.session import cut_lineage
    c = Cohort(spark, root)
    out = out or output_dir(spark, "gene_report", root)
    key = ["trajectory", "gene"]

    def store(name: str, table: DataFrame) -> DataFrame:
        publish(table, f"{out}/{name}")
        return read_published(spark, f"{out}/{name}")

    variable = store("variable_genes", vg.recurrent_genes(vg.merge_ranks(vg.variance_ranks(d.gene_sums(c), d.tcells(c)), n_top)))
    contrasts = ct.pooled_stage_contrasts(d.bulk(c), d.universe(c), d.stages(c))
    tests = store("tests", cut_lineage(ct.bh_adjust(contrasts, ["trajectory", "coef"])))
    hits = store("hits", ct.significant_genes(tests))

    panel = cut_lineage(variable.select(*key).union(hits.select(*key)).distinct())
    aligned = store("aligned", d.aligned(c))
    cells_t = aligned.select("trajectory", "subject", "cell_id", F.col("pseudotime").alias("t"))
    entries = d.usable_counts(c)
    fits = cut_lineage(smo.fit_genes(*smo.spline_sums(cells_t, entries, panel)))
    scores = store("scores", fits.select(*key, "gcv", "edf"))
    curves = store("curves", smo.gene_curves(fits))

    stage = F.substring_index("coef", "_", -1).cast("int")
    largest = tests.where("log_fc IS NOT NULL").groupBy(*key).agg(
        F.min_by(F.struct("coef", "log_fc", "adj_p"), F.struct(-F.abs("log_fc"), stage)).alias("test"))
    peaks = curves.groupBy(*key).agg(F.min_by(F.struct("grid_idx", "x"), F.struct(-F.col("y"), "grid_idx")).alias("peak"))
    fitted = scores.where("gcv IS NOT NULL").join(peaks, key).select(*key, "gcv", "peak.grid_idx", F.col("peak.x").alias("peak_x"))
    segments = co.stage_segments(d.stages(c)).select("trajectory", "grid_idx", F.col("cell_type").alias("peak_stage"))
    fitted = fitted.join(F.broadcast(segments), ["trajectory", "grid_idx"])
    return (panel.join(variable, key, "left").join(largest, key, "left").join(fitted, key, "left")
            .select(*key, "rank", "batches", "test.coef", "test.log_fc", "test.adj_p", "gcv", "peak_x", "peak_stage"))
