"""One job per published table: each takes a session and a cohort folder and returns a DataFrame.

These are the entry points a scheduler (or a notebook) calls. They read the cohort tables with
declared schemas, run the operators and return the lazy result; writing it is the caller's choice,
except for the jobs whose purpose is to write (ingest, merge, export, streaming, stage one).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pseudotrail.operators import adjusted as ad
from pseudotrail.operators import cohort as co
from pseudotrail.operators import alignment as al
from pseudotrail.operators import cell_levels as cl
from pseudotrail.operators import contrasts as ct
from pseudotrail.operators import diffexpr as dx
from pseudotrail.operators import enrichment as en
from pseudotrail.operators import programs as pg
from pseudotrail.operators import smoothing as smo
from pseudotrail.operators import subjects as sj
from pseudotrail.operators import summaries as sm
from pseudotrail.operators import variable_genes as vg
from pseudotrail.operators import variance_parts as vp
from pseudotrail.plans import derived as d
from pseudotrail.session import cut_lineage, work_dir
from pseudotrail.sources import gene_lists as gl
from pseudotrail.sources import ingest as ig
from pseudotrail.sources import wide_matrix as wm
from pseudotrail.streaming import daily_loads as dl
from pseudotrail.streaming import pseudobulk_stream as ps
from pseudotrail.sources.sheets import read_sheet, write_sheet
from pseudotrail.sources.subject_store import read_by_subject, write_by_subject
from pseudotrail.sources.tables import SCHEMAS, UMI_COUNTS, Cohort

# ---------------------------------------------------------------------------------------------
# Manifest, genes and placement
# ---------------------------------------------------------------------------------------------


def manifest_stages(spark: SparkSession, root: str) -> DataFrame:
    """The manifest's trajectories split into numbered stages."""
    return co.manifest_stages(Cohort(spark, root).trajectories)


def protein_coding_genes(spark: SparkSession, root: str) -> DataFrame:
    """Annotated protein-coding genes."""
    return co.protein_coding_genes(Cohort(spark, root).gene_annotation)


def usable_genes(spark: SparkSession, root: str) -> DataFrame:
    """Protein-coding genes outside the excluded name families."""
    return d.usable(Cohort(spark, root))


def trajectory_cells(spark: SparkSession, root: str) -> DataFrame:
    """Every cell in each trajectory that lists its type, with its stage."""
    return d.tcells(Cohort(spark, root))


def restrict_genes(spark: SparkSession, root: str) -> DataFrame:
    """Count entries of usable genes only."""
    c = Cohort(spark, root)
    return co.restrict_genes(c.umi_counts, d.usable(c))


def stage_segments(spark: SparkSession, root: str) -> DataFrame:
    """Stage label of every point of the 100-point pseudotime grid."""
    return co.stage_segments(d.stages(Cohort(spark, root)))


def label_fates(spark: SparkSession, root: str) -> DataFrame:
    """Fate probabilities named by their subject's states."""
    c = Cohort(spark, root)
    return co.label_fates(c.cells, c.fate_states)


def transition_score(spark: SparkSession, root: str) -> DataFrame:
    """Each trajectory cell's probability of reaching the trajectory's last stage."""
    return d.scored(Cohort(spark, root))


# ---------------------------------------------------------------------------------------------
# Pseudobulk and covariates
# ---------------------------------------------------------------------------------------------


def pseudobulk(spark: SparkSession, root: str) -> DataFrame:
    """Summed counts of all genes per trajectory, subject, stage and gene."""
    return d.bulk_all(Cohort(spark, root)).drop("cell_type")


def library_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Usable-gene total and detected genes per trajectory sample."""
    return d.lib_sizes(Cohort(spark, root))


def gene_universe(spark: SparkSession, root: str) -> DataFrame:
    """Genes present in each trajectory's usable-gene pseudobulk."""
    return d.universe(Cohort(spark, root))


def clinical_patients(spark: SparkSession, root: str) -> DataFrame:
    """The clinical sheet reduced to one row per patient."""
    return d.patients(Cohort(spark, root))


def cell_covariates(spark: SparkSession, root: str) -> DataFrame:
    """Each cell's own fields and its subject's clinical fields."""
    c = Cohort(spark, root)
    return co.cell_covariates(c.cells, d.patients(c))


def sample_covariates(spark: SparkSession, root: str) -> DataFrame:
    """Distinct covariate combinations per trajectory sample."""
    return d.covariates(Cohort(spark, root))


def annotate_pseudobulk(spark: SparkSession, root: str) -> DataFrame:
    """Summed counts with their sample's covariates."""
    c = Cohort(spark, root)
    return co.annotate_pseudobulk(d.bulk_all(c), d.covariates(c))


def encode_covariates(spark: SparkSession, root: str) -> DataFrame:
    """Numeric covariate codes per sample combination."""
    return co.encode_covariates(d.covariates(Cohort(spark, root)))


def design_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Intercept and later-stage indicators per sample."""
    c = Cohort(spark, root)
    return co.design_matrix(d.bulk_all(c), d.stages(c))


# ---------------------------------------------------------------------------------------------
# Variable genes
# ---------------------------------------------------------------------------------------------


def gene_moments(spark: SparkSession, root: str) -> DataFrame:
    """Mean and sample variance of each usable gene per trajectory and subject."""
    c = Cohort(spark, root)
    return vg.gene_moments(d.gene_sums(c), d.tcells(c))


def variance_trend(spark: SparkSession, root: str) -> DataFrame:
    """Fitted variance trend (as a standard deviation) per gene and subject."""
    c = Cohort(spark, root)
    return vg.variance_trend(vg.gene_moments(d.gene_sums(c), d.tcells(c)))


def standardized_variance(spark: SparkSession, root: str) -> DataFrame:
    """Variance of clipped counts in units of the trend, per gene and subject."""
    c = Cohort(spark, root)
    moments = vg.gene_moments(d.gene_sums(c), d.tcells(c))
    return vg.standardized_variance(d.tentries(c), moments, vg.variance_trend(moments))


def highly_variable_genes(spark: SparkSession, root: str, n_top: int = 5000) -> DataFrame:
    """Merged variable-gene table per trajectory (top ``n_top`` by merged rank)."""
    c = Cohort(spark, root)
    return vg.highly_variable_genes(d.tentries(c), d.tcells(c), n_top=n_top)


def recurrent_genes(spark: SparkSession, root: str, n_top: int = 300) -> DataFrame:
    """Genes variable in more subjects than the median selected gene, ranked by plain variance."""
    c = Cohort(spark, root)
    merged = vg.merge_ranks(vg.variance_ranks(d.gene_sums(c), d.tcells(c)), n_top)
    return vg.recurrent_genes(merged)


def prepare_trajectory(spark: SparkSession, root: str) -> DataFrame:
    """Stage one for every trajectory; publishes its tables and returns the usable-gene pseudobulk."""
    from pseudotrail.plans.stages import prepare_trajectory as run
    return run(spark, root)


def adjusted_stage_effects(spark: SparkSession, root: str) -> DataFrame:
    """Stage effects of every gene, alone and with treatment, assay and patient traits allowed for.

    Publishes the samples that were left out, with the covariates they lack.
    """
    from pseudotrail.plans.stages import output_dir, publish
    c = Cohort(spark, root)
    tcells = co.trajectory_cells(c.cells, d.stages(c), extra=co.CELL_FIELDS)
    covariates = cut_lineage(ad.covariate_means(tcells, d.patients(c)))
    publish(ad.left_out(d.logcpm(c), covariates), output_dir(spark, "adjusted_stage_effects", root) + "/left_out")
    return ad.adjusted_stage_effects(d.logcpm(c), covariates, d.stages(c))


# ---------------------------------------------------------------------------------------------
# Contrasts, summaries and gene lists
# ---------------------------------------------------------------------------------------------


def trajectory_gene_report(spark: SparkSession, root: str) -> DataFrame:
    """Change, peak stage and fit of every variable or changing gene, from the stages' published tables."""
    from pseudotrail.plans.stages import gene_report
    return gene_report(spark, root)


def _contrasts(c: Cohort) -> DataFrame:
    return c.memo("contrasts", lambda: cut_lineage(ct.pooled_stage_contrasts(d.bulk(c), d.universe(c), d.stages(c))))


def _adjusted(c: Cohort) -> DataFrame:
    return c.memo("adjusted", lambda: cut_lineage(ct.bh_adjust(_contrasts(c), ["trajectory", "coef"])))


def pooled_stage_contrasts(spark: SparkSession, root: str) -> DataFrame:
    """Pooled log fold change of each later stage against stage one, with a sign-agreement p-value."""
    return _contrasts(Cohort(spark, root))


def subject_influence(spark: SparkSession, root: str) -> DataFrame:
    """How far each gene's pooled stage change rests on a single subject."""
    c = Cohort(spark, root)
    return ct.subject_influence(d.bulk(c), _contrasts(c))


def bh_adjust(spark: SparkSession, root: str) -> DataFrame:
    """Benjamini-Hochberg adjusted p-values of the stage contrasts per trajectory and coefficient."""
    return _adjusted(Cohort(spark, root))


def significant_genes(spark: SparkSession, root: str) -> DataFrame:
    """Contrast hits: more than 1.5-fold with adjusted p below 0.1."""
    return ct.significant_genes(_adjusted(Cohort(spark, root)))


def contrast_summary(spark: SparkSession, root: str) -> DataFrame:
    """Largest fold change, smallest adjusted p and hit counts per trajectory and coefficient."""
    c = Cohort(spark, root)
    return ct.contrast_summary(_adjusted(c), ct.significant_genes(_adjusted(c)))


def subject_cell_type_summary(spark: SparkSession, root: str) -> DataFrame:
    """Cells, entries, total counts and detected genes per subject and cell type."""
    c = Cohort(spark, root)
    return sm.subject_cell_type_summary(c.cells, c.umi_counts)


def library_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate per-subject percentiles of per-cell total counts."""
    c = Cohort(spark, root)
    return sm.library_size_quantiles(c.cells, c.umi_counts)


def genes_detected_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct detected genes per subject and cell type."""
    c = Cohort(spark, root)
    return sm.genes_detected_approx(c.cells, c.umi_counts)


def gene_list_genes(spark: SparkSession, root: str) -> DataFrame:
    """The gene of every data line of every gene-list file."""
    return gl.gene_list_genes(Cohort(spark, root).list_lines)


def measured_genes(c: Cohort) -> DataFrame:
    return d.bulk_all(c).select("trajectory", "gene").distinct()


def gene_panel(spark: SparkSession, root: str, markers=()) -> DataFrame:
    """Each trajectory's smoothing panel from its gene list (or all measured genes)."""
    c = Cohort(spark, root)
    return gl.gene_panel(c.trajectories, gl.gene_list_genes(c.list_lines), measured_genes(c), markers)


# ---------------------------------------------------------------------------------------------
# Alignment
# ---------------------------------------------------------------------------------------------


def stratified_downsample(spark: SparkSession, root: str) -> DataFrame:
    """Scored cells capped at 1,500 per subject and trajectory, keeping the spread of scores."""
    return d.sampled(Cohort(spark, root))


def subject_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Each subject's sampled cells as a sequence of at most 100 bin means."""
    return d.sequences(Cohort(spark, root))[0]


def warping_paths(spark: SparkSession, root: str) -> DataFrame:
    """DTW path and cost of each subject sequence to the position-wise mean template."""
    return al.warping_paths(d.sequences(Cohort(spark, root))[0])


def consensus_sequence(spark: SparkSession, root: str) -> DataFrame:
    """The cohort's average sequence under time warping, per trajectory."""
    return al.consensus_sequence(d.sequences(Cohort(spark, root))[0])


def aligned_pseudotime(spark: SparkSession, root: str) -> DataFrame:
    """Each sampled cell's place on the shared pseudotime axis."""
    c = Cohort(spark, root)
    seqs, bins = d.sequences(c)
    template = al.consensus_sequence(seqs)
    return al.aligned_pseudotime(d.sampled(c), bins, seqs, template)


# ---------------------------------------------------------------------------------------------
# Smoothing
# ---------------------------------------------------------------------------------------------


def spline_fit(spark: SparkSession, root: str) -> DataFrame:
    """Spline coefficients per gene on the stand-in pseudotime (transition score)."""
    return smo.spline_coefficients(d.fits(Cohort(spark, root)))


def aligned_spline_fit(spark: SparkSession, root: str) -> DataFrame:
    """Spline coefficients of every gene on the cohort's aligned pseudotime."""
    c = Cohort(spark, root)
    sums, system = smo.spline_sums(d.aligned_time(c), d.usable_counts(c), d.universe(c))
    return smo.spline_coefficients(smo.fit_genes(sums, system))


def gene_curves(spark: SparkSession, root: str) -> DataFrame:
    """Each gene's spline on a 100-point grid."""
    return smo.gene_curves(d.fits(Cohort(spark, root)))


def gcv_scores(spark: SparkSession, root: str) -> DataFrame:
    """Generalised cross-validation score of each gene's fit."""
    return d.fits(Cohort(spark, root)).select("trajectory", "gene", "gcv", "edf")


def curve_summary(spark: SparkSession, root: str) -> DataFrame:
    """Cells, mean and sd of expression per gene, subject and pseudotime bin."""
    c = Cohort(spark, root)
    return smo.curve_summary(d.score_time(c), d.usable_counts(c), d.universe(c))


def mutual_information(spark: SparkSession, root: str) -> DataFrame:
    """Mutual information between pseudotime and expression, per gene."""
    c = Cohort(spark, root)
    return smo.mutual_information(d.score_time(c), d.usable_counts(c), d.universe(c))


def dynamic_genes(spark: SparkSession, root: str) -> DataFrame:
    """Genes informative about pseudotime (mi > 0.5) and well fitted (gcv < 0.98)."""
    c = Cohort(spark, root)
    mi = smo.mutual_information(d.score_time(c), d.usable_counts(c), d.universe(c))
    return smo.dynamic_genes(d.fits(c), mi)


def best_fitted_genes(spark: SparkSession, root: str) -> DataFrame:
    """The 50 lowest-GCV genes among the recurrent variable genes, per trajectory."""
    c = Cohort(spark, root)
    variable = vg.recurrent_genes(vg.merge_ranks(vg.variance_ranks(d.gene_sums(c), d.tcells(c)), 300))
    return smo.best_fitted_genes(d.fits(c), variable)


# ---------------------------------------------------------------------------------------------
# Programs and enrichment
# ---------------------------------------------------------------------------------------------


def order_programs(spark: SparkSession, root: str) -> DataFrame:
    """Well-fitted genes named Early, Middle, Late by peak-time tercile and numbered for display."""
    return d.programs(Cohort(spark, root))


def shape_clusters(spark: SparkSession, root: str) -> DataFrame:
    """k-Shape clusters (k = 3) of the well-fitted genes' curves, named by mean peak time."""
    c = Cohort(spark, root)
    kept = pg.fitted_genes(d.fits(c))
    clusters = pg.shape_clusters(pg.gathered(d.curves(c).join(kept, ["trajectory", "gene"], "left_semi")))
    named = pg.order_programs(clusters)
    return clusters.join(named.select("trajectory", "gene", "category", "position"), ["trajectory", "gene"])


def enrich_programs(spark: SparkSession, root: str) -> DataFrame:
    """Over-representation of each program in each gene-set term."""
    return d.enrichment(Cohort(spark, root))


def significant_terms(spark: SparkSession, root: str) -> DataFrame:
    """Enrichment rows with adjusted p below 0.05 and more than ten shared genes."""
    return en.significant_terms(d.enrichment(Cohort(spark, root)))


def dedup_terms(spark: SparkSession, root: str) -> DataFrame:
    """One significant term per distinct shared-gene list."""
    return d.published_terms(Cohort(spark, root))


def order_terms(spark: SparkSession, root: str) -> DataFrame:
    """The published enrichment table in display order."""
    return d.ordered_terms(Cohort(spark, root))


def top_terms(spark: SparkSession, root: str) -> DataFrame:
    """The five highest-scoring terms per program."""
    return en.top_terms(d.published_terms(Cohort(spark, root)))


def gene_terms(spark: SparkSession, root: str) -> DataFrame:
    """Each enriched gene's terms in table order."""
    return en.gene_terms(d.ordered_terms(Cohort(spark, root)))


def enriched_genes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct genes named in the published enrichment table."""
    return en.enriched_genes(d.ordered_terms(Cohort(spark, root)))


def annotate_curves(spark: SparkSession, root: str) -> DataFrame:
    """Ordered program curves with their category and terms."""
    c = Cohort(spark, root)
    return en.annotate_curves(d.programs(c), d.curves(c), en.gene_terms(d.ordered_terms(c)))


def term_density(spark: SparkSession, root: str) -> DataFrame:
    """Kernel density of each published term's genes along the ordered gene list."""
    c = Cohort(spark, root)
    return en.term_density(d.ordered_terms(c), d.programs(c))


# ---------------------------------------------------------------------------------------------
# Sources, sinks and streams
# ---------------------------------------------------------------------------------------------


def cohort_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Validate the delivered cells and counts, write them partitioned by subject, summarise."""
    from pseudotrail.plans.stages import output_dir
    from pseudotrail.sources.tables import table_path
    out = output_dir(spark, "cohort_ingest", root)
    return ig.ingest_cohort(spark, table_path(root, "cells"), table_path(root, "umi_counts"), out)


def cohort_merge(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the cell deliveries, month by month in load order, into the cohort cell table."""
    from pseudotrail.plans.stages import output_dir
    target = output_dir(spark, "cohort_merge", root)
    merged = ig.merge_deliveries(spark, Cohort(spark, root).cells, target)
    return ig.compact(merged, target)


def select_subjects(spark: SparkSession, root: str) -> DataFrame:
    """Which subjects each trajectory can use, why the others drop out, and the counts of those used.

    Counts are stored by subject, and those of unused subjects are not read.
    """
    from pseudotrail.plans.stages import output_dir
    c = Cohort(spark, root)
    scored = cut_lineage(d.scored(c).select("trajectory", "subject", "cell_id", "score"))
    status = cut_lineage(sj.subject_status(c.cells, d.tcells(c), scored, c.fate_states, c.clinical, d.stages(c)))
    path = output_dir(spark, "cohort_by_subject", root) + "/counts"
    write_by_subject(c.umi_counts, path, c.umi_counts)
    used = status.where("status = 'used'")
    counts = read_by_subject(spark, path, UMI_COUNTS, used)
    totals = sj.scored_totals(counts, scored)
    total = F.when(F.col("status") == "used", F.coalesce("total_count", F.lit(0)))
    return status.join(totals, ["trajectory", "subject"], "left").withColumn("total_count", total)


def cell_quality_control(spark: SparkSession, root: str) -> DataFrame:
    """Judge every cell; publish the counts of passing cells, and failing cells with their reasons."""
    from pseudotrail.plans.stages import output_dir, publish
    c = Cohort(spark, root)
    judged = cut_lineage(sj.cell_quality(c.cells, c.umi_counts))
    out = output_dir(spark, "cell_quality_control", root)
    passing = judged.where("passed").select("subject", "cell_id")
    publish(co.cell_entries(c.umi_counts).join(passing, ["subject", "cell_id"], "left_semi"), f"{out}/passing", "subject")
    reasons = F.filter(F.array(*(F.when(~F.col(test), name) for test, name in (
        ("depth_ok", "depth"), ("genes_ok", "genes"), ("mito_ok", "mitochondrial share")))), lambda reason: reason.isNotNull())
    publish(judged.where("NOT passed").withColumn("reasons", reasons), f"{out}/failing", "subject")
    return judged


def wide_matrix_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Export per-sample sums as one wide CSV and read it back into long form."""
    from pseudotrail.plans.stages import output_dir
    c = Cohort(spark, root)
    path = output_dir(spark, "wide_matrix", root) + "/pseudobulk.csv"
    wm.write_wide(wm.sample_pseudobulk(c.cells, c.umi_counts), path)
    return wm.read_wide(spark, path)


def covariate_matrix_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Exchange each trajectory's samples as a wide file with covariates, starting from delimited source sheets."""
    from pseudotrail.plans.stages import output_dir
    c = Cohort(spark, root)
    out = output_dir(spark, "covariate_matrix", root)
    sheets = {}
    for name in ("clinical", "gene_annotation"):
        write_sheet(c.table(name), f"{out}/{name}.tsv")
        sheets[name] = read_sheet(spark, f"{out}/{name}.tsv", SCHEMAS[name])
    keys = ["trajectory", "subject", "cell_type"]
    counts = d.packed(c, co.usable_genes(sheets["gene_annotation"]))
    bulk = cut_lineage(co.pseudobulk(counts, d.tcells(c), with_cells=False))
    covariates = co.sample_covariates(c.cells, d.stages(c), co.clinical_patients(sheets["clinical"]))
    names = bulk.select(*keys, "stage_idx").distinct()
    attributes = covariates.join(names, ["trajectory", "subject", "stage_idx"]).select(*keys, *co.COVARIATE_FIELDS)
    wm.write_wide(bulk.select(*keys, "gene", "value"), f"{out}/matrix", files="trajectory", attributes=attributes)
    return wm.read_wide(spark, f"{out}/matrix", files="trajectory", attributes=co.COVARIATE_FIELDS)


def streaming_pseudobulk(spark: SparkSession, root: str) -> DataFrame:
    """Stream the count rows into running per-subject, per-cell-type gene totals."""
    from pseudotrail.plans.stages import output_dir
    out = output_dir(spark, "streaming_pseudobulk", root)
    stream = ps.count_stream(spark, root, glob="umi_counts.parque[t]")
    ps.run_totals(stream, Cohort(spark, root).cells, out, f"{out}/_checkpoint")
    return ps.current_totals(spark, out)


def daily_cell_loads(spark: SparkSession, root: str) -> DataFrame:
    """Stream the cell rows into distinct cells landed per subject and UTC day."""
    from pseudotrail.plans.stages import output_dir
    out = output_dir(spark, "daily_cell_loads", root)
    dl.run_daily(dl.cell_stream(spark, root, glob="cells.parque[t]"), out, f"{out}/_checkpoint")
    return dl.current_daily(spark, out)


# ---------------------------------------------------------------------------------------------
# Differential expression
# ---------------------------------------------------------------------------------------------


def drop_empty_margins(spark: SparkSession, root: str) -> DataFrame:
    """Samples and genes with a non-zero total, as kept for model fitting."""
    return dx.drop_empty_margins(d.bulk(Cohort(spark, root)))


def filter_by_expression(spark: SparkSession, root: str) -> DataFrame:
    """Whether each universe gene has enough counts in enough samples for testing."""
    return d.expression_filter(Cohort(spark, root))


def tmm_factors(spark: SparkSession, root: str) -> DataFrame:
    """TMM normalisation factor per trajectory sample."""
    return d.tmm(Cohort(spark, root))


def log_cpm(spark: SparkSession, root: str) -> DataFrame:
    """Log2 counts per million on the kept-gene by sample grid."""
    return d.logcpm(Cohort(spark, root))


def linear_fit(spark: SparkSession, root: str) -> DataFrame:
    """Blocked GLS fit of log-CPM on stage with weights 1 + ln(1 + count) and within-subject rho 0.2."""
    c = Cohort(spark, root)
    data = d.logcpm(c).select("trajectory", "gene", "subject", "stage_idx", F.col("log_cpm").alias("y"),
                              (1 + F.log1p(F.col("count").cast("double"))).alias("w"))
    return dx.linear_fit(data, d.stages(c), rho=0.2)


def _weights(c: Cohort) -> DataFrame:
    return c.memo("weights", lambda: cut_lineage(dx.precision_weights(d.logcpm(c), d.tmm(c), d.stages(c))))


def precision_weights(spark: SparkSession, root: str) -> DataFrame:
    """voom precision weight per gene and sample."""
    return _weights(Cohort(spark, root))


def block_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Within-subject correlation per gene and its trimmed consensus per trajectory."""
    c = Cohort(spark, root)
    return dx.block_correlation(_weights(c), d.stages(c))


def moderated_t(spark: SparkSession, root: str) -> DataFrame:
    """Moderated t, p-value and log-odds per gene and coefficient of the weighted blocked fit."""
    return d.expression_tests(Cohort(spark, root))["moderated"]


def top_table(spark: SparkSession, root: str) -> DataFrame:
    """Differential-expression table per gene and stage coefficient, with the hit flag."""
    return d.expression_tests(Cohort(spark, root))["table"]


def variance_sources(spark: SparkSession, root: str) -> DataFrame:
    """How much of each gene's variation between samples comes from the stage, the subject, or neither."""
    c = Cohort(spark, root)
    return vp.variance_sources(d.logcpm(c), d.stages(c))


# ---------------------------------------------------------------------------------------------
# Levels in single cells
# ---------------------------------------------------------------------------------------------


def fate_driver_genes(spark: SparkSession, root: str) -> DataFrame:
    """Genes that rise or fall with a cell's chance of reaching the last stage, and whether subjects agree."""
    c = Cohort(spark, root)
    return cl.fate_drivers(cl.cell_shares(d.usable_entries(c)), d.scored(c), c.fate_states, d.stages(c))


def stage_marker_lists(spark: SparkSession, root: str) -> DataFrame:
    """Rank-sum tests of each later stage's cells against the first's; listed genes also go to gene-list files."""
    c = Cohort(spark, root)
    markers = cut_lineage(cl.stage_markers(cl.cell_shares(d.usable_entries(c)), d.tcells(c)))
    gl.write_gene_lists(markers.where("listed"), d.stages(c), work_dir(spark, "stage_marker_lists"))
    return markers


def gene_set_activity(spark: SparkSession, root: str) -> DataFrame:
    """How active each gene set is in the cells of every stage, and in how many subjects it rises."""
    c = Cohort(spark, root)
    return cl.gene_set_activity(cl.cell_shares(d.usable_entries(c)), d.tcells(c), c.gene_sets)


# ---------------------------------------------------------------------------------------------
# Pipeline stages
# ---------------------------------------------------------------------------------------------


def differential_expression(spark: SparkSession, root: str) -> DataFrame:
    """Stage two: publish the differential-expression table and hits per trajectory."""
    from pseudotrail.plans.stages import differential_expression_job
    return differential_expression_job(spark, root)


def align_and_smooth(spark: SparkSession, root: str) -> DataFrame:
    """Stage three on all measured genes: publish alignment, curves, summaries and scores."""
    from pseudotrail.plans.stages import align_and_smooth_job
    return align_and_smooth_job(spark, root)


def report_tables(spark: SparkSession, root: str) -> DataFrame:
    """Stage four: programs, enrichment and display tables; returns the ordered programs."""
    from pseudotrail.plans.stages import report_tables_job
    return report_tables_job(spark, root)


def run_all_trajectories(spark: SparkSession, root: str) -> DataFrame:
    """All stages for all trajectories; returns row counts of every published table."""
    from pseudotrail.plans.stages import run_all
    return run_all(spark, root)
