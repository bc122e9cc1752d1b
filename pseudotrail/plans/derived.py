"""Derived tables shared by several jobs, memoised on the :class:`Cohort` they come from.

Each function builds a DataFrame once per cohort instance. Tables that many later steps read
(pseudobulk, universe, library sizes, fits, programs, normalisation) are checkpointed into the
shared checkpoint folder: they are samples x genes or genes in size, far smaller than the entries
they come from. Without the cut every later reference would copy the whole plan below it (scan,
de-duplication, joins), plans would grow exponentially along the pipeline, and a lost executor
would recompute from the raw counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from pseudotrail.operators import cohort as co
from pseudotrail.operators.packed_counts import PackedCounts
from pseudotrail.session import cut_lineage
from pseudotrail.sources.tables import Cohort


def stages(c: Cohort) -> DataFrame:
    return c.memo("stages", lambda: co.manifest_stages(c.trajectories))


def usable(c: Cohort) -> DataFrame:
    return c.memo("usable", lambda: co.usable_genes(c.gene_annotation))


def tcells(c: Cohort) -> DataFrame:
    return c.memo("tcells", lambda: co.trajectory_cells(c.cells, stages(c)))


def packed(c: Cohort, genes: DataFrame | None = None) -> PackedCounts:
    """Counts of trajectory cells, optionally of ``genes`` only, packed by cell and stored, so that they are read once."""
    counts = co.packed_cells(c.umi_counts, tcells(c), genes)
    return PackedCounts(cut_lineage(counts.rows, dealt=True), counts.numbers)


def usable_counts(c: Cohort) -> PackedCounts:
    """Stored counts of usable genes, which every table of usable genes is made from."""
    return c.memo("usable_counts", lambda: packed(c, usable(c)))


def bulk_all(c: Cohort) -> DataFrame:
    """Pseudobulk of all genes (no annotation filter)."""
    return c.memo("bulk_all", lambda: cut_lineage(co.pseudobulk(packed(c), tcells(c))))


def bulk(c: Cohort) -> DataFrame:
    """Pseudobulk of usable genes: the counts every model of the pipeline works on."""
    return c.memo("bulk", lambda: cut_lineage(co.pseudobulk(usable_counts(c), tcells(c), with_cells=False)))


def universe(c: Cohort) -> DataFrame:
    return c.memo("universe", lambda: cut_lineage(co.gene_universe(bulk(c))))


def lib_sizes(c: Cohort) -> DataFrame:
    return c.memo("lib_sizes", lambda: cut_lineage(co.library_sizes(bulk(c))))


def patients(c: Cohort) -> DataFrame:
    return c.memo("patients", lambda: co.clinical_patients(c.clinical))


def covariates(c: Cohort) -> DataFrame:
    return c.memo("covariates", lambda: co.sample_covariates(c.cells, stages(c), patients(c)))


def scored(c: Cohort) -> DataFrame:
    return c.memo("scored", lambda: co.transition_score(c.cells, c.fate_states, stages(c)))


def tentries(c: Cohort) -> DataFrame:
    """How many trajectory cells hold each count of each usable gene, by trajectory and subject."""
    from pseudotrail.operators.variable_genes import trajectory_entries
    return c.memo("tentries", lambda: cut_lineage(trajectory_entries(usable_counts(c), tcells(c)), dealt=True))


def gene_sums(c: Cohort) -> DataFrame:
    """Sums of counts and of their squares for each usable gene, by trajectory and subject."""
    from pseudotrail.operators.variable_genes import trajectory_sums
    return c.memo("gene_sums", lambda: cut_lineage(trajectory_sums(usable_counts(c), tcells(c))))


def usable_entries(c: Cohort) -> DataFrame:
    """Distinct count entries of usable genes (all cells)."""
    return c.memo("usable_entries", lambda: co.cell_entries(c.umi_counts, usable(c)))


def sampled(c: Cohort, n: int = 1500) -> DataFrame:
    """Transition-scored cells capped per subject and trajectory (score-stratified)."""
    from pseudotrail.operators.alignment import stratified_downsample
    return c.memo(f"sampled:{n}", lambda: cut_lineage(stratified_downsample(scored(c), n=n)))


def sequences(c: Cohort, n: int = 1500, length: int = 100):
    """(sequences, cell_bins) of the sampled cells."""
    from pseudotrail.operators.alignment import subject_sequences
    def build():
        seqs, bins = subject_sequences(sampled(c, n), stages(c), length)
        return cut_lineage(seqs), cut_lineage(bins)
    key = f"sequences:{n}:{length}"
    if key not in c._memo:
        c._memo[key] = build()
    return c._memo[key]


def score_time(c: Cohort, n: int = 1500) -> DataFrame:
    """Sampled cells with the transition score, clipped to [0, 1], as stand-in pseudotime t."""
    from pyspark.sql import functions as F
    return sampled(c, n).select("trajectory", "subject", "cell_id",
                                F.least(F.greatest(F.col("score"), F.lit(0.0)), F.lit(1.0)).alias("t"))


def fits(c: Cohort, n: int = 1500) -> DataFrame:
    """Spline fits of every universe gene on the stand-in pseudotime."""
    from pseudotrail.operators import smoothing as sm
    def build():
        sums, system = sm.spline_sums(score_time(c, n), usable_counts(c), universe(c))
        return cut_lineage(sm.fit_genes(sums, system))
    return c.memo(f"fits:{n}", build)


def curves(c: Cohort, n: int = 1500) -> DataFrame:
    """Gene curves on the 100-point grid."""
    from pseudotrail.operators import smoothing as sm
    return c.memo(f"curves:{n}", lambda: sm.gene_curves(fits(c, n)))


def programs(c: Cohort, n: int = 1500) -> DataFrame:
    """Well-fitted genes grouped by peak-time tercile and ordered for display."""
    from pseudotrail.operators import programs as pg
    def build():
        kept = pg.fitted_genes(fits(c, n))
        peaks = pg.peak_times(curves(c, n).join(kept, ["trajectory", "gene"], "left_semi"))
        return cut_lineage(pg.order_programs(pg.tercile_clusters(peaks)))
    return c.memo(f"programs:{n}", build)


def enrichment(c: Cohort, n: int = 1500) -> DataFrame:
    from pseudotrail.operators import enrichment as en
    return c.memo(f"enrichment:{n}", lambda: cut_lineage(en.enrich(programs(c, n), c.gene_sets, universe(c))))


def published_terms(c: Cohort, n: int = 1500) -> DataFrame:
    """Significant, de-duplicated terms."""
    from pseudotrail.operators import enrichment as en
    return c.memo(f"terms:{n}", lambda: cut_lineage(en.dedup_terms(en.significant_terms(enrichment(c, n)))))


def ordered_terms(c: Cohort, n: int = 1500) -> DataFrame:
    from pseudotrail.operators import enrichment as en
    return c.memo(f"ordered:{n}", lambda: en.order_terms(published_terms(c, n)))


def expression_filter(c: Cohort) -> DataFrame:
    from pseudotrail.operators import diffexpr as de
    return c.memo("expression_filter", lambda: cut_lineage(de.filter_by_expression(bulk(c), lib_sizes(c), universe(c))))


def tmm(c: Cohort) -> DataFrame:
    from pseudotrail.operators import diffexpr as de
    return c.memo("tmm", lambda: cut_lineage(de.tmm_factors(bulk(c), lib_sizes(c), expression_filter(c))))


def logcpm(c: Cohort) -> DataFrame:
    from pseudotrail.operators import diffexpr as de
    return c.memo("logcpm", lambda: cut_lineage(de.log_cpm(bulk(c), expression_filter(c), tmm(c))))


def variable_genes(c: Cohort, n_top: int = 5000) -> DataFrame:
    """Stage one's variable genes: selected ones that vary in more subjects than the median selected gene."""
    from pseudotrail.operators import variable_genes as vg
    return c.memo(f"variable_genes:{n_top}", lambda: cut_lineage(
        vg.recurrent_genes(vg.highly_variable_genes(tentries(c), tcells(c), n_top=n_top))))


def expression_tests(c: Cohort) -> dict[str, DataFrame]:
    """Stage two's tables: weights, correlation, fit, moderated statistics, the full table and its hits."""
    from pseudotrail.operators import diffexpr as de
    if "expression_tests" not in c._memo:
        tables = de.differential_expression(logcpm(c), tmm(c), stages(c))
        table = cut_lineage(tables["table"])
        c._memo["expression_tests"] = tables | {"table": table, "hits": table.where("hit")}
    return c._memo["expression_tests"]


#: Path costs that differ by rounding only are ties, so that the alignment does not depend on row order.
COST_TIE = 1e-9


def template(c: Cohort, n: int = 1500, length: int = 100) -> DataFrame:
    """The cohort's consensus sequence, as stage three aligns to it."""
    from pseudotrail.operators import alignment as al
    return c.memo(f"template:{n}:{length}", lambda: cut_lineage(
        al.consensus_sequence(sequences(c, n, length)[0], tie=COST_TIE)))


def aligned(c: Cohort, n: int = 1500, length: int = 100) -> DataFrame:
    """Sampled cells on the shared pseudotime axis."""
    from pseudotrail.operators import alignment as al
    seqs, bins = sequences(c, n, length)
    return c.memo(f"aligned:{n}:{length}", lambda: cut_lineage(
        al.aligned_pseudotime(sampled(c, n), bins, seqs, template(c, n, length), tie=COST_TIE)))


def aligned_time(c: Cohort, n: int = 1500, length: int = 100) -> DataFrame:
    """Sampled cells with their aligned pseudotime t."""
    return aligned(c, n, length).withColumnRenamed("pseudotime", "t").select("trajectory", "subject", "cell_id", "t")
