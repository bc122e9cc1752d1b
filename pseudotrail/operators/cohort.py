"""Cohort operators: place cells in trajectories, choose usable genes, sum counts per sample.

Only ``cells`` and ``umi_counts`` are large. They are de-duplicated on their keys and joined on
``(subject, cell_id)``; the count side is shuffled once on that key, and every later aggregate
combines map-side before its own shuffle. Small tables (the manifest's stages, the gene list) are
broadcast: their size is bounded by the manifest and by the genome, not by the number of cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pseudotrail.functions.genes import PROTEIN_CODING, excluded_family, state_cell_type
from pseudotrail.operators.packed_counts import PackedCounts, gene_numbers, join_cells, pack_counts, type_sums, whole_cells

#: Cells in one part of a subject: few enough to spread a large subject over many tasks.
PART_CELLS = 1000

# ---------------------------------------------------------------------------------------------
# Manifest and trajectory placement
# ---------------------------------------------------------------------------------------------


def manifest_stages(trajectories: DataFrame) -> DataFrame:
    """One row per distinct trajectory and stage: the trajectory split on ``_``, numbered from 1.

    Columns: trajectory, stage_idx, cell_type, n_stages.
    """
    parts = F.split(F.col("trajectory"), "_", -1)
    return (trajectories.select("trajectory").distinct()
            .select("trajectory", F.posexplode(parts).alias("pos", "cell_type"), F.size(parts).alias("n_stages"))
            .select("trajectory", (F.col("pos") + 1).cast("int").alias("stage_idx"), "cell_type",
                    F.col("n_stages").cast("int").alias("n_stages")))


MANIFEST_STAGES_SQL = """
SELECT trajectory, CAST(i AS INTEGER) AS stage_idx, string_split(trajectory, '_')[i] AS cell_type,
       CAST(len(string_split(trajectory, '_')) AS INTEGER) AS n_stages
FROM (SELECT DISTINCT trajectory FROM trajectories) t,
     LATERAL (SELECT unnest(generate_series(1, len(string_split(t.trajectory, '_')))) AS i)
"""


def stage_lookup(stages: DataFrame) -> DataFrame:
    """(trajectory, cell_type) -> first stage holding that type, with the trajectory's length.

    A type listed twice in one trajectory keeps its first position, so a cell has one stage.
    """
    return (stages.groupBy("trajectory", "cell_type")
            .agg(F.min("stage_idx").alias("stage_idx"), F.first("n_stages").alias("n_stages")))


def distinct_cells(cells: DataFrame, columns=None) -> DataFrame:
    """Cells with exact repeats removed. Repeats of the key are exact copies, so the key suffices.

    ``columns`` projects before the de-duplication, so wide columns (the probability array, the
    load time) are not carried through the shuffle when a job does not need them.
    """
    if columns is not None:
        cells = cells.select("subject", "cell_id", *[c for c in columns if c not in ("subject", "cell_id")])
    return cells.dropDuplicates(["subject", "cell_id"])


def cell_entries(umi_counts: DataFrame, genes: DataFrame | None = None) -> DataFrame:
    """Distinct count entries, optionally restricted to ``genes`` before any shuffle.

    The entries are hash-partitioned on (subject, cell_id) and de-duplicated inside those
    partitions, so the join to cells that follows reuses the same exchange.
    """
    entries = umi_counts.select("subject", "cell_id", "gene", "value")
    if genes is not None:
        entries = entries.join(F.broadcast(genes.select("gene")), "gene", "left_semi")
    return (entries.repartition("subject", "cell_id")
            .dropDuplicates(["subject", "cell_id", "gene"]))


def _deal(cells: DataFrame):
    """Deals rows by subject, subjects with many ``cells`` in several parts, which column ``_part`` numbers."""
    sizes = F.broadcast(cells.groupBy("subject").agg(F.ceil(F.count("*") / PART_CELLS).cast("int").alias("_parts")))
    return lambda rows: (rows.join(sizes, "subject").withColumn("_part", F.pmod(F.hash("cell_id"), "_parts")).drop("_parts")
                         .repartition("subject", "_part"))


def placed_entries(umi_counts: DataFrame | PackedCounts, cells: DataFrame, genes: DataFrame | None = None) -> DataFrame:
    """Distinct count entries above 0, optionally of ``genes`` only, joined to the rows of their cell in ``cells``.

    Counts are packed by cell first, unless they are already. Both sides are dealt by subject, large subjects in several
    parts, so a task holds few subjects, and sums by subject and gene shrink before they are shuffled again. With
    ``cut_lineage(..., dealt=True)`` the counts are shuffled once.
    """
    deal = _deal(cells)
    if isinstance(umi_counts, PackedCounts):
        packed, numbers = umi_counts.rows.drop("cell_type"), umi_counts.numbers
        if genes is not None:
            numbers = F.broadcast(numbers.join(F.broadcast(genes.select("gene").distinct()), "gene", "left_semi"))
    else:
        counts = umi_counts.where("value > 0")
        numbers = gene_numbers(counts if genes is None else genes)
        packed = pack_counts(counts, numbers)
    return join_cells(deal(packed), deal(cells), ["subject", "_part", "cell_id"], numbers).drop("_part")


def typed_entries(umi_counts: DataFrame | PackedCounts, tcells: DataFrame, genes: DataFrame | None = None) -> DataFrame:
    """Distinct count entries above 0 of trajectory cells, once each, with their cell's type.

    ``tcells`` is :func:`trajectory_cells`; sums by type are joined to their trajectories by :func:`type_stages`.
    Columns: subject, cell_id, gene, value, cell_type.
    """
    if isinstance(umi_counts, PackedCounts):
        pairs = F.explode(F.arrays_zip(F.col("genes").alias("gene_no"), F.col("counts").alias("value"))).alias("count")
        return (umi_counts.rows.select("subject", "cell_id", "cell_type", pairs).select("subject", "cell_id", "cell_type", "count.*")
                .join(umi_counts.numbers, "gene_no").select("subject", "cell_id", "gene", "value", "cell_type"))
    return placed_entries(umi_counts, tcells.select("subject", "cell_id", "cell_type").distinct(), genes)


def packed_cells(umi_counts: DataFrame, tcells: DataFrame, genes: DataFrame | None = None) -> PackedCounts:
    """Distinct counts above 0 of trajectory cells, optionally of ``genes`` only, in one row for each cell."""
    cells = tcells.select("subject", "cell_id", "cell_type").distinct()
    deal, counts = _deal(cells), umi_counts.where("value > 0")
    numbers = gene_numbers(counts if genes is None else genes)
    rows = whole_cells(deal(pack_counts(counts, numbers)), deal(cells), ["subject", "_part", "cell_id"])
    return PackedCounts(rows.drop("_part"), numbers)


def type_stages(tcells: DataFrame) -> DataFrame:
    """The stage of each cell type in each trajectory that has cells of it."""
    return F.broadcast(tcells.select("trajectory", "stage_idx", "cell_type").distinct())


def trajectory_cells(cells: DataFrame, stages: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Every distinct cell in every trajectory that lists its type, with its 1-based stage.

    Types match exactly: null, case-variant or padded labels match nothing.
    Columns: trajectory, subject, cell_id, cell_type, stage_idx (+ ``extra`` cell columns).
    """
    lookup = F.broadcast(stage_lookup(stages).drop("n_stages"))
    return (distinct_cells(cells, ("cell_type", *extra))
            .join(lookup, "cell_type")
            .select("trajectory", "subject", "cell_id", "cell_type", F.col("stage_idx").cast("int"), *extra))


STAGE_CTES = """
stages AS (
  SELECT trajectory, CAST(i AS INTEGER) AS stage_idx, string_split(trajectory, '_')[i] AS cell_type,
         len(string_split(trajectory, '_')) AS n_stages
  FROM (SELECT DISTINCT trajectory FROM trajectories) t,
       LATERAL (SELECT unnest(generate_series(1, len(string_split(t.trajectory, '_')))) AS i)),
lookup AS (
  SELECT trajectory, cell_type, min(stage_idx) AS stage_idx, min(n_stages) AS n_stages
  FROM stages GROUP BY trajectory, cell_type),
dcells AS (SELECT DISTINCT subject, cell_id, cell_type, chemo, io, tki, assay, fate_probs FROM cells),
tcells AS (
  SELECT l.trajectory, c.subject, c.cell_id, c.cell_type, l.stage_idx, l.n_stages
  FROM dcells c JOIN lookup l ON c.cell_type = l.cell_type)"""

TRAJECTORY_CELLS_SQL = f"""
WITH {STAGE_CTES}
SELECT trajectory, subject, cell_id, cell_type, stage_idx FROM tcells
"""


def stage_segments(stages: DataFrame, points: int = 100) -> DataFrame:
    """Label each point of an even pseudotime grid with the stage whose interval holds it.

    Point i of ``points`` sits at x = i/(points-1); stage k covers [(k-1)/K, k/K) and the last
    interval is closed, computed on integers. Columns: trajectory, grid_idx, x, stage_idx, cell_type.
    """
    last = points - 1
    grid = (stages.select("trajectory", "n_stages").distinct()
            .select("trajectory", "n_stages", F.explode(F.sequence(F.lit(0), F.lit(last))).alias("grid_idx")))
    grid = grid.select(
        "trajectory", F.col("grid_idx").cast("int").alias("grid_idx"),
        (F.col("grid_idx") / F.lit(float(last))).alias("x"),
        F.least(F.col("n_stages"), F.floor(F.col("grid_idx") * F.col("n_stages") / F.lit(last)) + 1)
        .cast("int").alias("stage_idx"))
    return grid.join(F.broadcast(stages.select("trajectory", "stage_idx", "cell_type")),
                     ["trajectory", "stage_idx"]).select("trajectory", "grid_idx", "x", "stage_idx", "cell_type")


STAGE_SEGMENTS_SQL = f"""
WITH {STAGE_CTES},
traj AS (SELECT DISTINCT trajectory, n_stages FROM stages),
grid AS (
  SELECT trajectory, CAST(i AS INTEGER) AS grid_idx, i / 99.0 AS x,
         CAST(least(n_stages, (i * n_stages) // 99 + 1) AS INTEGER) AS stage_idx
  FROM traj, range(100) r(i))
SELECT g.trajectory, g.grid_idx, CAST(g.x AS DOUBLE) AS x, g.stage_idx, s.cell_type
FROM grid g JOIN stages s ON g.trajectory = s.trajectory AND g.stage_idx = s.stage_idx
"""

# ---------------------------------------------------------------------------------------------
# Genes
# ---------------------------------------------------------------------------------------------


def protein_coding_genes(annotation: DataFrame) -> DataFrame:
    """Distinct non-null names with at least one ``protein_coding`` row. Column: gene."""
    return (annotation.where((F.col("gene_type") == PROTEIN_CODING) & F.col("gene_name").isNotNull())
            .select(F.col("gene_name").alias("gene")).distinct())


PROTEIN_CODING_GENES_SQL = """
SELECT DISTINCT gene_name AS gene FROM gene_annotation
WHERE gene_type = 'protein_coding' AND gene_name IS NOT NULL
"""


def usable_genes(annotation: DataFrame, prefixes=None, substrings=None) -> DataFrame:
    """Protein-coding genes outside the mitochondrial, ribosomal and ORF name families."""
    kwargs = {}
    if prefixes is not None:
        kwargs["prefixes"] = tuple(prefixes)
    if substrings is not None:
        kwargs["substrings"] = tuple(substrings)
    return protein_coding_genes(annotation).where(~excluded_family(F.col("gene"), **kwargs))


USABLE_CTES = """
usable AS (
  SELECT DISTINCT gene_name AS gene FROM gene_annotation
  WHERE gene_type = 'protein_coding' AND gene_name IS NOT NULL
    AND NOT (starts_with(upper(gene_name), 'MT-') OR starts_with(upper(gene_name), 'RPS')
             OR starts_with(upper(gene_name), 'RPL') OR contains(upper(gene_name), 'ORF')))"""

USABLE_GENES_SQL = f"WITH {USABLE_CTES} SELECT gene FROM usable"


def restrict_genes(umi_counts: DataFrame, genes: DataFrame) -> DataFrame:
    """Distinct count entries of the given genes (exact, case-sensitive match)."""
    return cell_entries(umi_counts, genes)


RESTRICT_GENES_SQL = f"""
WITH {USABLE_CTES}
SELECT DISTINCT u.subject, u.cell_id, u.gene, u.value FROM umi_counts u JOIN usable g ON u.gene = g.gene
"""

# ---------------------------------------------------------------------------------------------
# Pseudobulk
# ---------------------------------------------------------------------------------------------


def pseudobulk(umi_counts: DataFrame | PackedCounts, tcells: DataFrame, genes: DataFrame | None = None,
               with_cells: bool = True) -> DataFrame:
    """Sum counts per trajectory, subject, stage and gene; sums of 0 are omitted.

    ``tcells`` is :func:`trajectory_cells`. Entries of cells missing from it drop out in the
    join. ``n_cells`` counts the stage's cells with a count of the gene above 0. Packed counts
    are those of :func:`packed_cells`, already limited to the genes wanted.
    Columns: trajectory, subject, stage_idx, cell_type, gene, value[, n_cells].
    """
    packed = umi_counts if isinstance(umi_counts, PackedCounts) else packed_cells(umi_counts, tcells, genes)
    sums = type_sums(packed)
    return sums.join(type_stages(tcells), "cell_type").select(
        "trajectory", "subject", "stage_idx", "cell_type", "gene", "value", *(["n_cells"] if with_cells else []))


PSEUDOBULK_SQL = f"""
WITH {STAGE_CTES},
entries AS (SELECT DISTINCT subject, cell_id, gene, value FROM umi_counts WHERE value > 0)
SELECT t.trajectory, t.subject, t.stage_idx, e.gene, CAST(sum(e.value) AS BIGINT) AS value,
       count(*) AS n_cells
FROM entries e JOIN tcells t ON e.subject = t.subject AND e.cell_id = t.cell_id
GROUP BY 1, 2, 3, 4 HAVING sum(e.value) > 0
"""

USABLE_BULK_CTES = f"""{STAGE_CTES},
{USABLE_CTES},
entries AS (SELECT DISTINCT u.subject, u.cell_id, u.gene, u.value FROM umi_counts u JOIN usable g ON u.gene = g.gene),
bulk AS (
  SELECT t.trajectory, t.subject, t.stage_idx, t.cell_type, e.gene, CAST(sum(e.value) AS BIGINT) AS value
  FROM entries e JOIN tcells t ON e.subject = t.subject AND e.cell_id = t.cell_id
  GROUP BY 1, 2, 3, 4, 5 HAVING sum(e.value) > 0)"""

PREPARE_TRAJECTORY_SQL = f"""
WITH {USABLE_BULK_CTES}
SELECT trajectory, subject, stage_idx, cell_type, gene, value FROM bulk
"""


def library_sizes(bulk: DataFrame) -> DataFrame:
    """Total count and detected genes per trajectory sample of a pseudobulk; empty samples drop."""
    return (bulk.groupBy("trajectory", "subject", "stage_idx")
            .agg(F.sum("value").alias("lib_size"), F.count(F.when(F.col("value") > 0, 1)).alias("n_genes"))
            .where(F.col("lib_size") > 0))


LIBRARY_SIZES_SQL = f"""
WITH {USABLE_BULK_CTES}
SELECT trajectory, subject, stage_idx, CAST(sum(value) AS BIGINT) AS lib_size,
       count(*) FILTER (WHERE value > 0) AS n_genes
FROM bulk GROUP BY 1, 2, 3 HAVING sum(value) > 0
"""


def gene_universe(bulk: DataFrame) -> DataFrame:
    """Genes present in each trajectory's pseudobulk, with the number of samples holding them."""
    return (bulk.where(F.col("value") > 0).groupBy("trajectory", "gene")
            .agg(F.countDistinct("subject", "stage_idx").alias("n_samples")))


GENE_UNIVERSE_SQL = f"""
WITH {USABLE_BULK_CTES}
SELECT trajectory, gene, count(*) AS n_samples FROM bulk WHERE value > 0 GROUP BY 1, 2
"""

# ---------------------------------------------------------------------------------------------
# Fates and transition scores
# ---------------------------------------------------------------------------------------------


def label_fates(cells: DataFrame, fate_states: DataFrame) -> DataFrame:
    """One row per fate probability, named by its subject's state list.

    Positions present in both lists only. Columns: subject, cell_id, state_idx, state,
    state_type, prob.
    """
    states = fate_states.where(F.col("state_names").isNotNull()).select("subject", "state_names")
    probs = distinct_cells(cells, ("fate_probs",)).where(F.col("fate_probs").isNotNull())
    n = F.least(F.size("state_names"), F.size("fate_probs"))
    zipped = F.slice(F.arrays_zip(F.col("state_names").alias("state"), F.col("fate_probs").alias("prob")), 1, n)
    return (probs.join(states, "subject")
            .select("subject", "cell_id", F.posexplode(zipped).alias("pos", "pair"))
            .select("subject", "cell_id", (F.col("pos") + 1).cast("int").alias("state_idx"),
                    F.col("pair.state").alias("state"), state_cell_type(F.col("pair.state")).alias("state_type"),
                    F.col("pair.prob").alias("prob")))


LABEL_FATES_SQL = """
WITH dcells AS (SELECT DISTINCT subject, cell_id, fate_probs FROM cells WHERE fate_probs IS NOT NULL),
st AS (SELECT subject, state_names FROM fate_states WHERE state_names IS NOT NULL)
SELECT c.subject, c.cell_id, CAST(i AS INTEGER) AS state_idx, s.state_names[i] AS state,
       regexp_replace(s.state_names[i], '_[0-9]+$', '') AS state_type, c.fate_probs[i] AS prob
FROM dcells c JOIN st s ON c.subject = s.subject,
     LATERAL (SELECT unnest(generate_series(1, least(len(s.state_names), len(c.fate_probs)))) AS i)
"""


def transition_score(cells: DataFrame, fate_states: DataFrame, stages: DataFrame) -> DataFrame:
    """Each trajectory cell's total probability of reaching the trajectory's last stage.

    The positions to add up depend only on (trajectory, subject), so they are found on the small
    state dictionary and then applied to each cell's probability array with a higher-order
    function: no per-cell explode and no extra shuffle of cells.
    Columns: trajectory, subject, cell_id, cell_type, stage_idx, score.
    """
    last = stages.where(F.col("stage_idx") == F.col("n_stages")).select(
        "trajectory", F.col("cell_type").alias("last_type"))
    states = (fate_states.where(F.col("state_names").isNotNull())
              .select("subject", F.posexplode("state_names").alias("pos", "state"))
              .select("subject", (F.col("pos") + 1).alias("idx"), state_cell_type(F.col("state")).alias("state_type")))
    targets = (states.join(F.broadcast(last), states.state_type == last.last_type)
               .groupBy("trajectory", "subject").agg(F.collect_list("idx").alias("idx")))
    tcells = trajectory_cells(cells, stages, extra=("fate_probs",)).where(F.col("fate_probs").isNotNull())
    scored = tcells.join(targets, ["trajectory", "subject"])
    inside = F.filter("idx", lambda i: i <= F.size("fate_probs"))
    return (scored.where(F.size(inside) > 0)
            .select("trajectory", "subject", "cell_id", "cell_type", "stage_idx",
                    F.aggregate(inside, F.lit(0.0).cast("double"),
                                lambda acc, i: acc + F.coalesce(F.element_at("fate_probs", i), F.lit(0.0)))
                    .alias("score")))


SCORED_CTES = f"""{STAGE_CTES},
lastst AS (SELECT trajectory, cell_type AS last_type FROM stages WHERE stage_idx = n_stages),
probs AS (
  SELECT t.trajectory, t.subject, t.cell_id, t.cell_type, t.stage_idx, l.last_type, c.fate_probs, s.state_names
  FROM tcells t JOIN lastst l ON t.trajectory = l.trajectory
  JOIN dcells c ON c.subject = t.subject AND c.cell_id = t.cell_id AND c.fate_probs IS NOT NULL
  JOIN fate_states s ON s.subject = t.subject AND s.state_names IS NOT NULL),
picked AS (
  SELECT *, list_filter(generate_series(1, least(len(state_names), len(fate_probs))),
                        lambda i: regexp_replace(state_names[i], '_[0-9]+$', '') = last_type) AS idx
  FROM probs),
scored AS (
  SELECT trajectory, subject, cell_id, cell_type, stage_idx,
         list_reduce(list_prepend(0.0::DOUBLE, list_transform(idx, lambda i: coalesce(fate_probs[i], 0.0))),
                     lambda acc, x: acc + x) AS score
  FROM picked WHERE len(idx) > 0)"""

TRANSITION_SCORE_SQL = f"WITH {SCORED_CTES}\nSELECT * FROM scored"


# ---------------------------------------------------------------------------------------------
# Clinical fields and covariates
# ---------------------------------------------------------------------------------------------

CLINICAL_FIELDS = ("age_at_collection", "sex", "race", "smoking", "egfr")
CELL_FIELDS = ("chemo", "io", "tki", "assay")


def subject_id(patient_no: str = "patient_no", prefix: str = "PT"):
    """The subject key of a patient number: ``prefix`` followed by the number in decimal."""
    return F.concat(F.lit(prefix), F.col(patient_no).cast("string"))


def clinical_patients(clinical: DataFrame, prefix: str = "PT") -> DataFrame:
    """One row per patient; each field is its first non-null value in record order.

    Fields may come from different records. ``min_by`` with a ``FILTER`` is a plain aggregate,
    combined map-side, so a patient with many records never needs a sort.
    """
    aggs = [F.expr(f"min_by({c}, record_id) FILTER (WHERE {c} IS NOT NULL)").alias(c) for c in CLINICAL_FIELDS]
    return (clinical.groupBy("patient_no").agg(*aggs)
            .select("patient_no", subject_id("patient_no", prefix).alias("subject"), *CLINICAL_FIELDS))


CLINICAL_PATIENTS_SQL = """
SELECT patient_no, 'PT' || CAST(patient_no AS VARCHAR) AS subject,
       arg_min(age_at_collection, record_id) FILTER (WHERE age_at_collection IS NOT NULL) AS age_at_collection,
       arg_min(sex, record_id) FILTER (WHERE sex IS NOT NULL) AS sex,
       arg_min(race, record_id) FILTER (WHERE race IS NOT NULL) AS race,
       arg_min(smoking, record_id) FILTER (WHERE smoking IS NOT NULL) AS smoking,
       arg_min(egfr, record_id) FILTER (WHERE egfr IS NOT NULL) AS egfr
FROM clinical GROUP BY patient_no
"""


def cell_covariates(cells: DataFrame, patients: DataFrame) -> DataFrame:
    """Each distinct cell's own fields plus its subject's clinical fields (null without a record)."""
    return (distinct_cells(cells, ("cell_type", *CELL_FIELDS))
            .join(patients.select("subject", *CLINICAL_FIELDS), "subject", "left")
            .select("subject", "cell_id", "cell_type", *CELL_FIELDS, *CLINICAL_FIELDS))


PATIENT_CTES = """
patients AS (
  SELECT 'PT' || CAST(patient_no AS VARCHAR) AS subject,
         arg_min(age_at_collection, record_id) FILTER (WHERE age_at_collection IS NOT NULL) AS age_at_collection,
         arg_min(sex, record_id) FILTER (WHERE sex IS NOT NULL) AS sex,
         arg_min(race, record_id) FILTER (WHERE race IS NOT NULL) AS race,
         arg_min(smoking, record_id) FILTER (WHERE smoking IS NOT NULL) AS smoking,
         arg_min(egfr, record_id) FILTER (WHERE egfr IS NOT NULL) AS egfr
  FROM clinical GROUP BY patient_no)"""

CELL_COVARIATES_SQL = f"""
WITH {PATIENT_CTES}
SELECT c.subject, c.cell_id, c.cell_type, c.chemo, c.io, c.tki, c.assay,
       p.age_at_collection, p.sex, p.race, p.smoking, p.egfr
FROM (SELECT DISTINCT subject, cell_id, cell_type, chemo, io, tki, assay FROM cells) c
LEFT JOIN patients p ON c.subject = p.subject
"""

COVARIATE_FIELDS = CELL_FIELDS + CLINICAL_FIELDS


def sample_covariates(cells: DataFrame, stages: DataFrame, patients: DataFrame) -> DataFrame:
    """Distinct covariate combinations of each trajectory sample (subject and stage).

    Cell-level fields are reduced to distinct combinations per sample before the (small)
    patient table is attached, so the join sees one row per combination, not per cell.
    """
    tcells = trajectory_cells(cells, stages, extra=CELL_FIELDS)
    combos = tcells.select("trajectory", "subject", "stage_idx", *CELL_FIELDS).distinct()
    return (combos.join(patients.select("subject", *CLINICAL_FIELDS), "subject", "left")
            .select("trajectory", "subject", "stage_idx", *COVARIATE_FIELDS))


SAMPLE_COVARIATES_SQL = f"""
WITH {STAGE_CTES}, {PATIENT_CTES}
SELECT DISTINCT t.trajectory, t.subject, t.stage_idx, c.chemo, c.io, c.tki, c.assay,
       p.age_at_collection, p.sex, p.race, p.smoking, p.egfr
FROM tcells t JOIN dcells c ON t.subject = c.subject AND t.cell_id = c.cell_id
LEFT JOIN patients p ON t.subject = p.subject
"""


def annotate_pseudobulk(bulk: DataFrame, covariates: DataFrame) -> DataFrame:
    """Summed counts with their sample's covariates; a sample with two combinations repeats.

    The repetition is deliberate: it is how a model downstream sees each combination.
    """
    return (bulk.select("trajectory", "subject", "stage_idx", "gene", "value")
            .join(covariates, ["trajectory", "subject", "stage_idx"])
            .select("trajectory", "subject", "stage_idx", "gene", "value", *COVARIATE_FIELDS))


ANNOTATE_PSEUDOBULK_SQL = f"""
WITH {STAGE_CTES}, {PATIENT_CTES},
entries AS (SELECT DISTINCT subject, cell_id, gene, value FROM umi_counts),
bulk AS (
  SELECT t.trajectory, t.subject, t.stage_idx, e.gene, CAST(sum(e.value) AS BIGINT) AS value
  FROM entries e JOIN tcells t ON e.subject = t.subject AND e.cell_id = t.cell_id
  GROUP BY 1, 2, 3, 4 HAVING sum(e.value) > 0),
cov AS (
  SELECT DISTINCT t.trajectory, t.subject, t.stage_idx, c.chemo, c.io, c.tki, c.assay,
         p.age_at_collection, p.sex, p.race, p.smoking, p.egfr
  FROM tcells t JOIN dcells c ON t.subject = c.subject AND t.cell_id = c.cell_id
  LEFT JOIN patients p ON t.subject = p.subject)
SELECT b.trajectory, b.subject, b.stage_idx, b.gene, b.value, c.chemo, c.io, c.tki, c.assay,
       c.age_at_collection, c.sex, c.race, c.smoking, c.egfr
FROM bulk b JOIN cov c ON b.trajectory = c.trajectory AND b.subject = c.subject AND b.stage_idx = c.stage_idx
"""

#: How each covariate becomes a 0/1 code: (output, field, value, 1 when equal or when not equal).
COVARIATE_CODES = (
    ("chemo_flag", "chemo", "Chemo", True),
    ("io_flag", "io", "IO", True),
    ("tki_flag", "tki", "TKI", True),
    ("v3_flag", "assay", "ten_x_v3", True),
    ("egfr_flag", "egfr", "Yes", True),
    ("male_flag", "sex", "Male", True),
    ("smoker_flag", "smoking", "never", False),
    ("nonwhite_flag", "race", "White", False),
)


def encode_covariates(covariates: DataFrame) -> DataFrame:
    """Numeric codes of each sample's covariates; null fields stay null.

    ``age`` is the trimmed age text read as a number, null when it is not one.
    """
    codes = []
    for name, field, value, equal in COVARIATE_CODES:
        test = (F.col(field) == value) if equal else (F.col(field) != value)
        codes.append(test.cast("int").alias(name))
    age = F.expr("try_cast(trim(age_at_collection) AS DOUBLE)").alias("age")
    return covariates.select("trajectory", "subject", "stage_idx", *codes, age)


ENCODE_COVARIATES_SQL = f"""
WITH {STAGE_CTES}, {PATIENT_CTES},
cov AS (
  SELECT DISTINCT t.trajectory, t.subject, t.stage_idx, c.chemo, c.io, c.tki, c.assay,
         p.age_at_collection, p.sex, p.race, p.smoking, p.egfr
  FROM tcells t JOIN dcells c ON t.subject = c.subject AND t.cell_id = c.cell_id
  LEFT JOIN patients p ON t.subject = p.subject)
SELECT trajectory, subject, stage_idx,
       CAST(chemo = 'Chemo' AS INTEGER) AS chemo_flag, CAST(io = 'IO' AS INTEGER) AS io_flag,
       CAST(tki = 'TKI' AS INTEGER) AS tki_flag, CAST(assay = 'ten_x_v3' AS INTEGER) AS v3_flag,
       CAST(egfr = 'Yes' AS INTEGER) AS egfr_flag, CAST(sex = 'Male' AS INTEGER) AS male_flag,
       CAST(smoking <> 'never' AS INTEGER) AS smoker_flag, CAST(race <> 'White' AS INTEGER) AS nonwhite_flag,
       TRY_CAST(trim(age_at_collection) AS DOUBLE) AS age
FROM cov
"""


def design_matrix(bulk: DataFrame, stages: DataFrame) -> DataFrame:
    """Intercept plus one indicator per later stage for every sample with counts above 0.

    Stage 1 is the baseline. Columns: trajectory, subject, stage_idx, coef, x.
    """
    samples = bulk.where(F.col("value") > 0).select("trajectory", "subject", "stage_idx").distinct()
    n_stages = F.broadcast(stages.select("trajectory", "n_stages").distinct())
    coefs = samples.join(n_stages, "trajectory").select(
        "trajectory", "subject", "stage_idx", F.explode(F.sequence(F.lit(1), F.col("n_stages"))).alias("j"))
    return coefs.select(
        "trajectory", "subject", "stage_idx",
        F.when(F.col("j") == 1, F.lit("intercept")).otherwise(F.concat(F.lit("stage_"), F.col("j").cast("string")))
        .alias("coef"),
        F.when(F.col("j") == 1, F.lit(1)).otherwise((F.col("stage_idx") == F.col("j")).cast("int")).alias("x"))


DESIGN_MATRIX_SQL = f"""
WITH {STAGE_CTES},
entries AS (SELECT DISTINCT subject, cell_id, gene, value FROM umi_counts),
samples AS (
  SELECT DISTINCT trajectory, subject, stage_idx FROM (
    SELECT t.trajectory, t.subject, t.stage_idx, e.gene
    FROM entries e JOIN tcells t ON e.subject = t.subject AND e.cell_id = t.cell_id
    GROUP BY 1, 2, 3, 4 HAVING sum(e.value) > 0)),
traj AS (SELECT DISTINCT trajectory, n_stages FROM stages)
SELECT s.trajectory, s.subject, s.stage_idx,
       CASE WHEN j = 1 THEN 'intercept' ELSE 'stage_' || CAST(j AS VARCHAR) END AS coef,
       CAST(CASE WHEN j = 1 THEN 1 WHEN s.stage_idx = j THEN 1 ELSE 0 END AS INTEGER) AS x
FROM samples s JOIN traj t ON s.trajectory = t.trajectory, LATERAL (SELECT unnest(generate_series(1, t.n_stages)) AS j)
"""
