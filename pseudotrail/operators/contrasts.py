"""Stage contrasts, multiple-testing adjustment and hit lists.

``pooled_stage_contrasts`` is a fast, model-free differential table: the pooled log fold change of
each later stage against stage one, with a sign-agreement p-value across subjects. It reads only the
sparse pseudobulk: subjects with no counts of a gene in either stage have a log ratio of exactly 0,
so they are counted from the number of paired subjects instead of being materialised.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pseudotrail.functions.joins import spread_join
from pseudotrail.operators.cohort import USABLE_BULK_CTES

SCALE = 1e6


def _log_ratio(p_j, p_1):
    return F.log2((p_j * SCALE + 1) / (p_1 * SCALE + 1))


def pooled_stage_contrasts(bulk: DataFrame, universe: DataFrame, stages: DataFrame) -> DataFrame:
    """Pooled log fold change of each later stage against stage one, and a sign-agreement p-value.

    For stage j, P_j(g) = (sum over subjects of g at j) / (all counts at j). log_fc =
    log2((P_j*1e6 + 1)/(P_1*1e6 + 1)). Each subject with samples in both stages gets its own ratio;
    d counts those whose ratio is 0 or of opposite sign, and p = (1 + d)/(1 + s). p = 1 when
    log_fc = 0, null when either stage has no samples.
    Columns: trajectory, coef, gene, log_fc, p_value.
    """
    n_stages = stages.select("trajectory", "n_stages").distinct()
    later = (n_stages.where(F.col("n_stages") >= 2)
             .select("trajectory", F.explode(F.sequence(F.lit(2), F.col("n_stages"))).alias("j")))
    totals = bulk.groupBy("trajectory", "stage_idx").agg(F.sum("value").alias("stage_total"))
    gene_stage = bulk.groupBy("trajectory", "stage_idx", "gene").agg(F.sum("value").alias("gene_total"))
    pooled = gene_stage.join(F.broadcast(totals), ["trajectory", "stage_idx"]).select(
        "trajectory", "stage_idx", "gene", (F.col("gene_total") / F.col("stage_total")).alias("p"))

    grid = universe.select("trajectory", "gene").join(F.broadcast(later), "trajectory")
    has_stage = totals.select("trajectory", F.col("stage_idx").alias("s_idx"), F.lit(True).alias("present"))
    base = pooled.where(F.col("stage_idx") == 1).select("trajectory", "gene", F.col("p").alias("p1"))
    target = pooled.select("trajectory", "gene", F.col("stage_idx").alias("j"), F.col("p").alias("pj"))
    pooled_fc = (grid.join(base, ["trajectory", "gene"], "left").join(target, ["trajectory", "gene", "j"], "left")
                 .join(F.broadcast(has_stage.withColumnRenamed("present", "has1")
                                   .where(F.col("s_idx") == 1).drop("s_idx")), "trajectory", "left")
                 .join(F.broadcast(has_stage.withColumnRenamed("present", "hasj")
                                   .withColumnRenamed("s_idx", "j")), ["trajectory", "j"], "left"))
    log_fc = F.when(F.col("has1") & F.col("hasj"),
                    _log_ratio(F.coalesce("pj", F.lit(0.0)), F.coalesce("p1", F.lit(0.0))))
    pooled_fc = pooled_fc.select("trajectory", "j", "gene", log_fc.alias("log_fc"))

    # Subjects with samples in stage 1 and stage j, and each sample's total.
    sample_tot = bulk.groupBy("trajectory", "subject", "stage_idx").agg(F.sum("value").alias("lib"))
    first = sample_tot.where(F.col("stage_idx") == 1).select("trajectory", "subject", F.col("lib").alias("lib1"))
    pairs = (sample_tot.where(F.col("stage_idx") >= 2)
             .select("trajectory", "subject", F.col("stage_idx").alias("j"), F.col("lib").alias("libj"))
             .join(first, ["trajectory", "subject"]))
    n_pairs = pairs.groupBy("trajectory", "j").agg(F.count(F.lit(1)).alias("s"))

    # Each subject's own ratio, only where the gene has counts in stage 1 or stage j.
    own_rows = (bulk.where(F.col("stage_idx") == 1)
                .select("trajectory", "subject", "gene", F.col("value").alias("v1"), F.lit(None).cast("long").alias("vj"),
                        F.lit(None).cast("int").alias("j"))
                .join(pairs.select("trajectory", "subject", F.col("j").alias("jj")), ["trajectory", "subject"])
                .select("trajectory", "subject", "gene", "v1", "vj", F.col("jj").alias("j"))
                .unionByName(bulk.where(F.col("stage_idx") >= 2)
                             .select("trajectory", "subject", "gene", F.lit(None).cast("long").alias("v1"),
                                     F.col("value").alias("vj"), F.col("stage_idx").alias("j"))))
    own = (own_rows.groupBy("trajectory", "subject", "gene", "j")
           .agg(F.sum("v1").alias("v1"), F.sum("vj").alias("vj"))
           .join(pairs, ["trajectory", "subject", "j"])
           .select("trajectory", "gene", "j",
                   _log_ratio(F.coalesce("vj", F.lit(0)) / F.col("libj"), F.coalesce("v1", F.lit(0)) / F.col("lib1"))
                   .alias("own")))
    agree = (own.join(pooled_fc, ["trajectory", "j", "gene"])
             .where((F.col("own") != 0) & (F.signum("own") == F.signum("log_fc")))
             .groupBy("trajectory", "j", "gene").agg(F.count(F.lit(1)).alias("agree")))

    out = (pooled_fc.join(agree, ["trajectory", "j", "gene"], "left").join(F.broadcast(n_pairs), ["trajectory", "j"], "left"))
    d = F.coalesce("s", F.lit(0)) - F.coalesce("agree", F.lit(0))
    p_value = (F.when(F.col("log_fc").isNull(), F.lit(None).cast("double"))
               .when(F.col("log_fc") == 0, F.lit(1.0))
               .otherwise((1 + d) / (1 + F.coalesce("s", F.lit(0))).cast("double")))
    return out.select("trajectory", F.concat(F.lit("stage_"), F.col("j").cast("string")).alias("coef"), "gene",
                      "log_fc", p_value.alias("p_value"))


def bh_adjust(df: DataFrame, family: list[str], p: str = "p_value", out: str = "adj_p") -> DataFrame:
    """Benjamini-Hochberg adjusted p-values within each ``family``.

    adj_i = min(1, min over j >= i of p_j * n / j) over the n non-null p-values sorted ascending.
    Ties get equal values and the result does not depend on input order. Null p gives null.
    Families are gene-sized, so the window per family is bounded by the number of genes.
    """
    fam = Window.partitionBy(*family)
    ranked = df.withColumn("_n", F.count(F.col(p)).over(fam))
    asc = Window.partitionBy(*family).orderBy(F.col(p).asc_nulls_last())
    ranked = ranked.withColumn("_j", F.row_number().over(asc))
    ranked = ranked.withColumn("_q", F.when(F.col(p).isNotNull(), F.col(p) * F.col("_n") / F.col("_j")))
    tail = (Window.partitionBy(*family).orderBy(F.col(p).desc_nulls_first(), F.col("_j").desc())
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    adjusted = F.when(F.col(p).isNotNull(), F.least(F.lit(1.0), F.min("_q").over(tail)))
    return ranked.withColumn(out, adjusted).drop("_n", "_j", "_q")


def significant_genes(de: DataFrame, fold: float = 1.5, alpha: float = 0.1) -> DataFrame:
    """Rows with abs(log_fc) > log2(fold) and adj_p < alpha, numbered by log_fc descending."""
    kept = de.where((F.abs("log_fc") > math.log2(fold)) & (F.col("adj_p") < alpha))
    order = Window.partitionBy("trajectory", "coef").orderBy(F.col("log_fc").desc(), "gene")
    return kept.select("trajectory", "coef", "gene", "log_fc", "adj_p",
                       F.row_number().over(order).cast("int").alias("position"))


def contrast_summary(de: DataFrame, hits: DataFrame) -> DataFrame:
    """Largest log_fc, smallest adjusted p, gene count and hit count per trajectory and coefficient."""
    n_hits = hits.groupBy("trajectory", "coef").agg(F.count(F.lit(1)).alias("n_significant"))
    return (de.groupBy("trajectory", "coef")
            .agg(F.max("log_fc").alias("max_log_fc"), F.min("adj_p").alias("min_adj_p"),
                 F.count(F.lit(1)).alias("n_genes"))
            .join(n_hits, ["trajectory", "coef"], "left")
            .select("trajectory", "coef", "max_log_fc", "min_adj_p", "n_genes",
                    F.coalesce("n_significant", F.lit(0)).cast("long").alias("n_significant")))


_CONTRAST_CTES = f"""{USABLE_BULK_CTES},
universe AS (SELECT trajectory, gene FROM bulk WHERE value > 0 GROUP BY 1, 2),
later AS (SELECT DISTINCT trajectory, j FROM stages, LATERAL (SELECT unnest(generate_series(2, n_stages)) AS j)),
tot AS (SELECT trajectory, stage_idx, sum(value) AS st FROM bulk GROUP BY 1, 2),
pooled AS (SELECT b.trajectory, b.stage_idx, b.gene, sum(b.value) / any_value(t.st) AS p
           FROM bulk b JOIN tot t USING (trajectory, stage_idx) GROUP BY 1, 2, 3),
fc AS (
  SELECT u.trajectory, l.j, u.gene,
         CASE WHEN t1.st IS NOT NULL AND tj.st IS NOT NULL THEN
           log2((coalesce(pj.p, 0) * 1e6 + 1) / (coalesce(p1.p, 0) * 1e6 + 1)) END AS log_fc
  FROM universe u JOIN later l USING (trajectory)
  LEFT JOIN pooled p1 ON p1.trajectory = u.trajectory AND p1.gene = u.gene AND p1.stage_idx = 1
  LEFT JOIN pooled pj ON pj.trajectory = u.trajectory AND pj.gene = u.gene AND pj.stage_idx = l.j
  LEFT JOIN tot t1 ON t1.trajectory = u.trajectory AND t1.stage_idx = 1
  LEFT JOIN tot tj ON tj.trajectory = u.trajectory AND tj.stage_idx = l.j),
lib AS (SELECT trajectory, subject, stage_idx, sum(value) AS lib FROM bulk GROUP BY 1, 2, 3),
pairs AS (SELECT a.trajectory, a.subject, b.stage_idx AS j, a.lib AS lib1, b.lib AS libj
          FROM lib a JOIN lib b ON a.trajectory = b.trajectory AND a.subject = b.subject
          WHERE a.stage_idx = 1 AND b.stage_idx >= 2),
own AS (
  SELECT f.trajectory, f.j, f.gene, f.log_fc, pr.subject,
         log2((coalesce(bj.value, 0) / pr.libj * 1e6 + 1) / (coalesce(b1.value, 0) / pr.lib1 * 1e6 + 1)) AS r
  FROM fc f JOIN pairs pr ON pr.trajectory = f.trajectory AND pr.j = f.j
  LEFT JOIN bulk b1 ON b1.trajectory = f.trajectory AND b1.subject = pr.subject AND b1.stage_idx = 1 AND b1.gene = f.gene
  LEFT JOIN bulk bj ON bj.trajectory = f.trajectory AND bj.subject = pr.subject AND bj.stage_idx = f.j AND bj.gene = f.gene),
agg AS (SELECT trajectory, j, gene, count(*) AS s,
               count(*) FILTER (WHERE r = 0 OR sign(r) <> sign(log_fc)) AS d FROM own GROUP BY 1, 2, 3),
contrasts AS (
  SELECT f.trajectory, 'stage_' || CAST(f.j AS VARCHAR) AS coef, f.gene, f.log_fc,
         CASE WHEN f.log_fc IS NULL THEN NULL WHEN f.log_fc = 0 THEN 1.0
              ELSE (1 + coalesce(a.d, 0)) / (1 + coalesce(a.s, 0)) END AS p_value
  FROM fc f LEFT JOIN agg a USING (trajectory, j, gene)),
nn AS (SELECT trajectory, coef, count(p_value) AS n FROM contrasts GROUP BY 1, 2),
ranked AS (
  SELECT c.*, n.n, row_number() OVER (PARTITION BY c.trajectory, c.coef ORDER BY c.p_value NULLS LAST) AS j
  FROM contrasts c JOIN nn n USING (trajectory, coef)),
adjusted AS (
  SELECT trajectory, coef, gene, log_fc, p_value,
         CASE WHEN p_value IS NOT NULL THEN least(1.0, min(p_value * n / j) OVER (
           PARTITION BY trajectory, coef ORDER BY p_value DESC NULLS FIRST, j DESC
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) END AS adj_p
  FROM ranked),
hits AS (
  SELECT trajectory, coef, gene, log_fc, adj_p,
         CAST(row_number() OVER (PARTITION BY trajectory, coef ORDER BY log_fc DESC, gene) AS INTEGER) AS position
  FROM adjusted WHERE abs(log_fc) > log2(1.5) AND adj_p < 0.1)"""

POOLED_STAGE_CONTRASTS_SQL = f"WITH {_CONTRAST_CTES}\nSELECT * FROM contrasts"
BH_ADJUST_SQL = f"WITH {_CONTRAST_CTES}\nSELECT * FROM adjusted"
SIGNIFICANT_GENES_SQL = f"WITH {_CONTRAST_CTES}\nSELECT * FROM hits"
CONTRAST_SUMMARY_SQL = f"""WITH {_CONTRAST_CTES}
SELECT a.trajectory, a.coef, max(a.log_fc) AS max_log_fc, min(a.adj_p) AS min_adj_p, count(*) AS n_genes,
       (SELECT count(*) FROM hits h WHERE h.trajectory = a.trajectory AND h.coef = a.coef) AS n_significant
FROM adjusted a GROUP BY 1, 2"""


def subject_influence(bulk: DataFrame, contrasts: DataFrame) -> DataFrame:
    """How far each pooled log fold change moves when one subject's samples are left out, for each in turn.

    Only subjects with a sample in one of the two stages count, and none whose omission leaves a stage without
    samples. Columns: trajectory, coef, gene, n_subjects, log_fc, lowest, highest, subject (the one that moves
    it furthest), shift, same_sign.
    """
    key = ["trajectory", "j"]
    samples = bulk.groupBy("trajectory", "subject", "stage_idx").agg(F.sum("value").alias("lib"))
    first = samples.where("stage_idx = 1").select("trajectory", "subject", F.col("lib").alias("lib1"))
    later = samples.where("stage_idx > 1").select("trajectory", "subject", F.col("stage_idx").alias("j"), F.col("lib").alias("libj"))
    each = first.join(later.select(*key).distinct(), "trajectory").join(later, [*key, "subject"], "full")
    totals = each.groupBy(*key).agg(F.sum("lib1").alias("all1"), F.sum("libj").alias("allj"),
                                    F.count("lib1").alias("n1"), F.count("libj").alias("nj"))
    left_out = (each.join(F.broadcast(totals), key).where(
        (F.col("n1") > F.col("lib1").isNotNull().cast("int")) & (F.col("nj") > F.col("libj").isNotNull().cast("int")))
        .select(*key, "subject", (F.col("all1") - F.coalesce("lib1", F.lit(0))).alias("rest1"),
                (F.col("allj") - F.coalesce("libj", F.lit(0))).alias("restj")))

    tested = contrasts.where("log_fc IS NOT NULL").select(
        "trajectory", F.substring_index("coef", "_", -1).cast("int").alias("j"), "coef", "gene", "log_fc")
    own1 = bulk.where("stage_idx = 1").select("trajectory", "gene", "subject", F.col("value").alias("v1"))
    ownj = bulk.where("stage_idx > 1").select("trajectory", "gene", "subject", F.col("stage_idx").alias("j"), F.col("value").alias("vj"))
    sum1 = own1.groupBy("trajectory", "gene").agg(F.sum("v1").alias("sum1"))
    sumj = ownj.groupBy("trajectory", "gene", "j").agg(F.sum("vj").alias("sumj"))
    tested = (tested.join(sum1, ["trajectory", "gene"], "left").join(sumj, ["trajectory", "gene", "j"], "left")
              .fillna(0, ["sum1", "sumj"]))
    moved = (spread_join(tested, left_out, key).join(own1, ["trajectory", "gene", "subject"], "left")
             .join(ownj, ["trajectory", "gene", "subject", "j"], "left").fillna(0, ["v1", "vj"])
             .withColumn("again", _log_ratio((F.col("sumj") - F.col("vj")) / F.col("restj"), (F.col("sum1") - F.col("v1")) / F.col("rest1")))
             .withColumn("shift", F.col("again") - F.col("log_fc")))
    furthest = F.min_by(F.struct("subject", "shift"), F.struct(-F.abs("shift"), "subject"))
    found = moved.groupBy("trajectory", "gene", "j").agg(
        F.count("*").alias("n_subjects"), F.min("again").alias("lowest"), F.max("again").alias("highest"), furthest.alias("most"))
    same_sign = ((F.col("log_fc") > 0) & (F.col("lowest") > 0)) | ((F.col("log_fc") < 0) & (F.col("highest") < 0))
    return tested.join(found, ["trajectory", "gene", "j"], "left").select(
        "trajectory", "coef", "gene", F.coalesce("n_subjects", F.lit(0)).alias("n_subjects"), "log_fc", "lowest", "highest",
        "most.subject", "most.shift", F.when(F.col("n_subjects") > 0, same_sign).alias("same_sign"))


SUBJECT_INFLUENCE_SQL = f"""
WITH {USABLE_BULK_CTES},
genes AS (SELECT DISTINCT trajectory, gene FROM bulk),
later AS (SELECT DISTINCT trajectory, stage_idx AS j FROM bulk WHERE stage_idx > 1
          AND trajectory IN (SELECT trajectory FROM bulk WHERE stage_idx = 1)),
pairs AS (SELECT DISTINCT l.trajectory, l.j, b.subject FROM later l JOIN bulk b
          ON b.trajectory = l.trajectory AND b.stage_idx IN (1, l.j)
          UNION ALL SELECT trajectory, j, NULL FROM later),
libs AS (
  SELECT p.trajectory, p.j, p.subject, sum(b.value) FILTER (WHERE b.stage_idx = 1) AS rest1,
         sum(b.value) FILTER (WHERE b.stage_idx = p.j) AS restj
  FROM pairs p JOIN bulk b ON b.trajectory = p.trajectory AND b.subject IS DISTINCT FROM p.subject GROUP BY 1, 2, 3),
again AS (
  SELECT l.trajectory, l.j, g.gene, l.subject,
         log2((coalesce(sum(b.value) FILTER (WHERE b.stage_idx = l.j), 0) / l.restj * 1e6 + 1)
              / (coalesce(sum(b.value) FILTER (WHERE b.stage_idx = 1), 0) / l.rest1 * 1e6 + 1)) AS log_fc
  FROM libs l JOIN genes g ON g.trajectory = l.trajectory
  LEFT JOIN bulk b ON b.trajectory = l.trajectory AND b.gene = g.gene AND b.subject IS DISTINCT FROM l.subject
  WHERE l.rest1 > 0 AND l.restj > 0 GROUP BY l.trajectory, l.j, g.gene, l.subject, l.restj, l.rest1)
SELECT f.trajectory, 'stage_' || f.j AS coef, f.gene, count(a.subject) AS n_subjects, any_value(f.log_fc) AS log_fc,
       min(a.log_fc) AS lowest, max(a.log_fc) AS highest, max(abs(a.log_fc - f.log_fc)) AS furthest
FROM again f LEFT JOIN again a ON a.trajectory = f.trajectory AND a.j = f.j AND a.gene = f.gene AND a.subject IS NOT NULL
WHERE f.subject IS NULL GROUP BY f.trajectory, f.j, f.gene
"""
