"""Put all subjects of a trajectory on one pseudotime axis.

1. ``stratified_downsample`` caps the cells per subject while keeping the spread of scores.
2. ``subject_sequences`` turns each subject's cells, ordered by score, into a short sequence of
   bin means (score, stage).
3. ``warping_paths`` aligns each subject's sequence to a template by dynamic time warping
   (Sakoe and Chiba 1978); ``consensus_sequence`` refines the template by repeated alignment and
   averaging (DTW barycenter averaging, Petitjean et al. 2011).
4. ``aligned_pseudotime`` gives every sampled cell the mean template position of its bin.

Cells are handled only by windows over one subject's sampled cells (at most ``n``) and by equi-
joins. The warping itself runs per subject in ``mapInPandas`` on sequences of at most ``length``
points; a template is one short row per trajectory. Template means use exact decimal sums, so a
round's result does not depend on how the pairs are partitioned, and convergence is reproducible.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pseudotrail.operators.cohort import SCORED_CTES, USABLE_CTES
from pseudotrail.session import cut_lineage

EXACT = "decimal(38,18)"


def stratified_downsample(scored: DataFrame, n: int = 1500, bins: int = 10, seed: int = 0) -> DataFrame:
    """At most ``n`` cells per trajectory and subject, in proportion to equal-width score bins.

    Subjects with at most ``n`` cells keep all. Otherwise each of ``bins`` equal-width bins of the
    subject's score range gets floor(n * bin count / subject count) cells, and the remaining slots
    go one each to the bins with the largest fractional parts (ties to the lower bin). Within a bin
    the cells with the smallest md5 of ``seed:subject:cell_id`` are kept, ties by cell_id.

    The per-bin ranking is a window with a literal row limit, so Spark keeps only the first ``n``
    rows of each bin per map task before the shuffle: a subject holding a large share of the
    cohort never sends more than ``n`` rows per task to one reducer.
    Columns: trajectory, subject, cell_id, cell_type, stage_idx, score.
    """
    keys = ["trajectory", "subject"]
    stats = scored.groupBy(*keys).agg(F.count(F.lit(1)).alias("_cnt"), F.min("score").alias("_lo"),
                                      F.max("score").alias("_hi"))
    cols = ["trajectory", "subject", "cell_id", "cell_type", "stage_idx", "score"]
    s = scored.join(stats, keys)
    small = s.where(F.col("_cnt") <= n).select(*cols)
    width = F.col("_hi") - F.col("_lo")
    bin_ = (F.when(width == 0, F.lit(0))
            .otherwise(F.least(F.floor((F.col("score") - F.col("_lo")) / width * bins), F.lit(bins - 1)))
            .cast("int"))
    big = s.where(F.col("_cnt") > n).withColumn("_bin", bin_)
    counts = big.groupBy(*keys, "_bin").agg(F.count(F.lit(1)).alias("_bc"), F.first("_cnt").alias("_cnt"))
    share = F.lit(n).cast("long") * F.col("_bc")
    counts = counts.select(*keys, "_bin", (share / F.col("_cnt")).cast("long").alias("_base"),
                           (share % F.col("_cnt")).alias("_rem"))
    subj = Window.partitionBy(*keys)
    left = F.lit(n) - F.sum("_base").over(subj)
    by_frac = Window.partitionBy(*keys).orderBy(F.col("_rem").desc(), F.col("_bin").asc())
    quotas = counts.select(*keys, "_bin", (F.col("_base") + F.when(F.row_number().over(by_frac) <= left, 1)
                                           .otherwise(0)).alias("_quota"))
    order_key = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("subject"), F.col("cell_id")))
    in_bin = Window.partitionBy(*keys, "_bin").orderBy(order_key, F.col("cell_id"))
    ranked = big.withColumn("_rn", F.row_number().over(in_bin)).where(F.col("_rn") <= n)
    kept = ranked.join(quotas, [*keys, "_bin"]).where(F.col("_rn") <= F.col("_quota")).select(*cols)
    return small.unionByName(kept)


def subject_sequences(sampled: DataFrame, stages: DataFrame, length: int = 100) -> tuple[DataFrame, DataFrame]:
    """Each subject's cells ordered by (score, cell_id), cut into min(length, cells) equal bins.

    The first (cells mod bins) bins hold one extra cell. Returns (sequences, cell_bins):
    sequences = trajectory, subject, position, n_cells, score, stage, with stage =
    (mean stage_idx - 1)/(K - 1) (0 for one-stage trajectories); cell_bins = trajectory, subject,
    cell_id, position.
    """
    keys = ["trajectory", "subject"]
    order = Window.partitionBy(*keys).orderBy("score", "cell_id")
    r = F.row_number().over(order) - 1
    c = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    cells = sampled.select("trajectory", "subject", "cell_id", "stage_idx", "score", r.alias("_r"), c.alias("_c"))
    b = F.least(F.lit(length), F.col("_c"))
    q = (F.col("_c") / b).cast("long")
    rem = F.col("_c") % b
    head = rem * (q + 1)
    pos = (F.when(F.col("_r") < head, (F.col("_r") / (q + 1)).cast("long"))
           .otherwise(rem + ((F.col("_r") - head) / q).cast("long"))).cast("int")
    cell_bins = cells.select("trajectory", "subject", "cell_id", "stage_idx", "score", pos.alias("position"))
    k = stages.select("trajectory", "n_stages").distinct()
    seqs = (cell_bins.groupBy(*keys, "position")
            .agg(F.count(F.lit(1)).alias("n_cells"), F.avg("score").alias("score"), F.avg("stage_idx").alias("_st"))
            .join(F.broadcast(k), "trajectory")
            .select(*keys, "position", "n_cells", "score",
                    F.when(F.col("n_stages") > 1, (F.col("_st") - 1) / (F.col("n_stages") - 1))
                    .otherwise(F.lit(0.0)).alias("stage")))
    return seqs, cell_bins.select("trajectory", "subject", "cell_id", "position")


def mean_template(sequences: DataFrame) -> DataFrame:
    """Position-wise mean (score, stage) over the subjects having each position."""
    return (sequences.groupBy("trajectory", "position")
            .agg(F.avg(F.col("score").cast(EXACT)).cast("double").alias("score"),
                 F.avg(F.col("stage").cast(EXACT)).cast("double").alias("stage")))


def _as_arrays(df: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    pts = F.array_sort(F.collect_list(F.struct("position", "score", "stage")))
    return (df.groupBy(*keys).agg(pts.alias("_pts"))
            .select(*keys, F.col("_pts.score").alias(f"{prefix}_score"), F.col("_pts.stage").alias(f"{prefix}_stage")))


def dtw_path(a: np.ndarray, b: np.ndarray, tie: float = 0.0) -> tuple[list[tuple[int, int]], float]:
    """Warping path and cost between point sequences ``a`` (n x 2) and ``b`` (m x 2).

    Squared Euclidean cost; D(i,j) = cost + min(D(i-1,j-1), D(i-1,j), D(i,j-1)). The path is traced
    back from the last cell taking the predecessor with the least D, preferring the diagonal,
    then (i-1, j), on ties: values of D that differ by ``tie`` at most.
    """
    n, m = len(a), len(b)
    cost = ((a[:, None, :] - b[None, :, :]) ** 2).sum(axis=2)
    acc = np.empty((n, m))
    acc[0, 0] = cost[0, 0]
    for j in range(1, m):
        acc[0, j] = cost[0, j] + acc[0, j - 1]
    for i in range(1, n):
        up = acc[i - 1]
        best = np.minimum(np.concatenate(([np.inf], up[:-1])), up)
        row = cost[i] + best
        acc_i = acc[i]
        acc_i[0] = row[0]
        ci = cost[i]
        prev = acc_i[0]
        for j in range(1, m):
            alt = ci[j] + prev
            v = row[j] if row[j] <= alt else alt
            acc_i[j] = v
            prev = v
    i, j = n - 1, m - 1
    path = [(i, j)]
    while i > 0 or j > 0:
        options = []
        if i > 0 and j > 0:
            options.append((acc[i - 1, j - 1], i - 1, j - 1))
        if i > 0:
            options.append((acc[i - 1, j], i - 1, j))
        if j > 0:
            options.append((acc[i, j - 1], i, j - 1))
        least = min(options)[0]
        _, i, j = next(option for option in options if option[0] <= least + tie)
        path.append((i, j))
    path.reverse()
    return path, float(acc[n - 1, m - 1])


PATH_SCHEMA = ("trajectory string, subject string, position int, template_position int, total_cost double, "
               "score double, stage double")


def _align_partition(tie: float):
    def run(batches):
        for pdf in batches:
            rows = []
            for rec in pdf.itertuples(index=False):
                a = np.column_stack([np.asarray(rec.a_score, dtype=float), np.asarray(rec.a_stage, dtype=float)])
                b = np.column_stack([np.asarray(rec.b_score, dtype=float), np.asarray(rec.b_stage, dtype=float)])
                path, total = dtw_path(a, b, tie)
                for i, j in path:
                    rows.append((rec.trajectory, rec.subject, i, j, total, a[i, 0], a[i, 1]))
            yield pd.DataFrame(rows, columns=["trajectory", "subject", "position", "template_position", "total_cost",
                                              "score", "stage"])
    return run


def align_to_template(sequences: DataFrame, template: DataFrame, tie: float = 0.0) -> DataFrame:
    """DTW path of every subject sequence to its trajectory's template, one row per path pair.

    Each subject becomes one row holding its own points and its trajectory's template points
    (both at most ``length`` long), and the warping runs per row in Arrow batches.
    Columns: trajectory, subject, position, template_position, total_cost, score, stage
    (the subject point's values, for averaging).
    """
    subj = _as_arrays(sequences, ["trajectory", "subject"], "a")
    tmpl = _as_arrays(template, ["trajectory"], "b")
    return subj.join(tmpl, "trajectory").mapInPandas(_align_partition(tie), PATH_SCHEMA)


def warping_paths(sequences: DataFrame, template: DataFrame | None = None) -> DataFrame:
    """DTW paths to ``template`` (default: the position-wise mean of the sequences)."""
    template = mean_template(sequences) if template is None else template
    return align_to_template(sequences, template).select(
        "trajectory", "subject", "position", "template_position", "total_cost")


def consensus_sequence(sequences: DataFrame, max_iter: int = 10, tie: float = 0.0) -> DataFrame:
    """The cohort's average sequence under time warping, per trajectory.

    Starts from the position-wise mean. Each round aligns every subject to the current template and
    replaces template point j by the mean of the subject points paired with j. A trajectory stops
    after ``max_iter`` rounds or after a round that changes no point; ``rounds`` is the number run.
    The template is checkpointed every round, so the plan stays short and a lost executor only
    repeats the current round. Columns: trajectory, position, score, stage, rounds.
    """
    seqs = cut_lineage(sequences.select("trajectory", "subject", "position", "score", "stage"))
    template = cut_lineage(mean_template(seqs).withColumn("rounds", F.lit(0)))
    active = [r.trajectory for r in template.select("trajectory").distinct().collect()]
    for round_no in range(1, max_iter + 1):
        if not active:
            break
        live = F.col("trajectory").isin(active)
        current = template.where(live).select("trajectory", "position", "score", "stage")
        pairs = align_to_template(seqs.where(live), current, tie)
        updated = (pairs.groupBy("trajectory", F.col("template_position").alias("position"))
                   .agg(F.avg(F.col("score").cast(EXACT)).cast("double").alias("new_score"),
                        F.avg(F.col("stage").cast(EXACT)).cast("double").alias("new_stage")))
        merged = current.join(updated, ["trajectory", "position"], "left").select(
            "trajectory", "position",
            F.coalesce("new_score", "score").alias("score"), F.coalesce("new_stage", "stage").alias("stage"),
            ((F.coalesce("new_score", "score") != F.col("score")) |
             (F.coalesce("new_stage", "stage") != F.col("stage"))).alias("_changed"),
            F.lit(round_no).alias("rounds"))
        merged = cut_lineage(merged)
        still = {r.trajectory for r in merged.where("_changed").select("trajectory").distinct().collect()}
        template = cut_lineage(template.where(~live).unionByName(merged.drop("_changed")))
        active = [t for t in active if t in still]
    return template.select("trajectory", F.col("position").cast("int"), "score", "stage",
                           F.col("rounds").cast("int"))


def aligned_pseudotime(sampled: DataFrame, cell_bins: DataFrame, sequences: DataFrame,
                       template: DataFrame, tie: float = 0.0) -> DataFrame:
    """Each sampled cell's place on the shared 0..1 axis.

    A bin's pseudotime is the mean template position paired with it, divided by (template length
    - 1), or 0 for a one-point template; a cell takes its bin's value.
    Columns: trajectory, subject, cell_id, cell_type, score, pseudotime.
    """
    pairs = align_to_template(sequences, template.select("trajectory", "position", "score", "stage"), tie)
    m = template.groupBy("trajectory").agg(F.count(F.lit(1)).alias("_m"))
    per_bin = (pairs.groupBy("trajectory", "subject", "position")
               .agg(F.avg(F.col("template_position").cast(EXACT)).cast("double").alias("_mean_pos"))
               .join(F.broadcast(m), "trajectory")
               .select("trajectory", "subject", "position",
                       F.when(F.col("_m") > 1, F.col("_mean_pos") / (F.col("_m") - 1)).otherwise(F.lit(0.0))
                       .alias("pseudotime")))
    return (sampled.join(cell_bins, ["trajectory", "subject", "cell_id"])
            .join(per_bin, ["trajectory", "subject", "position"])
            .select("trajectory", "subject", "cell_id", "cell_type", "score", "pseudotime"))


_SAMPLED_CTES = """{scored},
stats AS (SELECT trajectory, subject, count(*) AS cnt, min(score) AS lo, max(score) AS hi
          FROM scored GROUP BY 1, 2),
s AS (SELECT sc.*, st.cnt, st.lo, st.hi,
             CASE WHEN st.hi = st.lo THEN 0 ELSE least(floor((sc.score - st.lo) / (st.hi - st.lo) * {bins}), {bins} - 1) END AS bin
      FROM scored sc JOIN stats st USING (trajectory, subject)),
bc AS (SELECT trajectory, subject, bin, count(*) AS c, any_value(cnt) AS cnt FROM s WHERE cnt > {n} GROUP BY 1, 2, 3),
q AS (SELECT trajectory, subject, bin, ({n} * c) // cnt AS base, ({n} * c) % cnt AS rem FROM bc),
q2 AS (SELECT *, {n} - sum(base) OVER (PARTITION BY trajectory, subject) AS leftover,
              row_number() OVER (PARTITION BY trajectory, subject ORDER BY rem DESC, bin) AS fr FROM q),
quota AS (SELECT trajectory, subject, bin, base + CASE WHEN fr <= leftover THEN 1 ELSE 0 END AS quota FROM q2),
ranked AS (SELECT s.*, row_number() OVER (PARTITION BY trajectory, subject, bin
                  ORDER BY md5('{seed}:' || subject || ':' || cell_id), cell_id) AS rn FROM s WHERE cnt > {n}),
sampled AS (
  SELECT trajectory, subject, cell_id, cell_type, stage_idx, score FROM s WHERE cnt <= {n}
  UNION ALL
  SELECT r.trajectory, r.subject, r.cell_id, r.cell_type, r.stage_idx, r.score
  FROM ranked r JOIN quota q USING (trajectory, subject, bin) WHERE r.rn <= q.quota)"""


def sampled_ctes(n: int = 1500, bins: int = 10, seed: int = 0) -> str:
    """SQL common table expressions ending in ``sampled`` (the downsampled scored cells)."""
    return _SAMPLED_CTES.format(scored=SCORED_CTES, n=n, bins=bins, seed=seed)


STRATIFIED_DOWNSAMPLE_SQL = f"WITH {sampled_ctes()}\nSELECT * FROM sampled"

_SEQUENCES_CTES = """,
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY trajectory, subject ORDER BY score, cell_id) - 1 AS r,
         count(*) OVER (PARTITION BY trajectory, subject) AS c FROM sampled),
shaped AS (SELECT *, least({length}, c) AS b FROM ordered),
binned AS (
  SELECT *, CASE WHEN r < (c % b) * (c // b + 1) THEN r // (c // b + 1)
                 ELSE (c % b) + (r - (c % b) * (c // b + 1)) // (c // b) END AS position FROM shaped),
sequences AS (
  SELECT b.trajectory, b.subject, CAST(b.position AS INTEGER) AS position, count(*) AS n_cells,
         avg(b.score) AS score,
         CASE WHEN any_value(st.n_stages) > 1 THEN (avg(b.stage_idx) - 1) / (any_value(st.n_stages) - 1) ELSE 0 END AS stage
  FROM binned b JOIN (SELECT DISTINCT trajectory, n_stages FROM stages) st USING (trajectory)
  GROUP BY 1, 2, 3)"""

SUBJECT_SEQUENCES_SQL = f"WITH {sampled_ctes()}{_SEQUENCES_CTES.format(length=100)}\nSELECT * FROM sequences"
