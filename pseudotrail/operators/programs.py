"""Group gene curves into early, middle and late programs and order genes for display.

``order_programs`` names clusters by their mean peak time. Clusters come either from the peak-time
terciles (a fast, deterministic grouping) or from ``shape_clusters``, k-Shape clustering (Paparrizos
and Gravano 2015): curves are compared by 1 minus their best normalised cross-correlation over all
shifts, found for many curves at once by Fourier transform, and a centroid is the leading eigenvector
of its aligned members' scatter matrix.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LABELS = ("Early", "Middle", "Late")


def peak_times(curves: DataFrame) -> DataFrame:
    """x of each gene's largest curve value, lowest x on ties. Columns: trajectory, gene, peak_x."""
    return curves.groupBy("trajectory", "gene").agg(
        F.expr("min_by(x, named_struct('neg_y', -y, 'x', x))").alias("peak_x"))


def tercile_clusters(peaks: DataFrame) -> DataFrame:
    """Stand-in clusters from peak time: below 1/3, below 2/3, otherwise (0, 1, 2)."""
    return peaks.withColumn("cluster", F.when(F.col("peak_x") < 1 / 3, 0).when(F.col("peak_x") < 2 / 3, 1)
                            .otherwise(2))


def order_programs(clusters: DataFrame, labels=LABELS) -> DataFrame:
    """Name clusters by increasing mean peak time and number the genes for display.

    ``clusters`` is (trajectory, gene, peak_x, cluster). Non-empty clusters are ranked by mean
    peak_x and take ``labels`` in that order; genes are numbered per trajectory by category, then
    peak_x, then gene. Columns: trajectory, gene, category, peak_x, position.
    """
    means = clusters.groupBy("trajectory", "cluster").agg(F.avg("peak_x").alias("_m"))
    rank = Window.partitionBy("trajectory").orderBy("_m", "cluster")
    names = F.element_at(F.array(*[F.lit(x) for x in labels]), F.row_number().over(rank).cast("int"))
    named = means.select("trajectory", "cluster", names.alias("category"),
                         F.row_number().over(rank).alias("_cat_order"))
    out = clusters.join(F.broadcast(named), ["trajectory", "cluster"])
    order = Window.partitionBy("trajectory").orderBy("_cat_order", "peak_x", "gene")
    return out.select("trajectory", "gene", "category", "peak_x", F.row_number().over(order).cast("int").alias("position"))


def fitted_genes(fits: DataFrame, gcv_max: float = 0.98) -> DataFrame:
    """Genes whose spline fits well enough to cluster (gcv below ``gcv_max``)."""
    return fits.where(F.col("gcv") < gcv_max).select("trajectory", "gene")


# ---------------------------------------------------------------------------------------------
# k-Shape
# ---------------------------------------------------------------------------------------------


def _scaled(x: np.ndarray) -> np.ndarray:
    """Rows with mean 0 and standard deviation 1; flat rows become 0."""
    sd = x.std(axis=-1, keepdims=True)
    return np.where(sd > 1e-12, (x - x.mean(axis=-1, keepdims=True)) / np.where(sd > 1e-12, sd, 1.0), 0.0)


def _best_shifts(curves: np.ndarray, centroid: np.ndarray, max_shift: int) -> tuple[np.ndarray, np.ndarray]:
    """Largest cross-correlation of each curve with the centroid, over both norms, and its shift."""
    size = 1 << (2 * curves.shape[1] - 1).bit_length()
    products = np.fft.irfft(np.fft.rfft(curves, size) * np.conj(np.fft.rfft(centroid, size)), size)
    shifts = np.arange(-max_shift, max_shift + 1)
    products = products[:, shifts % size]
    norms = np.linalg.norm(curves, axis=1) * np.linalg.norm(centroid)
    best = products.argmax(axis=1)
    return products[np.arange(len(curves)), best] / np.where(norms > 0, norms, 1.0), shifts[best]


def _shifted(curves: np.ndarray, by: np.ndarray) -> np.ndarray:
    """Each curve moved to the left by its own number of points, filled with 0."""
    places = np.arange(curves.shape[1]) + by[:, None]
    inside = (places >= 0) & (places < curves.shape[1])
    return np.where(inside, np.take_along_axis(curves, np.where(inside, places, 0), axis=1), 0.0)


def k_shape(curves: np.ndarray, clusters: np.ndarray, k: int, max_shift: int, max_rounds: int = 100):
    """Cluster scaled curves from the given start until no curve moves.

    Returns the cluster and distance of each curve, the rounds run and whether the last one moved none.
    """
    centroids: list[np.ndarray | None] = [None] * k
    shifts = np.zeros((k, len(curves)), int)
    for rounds in range(1, max_rounds + 1):
        distances = np.full((k, len(curves)), np.inf)
        for cluster in range(k):
            own = clusters == cluster
            if own.any():
                members = _scaled(_shifted(curves[own], shifts[cluster, own]))
                leading = np.linalg.eigh(members.T @ members)[1][:, -1]
                # An eigenvector has no sign of its own: take the one that agrees with the members.
                centroids[cluster] = _scaled(leading if (members @ leading).sum() > 0 else -leading)
            if centroids[cluster] is not None:
                likeness, shifts[cluster] = _best_shifts(curves, centroids[cluster], max_shift)
                distances[cluster] = 1 - likeness
        # Distances that differ by rounding only are ties, which go to the lower cluster.
        nearest = (distances <= distances.min(axis=0) + 1e-12).argmax(axis=0)
        moved, clusters = bool((nearest != clusters).any()), nearest
        if not moved:
            break
    return clusters, distances[clusters, np.arange(len(curves))], rounds, not moved


def shape_clusters(curves: DataFrame, k: int = 3, max_shift: int | None = None) -> DataFrame:
    """k-Shape clustering of the gene curves of each trajectory, started from groups of equal size by peak time.

    ``curves`` is (trajectory, gene, curve), the curve as an array; all have the same length. Flat curves have no
    shape and give no row. ``max_shift``: points by which curves may be moved to match; any number by default.
    A trajectory is clustered within one task: its curves are as many as there are genes, however many cells
    and subjects they were fitted on. Columns: trajectory, gene, peak_x, cluster, distance, rounds, converged.
    """
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        points = np.array(rows["curve"].tolist(), float)
        shaped = points.max(axis=1) > points.min(axis=1)
        rows, points = rows[shaped], points[shaped]
        rows = rows.assign(peak_x=points.argmax(axis=1) / max(1, points.shape[1] - 1))
        order = np.lexsort((rows["gene"], rows["peak_x"]))
        rows, points = rows.iloc[order], points[order]
        if len(rows):
            start = k * np.arange(len(rows)) // len(rows)
            most = points.shape[1] - 1 if max_shift is None else max_shift
            rows["cluster"], rows["distance"], rows["rounds"], rows["converged"] = k_shape(_scaled(points), start, k, most)
        return rows.reindex(columns=names)

    kinds = "trajectory string, gene string, peak_x double, cluster int, distance double, rounds int, converged boolean"
    names = [column.split()[0] for column in kinds.split(", ")]
    return curves.select("trajectory", "gene", "curve").groupBy("trajectory").applyInPandas(run, kinds)


def gathered(curves: DataFrame) -> DataFrame:
    """Curves of one row per grid point as arrays. Columns: trajectory, gene, curve."""
    points = F.array_sort(F.collect_list(F.struct("grid_idx", "y")))
    return curves.groupBy("trajectory", "gene").agg(points.alias("points")).select("trajectory", "gene", F.col("points.y").alias("curve"))
