"""Shape clusters of small trajectories, on curves made up for the test."""

from __future__ import annotations

import math

import numpy as np

from pseudotrail.operators.programs import gathered, shape_clusters
from pseudotrail.plans.run_reports import report_fitted_curves
from tests.compare import duck


def test_a_trajectory_with_fewer_genes_than_clusters_is_clustered(spark):
    curves = [(name, f"G{gene}", i, i / 19, math.exp(-((i - 3 * gene - 2) ** 2) / 8))
              for name, genes in (("A_B", 2), ("C_D", 6)) for gene in range(genes) for i in range(20)]
    found = shape_clusters(gathered(spark.createDataFrame(
        curves, "trajectory string, gene string, grid_idx int, x double, y double"))).collect()
    assert sorted((row.trajectory, row.gene) for row in found) == sorted({row[:2] for row in curves})
    assert len({row.cluster for row in found if row.trajectory == "A_B"}) == 2


def direct_k_shape(curves, k=3):
    """Plain loops over curves, clusters and shifts."""
    scale = lambda x: (x - x.mean()) / x.std() if x.std() > 1e-12 else 0 * x
    n, length = curves.shape
    curves = np.array([scale(x) for x in curves])
    labels = [k * r // n for r in range(n)]
    centroids, rounds = [None] * k, 0

    def match(x, c):
        products = np.correlate(x, c, "full") / (np.linalg.norm(x) * np.linalg.norm(c))
        return products.max(), int(products.argmax()) - (length - 1)

    while True:
        rounds += 1
        updated = list(centroids)
        for j in range(k):
            scatter, members = np.zeros((length, length)), []
            for x, label in zip(curves, labels):
                if label == j:
                    shift = match(x, centroids[j])[1] if centroids[j] is not None else 0
                    moved = np.array([x[i + shift] if 0 <= i + shift < length else 0.0 for i in range(length)])
                    members.append(scale(moved))
                    scatter += np.outer(members[-1], members[-1])
            if members:
                leading = np.linalg.eigh(scatter)[1][:, -1]
                updated[j] = scale(leading if sum(m @ leading for m in members) > 0 else -leading)
        centroids = updated
        distances = [[1 - match(x, c)[0] if c is not None else np.inf for c in centroids] for x in curves]
        nearest = [int(np.flatnonzero(np.array(d) <= min(d) + 1e-12)[0]) for d in distances]
        if nearest == labels or rounds == 100:
            return labels, [min(d) for d in distances], rounds
        labels = nearest


def test_shape_clusters_equal_plain_loops(spark):
    draw = np.random.default_rng(8)
    grid = np.linspace(0, 1, 40)
    shapes = [lambda c: np.exp(-((grid - c) / 0.1) ** 2), lambda c: np.tanh((grid - c) * 9), lambda c: np.sin(9 * grid + 6 * c)]
    curves = np.array([shapes[i % 3](draw.uniform(0.2, 0.8)) + draw.normal(0, 0.1, 40) for i in range(60)])
    rows = [("A", f"G{i:02}", curve.tolist()) for i, curve in enumerate(curves)] + [("B", "only", curves[0].tolist()), ("A", "flat", [1.0] * 40)]
    found = shape_clusters(spark.createDataFrame(rows, "trajectory string, gene string, curve array<double>"))
    by_gene = {row.gene: row for row in found.collect()}
    order = sorted(range(60), key=lambda i: (curves[i].argmax(), f"G{i:02}"))
    labels, distances, rounds = direct_k_shape(curves[order])
    assert len(by_gene) == 61 and by_gene["only"].cluster == 0 and by_gene["only"].converged
    assert [by_gene[f"G{i:02}"].cluster for i in order] == labels and rounds > 2
    assert np.allclose([by_gene[f"G{i:02}"].distance for i in order], distances)
    assert {row.rounds for gene, row in by_gene.items() if gene != "only"} == {rounds}


def test_published_curves_give_an_ordered_term_table(spark, sf001):
    """Every number of the table, worked out anew with whole-number binomials."""
    fitted = duck(sf001, f"SELECT DISTINCT * FROM read_parquet('{sf001}/fitted_curves.parquet')")
    sets = duck(sf001, "SELECT * FROM gene_sets")
    expected = []
    for (run, trajectory), genes in fitted.groupby(["run_id", "trajectory"]):
        universe, programs = set(genes.gene), {}
        for row in genes.itertuples():
            if row.mi > 0.1 and row.gcv < 0.98 and row.curve is not None and len(row.curve) == 100 and np.isfinite(row.curve).all():
                peak = int(np.argmax(row.curve))
                programs.setdefault((peak >= 33) + (peak >= 66), set()).add(row.gene)
        tested = []
        for name, cluster in zip(("Early", "Middle", "Late"), sorted(programs)):
            for library, terms in sets.groupby("library"):
                family = []
                for term in terms.itertuples():
                    members = {gene.strip(" ") for gene in term.genes if gene} & universe
                    shared, n, m, size = members & programs[cluster], len(universe), len(members), len(programs[cluster])
                    if shared:
                        k = len(shared)
                        tail = sum(math.comb(m, i) * math.comb(n - m, size - i) for i in range(k, min(m, size) + 1))
                        odds = k * (n - m - size + k) / max(1, (m - k) * (size - k))
                        family.append([name, library, term.term, k, m, tail / math.comb(n, size), odds, ";".join(sorted(shared))])
                family.sort(key=lambda r: r[5])
                least = 1.0
                for place in range(len(family), 0, -1):
                    least = min(least, family[place - 1][5] * len(family) / place)
                    family[place - 1].append(least)
                tested += family
        kept = {}
        for row in sorted((r for r in tested if r[8] < 0.05 and r[3] > 10), key=lambda r: (r[5], r[0], r[1], r[2])):
            kept.setdefault(row[7], row)
        for position, row in enumerate(sorted(kept.values(), key=lambda r: (r[0], -r[6], r[1], r[2])), 1):
            expected.append((run, trajectory, position, *row[:5], row[5], row[8], row[6], -math.log(row[5]) * row[6], row[7]))
    found = sorted(map(tuple, report_fitted_curves(spark, sf001).collect()))
    assert len(found) == len(expected) > 0
    for row, other in zip(found, sorted(expected)):
        assert row[:8] == other[:8] and row[12] == other[12]
        assert np.allclose(row[8:12], other[8:12], rtol=1e-6)
