"""Approximate nearest neighbours by inner product, through a hierarchical k-means tree.

The tree is fitted on a sample of at most about ``sample`` vectors; every vector is then filed in its
leaf. A query walks down to its nearest leaf and takes further ones from a priority queue of branches
passed by, best first. How many leaves queries visit is calibrated: for some stored vectors the true
neighbours are found by comparing all, and visits widen until ``recall`` of these lie in visited leaves.

Vectors meet queries in groups: one branch of the tree, cut into parts of bounded size. Of equal vectors
only the ``k + 1`` smallest ids can be among the nearest, so no more of them are filed. The largest inner
product is the smallest distance once a coordinate brings every vector to the same length.

Defined cases: vectors that are null or zero, or hold null or non-finite components, take no part, nor do
rows with a null id or of another length than most; ids are whole numbers, rows repeated with the same id
and vector count once, and no row with the query's id is its neighbour; equal scores rank by id; an empty
table gives no rows; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pseudotrail.session import cut_lineage

#: Vectors and queries of a group at most (on average), and cells of a score matrix held at a time.
GROUP_VECTORS, GROUP_QUERIES, CELLS = 50_000, 20_000, 4_000_000


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of doubles."""
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1 if len(column) else 0)


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances, less the part that is the same for all centres."""
    return (centres ** 2).sum(axis=1) - 2 * points @ centres.T


@dataclass
class Tree:
    """Nodes in the order of their making, the root first; leaves are numbered so that siblings are neighbours."""

    length: float                                   # of the longest vector
    centres: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    leaf: dict[int, int] = field(default_factory=dict)
    branch: list[int] = field(default_factory=list)     # parent node of each leaf

    def levelled(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors with the coordinate that gives them all the same length."""
        rest = np.maximum(self.length ** 2 - (vectors ** 2).sum(axis=1), 0)
        return np.column_stack([vectors, np.sqrt(rest)])

    def grow(self, points: np.ndarray, width: int, depth: int, draw: np.random.Generator, parent: int = 0) -> int:
        """Add a node for the points, and nodes below it; returns its number."""
        node = len(self.centres)
        self.centres.append(points.mean(axis=0))
        self.children.append([])
        groups = _split(points, width, draw) if depth and len(points) >= 2 * width else []
        if len(groups) > 1:
            self.children[node] = [self.grow(group, width, depth - 1, draw, node) for group in groups]
        else:
            self.leaf[node] = len(self.branch)
            self.branch.append(parent)
        return node

    def file(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: the nearest child at every level."""
        points, centres = self.levelled(vectors), np.array(self.centres)
        leaves = np.zeros(len(points), np.int32)
        waiting = [(0, np.arange(len(points)))]
        while waiting:
            node, rows = waiting.pop()
            if not self.children[node]:
                leaves[rows] = self.leaf[node]
            elif len(rows):
                nearest = _distances(points[rows], centres[self.children[node]]).argmin(axis=1)
                waiting += [(child, rows[nearest == k]) for k, child in enumerate(self.children[node])]
        return leaves

    def visits(self, queries: np.ndarray, most: int) -> Iterator[list[int]]:
        """The first leaves of each query's best-bin-first walk."""
        levelled = np.column_stack([queries, np.zeros(len(queries))])
        for far in _distances(levelled, np.array(self.centres)):
            far, waiting, leaves = far.tolist(), [(0.0, 0)], []
            while waiting and len(leaves) < most:
                node = heappop(waiting)[1]
                while self.children[node]:
                    nearest, *others = sorted(self.children[node], key=far.__getitem__)
                    for other in others:
                        heappush(waiting, (far[other], other))
                    node = nearest
                leaves.append(self.leaf[node])
            yield leaves


def _split(points: np.ndarray, width: int, draw: np.random.Generator, rounds: int = 10) -> list[np.ndarray]:
    """Up to ``width`` groups of points by k-means."""
    centres = points[draw.choice(len(points), width, replace=False)]
    for _ in range(rounds):
        nearest = _distances(points, centres).argmin(axis=1)
        groups = [points[nearest == k] for k in range(len(centres))]
        groups = [group for group in groups if len(group)]
        centres = np.array([group.mean(axis=0) for group in groups])
    return groups


def _best(query: np.ndarray, score: np.ndarray, id: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores of each query."""
    order = np.lexsort((id, -score, query))
    query = query[order]
    return order[np.arange(len(order)) - np.searchsorted(query, query) < k]


def _nearest(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int,
             leaves: np.ndarray | None = None, visited: np.ndarray | None = None):
    """Query place, vector place and score of each query's ``k`` nearest among the vectors.

    ``leaves``, in ascending order, and ``visited`` (query by leaf) restrict a query to the vectors of its leaves.
    """
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    step = max(1, CELLS // max(1, len(vectors)))
    for low in range(0, len(queries) if len(vectors) else 0, step):
        some = slice(low, low + step)
        if leaves is None:
            scores = queries[some] @ vectors.T
        else:
            scores = np.full((len(queries[some]), len(vectors)), -np.inf)
            for leaf in np.unique(leaves):
                first, last = np.searchsorted(leaves, [leaf, leaf + 1])
                rows = np.flatnonzero(visited[some, leaf])
                scores[rows, first:last] = queries[some][rows] @ vectors[first:last].T
        scores[query_ids[some][:, None] == ids] = -np.inf
        least = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] > k else np.full(len(scores), -np.inf)
        # Products of equal vectors may differ in the last digits: take what is close, then work it out row by row.
        at, place = np.nonzero((scores >= (least - 1e-9 * np.abs(least))[:, None]) & (scores > -np.inf))
        exact = (queries[some][at] * vectors[place]).sum(axis=1)
        keep = _best(at, exact, ids[place], k)
        found.append((at[keep] + low, place[keep], exact[keep]))
    return tuple(map(np.concatenate, zip(*found)))


def _calibrated_visits(tree: Tree, filed: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int, recall: float) -> int:
    """Leaves to visit so that ``recall`` of the queries' true neighbours lie in them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64), np.empty(0, np.int32)]
        for batch in batches:
            own, leaves = np.asarray(batch["id"]), np.asarray(batch["leaf"])
            at, place, score = _nearest(queries, ids, _matrix(batch["vector"]), own, k)
            best = [np.concatenate(both) for both in zip(best, (at, score, own[place], leaves[place]))]
            keep = _best(*best[:3], k)
            best = [column[keep] for column in best]
        yield pa.record_batch([pa.array(column) for column in best], ["query", "score", "id", "leaf"])

    ranked = filed.mapInArrow(run, "query long, score double, id long, leaf int").withColumn(
        "rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id")))
    walks = [{leaf: place for place, leaf in enumerate(walk)} for walk in tree.visits(queries, len(tree.branch))]
    places = sorted(walks[row.query][row.leaf] for row in ranked.where(F.col("rank") <= k).select("query", "leaf").collect())
    return places[min(len(places) - 1, int(recall * len(places)))] + 1 if places else 1


def _search_group(n_leaves: int, k: int):
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        vectors = vectors.combine_chunks().sort_by("leaf")
        leaves = np.asarray(vectors["leaf"])
        walks = queries["leaves"].combine_chunks()
        visited = np.zeros((len(queries), n_leaves), bool)
        visited[np.repeat(np.arange(len(queries)), np.diff(walks.offsets)), np.asarray(walks.flatten())] = True
        ids, query_ids = np.asarray(vectors["id"]), np.asarray(queries["id"])
        at, place, score = _nearest(_matrix(queries["vector"].combine_chunks()), query_ids,
                                    _matrix(vectors["vector"].combine_chunks()), ids, k, leaves, visited)
        return pa.table({"query": query_ids[at], "id": ids[place], "score": score})

    return run


def nearest(table: DataFrame, queries: Column, k: int = 20, id: str = "vec_id", vector: str = "embedding",
            recall: float = 0.95, width: int = 16, sample: int = 50_000, calibration: int = 200) -> DataFrame:
    """The ``k`` nearest rows found for each row that the condition ``queries`` picks.

    Columns: ``query_id``, ``rank`` from 1, the neighbour's id and ``score``, the inner product in double precision.
    ``width``: children of a node; the tree has two levels, or three beyond 1,000,000 vectors.
    """
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    rows = table.select(table[id].cast("long").alias("id"), table[vector].alias("vector"), queries.alias("asked")).where(
        F.col("id").isNotNull() & ~F.exists("vector", bad) & F.exists("vector", lambda x: x != 0))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.max(length).alias("length"))
    usual = sizes.orderBy(F.desc("n"), "size").first()
    kind = f"query_id long, rank int, {id} long, score double"
    if usual is None:
        return table.sparkSession.createDataFrame([], kind)
    rows = rows.where(F.size("vector") == usual["size"])

    drawn = rows.where(F.rand(11) < sample / usual.n).select("id", "vector").toArrow()
    draw = np.random.default_rng(5)
    ids, points = np.asarray(drawn["id"]), _matrix(drawn["vector"].combine_chunks())
    tree = Tree(usual.length)
    tree.grow(tree.levelled(points), width, 2 if usual.n <= 1_000_000 else 3, draw)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = tree.file(_matrix(batch["vector"])) if len(batch) else np.empty(0, np.int32)
            branches = np.array(tree.branch, np.int32)[leaves]
            yield pa.record_batch([batch["id"], batch["vector"], pa.array(leaves), pa.array(branches)],
                                  ["id", "vector", "leaf", "branch"])

    element = rows.schema["vector"].dataType.simpleString()
    copies = Window.partitionBy("vector").orderBy("id")
    distinct = (rows.select("id", "vector").withColumn("copy", F.dense_rank().over(copies)).where(F.col("copy") <= k + 1)
                .dropDuplicates(["vector", "id"]).select("id", "vector"))
    filed = cut_lineage(distinct.mapInArrow(file, f"id long, vector {element}, leaf int, branch int"))
    some = draw.permutation(len(ids))[:calibration]
    most = _calibrated_visits(tree, filed, ids[some], points[some], k, recall)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, branches, visited = [], [], []
            for row, leaves in enumerate(tree.visits(_matrix(batch["vector"]), most) if len(batch) else ()):
                by_branch: dict[int, list[int]] = {}
                for leaf in leaves:
                    by_branch.setdefault(tree.branch[leaf], []).append(leaf)
                rows += [row] * len(by_branch)
                branches += by_branch
                visited += by_branch.values()
            asked = batch.take(pa.array(rows, pa.int32()))
            yield pa.record_batch([asked["id"], asked["vector"], pa.array(branches, pa.int32()),
                                   pa.array(visited, pa.list_(pa.int32()))], ["id", "vector", "branch", "leaves"])

    # Cut each branch into parts; the vectors of a part meet every part of the queries, and the other way round.
    asked = rows.where("asked").select("id", "vector").dropDuplicates(["id", "vector"])
    query_parts = max(1, -(-asked.count() // GROUP_QUERIES))
    numbered = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    parts = F.broadcast(filed.groupBy("branch").agg(F.ceil(F.count("*") / GROUP_VECTORS).cast("int").alias("parts")))
    members = (filed.join(parts, "branch").withColumn("part", F.pmod(F.hash("id"), "parts"))
               .withColumn("query_part", numbered(F.lit(query_parts))))
    walks = (asked.mapInArrow(walk, f"id long, vector {element}, branch int, leaves array<int>").join(parts, "branch")
             .withColumn("part", numbered(F.col("parts"))).withColumn("query_part", F.pmod(F.hash("id"), F.lit(query_parts))))
    keys = ["branch", "part", "query_part"]
    found = (members.select(*keys, "id", "vector", "leaf").groupBy(*keys)
             .cogroup(walks.select(*keys, "id", "vector", "leaves").groupBy(*keys))
             .applyInArrow(_search_group(len(tree.branch), k), "query long, id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(
        F.col("query").alias("query_id"), "rank", F.col("id").alias(id), "score")
