"""Similarity join of texts on the Jaccard similarity of their word n-grams, through a MinHash LSH forest.

Each text gets several MinHash signatures; each signature is a path in a prefix trie, and texts that
share a path down to some depth are candidates. Deep paths are selective but miss pairs, so the depth
is shortened step by step until a pair at the threshold is found with the target probability.
Candidates are grouped by connected components of the shared paths, and every pair within a group is
then compared exactly, in blocks of bounded size.

Exact copies are joined beforehand by a hash of the text, so one text stands for all its copies and a
large group of copies costs as much as one text.

Defined cases: a text of fewer than ``size`` words has one n-gram, all its words; null texts and texts
without words are linked to nothing; repeated rows are copies; an empty table gives an empty result;
other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pseudotrail.llm.components import connected_components
from pseudotrail.llm.words import Words, mix, split_words, window_hashes
from pseudotrail.session import cut_lineage

#: N-grams that one block of a candidate group holds at most, but for a longer single text.
BLOCK_NGRAMS = 500_000


def path_depth(threshold: float, recall: float, trees: int, deepest: int = 12) -> int:
    """The deepest shared path that still finds a pair at the threshold with probability ``recall``."""
    depth = deepest
    while depth > 1 and 1 - (1 - threshold ** depth) ** trees < recall:
        depth -= 1
    return depth


def ngrams(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every distinct n-gram, ordered by row."""
    hashes = words.hashes()
    starts, found = window_hashes(hashes, words.bounds, size)
    rows = words.row_of_word()[starts]
    for row in np.flatnonzero((words.counts > 0) & (words.counts < size)):
        whole = window_hashes(hashes[words.bounds[row]:words.bounds[row + 1]], np.array([0, words.counts[row]]),
                              int(words.counts[row]))[1]
        found, rows = np.append(found, whole), np.append(rows, row)
    order = np.lexsort((found, rows))
    found, rows = found[order], rows[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (rows[1:] != rows[:-1])
    return found[new], rows[new]


def _paths(size: int, trees: int, depth: int):
    """Shared-path keys of each text, one for each tree."""
    factors = np.random.default_rng(3).integers(0, 1 << 63, (trees, depth), np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch["text"]):
                found, rows = ngrams(words, size)
                if not len(found):
                    continue
                first = np.flatnonzero(np.diff(rows, prepend=-1))
                keys = np.empty((len(first), trees), np.uint64)
                for tree in range(trees):
                    path = np.full(len(first), tree, np.uint64)
                    for factor in factors[tree]:
                        path = mix(path ^ np.minimum.reduceat(found * factor, first))
                    keys[:, tree] = path
                lists = pa.ListArray.from_arrays(
                    np.arange(0, keys.size + 1, trees, dtype=np.int32), keys.reshape(-1).view(np.int64))
                yield pa.record_batch([batch["key"].take(pa.array(rows[first] + words.first_row)), lists], ["key", "paths"])

    return run


def _sets(size: int):
    """Distinct n-grams of each text as one list."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch["text"]):
                found, rows = ngrams(words, size)
                ends = np.searchsorted(rows, np.arange(words.rows + 1)).astype(np.int32)
                part = slice(words.first_row, words.first_row + words.rows)
                yield pa.record_batch([batch["grp"][part], batch["key"][part],
                                       pa.ListArray.from_arrays(ends, found.view(np.int64))], ["grp", "key", "ngrams"])

    return run


def _overlaps(columns: np.ndarray, owner: np.ndarray, left: int, right: int) -> np.ndarray:
    """Shared n-grams of each text of the left block with each of the right; texts are numbered left to right."""
    order = np.argsort(columns, kind="stable")
    columns, owner = columns[order], owner[order]
    number = np.cumsum(np.diff(columns, prepend=columns[:1]) != 0)
    often = np.bincount(number)[number] > 1
    _, number = np.unique(number[often], return_inverse=True)
    owner = owner[often]
    shared = np.zeros((left, right), np.float32)
    for low in range(0, int(number.max(initial=-1)) + 1, 2048):
        a, b = np.searchsorted(number, [low, low + 2048])
        grid = np.zeros((left + right, 2048), np.float32)
        grid[owner[a:b], number[a:b] - low] = 1
        shared += grid[:left] @ grid[left:].T
    return shared


def _connect(linked: np.ndarray, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text of ``x`` and of ``y`` the smallest text that it is connected with through any number of links."""
    while True:
        left = np.minimum(x, np.where(linked, y[None, :], np.iinfo(np.int64).max).min(1, initial=np.iinfo(np.int64).max))
        right = np.minimum(y, np.where(linked, left[:, None], np.iinfo(np.int64).max).min(0, initial=np.iinfo(np.int64).max))
        if (left == x).all() and (right == y).all():
            return x, y
        x, y = left, right


def _compare(threshold: float):
    """Links found between two blocks of a candidate group: per text their number and the smallest text connected with it.

    The smallest direct partner would not do: a link that is neither text's smallest would be lost, and its class split.
    """
    def run(pairs: pd.DataFrame) -> pd.DataFrame:
        pairs = pairs.drop_duplicates(["key", "block"]).sort_values(["block", "key"], kind="stable")
        same = pairs["first"].iat[0] == pairs["second"].iat[0]
        left = pairs[pairs.block == pairs["first"].iat[0]]
        right = left if same else pairs[pairs.block == pairs["second"].iat[0]]
        if left.empty or right.empty:
            return pd.DataFrame({"node": [], "partner": [], "links": []}).astype("int64")
        both = [*left.ngrams, *right.ngrams]
        sizes = np.array([len(x) for x in both])
        out = []
        # A strip of rows at a time keeps the dense parts small.
        for low in range(0, len(left), 1000):
            strip = range(low, min(low + 1000, len(left)))
            for at in range(0, len(right), 1000):
                other = range(at, min(at + 1000, len(right)))
                chosen = [*strip, *(len(left) + k for k in other)]
                shared = _overlaps(np.concatenate([both[k] for k in chosen]),
                                   np.repeat(np.arange(len(chosen)), sizes[chosen]), len(strip), len(other))
                a, b = sizes[list(strip)], sizes[[len(left) + k for k in other]]
                linked = shared >= threshold * (a[:, None] + b[None, :] - shared) - 1e-3
                x, y = left.key.to_numpy()[list(strip)], right.key.to_numpy()[list(other)]
                linked &= x[:, None] != y[None, :]
                for keys, least, hits in zip((x, y), _connect(linked, x, y), (linked,) if same else (linked, linked.T)):
                    some = hits.any(1)
                    out.append(pd.DataFrame({"node": keys[some], "partner": least[some], "links": hits[some].sum(1)}))
        return pd.concat(out).astype("int64")

    return run


def similar_texts(docs: DataFrame, threshold: float = 0.8, size: int = 5, recall: float = 0.999, trees: int = 32,
                  id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of ``docs``: its id, ``class_id`` and ``n_links``.

    ``class_id``: smallest id among all texts that copies and links connect. ``n_links``: number of
    different texts whose similarity is at least ``threshold``.
    """
    texts = docs.select(docs[id].alias("id"), F.coalesce(docs[text], F.lit("")).alias("text"))
    texts = texts.withColumn("key", F.xxhash64("text"))
    depth = path_depth(threshold, recall, trees)
    paths = (texts.select("key", "text").mapInArrow(_paths(size, trees, depth), "key long, paths array<long>")
             .select("key", F.explode("paths").alias("path")))
    # Each path links its texts to the smallest of them, so a group gives as many rows as it has texts.
    centre = paths.groupBy("path").agg(F.min("key").alias("b"), F.max("key").alias("most")).where("b < most")
    candidates = cut_lineage(connected_components(
        paths.join(centre, "path").select(F.col("key").alias("a"), "b")).withColumnRenamed("component", "grp"))

    members = (texts.select("key", "text").join(candidates.hint("shuffle_hash"), texts["key"] == candidates["node"])
               .select("grp", "key", "text"))
    sets = cut_lineage(members.mapInArrow(_sets(size), "grp long, key long, ngrams array<long>")
                       .dropDuplicates(["key"]))
    blocks = sets.groupBy("grp").agg(F.ceil(F.sum(F.size("ngrams")) / BLOCK_NGRAMS).cast("int").alias("blocks"))
    dealt = sets.join(blocks, "grp").withColumn("block", F.pmod(F.hash("key"), "blocks"))
    facing = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    links = cut_lineage(
        facing.select("key", "ngrams", "block", "grp", F.least("block", "other").alias("first"),
                      F.greatest("block", "other").alias("second"))
        .groupBy("grp", "first", "second").applyInPandas(_compare(threshold), "node long, partner long, links long"))

    classes = connected_components(links.select(F.col("node").alias("a"), F.col("partner").alias("b")))
    counts = links.groupBy("node").agg(F.sum("links").alias("n_links"))
    found = classes.join(counts, "node").select(F.col("node").alias("key"), "component", "n_links")
    rows = texts.select("id", "key", F.col("text").rlike(r"[^\x20\x09-\x0D]").alias("worded"))
    placed = rows.join(found, "key", "left").withColumn(
        "component", F.when(F.col("worded"), F.coalesce("component", "key")))
    names = placed.where("worded").groupBy("component").agg(F.min("id").alias("class_id"))
    return placed.join(names, "component", "left").select(
        F.col("id").alias(id), F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))
