"""Ranked lexical search of a query set over all texts, through hashed max-sketches.

A text's score for a query sums, over the query's terms, the term's weight times its impact in the
text (term frequency, damped by text length). For many queries at once, each text's impacts are first
folded into a short sketch: a term's coordinate is its hash, and a coordinate keeps the largest impact
that falls on it. One matrix product of sketches and queries then bounds every score from above. Each
task rescores texts exactly in the order of their bounds and stops a query once no bound reaches its
``k``-th best score so far. Bounds are never below the score, so the result is exact.

Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z are lower-cased.
Queries are worked through in blocks of bounded size, each in two passes over the texts: one for the
statistics, one for the search. Only statistics of the block's own terms reach the driver.

Defined cases: null and empty texts have no terms and are never found; queries without terms, or whose
terms occur nowhere, give no rows; rows that share a query id are one query; equal scores rank by id,
repeated rows each take a rank; rows with a null id count in the statistics but are not ranked; other
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pseudotrail.llm.words import Words, split_words

#: Coordinates of a sketch.
WIDTH = 1024

#: Texts sketched together, and the most queries and query terms (on average) of a block.
ROWS_AT_ONCE, BLOCK_QUERIES, BLOCK_TERMS = 1024, 4_000, 100_000

_CODES = np.arange(256)
_IN_TERM = (_CODES >= 128) | np.isin(_CODES, np.frombuffer(b"0123456789", np.uint8)) | np.isin(_CODES & ~32, np.arange(65, 91))
_LOWER = np.where((_CODES >= 65) & (_CODES <= 90), _CODES + 32, _CODES).astype(np.uint8)


def _terms(texts: pa.Array) -> Iterator[tuple[Words, np.ndarray]]:
    """The texts' terms in slices, with a hash of each."""
    for terms in split_words(texts, _IN_TERM):
        terms.data = _LOWER[terms.data]
        yield terms, terms.hashes()


def _known(hashes: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes are in the sorted vocabulary, and the place of those."""
    places = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    found = vocabulary[places] == hashes
    return found, places[found]


def query_terms(queries: DataFrame, id: str, text: str) -> DataFrame:
    """Distinct (item, term hash) pairs of the queries."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for terms, hashes in _terms(batch["text"]):
                items = batch["item"].take(pa.array(terms.first_row + terms.row_of_word()))
                yield pa.record_batch([items, pa.array(hashes.view(np.int64))], ["item", "term"])

    kind = queries.schema[id].dataType.simpleString()
    return (queries.select(queries[id].alias("item"), queries[text].alias("text"))
            .mapInArrow(run, f"item {kind}, term long").distinct())


def term_statistics(docs: DataFrame, vocabulary: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Texts with a term, terms in all texts, and the number of texts that hold each term of the vocabulary."""
    size = len(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size + 2, np.int64)
        for batch in batches:
            for terms, hashes in _terms(batch["text"]):
                found, places = _known(hashes, vocabulary)
                held = np.unique(terms.row_of_word()[found] * size + places)
                totals[:size] += np.bincount(held % size, minlength=size)
                totals[size:] += np.count_nonzero(terms.counts), len(hashes)
        counted = np.flatnonzero(totals)
        yield pa.record_batch([pa.array(counted), pa.array(totals[counted])], ["place", "n"])

    totals = np.zeros(size + 2, np.int64)
    for place, n in docs.select("text").mapInArrow(run, "place long, n long").groupBy("place").agg(F.sum("n")).collect():
        totals[place] = n
    return int(totals[size]), int(totals[size + 1]), totals[:size]


@dataclass
class _Best:
    """The highest scores that a task has seen for one query."""

    k: int
    scores: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    ids: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    @property
    def least(self) -> int:
        """What a score must reach to matter."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        some = scores >= self.least
        scores, ids = np.concatenate([self.scores, scores[some]]), np.concatenate([self.ids, ids[some]])
        order = np.lexsort((ids, -scores))[:self.k]
        self.scores, self.ids = scores[order], ids[order]


@dataclass
class _Block:
    """Some queries over one sorted vocabulary, and the corpus figures that scores need."""

    vocabulary: np.ndarray
    weights: np.ndarray         # of each vocabulary term
    terms: list[np.ndarray]     # places in the vocabulary, for each query
    n_docs: int
    n_terms: int
    k: int

    def impacts(self, terms: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sorted keys (row and vocabulary place in one number) of the terms in the texts, and their impacts."""
        found, places = _known(hashes, self.vocabulary)
        keys, frequency = np.unique(terms.row_of_word()[found] * len(self.vocabulary) + places, return_counts=True)
        damping = 50 + (50 * terms.counts.astype(np.int64) * self.n_docs) // self.n_terms
        return keys, (1_000_000_000 * frequency) // (1000 * frequency + 20 * damping[keys // len(self.vocabulary)])

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(self.vocabulary)
        coordinate = (self.vocabulary % np.uint64(WIDTH)).astype(np.int64)
        lookups = np.zeros((WIDTH, len(self.terms)))
        for query, places in enumerate(self.terms):
            np.add.at(lookups[:, query], coordinate[places], self.weights[places])
        best = [_Best(self.k) for _ in self.terms]
        least = np.ones(len(best))
        for batch in batches:
            for low in range(0, len(batch), ROWS_AT_ONCE):
                piece = batch.slice(low, ROWS_AT_ONCE)
                all_ids = np.asarray(piece["id"])
                for terms, hashes in _terms(piece["text"]):
                    ids = all_ids[terms.first_row:terms.first_row + terms.rows]
                    keys, impacts = self.impacts(terms, hashes)
                    sketches = np.zeros((terms.rows, WIDTH))
                    np.maximum.at(sketches, (keys // size, coordinate[keys % size]), impacts)
                    # All numbers are whole and far below 2^53, so the product is exact.
                    bounds = sketches @ lookups
                    for query in np.flatnonzero(bounds.max(axis=0) >= least):
                        self._rescore(best[query], self.terms[query], bounds[:, query], keys, impacts, ids)
                        least[query] = best[query].least
        yield pa.record_batch(
            [pa.array(np.repeat(np.arange(len(best)), [len(b.ids) for b in best])),
             pa.array(np.concatenate([b.ids for b in best])), pa.array(np.concatenate([b.scores for b in best]))],
            ["query", "id", "score"])

    def _rescore(self, best: _Best, places: np.ndarray, bounds: np.ndarray, keys: np.ndarray, impacts: np.ndarray,
                 ids: np.ndarray) -> None:
        """Exact scores in the order of the bounds, until these fall below what still matters."""
        rows = np.flatnonzero(bounds >= best.least)
        rows = rows[np.argsort(-bounds[rows], kind="stable")]
        while len(rows) and bounds[rows[0]] >= best.least:
            now, rows = rows[:2 * best.k], rows[2 * best.k:]
            wanted = now[:, None] * len(self.vocabulary) + places
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            best.add((np.where(keys[at] == wanted, impacts[at], 0) * self.weights[places]).sum(axis=1), ids[now])


def search(docs: DataFrame, queries: DataFrame, k: int = 50, id: str = "doc_id", text: str = "text",
           query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``k`` texts with the highest score above 0 for each query: query id, ``rank`` from 1, text id and ``score``.

    Text ids are whole numbers.
    """
    spark = docs.sparkSession
    texts = docs.select(docs[id].cast("long").alias("id"), docs[text].alias("text"))
    pairs = query_terms(queries, query_id, query_text)
    n_pairs, n_items = pairs.agg(F.count("*"), F.count_distinct(F.struct("item"))).first()
    n_blocks = max(1, -(-n_pairs // BLOCK_TERMS), -(-n_items // BLOCK_QUERIES))
    kind = queries.schema[query_id].dataType.simpleString()
    found = spark.createDataFrame([], f"item {kind}, part int, id long, score long")
    for block in range(n_blocks):
        held = (pairs.where(F.pmod(F.xxhash64("item"), F.lit(n_blocks)) == block)
                .groupBy("item").agg(F.collect_list("term").alias("terms")).collect())
        if not held:
            continue
        hashes = [np.array(row.terms, np.int64).view(np.uint64) for row in held]
        vocabulary = np.unique(np.concatenate(hashes))
        n_docs, n_terms, holders = term_statistics(texts, vocabulary)
        if not n_docs:
            continue
        weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holders + 1))).astype(np.int64)
        searched = _Block(vocabulary, weights, [np.searchsorted(vocabulary, h) for h in hashes], n_docs, n_terms, k)
        names = spark.createDataFrame([(place, row.item) for place, row in enumerate(held)], f"query long, item {kind}")
        best = texts.where("id IS NOT NULL").mapInArrow(searched.search, "query long, id long, score long")
        found = found.unionByName(best.withColumn("part", F.spark_partition_id() % 64)
                                  .join(F.broadcast(names), "query").drop("query"))
    # Each task gives up to k rows for a query: merge them in two steps, so that no task gets all of a query's.
    highest = [F.desc("score"), F.asc("id")]
    for keys in (["item", "part"], ["item"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*highest))).where(F.col("rank") <= k)
    return found.select(F.col("item").alias(query_id), "rank", F.col("id").alias(id), "score")
