"""Removal of passages that occur more than once in a corpus, found through difference-cover anchors.

A passage is a window of ``window`` consecutive words of one text; every window whose words also
start at another place, in the same text or another, is removed. Looking up every window would
shuffle a row per word. Instead, only short anchors at some places of each text are compared: the
places whose number modulo a period lies in a difference cover. For any two places there is a shift
below the period that takes both onto the cover, so two equal windows always share an anchor. Only
windows around shared anchors are then compared themselves.

Exact copies are settled by their count, and one text speaks for all of them, so a large group of
copies costs as much as one text; likewise a text names each of its equal windows once. Every count is combined before its shuffle, and the joins that
follow are plain equi-joins, whose large partitions Spark may split.

Texts, anchors and windows are compared by 64-bit hashes.

Defined cases: a null text has no words; a text shorter than the window keeps all its words;
repeated rows are copies of each other; null ids are allowed; an empty table gives an empty result;
other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pseudotrail.llm.words import Words, mix, split_words, window_hashes

#: Difference covers by period: every number is, modulo the period, a difference of two members.
DIFFERENCE_COVERS = {3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16),
                     28: (0, 1, 4, 15, 20, 22), 31: (0, 1, 3, 8, 12, 18)}


def choose_period(window: int) -> int:
    """The longest period that leaves anchors of at least eight words, or else the shortest that fits."""
    long = [period for period in DIFFERENCE_COVERS if window - period + 1 >= 8]
    if window < min(DIFFERENCE_COVERS):
        raise ValueError(f"a window needs {min(DIFFERENCE_COVERS)} words or more")
    return max(long, default=min(DIFFERENCE_COVERS))


def _text_hashes(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Hashes that differ between texts even where the words are equal."""
    return mix(hashes ^ mix(rows.astype(np.uint64)))


def _rows(key: pa.Array, words: Words, hashes: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
    """One row for each hash of a text, with the number of times the text holds it."""
    rows = words.row_of_word()[starts]
    _, first, times = np.unique(_text_hashes(hashes, rows), return_index=True, return_counts=True)
    order = np.argsort(first)  # rows of one text stay together, which compresses better
    first, times = first[order], times[order]
    return pa.record_batch([pa.array(hashes[first].view(np.int64)), key.take(pa.array(rows[first] + words.first_row)),
                            pa.array(times)], ["hash", "key", "times"])


def _listed(lists: pa.Array, words: Words, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which of the hashes are in the list of their text."""
    part = lists.slice(words.first_row, words.rows)
    lengths = np.asarray(part.value_lengths().fill_null(0), np.int64)
    listed = _text_hashes(np.asarray(part.flatten()).view(np.uint64), np.repeat(np.arange(words.rows), lengths))
    return np.isin(_text_hashes(hashes, words.row_of_word()[starts]), listed)


def _covered(size: int, first: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` places lie in one of the ranges."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, np.minimum(ends, size), -1)
    return np.cumsum(change)[:size] > 0


def _anchors_of(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and first words of the anchors."""
    period = choose_period(window)
    cover = np.isin(np.arange(period), DIFFERENCE_COVERS[period])
    starts, hashes = window_hashes(words.hashes(), words.bounds, window - period + 1)
    rows = words.row_of_word()[starts]
    chosen = cover[(starts - words.bounds[rows]) % period] & (words.counts[rows] >= window)
    return hashes[chosen], starts[chosen]


def _anchors(window: int):
    """Anchors of each text, as `_rows`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch["speaks"])
            for words in split_words(batch["text"]):
                yield _rows(batch["key"], words, *_anchors_of(words, window))

    return run


def _windows(window: int):
    """Windows that hold a shared anchor, as `_rows`."""
    period = choose_period(window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch["speaks"])
            for words in split_words(batch["text"]):
                anchors, at = _anchors_of(words, window)
                at = at[_listed(batch["shared"], words, anchors, at)]
                text_start = words.bounds[words.row_of_word()[at]]
                near = _covered(len(words.starts), np.maximum(at - period + 1, text_start), at + 1)
                starts, hashes = window_hashes(words.hashes(), words.bounds, window)
                yield _rows(batch["key"], words, hashes[near[starts]], starts[near[starts]])

    return run


def _cleaned(window: int):
    """Each text without the words of its repeated windows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            copied = np.asarray(batch["copies"]) > 1
            for words in split_words(batch["text"]):
                starts, hashes = window_hashes(words.hashes(), words.bounds, window)
                repeated = copied[words.first_row:][words.row_of_word()[starts]]
                repeated |= _listed(batch["shared"], words, hashes, starts)
                gone = _covered(len(words.starts), starts[repeated], starts[repeated] + window)
                rows = words.row_of_word()
                removed = np.bincount(rows[gone], minlength=words.rows)
                kept = [words.text(row, ~gone[words.bounds[row]:words.bounds[row + 1]]) for row in range(words.rows)]
                yield pa.record_batch([
                    batch["id"].slice(words.first_row, words.rows), pa.array(kept, pa.string()),
                    pa.array(words.counts), pa.array(removed)], ["id", "kept_text", "n_words", "n_removed"])

    return run


def _shared(found: DataFrame) -> DataFrame:
    """Hashes that occur at two places or more, as one list for each key."""
    repeated = found.groupBy("hash").agg(F.sum("times").alias("times")).where("times > 1").select("hash")
    return found.join(repeated, "hash", "left_semi").groupBy("key").agg(F.collect_list("hash").alias("shared"))


def remove_repeated_passages(docs: DataFrame, id: str = "doc_id", text: str = "text",
                             window: int = 35) -> DataFrame:
    """One row for each row of ``docs``: its id, ``kept_text``, ``n_words`` and ``n_removed``.

    ``kept_text`` joins the words that are left by single spaces.
    """
    texts = docs.select(docs[id].alias("id"), F.coalesce(docs[text], F.lit("")).alias("text"))
    texts = texts.withColumn("key", F.xxhash64("text"))
    copies = texts.groupBy("key").agg(F.count("*").alias("copies"), F.min("id").alias("speaker"))
    # Three steps read the texts dealt by key: the same columns each time let Spark shuffle them once.
    # The hint builds hash tables of the small sides and so spares sorting the texts.
    counted = texts.join(copies.hint("shuffle_hash"), "key")
    speakers = counted.withColumn("speaks", F.col("id").eqNullSafe(F.col("speaker")))
    row = "hash long, key long, times long"
    anchors = _shared(speakers.select("key", "text", "speaks").mapInArrow(_anchors(window), row))
    around = speakers.join(anchors.hint("shuffle_hash"), "key").select("key", "text", "speaks", "shared")
    windows = _shared(around.mapInArrow(_windows(window), row))
    kind = docs.schema[id].dataType.simpleString()
    return (counted.join(windows.hint("shuffle_hash"), "key", "left").select("id", "text", "copies", "shared")
            .mapInArrow(_cleaned(window), f"id {kind}, kept_text string, n_words long, n_removed long")
            .withColumnRenamed("id", id))
