"""Importance resampling: choose texts that look like a target set, by hashed n-gram models.

Two generative models, one of the target texts and one of all texts, give each hashed unigram and
bigram a probability. A text's weight is the log ratio of its probabilities under the two. Adding
Gumbel noise to the weights and taking the highest draws a sample without replacement in
proportion to them; the noise comes from the text's id, so a rerun draws the same sample.

Defined cases: null and empty texts have weight 0; equal priorities at the cut are all kept;
without target texts, every weight is 0; an empty table gives an empty result; other columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pseudotrail.llm.words import Words, split_words, window_hashes
from pseudotrail.session import cut_lineage

BUCKETS = 10_000

#: Bits of the filter that finds target texts: 4 MB.
FILTER_BITS = 1 << 25


def _features(words: Words, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and row of every unigram and bigram."""
    hashes, rows = words.hashes(), words.row_of_word()
    starts, pairs = window_hashes(hashes, words.bounds, 2)
    return (np.concatenate([hashes, pairs]) % np.uint64(buckets)).astype(np.int64), np.concatenate([rows, rows[starts]])


def ngram_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """N-grams of all texts by bucket; bounded by the number of buckets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for words in split_words(batch["text"]):
                totals += np.bincount(_features(words, buckets)[0], minlength=buckets)
        yield pa.record_batch([pa.array(np.arange(buckets)), pa.array(totals)], ["bucket", "n"])

    counts = np.zeros(buckets)
    for bucket, n in texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def with_ids(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose ``id`` is among those of ``wanted``.

    A Bloom filter of the wanted ids, of fixed size, goes to every task first, so that few other texts are
    shuffled to the exact join.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS)) + 1
    marks = wanted.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("marks"))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("marks", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    likely = (texts.withColumn("bucket", F.bitmap_bucket_number(place)).join(F.broadcast(marks), "bucket")
              .where(F.getbit(byte, (bit % 8).cast("int")) == 1))
    # Not a semi join: Spark would move that below the filter.
    return likely.select(texts.columns).join(wanted.select("id").distinct().hint("merge"), "id")


def kth_highest(values: DataFrame, k: int) -> float:
    """The ``k``-th highest number of a one-column table, from histograms of ever narrower ranges."""
    value = F.col(values.columns[0])
    low, high = values.agg(F.min(value), F.max(value)).first()
    while True:
        width = (high - low) / 1000
        inside = values.where((value >= low) & (value <= high))
        if width == 0 or low + width == low:
            return low
        bins = sorted(((b, n, least, most) for b, n, least, most in inside.groupBy(
            F.least(F.floor((value - low) / width), F.lit(999)).alias("bin")).agg(
            F.count("*"), F.min(value), F.max(value)).collect()), reverse=True)
        for _, n, least, most in bins:
            if k <= n:
                break
            k -= n
        low, high = least, most
        if n == 1 or least == most:
            return least


def resample(docs: DataFrame, target: DataFrame, share: float = 0.85, seed: int = 7,
             id: str = "doc_id", text: str = "text", buckets: int = BUCKETS) -> DataFrame:
    """Each row's id, ``log_weight``, ``priority`` and ``selected``.

    ``target``: ids of the texts to imitate, in a column named ``id``; any number of them.
    ``share``: part of all rows to select.
    """
    kind = docs.schema[id].dataType.simpleString()
    texts = docs.select(docs[id].alias("id"), docs[text].alias("text"))
    imitated = ngram_counts(with_ids(texts, target.select(F.col("id").cast(kind).alias("id"))), buckets)
    every = ngram_counts(texts, buckets)
    ratio = np.log((imitated + 1) / (imitated.sum() + buckets)) - np.log((every + 1) / (every.sum() + buckets))
    ratio = ratio if imitated.any() else np.zeros(buckets)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = np.zeros(len(batch))
            for words in split_words(batch["text"]):
                found, rows = _features(words, buckets)
                weights[words.first_row:words.first_row + words.rows] = np.bincount(rows, ratio[found], words.rows)
            yield pa.record_batch([batch["id"], pa.array(weights)], ["id", "log_weight"])

    even = (F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    weighed = cut_lineage(texts.mapInArrow(weigh, f"id {kind}, log_weight double")
                          .withColumn("priority", F.col("log_weight") - F.log(-F.log(even))))
    rows = weighed.count()
    cut = kth_highest(weighed.select("priority"), max(1, round(share * rows))) if rows else 0.0
    return weighed.withColumn("selected", F.col("priority") >= cut).withColumnRenamed("id", id)
