"""SentencePiece encoding and decoding with a relational lattice of word pieces.

Encoding treats each word, with the spaces before it, on its own, as no piece crosses from a word into
the next space. For the most frequent words of the corpus the lattice is built by Spark: all
substrings up to the longest piece are joined to the piece table, the matches are grouped by word as
edges, and a fold over the edges picks the best path: for unigram models the path of the highest
total score (Viterbi), for byte-pair models the path that merging the best neighbours first leads to.
The resulting dictionary has a fixed largest size, so it goes to every task. Joining the rare words
back to their texts would shuffle more than the texts themselves, so tasks fold those where they meet
them.

Defined cases: a null text has no ids; an empty text has an empty list; characters without a piece
become their bytes; repeated rows get equal results; an empty table gives an empty result; other
columns are ignored.
"""

from __future__ import annotations

import heapq
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Tasks that share the lattice of the frequent words; the number keeps Spark from joining them into one.
LATTICE_TASKS = 48

#: Longest word whose edges Spark folds, or that tasks fold together with others; longer ones are rare.
LONGEST_WORD = 30

#: Bytes of text that a task encodes at a time; only a longer single text makes a larger slice.
SLICE_BYTES = 1 << 19


class MergeTable:
    """Pairs of neighbours that form a piece, as arrays, for merging many words at once."""

    def __init__(self, ids: dict[str, int], scores: dict[str, float]):
        self.none = max(ids.values(), default=-1) + 1
        pairs = {ids[piece[:at]] * (self.none + 1) + ids[piece[at:]]: merged for piece, merged in ids.items()
                 for at in range(1, len(piece)) if piece[:at] in ids and piece[at:] in ids}
        self.pairs = np.array([-1, *sorted(pairs)])
        self.merged = np.array([self.none, *(pairs[pair] for pair in self.pairs[1:].tolist())], np.int32)
        self.rank = np.full(self.none + 1, -1, np.int32)
        self.rank[[*ids.values()]] = np.unique([scores[piece] for piece in ids], return_inverse=True)[1]
        self.characters = np.full(0x110000, self.none, np.int32)
        for piece, n in ids.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = n

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Id of the piece that each pair forms, or ``none``."""
        pairs = left.astype(np.int64) * (self.none + 1) + right
        at = np.searchsorted(self.pairs, pairs, "right") - 1
        return np.where(self.pairs[at] == pairs, self.merged[at], self.none)

    def fold(self, words: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and the end of each word; every character must have a piece.

        Each round merges the best pair of every word. A row of the arrays is a word; ``after`` and
        ``before`` link a part to its neighbours, and the last column stands for a missing neighbour.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        width = int(lengths.max()) + 1
        ids = np.full((len(words), width), self.none, np.int32)
        ids[np.arange(width) < lengths[:, None]] = self.characters[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        after = np.tile(np.minimum(np.arange(1, width + 1), width - 1), (len(words), 1))
        before = np.tile(np.arange(-1, width - 1) % width, (len(words), 1))
        ranks = np.full(ids.shape, -1, np.int32)
        ranks[:, :-1] = self.rank[self.join(ids[:, :-1], ids[:, 1:])]
        rows = np.arange(len(words))
        while len(rows):
            at = ranks[rows].argmax(1)
            open_ = ranks[rows, at] >= 0
            rows, at = rows[open_], at[open_]
            gone = after[rows, at]
            following, previous = after[rows, gone], before[rows, at]
            ids[rows, at] = self.join(ids[rows, at], ids[rows, gone])
            ids[rows, gone], ranks[rows, gone] = self.none, -1
            after[rows, at], before[rows, following] = following, at
            ranks[rows, at] = self.rank[self.join(ids[rows, at], ids[rows, following])]
            ranks[rows, previous] = self.rank[self.join(ids[rows, previous], ids[rows, at])]
        left = ids != self.none
        return ids[left], left.sum(1).cumsum()


@dataclass
class Pieces:
    """A piece table: ids and scores by piece, the ids of the 256 bytes, and the kind of model."""

    ids: dict[str, int]
    scores: dict[str, float]
    bytes: list[int]
    merges: bool = True

    @property
    def word_pattern(self) -> re.Pattern:
        """A word with the spaces before it, spaces at the end, or a line end that no longer piece holds."""
        if any("\n" in piece for piece in self.ids if len(piece) > 1):
            return re.compile("▁*[^▁]+|▁+")
        return re.compile("▁*[^▁\n]+|▁+|\n")

    @classmethod
    def read(cls, model_file: str, merges: bool = True) -> Pieces:
        """Read a SentencePiece model; ``merges`` tells a byte-pair model from a unigram model."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        usable = [n for n in range(len(model)) if not (
            model.is_control(n) or model.is_unknown(n) or model.is_byte(n) or model.is_unused(n))]
        return cls({model.id_to_piece(n): n for n in usable}, {model.id_to_piece(n): model.get_score(n) for n in usable},
                   [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], merges)

    def fold(self, word: str) -> list[int]:
        """Ids of one word."""
        parts = self._merged(word) if self.merges else self._best_path(word)
        try:
            return [self.ids[part] for part in parts]
        except KeyError:  # a character without a piece
            return [n for part in parts for n in (
                (self.ids[part],) if part in self.ids else (self.bytes[byte] for byte in part.encode()))]

    @cached_property
    def merge_table(self) -> MergeTable:
        return MergeTable(self.ids, self.scores)

    def fold_all(self, words: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """Each word with its ids, packed as 32-bit integers; words of a byte-pair model are folded together if possible."""
        plain = []
        for word in words:
            if self.merges and len(word) <= LONGEST_WORD and self._characters.issuperset(word):
                plain.append(word)
            else:
                yield word, np.array(self.fold(word), np.int32).tobytes()
        for some in batched(sorted(plain, key=len), 10_000):
            ids, ends = self.merge_table.fold(some)
            ids, ends = ids.tobytes(), (ends * ids.itemsize).tolist()
            yield from zip(some, (ids[start:end] for start, end in zip([0, *ends], ends)))

    @cached_property
    def _characters(self) -> frozenset[str]:
        return frozenset(piece for piece in self.ids if len(piece) == 1)

    def _merged(self, word: str) -> list[str]:
        get, parts, never = self.scores.get, list(word), -float("inf")
        if len(parts) <= 64:
            scores = [get(a + b, never) for a, b in zip(parts, parts[1:])]
            while scores and (best := max(scores)) != never:
                at = scores.index(best)
                parts[at] += parts.pop(at + 1)
                del scores[at]
                if at < len(scores):
                    scores[at] = get(parts[at] + parts[at + 1], never)
                if at:
                    scores[at - 1] = get(parts[at - 1] + parts[at], never)
            return parts
        # The same for long words, with neighbours in a heap and merged parts linked to the next.
        after, before = [*range(1, len(parts) + 1)], [*range(-1, len(parts) - 1)]
        heap: list[tuple[float, int, str]] = []

        def offer(at: int) -> None:
            if at >= 0 and after[at] < len(parts):
                pair = parts[at] + parts[after[at]]
                if pair in self.scores:
                    heapq.heappush(heap, (-self.scores[pair], at, pair))

        for at in range(len(parts)):
            offer(at)
        while heap:
            _, at, pair = heapq.heappop(heap)
            if parts[at] and after[at] < len(parts) and parts[at] + parts[after[at]] == pair:
                gone = after[at]
                parts[at], parts[gone], after[at] = pair, "", after[gone]
                if after[at] < len(parts):
                    before[after[at]] = at
                offer(before[at])
                offer(at)
        return [part for part in parts if part]

    def _best_path(self, word: str) -> list[str]:
        longest, worst = max(map(len, self.scores), default=1), min(self.scores.values(), default=0.0) - 10
        best: list[tuple[float, int]] = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            best.append(max((best[start][0] + self.scores.get(word[start:end], worst if end - start == 1 else -np.inf), -start)
                            for start in range(max(0, end - longest), end)))
        parts, end = [], len(word)
        while end:
            parts.append(word[-best[end][1]:end])
            end = -best[end][1]
        return parts[::-1]

    def table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(pa.table({
            "piece": [*self.ids], "piece_id": pa.array(self.ids.values(), pa.int32()), "score": [*self.scores.values()]}))


def _let(value: Column, body) -> Column:
    return F.transform(F.array(value), body)[0]


def _place(start: Column, end: Column) -> Column:
    return start * (LONGEST_WORD + 1) + end


def _merge_fold(edges: Column, length: Column) -> Column:
    """Ends of the parts that are left after merging the best neighbours again and again."""
    def merge(ends: Column, _: Column) -> Column:
        scores = F.transform(F.sequence(F.lit(0), F.size(ends) - 3), lambda i: F.try_element_at(
            edges, _place(F.get(ends, i), F.get(ends, i + 2)))["score"])
        shorter = _let(scores, lambda scores: _let(F.array_position(scores, F.array_max(scores)), lambda at: F.filter(
            ends, lambda end, i: at.isNull() | (i != at))))
        return F.when(F.size(ends) < 3, ends).otherwise(shorter)

    return F.aggregate(F.sequence(F.lit(1), length), F.sequence(F.lit(0), length), merge)


def _viterbi_fold(edges: Column, length: Column) -> Column:
    """Ends of the parts on the path with the highest total score."""
    start = F.array(F.struct(F.lit(0.0).alias("score"), F.array(F.lit(0)).alias("ends")))

    def extend(best: Column, end: Column) -> Column:
        ways = F.transform(F.sequence(F.lit(0), end - 1), lambda start: F.struct(
            (F.get(best, start)["score"] + F.try_element_at(edges, _place(start, end))["score"]).alias("score"),
            (-start).alias("from"), F.concat(F.get(best, start)["ends"], F.array(end)).alias("ends")))
        return F.concat(best, F.array(_let(F.array_max(ways), lambda way: F.struct(way["score"], way["ends"]))))

    return F.get(F.aggregate(F.sequence(F.lit(1), length), start, extend), length)["ends"]


def fold_words(words: DataFrame, pieces: Pieces) -> DataFrame:
    """``word`` and ``ids`` of each distinct ``word``; an id is null where the word holds an unknown character."""
    longest = max(map(len, pieces.ids), default=1)
    length = F.length("word")
    substrings = (words.where(length.between(1, LONGEST_WORD)).repartition(LATTICE_TASKS, "word")
                  .select("word", F.explode(F.sequence(F.lit(0), length - 1)).alias("start"))
                  .select("word", "start", F.explode(F.sequence(
                      F.col("start") + 1, F.least(F.col("start") + longest, length))).alias("end"))
                  .withColumn("piece", F.substring("word", F.col("start") + 1, F.col("end") - F.col("start"))))
    edges = (substrings.join(F.broadcast(pieces.table(words.sparkSession)), "piece")  # as long as the vocabulary
             .groupBy("word").agg(F.map_from_entries(F.collect_list(F.struct(
                 _place(F.col("start"), F.col("end")), F.struct("score", "piece_id")))).alias("edges")))
    fold = _merge_fold if pieces.merges else _viterbi_fold
    return edges.withColumn("ends", fold(F.col("edges"), length)).select("word", F.transform(
        F.sequence(F.lit(0), F.size("ends") - 2),
        lambda i: F.try_element_at("edges", _place(F.get("ends", i), F.get("ends", i + 1)))["piece_id"]).alias("ids"))


def _words(text: str, pattern: re.Pattern) -> list[str]:
    return pattern.findall("▁" + text.replace(" ", "▁")) if text else []


def frequent_words(docs: DataFrame, most: int) -> DataFrame:
    """The ``most`` frequent words of the column ``text`` with one space before them, counted over all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 4000):
                counts = Counter(chain.from_iterable(
                    text.split() for text in batch["text"].slice(low, 4000).to_pylist() if text))
                yield pa.record_batch([pa.array(["▁" + word for word in counts], pa.string()), pa.array(counts.values(), pa.int64())],
                                      ["word", "n"])

    return (docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), "word").limit(most).select("word"))


def encode(docs: DataFrame, pieces: Pieces, id: str = "doc_id", text: str = "text",
           dictionary: int = 20_000) -> DataFrame:
    """Each row's id and ``ids``, the piece ids of its whole text."""
    texts = docs.select(docs[id].alias("id"), docs[text].alias("text"))
    known = {row[0]: np.array(row[1], np.int32).tobytes() for row in fold_words(frequent_words(texts, dictionary), pieces).collect()
             if None not in row[1]}
    shared = docs.sparkSession.sparkContext.broadcast((known, pieces))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, pieces = shared.value
        pattern = pieces.word_pattern

        ids = dict(frequent)
        for batch in batches:
            ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
            places = [0, *(np.flatnonzero(np.diff(ends // SLICE_BYTES)) + 1).tolist(), len(batch)]
            for low, high in zip(places, places[1:]):
                part = batch.slice(low, high - low)
                words = [None if text is None else _words(text, pattern) for text in part["text"].to_pylist()]
                if len(ids) > len(frequent) + 100_000:
                    ids = dict(frequent)
                ids.update(pieces.fold_all(set(chain.from_iterable(filter(None, words))).difference(ids)))
                found = [None if text is None else np.frombuffer(b"".join(map(ids.__getitem__, text)), np.int32)
                         for text in words]
                yield pa.record_batch([part["id"], pa.array(found, pa.list_(pa.int32()))], ["id", "ids"])

    kind = docs.schema[id].dataType.simpleString()
    return texts.mapInArrow(run, f"id {kind}, ids array<int>").withColumnRenamed("id", id)


def decode(encoded: DataFrame, pieces: Pieces, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """``encoded`` with one more column: the text that the ids stand for.

    The bytes of all pieces are a constant of the expression, as long as the vocabulary, so tasks need no Python for it.
    """
    parts = {n: piece.replace("▁", " ").encode() for piece, n in pieces.ids.items()}
    parts |= {n: bytes([byte]) for byte, n in enumerate(pieces.bytes)}
    table = F.split(F.lit(",".join(parts.get(n, b"").hex() for n in range(max(parts) + 1))), ",")
    joined = F.unhex(F.array_join(F.transform(encoded[ids], lambda n: F.get(table, n)), ""))
    return encoded.withColumn(into, F.substring(F.make_valid_utf8(joined.cast("string")), 2, 2**31 - 1))
