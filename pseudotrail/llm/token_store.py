"""Token ids of a corpus as Parquet files for training, in document order.

Documents are range-partitioned and sorted by id, encoded where they land and written as one file
for each partition: ids as a dictionary-encoded list column, document ids and offsets delta-encoded,
with small row groups and page indexes, so that a reader fetches single documents, or the metadata
without the tokens. Offsets within a file are stored; the offset of a file is the sum of those
before it, worked out when the files are opened.

Defined cases: a null or empty text holds the end id alone; rows with a null id come first; repeated
rows are written as often as they occur; an empty table gives an empty store; other columns are
ignored.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pseudotrail.llm.words import Words, split_words

#: Parquet settings: 16 MB row groups, pages of 1,000 documents at most, version 2 encodings (delta
#: for the columns without a dictionary).
FILE_OPTIONS = {
    "parquet.block.size": str(16 << 20), "parquet.page.row.count.limit": "1000", "parquet.writer.version": "v2",
    "parquet.enable.dictionary#doc_id": "false", "parquet.enable.dictionary#offset": "false", "compression": "zstd",
}

#: Words whose ids a worker remembers, about 40 bytes each, and spellings that it remembers with them.
REMEMBERED_WORDS, REMEMBERED_PARTS = 2_000_000, 300_000

#: Bytes of text encoded together; only a longer single text makes a larger piece.
PIECE_BYTES = 16 << 20


def _packed(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


class _Letters(dict):
    """The tokenizer's spelling of each letter."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, code: int) -> str:
        self[code] = spelling = self.tokenizer.pre_tokenizer.pre_tokenize_str(chr(code))[0][0]
        return spelling


class _WordIds:
    """Ids of white-space separated words, encoded when first met and then found by the word's 64-bit hash.

    Most words are plain letters with a comma or full stop at most. Where the tokenizer takes such a word
    apart as expected, its model is asked directly, once for all spellings of the same letters.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.parts: dict[str, bytes] = {}
        self.direct = False
        if self.tokenizer.pre_tokenizer is not None:
            self.letters = _Letters(self.tokenizer)
            self.ascii = all(self.letters[ord(x)] == x for x in "abcdefghijklmnopqrstuvwxyz")
            self.direct = all(self._plain(word) == self._whole(word) for word in ("Word", "été,", "Größe.", "ñ", "a."))
        self.forget()

    def forget(self) -> None:
        self.hashes = np.empty(0, np.uint64)                            # of the known words, sorted
        self.starts, self.sizes = np.empty(0, np.int64), np.empty(0, np.int64)    # their places in ids
        self.ids = np.empty(0, np.int32)

    def _whole(self, word: str) -> bytes:
        return _packed(self.tokenizer.encode(word, add_special_tokens=False).ids)

    def _part(self, part: str) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            ids = self.parts[part] = _packed([token.id for token in self.tokenizer.model.tokenize(part)])
        return ids

    def _plain(self, word: str) -> bytes | None:
        letters, mark = (word[:-1], word[-1]) if word[-1] in ".," else (word, "")
        # Letters below U+0130 have one lower-case form and no other composition.
        if not letters.isalpha() or not letters.isascii() and max(letters) >= "\u0130":
            return None
        letters = letters.lower()
        ids = self._part(letters if self.ascii and letters.isascii() else letters.translate(self.letters))
        return ids + self._part(mark) if mark else ids

    def _learn(self, slices: list[Words], hashes: np.ndarray, first: np.ndarray, at: np.ndarray) -> None:
        """Encode new words. ``first``: their places among the words of all slices; ``at``: where they go among the known."""
        order = np.argsort(first)
        ids, after = [b""] * len(first), 0
        for words in slices:
            before, after = after, after + len(words.starts)
            mine = order[slice(*np.searchsorted(first[order], [before, after]))]
            places = first[mine] - before
            raw = words.data.tobytes() if len(mine) else b""
            for place, low, high in zip(mine.tolist(), words.starts[places].tolist(), words.ends[places].tolist()):
                word = raw[low:high].decode()
                plain = self._plain(word) if self.direct else None
                ids[place] = self._whole(word) if plain is None else plain
        sizes = np.array([len(packed) // 4 for packed in ids], np.int64)
        self.hashes, self.sizes = np.insert(self.hashes, at, hashes), np.insert(self.sizes, at, sizes)
        self.starts = np.insert(self.starts, at, len(self.ids) + np.cumsum(sizes) - sizes)
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(ids), np.int32)])
        if len(self.parts) > REMEMBERED_PARTS:
            self.parts.clear()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each with ``end_id`` behind it, and how many each text has."""
        slices = list(split_words(texts))
        hashes, first, inverse = np.unique(np.concatenate([words.hashes() for words in slices]), return_index=True, return_inverse=True)
        if len(self.hashes) + len(hashes) > REMEMBERED_WORDS:
            self.forget()
        known = np.searchsorted(self.hashes, hashes)
        new = (known == len(self.hashes)) | (np.append(self.hashes, np.uint64(0))[known] != hashes)
        if new.any():
            self._learn(slices, hashes[new], first[new], known[new])
            known += np.cumsum(new) - new
        # The end id is one more word, behind the words of each text.
        ids, ends = np.append(self.ids, np.int32(end_id)), np.cumsum(np.concatenate([words.counts for words in slices]))
        starts = np.insert(self.starts[known][inverse], ends, len(self.ids))
        sizes = np.insert(self.sizes[known][inverse], ends, 1)
        upto = np.cumsum(sizes)
        tokens = ids[np.arange(upto[-1]) + np.repeat(starts - upto + sizes, sizes)]
        return tokens, np.diff(upto[ends + np.arange(len(ends))], prepend=0)


@lru_cache(maxsize=1)
def _word_ids(tokenizer_json: str) -> _WordIds:
    """The known words of this worker process, which tasks take over from earlier ones."""
    return _WordIds(tokenizer_json)


def _pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    upto = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    low = 0
    while low < len(batch):
        high = max(low + 1, int(np.searchsorted(upto, (upto[low - 1] if low else 0) + PIECE_BYTES, "right")))
        yield batch.slice(low, high - low)
        low = high


def _encode(tokenizer_json: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, offset, part = _word_ids(tokenizer_json), 0, TaskContext.get().partitionId()
        for batch in batches:
            for piece in _pieces(batch):
                ids, sizes = known.encode(piece["text"], end_id)
                ends = np.cumsum(sizes)
                tokens = pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), ids)
                yield pa.record_batch([piece["doc_id"], pa.array(np.full(len(piece), part, np.int32)),
                                       pa.array(offset + ends - sizes), pa.array(sizes.astype(np.int32)), tokens],
                                      ["doc_id", "part", "offset", "length", "tokens"])
                offset += int(ends[-1])

    return run


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int,
                 id: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text, append ``end_id`` and write the ids below ``path`` in ascending id order.

    The tokenizer must drop white space, so that words can be encoded one by one.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    kind = docs.schema[id].dataType.simpleString()
    ordered = (docs.select(docs[id].alias("doc_id"), docs[text].alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    (ordered.mapInArrow(_encode(tokenizer_json, end_id), f"doc_id {kind}, part int, offset long, length int, tokens array<int>")
     .write.options(**FILE_OPTIONS).parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The store's documents: doc_id, ``start`` (ids of all documents before it) and tokens."""
    stored = spark.read.parquet(path)
    # One row for each file: small enough for one task, and for a broadcast.
    lengths = stored.groupBy("part").agg(F.max(F.col("offset") + F.col("length")).alias("length"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = lengths.select("part", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("base"))
    return stored.join(F.broadcast(files), "part").select(
        "doc_id", (F.col("base") + F.col("offset")).alias("start"), "tokens")


def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number and CRC-32 of each document's ids, taken as little-endian 32-bit integers."""
    for batch in batches:
        tokens = batch["tokens"]
        offsets = np.asarray(tokens.offsets)
        data = memoryview(np.asarray(tokens.values).astype("<u4").tobytes())
        sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        yield pa.record_batch([batch["doc_id"], batch["start"], pa.array(np.diff(offsets).astype(np.int64)),
                               pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])
