"""Words of many texts at once: splitting and hashing whole Arrow columns without a Python loop per word.

A word is a run of characters other than the six ASCII white-space characters. Texts are read as
their UTF-8 bytes, where those six never occur inside another character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The same rule for use in Spark expressions and Python's re.
WORD_BREAK = r"[\x20\x09-\x0D]+"

#: Bytes of text that are split at a time; only a longer single text makes a larger slice.
SLICE_BYTES = 1 << 20

_SOLID = np.ones(256, bool)
_SOLID[[9, 10, 11, 12, 13, 32]] = False
_BYTE_VALUE = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_STEP, _WORD_STEP = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


class _Powers:
    """Powers of an odd number modulo 2^64 and of its inverse, grown as longer inputs ask for them."""

    def __init__(self, base: int):
        self.bases = (base, pow(base, -1, 1 << 64))
        self.tables = (np.ones(1, np.uint64), np.ones(1, np.uint64))

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.tables[0]) < n:
            self.tables = tuple(
                np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n + n // 4, base, np.uint64)]))
                for base in self.bases)
        return self.tables


_BYTE_POWERS, _WORD_POWERS = _Powers(_BYTE_STEP), _Powers(_WORD_STEP)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def _range_sums(terms: np.ndarray, inverse: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[np.uint64(0)], np.cumsum(terms, dtype=np.uint64)])
    return (sums[ends] - sums[starts]) * inverse[starts]


@dataclass
class Words:
    """The words of some consecutive texts."""

    first_row: int          # place of the first text in its column
    data: np.ndarray        # UTF-8 bytes of the texts, one after the other
    starts: np.ndarray      # first byte of each word
    ends: np.ndarray        # byte after each word
    bounds: np.ndarray      # first word of each text, then the number of words

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.rows), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same in every task and session."""
        out = np.empty(len(self.starts), np.uint64)
        at = 0
        while at < len(out):
            upto = max(at + 1, int(np.searchsorted(self.ends, self.starts[at] + SLICE_BYTES, "right")))
            low, high = self.starts[at], self.ends[upto - 1]
            powers, inverse = _BYTE_POWERS.upto(high - low)
            terms = _BYTE_VALUE[self.data[low:high]] * powers[:high - low]
            out[at:upto] = _range_sums(terms, inverse, self.starts[at:upto] - low, self.ends[at:upto] - low)
            at = upto
        return mix(out)

    def text(self, row: int, keep: np.ndarray | None = None) -> str:
        """The words of one text joined by single spaces, or those that ``keep`` marks."""
        first, last = self.bounds[row], self.bounds[row + 1]
        raw = self.data[self.starts[first]:self.ends[last - 1]].tobytes() if last > first else b""
        words = raw.split()
        if keep is not None:
            words = [word for word, kept in zip(words, keep.tolist()) if kept]
        return b" ".join(words).decode()


def window_hashes(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``size`` words that lies within one text."""
    ends = np.repeat(bounds[1:], np.diff(bounds))
    starts = np.flatnonzero(np.arange(len(hashes)) + size <= ends)
    powers, inverse = _WORD_POWERS.upto(len(hashes) + 1)
    return starts, mix(_range_sums(hashes * powers[:len(hashes)], inverse, starts, starts + size))


def split_words(texts: pa.Array, inside: np.ndarray = _SOLID) -> Iterator[Words]:
    """Words of a text column in slices of bounded size; a null text has no words.

    ``inside`` marks the byte values that belong to words; all from 128 on must.
    """
    if not len(texts):
        return
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        part, places = data[offsets[row]:offsets[last]], offsets[row:last + 1] - offsets[row]
        solid = inside[part]
        before = np.concatenate([[False], solid[:-1]]) if len(part) else solid
        after = np.concatenate([solid[1:], [False]]) if len(part) else solid
        edges = places[(places > 0) & (places < len(part))]
        before[edges] = False
        after[edges - 1] = False
        starts = np.flatnonzero(solid & ~before)
        yield Words(row, part, starts, np.flatnonzero(solid & ~after) + 1, np.searchsorted(starts, places))
        row = last
