"""Vectorised reading of text columns inside Arrow tasks.

Words are maximal runs without ASCII white space (tab to carriage return, and
space). A word, line or window is identified by a 64-bit hash of its bytes, so
numpy can count and compare them without building Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUE = np.random.default_rng(20).integers(1, 2**64, 256, dtype=np.uint64)
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers = np.ones(1, np.uint64)


def powers(count: int) -> np.ndarray:
    """The first powers of the hash base, modulo 2**64."""
    global _powers
    if len(_powers) < count:
        size = 1 << max(16, int(count - 1).bit_length())
        _powers = np.full(size, _BASE, np.uint64)
        _powers[0] = 1
        _powers = np.multiply.accumulate(_powers)
    return _powers


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can pick a bucket."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def crc_remainder(doc_id: str, divisor: int):
    """Column: crc32 of the id's text modulo ``divisor``; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % divisor


def slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text; a longer text stands alone."""
    lengths = np.asarray(pc.fill_null(pc.binary_length(batch.column(text)), 0)).astype(np.int64)
    ends = np.cumsum(lengths)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


class TextBytes:
    """The bytes of a text column, end to end, with each text's offsets; nulls are empty."""

    def __init__(self, texts: pa.Array):
        texts = pc.fill_null(texts, "").cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        self.data = raw[offsets[0]:offsets[-1]]
        self.offsets = offsets - offsets[0]

    def per_text(self, starts: np.ndarray) -> np.ndarray:
        """How many of the sorted byte positions lie in each text."""
        return np.diff(np.searchsorted(starts, self.offsets))

    def _breaks(self, separator: np.ndarray) -> np.ndarray:
        """Marks the first byte after a separator or of a text."""
        after = np.empty(len(self.data), bool)
        after[1:] = separator[:-1]
        inner = self.offsets[:-1]
        after[inner[inner < len(self.data)]] = True
        return after

    def words(self, fold: bool) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every word in order, and the number of words of each text.

        ``fold`` treats the letters A-Z as a-z.
        """
        if not len(self.data):
            return np.zeros(0, np.uint64), np.zeros(len(self.offsets) - 1, np.int64)
        space = _IS_SPACE[self.data]
        starts = np.flatnonzero(self._breaks(space) & ~space)
        data = _FOLD[self.data] if fold else self.data
        return hash_runs(data, starts, space), self.per_text(starts)

    def word_places(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First byte and length of every word, and the data with the letters A-Z as a-z."""
        space = _IS_SPACE[self.data]
        starts = np.flatnonzero(self._breaks(space) & ~space)
        after = self._breaks(space)
        after[0] = False
        ends = np.flatnonzero(np.append(after | space, True) & np.insert(~space, 0, False))
        return starts, ends - starts, _FOLD[self.data]

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash of every non-empty line, whether it has a word, and the lines of each text."""
        if not len(self.data):
            return np.zeros(0, np.uint64), np.zeros(0, bool), np.zeros(len(self.offsets) - 1, np.int64)
        newline = self.data == 10
        starts = np.flatnonzero(self._breaks(newline) & ~newline)
        if not len(starts):
            return np.zeros(0, np.uint64), np.zeros(0, bool), self.per_text(starts)
        worded = np.add.reduceat(~_IS_SPACE[self.data], starts, dtype=np.int64) > 0
        return hash_runs(self.data, starts, newline), worded, self.per_text(starts)

    def trimmed_lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Of every line with a word: its text, its number there (from 0), and the first and last byte outside white space."""
        if not len(self.data):
            return (np.zeros(0, np.int64),) * 4
        starts = np.flatnonzero(self._breaks(self.data == 10))
        solid = np.flatnonzero(~_IS_SPACE[self.data])
        first = np.searchsorted(solid, starts)
        after = np.append(first[1:], len(solid))
        worded = np.flatnonzero(first < after)
        owner = np.searchsorted(self.offsets, starts, side="right") - 1
        number = np.arange(len(starts)) - np.searchsorted(starts, self.offsets[owner])
        return owner[worded], number[worded], solid[first[worded]], solid[after[worded] - 1]

    def folded(self) -> np.ndarray:
        """The bytes with the letters A-Z as a-z."""
        return _FOLD[self.data]


def hash_runs(data: np.ndarray, starts: np.ndarray, skip: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of bytes from one start to the next, leaving out skipped bytes."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    values = _BYTE_VALUE[data]
    values[skip] = 0
    lengths = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    values = values[starts[0]:] * powers(int(lengths.max()) + 1)[place]
    return mix(np.add.reduceat(values, starts - starts[0]))


def windows(words: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``width`` words inside one text, and the position of its first word."""
    if len(words) < width:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashes = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        hashes = hashes * np.uint64(_BASE) + words[k:len(words) - width + 1 + k]
    ends = np.repeat(np.cumsum(counts), counts)
    at = np.flatnonzero(np.arange(len(hashes)) + width <= ends[:len(hashes)])
    return mix(hashes[at]), at


def text_rows(docs: DataFrame, doc_id: str, text: str, *more: Column) -> DataFrame:
    """Only the id, the text and columns asked for, under fixed names, so that others cannot clash."""
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"), *more)
