"""Whole-batch text work inside Spark tasks: word spans and hashes as NumPy arrays.

A task sees its rows as Arrow batches.  The functions here cut a batch into
slices of bounded size and find the words of every text of a slice at once, so
that no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLICE_BYTES = 4 << 20
_BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1

#: Word bytes: everything but ASCII white space.
NOT_SPACE = np.array([not (b == 0x20 or 0x09 <= b <= 0x0D) for b in range(256)])
#: Word bytes: ASCII letters and digits, and every byte of a non-ASCII letter.
ALPHANUMERIC = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
_LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], dtype=np.uint8)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that every bit depends on all others."""
    h = h.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        h ^= h >> np.uint64(shift)
        h *= np.uint64(factor)
    return h ^ (h >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


@dataclass
class Words:
    """The words of a slice of texts; ``first`` has one entry more than texts."""

    raw: np.ndarray  # bytes of all texts
    text_at: np.ndarray  # where each text begins in ``raw``
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  # index of each text's first word

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def spaced(self) -> tuple[bytes, np.ndarray, np.ndarray]:
        """All words in lower case (A-Z) with one space after each, and where each begins and ends there."""
        length = self.end - self.start
        end = np.cumsum(length + 1) - 1
        edges = np.zeros(len(self.raw) + 1, dtype=np.int8)
        edges[self.start] = 1
        edges[self.end] -= 1
        letters = np.ones(int(length.sum()) + len(end), dtype=bool)
        letters[end] = False
        out = np.full(len(letters), 0x20, dtype=np.uint8)
        out[letters] = _LOWER[self.raw[np.cumsum(edges[:-1], dtype=np.int8).astype(bool)]]
        return out.tobytes(), end - length, end

    def hashes(self, lower: bool) -> np.ndarray:
        """A 64-bit hash of every word, with A-Z lower-cased if asked for.

        Works through blocks of bytes, so that a very long text needs no more
        room than many short ones.
        """
        out = np.empty(len(self.start), dtype=np.uint64)
        values = _BYTE_VALUES[_LOWER] if lower else _BYTE_VALUES
        size = max(_BLOCK, int((self.end - self.start).max(initial=0)))
        size = min(size, len(self.raw))
        up, down = _powers(_BASE, size + 1), _powers(pow(_BASE, -1, 1 << 64), size + 1)
        a = 0
        while a < len(out):
            at = int(self.start[a])
            b = max(a + 1, int(np.searchsorted(self.end, at + size, side="right")))
            part = self.raw[at : int(self.end[b - 1])]
            sums = np.zeros(len(part) + 1, dtype=np.uint64)
            np.cumsum(values[part] * up[: len(part)], out=sums[1:])
            s, e = self.start[a:b] - at, self.end[a:b] - at
            out[a:b] = (sums[e] - sums[s]) * down[s]
            a = b
        return mix(out)


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts and where each begins (nulls count as empty)."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def find_words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    raw, at = flat(texts)
    inside = np.zeros(len(raw) + 2, dtype=bool)
    inside[1:-1] = word_bytes[raw]
    here, before, after = inside[1:-1], inside[:-2].copy(), inside[2:].copy()
    before[at[:-1][at[:-1] < len(raw)]] = False
    after[at[1:][at[1:] > 0] - 1] = False
    start = np.flatnonzero(here & ~before)
    return Words(raw, at, start, np.flatnonzero(here & ~after) + 1, np.searchsorted(start, at))


def ngrams(h: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` neighbouring words (across texts too)."""
    out = h[: max(0, len(h) - n + 1)].copy()
    for k in range(1, n):
        out *= np.uint64(_BASE)
        out += h[k : k + len(out)]
    return mix(out)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenated ``arange(start, start + length)`` of every pair."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of the batch with about ``size`` bytes of text each, one row at least."""
    lengths = flat(batch.column(column))[1]
    a = 0
    while a < batch.num_rows:
        b = max(a + 1, int(np.searchsorted(lengths, lengths[a] + size, side="right")) - 1)
        yield batch.slice(a, b - a)
        a = b


def map_slices(
    df: DataFrame, work: Callable[[pa.RecordBatch], dict], schema: str, column: str = "text", size: int = SLICE_BYTES
) -> DataFrame:
    """Apply ``work`` (columns by name out of a slice of rows) to all rows of ``df``."""
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches):
        for batch in batches:
            for part in slices(batch, column, size):
                out = work(part)
                yield pa.RecordBatch.from_arrays(
                    [x if isinstance(x, pa.Array) else pa.array(x) for x in (out[n] for n in names)], names=names
                )

    return df.mapInArrow(run, schema)


def keep_rows(df: DataFrame, keep: Callable[[pa.RecordBatch], np.ndarray], column: str = "text") -> DataFrame:
    """The rows of ``df`` that ``keep`` marks in each slice, with all their columns."""

    def run(batches):
        for batch in batches:
            for part in slices(batch, column):
                yield part.filter(pa.array(keep(part)))

    return df.mapInArrow(run, df.schema)
