"""Words, lines and word windows of many texts at once, as numpy arrays over their UTF-8 bytes.

A word is a longest run of bytes that are not ASCII white space. Equal words,
lines and windows get equal 64-bit hashes, whatever text and slice they are in;
each hash is a difference of running sums, so any range costs the same.
"""

from __future__ import annotations

import sys
import types
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Working arrays take up to some hundred times a slice, in every Python worker.
SLICE_BYTES = 1 << 18
BLANK = np.zeros(256, bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1342543DE82EF95


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of ``x`` over all 64 bits (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def kept(name: str, make):
    """A value that a Python worker makes once and keeps from task to task.

    Functions reach the workers by value, together with their module's globals,
    so a global of this module would be new in every task.
    """
    state = sys.modules.setdefault("_remitflow_worker", types.ModuleType("_remitflow_worker")).__dict__
    if name not in state:
        state[name] = make()
    return state[name]


def _powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to ``n`` - 1, modulo 2^64."""
    tables = kept("powers", dict)
    table = tables.get(base, np.ones(1, np.uint64))
    if len(table) < n:
        while len(table) < n:
            step = np.array([pow(base, len(table), 1 << 64)], np.uint64)
            table = np.concatenate([table, table * step])
        tables[base] = table
    return table[:n]


class Ranges:
    """Hashes of ranges of a sequence of 64-bit codes."""

    def __init__(self, codes: np.ndarray, base: int):
        self.inverse = _powers(pow(base, -1, 1 << 64), len(codes) + 1)
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * _powers(base, len(codes)), out=self.sums[1:])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(np.uint64))


class Texts:
    """Consecutive texts: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first_row: int = 0):
        self.data, self.offsets, self.first_row = data, offsets, first_row
        self._ranges: Ranges | None = None

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def split(self, gap: np.ndarray = BLANK) -> "Words":
        """The longest runs of bytes for which ``gap`` is false."""
        inside = np.zeros(len(self.data) + 2, bool)
        np.logical_not(gap[self.data], out=inside[1:-1])
        starts = inside[1:] & ~inside[:-1]
        ends = inside[:-1] & ~inside[1:]
        cuts = self.offsets[1:-1]  # a text ends a word even without white space
        cuts = cuts[(inside[cuts + 1]) & (inside[cuts])]
        starts[cuts] = True
        ends[cuts] = True
        return Words(self, np.flatnonzero(starts), np.flatnonzero(ends))

    @property
    def ranges(self) -> Ranges:
        if self._ranges is None:
            self._ranges = Ranges(_CODES[self.data], _BASE)
        return self._ranges

    def count(self, table: np.ndarray) -> np.ndarray:
        """Per text, the number of bytes for which ``table`` is true."""
        return self.total(table[self.data])

    def total(self, flags: np.ndarray) -> np.ndarray:
        """Per text, how many of ``flags`` (one for each byte) are true."""
        return np.diff(np.searchsorted(np.flatnonzero(flags), self.offsets))


class Words:
    """Words of all texts in order; those of text ``i`` are ``first[i]:first[i + 1]``."""

    def __init__(self, texts: Texts, start: np.ndarray, end: np.ndarray):
        self.texts, self.start, self.end = texts, start, end
        self.first = np.searchsorted(start, texts.offsets)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.start)

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.texts)), self.counts)

    def hashes(self) -> np.ndarray:
        return self.texts.ranges.hash(self.start, self.end)

    def windows(self, size: int, hashes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words inside one text."""
        hashes = self.hashes() if hashes is None else hashes
        whole = np.maximum(self.counts - size + 1, 0)
        rows = np.repeat(np.arange(len(whole)), whole)
        at = np.arange(len(rows)) + (self.first[:-1] - np.cumsum(whole) + whole)[rows]
        return at, Ranges(hashes, _WORD_BASE).hash(at, at + size)


def slices(texts: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """``texts`` in pieces of about ``most_bytes``, so that working arrays stay small.

    A longer text makes a piece of its own. A null text counts as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most_bytes, "right")) - 1)
        last = min(last, len(texts))
        yield Texts(data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row], row)
        row = last
