"""Words of Arrow text batches as flat numpy arrays.

A batch of texts is one long byte buffer plus row offsets.  All words of the
batch are found, hashed and windowed with whole-array steps, so a task's cost
is a few passes over its bytes and no Python object exists per word.  Batches
are cut into slices of about a megabyte of text first, which bounds the memory
of a task however long the texts are; one text alone may exceed the slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

#: Bytes that separate words: space and the controls from tab to carriage return.
SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

#: Bytes of plain words: digits, letters and everything outside ASCII.
ALNUM = np.zeros(256, dtype=bool)
ALNUM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

#: Maps A-Z to a-z and leaves every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of the public splitmix64 generator)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def odd_factors(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random odd 64-bit factors."""
    steps = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)
    return mix(steps) | np.uint64(1)


_BYTE_FACTORS = odd_factors(4096, 1)


@dataclass
class Words:
    """Words of some rows: byte spans in ``data``, and where each row begins."""

    data: np.ndarray
    offsets: np.ndarray  # data[offsets[i]:offsets[i + 1]] are the bytes of row i
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  # first[i]:first[i + 1] are the words of row i

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def row(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        if not len(self.start):
            return np.zeros(0, dtype=np.uint64)
        length = self.end - self.start
        at = np.arange(len(self.data)) - np.repeat(
            np.concatenate(([0], self.start)), np.diff(np.concatenate(([0], self.start, [len(self.data)])))
        )
        terms = (self.data.astype(np.uint64) + np.uint64(1)) * _BYTE_FACTORS[at & (len(_BYTE_FACTORS) - 1)]
        if at.max() >= len(_BYTE_FACTORS):
            terms *= mix(at.astype(np.uint64) // np.uint64(len(_BYTE_FACTORS))) | np.uint64(1)
        # Sums of each word's own bytes, as differences of a running sum.
        total = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(terms, dtype=np.uint64)))
        return mix(total[self.end] - total[self.start] + length.astype(np.uint64))

    def windows(self, size: int, hashes: np.ndarray | None = None) -> np.ndarray:
        """Hash of the ``size`` words from each word on; only meaningful where ``window_starts`` is true."""
        h = self.hashes() if hashes is None else hashes
        n = len(h) - size + 1
        if n <= 0:
            return np.zeros(0, dtype=np.uint64)
        out = np.zeros(n, dtype=np.uint64)
        for i, factor in enumerate(odd_factors(size, 7)):
            out += h[i : i + n] * factor
        return mix(out)

    def anchors(self, size: int, gram: int, hashes: np.ndarray) -> np.ndarray:
        """For the ``size`` words from each word on, the smallest hash of ``gram`` words among them.

        Equal windows have equal anchors, and neighbouring windows mostly share theirs.
        """
        low, width, span = self.windows(gram, hashes), size - gram + 1, 1
        while span < width:  # minimum over 1, 2, 4, ... neighbours
            step = min(span, width - span)
            low = np.minimum(low[:-step], low[step:]) if len(low) > step else low[:0]
            span += step
        return low

    def window_starts(self, size: int) -> np.ndarray:
        """Word numbers at which a window of ``size`` words of one row starts."""
        left = np.repeat(self.first[1:], self.counts) - np.arange(len(self.start))
        return np.flatnonzero(left >= size)


def _text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offset of each; a null text has no bytes."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def find_words(column: pa.Array, member: np.ndarray = ~SPACES, lower: bool = False) -> Words:
    """All words of ``column``: maximal runs of bytes for which ``member`` holds."""
    data, offsets = _text_bytes(column)
    if lower:
        data = LOWER[data]
    inside = member[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edge = offsets[1:-1]
    edge = edge[(edge > 0) & (edge < len(data))]
    begins[edge] = inside[edge]  # a word never runs on into the next text
    ends[edge - 1] = inside[edge - 1]
    start = np.flatnonzero(begins)
    return Words(data, offsets, start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))


def text_slices(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice holds about ``SLICE_BYTES`` of ``text``."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = _text_bytes(batch.column(batch.schema.get_field_index(text)))
        at = 0
        while at < batch.num_rows:
            to = int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, side="right")) - 1
            to = max(to, at + 1)
            yield batch.slice(at, to - at)
            at = to
