"""Hashes of words and windows over whole batches of text, in numpy.

A span's hash comes from differences of prefix sums of ``value * BASE**index``
modulo 2**64, so any number of spans costs a few passes over the batch. Long
spans of few different values in certain regular orders can share such a hash,
whatever the base. Where equal hashes count as equal content, longer spans
therefore take a digest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C1D  # odd, so that it has an inverse modulo 2**64
PLAIN_LENGTH = 64  # spans up to here are safe without a digest
SLICE_BYTES = 1 << 20
SLICE_ROWS = 512


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values; a bijection."""
    h = h ^ (h >> np.uint64(32))
    for _ in range(2):
        h = h * np.uint64(0xD6E8FEB86659FD93)
        h ^= h >> np.uint64(32)
    return h


def byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)


def space_table() -> np.ndarray:
    """True for the six ASCII white-space bytes that separate words."""
    table = np.zeros(256, bool)
    table[[32, 9, 10, 11, 12, 13]] = True
    return table


def digests(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit digest of each span."""
    raw, size = memoryview(np.ascontiguousarray(values)).cast("B"), values.itemsize
    found = b"".join([blake2b(raw[size * a:size * b], digest_size=8).digest() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)])
    return np.frombuffer(found, np.uint64)


class Spans:
    """Hashes of spans of value sequences; keeps the powers it has computed."""

    def __init__(self):
        self.power = np.ones(1, np.uint64)
        self.inverse = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        while len(self.power) < n:
            k = len(self.power)
            self.power = np.concatenate([self.power, self.power * np.uint64(pow(BASE, k, 1 << 64))])
            self.inverse = np.concatenate([self.inverse, self.inverse * np.uint64(pow(BASE, -k, 1 << 64))])

    def prefix(self, values: np.ndarray) -> np.ndarray:
        self._grow(len(values) + 1)
        out = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.power[:len(values)], out=out[1:])
        return out

    def of(self, prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((prefix[ends] - prefix[starts]) * self.inverse[starts])

    def of_words(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the words of ``values``, whatever their length."""
        hashes = self.of(self.prefix(values), starts, ends)
        long = np.flatnonzero(ends - starts > PLAIN_LENGTH)
        if len(long):
            hashes[long] = digests(values, starts[long], ends[long])
        return hashes

    def windows(self, prefix: np.ndarray, width: int) -> np.ndarray:
        """The hash of every ``width`` consecutive values."""
        n = len(prefix) - width
        return mix((prefix[width:] - prefix[:n]) * self.inverse[:n]) if n > 0 else np.empty(0, np.uint64)


def text_slices(batches: Iterable[pa.RecordBatch], column: str,
                size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cuts batches into slices of about ``size`` bytes of text (one row at
    least): the rows, their UTF-8 bytes end to end, and each text's bounds. A
    null text counts as empty."""
    for batch in (b.slice(i, SLICE_ROWS) for b in batches for i in range(0, b.num_rows, SLICE_ROWS)):
        texts = pc.fill_null(batch.column(column).cast(pa.large_binary()), b"")
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
            last = min(last, len(texts))
            yield (batch.slice(first, last - first), data[bounds[first]:bounds[last]],
                   bounds[first:last + 1] - bounds[first])
            first = last


def word_bounds(data: np.ndarray, bounds: np.ndarray, space: np.ndarray,
                cuts: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Start and end of each word (a run without white space) and, for each
    text, the index of its first word; one more entry ends the last text. A
    word also ends before each place in ``cuts``."""
    gap = space[data]
    begins, finishes = ~gap, ~gap
    begins[1:] &= gap[:-1]
    finishes[:-1] &= gap[1:]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    if cuts is not None:
        inner = np.concatenate([inner, cuts])
    begins[inner] |= ~gap[inner]
    finishes[inner - 1] |= ~gap[inner - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, bounds)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of each span, end to end."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)
