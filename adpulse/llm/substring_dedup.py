"""Removing repeated word sequences with a compressed index of each shard.

A shard's segments are indexed by the Burrows-Wheeler transform of their words
in a wavelet matrix. Backward search finds all places of a window at once.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from adpulse.llm.passages import Windows, repeated_ranges, without_ranges
from adpulse.llm.rolling import Spans

WIDTH = 20


class BitVector:
    """Bits with constant-time rank: packed words and a count before each."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(np.concatenate([bits, np.zeros(64 + -len(bits) % 64, bool)]), bitorder="little")
        self.words = packed.view(np.uint64)
        counts = np.bitwise_count(self.words)
        self.before = np.concatenate([[0], np.cumsum(counts[:-1])]).astype(np.int64)

    def ones(self, at: np.ndarray) -> np.ndarray:
        """Set bits before each place."""
        word = at >> 6
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & mask)


class WaveletMatrix:
    """Sequence of numbers with rank queries, one bit vector per binary digit."""

    def __init__(self, values: np.ndarray, digits: int):
        self.levels = []
        for digit in range(digits - 1, -1, -1):
            bits = (values >> digit & 1).astype(bool)
            self.levels.append((digit, BitVector(bits), int(len(bits) - bits.sum())))
            values = np.concatenate([values[~bits], values[bits]])
        self.first = np.zeros(1 << digits, np.int64)
        found, at = np.unique(values, return_index=True)
        self.first[found] = at

    def rank(self, value: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each value occurs before its place."""
        for digit, bits, zeros in self.levels:
            ones = bits.ones(at)
            at = np.where(value >> digit & 1, zeros + ones, at - ones)
        return at - self.first[value]


class FMIndex:
    """Index of a text for patterns of at most ``depth`` tokens. Tokens are
    numbers from 1; 0 separates texts."""

    def __init__(self, text: np.ndarray, depth: int):
        rank, step = text.astype(np.int64), 1
        order = np.argsort(rank, kind="stable")
        while step <= depth:  # sorts by twice as many tokens each time
            after = np.concatenate([rank[step:], np.full(min(step, len(rank)), -1)])[:len(rank)] + 1
            key = rank * (len(rank) + int(text.max()) + 2) + after
            order = np.argsort(key, kind="stable")
            new = np.concatenate([[0], np.cumsum(key[order[1:]] != key[order[:-1]])])
            rank = np.empty_like(rank)
            rank[order] = new
            step *= 2
        self.places = order
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.last = WaveletMatrix(text[order - 1], int(text.max()).bit_length())

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The interval of ``places`` that start with each row of patterns."""
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), len(self.places))
        for token in patterns.T[::-1]:
            low = self.smaller[token] + self.last.rank(token, low)
            high = self.smaller[token] + self.last.rank(token, high)
        return low, high


def occurs_earlier(values: np.ndarray, place: np.ndarray, piece: np.ndarray) -> np.ndarray:
    """Windows whose words also start at an earlier place of the shard.

    Each different window that may repeat is searched once in the index; its
    fingerprint only says which windows to search and shares the answer."""
    spans = Spans()
    prints = spans.windows(spans.prefix(values), WIDTH)[place]
    _, at, which, count = np.unique(prints, return_index=True, return_inverse=True, return_counts=True)
    repeated = np.flatnonzero(count > 1)
    if not len(repeated):
        return np.zeros(len(place), bool)
    ends = np.flatnonzero(np.diff(piece)) + 1  # first window of each later piece
    words = np.unique(values, return_inverse=True)[1] + 1
    text = np.append(np.insert(words, place[ends], 0), 0)
    shift = piece[at[repeated]]  # separators before a window's piece
    start = place[at[repeated]] + shift
    low, high = (index := FMIndex(text, WIDTH)).search(text[start[:, None] + np.arange(WIDTH)])
    order = np.argsort(low)
    earliest = np.empty(len(low), np.int64)
    bounds = np.column_stack([low[order], high[order]]).ravel()
    earliest[order] = np.minimum.reduceat(np.append(index.places, len(text)), bounds)[::2]
    first = np.full(len(count), -1)
    first[repeated] = earliest
    known = first[which]
    return (known >= 0) & (place + piece != known)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Removes every word covered by a window of 20 words that also starts
    earlier: in a smaller doc_id or before in the same text.

    Words are runs without ASCII white space, unchanged. Returns doc_id,
    n_tokens (words), n_removed, n_spans and kept (binary: the words left,
    joined by one space). Windows are judged on the input. Null texts have no
    words; doc_ids should be unique; other columns are not read.
    """
    return without_ranges(docs, repeated_ranges(docs, Windows(True, WIDTH, 4), occurs_earlier, True), True)
