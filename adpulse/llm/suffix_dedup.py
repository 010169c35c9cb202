"""Removing byte sequences that occur more than once, with suffix arrays.

Within a shard, suffixes that may repeat are sorted in runs and front-coded:
each keeps only what it does not share with the one before. A loser tree merges
the runs; it carries the length of the prefix that each suffix shares with the
last one put out, so a known prefix is never compared again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from adpulse.llm.passages import Windows, repeated_ranges, without_ranges
from adpulse.llm.rolling import Spans, byte_values

WIDTH = 200
RUN = 1024


def shared_length(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of a and b, of which ``known`` bytes are."""
    while (x := a[known:known + 64]) == (y := b[known:known + 64]):
        if len(x) < 64:
            return known + len(x)
        known += 64
    n = min(len(x), len(y))
    differ = int.from_bytes(x[:n]) ^ int.from_bytes(y[:n])
    return known + n - (differ.bit_length() + 7) // 8


def front_coded(suffixes: list[tuple[bytes, int]]) -> list[tuple[int, bytes, int]]:
    """A sorted run: length shared with the suffix before, the rest, its name."""
    out, before = [], b""
    for suffix, name in sorted(suffixes):
        shared = shared_length(before, suffix, 0)
        out.append((shared, suffix[shared:], name))
        before = suffix
    return out


def merged(runs: list[list[tuple[int, bytes, int]]]) -> Iterator[tuple[int, int]]:
    """Names in the order of their suffixes, with the length each suffix shares
    with the one before."""
    leaves = 1 << (len(runs) - 1).bit_length()
    feeds = [iter(r) for r in runs] + [iter(())] * (leaves - len(runs))
    done = (-1, b"", -1, -1)

    def following(run: int, before: bytes) -> tuple[int, bytes, int, int]:
        head = next(feeds[run], None)
        return done if head is None else (head[0], before[:head[0]] + head[1], head[2], run)

    def play(a: tuple, b: tuple) -> tuple[tuple, tuple]:
        """Winner and loser; both know what they share with the last output."""
        if a[0] != b[0]:
            return (a, b) if a[0] > b[0] else (b, a)
        if a[0] < 0:
            return a, b
        shared = shared_length(a[1], b[1], a[0])
        if a[1][shared:shared + 1] <= b[1][shared:shared + 1]:
            return a, (shared, *b[1:])
        return b, (shared, *a[1:])

    losers: list[tuple] = [done] * leaves
    level = [following(run, b"") for run in range(leaves)]
    while len(level) > 1:
        half = len(level) // 2
        games = [play(level[2 * i], level[2 * i + 1]) for i in range(half)]
        losers[half:2 * half] = [g[1] for g in games]
        level = [g[0] for g in games]
    winner = level[0]
    while winner[0] >= 0:
        yield winner[2], winner[0]
        node, winner = (winner[3] + leaves) // 2, following(winner[3], winner[1])
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


class SuffixOrder:
    """Sorted order of some suffixes, and the prefix length any two share."""

    def __init__(self, suffixes: list[bytes]):
        named = list(zip(suffixes, range(len(suffixes)), strict=True))
        order, shared = zip(*merged([front_coded(named[i:i + RUN]) for i in range(0, len(named), RUN)]), strict=True)
        self.at = np.empty(len(order), np.int64)
        self.at[list(order)] = np.arange(len(order))
        self.least = [np.array(shared)]  # minima over 1, 2, 4, ... neighbours
        while 2 * (step := 1 << (len(self.least) - 1)) <= len(order):
            self.least.append(np.minimum(self.least[-1][:-step], self.least[-1][step:]))

    def shared(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        low, high = np.minimum(self.at[a], self.at[b]) + 1, np.maximum(self.at[a], self.at[b]) + 1
        level = np.frexp(high - low)[1] - 1
        out = np.empty(len(a), np.int64)
        for k in np.unique(level):
            m = level == k
            out[m] = np.minimum(self.least[k][low[m]], self.least[k][high[m] - (1 << k)])
        return out


def occurs_elsewhere(values: np.ndarray, place: np.ndarray, piece: np.ndarray) -> np.ndarray:
    """Windows whose bytes also start at another place of the shard.

    Fingerprints pair each window with a possible copy. Where the windows after
    both are paired too, one pair of suffixes, long enough to hold them all,
    stands for the stretch; the suffix order tells how much the two share."""
    spans = Spans()
    prints = spans.windows(spans.prefix(byte_values()[values]), WIDTH)[place]
    order = np.argsort(prints, kind="stable")
    same = prints[order[1:]] == prints[order[:-1]]
    partner = np.full(len(place), -1)
    partner[order[:-1][same]] = order[1:][same]
    partner[order[1:][same]] = order[:-1][same]
    paired = np.flatnonzero(partner >= 0)
    taken = np.zeros(len(place), bool)
    if not len(paired):
        return taken
    other = partner[paired]
    new = np.ones(len(paired), bool)
    new[1:] = ((paired[1:] != paired[:-1] + 1) | (other[1:] != other[:-1] + 1)
               | (piece[paired[1:]] != piece[paired[:-1]]) | (piece[other[1:]] != piece[other[:-1]]))
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(paired)))
    starts, which = np.unique(np.concatenate([paired[first], other[first]]), return_inverse=True)
    ends = np.append(np.flatnonzero(np.diff(piece)), len(piece) - 1)  # last window of each piece
    raw, until = values.tobytes(), place[ends[piece[starts]]] + WIDTH
    suffixes = SuffixOrder([raw[a:b] for a, b in zip(place[starts].tolist(), until.tolist(), strict=True)])
    shared = suffixes.shared(which[:len(first)], which[len(first):])
    inside = np.arange(len(paired)) - np.repeat(first, count)
    taken[paired] = inside + WIDTH <= np.repeat(shared, count)
    return taken


def remove_repeats(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Removes every byte covered by a string of 200 bytes that also starts
    anywhere else, in the same text or another; no copy stays.

    Returns doc_id, n_tokens (bytes), n_removed, n_spans and kept (binary: the
    bytes left, in order), and with ``carry`` those columns of the row as the
    struct ``carried``. Strings are judged on the input and lie within one text.
    Null texts count as empty; doc_ids should be unique.
    """
    return without_ranges(docs, repeated_ranges(docs, Windows(False, WIDTH, 16), occurs_elsewhere, False), False, carry)
