"""Token ids of whole batches of text through a table of distinct words.

A word's ids do not depend on the words around it, so each distinct word is
given to the tokenizer once and its ids are joined back by position.
"""

from __future__ import annotations

import json
import os

import numpy as np

from adpulse.llm.rolling import Spans, byte_values, ragged, space_table, word_bounds

MAX_WORDS = 1_500_000
ENCODED_AT_ONCE = 2048


def tokenizer_json(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def spaced_word_bounds(data: np.ndarray, bounds: np.ndarray, space: np.ndarray) -> tuple[np.ndarray, ...]:
    """Like ``word_bounds``, but white space belongs to the word after it, as
    byte-level tokenizers see it. A word does not end after a control or
    non-ASCII character that such tokenizers may take for white space."""
    cut = space[data]
    cut[1:] &= ~space[data[:-1]]
    at = np.flatnonzero(cut)
    at = at[at > 0]
    before = data[at - 1]
    wide = (before >= 0x80) & ((data[np.maximum(at - 2, 0)] == 0xC2) | np.isin(data[np.maximum(at - 3, 0)], (0xE1, 0xE2, 0xE3)))
    cut[at[wide | ((before >= 0x1C) & (before <= 0x1F))]] = False
    cut[bounds[:-1][bounds[:-1] < len(data)]] = True
    starts = np.flatnonzero(cut)
    return starts, np.append(starts[1:], len(data)), np.searchsorted(starts, bounds)


def bare_word_bounds(data: np.ndarray, bounds: np.ndarray, space: np.ndarray) -> tuple[np.ndarray, ...]:
    """Like ``word_bounds``, but a stop or comma after an ASCII letter or digit
    starts a word, as it does for tokenizers that drop white space. The same
    word in a sentence and at its end is then one word."""
    stops = np.flatnonzero((data == 46) | (data == 44))
    stops = stops[stops > 0]
    before = data[stops - 1]
    letter = ((before | 32) >= 97) & ((before | 32) <= 122) | (before >= 48) & (before <= 57)
    return word_bounds(data, bounds, space, stops[letter])


class WordEncoder:
    """Token ids by word for one tokenizer, given as the JSON text of its file.

    ``spaced`` keeps the white space before a word as part of it; without it
    white space and case carry no tokens. Words are known by a 64-bit hash. The table
    is emptied when it holds ``MAX_WORDS`` words, so memory stays bounded.
    """

    def __init__(self, model: str, spaced: bool):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.bounds_of = spaced_word_bounds if spaced else bare_word_bounds
        self.space, self.values, self.spans = space_table(), byte_values(), Spans()
        self.caseless = self.values.copy()
        if not spaced:
            self.caseless[65:91] = self.caseless[97:123]
        self.clear()

    @classmethod
    def shared(cls, model: str, spaced: bool) -> WordEncoder:
        """The encoder of this Python worker. Spark rebuilds a class it ships
        only once per worker, so the table serves all tasks that run there."""
        if "made" not in cls.__dict__ or cls.made[0] != (model, spaced):
            cls.made = ((model, spaced), cls(model, spaced))
        return cls.made[1]

    def clear(self) -> None:
        self.tiers: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []  # sorted hashes, first id, number of ids
        self.ids, self.used, self.words = np.empty(1 << 16, np.uint32), 0, 0

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        found = [e.ids for i in range(0, len(words), ENCODED_AT_ONCE)
                 for e in self.tokenizer.encode_batch_fast(words[i:i + ENCODED_AT_ONCE], add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter((i for ids in found for i in ids), np.uint32, int(lengths.sum()))
        while self.used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.empty_like(self.ids)])
        self.ids[self.used:self.used + len(flat)] = flat
        tier = (hashes, self.used + np.cumsum(lengths) - lengths, lengths)
        self.used += len(flat)
        self.words += len(words)
        while self.tiers and len(self.tiers[-1][0]) < 2 * len(tier[0]):
            both = [np.concatenate(x) for x in zip(self.tiers.pop(), tier, strict=True)]
            order = np.argsort(both[0])
            tier = tuple(x[order] for x in both)
        self.tiers.append(tier)

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first, length = np.full(len(hashes), -1), np.zeros(len(hashes), np.int64)
        for known, starts, lengths in self.tiers:
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            hit = known[at] == hashes
            first[hit], length[hit] = starts[at[hit]], lengths[at[hit]]
        return first, length

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts that lie end to end in ``data``, end to end too,
        and the bounds of each text's ids."""
        starts, ends, words_of = self.bounds_of(data, bounds, self.space)
        if not len(starts):
            return np.empty(0, np.uint32), np.zeros(len(bounds), np.int64)
        values = self.values if (data == 124).any() else self.caseless  # special tokens, with their bars, keep their case
        hashes = self.spans.of_words(values[data], starts, ends)
        distinct, at, word = np.unique(hashes, return_index=True, return_inverse=True)
        if self.words + len(distinct) > MAX_WORDS:
            self.clear()
        new = np.flatnonzero(self._find(distinct)[0] < 0)
        if len(new):
            raw = data.tobytes()
            self._learn(distinct[new], [raw[starts[i]:ends[i]].decode() for i in at[new]])
        first, length = self._find(distinct)
        counts = length[word]
        total = np.concatenate([[0], np.cumsum(counts)])
        return self.ids[ragged(first[word], counts)], total[words_of]


def byte_pieces(model: str) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of every id of a byte-level tokenizer, end to end, and their
    bounds by id."""
    spec = json.loads(model)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}
    vocab = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
    pieces = [b""] * (max(vocab.values()) + 1)
    for text, i in vocab.items():
        pieces[i] = bytes(byte_of[c] for c in text)
    return (np.frombuffer(b"".join(pieces), np.uint8),
            np.concatenate([[0], np.cumsum([len(p) for p in pieces])]))
