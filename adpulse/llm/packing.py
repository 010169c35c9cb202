"""Packing documents into training sequences of a fixed length."""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from adpulse.llm.rolling import text_slices
from adpulse.llm.tokens import WordEncoder

BLOCK_TOKENS = 1 << 18
SENTENCE_CUT = 4.0
INNER_CUT = 48.0


def best_cuts(places: np.ndarray, penalties: np.ndarray, length: int) -> list[int]:
    """Indices of ``places`` (increasing, from 0, gaps of at most ``length``)
    where windows end, the last place included, so that padding to ``length``
    plus the penalties of the cuts is least.

    cost[j] = penalty[j] + length - place[j] + min(cost[i] + place[i]) over the
    places i within ``length`` before j; a monotone queue holds the candidates
    for the minimum, so each place enters and leaves once.
    """
    at, penalty = places.tolist(), penalties.tolist()
    before = [0] * len(at)
    queue: deque[tuple[float, int, int]] = deque([(0.0, 0, 0)])  # cost + place, place, index
    for j in range(1, len(at)):
        here = at[j]
        while queue[0][1] < here - length:
            queue.popleft()
        best, _, before[j] = queue[0]
        value = best + penalty[j] + length
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, here, j))
    cuts = [len(at) - 1]
    while before[cuts[-1]]:
        cuts.append(before[cuts[-1]])
    return cuts[::-1]


def powers_of_two(n: int) -> list[int]:
    """Ends of stretches whose lengths are the powers of two that make up n."""
    ends, end = [], 0
    for bit in range(n.bit_length() - 1, -1, -1):
        if n >> bit & 1:
            end += 1 << bit
            ends.append(end)
    return ends


class Packer:
    """Packs a stream of tokenized documents, holding one block at a time."""

    def __init__(self, length: int, stops: np.ndarray, first_sequence: int):
        self.length, self.stops, self.sequence = length, stops, first_sequence
        self.ids = np.empty(0, np.uint32)
        self.docs: list[tuple[object, int, int, int]] = []  # id, place in self.ids, tokens before it, tokens in all

    def add(self, doc_ids: list, ids: np.ndarray, bounds: np.ndarray) -> Iterator[tuple]:
        base = len(self.ids)
        sizes = np.diff(bounds).tolist()
        self.docs += [(d, base + int(a), 0, n) for d, a, n in zip(doc_ids, bounds[:-1], sizes, strict=True)]
        self.ids = np.concatenate([self.ids, ids])
        if len(self.ids) >= BLOCK_TOKENS:
            yield from self.flush(False)

    def flush(self, last: bool) -> Iterator[tuple]:
        """Pieces (doc_id, start, length, ids, doc_tokens, sequence_id, offset)
        of all full windows; at the end also of the rest, in windows of powers
        of two, which need no padding."""
        total = len(self.ids)
        penalties = np.full(total + 1, np.inf)
        penalties[self.length // 8::self.length // 8] = INNER_CUT
        penalties[np.flatnonzero(np.isin(self.ids, self.stops)) + 1] = SENTENCE_CUT
        penalties[[at for _, at, _, _ in self.docs if at]] = 0.0
        penalties[[0, total]] = 0.0
        places = np.flatnonzero(penalties < np.inf)
        ends = places[best_cuts(places, penalties[places], self.length)].tolist() if total else []
        if ends:
            ends.pop()  # the last window waits for more, or is cut into powers of two
            done = ends[-1] if ends else 0
            if last:
                ends += [done + e for e in powers_of_two(total - done)]
        begin, doc = 0, 0
        starts = [at for _, at, _, _ in self.docs] + [total]
        for end in ends:
            at = begin
            while at < end:
                while starts[doc + 1] <= at:
                    doc += 1
                name, place, skipped, tokens = self.docs[doc]
                to = min(end, starts[doc + 1])
                yield name, at - place + skipped, to - at, self.ids[at:to].astype("<u4").tobytes(), tokens, self.sequence, at - begin
                at = to
            begin = end
            self.sequence += 1
        while doc < len(self.docs) and starts[doc + 1] <= begin:
            doc += 1
        self.docs = [(name, max(place - begin, 0), skipped + max(begin - place, 0), tokens)
                     for name, place, skipped, tokens in self.docs[doc:]]
        self.ids = self.ids[begin:]


def pack(docs: DataFrame, model: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Packs every row's whole text, in order within a partition, into
    sequences of at most ``length`` tokens.

    ``model`` is the JSON text of a tokenizer that drops white space; each
    document ends with ``end_id``. Windows are cut where padding plus cut
    penalties are least: none at a document's end, small after a sentence,
    larger inside one. Returns a row per piece: doc_id, start (the document's
    ids before it), length, ids (binary: little-endian unsigned 32-bit),
    doc_tokens, sequence_id, offset (place in the sequence).

    A null or empty text is its end id alone. Rows that repeat a doc_id are
    packed each. What is left at the end of a partition goes to sequences whose
    lengths are powers of two, which batches need not pad.
    """
    vocab = json.loads(model)["model"]["vocab"]
    stops = np.array(sorted(i for t, i in vocab.items() if t.removesuffix("</w>") in {".", "!", "?", "..."}), np.uint32)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.shared(model, False)
        packer = Packer(length, stops, TaskContext.get().partitionId() << 40)
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        kinds = [None, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]

        def rows(pieces: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
            if columns := list(zip(*pieces, strict=True)):
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        for batch, data, bounds in text_slices(batches, "text"):
            kinds[0] = batch.schema.field("doc_id").type
            ids, at = encoder.encode(data, bounds)
            ids = np.insert(ids, at[1:], np.uint32(end_id))
            yield from rows(packer.add(batch.column("doc_id").to_pylist(), ids, at + np.arange(len(at))))
        yield from rows(packer.flush(True))

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
