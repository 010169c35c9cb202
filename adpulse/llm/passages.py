"""Finding passages that occur more than once, by content.

Texts are sequences of tokens (words or bytes). Every window of a fixed number
of tokens picks its smallest n-gram by hash, its anchor; consecutive windows
with one anchor form a segment. Equal windows have equal anchors wherever they
occur, so only segments that share an anchor need to be compared: equal ones by
their digest alone, and different ones by a search over their tokens, which a
solver does shard by shard. Where very many different segments share an anchor,
as at the edges of a common passage, their windows are first told apart by more
of their tokens, so that no shard grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.rolling import Spans, byte_values, digests, ragged, space_table, text_slices, word_bounds
from adpulse.sources.scratch import stored

PLACE_BITS = 28
SHARD_TOKENS = 1 << 19


@dataclass(frozen=True)
class Windows:
    """``width`` consecutive words, or bytes, and the length of their anchors."""

    words: bool
    width: int
    gram: int


class Tokens:
    """Values of the tokens of a slice of texts: one number per word or byte."""

    def __init__(self, kind: Windows):
        self.kind, self.spans, self.space, self.bytes = kind, Spans(), space_table(), byte_values()

    def of(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not self.kind.words:
            return self.bytes[data], bounds
        starts, ends, words_of = word_bounds(data, bounds, self.space)
        return self.spans.of_words(self.bytes[data], starts, ends), words_of


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:size - width], values[width - size:]) if size < width else values


def contents(raw: np.ndarray, prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray, kind: Windows, spans: Spans) -> np.ndarray:
    """What tells segments apart: few words, by the hashes of them all, or many
    bytes, by a digest."""
    return spans.of(prefix, starts, ends) if kind.words else digests(raw, starts, ends)


def cut_segments(values: np.ndarray, bounds: np.ndarray, raw: np.ndarray, kind: Windows, spans: Spans) -> tuple[np.ndarray, ...]:
    """Text, start in the text, windows, anchor and content digest of each
    segment. Its anchor is the leftmost of equal smallest n-grams, so two
    windows of one segment are never equal."""
    count = len(values) - kind.width + 1
    if count < 1:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    prefix = spans.prefix(values)
    grams = spans.windows(prefix, kind.gram)
    low = np.uint64((1 << PLACE_BITS) - 1)
    least = sliding_minimum(grams & ~low | np.arange(len(grams), dtype=np.uint64), kind.width - kind.gram + 1)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    whole = text[:count] == text[kind.width - 1:]
    new = np.ones(count, bool)
    new[1:] = (least[1:] != least[:-1]) | (whole[1:] != whole[:-1])
    starts = np.flatnonzero(new)
    windows = np.diff(np.append(starts, count))
    starts, windows = starts[whole[starts]], windows[whole[starts]]
    anchors = grams[(least[starts] & low).astype(np.int64)]
    content = contents(raw, prefix, starts, starts + windows + kind.width - 1, kind, spans)
    return text[starts], starts - bounds[text[starts]], windows, anchors.view(np.int64), content.view(np.int64)


def segments(docs: DataFrame, kind: Windows) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = Tokens(kind)
        for rows, data, bounds in text_slices(batches, "text"):
            text, start, windows, anchor, content = cut_segments(*tokens.of(data, bounds), data, kind, tokens.spans)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id").take(pa.array(text)), pa.array(start.astype(np.int32)),
                                              pa.array(windows.astype(np.int32)), pa.array(anchor), pa.array(content)],
                                             ["doc_id", "start", "windows", "anchor", "content"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, start int, windows int, anchor long, content long")


def segment_tokens(docs: DataFrame, wanted: DataFrame, kind: Windows) -> DataFrame:
    """anchor, doc_id, start, windows and tokens (binary values) of the segments
    that ``wanted`` names."""
    spans = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows", "anchor")).alias("spans"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = Tokens(kind)
        for rows, data, bounds in text_slices(batches, "text"):
            values, at = tokens.of(data, bounds) if kind.words else (data, bounds)
            lists = rows.column("spans")
            owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            start, windows, anchor = (lists.flatten().field(k) for k in range(3))
            first = at[owner] + start.to_numpy()
            last = first + windows.to_numpy() + kind.width - 1
            raw, size = values.tobytes(), values.itemsize
            yield pa.RecordBatch.from_arrays(
                [anchor, rows.column("doc_id").take(pa.array(owner)), start, windows,
                 pa.array([raw[size * a:size * b] for a, b in zip(first.tolist(), last.tolist(), strict=True)], pa.binary())],
                ["anchor", "doc_id", "start", "windows", "tokens"])

    return docs.select("doc_id", "text").join(spans, "doc_id").mapInArrow(
        run, "anchor long, doc_id long, start int, windows int, tokens binary")


def split_pieces(pieces: DataFrame, kind: Windows, step: int) -> DataFrame:
    """The segments ``pieces`` (with their tokens), cut into parts of at most
    ``step`` windows, in the form of ``segments``.

    Cuts lie at multiples of ``step`` before the anchor, which equal windows
    hold at the same place. The tokens that all windows of such a stretch have
    in common become the part's anchor, so equal windows share it too."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans, bytes_ = Spans(), byte_values()
        for batch in (b.slice(i, 2000) for b in batches for i in range(0, b.num_rows, 2000)):
            raw = b"".join(batch.column("tokens").to_pylist())
            prefix = spans.prefix(np.frombuffer(raw, np.uint64) if kind.words else bytes_[np.frombuffer(raw, np.uint8)])
            start, windows, anchor = (batch.column(c).to_numpy() for c in ("start", "windows", "anchor"))
            size = windows.astype(np.int64) + kind.width - 1
            first = np.cumsum(size) - size
            held = first
            if step > 1:
                grams = spans.windows(prefix, kind.gram).view(np.int64)
                held = first + (grams[first[:, None] + np.arange(kind.width - kind.gram + 1)] == anchor[:, None]).argmax(1)
            place, piece = ragged(first, windows), np.repeat(np.arange(len(first)), windows)
            stretch = (held[piece] - place) // step
            new = np.ones(len(place), bool)
            new[1:] = (piece[1:] != piece[:-1]) | (stretch[1:] != stretch[:-1])
            begin = np.flatnonzero(new)
            count = np.diff(np.append(begin, len(place)))
            place, piece, stretch = place[begin], piece[begin], stretch[begin]
            common = held[piece] - stretch * step
            shared = spans.of(prefix, common, common - step + 1 + kind.width)
            content = contents(np.frombuffer(raw, np.uint8), prefix, place, place + count + kind.width - 1, kind, spans)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(piece)), pa.array((start[piece] + place - first[piece]).astype(np.int32)),
                 pa.array(count.astype(np.int32)), pa.array(shared.view(np.int64)), pa.array(content.view(np.int64))],
                ["doc_id", "start", "windows", "anchor", "content"])

    return pieces.mapInArrow(run, "doc_id long, start int, windows int, anchor long, content long")


def part_tokens(pieces: DataFrame, wanted: DataFrame, kind: Windows) -> DataFrame:
    """``wanted`` parts of ``pieces`` with their tokens, in the form of ``pieces``."""
    whole = pieces.select("doc_id", F.col("start").alias("from"), (F.col("start") + F.col("windows")).alias("to"), "tokens")
    bytes_each = 8 if kind.words else 1
    cut = F.substring("tokens", (F.col("start") - F.col("from")) * bytes_each + 1, (F.col("windows") + kind.width - 1) * bytes_each)
    return (wanted.join(whole, "doc_id").where((F.col("start") >= F.col("from")) & (F.col("start") < F.col("to")))
            .select("anchor", "doc_id", "start", "windows", cut.alias("tokens")))


Solver = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def solved(pieces: DataFrame, kind: Windows, solver: Solver) -> DataFrame:
    """doc_id, start, end of the tokens that the solver's windows cover.

    A shard holds whole anchors, their segments in document order. The solver
    gets the shard's tokens, the place of every window, and each window's
    segment, and says which windows to take."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            anchors = batch.column("anchor").to_numpy()
            breaks = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
            first = 0
            lengths = np.cumsum(batch.column("windows").to_numpy() + kind.width)
            if held and held[-1].column("anchor")[-1].as_py() != anchors[0]:
                breaks = np.concatenate([[0], breaks])
            for at in breaks.tolist():
                grown = size + int(lengths[at - 1] - (lengths[first - 1] if first else 0)) if at else size
                if grown >= SHARD_TOKENS:
                    yield from ranges([*held, batch.slice(first, at - first)])
                    held, size, first = [], 0, at
            if first < batch.num_rows:
                held.append(batch.slice(first))
                size += int(lengths[-1] - (lengths[first - 1] if first else 0))
        if held:
            yield from ranges(held)

    def ranges(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(held)
        windows = rows.column("windows").to_numpy().astype(np.int64)
        values = np.frombuffer(b"".join(rows.column("tokens").to_pylist()), np.uint64 if kind.words else np.uint8)
        size = windows + kind.width - 1
        place = ragged(np.cumsum(size) - size, windows)
        piece = np.repeat(np.arange(len(windows)), windows)
        taken = solver(values, place, piece)
        first = taken.copy()
        first[1:] &= ~(taken[:-1] & (piece[1:] == piece[:-1]))
        last = taken.copy()
        last[:-1] &= ~(taken[1:] & (piece[1:] == piece[:-1]))
        first, last = np.flatnonzero(first), np.flatnonzero(last)
        begin = np.cumsum(windows) - windows
        start = rows.column("start").to_numpy()[piece[first]]
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id").combine_chunks().take(pa.array(piece[first])),
             pa.array((start + first - begin[piece[first]]).astype(np.int32)),
             pa.array((start + last - begin[piece[last]] + kind.width).astype(np.int32))], ["doc_id", "start", "end"])

    count = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (pieces.repartition(count, "anchor").sortWithinPartitions("anchor", "doc_id", "start")
            .mapInArrow(run, "doc_id long, start int, end int"))


def settled(found: DataFrame, kind: Windows, keep_first: bool) -> tuple[DataFrame, DataFrame]:
    """What equal segments decide: doc_id, start, end of those that are repeats
    as a whole; and anchor, doc_id, start, windows of one segment of each
    content, where an anchor has several."""
    found = stored(found, "segments")
    anchors = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("content").alias("low"), F.max("content").alias("high"))
    # Stored, so that Spark may divide the join's rows of a very common anchor among tasks.
    anchors = stored(anchors.where("n > 1").select("anchor", (F.col("low") != F.col("high")).alias("mixed")), "segments")
    shared = stored(found.join(anchors, "anchor"), "segments")
    contents = stored(shared.groupBy("anchor", "content", "windows", "mixed").agg(
        F.min(F.struct("doc_id", "start")).alias("first"), F.count(F.lit(1)).alias("copies")), "segments")
    equal = shared.join(contents.where("copies > 1").select("anchor", "content", "first"), ["anchor", "content"])
    if keep_first:
        equal = equal.where(F.struct("doc_id", "start") != F.col("first"))
    equal = equal.select("doc_id", "start", (F.col("start") + F.col("windows") + kind.width - 1).alias("end"))
    return equal, contents.where("mixed").select("anchor", "first.doc_id", "first.start", "windows")


def repeated_ranges(docs: DataFrame, kind: Windows, solver: Solver, keep_first: bool) -> DataFrame:
    """doc_id, start, end (in tokens) of everything covered by a window that
    occurs elsewhere too, or with ``keep_first`` also occurs earlier: in a
    smaller doc_id, or before in the same text."""
    equal, wanted = settled(segments(docs, kind), kind, keep_first)
    pieces, ready = segment_tokens(docs, wanted, kind), []
    for step in (isqrt(kind.width), 1):  # of parts with one window, those that share an anchor are equal
        size = F.sum(F.col("windows") + kind.width)
        large = stored(wanted.groupBy("anchor").agg(size.alias("size")).where(F.col("size") > SHARD_TOKENS).select("anchor"), "segments")
        if large.isEmpty():
            break
        pieces = stored(pieces, "segments")
        ready.append(pieces.join(large, "anchor", "left_anti"))
        crowded = pieces.join(large, "anchor", "left_semi")
        more, wanted = settled(split_pieces(crowded, kind, step), kind, keep_first)
        equal, pieces = equal.union(more), part_tokens(crowded, wanted, kind)
    for other in ready:
        pieces = pieces.union(other)
    return equal.union(solved(pieces, kind, solver))


def without_ranges(docs: DataFrame, ranges: DataFrame, words: bool, carry: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, n_tokens, n_removed, n_spans (maximal removed runs), kept
    (binary UTF-8: what is left; words are joined by one space) and, if asked
    for, the struct ``carried`` of other columns."""
    by_doc = ranges.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        space = space_table()
        for rows, data, bounds in text_slices(batches, "text"):
            starts, ends, at = word_bounds(data, bounds, space) if words else (None, None, bounds)
            lists = rows.column("ranges")
            owner = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy())
            flat = lists.flatten()
            change = np.zeros(int(at[-1]) + 1, np.int32)
            np.add.at(change, at[owner] + flat.field(0).to_numpy(), 1)
            np.add.at(change, at[owner] + flat.field(1).to_numpy(), -1)
            gone = np.cumsum(change[:-1]) > 0
            edge = gone.copy()
            edge[1:] &= ~gone[:-1]
            inner = at[:-1][at[:-1] < len(gone)]
            edge[inner] = gone[inner]
            removed, runs = (np.concatenate([[0], np.cumsum(x)]) for x in (gone, edge))
            if words:
                left = np.flatnonzero(~gone)
                size = ends[left] - starts[left] + 1
                out = np.full(int(size.sum()), 32, np.uint8)
                places = np.cumsum(size) - size
                out[ragged(places, size - 1)] = data[ragged(starts[left], size - 1)]
                cut = np.append(places, len(out))[np.searchsorted(left, at)]
                tails = 1
            else:
                out, cut, tails = data[~gone], at - removed[at], 0
            raw = out.tobytes()
            kept = [raw[a:max(b - tails, a)] for a, b in zip(cut[:-1].tolist(), cut[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(np.diff(at)), pa.array(np.diff(removed[at])),
                                              pa.array(np.diff(runs[at])), pa.array(kept, pa.binary()), *rows.select(extra).columns],
                                             ["doc_id", "n_tokens", "n_removed", "n_spans", "kept", *extra])

    extra = ["carried"] if carry else []
    rows = docs.select("doc_id", "text", *([F.struct(*carry).alias("carried")] if carry else [])).join(by_doc, "doc_id", "left")
    schema = "doc_id long, n_tokens long, n_removed long, n_spans long, kept binary"
    return rows.mapInArrow(run, f"{schema}, carried {rows.schema['carried'].dataType.simpleString()}" if carry else schema)
