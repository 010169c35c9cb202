"""Spelling variants: rare words one edit away from a much more frequent one.

One edit changes a word's letter counts by at most two in all, so the words near
another lie in a small box around its counts. A k-d tree over letter counts deals
words out to cells; a word is looked for in every cell its box touches, there in
one tree for each pair of lengths, and the order of the letters is compared last.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.sources.scratch import stored

CELL_WORDS = 4096
SAMPLE_WORDS = 100_000  # the cells' borders are fitted on so many words; all words are dealt out
LEAF_WORDS = 24
DIMENSIONS = 33  # a to z, six for all other letters, and the length
ONE_EDIT = 2
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTERS = "[a-zÀ-ÿ]+"


def codes(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a word a row."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)


def letter_counts(x: np.ndarray) -> np.ndarray:
    place = np.where((x >= 97) & (x <= 122), x - 97, 26 + x % 6).astype(np.int64)
    flat = np.bincount((place + DIMENSIONS * np.arange(len(x))[:, None]).ravel(), minlength=len(x) * DIMENSIONS)
    counts = flat.reshape(len(x), DIMENSIONS).astype(np.int32)
    counts[:, -1] = x.shape[1]
    return counts


def by_length(words: np.ndarray) -> dict[int, np.ndarray]:
    """The places of the words of each length."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    return {int(n): np.flatnonzero(lengths == n) for n in np.unique(lengths)}


class KdTree:
    """Boxes of points. ``bounded`` boxes end at their outermost points, others
    reach up to the neighbouring box, so that together they hold any point."""

    def __init__(self, points: np.ndarray, leaf: float, bounded: bool):
        self.points, self.leaf, self.bounded, self.leaves = points, leaf, bounded, []
        far = np.full(points.shape[1], 1 << 30)
        self.root = self._node(np.arange(len(points)), -far, far)

    def _node(self, rows: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple:
        own = self.points[rows]
        if self.bounded and len(rows):
            low, high = own.min(0), own.max(0)
        if len(rows) <= self.leaf or not (own != own[0]).any():
            self.leaves.append(rows)
            return low, high, len(self.leaves) - 1
        axis = int(own.var(0).argmax())
        cut = min(int(np.median(own[:, axis])), int(own[:, axis].max()) - 1)
        left, middle, above = own[:, axis] <= cut, high.copy(), low.copy()
        middle[axis], above[axis] = cut, cut + 1
        return low, high, self._node(rows[left], low, middle), self._node(rows[~left], above, high)

    def reached(self, queries: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
        """Leaves whose box is within ``radius`` of queries, with those queries."""
        waiting = [(self.root, np.arange(len(queries)))]
        while waiting:
            (low, high, *below), rows = waiting.pop()
            x = queries[rows]
            rows = rows[(np.maximum(low - x, 0) + np.maximum(x - high, 0)).sum(1) <= radius]
            if len(rows) and len(below) == 1:
                yield below[0], rows
            elif len(rows):
                waiting += [(node, rows) for node in below]


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of ``a`` and ``b`` (as long, or one letter longer) differ by
    exactly one replaced or inserted letter."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(1) == 1
    edge = np.ones((len(a), 1), bool)
    before = np.concatenate([edge, np.logical_and.accumulate(a == b[:, :-1], 1)], 1)
    after = np.concatenate([np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], 1)[:, ::-1], edge], 1)
    return (before & after).any(1)


def near_pairs(words: np.ndarray, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(query, word) places of all pairs one edit apart in which the word is as
    long as the query or one letter longer."""
    asked = by_length(queries)
    for length, at in by_length(words).items():
        points = codes(words[at].tolist())
        counts = letter_counts(points)
        tree = KdTree(counts, LEAF_WORDS, True)
        for other in (length, length - 1):
            if other not in asked:
                continue
            x = codes(queries[asked[other]].tolist())
            x_counts = letter_counts(x)
            for leaf, rows in tree.reached(x_counts, ONE_EDIT + length - other):
                inside = tree.leaves[leaf]
                for some in np.array_split(rows, -(-len(rows) * len(inside) // 100_000)):
                    apart = np.abs(x_counts[some][:, None, :-1] - counts[inside][None, :, :-1]).sum(2)
                    q, p = np.nonzero(apart <= ONE_EDIT)
                    q, p = some[q], inside[p]
                    good = one_edit_apart(x[q], points[p])
                    yield asked[other][q[good]], at[p[good]]


def runs(docs: DataFrame) -> DataFrame:
    """doc_id and run: every maximal run of Latin letters in the whole texts,
    A-Z as a-z, as often as it occurs. A null text has none."""
    lower = F.translate("text", UPPER, LOWER)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), F.lit(0))).alias("run"))


def _cells(words: DataFrame) -> KdTree:
    total = words.count()
    share = max(1, total // SAMPLE_WORDS)
    sample = np.array([r.word for r in words.where(F.pmod(F.xxhash64("word"), F.lit(share)) == 0).select("word").limit(2 * SAMPLE_WORDS).collect()], object)
    counts = [letter_counts(codes(sample[at].tolist())) for at in by_length(sample).values()]
    points = np.concatenate(counts) if counts else np.zeros((0, DIMENSIONS), np.int32)
    return KdTree(points, max(1, CELL_WORDS * len(points) / max(total, 1)), False)


def near_words(words: DataFrame) -> DataFrame:
    """word, near, near_n: every word (distinct, with its count n) with every
    other one that one inserted, deleted or replaced letter makes of it."""
    tree = _cells(words)
    tree.points = tree.leaves = None  # only the boxes travel

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = np.array(batch.column("word").to_pylist(), object)
            for at in by_length(texts).values():
                counts = letter_counts(codes(texts[at].tolist()))
                own = {int(i): leaf for leaf, rows in tree.reached(counts, 0) for i in rows}
                # An insertion changes one letter's count and the length.
                for leaf, rows in tree.reached(counts, ONE_EDIT):
                    chosen = pa.array(at[rows])
                    home = pa.array([own[int(i)] == leaf for i in rows])
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(rows), leaf)), home, *(batch.column(c).take(chosen) for c in ("word", "n"))],
                                                     ["cell", "home", "word", "n"])

    def search(cell: pa.Table) -> pa.Table:
        texts, n = np.array(cell.column("word").to_pylist(), object), cell.column("n").to_numpy()
        home = np.flatnonzero(cell.column("home").to_numpy())
        pairs = [np.stack([q, home[p]]) for q, p in near_pairs(texts[home], texts)]
        q, p = np.concatenate([np.empty((2, 0), int), *pairs], 1)
        longer = np.fromiter((len(texts[i]) > len(texts[j]) for i, j in zip(p, q, strict=True)), bool, len(p))
        a, b = np.concatenate([q, p[longer]]), np.concatenate([p, q[longer]])  # pairs of one length are found from both sides
        return pa.table({"word": pa.array(texts[a], pa.string()), "near": pa.array(texts[b], pa.string()), "near_n": pa.array(n[b], pa.int64())})

    dealt = words.select("word", "n").mapInArrow(deal, "cell long, home boolean, word string, n long")
    return dealt.groupBy("cell").applyInArrow(search, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """word and root: where following the forms of ``forms`` (word, form) ends.
    Each round doubles how far a word sees."""
    links = forms.toDF("word", "root")
    while True:
        further = links.toDF("root", "beyond")
        links = stored(links.join(further, "root", "left").select(
            "word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")), "spelling")
        if links.where("moved").isEmpty():
            return links.select("word", "root")
        links = links.select("word", "root")


def variants(words: DataFrame, letters: int = 6, least: int = 5, times: int = 5) -> DataFrame:
    """Groups the words of ``words`` (column run, a row per occurrence) of at
    least ``letters`` letters and ``least`` occurrences around their forms.

    A word's form is its most frequent near word (ties: the first in code-point
    order) if that is at least ``times`` as frequent. Columns: word, n (its
    occurrences), n_near (how many words are near), form and form_n (null without
    one), and root (the last form; the word itself without one). Null runs do not
    count; an empty table gives no rows; other columns are not read.
    """
    counted = (words.where(F.length("run") >= letters).groupBy(F.col("run").alias("word")).agg(F.count(F.lit(1)).alias("n"))
               .where(F.col("n") >= least))
    counted = stored(counted, "spelling")
    best = near_words(counted).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    found = counted.join(best, "word", "left").withColumn("form_n", -F.col("best.less"))
    has_form = F.col("form_n") >= times * F.col("n")
    found = stored(found.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                F.when(has_form, F.col("best.near")).alias("form"), F.when(has_form, F.col("form_n")).alias("form_n")), "spelling")
    roots = _roots(found.where("form IS NOT NULL").select("word", "form"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
