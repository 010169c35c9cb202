"""Hard negatives for contrastive training: vectors of another label that are
nearly as close to an anchor as its positives.

Anchors that lie near each other form a block, and a spanning tree links them by
their shortest distances. Once a row's score at one anchor is known, its score
at the next differs by at most the edge's length times the row's norm. Only rows
whose bounds meet the scores that are looked for are scored again; the others
keep their bounds for the anchors further down the tree.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.sources.scratch import stored

BLOCK_ANCHORS = 1024
SLICE_ROWS = 16_384
AT_ONCE = 2048  # rows scored together, so that their bounds stay in the cache
RANGES = 64
ANY_SCORE = (-(1 << 63), (1 << 63) - 1)
FOUND = "anchor_id long, window_id long, ids array<long>, scores array<long>"


def spanning_tree(points: np.ndarray) -> list[tuple[int, int, float]]:
    """(point, parent, distance) of a minimum spanning tree, parents first."""
    near, parent, out = np.full(len(points), np.inf), np.zeros(len(points), int), []
    at, left = 0, np.ones(len(points), bool)
    for _ in points:
        out.append((at, int(parent[at]), 0.0 if not out else float(near[at])))
        left[at] = False
        far = np.sqrt(((points - points[at]) ** 2).sum(1))
        closer = left & (far < near)
        near[closer], parent[closer] = far[closer], at
        at = int(np.argmin(np.where(left, near, np.inf)))
    return out


class Best:
    """The ``k`` best scores of one window, ties to smaller ids."""

    def __init__(self, low: int, high: int, k: int):
        self.low, self.high, self.k = low, high, k
        self.scores, self.ids = np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        inside = (scores >= self.low) & (scores <= self.high)
        scores, ids = np.concatenate([self.scores, scores[inside]]), np.concatenate([self.ids, ids[inside]])
        order = np.lexsort((ids, ~scores))[:self.k]  # ~s falls as s rises, without overflow
        self.scores, self.ids = scores[order], ids[order]
        if len(order) == self.k:
            self.low = max(self.low, int(self.scores[-1]))


def search(anchors: np.ndarray, windows: list[list[Best]], rows: np.ndarray, ids: np.ndarray, allowed) -> int:
    """Offers every row to the windows of every anchor it is ``allowed`` for (a
    mask by anchor and slice of rows). Returns how many scores were computed."""
    tree = spanning_tree(anchors.astype(np.float64))
    largest = float(np.abs(anchors).max(initial=0)) * float(np.abs(rows).max(initial=0)) * rows.shape[1]
    kind = np.float64 if largest < 2.0 ** 53 else np.int64  # floats are quicker, and exact up to there
    anchors, scored = anchors.astype(kind), 0
    for first in range(0, len(rows), AT_ONCE):
        part = slice(first, first + AT_ONCE)
        x, x_ids = rows[part].astype(kind), ids[part]
        norm = np.sqrt((x.astype(np.float64) ** 2).sum(1)) * (1 + 1e-9)
        low, high = np.empty((2, len(anchors), len(x)))
        for n, (at, parent, edge) in enumerate(tree):
            if n:
                low[at], high[at] = low[parent] - edge * norm - 1, high[parent] + edge * norm + 1
                near = np.zeros(len(x), bool)
                for w in windows[at]:
                    near |= (high[at] >= w.low) & (low[at] <= w.high)
            else:
                near = np.ones(len(x), bool)
            at_rows = np.flatnonzero(near)
            if not len(at_rows):
                continue
            scores = (x if len(at_rows) == len(x) else x[at_rows]) @ anchors[at]
            scored += len(at_rows)
            low[at, at_rows] = high[at, at_rows] = scores
            fits = allowed(at, part)[at_rows]
            for w in windows[at]:
                w.add(scores[fits].astype(np.int64), x_ids[at_rows[fits]])
    return scored


def _matrix(table: pa.Table, column: str) -> np.ndarray:
    flat = pa.concat_arrays([c.flatten() for c in table.column(column).chunks]).to_numpy(zero_copy_only=False)
    return flat.reshape(table.num_rows, -1)


def best_in_windows(anchors: DataFrame, rows: DataFrame, same_label: bool, k: int) -> DataFrame:
    """anchor_id, window_id, id, score, rank (from 1): for each anchor and window
    (array of id, low, high) the first ``k`` other rows with the anchor's label,
    or with another one, whose scores lie in the window."""
    slices = max(1, -(-rows.count() // SLICE_ROWS))
    blocks = anchors.select("dim", "block").distinct().toDF("dim", "block")
    asked = anchors.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    offered = rows.withColumn("slice", F.pmod(F.xxhash64("vec_id"), F.lit(slices)).cast("int")).join(blocks, "dim")
    key = ["dim", "block", "slice"]

    def run(a: pa.Table, r: pa.Table) -> pa.Table:
        names = FOUND.replace(",", "").split()[::2]
        schema = pa.schema(list(zip(names, (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())), strict=True)))
        if not a.num_rows or not r.num_rows:
            return schema.empty_table()
        anchor_ids, labels = (a.column(c).to_numpy() for c in ("vec_id", "label"))
        ids, row_labels = (r.column(c).to_numpy() for c in ("vec_id", "label"))
        asked = a.column("windows").to_pylist()
        windows = [[Best(w["low"], w["high"], k) for w in ws] for ws in asked]
        search(_matrix(a, "vector"), windows, _matrix(r, "vector"), ids,
               lambda at, part: ((row_labels[part] == labels[at]) == same_label) & (ids[part] != anchor_ids[at]))
        found = [(int(i), w["id"], b.ids.tolist(), b.scores.tolist())
                 for i, ws, bs in zip(anchor_ids, asked, windows, strict=True) for w, b in zip(ws, bs, strict=True) if len(b.ids)]
        return pa.Table.from_pylist([dict(zip(names, f, strict=True)) for f in found], schema)

    found = asked.groupBy(*key).cogroup(offered.groupBy(*key)).applyInArrow(run, FOUND)
    order = Window.partitionBy("anchor_id", "window_id").orderBy(F.desc("score"), "id")
    each = found.select("anchor_id", "window_id", F.inline(F.arrays_zip(F.col("ids").alias("id"), F.col("scores").alias("score"))))
    return each.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _blocks(anchors: DataFrame) -> DataFrame:
    """Adds ``block``: anchors near each other along one direction, about
    ``BLOCK_ANCHORS`` each."""
    blocks = -(-anchors.count() // BLOCK_ANCHORS)
    if blocks <= 1:
        return anchors.withColumn("block", F.lit(0))
    ranges = min(blocks, RANGES)
    along = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x)
    placed = anchors.withColumn("along", along)
    cuts = placed.approxQuantile("along", [i / ranges for i in range(1, ranges)], 0.01)
    place = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c <= F.col("along")))
    parts = -(-blocks // ranges)
    return placed.withColumn("block", (place * parts + F.pmod(F.xxhash64("vec_id"), F.lit(parts))).cast("int")).drop("along")


def _hundredth(x: Column) -> Column:
    """x / 100, rounded down; exact for whole numbers of any size."""
    return F.call_function("div", x - F.pmod(x, F.lit(100)), F.lit(100))


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
         percent: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of the same label,
    the first ``negatives`` rows of other labels that score between ``percent``
    of the positive's score.

    ``vectors`` holds vec_id, embedding and label. A component x counts as
    floor(scale * x), so scores are whole numbers, which must fit a long. Higher
    scores come first, ties go to the smaller vec_id. Columns: anchor_id,
    positive_id, rank (from 1), negative_id, positive_score, negative_score.

    Rows with a null id, label or vector, or a component that is null or not
    finite, take no part. Only vectors of equal length are compared. Rows that
    repeat a vec_id count each for itself, but none is its own positive. Other
    columns are not read; an empty table gives no rows.
    """
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = stored(vectors.withColumn("is_anchor", is_anchor).where(F.col("vec_id").isNotNull() & F.col("label").isNotNull())
                  .where(~odd & (F.size("embedding") > 0))
                  .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "is_anchor",
                          F.size("embedding").alias("dim"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")),
                  "hard-negatives")
    anchors = stored(_blocks(rows.where("is_anchor").drop("is_anchor")), "hard-negatives")
    rows = rows.drop("is_anchor")
    whole = F.array(F.struct(F.lit(0).cast("long").alias("id"), *(F.lit(v).alias(n) for n, v in zip(("low", "high"), ANY_SCORE, strict=True))))
    best = stored(best_in_windows(anchors.withColumn("windows", whole), rows, True, positives).select(
        "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "hard-negatives")
    low, high = (F.col("positive_score") * p for p in percent)
    window = F.struct(F.col("positive_id").alias("id"), (-_hundredth(-low)).alias("low"), _hundredth(high).alias("high"))
    windows = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(window).alias("windows"))
    found = best_in_windows(anchors.join(windows, "vec_id"), rows, False, negatives)
    return found.join(best.withColumnRenamed("positive_id", "window_id"), ["anchor_id", "window_id"]).select(
        "anchor_id", F.col("window_id").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
