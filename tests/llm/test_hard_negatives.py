"""Mined negatives against a comparison of all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from adpulse.llm import hard_negatives


def brute_force(rows, anchors, positives=5, negatives=10):
    rows = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
            if v and label is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for i, a, label in rows:
        if i not in anchors:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v, strict=True)), j, m) for j, v, m in rows if len(v) == len(a))
        for p, j, _ in [s for s in scored if s[2] == label and s[1] != i][:positives]:
            near = [(s, n) for s, n, m in scored if m != label and 30 * -p <= 100 * -s <= 90 * -p][:negatives]
            out |= {(i, j, rank, n, -p, -s) for rank, (s, n) in enumerate(near, 1)}
    return out


@pytest.mark.parametrize("block,piece", [(1024, 16_384), (7, 50)])
def test_negatives_equal_all_pairs(spark, monkeypatch, block, piece):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block)
    monkeypatch.setattr(hard_negatives, "SLICE_ROWS", piece)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + rng.normal(size=8) * 0.7).tolist(), int(i % 4)) for i in range(300)]
    rows += [(300 + i, rows[0][1], i % 3) for i in range(30)]  # ties
    rows += [(400, None, 1), (401, [float("nan")] * 8, 1), (402, [None] * 8, 1), (403, rows[1][1], None), (404, [float("inf")] * 8, 1),
             (405, [0.0] * 8, 1), (410, [1.0, 2.0], 1), (411, [1.0, 1.0], 2), (412, [1.5, 1.0], 1), (420, [], 1)]
    vectors = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<double>, label int, vector string, block int")
    found = hard_negatives.mine(vectors, F.col("vec_id") % 5 == 0)
    assert {tuple(r) for r in found.collect()} == brute_force(rows, set(range(0, 500, 5)))
    assert found.count() > 100
    assert hard_negatives.mine(vectors.limit(0), F.col("vec_id") % 5 == 0).isEmpty()


def test_bounds_spare_scores():
    rng = np.random.default_rng(4)
    rows = np.concatenate([rng.integers(-9, 9, (500, 8)), rng.integers(900, 990, (500, 8))])
    anchors = rows[-20:]
    windows = [[hard_negatives.Best(10 ** 6, 10 ** 9, 3)] for _ in anchors]
    scored = hard_negatives.search(anchors, windows, rows, np.arange(1000), lambda at, part: np.ones(1000, bool)[part])
    assert scored < 0.6 * len(anchors) * len(rows)
    for a, (w,) in zip(anchors, windows, strict=True):
        assert w.ids.tolist() == sorted(range(1000), key=lambda i: (-int(rows[i] @ a), i))[:3]
