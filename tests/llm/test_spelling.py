"""Spelling variants against a comparison of all pairs."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from adpulse.llm import spelling


def edits(word, alphabet):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in alphabet}
            | {a + c + b[1:] for a, b in cuts if b for c in alphabet}) - {word}


def brute_force(texts):
    found = Counter(w for t in texts if t for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t)))
    n = {w: k for w, k in found.items() if len(w) >= 6 and k >= 5}
    alphabet = set("".join(n))
    near = {w: edits(w, alphabet) & n.keys() for w in n}
    form = {w: min(near[w], key=lambda x: (-n[x], x), default=None) for w in n}
    form = {w: f if f and n[f] >= 5 * n[w] else None for w, f in form.items()}

    def root(w):
        return w if form[w] is None else root(form[w])

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


@pytest.mark.parametrize("cell", [4096, 20])
def test_variants_equal_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell)
    rng = random.Random(5)
    stems = ["".join(rng.choices("abcdeé", k=rng.randint(6, 9))) for _ in range(40)] + ["Aaaaaaaa", "aaaaaaaaa", "Éclairs", "éclairs", "x" * 3000]
    words = []
    for stem in stems:  # chains of misspellings, ever rarer
        for times in (150, 30, 6):
            words += [stem] * times
            at = rng.randrange(len(stem))
            stem = stem[:at] + rng.choice(["", "a", "xy"[:1]]) + stem[at + rng.randint(0, 1):]
    rng.shuffle(words)
    texts = [rng.choice([" ", "-", "1", "\n"]).join(words[i:i + 50]) for i in range(0, len(words), 50)] + [None, "", "short"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    rows = spelling.variants(spelling.runs(docs)).collect()
    assert {tuple(r) for r in rows} == brute_force(texts)
    assert len(rows) == len({r.word for r in rows}) and any(r.root not in (r.form, r.word) for r in rows)
    assert spelling.variants(spelling.runs(docs.limit(0))).isEmpty()


def test_one_edit():
    apart = lambda a, b: bool(spelling.one_edit_apart(spelling.codes([a]), spelling.codes([b]))[0])
    assert apart("abcd", "abxd") and apart("abcd", "abcdd") and apart("abcd", "xabcd")
    assert not (apart("abcd", "abcd") or apart("abcd", "abdc") or apart("abcd", "dabcc"))


def test_boxes_hold_every_point():
    points = np.random.default_rng(1).integers(0, 4, (500, 5))
    tree = spelling.KdTree(points[:50], 5, False)
    assert sorted(i for _, rows in tree.reached(points, 0) for i in rows) == list(range(500))
