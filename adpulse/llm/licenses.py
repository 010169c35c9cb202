"""Scanning texts for licence notices with ordered signature rules.

Only rules whose keywords a text holds are tried on it. Rules that find the same
place are resolved in order: what lies within the place of an earlier rule is
suppressed, so ``licensed under the Apache License, Version 2.0`` is one notice
of one licence and not three.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.license_rules import Rule, build_rules

# Lower-cases A-Z; what is no ASCII letter or digit, nor beyond ASCII, is a space.
LETTERS = bytes(b | 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

# Phrases that are always reported, whatever suppresses them.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

FOUND = "doc_id long, n_words long, phrases array<struct<label:string,word:long>>, " \
        "notices array<struct<label:string,form:string,first_word:long,last_word:long,confidence:double>>"
PHRASE_TYPE = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))
NOTICE_TYPE = pa.list_(pa.struct([("label", pa.string()), ("form", pa.string()), ("first_word", pa.int64()),
                                  ("last_word", pa.int64()), ("confidence", pa.float64())]))


class Scanner:
    def __init__(self, rules: list[Rule]):
        self.by_word = defaultdict(list)
        for order, rule in enumerate(rules):
            self.by_word[min(rule.words)].append((order, rule))
        self.phrases = [(p.encode().split()[0], f" {p} ".encode(), label) for p, label in PHRASES.items()]
        self.gate = {*self.by_word, *(first for first, _, _ in self.phrases)}

    def scan(self, text: bytes) -> tuple[int, list[dict], list[dict]]:
        """Number of words, places of phrases, and notices that stand."""
        words = text.translate(LETTERS).split()
        held = set(words)
        gates = self.gate & held
        if not gates:
            return len(words), [], []
        line = b" " + b" ".join(words) + b" "
        spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
        word_at = lambda place: int(np.searchsorted(spaces, place))
        phrases = []
        for first, phrase, label in self.phrases:
            at = line.find(phrase) if first in gates else -1
            while at >= 0:
                phrases.append({"label": label, "word": word_at(at)})
                at = line.find(phrase, at + len(phrase) - 1)
        notices = []
        starts, reach = np.empty(0, int), np.empty(0, int)  # of places taken: starts in order, and how far they reach up to there
        for _, rule in sorted(r for word in gates for r in self.by_word.get(word, ()) if r[1].words <= held):
            found = np.array([m.span() for m in rule.pattern.finditer(line)], int).reshape(-1, 2)
            if len(found) and len(starts):
                before = np.searchsorted(starts, found[:, 0], "right")
                found = found[(before == 0) | (reach[before - 1] < found[:, 1])]
            if not len(found):
                continue
            ends = np.concatenate([reach, found[:, 1]])
            starts = np.concatenate([starts, found[:, 0]])
            order = np.argsort(starts, kind="stable")
            starts, reach = starts[order], np.maximum.accumulate(ends[order])
            notices += [{"label": rule.label, "form": rule.form, "first_word": word_at(a - 1), "last_word": word_at(b) - 1,
                         "confidence": rule.confidence} for a, b in found.tolist()]
        return len(words), phrases, notices


def scan(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, phrases (label and first
    word of every place of a base phrase) and notices (label, form, first and
    last word, confidence).

    Words are runs of ASCII letters, digits and characters beyond ASCII, counted
    from 0; A-Z count as a-z. A null text has no words. Whole texts are read;
    repeated rows give repeated rows, an empty table none. Other columns are not
    read.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(build_rules())
        for batch in batches:
            for rows in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                texts = rows.column("text").cast(pa.large_binary())
                counts, phrases, notices = zip(*(scanner.scan(t.as_py() or b"") for t in texts), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(counts, pa.int64()), pa.array(phrases, PHRASE_TYPE), pa.array(notices, NOTICE_TYPE)],
                    ["doc_id", "n_words", "phrases", "notices"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, FOUND)


def joined_labels(*labels: Column) -> Column:
    """Distinct labels of the arrays, sorted, with commas between them."""
    return F.array_join(F.array_sort(F.array_distinct(F.concat(*labels))), ",")


def summary(scanned: DataFrame) -> DataFrame:
    """One line per document: how many places of base phrases there are, where
    the first and last start, the labels of the phrases and of all, and the
    confidence of the surest notice (0 without one)."""
    base, found = F.col("phrases.label"), F.col("notices.label")
    return scanned.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"), joined_labels(base).alias("base_labels"), joined_labels(base, found).alias("labels"),
        F.coalesce(F.array_max("notices.confidence"), F.lit(0.0)).alias("score"))
