"""Near-duplicate documents by MinHash over word shingles.

One permutation hashing gives each document one minimum per bin in a single
pass; empty bins borrow from full ones (optimal densification). Bands of the
signature are buckets, and in a bucket every document is first compared with two
centres, which settles groups of edited copies. Documents that this leaves apart
are compared if they share one of their rarest shingles, as any two that are
alike enough do. Links are confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from adpulse.operators.components import connected_components
from adpulse.llm.rolling import Spans, byte_values, mix, ragged, space_table, text_slices, word_bounds
from adpulse.sources.scratch import stored

SHINGLE_WORDS = 5
BINS = 128
BAND_BINS = 4


class Shingler:
    """Distinct shingle hashes of each text of a slice."""

    def __init__(self):
        self.spans, self.space, self.values = Spans(), space_table(), byte_values()
        upper = np.arange(65, 91)
        self.values[upper] = self.values[upper + 32]  # A-Z count as a-z

    def sets(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sorted distinct hashes of each text, end to end, and their
        bounds. A text with fewer words than a shingle has one, of them all."""
        starts, ends, words_of = word_bounds(data, bounds, self.space)
        words = self.spans.of_words(self.values[data], starts, ends)
        n = np.diff(words_of)
        count = np.where(n > 0, np.maximum(n - SHINGLE_WORDS + 1, 1), 0)
        first = ragged(words_of[:-1], count)
        text = np.repeat(np.arange(len(n)), count)
        hashes = self.spans.of(self.spans.prefix(words), first, np.minimum(first + SHINGLE_WORDS, words_of[1:][text]))
        order = np.lexsort((hashes, text))
        text, hashes = text[order], hashes[order]
        new = np.ones(len(text), bool)
        new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
        return hashes[new], np.searchsorted(text[new], np.arange(len(n) + 1))


def band_keys(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The bucket of each band for every text that has shingles; others get
    zeros. The top bits of a hash are its bin, so a bin's minimum is its first
    hash in sorted order."""
    count = len(bounds) - 1
    text = np.repeat(np.arange(count), np.diff(bounds))
    slot = text * BINS + (hashes >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    first = np.ones(len(slot), bool)
    first[1:] = slot[1:] != slot[:-1]
    least = np.zeros(count * BINS, np.uint64)
    full = np.zeros(count * BINS, bool)
    least[slot[first]], full[slot[first]] = hashes[first], True
    left = np.flatnonzero(~full & np.repeat(np.diff(bounds) > 0, BINS))
    attempt = 0
    while len(left):
        attempt += 1
        bins = (left % BINS).astype(np.uint64)
        donor = left - left % BINS + (mix(bins * np.uint64(1 << 32) + np.uint64(attempt)) % np.uint64(BINS)).astype(np.int64)
        found = full[donor]
        least[left[found]] = least[donor[found]]
        left = left[~found]
    bands = least.reshape(count, BINS // BAND_BINS, BAND_BINS)
    key = np.arange(1, BINS // BAND_BINS + 1, dtype=np.uint64)[None, :]
    for k in range(BAND_BINS):
        key = mix(key + bands[:, :, k])
    return key.astype(np.int64)


def sketches(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_id (digest of the set; null if empty), bands."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for rows, data, bounds in text_slices(batches, "text"):
            hashes, at = shingler.sets(data, bounds)
            keys = band_keys(hashes, at)
            raw = hashes.tobytes()
            ids = [blake2b(raw[8 * a:8 * b], digest_size=16).digest() if b > a else None for a, b in zip(at[:-1], at[1:], strict=True)]
            lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32), keys.ravel())
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(np.diff(at)), pa.array(ids, pa.binary()), lists],
                                             ["doc_id", "n_shingles", "set_id", "bands"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, set_id binary, bands array<long>")


def shingle_sets(docs: DataFrame, *carried: str) -> DataFrame:
    """doc_id, the ``carried`` columns and shingles (array of distinct hashes)."""
    kept = docs.select("doc_id", *carried)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for rows, data, bounds in text_slices(batches, "text"):
            hashes, at = shingler.sets(data, bounds)
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in names), pa.ListArray.from_arrays(at.astype(np.int32), hashes.astype(np.int64))],
                                             [*names, "shingles"])

    names = kept.columns
    return docs.select(*names, "text").mapInArrow(run, kept.schema.add("shingles", ArrayType(LongType())))


def buckets(classes: DataFrame) -> DataFrame:
    """band, doc_id, n_shingles, and the two centres of the bucket as top and
    least: the document that shares most buckets with most others, which in a
    group of edited copies is the least edited, and the one with the smallest id."""
    members = classes.select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = stored(members.join(shared, "band"), "near-buckets")
    weight = members.groupBy("doc_id").agg(F.sum("size").alias("weight"))
    as_centre = F.struct("doc_id", "n_shingles")
    centres = members.join(weight, "doc_id").groupBy("band").agg(
        F.max_by(as_centre, F.struct("weight", -F.col("doc_id"))).alias("top"), F.min(as_centre).alias("least"))
    return members.join(stored(centres, "near-buckets"), "band").select("band", "doc_id", "n_shingles", "top", "least")


def candidate_pairs(members: DataFrame, percent: int) -> DataFrame:
    """centre, doc_id: every document with the two centres of each of its
    buckets. Pairs whose set sizes alone rule out ``percent`` % are left out."""
    pairs = members.select("doc_id", "n_shingles", F.explode(F.array_distinct(F.array("top", "least"))).alias("centre"))
    sizes = F.col("n_shingles"), F.col("centre.n_shingles")
    return (pairs.where(F.col("centre.doc_id") != F.col("doc_id"))
            .where(100 * F.least(*sizes) >= percent * F.greatest(*sizes))
            .select(F.col("centre.doc_id").alias("centre"), "doc_id").distinct())


def compared(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """a (centre), b, and how many shingles the full sets have in common and in
    all. Only the sets of documents in pairs are made, and each travels once to
    each of its centres. The hints let both joins use one shuffle of the texts,
    without sorting them."""
    texts = docs.select("doc_id", "text")
    members = shingle_sets(texts.join(pairs.groupBy("doc_id").agg(F.collect_list("centre").alias("centres")).hint("shuffle_hash"), "doc_id"), "centres")
    centres = shingle_sets(texts.join(pairs.select(F.col("centre").alias("doc_id")).distinct().hint("shuffle_hash"), "doc_id"))
    members = members.select(F.explode("centres").alias("a"), F.col("doc_id").alias("b"), F.col("shingles").alias("y"))
    common = F.size(F.array_intersect("x", "y"))
    return (members.join(centres.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a")
            .select("a", "b", common.alias("common"), (F.size("x") + F.size("y")).alias("both"))
            .select("a", "b", "common", (F.col("both") - F.col("common")).alias("total")))


def rare_shingles(docs: DataFrame, percent: int) -> DataFrame:
    """shingle, doc_id, n, place, early: the rarest shingles of each document,
    as many as it takes for any two that are ``percent`` % alike to share one.

    Sets that overlap enough must meet early in any common order of their
    elements: the larger one within all but ``percent`` % of its places, the
    smaller one sooner (``early``). The order is by how many documents hold a
    shingle, so edited places come first, and what a whole family shares last.
    A shingle of one document takes a place, but can meet nothing."""
    sets = stored(shingle_sets(docs), "near-shingles")
    each = sets.select("doc_id", F.size("shingles").cast("long").alias("n"), F.explode("shingles").alias("shingle"))
    held = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("held")).where("held > 1")
    ordered = each.join(held, "shingle").groupBy("doc_id", "n").agg(F.array_sort(F.collect_list(F.struct("held", "shingle"))).alias("shared"))
    places = ordered.select("doc_id", "n", (F.col("n") - F.size("shared") + 1).alias("first"), F.posexplode("shared").alias("at", "x"))
    return (places.select("x.shingle", "doc_id", "n", (F.col("first") + F.col("at")).alias("place"))
            .where(f"place <= n - ({percent} * n + 99) div 100 + 1")
            .withColumn("early", F.expr(f"place <= n - ({2 * percent} * n + {99 + percent}) div {100 + percent} + 1")))


def linked_groups(docs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """node and component of all documents linked with another of their buckets.

    The centres settle most buckets. In the others, documents are compared if
    they share one of their rarest shingles, first with one document for each
    such shingle, then whatever is still in different groups. Documents that are
    alike but not enough seldom share one, so a family of them costs no pairs."""
    members = stored(buckets(classes), "near-buckets")
    alike = F.expr(f"100 * common >= {percent} * total")

    def linked(pairs: DataFrame) -> DataFrame:
        return stored(compared(docs, stored(pairs.distinct(), "near-pairs")).where(alike).select("a", "b"), "near-links")

    def grouped(rows: DataFrame, key: str, group: str) -> DataFrame:
        """Adds the group of the document in ``key``, so far."""
        return rows.join(groups.toDF(key, group), key, "left").withColumn(group, F.coalesce(group, key))

    links = linked(candidate_pairs(members, percent))
    groups = stored(connected_components(links), "near-groups")
    rows = grouped(grouped(members.select("band", "doc_id", F.col("top.doc_id").alias("top_id")), "doc_id", "group"), "top_id", "top_group")
    rows = stored(rows, "near-buckets")
    left = rows.join(rows.where("group != top_group").select("band").distinct(), "band").select("doc_id").distinct()
    rare = stored(rare_shingles(docs.join(left, "doc_id", "left_semi"), percent), "near-rare")

    known = grouped(rare, "doc_id", "group")
    one = known.groupBy("shingle").agg(F.min(F.struct("doc_id", "n", "group")).alias("one"), F.max("group").alias("most"), F.min("group").alias("least"))
    sizes = f"100 * least(n, one.n) >= {percent} * greatest(n, one.n)"
    found = known.join(one.where("least != most"), "shingle").where(f"group != one.group AND {sizes}")
    links = links.union(linked(found.select(F.col("one.doc_id").alias("centre"), "doc_id")))
    groups = stored(connected_components(links), "near-groups")

    known = stored(grouped(rare, "doc_id", "group"), "near-rare")
    x, y = known.where("early").alias("x"), known.alias("y")
    apart = F.expr(f"""x.group != y.group AND (x.n < y.n OR x.n = y.n AND x.doc_id < y.doc_id) AND 100 * x.n >= {percent} * y.n
        AND least(x.n - x.place, y.n - y.place) + 1 >= ({percent} * (x.n + y.n) + {99 + percent}) div {100 + percent}""")
    pairs = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & apart)
    links = links.union(linked(pairs.select(F.col("x.doc_id").alias("centre"), F.col("y.doc_id").alias("doc_id"))))
    return stored(connected_components(links), "near-groups")


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id (smallest
    doc_id reachable over links, itself included), kept (doc_id is it).

    Documents are linked if their sets of 5-word shingles (A-Z as a-z) share at
    least ``percent`` % of their union. A text without words, or null, has no
    shingles and links with nothing. Equal sets are compared once for all their
    documents. Rows that repeat a doc_id should have one text; an empty table
    gives no rows; other columns are not read.
    """
    found = stored(sketches(docs), "near-sketches")
    sets = stored(found.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("first_id")), "near-sets")
    classes = found.join(sets, "set_id").where("doc_id = first_id").select("doc_id", "n_shingles", "bands").dropDuplicates(["doc_id"])
    groups = linked_groups(docs, classes, percent)
    named = sets.join(groups, sets.first_id == groups.node, "left").select("set_id", F.coalesce("component", "first_id").alias("component"))
    return found.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("doc_id"), F.lit(True)).alias("kept"))
