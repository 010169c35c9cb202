"""Toxicity scores that see through disguised spelling.

Words are first restored: a noisy channel turns letters into look-alike digits
and signs, repeats them, or spreads a word over single letters, and a Viterbi
search over each word's character lattice finds the likeliest original under a
character trigram model of the whole corpus. The restored words are then scored
by character n-grams that labelled toxic documents hold and clean ones do not.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.rolling import Spans, byte_values, ragged, space_table, text_slices, word_bounds
from adpulse.sources.scratch import stored

# Letters that a digit or sign is written for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e"}
DISGUISE = -1.0  # log probability of a look-alike or of a letter repeated
CLASSES = 64  # 0 no letter, 1-26 a-z, 27-59 sharp s to y with diaeresis, 60 other letters
GRAMS = (4, 5, 6)
STEMS = range(5, 14)  # lengths of word beginnings that count if the word goes on
BUCKETS = 1 << 20
MIN_TOXIC = 3
FEATURES = ("first", "second", "third", "log_words")


def letter_class(c: str) -> int:
    n = ord(c)
    return n - 96 if 97 <= n <= 122 else n - 196 if 223 <= n <= 255 else 60 if n > 255 and c.isalpha() else 0


def trigram_counts(docs: DataFrame) -> DataFrame:
    """trigram, n: how often each letter follows two others, over all texts."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.array([letter_class(chr(i)) for i in range(256)], np.int64)
        counts = np.zeros(CLASSES ** 3, np.int64)
        for _, data, _ in text_slices(batches, "text"):
            points = np.frombuffer(data.tobytes().decode().lower().encode("utf-32-le"), np.uint32)
            c = np.concatenate([[0, 0], np.where(points < 256, table[np.minimum(points, 255)], 60)])
            two = np.where(c[1:-1] == 0, 0, c[:-2])
            counts += np.bincount((two * CLASSES + c[1:-1]) * CLASSES + c[2:], minlength=CLASSES ** 3)
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], ["trigram", "n"])

    return docs.select("text").mapInArrow(run, "trigram long, n long").groupBy("trigram").agg(F.sum("n").alias("n"))


def character_model(docs: DataFrame) -> np.ndarray:
    """Log probabilities of a letter class after two others, smoothed with the
    shorter contexts. The driver receives CLASSES ** 3 counts at most."""
    n = np.zeros(CLASSES ** 3)
    for row in trigram_counts(docs).toLocalIterator():
        n[row.trigram] = row.n
    n = n.reshape(CLASSES, CLASSES, CLASSES)
    p = (n.sum((0, 1)) + 1) / (n.sum() + CLASSES)
    for counts in (n.sum(0), n):
        p = (counts + 5 * p) / (counts.sum(-1, keepdims=True) + 5)
    return np.log(p).astype(np.float32)


class Restorer:
    """Finds the likeliest original of a disguised word."""

    def __init__(self, model: np.ndarray):
        self.model = model

    def restore(self, word: str) -> str:
        """The word in lower case without signs; words of letters alone stay
        as they are unless a letter comes three times in a row."""
        word = word.lower()
        if not (word.isalpha() and all(a != b or b != c for a, b, c in zip(word, word[1:], word[2:], strict=False))):
            core = word.strip(".,;:!?\"'()[]{}<>*#%&-_=~`/\\")
            if core.isalpha() and all(a != b or b != c for a, b, c in zip(core, core[1:], core[2:], strict=False)):
                return core
            return self.decode(core) if any(map(str.isalpha, core)) else ""
        return word

    def decode(self, word: str) -> str:
        """Viterbi over the lattice: a path's state is its last two letters."""
        paths = {(0, 0): (0.0, "")}
        for sign, run in groupby(word):
            repeated = len(list(run))
            if sign.isalpha():
                options = [(sign, 0.0 if repeated == 1 else DISGUISE), *([(sign * 2, 0.0)] if repeated > 1 else [])]
            else:
                options = [(c * k, k * DISGUISE) for c in LOOKALIKES.get(sign, "") for k in range(1, min(repeated, 2) + 1)] or [("", 0.0)]
            longer: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (score, text) in paths.items():
                for letters, cost in options:
                    x, y, s = a, b, score + cost
                    for c in letters:
                        z = letter_class(c)
                        s, x, y = s + float(self.model[x, y, z]), y, z
                    if (x, y) not in longer or s > longer[x, y][0]:
                        longer[x, y] = (s, text + letters)
            paths = longer
        return max((s + float(self.model[a, b, 0]), t) for (a, b), (s, t) in paths.items())[1]


class WordGrams:
    """Character n-grams of the distinct restored words of a slice."""

    def __init__(self, model: np.ndarray):
        self.restorer, self.spans, self.values, self.space = Restorer(model), Spans(), byte_values(), space_table()

    def words(self, data: np.ndarray, bounds: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
        """The distinct raw words, their hashes, and for each occurrence its
        text and distinct word. Three or more single letters in a row also
        count as one word, written together."""
        starts, ends, words_of = word_bounds(data, bounds, self.space)
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(words_of))
        hashes = self.spans.of(self.spans.prefix(self.values[data]), starts, ends)
        distinct, at, word = np.unique(hashes, return_index=True, return_inverse=True)
        raw = data.tobytes()
        names = [raw[starts[i]:ends[i]].decode() for i in at]
        single = np.concatenate([[False], ends - starts == 1, [False]])
        first = np.flatnonzero(single[1:] & ~single[:-1])
        last = np.flatnonzero(single[:-1] & ~single[1:])
        spread: dict[str, int] = {}
        more_text, more_word = [], []
        for a, b in zip(first[last - first > 2], last[last - first > 2], strict=True):
            for t, run in groupby(range(a, b), key=lambda i: text[i]):
                letters = "".join(chr(raw[starts[i]]) for i in run)
                if len(letters) > 2:
                    more_text.append(t)
                    more_word.append(len(names) + spread.setdefault(letters, len(spread)))
        extra = np.array([hash(w) & (1 << 63) - 1 for w in spread], np.uint64)
        return ([*names, *spread], np.concatenate([distinct, extra]), np.concatenate([text, np.array(more_text, np.int64)]),
                np.concatenate([word, np.array(more_word, np.int64)]))

    def grams(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Buckets of each word's n-grams and stems, end to end, and their
        bounds. A word is marked at both ends; one too short for an n-gram has
        none. A stem is the beginning of a longer word, kept apart from the
        same letters elsewhere: compounds of an insult share only that."""
        marked = [f"^{self.restorer.restore(w)}$".encode() for w in words]
        size = np.fromiter(map(len, marked), np.int64, len(marked))
        ends = np.cumsum(size)
        prefix = self.spans.prefix(self.values[np.frombuffer(b"".join(marked), np.uint8)])
        parts, owners = [], []
        for n in GRAMS:
            count = np.maximum(size - n + 1, 0)
            at = ragged(ends - size, count)
            parts.append((self.spans.of(prefix, at, at + n) % np.uint64(BUCKETS)).astype(np.int64))
            owners.append(np.repeat(np.arange(len(words)), count))
        for n in STEMS:
            longer = np.flatnonzero(size > n + 1)
            at = (ends - size)[longer]
            parts.append(((self.spans.of(prefix, at, at + n) + np.uint64(1)) % np.uint64(BUCKETS)).astype(np.int64))
            owners.append(longer)
        owner = np.concatenate(owners)
        order = np.argsort(owner, kind="stable")
        return np.concatenate(parts)[order], np.searchsorted(owner[order], np.arange(len(words) + 1))


def gram_label_counts(labelled: DataFrame, model: np.ndarray) -> DataFrame:
    """bucket, toxic, clean: how many documents of each label hold an n-gram of
    the bucket."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maker, counts = WordGrams(model), np.zeros((2, BUCKETS), np.int64)
        for rows, data, bounds in text_slices(batches, "text"):
            names, _, text, word = maker.words(data, bounds)
            buckets, at = maker.grams(names)
            pairs = np.unique(text * len(names) + word) if len(names) else np.empty(0, np.int64)
            text, word = pairs // max(len(names), 1), pairs % max(len(names), 1)
            size = np.diff(at)[word]
            held = np.unique(np.repeat(text, size) * BUCKETS + buckets[ragged(at[word], size)])
            toxic = rows.column("toxic").to_numpy(zero_copy_only=False) == 1
            for label in (0, 1):
                counts[label] += np.bincount(held[toxic[held // BUCKETS] == label] % BUCKETS, minlength=BUCKETS)
        at = np.flatnonzero(counts.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[1, at]), pa.array(counts[0, at])], ["bucket", "toxic", "clean"])

    return (labelled.select("text", "toxic").mapInArrow(run, "bucket long, toxic long, clean long")
            .groupBy("bucket").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def evidence(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """Log odds of toxic against clean documents, less one standard error."""
    odds = np.log((toxic + 0.5) / (n_toxic + 1)) - np.log((clean + 0.5) / (n_clean + 1))
    return np.where(toxic < MIN_TOXIC, 0, np.maximum(odds - np.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5)), 0))


def strongest(docs: DataFrame, model: np.ndarray, weights: np.ndarray, keep: str) -> DataFrame:
    """The column ``keep``, and FEATURES of each text: the evidence of its
    strongest words, and the logarithm of its number of words, since a long text
    meets weak evidence by chance."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maker = WordGrams(model)
        known, known_values = np.empty(0, np.uint64), np.empty(0)
        for rows, data, bounds in text_slices(batches, "text"):
            names, hashes, text, word = maker.words(data, bounds)
            at = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
            old = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
            n_words = np.bincount(text, minlength=rows.num_rows)
            value = np.zeros(len(hashes))
            value[old] = known_values[at[old]]
            if len(new := np.flatnonzero(~old)):
                buckets, ends = maker.grams([names[i] for i in new])
                best = np.maximum.reduceat(np.append(weights[buckets], 0.0), ends[:-1])
                value[new] = np.where(np.diff(ends) > 0, best, 0)
                if len(known) > 2_000_000:  # keeps the table bounded
                    known, known_values = np.empty(0, np.uint64), np.empty(0)
                known = np.concatenate([known, hashes[new]])
                order = np.argsort(known)
                known, known_values = known[order], np.concatenate([known_values, value[new]])[order]
            strong = np.flatnonzero(value[word] > 0)
            text, found = text[strong], value[word[strong]]
            order = np.lexsort((-found, text))
            text, found = text[order], found[order]
            rank = np.arange(len(text)) - np.searchsorted(text, text)
            top = np.zeros((len(FEATURES), rows.num_rows))
            for k in range(len(FEATURES) - 1):
                top[k, text[rank == k]] = found[rank == k]
            top[-1] = np.log1p(n_words)
            yield pa.RecordBatch.from_arrays([rows.column(keep), *map(pa.array, top)], [keep, *FEATURES])

    features = "".join(f", {name} double" for name in FEATURES)
    return docs.select(keep, "text").mapInArrow(run, f"{keep} {docs.schema[keep].dataType.simpleString()}{features}")


def logistic_fit(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Coefficients of a ridge logistic regression, by Newton's method."""
    beta = np.zeros(x.shape[1])
    ridge = np.diag([1e-3] + [0.1] * (x.shape[1] - 1))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (weight * (y - p)) - ridge @ beta
        beta = beta + np.linalg.solve(x.T @ (x * (weight * p * (1 - p))[:, None]) + ridge, gradient)
    return beta


def score(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> DataFrame:
    """doc_id and score (0 to 1, higher: likelier toxic) for every row.

    ``labels`` (doc_id, toxic 0/1) holds the rows to learn from; of these at
    most ``max_labelled``, picked by a hash of doc_id, are used, which bounds
    what is broadcast. The character model counts all of ``docs``. Null and
    empty texts are scored as texts without evidence. Labels that are null or
    name no document are ignored; without any toxic or any clean one every
    score is 0. Other columns are not read.
    """
    model = character_model(docs)
    sample = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_labelled))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    labelled = stored(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic")
                      .repartition(min(parts, 16)), "toxicity-sample")
    n = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    n_toxic, n_clean = n.get(1, 0), n.get(0, 0)
    if not n_toxic or not n_clean:
        return docs.select("doc_id", F.lit(0.0).alias("score"))
    counts = gram_label_counts(labelled, model).where(F.col("toxic") >= MIN_TOXIC).toPandas()

    def weights(toxic_less: int, clean_less: int) -> np.ndarray:
        out = np.zeros(BUCKETS)
        out[counts["bucket"]] = evidence(counts["toxic"].to_numpy() - toxic_less, np.maximum(counts["clean"].to_numpy() - clean_less, 0),
                                         n_toxic - toxic_less, n_clean - clean_less)
        return out

    # Each labelled text is judged by the counts of the others alone.
    apart = [strongest(labelled.where(F.col("toxic") == label), model, weights(label, 1 - label), "toxic") for label in (0, 1)]
    bins = (apart[0].union(apart[1]).groupBy("toxic", *(F.round(name, 1).alias(name) for name in FEATURES)).count().toPandas())
    beta = logistic_fit(np.column_stack([np.ones(len(bins)), bins[list(FEATURES)]]), bins["toxic"].to_numpy(float),
                        bins["count"].to_numpy(float))
    logit = F.lit(float(beta[0]))
    for name, weight in zip(FEATURES, beta[1:], strict=True):
        logit += float(weight) * F.col(name)
    return strongest(docs, model, weights(0, 0), "doc_id").select("doc_id", (1 / (1 + F.exp(-logit))).alias("score"))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of the documents that labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))
