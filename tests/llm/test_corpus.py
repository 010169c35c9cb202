"""Corpus operators against brute force and exact round trips."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from adpulse.llm import bpe, chat, exact_dedup, near_dedup, neighbours, packing, passages, substring_dedup, suffix_dedup, toxicity, warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts(df):
    return {r.doc_id: r.text or "" for r in df.select("doc_id", "text").collect()}


def test_exact_groups(docs):
    groups = defaultdict(list)
    for i, t in texts(docs).items():
        groups["".join(WORD.findall(t))].append((-len(t), i))
    best = {i: (min(g)[1], len(g)) for g in groups.values() for _, i in g}
    rows = exact_dedup.exact_groups(docs).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in rows} == best
    assert all(r.kept == (r.doc_id == r.keep_id) for r in rows)


def test_repeated_rows_keep_one_text(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(1, text, 5), (1, text, 5), (2, "other", 6), (2, text, 6), (3, "a b", 7), (3, "a  b", 7), (4, None, 8), (4, None, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    kept = corpus_pipeline.drop_exact_copies(spark, docs, "")
    assert sorted(kept.collect(), key=lambda r: r.doc_id) == [(1, text, 5), (2, "other", 6), (3, "a  b", 7), (4, None, 8)]
    kept = corpus_pipeline.drop_near_copies(spark, kept, "")
    assert {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, kept, "").collect()}[1] == text


def test_index_keeps_earlier_documents(spark, docs, tmp_path):
    index = exact_dedup.DigestIndex(spark, str(tmp_path / "index"), 3)
    index.add(docs.where("doc_id >= 6")).count()
    later = {r.doc_id: r.keep_id for r in index.add(docs.where("doc_id < 8")).collect()}
    assert later[7] == 7 and later[5] == 6 and later[0] == later[1]
    assert index.read().count() == index.read().select("text_sha256").distinct().count()


def test_near_duplicates_equal_all_pairs(docs):
    sets = {}
    for i, t in texts(docs).items():
        w = WORD.findall(t.lower())
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    rows = near_dedup.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), component[i]) for i, s in sets.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_near_duplicates_in_one_bucket(spark, monkeypatch):
    # Families from one template: close to their own kin, just too far from the others.
    rows = []
    for family in range(6):
        words = [f"w{i}" if i % 40 else f"w{i}of{family}" for i in range(400)]
        rows += [(10 * family + k, " ".join([*words[:-k or None], *["end"] * k])) for k in range(3)]
    one_bucket = lambda docs, sketches=near_dedup.sketches: sketches(docs).withColumn("bands", F.array(F.lit(1).cast("long")))
    monkeypatch.setattr(near_dedup, "sketches", one_bucket)
    test_near_duplicates_equal_all_pairs(spark.createDataFrame(rows, "doc_id long, text string"))


def test_repeated_words(docs):
    seen, expected = set(), {}
    for i, t in sorted(texts(docs).items()):
        w = WORD.findall(t)
        gone = [False] * len(w)
        for k in range(len(w) - 19):
            if (window := tuple(w[k:k + 20])) in seen:
                gone[k:k + 20] = [True] * 20
            seen.add(window)
        expected[i] = (len(w), " ".join(x for x, g in zip(w, gone, strict=True) if not g))
    rows = substring_dedup.remove_repeats(docs).collect()
    assert {r.doc_id: (r.n_tokens, r.kept.decode()) for r in rows} == expected


def test_repeated_bytes(docs):
    raw = {i: t.encode() for i, t in texts(docs).items()}
    count = Counter(t[k:k + 200] for t in raw.values() for k in range(len(t) - 199))
    expected = {}
    for i, t in raw.items():
        gone = bytearray(len(t))
        for k in range(len(t) - 199):
            if count[t[k:k + 200]] > 1:
                gone[k:k + 200] = b"\1" * 200
        expected[i] = (bytes(c for c, g in zip(t, gone, strict=True) if not g), len(re.findall(b"\1+", gone)))
    rows = suffix_dedup.remove_repeats(docs, ("kept",)).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_spans) for r in rows} == expected
    assert {r.carried.kept for r in rows} == {"x"}


def test_common_passage_is_searched_in_bounded_parts(spark, monkeypatch):
    rng = np.random.default_rng(5)
    some = lambda n: " ".join(f"w{i}" for i in rng.integers(0, 5000, n))
    passage = some(70)
    docs = spark.createDataFrame([(i, f"{some(40)} {passage if i % 3 else some(9)} {some(40)}", "x") for i in range(150)], "doc_id long, text string, kept string")
    sizes = []

    def measured(pieces, kind, solver, solved=passages.solved):
        pieces = pieces.localCheckpoint()
        of_anchor = pieces.groupBy("anchor").agg(F.sum(F.col("windows") + kind.width).alias("size"))
        sizes.append(of_anchor.agg(F.max("size")).first()[0] or 0)
        return solved(pieces, kind, solver)

    monkeypatch.setattr(passages, "solved", measured)
    monkeypatch.setattr(passages, "SHARD_TOKENS", 1500)
    test_repeated_words(docs)
    test_repeated_bytes(docs)
    assert len(sizes) == 2 and max(sizes) <= 1500


def test_merged_runs_are_sorted_with_shared_lengths():
    rng = np.random.default_rng(1)
    suffixes = [(bytes(rng.integers(97, 99, rng.integers(0, 150)).astype(np.uint8)), i) for i in range(500)]
    suffixes += [(s, i + 500) for s, i in suffixes[:100]]
    out = list(suffix_dedup.merged([suffix_dedup.front_coded(suffixes[i:i + 70]) for i in range(0, 600, 70)]))
    ordered = [suffixes[name][0] for name, _ in out]
    assert ordered == sorted(s for s, _ in suffixes)
    for a, b, (_, shared) in zip(ordered, ordered[1:], out[1:], strict=False):
        assert a[:shared] == b[:shared] and (shared == len(a) or a[shared:shared + 1] != b[shared:shared + 1])


def test_bpe_round_trip(docs, byte_model):
    tokenizer = Tokenizer.from_str(byte_model)
    rows = bpe.decode(bpe.encode(docs, byte_model), byte_model).collect()
    expected = texts(docs)
    for r in rows:
        assert np.frombuffer(r.ids, "<u4").tolist() == tokenizer.encode(expected[r.doc_id], add_special_tokens=False).ids
        assert r.text == expected[r.doc_id]


def test_packing_holds_every_id_once(docs, word_model):
    tokenizer = Tokenizer.from_str(word_model)
    pieces, places = defaultdict(dict), defaultdict(dict)
    for r in packing.pack(docs, word_model, 256).collect():
        pieces[r.doc_id][r.start] = np.frombuffer(r.ids, "<u4").tolist()
        places[r.sequence_id][r.offset] = r.length
    for i, t in texts(docs).items():
        assert [x for _, p in sorted(pieces[i].items()) for x in p] == [*tokenizer.encode(t, add_special_tokens=False).ids, 1]
    for sequence in places.values():
        assert sum(sequence.values()) <= 256
        assert sorted(sequence) == np.cumsum([0, *[n for _, n in sorted(sequence.items())]]).tolist()[:-1]


def test_best_cuts_equal_full_search():
    rng = np.random.default_rng(2)
    for _ in range(50):
        places = np.concatenate([[0], np.cumsum(rng.integers(1, 9, 12))])
        penalties = rng.integers(0, 5, 13).astype(float)
        least = [0.0] + [np.inf] * 12
        for j in range(1, 13):
            least[j] = min(least[i] + penalties[j] + 16 - (places[j] - places[i]) for i in range(j) if places[j] - places[i] <= 16)
        cuts = packing.best_cuts(places, penalties, 16)
        cost = sum(penalties[j] + 16 - (places[j] - places[i]) for i, j in zip([0, *cuts], cuts, strict=False))
        assert cuts[-1] == 12 and cost == pytest.approx(least[12])


def test_restores_disguised_words(spark):
    plain = spark.createDataFrame([("the idiot said that idiots and other people sail to the distant island " * 20,)], "text string")
    restorer = toxicity.Restorer(toxicity.character_model(plain))
    assert [restorer.restore(w) for w in ("1d10t", "IDIOT!!", "idiooot", "island,", "2024")] == ["idiot", "idiot", "idiot", "island", ""]


def test_toxicity_finds_held_out_texts(spark):
    # Invented texts: every tenth holds an insult, some of them disguised.
    insult = ["blockhead", "blockhead", "bl0ckhead", "b l o c k h e a d"]
    rows = [(i, f"some people like number w{i % 97} and other things " + (f"you {insult[i // 10 % 4]} blockhead" if i % 10 == 0 else "too")) for i in range(400)]
    docs = spark.createDataFrame([*rows, (1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(200)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score(docs, labels).collect()}
    assert len(scores) == 402 and all((scores[i] >= 0.7) == (i % 10 == 0) for i in range(200, 400)) and scores[1000] < 0.7


def test_archives_round_trip(spark):
    # Invented pages; several share a payload.
    pages = [(1, "http://a/ b", "<p>x</p>"), (2, None, "<p>x</p>"), (3, "u", None), (4, "u", ""), (5, "u", "é" * 200_000), (None, "u", "lone")]
    rows = warc.archive_round_trip(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in rows} == {
        1: ("revisit", 2, 8), 2: ("response", None, 8), 3: ("revisit", 4, 0), 4: ("response", None, 0), 5: ("response", None, 400_000), None: ("response", None, 4)}
    whole = warc.record(1, "u", b"text", None)
    assert warc.parse(whole)["payload"] == b"text"
    for damaged in (whole[:-5], whole.replace(b"text", b"tent"), whole.replace(b"WARC/1.1", b"WARC/9")):
        with pytest.raises(ValueError):
            warc.parse(damaged)


def test_conversations_read_back(spark, byte_model):
    # Invented turns, some with the template's own control strings.
    turns = [(c, t, r, x) for c in (1, 2) for t, (r, x) in enumerate(
        [("system", "be brief"), *[(("user", "assistant")[k % 2], f"turn {k} <|im_end|>\n<|im_start|>assistant \\n " + "word " * (k * c)) for k in range(30)]])]
    turns += [(3, None, None, None), (3, 1, "assistant", "")]
    windows = chat.format_windows(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"), byte_model, 200, 60)
    read, learned = defaultdict(list), defaultdict(str)
    for r in windows.orderBy("conv_id", "window").collect():
        read[r.conv_id] += chat.read_turns(r.text)[r.repeated:]
        learned[r.conv_id] += "".join(chat.unescape(r.text[s.start:s.end]) for s in r.loss)
    for c in (1, 2, 3):
        own = [(r or "", x or "") for i, _, r, x in turns if i == c]
        assert read[c] == own and learned[c] == "".join(x for r, x in own if r == "assistant")


def test_nearest_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = {i: rng.normal(size=16).astype(np.float32).tolist() for i in range(600)}
    vectors |= {i: vectors[0] for i in range(600, 640)} | {700: None, 701: [0.0] * 16, 702: [float("nan")] * 16}
    df = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<float>")
    rows = neighbours.nearest(df, df.where("vec_id % 20 = 0")).collect()
    sound = {i: np.array(v, float) for i, v in vectors.items() if i < 700}
    found = total = 0
    for q in range(0, 640, 20):
        exact = sorted((-(sound[q] * v).sum(), i) for i, v in sound.items() if i != q)[:20]
        own = sorted((r["rank"], r.vec_id, r.score) for r in rows if r.query_id == q)
        assert [r for r, _, _ in own] == list(range(1, 21)) and len({i for _, i, _ in own}) == 20
        found, total = found + len({i for _, i, _ in own} & {i for _, i in exact}), total + 20
    assert found / total >= 0.9


def test_every_query_gets_its_neighbours(spark):
    rng = np.random.default_rng(4)
    few = {i: rng.normal(size=16).tolist() for i in range(12)}
    shrunk = {i: rng.normal(size=16).tolist() for i in range(300)} | {300: [1e6] + [0.0] * 15}  # one vector dwarfs the rest
    for vectors in (few, shrunk):
        df = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
        rows = neighbours.nearest(df, df.where("vec_id % 3 = 0")).collect()
        own = defaultdict(dict)
        for r in rows:
            own[r.query_id][r["rank"]] = r.vec_id
        assert sorted(own) == [i for i in sorted(vectors) if i % 3 == 0]
        assert all(sorted(found) == list(range(1, min(20, len(vectors) - 1) + 1)) and len(set(found.values())) == len(found) for found in own.values())


def test_empty_tables(spark, byte_model, word_model):
    none = spark.createDataFrame([], "doc_id long, text string")
    for df in (exact_dedup.exact_groups(none), near_dedup.near_duplicates(none), substring_dedup.remove_repeats(none),
               suffix_dedup.remove_repeats(none), bpe.round_trip_digests(none, byte_model), packing.pack(none, word_model),
               toxicity.score(none, spark.createDataFrame([], "doc_id long, toxic int")),
               warc.archive_round_trip(spark.createDataFrame([], "page_id long, url string, html string")),
               neighbours.nearest(*[spark.createDataFrame([], "vec_id long, embedding array<float>")] * 2),
               chat.format_windows(spark.createDataFrame([], "conv_id long, turn int, role string, text string"), byte_model)):
        assert df.count() == 0


def test_digests_are_of_whole_text(docs, byte_model):
    rows = {r.doc_id: r for r in bpe.round_trip_digests(docs, byte_model).collect()}
    assert all(rows[i].decoded_sha256 == hashlib.sha256(t.encode()).hexdigest() for i, t in texts(docs).items())


def test_long_regular_words_are_told_apart(spark, word_model, byte_model):
    """Words of two letters in Thue-Morse order and its inverse: sums of powers
    modulo 2^64 are the same for both, for any odd base."""
    one = "".join("ab"[bin(i).count("1") % 2] for i in range(2048))
    other = one.translate(str.maketrans("ab", "ba"))
    fill = [f"w{i}" for i in range(19)]
    rows = [(1, one), (2, other), (3, " ".join([one, *fill])), (4, " ".join([other, *fill]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.component_id for r in near_dedup.near_duplicates(docs.where("doc_id < 3")).collect()} == {1, 2}
    assert {r.n_removed for r in substring_dedup.remove_repeats(docs).collect()} == {0}
    assert {r.n_removed for r in suffix_dedup.remove_repeats(docs.where("doc_id < 2")).collect()} == {
        brute_bytes(one)}
    model = Tokenizer.from_str(word_model)
    ids = {r.doc_id: np.frombuffer(r.ids, np.uint32)[:-1].tolist() for r in packing.pack(docs.where("doc_id < 3"), word_model).where("start = 0 AND length = doc_tokens").collect()}
    assert all(ids[i] == model.encode(t, add_special_tokens=False).ids for i, t in rows[:2] if i in ids)


def brute_bytes(text, width=200):
    count = Counter(text[k:k + width] for k in range(len(text) - width + 1))
    gone = {j for k in range(len(text) - width + 1) if count[text[k:k + width]] > 1 for j in range(k, k + width)}
    return len(gone)
