"""The whole pipeline on a small made-up folder."""

import os
import random
import tempfile

import corpus_pipeline


def test_cut_texts_keep_their_characters(spark):
    passage = "".join(random.Random(1).choices("abcdefgh ", k=250))
    rows = [(1, f"é�{passage}�ü one"), (2, f"è{passage}û two�"), (3, "three �")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert left[3] == "three �"
    assert left[1].startswith("é�") and left[1].endswith(" one") and passage not in left[1]
    assert left[2].endswith(" two�") and "�" not in left[2][:-1]


def test_run(spark):
    rng = random.Random(2)
    words = [f"word{i}" for i in range(3000)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    passage, base = text(60), text(200)
    rows = [(i, text(120), "en", "x", 0) for i in range(40)]
    rows += [(100 + i, f"you are a worthless stupid idiot {text(20)}", "en", "x", 0) for i in range(20)]  # made up as toxic
    rows += [(200, base, "en", "x", 0), (201, base.replace(" ", "  "), "en", "x", 0), (202, base + " end", "en", "x", 0)]
    rows += [(210, f"{text(50)} {passage}", "en", "x", 0), (211, f"{passage} {text(50)}", "en", "x", 0), (212, None, "en", "x", 0), (213, "", "en", "x", 0)]
    folder = tempfile.mkdtemp(prefix="adpulse-corpus-")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame([(r[0], 1, int(100 <= r[0] < 120)) for r in rows], "doc_id long, quality int, toxic int").write.parquet(os.path.join(folder, "labels.parquet"))
    pieces = corpus_pipeline.run(spark, folder).collect()
    kept = {p.doc_id: p.doc_tokens for p in pieces}
    assert not kept.keys() & set(range(100, 120))
    assert set(range(40)) <= kept.keys() and {210, 211} <= kept.keys()
    assert len(kept.keys() & {200, 201, 202}) == 1
    assert len(kept.keys() & {212, 213}) <= 2
    for doc_id, tokens in kept.items():
        assert sum(p.length for p in pieces if p.doc_id == doc_id) == tokens
