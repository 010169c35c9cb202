import os

import pytest

from adpulse.llm.tokens import tokenizer_json


@pytest.fixture(scope="session")
def word_model():
    return tokenizer_json(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.fixture(scope="session")
def byte_model():
    return tokenizer_json(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="session")
def docs(spark):
    """Small invented texts: null, empty, white space, short, equal but for
    white space, a near copy, a shared passage, repetition, other scripts and a
    special token. Other columns clash with names that operators use."""
    words = [f"w{i}" for i in range(300)]
    rows = [(0, None), (1, ""), (2, " \n\t"), (3, "One two"), (4, "one  TWO"), (5, "Hello, world. It's 1 test!"),
            (6, "Hello,world. It's 1 test!"), (7, " ".join(words[:120])), (8, " ".join([*words[:60], "changed", *words[61:120]])),
            (9, " ".join(["start", *words[150:210]])), (10, " ".join([*words[150:210], "end"])), (11, "na " * 400), (12, "ab" * 300),
            (13, "Ünïcode  　 naïve 日本語 \x1c x  <|endoftext|> y"), (14, " ".join(words[:120])), (15, " ".join(words * 40))]
    return spark.createDataFrame([(i, t, "x", 7, [1]) for i, t in rows],
                                 "doc_id long, text string, kept string, score int, bands array<int>")
