"""Licence notices: phrases against brute force, rules on made-up notices."""

import re

import pytest

from adpulse.llm import licenses
from adpulse.llm.license_rules import build_rules

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def brute_force(text):
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for phrase, label in licenses.PHRASES.items() for p in [phrase.split()]
              for i in range(len(words)) if words[i:i + len(p)] == p]
    at = [i for i, _ in places]
    return len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in places}))


@pytest.mark.parametrize("text,labels", [
    ("Licensed under the Apache License, Version 2.0 (the License)", "apache,apache-2.0"),
    ("SPDX-License-Identifier: MIT", "mit"),
    ("see https://opensource.org/licenses/BSD-3-Clause", "bsd-3-clause"),
    ("GNU General Public License v3, GNU Affero General Public License", "agpl,gpl,gpl-3.0"),
    ("photo CC BY-SA 4.0, text CC-BY", "cc-by,cc-by-sa"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy to sublicense", "mit"),
    ("The committee may submit a licence.", ""),
])
def test_rules(text, labels):
    _, phrases, notices = licenses.Scanner(build_rules()).scan(text.encode())
    assert ",".join(sorted({x["label"] for x in phrases + notices})) == labels


def test_notice_hides_what_it_holds():
    _, _, notices = licenses.Scanner(build_rules()).scan(b"x licensed under the MIT License. MIT license")
    assert [(n["form"], n["first_word"], n["last_word"]) for n in notices] == [("notice", 1, 5), ("name", 6, 7)]


def test_summary_equals_brute_force(spark):
    texts = [None, "", "cc by cc by CC-BY cc", "the MIT\tLicense\x7fgnu General public license apache license", "mit licenseé", "émit license",
             "cc by cc by", "no licence " * 3000 + "apache license", "cc by " * 20_000]
    docs = spark.createDataFrame([(i, t, "x", 1.0) for i, t in enumerate(texts + texts[2:3])], "doc_id long, text string, labels string, score double")
    rows = licenses.summary(licenses.scan(docs)).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        assert tuple(r)[1:6] == brute_force(texts[r.doc_id % len(texts) if r.doc_id < len(texts) else 2])
        assert 0 <= r.score <= 1 and (r.score > 0) == bool(r.labels) and set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""}
    assert licenses.scan(docs.limit(0)).isEmpty()
    assert len(build_rules()) > 300
