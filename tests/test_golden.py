"""Hand-made cases of the coded and the specified click rules.

Impression and click ids, ads and times below are invented for the test.
Times are seconds after 2024-01-01T00:00:00Z; impValidWindow is 60 s and
clickDedupWindow 30 s, so that swapping the two settings fails.
"""

import datetime as dt

import pytest

from adpulse.config import Policy
from adpulse.plans import batch
from helpers import click, imp, write_folder

POLICY = Policy(imp_valid_seconds=60, click_dedup_seconds=30)
IMPS = [("a", 0, "A"), ("b", 10, "A"), ("b", 10, "A"), ("c", 0, "B"), ("c", 40, "B"), ("c", 80, "B"),
        ("d", 0, "B"), ("e", 50, "A"), ("f", 100, "A"), ("g", 0, "B"), ("h", 0, "A")]
CLICKS = [("a", 5), ("b", 20), ("b", 20), ("c", 70), ("c", 110), ("d", 60), ("e", 49), ("e", 55), ("f", 120),
          ("g", 0), ("g", 29.999), ("g", 30), ("x", 1)]


@pytest.fixture(scope="module")
def folder(spark):
    imps = [imp(i, t, ad, n) for n, (i, t, ad) in enumerate(IMPS)]
    clicks = [click(i, t, n) for n, (i, t) in enumerate(CLICKS)]
    return write_folder(spark, {"impression_messages": imps, "click_messages": clicks})


def secs(ts):
    return round((ts - dt.datetime(2024, 1, 1)).total_seconds(), 3)


def pairs(df):
    return sorted((r["impId"], secs(r["impTimestamp"]), secs(r["timestamp"])) for r in df.collect())


def test_coded_join(spark, folder):
    got = pairs(batch.join_clicks_exact(spark, folder))
    want = [("a", 0, 5), ("b", 10, 20), ("c", 0, 70), ("c", 0, 110), ("c", 40, 70), ("c", 40, 110), ("c", 80, 70),
            ("c", 80, 110), ("d", 0, 60), ("e", 50, 49), ("e", 50, 55), ("f", 100, 120), ("g", 0, 0),
            ("g", 0, 29.999), ("g", 0, 30)]
    assert got == sorted(want)


def test_specified_valid_clicks(spark, folder):
    got = pairs(batch.valid_clicks(spark, folder, POLICY))
    assert got == sorted([("a", 0, 5), ("b", 10, 20), ("c", 80, 110), ("f", 100, 120), ("g", 0, 0), ("g", 0, 30)])


def test_valid_impressions_chain(spark, folder):
    got = sorted((r["impId"], secs(r["timestamp"])) for r in batch.valid_impressions(spark, folder, POLICY).collect())
    assert ("c", 0) in got and ("c", 80) in got and ("c", 40) not in got
    assert got.count(("b", 10)) == 1


def test_window_counts_as_coded(spark, folder):
    rows = batch.clicks_per_ad_window(spark, folder).collect()
    got = sorted((secs(r["window_start"]), r["adId"], r["count"]) for r in rows)
    assert got == [(0, "A", 4), (0, "B", 10), (120, "A", 1)]


def test_rejected_reasons(spark, folder):
    from adpulse.operators.attribution import click_outcomes
    from adpulse.operators.decode import decode_clicks, decode_impressions
    from adpulse.sources import tables
    out = click_outcomes(decode_impressions(tables.impression_messages(spark, folder)),
                         decode_clicks(tables.click_messages(spark, folder)), POLICY)
    got = {(r["impId"], secs(r["timestamp"])): r["outcome"] for r in out.collect()}
    assert got[("x", 1)] == "no_impression"
    assert got[("e", 55)] == "suppressed"
    assert got[("e", 49)] == "outside_window"
    assert got[("d", 60)] == "outside_window"
    assert got[("g", 29.999)] == "suppressed"
    assert got[("c", 110)] == "valid"
    assert got[("b", 20)] == "valid"
