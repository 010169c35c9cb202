"""Other policies, earlier moments, and audits of what was published.

Ids and times in these cases are invented for the test."""

import datetime as dt

import pytest
from helpers import T0_MS, click, imp, to_df
from pyspark.sql import functions as F

from adpulse.config import Policy
from adpulse.operators import attribution, bursts, decode, dedup, policies, reconcile
from adpulse.plans import batch


@pytest.mark.parametrize("threshold", [2_000, 3])
def test_flags_of_many_windows_equal_single_runs(spark, threshold):
    times = [(k, s) for k in "abc" for s in range(0, 900, {"a": 7, "b": 31, "c": 400}[k])]
    pairs = spark.createDataFrame(times, "id string, s long").select("id", F.timestamp_seconds("s").alias("t"), F.col("s").alias("extra"))
    flags = dedup.spacing_flags(pairs, "id", "t", [30, 60, 300], threshold)
    assert flags.count() == len(times)
    for n, w in enumerate((30, 60, 300)):
        want = dedup.keep_spaced(pairs, "id", "t", w, hot_threshold=None)
        assert {tuple(r) for r in flags.filter(F.col("kept")[n]).drop("kept").collect()} == {tuple(r) for r in want.select(flags.columns[:-1]).collect()}


def test_current_policy_matches_valid_clicks(spark, sf001):
    odd = [(45, 20), (60, 60)]
    rows = batch.compare_policies(spark, sf001, candidates=odd).collect()
    for a, b in odd:
        valid = attribution.valid_clicks(batch.decode_impressions(spark, sf001), batch.decode_clicks(spark, sf001), Policy(a, b))
        want = {r.adId: r["count"] for r in valid.groupBy("adId").count().collect()}
        assert {r.adId: r.clicks for r in rows if (r.imp_valid_s, r.click_dedup_s) == (a, b) and r.clicks} == want
    assert all(r.change == 0 for r in rows if (r.imp_valid_s, r.click_dedup_s) == (60, 60))


def _arrived(spark, rows, decoder):
    """Decodes messages given with their arrival, in seconds."""
    df = to_df(spark, [(*m[:5], T0_MS + int(a * 1000), m[6]) for m, a in rows])
    return decoder(df.withColumnRenamed("timestamp", "arrived"), keep=["arrived"])


def test_late_records_correct_the_first_report(spark):
    imps = _arrived(spark, [(imp("in-time", 100, "A", 0), 101), (imp("late-click", 100, "A", 1), 101), (imp("late-imp", 100, "B", 2), 9000),
                            (imp("taken", 100, "A", 3), 101), (imp("next", 3590, "C", 4), 3591), (imp("next", 3540, "D", 5), 8000)], decode.decode_impressions)
    clicks = _arrived(spark, [(click("in-time", 110, 0), 111), (click("late-click", 110, 1), 4000), (click("late-imp", 110, 2), 111),
                              (click("taken", 130, 3), 131), (click("taken", 90, 4), 5000), (click("next", 3602, 5), 3603)], decode.decode_clicks)
    rows = {((r.hour - dt.datetime(2024, 1, 1)).seconds // 3600, r.adId): (r.first_clicks, r.clicks, r.correction)
            for r in policies.hourly_corrections(imps, clicks).collect()}
    # The late click at 90 s suppresses one that had been reported. The late
    # impression at 3540 s makes the one at 3590 s a repeat, which then holds no click.
    assert rows == {(0, "A"): (2, 2, 0), (0, "B"): (0, 1, 1), (1, "C"): (1, 0, -1)}


def test_records_are_decoded_once_for_the_corrections(spark):
    """Counts how often each made-up record is read."""
    reads = spark.sparkContext.accumulator(0)

    def counted(ad):
        reads.add(1)
        return ad

    imps = _arrived(spark, [(imp(f"i{n}", 100, "A", n), 101) for n in range(20)], decode.decode_impressions)
    clicks = _arrived(spark, [(click(f"i{n}", 110, n), 4000) for n in range(20)], decode.decode_clicks)
    imps = imps.withColumn("adId", F.udf(counted, "string").asNondeterministic()("adId"))
    assert [tuple(r)[1:] for r in policies.hourly_corrections(imps, clicks).collect()] == [("A", 0, 20, 20)]
    assert reads.value == 20


def test_audit_finds_each_fault(spark):
    imps = decode.decode_impressions(to_df(spark, [imp(k, 0, "A", n) for n, k in enumerate("abcd")] + [imp("a", 0, "A", 9)]))
    clicks = decode.decode_clicks(to_df(spark, [click(k, 5, n) for n, k in enumerate("abcd")]))
    pairs = attribution.join_clicks(dedup.drop_redeliveries(imps), clicks)
    assert reconcile.audit_joined(imps, clicks, pairs).isEmpty()
    published = (pairs.filter("impId != 'b'").unionByName(pairs.filter("impId = 'c'"))
                 .unionByName(pairs.filter("impId = 'd'").withColumn("impId", F.lit("D"))))
    rows = {r.impId: (r.status, r.published) for r in reconcile.audit_joined(imps, clicks, published).collect()}
    assert rows == {"b": ("missing", 0), "c": ("repeated", 2), "D": ("unexpected", 1)}


@pytest.mark.parametrize("stretch", [10, 300])
def test_bursts_across_stretches(spark, stretch):
    times = [291, 294, 297, 300, 300, 303.999, 309, 600]  # the last click of the burst comes just within 10 s of the second
    rows = [(f"i{n % 7}", "dev", None, None, T0_MS + int(1000 * s)) for n, s in enumerate(times)]
    rows += [("i0", "dev", None, None, T0_MS + 292_000)]  # again on one impression
    joined = spark.createDataFrame(rows, "impId string, deviceId string, userId string, adId string, ms long").withColumn("timestamp", F.timestamp_millis("ms"))
    found = bursts.click_bursts(joined, stretch_seconds=stretch).collect()
    assert [(r.actor_id, r.adId, r.peak, r.impressions, r.first_burst.minute, r.first_burst.second) for r in found] == [("dev", None, 5, 6, 4, 51)]
