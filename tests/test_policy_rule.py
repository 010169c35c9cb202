"""The clustered policy scan against a brute-force greedy scan."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adpulse.operators.dedup import keep_spaced

W = 60.0


def brute(times):
    kept, last = [], None
    for t in sorted(set(times)):
        if last is None or t >= last + W:
            kept.append(t)
            last = t
    return kept


def run(spark, rows):
    df = spark.createDataFrame(rows, "k string, s double").select(
        "k", F.timestamp_micros(F.round(F.col("s") * 1_000_000).cast("long")).alias("timestamp")).distinct()
    out = keep_spaced(df, "k", "timestamp", W).collect()
    got = {}
    for r in out:
        got.setdefault(r["k"], []).append(round(r["timestamp"].timestamp(), 6))
    return {k: sorted(v) for k, v in got.items()}


events = st.lists(st.tuples(st.sampled_from(["p", "q", "r"]),
                            st.integers(min_value=0, max_value=400_000).map(lambda ms: ms / 1000)),
                  min_size=1, max_size=40)


@settings(max_examples=20, deadline=None)
@given(events)
def test_matches_brute_force(spark, rows):
    got = run(spark, rows)
    want = {}
    for k in {k for k, _ in rows}:
        want[k] = brute([t for kk, t in rows if kk == k])
    assert got == want


def test_boundaries(spark):
    got = run(spark, [("a", 0.0), ("a", 40.0), ("a", 80.0), ("b", 0.0), ("b", 60.0), ("c", 0.0), ("c", 59.999)])
    assert got == {"a": [0.0, 80.0], "b": [0.0, 60.0], "c": [0.0]}


def test_idempotent(spark):
    rows = [("a", float(t)) for t in (0, 10, 61, 70, 125, 130, 190)]
    first = run(spark, rows)
    again = run(spark, [("a", t) for t in first["a"]])
    assert first == again


def run_split(spark, rows, threshold=3):
    df = spark.createDataFrame(rows, "k string, s double").select(
        "k", F.timestamp_micros(F.round(F.col("s") * 1_000_000).cast("long")).alias("timestamp")).distinct()
    got = {}
    for r in keep_spaced(df, "k", "timestamp", W, hot_threshold=threshold).collect():
        got.setdefault(r["k"], []).append(round(r["timestamp"].timestamp(), 6))
    return {k: sorted(v) for k, v in got.items()}


@settings(max_examples=15, deadline=None)
@given(events)
def test_hot_key_split_matches_brute_force(spark, rows):
    want = {k: brute([t for kk, t in rows if kk == k]) for k in {k for k, _ in rows}}
    assert run_split(spark, rows) == want


def test_hot_key_spanning_many_chunks(spark):
    # One id with a dense run and gaps, spread over many chunks of 64 windows.
    times = [i * 7.5 for i in range(3000)] + [40_000 + i * 61.0 for i in range(200)]
    rows = [("hot", t) for t in times] + [("cold", 0.0), ("cold", 30.0), ("cold", 60.0)]
    got = run_split(spark, rows, threshold=100)
    assert got["hot"] == brute(times)
    assert got["cold"] == [0.0, 60.0]


def test_busy_id_over_many_days(spark):
    # More events than a whole scan takes, spread over 200 days.
    times = [i * 2_880.0 + (i % 3) * 1_430.0 for i in range(6000)]
    times += [t + 45.0 for t in times[::7]]
    assert run(spark, [("busy", t) for t in times])["busy"] == brute(times)
