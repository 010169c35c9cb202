"""Approximate reports stay within their stated error of the exact ones."""

from pyspark.sql import functions as F

from adpulse.plans import batch


def test_unique_clickers_estimate(spark, sf01):
    exact = {(r["day"], r["adId"]): r for r in batch.unique_clickers_per_ad_day(spark, sf01).collect()}
    approx = batch.approx_unique_clickers_per_ad_day(spark, sf01).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r["day"], r["adId"])]
        assert r["clicks"] == e["clicks"]
        u = e["users"]
        assert abs(r["users_estimate"] - u) <= (2 if u < 40 else 0.05 * u)


def test_delay_quantile_ranks(spark, sf01):
    v = batch.valid_clicks(spark, sf01).withColumn(
        "d", F.unix_millis("timestamp") - F.unix_millis("impTimestamp"))
    delays = {}
    for r in v.collect():
        delays.setdefault(r["adId"], []).append(r["d"])
    for r in batch.click_delay_quantiles(spark, sf01).collect():
        ds = sorted(delays[r["adId"]])
        n = len(ds)
        assert r["clicks"] == n
        for q, col in ((0.5, "p50_ms"), (0.9, "p90_ms"), (0.99, "p99_ms")):
            ranks = [i + 1 for i, d in enumerate(ds) if d == r[col]]
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)
