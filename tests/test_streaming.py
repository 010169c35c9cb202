"""Streaming jobs against their batch answers and under replay.

Event ids and times in the hand-made cases are invented for the test."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from adpulse.config import  Topics
from adpulse.operators import decode
from adpulse.plans import batch, streams
from adpulse.sources import tables
from adpulse.sources.transport import FileTransport
from adpulse.streaming import apps, jobs
from adpulse.streaming.replay import await_all, end_of_input
from helpers import T0_MS, click, imp, message, to_df

KEYS = ["impId", "impTimestamp", "timestamp"]


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_enrichment_equals_batch(spark, sf001):
    stream = streams.enrich_clicks(spark, sf001)
    assert same(stream.select(*KEYS), batch.join_clicks_exact(spark, sf001).select(*KEYS))
    bounded = streams.enrich_clicks_bounded(spark, sf001)
    assert same(bounded.select(*KEYS), batch.attribute_clicks_interval(spark, sf001).select(*KEYS))


def test_valid_clicks_stream_equals_batch(spark, sf001):
    stream = streams.enrich_valid_clicks(spark, sf001)
    want = batch.valid_clicks(spark, sf001)
    assert same(stream.select(*KEYS), want.select(*KEYS))
    got = decode.decode_joined(stream.select(F.col("value").cast("binary").alias("value")))
    assert same(got.select(*want.columns), want)


def test_late_rows_in_window_report(spark):
    root = tempfile.mkdtemp(prefix="adpulse-late-")
    inbox = FileTransport(f"{root}/in")

    def jc(seconds, offset):
        t = T0_MS + seconds * 1000
        return message(Topics.JOINED_CLICK, {"impId": f"i{offset}", "adId": "A", "impTimestamp": t - 1000,
                                             "timestamp": t}, offset=offset)

    for n, s in enumerate([10, 600, 20, 30]):
        to_df(spark, [jc(s, n)]).coalesce(1).write.mode("append").parquet(inbox.path(Topics.JOINED_CLICK))
    src = inbox.read_stream(spark, Topics.JOINED_CLICK, max_files_per_trigger=1)
    q = jobs.start_report(jobs.window_report(src), f"{root}/out", f"{root}/ck", {"availableNow": True})
    await_all([q])
    rows = spark.read.parquet(f"{root}/out").collect()
    assert [(r["window_start"], r["count"]) for r in rows] == [(dt.datetime(2024, 1, 1), 2)]


def test_watermark_drops_match_a_streaming_run(spark):
    from adpulse.operators.quality import watermark_drops
    # One ad; click times 10, 600, 20, 30 s arrive in four two-minute
    # trigger intervals of broker time (made-up records).
    clicks = [(10, 0), (600, 130), (20, 250), (30, 370)]
    rows = []
    for n, (s, broker) in enumerate(clicks):
        t = T0_MS + s * 1000
        rows.append(message(Topics.JOINED_CLICK, {"impId": f"i{n}", "adId": "A", "impTimestamp": t - 1000,
                                                  "timestamp": t}, offset=n, broker_ms=T0_MS + broker * 1000))
    dropped = watermark_drops(to_df(spark, rows)).collect()
    assert [r["offset"] for r in dropped] == [3]

    root = tempfile.mkdtemp(prefix="adpulse-drops-")
    inbox = FileTransport(f"{root}/in")
    for r in rows:
        to_df(spark, [r]).coalesce(1).write.mode("append").parquet(inbox.path(Topics.JOINED_CLICK))
    src = inbox.read_stream(spark, Topics.JOINED_CLICK, max_files_per_trigger=1)
    q = jobs.start_report(jobs.window_report(src), f"{root}/out", f"{root}/ck", {"availableNow": True})
    await_all([q])
    counted = spark.read.parquet(f"{root}/out").agg(F.sum("count")).first()[0]
    assert counted == 2  # clicks 10 and 20 count; 600 stays open; 30 was dropped
    from adpulse.streaming.replay import rows_dropped_by_watermark
    assert rows_dropped_by_watermark(q) == 1


def test_join_fanout_stream_agrees_with_batch(spark, sf001):
    live = streams.join_fanout_stream(spark, sf001)
    full = batch.join_fanout(spark, sf001)
    keys = ["impId", "adId", "timestamp", "count"]
    assert live.count() > 0
    assert live.select(*keys).exceptAll(full.select(*keys)).count() == 0


def test_approx_dedup_emits_each_impid_once_per_kind(spark, sf001):
    out = streams.approx_dedup_stream(spark, sf001).filter("impId IS NOT NULL")
    assert out.groupBy("kind", "impId").count().filter("count > 1").count() == 0
    decoded = batch.decode_impressions(spark, sf001).filter("impId IS NOT NULL").select("impId").distinct()
    assert out.filter("kind = 'impression'").select("impId").distinct().count() <= decoded.count()


ONCE = {"availableNow": True}


def _config(root, **kw):
    return apps.StreamConfig(source=FileTransport(f"{root}/in"), sink=FileTransport(f"{root}/out"), root=root,
                             enrich_trigger=ONCE, report_trigger=ONCE, **kw)


def test_live_deliveries_over_several_batches(spark, sf001):
    cfg = _config(tempfile.mkdtemp(prefix="adpulse-deliveries-"))
    for part in range(3):  # the job runs again, from its checkpoint, as more arrives
        for name, topic in ((tables.IMPRESSION_MESSAGES, Topics.IMPRESSION), (tables.CLICK_MESSAGES, Topics.CLICK)):
            cfg.source.append(tables.read_table(spark, sf001, name).filter(F.col("offset") % 3 == part), topic)
        await_all([apps.watch_deliveries(spark, cfg)])
    changes = spark.read.parquet(cfg.live_path("deliveries"))
    assert changes.select("batch_id").distinct().count() >= 3
    keys = ["topic", "impId", "timestamp"]
    want = (batch.impression_deliveries(spark, sf001).withColumn("topic", F.lit(Topics.IMPRESSION))
            .unionByName(batch.click_deliveries(spark, sf001).withColumn("topic", F.lit(Topics.CLICK))))
    assert same(jobs.latest_revisions(changes, keys), want.select(*keys, "count"))
    # A batch reports only what changed in it.
    assert changes.groupBy(*keys, "count").agg(F.count("*").alias("batches")).filter("batches > 1").isEmpty()


def test_live_deliveries_query(spark, sf001):
    live = streams.live_deliveries(spark, sf001).drop("topic")
    assert same(live, batch.impression_deliveries(spark, sf001).unionAll(batch.click_deliveries(spark, sf001)))


def test_live_total_counts_a_retried_publication_once(spark):
    root = tempfile.mkdtemp(prefix="adpulse-retry-")
    topic = FileTransport(f"{root}/in")
    click_of = lambda n: {"impId": f"i{n}", "adId": "A", "impTimestamp": T0_MS, "timestamp": T0_MS + n}
    for offset, n in enumerate([1, 2, 1, 3, 3]):  # one file and micro-batch each; clicks 1 and 3 are sent twice
        row = message(Topics.JOINED_CLICK, click_of(n), offset=offset, broker_ms=T0_MS + 1000 * offset)
        topic.append(to_df(spark, [row]).coalesce(1), Topics.JOINED_CLICK)
    live = jobs.live_totals(topic.read_stream(spark, Topics.JOINED_CLICK, max_files_per_trigger=1))
    await_all([jobs.start_live(live, "totals", f"{root}/ck", "table", ONCE, f"{root}/live")])
    rows = jobs.latest_revisions(spark.read.parquet(f"{root}/live"), ["adId"]).collect()
    assert [(r["adId"], r["count"]) for r in rows] == [("A", 3)]


def test_latency_of_the_live_count(spark):
    """Two made-up clicks, sent at known times."""
    from adpulse.streaming.latency import latency_report
    cfg = _config(tempfile.mkdtemp(prefix="adpulse-latency-"))
    for topic, rows in ((Topics.IMPRESSION, [imp("a", 0, "A", 0), imp("b", 0, "B", 1)]), (Topics.CLICK, [click("a", 5, 0), click("b", 6, 1)])):
        cfg.source.append(to_df(spark, rows).withColumn("timestamp", F.current_timestamp() - F.expr("INTERVAL 1 HOUR")), topic)
    end_of_input(spark, cfg.source.path(Topics.IMPRESSION), Topics.IMPRESSION)
    await_all([apps.run_timed_counts(spark, cfg)])
    rows = {r.adId: r for r in latency_report(spark, f"{cfg.root}/latency", 500).collect()}
    assert {a: (r.clicks, r.on_time_share) for a, r in rows.items()} == {"A": (1, 0.0), "B": (1, 0.0)}
    assert all(3_600_000 <= r.p50_ms <= r.max_ms < 3_900_000 for r in rows.values())
    assert {r.on_time_share for r in latency_report(spark, f"{cfg.root}/latency", 4_000_000).collect()} == {1.0}
