"""The deployable jobs over Parquet-folder transports."""

import tempfile

from pyspark.sql import functions as F

from adpulse.config import Topics
from adpulse.plans import batch
from adpulse.sources import tables
from adpulse.sources.transport import FileTransport
from adpulse.streaming.apps import StreamConfig, run_enrichment, run_reporting
from adpulse.streaming.replay import await_all


def test_enrich_then_report(spark, sf001):
    root = tempfile.mkdtemp(prefix="adpulse-app-")
    src = FileTransport(f"{root}/in")
    src.append(tables.impression_messages(spark, sf001), Topics.IMPRESSION)
    src.append(tables.click_messages(spark, sf001), Topics.CLICK)
    cfg = StreamConfig(source=src, sink=FileTransport(f"{root}/out"), root=root,
                       enrich_trigger={"availableNow": True}, report_trigger={"availableNow": True},
                       live_sink="table")
    await_all([run_enrichment(spark, cfg, bounded=True)])
    published = cfg.sink.read(spark, Topics.JOINED_CLICK)
    assert published.count() == batch.attribute_clicks_interval(spark, sf001).count()
    await_all(run_reporting(spark, cfg))
    report = spark.read.parquet(f"{root}/report")
    assert report.agg(F.sum("count")).first()[0] <= published.count()


def test_valid_clicks_deployment(spark, sf001):
    from adpulse.operators import decode
    from adpulse.streaming.apps import run_valid_clicks
    from adpulse.streaming.replay import end_of_input
    root = tempfile.mkdtemp(prefix="adpulse-app-")
    src = FileTransport(f"{root}/in")
    src.append(tables.impression_messages(spark, sf001), Topics.IMPRESSION)
    src.append(tables.click_messages(spark, sf001), Topics.CLICK)
    end_of_input(spark, src.path(Topics.IMPRESSION), Topics.IMPRESSION)
    cfg = StreamConfig(source=src, sink=FileTransport(f"{root}/out"), root=root,
                       enrich_trigger={"availableNow": True}, report_trigger={"availableNow": True},
                       live_sink="table")
    queries = run_valid_clicks(spark, cfg)
    await_all(queries[:1])
    await_all(queries[1:])
    got = decode.decode_joined(cfg.sink.read(spark, Topics.JOINED_CLICK)).select("impId", "impTimestamp", "timestamp")
    want = batch.valid_clicks(spark, sf001).select("impId", "impTimestamp", "timestamp")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_landing_quarantines_every_invalid_record(spark, sf001):
    from adpulse.operators import decode
    from adpulse.schemas import CLICK
    from adpulse.sources.transport import table_stream
    from adpulse.streaming import jobs
    root = tempfile.mkdtemp(prefix="adpulse-land-")
    q = jobs.start_landing(table_stream(spark, sf001, tables.CLICK_MESSAGES), CLICK, f"{root}/table",
                           f"{root}/quarantine", f"{root}/ck", trigger={"availableNow": True})
    await_all([q])
    status = decode.topic_status(tables.click_messages(spark, sf001)).select("partition", "offset", "status")
    bad = status.filter("status <> 'ok'").distinct()
    quarantined = spark.read.parquet(f"{root}/quarantine")
    assert quarantined.select("partition", "offset", "status").exceptAll(bad).count() == 0
    assert bad.exceptAll(quarantined.select("partition", "offset", "status")).count() == 0
    raw = tables.click_messages(spark, sf001).select("partition", "offset", "value").distinct()
    assert quarantined.select("partition", "offset", "value").exceptAll(raw).count() == 0
    landed = spark.read.parquet(f"{root}/table").select("partition", "offset")
    assert landed.count() + quarantined.count() == status.select("partition", "offset").distinct().count()
