"""Invariants the reports promise, checked on the sf0.01 and odd tables."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from adpulse.config import Topics
from adpulse.operators import decode, dedup
from adpulse.plans import audits, batch
from adpulse.schemas import IMPRESSION
from adpulse.sources import tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def total(df, col):
    return df.agg(F.sum(col)).first()[0] or 0


def test_deliveries_add_up_to_input_rows(spark, folder):
    assert total(batch.impression_deliveries(spark, folder), "count") == \
        tables.impression_messages(spark, folder).count()
    assert total(batch.click_deliveries(spark, folder), "count") == tables.click_messages(spark, folder).count()


def test_window_counts_add_up_to_joined_rows(spark, folder):
    joined = batch.join_clicks_exact(spark, folder).filter("timestamp IS NOT NULL").count()
    assert total(batch.clicks_per_ad_window(spark, folder), "count") == joined
    assert total(batch.join_fanout(spark, folder), "count") == batch.join_clicks_exact(spark, folder).count()


def test_outcomes_cover_every_click_pair_once(spark, folder):
    pairs = (batch.decode_clicks(spark, folder).filter("impId IS NOT NULL AND timestamp IS NOT NULL")
             .select("impId", "timestamp").distinct().count())
    assert total(batch.click_outcomes_daily(spark, folder), "clicks") == pairs
    assert batch.rejected_clicks(spark, folder).count() + batch.valid_clicks(spark, folder).count() == pairs


def test_valid_impressions_spaced_and_idempotent(spark, folder):
    v = batch.valid_impressions(spark, folder)
    gap = F.unix_micros("timestamp") - F.unix_micros(F.lag("timestamp").over(
        Window.partitionBy("impId").orderBy("timestamp")))
    assert v.select(gap.alias("g")).filter("g < 60000000").count() == 0
    again = dedup.valid_impressions(v)
    assert again.exceptAll(v).count() == 0 and v.exceptAll(again).count() == 0


def test_valid_clicks_once_per_click(spark, folder):
    v = batch.valid_clicks(spark, folder)
    assert v.groupBy("impId", "timestamp").count().filter("count > 1").count() == 0
    assert v.filter("timestamp < impTimestamp OR timestamp >= impTimestamp + INTERVAL 60 SECONDS").count() == 0


def test_status_counts_match_landing(spark, folder):
    status = audits.decode_topic_status(spark, folder).filter(F.col("topic") == Topics.IMPRESSION)
    ok = status.filter("status = 'ok'").count()
    assert audits.ingested_impressions(spark, folder).select("partition", "offset").distinct().count() == ok


def test_encoded_events_decode_back(spark, folder):
    enc = batch.encode_impression_events(spark, folder)
    assert enc.count() == batch.decode_impressions(spark, folder).filter("impId IS NOT NULL").count()
    back = decode.decode_impressions(enc.withColumn("value", F.col("value").cast("binary")))
    assert enc.filter(F.col("topic") != IMPRESSION.topic).count() == 0
    assert back.exceptAll(batch.decode_impressions(spark, folder)).isEmpty()
