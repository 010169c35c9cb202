"""Encoding then decoding gives back the decoded rows."""

from pyspark.sql import functions as F

from adpulse.config import Topics
from adpulse.operators import decode
from adpulse.plans import batch
from adpulse.schemas import CLICK, IMPRESSION


def as_messages(df, topic):
    return df.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                     F.lit(topic).alias("topic"))


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_iso_form(spark, sf001):
    v = batch.encode_joined_clicks(spark, sf001).first()["value"]
    assert '"timestamp":"20' in v and v.rstrip("}").endswith('Z"')


def test_impression_and_click_events(spark, sf001):
    imps = batch.decode_impressions(spark, sf001).filter("impId IS NOT NULL")
    back = decode.decode_impressions(batch.encode_impression_events(spark, sf001))
    assert same(back, imps)
    clicks = batch.decode_clicks(spark, sf001).filter("impId IS NOT NULL")
    back = decode.decode_clicks(batch.encode_click_events(spark, sf001))
    assert same(back, clicks)
    assert {r["topic"] for r in batch.encode_click_events(spark, sf001).collect()} == {CLICK.topic}
    assert IMPRESSION.topic == Topics.IMPRESSION
