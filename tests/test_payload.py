"""Validation and lenient decoding of single payloads.

The payloads are invented for the test, some deliberately broken."""

import pytest
from pyspark.sql import functions as F

from adpulse.config import Topics
from adpulse.functions.payload import plain_fields, typed_fields, with_payload_fields
from adpulse.operators import decode
from adpulse.schemas import CLICK, JOINED_CLICK, MESSAGE_SCHEMA
from helpers import T0_MS, message, to_df

CASES = [
    (None, "null_payload"),
    ("{bad", "malformed"),
    ("", "malformed"),
    ('[{"impId":"a","clickUrl":null,"timestamp":1}]', "malformed"),
    ('{"clickUrl":"u","timestamp":1}', "missing_required"),
    ('{"impId":"a","clickUrl":"u"}', "missing_required"),
    ('{"impId":"a","clickUrl":"u","timestamp":null}', "missing_required"),
    ('{"impId":"a","clickUrl":"u","timestamp":1,"extra":1}', "malformed"),
    ('{"impId":"a","clickUrl":"u","timestamp":"2024-01-01T00:00:00Z"}', "malformed"),
    ('{"impId":"a","clickUrl":"u","timestamp":"12"}', "malformed"),
    ('{"impId":"a","clickUrl":"u","timestamp":1.5}', "malformed"),
    ('{"impId":7,"clickUrl":"u","timestamp":1}', "malformed"),
    ('{"impId":"a","impId":"b","timestamp":1}', "malformed"),
    ('{"impId":"a","timestamp":1},"~end"', "malformed"),
    ('{"impId":"a","timestamp":1},"~end"] and more', "malformed"),
    ('{"impId":"a","timestamp":1}]', "malformed"),
    ('{ "timestamp" : 1 ,  "impId" : "a" }', "ok"),
    ('{"impId":"a","clickUrl":null,"timestamp":1}', "ok"),
]


@pytest.mark.parametrize("value,status", CASES)
def test_click_status(spark, value, status):
    df = to_df(spark, [message(Topics.CLICK, value)])
    assert decode.validate(df, CLICK).collect()[0]["status"] == status


def test_unknown_topic(spark):
    df = to_df(spark, [message("other-topic", '{"impId":"a","timestamp":1}')])
    assert decode.topic_status(df).collect()[0]["status"] == "unknown_topic"


def test_fail_on_malformed(spark):
    df = to_df(spark, [message(Topics.CLICK, "{bad")])
    with pytest.raises(Exception):
        decode.topic_status(df, fail_on_malformed=True).collect()


def test_lenient_decode_keeps_good_fields(spark):
    df = to_df(spark, [message(Topics.CLICK, '{"impId":" A ","clickUrl":5,"timestamp":%d,"x":1}' % (T0_MS + 7))])
    r = decode.decode_clicks(df).collect()[0]
    assert r["impId"] == " A " and r["clickUrl"] is None
    assert r["timestamp"].microsecond == 7000


def test_joined_formats_decode_alike(spark):
    iso = ('{"impId":"a","impTimestamp":"2024-01-01T00:00:00.123Z","timestamp":"2024-01-01T01:00:00.456+01:00"}')
    millis = '{"impId":"a","impTimestamp":%d,"timestamp":%d}' % (T0_MS + 123, T0_MS + 456)
    df = to_df(spark, [message(Topics.JOINED_CLICK, iso, offset=0), message(Topics.JOINED_CLICK, millis, offset=1)])
    rows = decode.decode_joined(df).collect()
    assert rows[0]["impTimestamp"] == rows[1]["impTimestamp"]
    assert rows[0]["timestamp"] == rows[1]["timestamp"]
    assert rows[0]["timestamp"].year == 2024
    st = decode.validate(df, JOINED_CLICK).collect()
    assert [r["status"] for r in st] == ["ok", "ok"]


def test_bytes_that_are_not_utf8(spark):
    # A made-up payload with a stray 0xff byte inside a string.
    raw = b'{"impId":"a\xff","clickUrl":"u","timestamp":1}'
    df = to_df(spark, [message(Topics.CLICK, raw)])
    assert decode.validate(df, CLICK).collect()[0]["status"] == "malformed"
    r = decode.decode_clicks(df).collect()[0]
    assert r["impId"] is None and r["timestamp"] is None


def test_payload_is_parsed_once(spark):
    messages = spark.createDataFrame([], MESSAGE_SCHEMA)
    for decoded in (decode.decode_impressions(messages), decode.decode_joined(messages), decode.validate(messages, CLICK)):
        assert decoded._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 1


def test_plain_payloads_decode_like_all_others(spark):
    """Payloads made up for the test, some of them corrupted on purpose."""
    plain = ['{"impId":"a","clickUrl":"","timestamp":0}', '{ "impId" : "é 😀 {,:}" , "clickUrl": " , " ,"timestamp" : -12 }',
             '{"impId":"null","clickUrl":"a:b","timestamp":999999999999999999}']
    others = ['{"impId":"a","clickUrl":"u","timestamp":1}{', '{"impId":"a","clickUrl":"u","timestamp":1}\n', '{"impId":"a","clickUrl":"u","timestamp":01}',
              '{"impId":"a","impId":"b","clickUrl":"u","timestamp":1}', '{"impId":"a\\"","clickUrl":"u","timestamp":1}', '{"impId":"a","timestamp":1}',
              '{"impId":"a","clickUrl":null,"timestamp":1}', '{"impId":7,"clickUrl":"u","timestamp":"1"}', '{"timestamp":1,"clickUrl":"u","impId":"a"}',
              '{"impId":"a\tb","clickUrl":"u","timestamp":1}', '{"impId":"a","clickUrl":"u","timestamp":9223372036854775808}', "", None]
    rows = [(n, v if v is None else v.encode()) for n, v in enumerate([*plain, *others])] + [(99, b'{"impId":"\xff","clickUrl":"u","timestamp":1}')]
    df = spark.createDataFrame(rows, "n int, value binary")
    read_fast = df.select("n", plain_fields(F.col("value"), CLICK).isNotNull().alias("fast")).where("fast")
    assert sorted(r.n for r in read_fast.collect()) == list(range(len(plain)))
    strict = with_payload_fields(df).select("n", *typed_fields(CLICK))
    assert sorted(decode.decode_clicks(df, keep=["n"]).collect()) == sorted(strict.collect())
